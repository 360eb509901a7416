"""The period scorecard: flows, headcounts, targets and ranks for every place and reporting period."""

"""Data quality audits: source profiling, report coverage and reconciliations."""

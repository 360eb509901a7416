"""Cleaned, location-enriched relations shared by all datasets: contracts, places, targets, labour, cash, QA checks."""

"""Build quality reports: first-pass results, inspection outcomes and inspectors' open work."""

"""Reading the source tables, and storing and exporting results."""

"""Mason reports: pay against the productivity threshold, output, and overlap between units."""

"""Revenue, profit and loss, and cost to serve (net spend per unit of area built)."""

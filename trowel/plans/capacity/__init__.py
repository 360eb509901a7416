"""Capacity planning: sales and build bottlenecks by place, and the units that need attention."""

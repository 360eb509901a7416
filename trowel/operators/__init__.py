"""Generic DataFrame-to-DataFrame operators with no business logic.

Each operator stays distributed even when the data is heavily skewed towards one key.
"""

"""Sales officer (CSO) performance: sales, collections and cash against each officer's share of their unit's targets."""

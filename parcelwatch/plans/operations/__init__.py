"""Performance metrics for the warehouses and the change feed."""

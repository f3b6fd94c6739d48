"""Data quality checks on the input tables, to run before relying on monitor results."""

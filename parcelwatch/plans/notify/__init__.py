"""Build actionable customer and staff notifications from a run's results. This package does not send them."""

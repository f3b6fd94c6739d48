"""Monitor jobs: intermediate tables, individual detectors, full runs and historical backfills."""

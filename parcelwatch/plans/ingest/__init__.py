"""Ingest raw files, exports and change feeds into typed, current-state tables."""

"""Evaluate the detectors: false negatives, false positives and sensitivity to settings."""

"""Order fulfillment monitoring on Apache Spark."""

from parcelwatch.settings import DEFAULT_SETTINGS, Settings

__all__ = ["DEFAULT_SETTINGS", "Settings"]

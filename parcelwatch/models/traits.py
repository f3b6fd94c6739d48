"""Features known when a line or order is placed. Excludes statuses, tracking and later timestamps to avoid leakage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwatch.functions.aggregates import any_true
from parcelwatch.functions.headers import is_international, is_po_box
from parcelwatch.models.linear import categorical_feature
from parcelwatch.operators.cleaning import key_by_order_id
from parcelwatch.settings import Settings

# Service levels are free text. Hashing them into this many buckets bounds the number of features per order.
SERVICE_BUCKETS = 1009


def service_level() -> Column:
    """Return the hash bucket of the line's normalized shipping class."""
    return F.pmod(F.xxhash64(F.lower(F.trim("shipping_class"))), F.lit(SERVICE_BUCKETS))


def time_of_week_features(timestamp_col: str) -> list[Column]:
    """Build weekday and 8-hour shift features.

    Warehouses are idle on weekends, so the day matters, and on some days the time of day does too.
    """
    return [
        categorical_feature("weekday", F.weekday(timestamp_col)),
        categorical_feature(
            "shift", F.weekday(timestamp_col), F.floor(F.hour(timestamp_col) / 8)
        ),
    ]


def get_order_destinations(headers: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate headers into one row per order with ``international`` and ``po_box`` flags."""
    return (
        key_by_order_id(headers)
        .groupBy("order_id")
        .agg(
            any_true(is_international(settings)).alias("international"),
            any_true(is_po_box(settings)).alias("po_box"),
        )
    )


def destination_features() -> list[Column]:
    """Build categorical features from the flags returned by ``get_order_destinations``."""
    return [
        categorical_feature("international", "international"),
        categorical_feature("po_box", "po_box"),
    ]

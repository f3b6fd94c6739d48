"""Business rules for shipment lines. Each expression references line columns by name."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelwatch.functions.casts import parse_timestamp
from parcelwatch.functions.text import blank_to_null
from parcelwatch.functions.times import hours_between

# The delivery status of a canceled line, and the substring that marks a warehouse failure. Both are lowercase.
CANCELED = "canceled"
FAILURE_MARKER = "fail"


def is_canceled() -> Column:
    return F.lower("delivery_status") == CANCELED


def is_active() -> Column:
    """Whether the line still counts. Null, so not true, for a line without a status."""
    return F.lower("delivery_status") != CANCELED


def has_tracking_number() -> Column:
    """Return whether the tracking number is non-null. Blanks and placeholders count as present."""
    return F.isnotnull("tracking_number")


def has_failure_status(status_col: str = "external_fulfillment_status") -> Column:
    """Return whether a warehouse status, or a list of statuses, contains the failure marker."""
    return F.lower(status_col).contains(FAILURE_MARKER)


def created_on_or_after(start_date: date) -> Column:
    """Build a predicate that keeps all lines of orders started on or after ``start_date``. Pushes down to Parquet."""
    return F.expr(
        f"created_date_utc IS NULL OR created_date_utc >= TIMESTAMP_NTZ '{start_date.isoformat()}'"
    )


def center_code() -> Column:
    """Return the trimmed distribution center code."""
    return F.trim("distribution_center_id")


def normalize_tracking_number() -> Column:
    """Trim and uppercase the tracking number for use as a package key. Return null if it is blank."""
    return blank_to_null(F.upper(F.trim("tracking_number")))


def valid_tracking_number() -> Column:
    """Like ``normalize_tracking_number``, but also return null for placeholders such as ``N/A`` or all zeros."""
    return F.when(
        F.col("tracking_number").rlike("[1-9]"), F.upper(F.trim("tracking_number"))
    )


def shipped_at() -> Column:
    """Parse the ship timestamp from its string column, returning null if it is malformed."""
    return parse_timestamp(F.col("shipped_date_utc"))


def hours_to_ship() -> Column:
    """Return hours from creation to shipment, or null if either timestamp is missing or the duration is negative."""
    elapsed = hours_between(F.col("created_date_utc"), shipped_at())
    return F.when(elapsed >= 0, elapsed)

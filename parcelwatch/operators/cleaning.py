"""Row-level cleaning of shipment lines and order headers. None of these transformations shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.functions.lines import center_code, is_active, has_tracking_number
from parcelwatch.operators.skew import broadcast_if_small

# Header columns whose nulls are replaced with empty strings.
BLANK_WHEN_MISSING = (
    "public_notes",
    "private_notes",
    "flag_description",
    "order_tags",
    "payment_method",
    "payment_transaction_id",
    "shipping_company_name",
    "billing_company_name",
    "promotion_code",
)


def drop_canceled(lines: DataFrame) -> DataFrame:
    """Keep the active lines: those with a delivery status other than canceled."""
    return lines.filter(is_active())


def filter_tracked(lines: DataFrame) -> DataFrame:
    """Keep the lines that have a tracking number."""
    return lines.filter(has_tracking_number())


def with_dc_name(lines: DataFrame, centers: DataFrame) -> DataFrame:
    """Add ``dc``, the name of each line's distribution center; null for an unknown code."""
    dc_lookup = broadcast_if_small(centers).select(
        F.col("distribution_center_id").alias("_code"), "dc"
    )
    return lines.join(dc_lookup, center_code() == F.col("_code"), "left").drop("_code")


def clean_lines(lines: DataFrame, centers: DataFrame) -> DataFrame:
    """Return the active lines with their distribution center names."""
    return with_dc_name(drop_canceled(lines), centers)


def clean_orders(headers: DataFrame) -> DataFrame:
    """Fill null notes, tags, payment details and company names with empty strings."""
    return headers.fillna("", subset=list(BLANK_WHEN_MISSING))


def key_by_order_id(headers: DataFrame) -> DataFrame:
    """Drop headers with a null ``id`` and rename that column to ``order_id`` to match the lines."""
    return headers.filter("id IS NOT NULL").withColumnRenamed("id", "order_id")

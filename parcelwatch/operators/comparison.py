"""Join order summaries to their headers and to the baseline from the previous run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.functions.lines import has_failure_status
from parcelwatch.operators.cleaning import key_by_order_id, clean_orders
from parcelwatch.operators.conforming import conform_to_schema
from parcelwatch.operators.order_key import align_join_keys
from parcelwatch.operators.skew import join_many_to_one
from parcelwatch.settings import DEFAULT_SETTINGS, Settings
from parcelwatch.sources.schemas import ORDER_BASELINE, ORDER_HEADERS


def enrich_orders(
    orders: DataFrame, headers: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the cleaned header columns: one row per matching header, or one with nulls if there is none."""
    headers = clean_orders(headers)
    if settings.legacy:
        headers = conform_to_schema(headers, ORDER_HEADERS, clip=True).withColumn(
            "order_tags", F.col("flag_description")
        )
    headers, join_keys = align_join_keys(
        orders, key_by_order_id(headers.drop("flag_description"))
    )
    header_columns = [name for name in headers.columns if name not in join_keys]
    return join_many_to_one(headers, orders, join_keys, "right").select(
        *orders.columns, *header_columns
    )


def compare_to_baseline(
    orders: DataFrame, baseline: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the baseline columns with the suffix ``_existing``, and ``had_failure``; all null for a new order.

    The nulls are intentional: an order absent from the previous run has neither gained a package nor newly failed.
    """
    has_failure_column = "has_failure" in baseline.columns
    had_failure = (
        F.col("has_failure")
        if has_failure_column
        else has_failure_status("external_fulfillment_status_list")
    )
    values = (
        F.col(name).alias(f"{name}_existing")
        for name in ORDER_BASELINE.names[1:]
        if name in baseline.columns
    )
    previous, join_keys = align_join_keys(
        orders, baseline.select("order_id", *values, had_failure.alias("had_failure"))
    )
    baseline_columns = [name for name in previous.columns if name not in join_keys]
    if settings.legacy:
        joined = join_many_to_one(previous, orders, join_keys, "right")
    else:
        # Baseline rows with the same key are exact duplicates, so it is safe to keep any one of them.
        joined = orders.join(previous.dropDuplicates(join_keys), join_keys, "left")
    return joined.select(*orders.columns, *baseline_columns)

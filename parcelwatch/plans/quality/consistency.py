"""Consistency checks across input tables and across orders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwatch.functions.aggregates import any_true, sum_money
from parcelwatch.functions.lines import center_code
from parcelwatch.operators.changes import LINE_KEY, LINE_VALUES, get_lines_as_of
from parcelwatch.operators.packages import find_shared_tracking_numbers
from parcelwatch.operators.skew import join_many_to_one
from parcelwatch.plans import inputs
from parcelwatch.settings import DEFAULT_AS_OF
from parcelwatch.sources import tables


def snapshot_feed_reconcile(
    spark: SparkSession, data_dir: str, taken_at: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return lines that differ between the snapshot and the change feed as of the snapshot time, ``taken_at``."""
    snapshot = tables.scan_fulfillments(spark, data_dir).dropna(subset=LINE_KEY)
    feed = get_lines_as_of(tables.scan_changes(spark, data_dir), taken_at)
    joined = join_many_to_one(
        snapshot.select(*LINE_KEY, F.struct(*LINE_VALUES).alias("in_snapshot")),
        feed.select(*LINE_KEY, "change_id", F.struct(*LINE_VALUES).alias("in_feed")),
        LINE_KEY,
        "full",
    )
    lines = joined.groupBy(*LINE_KEY, "change_id").agg(
        F.count("in_snapshot").alias("snapshot_rows"),
        any_true(F.expr("in_snapshot = in_feed")).alias("agrees"),
    )
    finding = F.when(F.col("snapshot_rows") == 0, "feed_only").when(
        F.isnull("change_id"), "snapshot_only"
    )
    return lines.filter("NOT agrees").select(
        *LINE_KEY,
        finding.otherwise("differs").alias("finding"),
        "snapshot_rows",
        "change_id"
    )


def unmapped_dc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distribution center codes missing from the lookup table, with their active line and order counts."""
    return (
        inputs.clean_lines(spark, data_dir)
        .filter("dc IS NULL")
        .groupBy(center_code().alias("code"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.min("created_date_utc").alias("first_created"),
            F.max("created_date_utc").alias("last_created"),
        )
    )


def shared_tracking_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracking numbers used on multiple orders, which could expose one customer's package to another."""
    return find_shared_tracking_numbers(
        inputs.live_lines(spark, data_dir), tables.scan_orders(spark, data_dir)
    )


def header_status_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate header shipping status against active lines' tracking state, with counts, value and shares."""
    line_state = F.expr("""
        CASE count(tracking_number) WHEN 0 THEN 'untracked' WHEN count(*) THEN 'tracked' ELSE 'partly_tracked' END
    """)
    states = (
        inputs.live_lines(spark, data_dir)
        .groupBy("order_id")
        .agg(line_state.alias("line_state"))
    )
    headers = tables.scan_orders(spark, data_dir).selectExpr(
        "id AS order_id", "lower(shipping_status) AS header_status", "total_price"
    )
    return (
        join_many_to_one(headers, states, ["order_id"], "left")
        .fillna({"line_state": "no_lines"})
        .groupBy("header_status", "line_state")
        .agg(
            F.count("*").alias("header_count"),
            sum_money("total_price").alias("total_value"),
        )
        .withColumn(
            "share",
            F.col("header_count")
            / F.sum("header_count").over(Window.partitionBy("header_status")),
        )
    )

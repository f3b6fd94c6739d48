"""Duplicate row and key checks. The inputs have no primary keys, and duplicates inflate counts and alerts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.operators.order_key import ORDER_KEY, with_order_key
from parcelwatch.operators.skew import join_many_to_one
from parcelwatch.operators.sorting import sort_orders_desc
from parcelwatch.plans import inputs
from parcelwatch.sources import storage, tables
from parcelwatch.sources.baselines import read_baseline

# Row count per order at each pipeline stage, derived from its row counts in the three inputs.
STAGE_ROW_COUNT_EXPRS = {
    "clean_lines": "lines",
    "rollup": "least(lines, 1)",
    "clean_orders": "headers",
    "enriched": "least(lines, 1) * if(order_id IS NULL, 1, greatest(headers, 1))",
    "baseline": "saved",
}


def duplicate_fulfillments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (order ID, tracking number) pairs in the raw lines, sorted by order ID descending."""
    grouped = tables.scan_fulfillments(spark, data_dir).groupBy(
        "order_id", "tracking_number"
    )
    return sort_orders_desc(
        grouped.agg(F.count("*").alias("row_count")).filter("row_count > 1")
    )


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate header IDs, descending. ``distinct_rows`` is 1 for exact duplicates and higher for conflicts."""
    headers = with_order_key(
        tables.scan_orders(spark, data_dir).withColumnRenamed("id", "order_id")
    )
    # Find duplicates from the ID column first, so that full rows are compared only for those few IDs.
    duplicate_keys = storage.materialize_if_large(
        headers.groupBy(*ORDER_KEY).count().filter("count > 1")
    )
    variants = (
        join_many_to_one(headers, duplicate_keys, ORDER_KEY, "semi")
        .groupBy(*headers.columns)
        .count()
    )
    report = variants.groupBy(F.col("order_id").alias("id")).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    return sort_orders_desc(report, "id")


def order_grain_check(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Check whether each pipeline stage has exactly one row per order, using only IDs and without building it."""
    order_id_dfs = (
        inputs.live_lines(spark, data_dir).selectExpr(
            "order_id", "1 AS lines", "0 AS headers", "0 AS saved"
        ),
        tables.scan_orders(spark, data_dir).selectExpr("id", "0", "1", "0"),
        read_baseline(spark, data_dir, state_dir).selectExpr("order_id", "0", "0", "1"),
    )
    grouped = reduce(DataFrame.union, order_id_dfs).groupBy("order_id")
    input_counts = grouped.agg(
        *(F.sum(name).alias(name) for name in ("lines", "headers", "saved"))
    )
    stage_metrics = (F.expr(f"""struct(
            '{stage}' AS stage,
            coalesce(sum({count_expr}), 0) AS row_count,
            count_if({count_expr} > 0) AS distinct_orders,
            coalesce(sum(if(order_id IS NULL, {count_expr}, 0)), 0) AS null_id_rows
        )""") for stage, count_expr in STAGE_ROW_COUNT_EXPRS.items())
    report = input_counts.agg(F.array(*stage_metrics).alias("stages")).select(
        F.inline("stages")
    )
    return report.selectExpr("*", "row_count = distinct_orders AS one_row_per_order")

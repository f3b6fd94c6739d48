"""Health metrics for the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.functions.times import (
    SECONDS_PER_HOUR,
    day_of,
    seconds_between,
    week_start,
)
from parcelwatch.operators.changes import LINE_KEY
from parcelwatch.operators.ordered import BucketedWindow, max_before
from parcelwatch.sources import tables

# Minimum share of a week's rows for an order to count as noisy. With this many counters, sketch error is below
# 0.03% of the week's rows, so orders with at least 0.2% are always reported and those below 0.1% never are.
NOISY_SHARE_THRESHOLD = 0.0015
SKETCH_COUNTERS = 10_000


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late-arriving and out-of-order (within a line) changes per arrival day."""
    changes = tables.scan_changes(spark, data_dir)
    # Break arrival-time ties by update time, so that simultaneous arrivals never mark each other as out of order.
    arrival_order = ["received_at", "updated_date_utc", "change_id"]
    line_window = BucketedWindow(LINE_KEY, arrival_order, like=changes)
    deduplicated = line_window.collapse(
        changes, arrival_order, F.count("*").alias("copies")
    )
    delay = F.floor(
        seconds_between(F.col("updated_date_utc"), F.col("received_at"))
    ).cast("bigint")
    return (
        line_window.measure(
            deduplicated, newest_known=max_before(F.col("updated_date_utc"))
        )
        .withColumn("delay", delay)
        .groupBy(day_of("received_at").alias("received_day"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("change_count"),
            F.count_if(F.isnull("updated_date_utc")).alias("no_time_count"),
            F.count_if(F.col("delay") > SECONDS_PER_HOUR).alias("over_hour_count"),
            F.count_if(F.col("delay") > 24 * SECONDS_PER_HOUR).alias("over_day_count"),
            F.max("delay").alias("max_delay_seconds"),
            F.count_if(F.expr("newest_known > updated_date_utc")).alias(
                "out_of_order_count"
            ),
        )
    )


def noisy_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feed's weekly heavy-hitter orders, using a frequent-items sketch to avoid counting every order."""
    top_k = int(1 / (NOISY_SHARE_THRESHOLD / 2))
    weekly = (
        tables.scan_changes(spark, data_dir)
        .groupBy(week_start("received_at").alias("week_start"))
        .agg(
            F.count("*").alias("week_rows"),
            F.expr(f"approx_top_k(order_id, {top_k}, {SKETCH_COUNTERS})").alias(
                "busiest"
            ),
        )
    )
    return (
        weekly.selectExpr(
            "week_start", "week_rows", "inline(busiest) AS (order_id, estimated_rows)"
        )
        .filter(F.col("estimated_rows") >= NOISY_SHARE_THRESHOLD * F.col("week_rows"))
        .select("week_start", "order_id", "week_rows", "estimated_rows")
    )

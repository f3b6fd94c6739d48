"""Volume, failures and backlog by distribution center. An unknown center is reported as a null ``dc``."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwatch.functions.lines import (
    is_canceled,
    is_active,
    has_tracking_number,
    has_failure_status,
)
from parcelwatch.functions.times import day_of, week_start
from parcelwatch.operators import rollup
from parcelwatch.operators.changes import CHANGE_ORDER, LINE_KEY
from parcelwatch.operators.ordered import BucketedWindow, next_row
from parcelwatch.plans import inputs

# 2^14 registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14


def dc_weekly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each center's weekly volume, cancellations, tracked lines and failures, ranked by failure rate."""
    rank_window = Window.partitionBy("week_start").orderBy(F.desc("fail_rate"))
    return (
        inputs.read_labeled_lines(spark, data_dir)
        .groupBy("dc", week_start("created_date_utc").alias("week_start"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.count_if(is_canceled()).alias("canceled_lines"),
            F.count_if(is_active() & has_tracking_number()).alias("tracked_lines"),
            F.count_if(has_failure_status()).alias("failed_lines"),
        )
        .withColumn("fail_rate", F.expr("failed_lines / line_count"))
        .withColumn("fail_rank", F.rank().over(rank_window))
    )


def dc_failure_spikes(
    spark: SparkSession, data_dir: str, days: int = 30, z_limit: float = 3.0
) -> DataFrame:
    """Flag daily failure spikes using a binomial z-score against each center's rate over the preceding ``days``."""
    lookback_window = (
        Window.partitionBy("dc")
        .orderBy(F.unix_date("created_day"))
        .rangeBetween(-days, -1)
    )
    z_score = "try_divide(failed_lines - line_count * usual_rate, sqrt(line_count * usual_rate * (1 - usual_rate)))"
    return (
        inputs.read_labeled_lines(spark, data_dir)
        .dropna(subset=["created_date_utc"])
        .groupBy("dc", day_of("created_date_utc").alias("created_day"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(has_failure_status()).alias("failed_lines"),
        )
        .withColumn(
            "usual_rate",
            F.sum("failed_lines").over(lookback_window)
            / F.sum("line_count").over(lookback_window),
        )
        .withColumn("z_score", F.expr(z_score))
        .withColumn("is_spike", F.coalesce(F.col("z_score") > z_limit, F.lit(False)))
    )


def distinct_dc_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per distinct sequence of distribution centers, sorted by ``dc_list`` ascending."""
    dc_lists = rollup.aggregate_lists(
        inputs.clean_lines(spark, data_dir), {"dc": rollup.LIST_WIDTHS["dc"]}
    )
    return (
        dc_lists.groupBy("dc_list")
        .agg(F.count("*").alias("order_count"))
        .orderBy("dc_list")
    )


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines awaiting a tracking number per center at the end of each day with any change activity.

    To avoid exploding each line into one row per open day, each open interval emits +1 on its start day and -1
    on its end day. The backlog is the running sum of those deltas.
    """
    state = F.struct(
        *CHANGE_ORDER, (is_active() & ~has_tracking_number()).alias("is_open"), "dc"
    )
    changes = inputs.read_labeled_changes(spark, data_dir).dropna(
        subset=["updated_date_utc"]
    )
    changes = changes.select(
        *LINE_KEY, day_of("updated_date_utc").alias("day"), state.alias("state")
    )
    line_window = BucketedWindow(LINE_KEY, ["day"], like=changes)
    daily_states = line_window.measure(
        line_window.collapse(changes, ["day"], F.max("state").alias("state")),
        after=next_row("day"),
    )

    deltas = daily_states.filter("state.is_open").selectExpr(
        "state.dc", "stack(2, day, 1, after.day, -1) AS (day, step)"
    )
    dc_window = Window.partitionBy("dc").orderBy("day")
    backlog = (
        deltas.dropna(subset=["day"])
        .groupBy("dc", "day")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "open_lines": F.sum("step").over(dc_window),
                "until": F.lead("day").over(dc_window),
            }
        )
        .filter("open_lines > 0")
    )
    # At most one entry per calendar day.
    report_days = changes.agg(F.collect_set("day")).scalar()
    report_day_expr = "explode(filter(report_days, each -> each >= day AND (until IS NULL OR each < until))) AS report_day"
    return backlog.withColumn("report_days", report_days).selectExpr(
        report_day_expr, "dc", "open_lines"
    )


def approx_active_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct orders with changes per center, daily and over a trailing 30-day window.

    The trailing count merges daily HyperLogLog sketches, which avoids shuffling order IDs.
    """
    daily_sketches = (
        inputs.read_labeled_changes(spark, data_dir)
        .groupBy("dc", day_of("received_at").alias("received_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("order_id", SKETCH_PRECISION).alias("orders"),
        )
    )
    trailing_window = (
        Window.partitionBy("dc")
        .orderBy(F.unix_date("received_day"))
        .rangeBetween(-29, 0)
    )
    return daily_sketches.withColumn(
        "trailing", F.hll_union_agg("orders").over(trailing_window)
    ).select(
        "dc",
        "received_day",
        "row_count",
        _estimate_distinct_count("orders").alias("orders_day"),
        _estimate_distinct_count("trailing").alias("orders_30_days"),
    )


def _estimate_distinct_count(sketch_column: str) -> Column:
    """Estimate a sketch's distinct count. The self-union makes the estimate independent of insertion order."""
    return F.hll_sketch_estimate(F.hll_union(sketch_column, sketch_column))

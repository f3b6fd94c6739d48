"""Reports on issues that the detector rules miss (false negatives)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.functions.aggregates import any_true
from parcelwatch.functions.lines import (
    is_active,
    has_tracking_number,
    has_failure_status,
)
from parcelwatch.functions.text import contains_any
from parcelwatch.functions.times import day_of
from parcelwatch.operators import rollup
from parcelwatch.operators.cleaning import key_by_order_id
from parcelwatch.operators.detectors import Run
from parcelwatch.operators.narrowing import IdRanges
from parcelwatch.operators.order_key import ORDER_KEY, with_order_key
from parcelwatch.operators.skew import join_many_to_one
from parcelwatch.plans import inputs
from parcelwatch.settings import DEFAULT_SETTINGS, Settings
from parcelwatch.sources import storage, tables
from parcelwatch.sources.baselines import read_baseline


def unmonitored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that cannot be monitored because they lack either an active line or a header."""
    lines = (
        tables.scan_fulfillments(spark, data_dir)
        .dropna(subset=["order_id"])
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_rows"),
            F.count_if(is_active()).alias("live_rows"),
            F.count_if(F.isnull("delivery_status")).alias("rows_without_status"),
        )
    )
    headers = (
        key_by_order_id(tables.scan_orders(spark, data_dir))
        .groupBy("order_id")
        .agg(F.count("*").alias("header_rows"))
    )
    reason = """
        CASE WHEN header_rows = 0 THEN 'no_header'
             WHEN line_rows = 0 THEN 'no_lines'
             WHEN rows_without_status > 0 THEN 'null_status'
             ELSE 'all_canceled' END AS reason
    """
    return (
        lines.join(headers, "order_id", "full")
        .fillna(0)
        .filter("(header_rows > 0) != (live_rows > 0)")
        .selectExpr("order_id", reason, "header_rows", "line_rows")
    )


def partly_shipped_overdue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return orders with overdue lines that get no unshipped warning because another line has a tracking number."""
    is_overdue = ~has_tracking_number() & Run.of(settings).is_overdue(
        day_of("created_date_utc")
    )
    return (
        _read_lines_with_order_id(spark, data_dir)
        .groupBy("order_id")
        .agg(
            F.count("tracking_number").alias("tracked_lines"),
            F.count_if(is_overdue).alias("overdue_lines"),
            F.min(F.when(is_overdue, F.col("created_date_utc"))).alias(
                "oldest_overdue"
            ),
        )
        .filter("tracked_lines > 0 AND overdue_lines > 0")
    )


def missed_failures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return recent warehouse failures that go unreported because the order is outside the warning period."""
    run = Run.of(settings)
    is_recent_failure = has_failure_status() & run.in_warning_period(
        day_of("updated_date_utc")
    )
    order_date = F.col("created_date_utc_min")
    return (
        _read_lines_with_order_id(spark, data_dir)
        .groupBy("order_id")
        .agg(
            rollup.min_created_date(),
            F.count_if(is_recent_failure).alias("failed_lines"),
            F.max(F.when(is_recent_failure, F.col("updated_date_utc"))).alias(
                "latest_failure"
            ),
        )
        .filter(
            (F.col("failed_lines") > 0)
            & (order_date.isNull() | ~run.in_warning_period(order_date))
        )
    )


def baseline_diff(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return orders whose tracking changed since the baseline, labeled new, vanished, more, fewer or swapped."""
    lines = _read_lines_with_order_id(spark, data_dir).select(
        "order_id", "tracking_number", F.lit(True).alias("is_line")
    )
    baseline = (
        read_baseline(spark, data_dir, state_dir)
        .dropna(subset=["order_id"])
        .selectExpr(
            "order_id",
            "tracking_number_count AS saved_count",
            f"if(length(tracking_number_list) < {rollup.MIN_TRUNCATED_LENGTH}, tracking_number_list, NULL) AS whole_list",
        )
    )
    orders = (
        join_many_to_one(lines, baseline.distinct(), ["order_id"], "full")
        .groupBy("order_id")
        .agg(
            F.when(F.count("is_line") > 0, F.count("tracking_number")).alias(
                "tracking_number_count"
            ),
            F.max("saved_count").alias("tracking_number_count_existing"),
            any_true(~F.contains("whole_list", "tracking_number")).alias(
                "has_unlisted_number"
            ),
        )
    )
    change_kind = """
        CASE WHEN tracking_number_count_existing IS NULL THEN 'new'
             WHEN tracking_number_count IS NULL THEN 'vanished'
             WHEN tracking_number_count > tracking_number_count_existing THEN 'more'
             WHEN tracking_number_count < tracking_number_count_existing THEN 'fewer'
             WHEN has_unlisted_number THEN 'swapped' END AS change_kind
    """
    changed = orders.selectExpr(
        "order_id",
        change_kind,
        "tracking_number_count",
        "tracking_number_count_existing",
    )
    return changed.dropna(subset=["change_kind"])


def list_overflow_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return orders whose lists exceed the declared widths, and whether truncation hides a failure or in-house line."""
    lines = inputs.clean_lines(spark, data_dir)
    columns_by_width = sorted(
        rollup.LIST_WIDTHS, key=rollup.LIST_WIDTHS.get, reverse=True
    )
    lengths = (
        F.expr(f"coalesce(sum(length({name})), 0) + count(*) - 1 AS {name}_length")
        for name in columns_by_width
    )
    overflow_orders = storage.materialize_if_large(
        lines.groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            *lengths,
            rollup.has_failure(),
            rollup.has_in_house(settings),
        )
        .filter(
            " OR ".join(
                f"{name}_length > {width}" for name, width in rollup.LIST_WIDTHS.items()
            )
        )
    )
    candidate_lines = IdRanges(overflow_orders).inside(lines)
    lists = rollup.aggregate_lists(
        candidate_lines, rollup.get_list_widths("external_fulfillment_status", "dc")
    ).drop("order_id")
    return (
        with_order_key(overflow_orders)
        .join(lists, ORDER_KEY)
        .select(
            "order_id",
            "line_count",
            *(f"{name}_length" for name in columns_by_width),
            (
                F.col("has_failure")
                & ~has_failure_status("external_fulfillment_status_list")
            ).alias("hides_failure"),
            (
                F.col("has_in_house")
                & ~contains_any("dc_list", [settings.in_house_marker])
            ).alias("hides_in_house"),
        )
    )


def _read_lines_with_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.live_lines(spark, data_dir).dropna(subset=["order_id"])

"""Build customer notifications about packages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.functions.aggregates import any_true
from parcelwatch.functions.lines import is_active, valid_tracking_number
from parcelwatch.operators import detectors, packages, rollup
from parcelwatch.operators.changes import CHANGE_ORDER, LINE_KEY
from parcelwatch.operators.comparison import compare_to_baseline
from parcelwatch.operators.ordered import BucketedWindow, group_aggregate
from parcelwatch.plans import inputs
from parcelwatch.settings import DEFAULT_SETTINGS, Settings
from parcelwatch.sources import storage, tables
from parcelwatch.sources.baselines import read_baseline
from parcelwatch.sources.sinks import publish


def customer_package_notices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write a notice with the recipient and new tracking numbers for each order that gained packages.

    ``package_notices`` is partitioned by queue: notices go to ``queue=outbox``, or to ``queue=staff`` if the order has
    no usable email.
    """
    lines = inputs.live_lines(spark, data_dir)
    compared = compare_to_baseline(
        rollup.aggregate_order_facts(lines),
        read_baseline(spark, data_dir, settings.state_dir),
    )
    with storage.scratch_dir(spark, "notices") as scratch_dir:
        alerts = storage.materialize_if_large(
            detectors.detect(compared, detectors.MORE_PACKAGES, settings), scratch_dir
        )
        notices = packages.build_package_notices(
            lines, tables.scan_orders(spark, data_dir), alerts, settings
        )
        queued = notices.withColumn(
            "queue", F.when(F.isnull("recipient"), "staff").otherwise("outbox")
        )
        return publish(
            queued, output_dir, "package_notices", partition_by=["queue"]
        ).drop("queue")


def package_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's untruncated tracking list as one row per package, numbered "n of m"."""
    return packages.package_manifest(inputs.live_lines(spark, data_dir))


def tracking_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracking numbers that appeared on an order in the feed but are no longer on any of its active lines.

    A buyer given a stale number is tracking a parcel that will not arrive. ``replacement`` is the line's current
    tracking number (the minimum if there are several), or null if the line was canceled or has no valid number.
    """
    active_number = F.when(is_active(), valid_tracking_number())
    changes = tables.scan_changes(spark, data_dir).select(
        *LINE_KEY, *CHANGE_ORDER, active_number.alias("number")
    )
    line_window = BucketedWindow(LINE_KEY, ["number"], like=changes)
    numbers = line_window.collapse(
        changes,
        ["number"],
        F.max(F.struct(*CHANGE_ORDER, "number")).alias("last_shown"),
    )
    return (
        line_window.measure(numbers, latest=group_aggregate(F.col("last_shown"), F.max))
        .dropna(subset=["number"])
        .groupBy("order_id", F.col("number").alias("tracking_number"))
        .agg(
            F.min("latest.number").alias("replacement"),
            F.max("last_shown.updated_date_utc").alias("last_shown_at"),
            any_true(F.expr("latest.number = number")).alias("still_in_use"),
        )
        .filter("NOT still_in_use")
        .drop("still_in_use")
    )

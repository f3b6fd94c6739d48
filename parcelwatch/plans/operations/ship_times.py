"""Statistics on the time from line creation to shipment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.functions.lines import hours_to_ship
from parcelwatch.functions.times import week_start
from parcelwatch.operators.ordered import BucketedWindow, group_aggregate, sum_before
from parcelwatch.plans import inputs
from parcelwatch.settings import DEFAULT_SETTINGS, Settings
from parcelwatch.sources import storage

PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def ship_time_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute exact ship time percentiles and the share exceeding the warning period, per center and service level.

    Spark's exact ``percentile`` holds an entire group in one task's memory. This builds a histogram of ship times
    instead and uses cumulative counts to locate the values needed for each percentile.
    """
    group_keys = ["dc", "shipping_class"]
    lines = _read_shipped_lines(spark, data_dir).withColumn(
        "shipping_class", F.lower("shipping_class")
    )
    histogram = storage.materialize_if_large(
        lines.groupBy(*group_keys, "hours").agg(F.count("*").alias("lines"))
    )
    group_window = BucketedWindow(group_keys, ["hours"], like=histogram)
    cumulative = group_window.measure(
        histogram,
        before=sum_before(F.col("lines")),
        total=group_aggregate(F.col("lines")),
    )
    return cumulative.groupBy(*group_keys).agg(
        F.sum("lines").alias("line_count"),
        F.expr("sum(hours * lines) / sum(lines) AS mean_hours"),
        F.expr(
            f"sum(if(hours > {24 * settings.warning_days}, lines, 0)) / sum(lines) AS late_share"
        ),
        *(
            _interpolated_percentile(fraction).alias(name)
            for name, fraction in PERCENTILES.items()
        ),
    )


def approx_ship_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly ship time quantiles per center and carrier, in one pass with bounded memory."""
    weekly = _read_shipped_lines(spark, data_dir).groupBy(
        "dc",
        F.lower("shipping_carrier").alias("carrier"),
        week_start("created_date_utc").alias("week_start"),
    )
    quantiles = F.percentile_approx(
        "hours", list(PERCENTILES.values()), QUANTILE_ACCURACY
    )
    return weekly.agg(
        F.count("*").alias("line_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
    )


def _read_shipped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        inputs.clean_lines(spark, data_dir)
        .withColumn("hours", hours_to_ship())
        .dropna(subset=["hours"])
    )


def _interpolated_percentile(fraction: float) -> Column:
    """Return an aggregate that interpolates a group's n sorted values at zero-based index ``fraction * (n - 1)``."""
    position = fraction * (F.col("total") - 1)
    lower, upper = (
        F.max(F.when(F.col("before") <= round_fn(position), F.col("hours")))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))

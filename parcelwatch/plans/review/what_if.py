"""What-if analysis of the date-based detectors for other run dates or settings. Lines are aggregated only once."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.operators import rollup
from parcelwatch.operators.comparison import compare_to_baseline
from parcelwatch.operators.detectors import (
    FAILED,
    MORE_PACKAGES,
    NEWLY_FAILED,
    UNSHIPPED,
    Run,
)
from parcelwatch.plans import inputs
from parcelwatch.settings import DEFAULT_SETTINGS, Settings
from parcelwatch.sources.baselines import read_baseline

SWEPT_DETECTORS = (MORE_PACKAGES, UNSHIPPED, FAILED, NEWLY_FAILED)


def unshipped_week_outlook(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = 7,
) -> DataFrame:
    """Forecast which orders get an unshipped warning on each upcoming run day, assuming no further shipments."""
    run_days = F.sequence(
        F.lit(settings.run_day), F.lit(settings.run_day + timedelta(days=days - 1))
    )
    return (
        rollup.aggregate_order_facts(inputs.live_lines(spark, data_dir))
        .withColumn("run_day", F.explode(run_days))
        .filter(UNSHIPPED.test(Run.of(settings, day=F.col("run_day"))))
        .select("run_day", "order_id", "created_date_utc_min")
        .withColumn("age_days", F.datediff("run_day", "created_date_utc_min"))
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    lookbacks: Sequence[int] = (7, 14, 30, 60, 90),
    warnings: Sequence[int] = (1, 2, 3, 5, 7),
) -> DataFrame:
    """Count the orders each date-based detector would flag for every combination of lookback and warning days."""
    orders = rollup.aggregate_order_facts(inputs.live_lines(spark, data_dir))
    compared = compare_to_baseline(
        orders, read_baseline(spark, data_dir, settings.state_dir)
    )
    # Evaluate orders with identical detector inputs once. A zero-count cohort guarantees a row for every combination.
    cohorts = compared.groupBy(
        "created_date_utc_min",
        "tracking_number_count",
        "tracking_number_count_existing",
        "has_failure",
        "had_failure",
    ).count()
    cohorts = cohorts.unionByName(
        spark.sql("SELECT 0L AS count"), allowMissingColumns=True
    )

    run = Run.of(
        settings,
        lookback_days=F.col("lookback_days"),
        warning_days=F.col("warning_days"),
    )
    alert_counts = (
        F.sum(F.when(d.test(run), F.col("count")).otherwise(0)).alias(d.name)
        for d in SWEPT_DETECTORS
    )
    return (
        cohorts.withColumn("lookback_days", F.explode(F.lit(sorted(set(lookbacks)))))
        .withColumn("warning_days", F.explode(F.lit(sorted(set(warnings)))))
        .groupBy("lookback_days", "warning_days")
        .agg(*alert_counts)
    )

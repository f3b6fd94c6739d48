"""Rebuild historical alerts from the change feed, using only the data available at the time of each run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelwatch.functions.times import WEEKEND_GRACE_DAYS, day_of
from parcelwatch.operators import detectors
from parcelwatch.operators.schedule import (
    ScheduledRun,
    build_order_spans,
    build_order_states,
    read_schedule,
    order_runs_window,
    with_previous_run,
)
from parcelwatch.settings import DEFAULT_SETTINGS, Settings
from parcelwatch.sources import schemas, sinks, storage, tables

ALERT_HISTORY = StructType([*schemas.MONITOR_RUNS, *schemas.DATED_ALERT])
BACKFILLED_DETECTORS = (detectors.MORE_PACKAGES, detectors.UNSHIPPED, detectors.FAILED)


def alert_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    run_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Backfill the dated alerts of past runs in one pass, and return the full stored history.

    The history is partitioned by run and detector. With ``run_ids``, only those runs are rebuilt.
    """
    path = f"{storage.output_root(spark, output_dir)}/alert_history"
    schedule = read_schedule(tables.scan_runs(spark, data_dir))
    run_indices = {
        i for i, run in enumerate(schedule) if run_ids is None or run.run_id in run_ids
    }
    if run_indices:
        backfill_run_ids = [schedule[i].run_id for i in run_indices]
        runs_with_baselines = [
            run
            for i, run in enumerate(schedule)
            if i in run_indices or i + 1 in run_indices
        ]
        states = _build_recent_order_states(
            spark, data_dir, runs_with_baselines, BACKFILLED_DETECTORS, settings
        )
        compared = with_previous_run(states).filter(
            F.col("run_id").isin(backfill_run_ids)
        )
        alerts = detectors.generate_alerts(
            compared,
            BACKFILLED_DETECTORS,
            detectors.Run.of(settings, day=day_of("as_of")),
        )
        sinks.replace_partitions(
            alerts.select(ALERT_HISTORY.names),
            path,
            "run_id",
            backfill_run_ids,
            "detector",
        )
    return sinks.read_table(spark, path, ALERT_HISTORY)


def unshipped_alert_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each unshipped alert's outcome and the number of consecutive weekday runs that raised it."""
    schedule = read_schedule(tables.scan_runs(spark, data_dir))
    weekday_runs = [
        run for run in schedule if run.as_of.weekday() < len(WEEKEND_GRACE_DAYS)
    ]
    states = _build_recent_order_states(
        spark, data_dir, weekday_runs, [detectors.UNSHIPPED], settings
    )
    tracking_count = F.col("tracking_number_count")
    outcome = (
        F.when(tracking_count.isNull(), "canceled")
        .when(tracking_count > 0, "shipped")
        .otherwise("out_of_window")
    )
    flagged = states.withColumn(
        "outcome", F.lead(outcome, default="open").over(order_runs_window())
    ).filter(detectors.UNSHIPPED.test(detectors.Run.of(settings, day=day_of("as_of"))))
    # Gaps and islands: run_no minus the row number is constant across consecutive flagged runs.
    episodes = flagged.withColumn(
        "episode", F.col("run_no") - F.row_number().over(order_runs_window())
    )
    return (
        episodes.groupBy("order_id", "episode")
        .agg(
            F.min_by("run_id", "run_no").alias("first_run_id"),
            F.max_by("run_id", "run_no").alias("last_run_id"),
            F.count("*").alias("run_count"),
            F.max_by("outcome", "run_no").alias("outcome"),
        )
        .drop("episode")
    )


def _build_recent_order_states(
    spark: SparkSession,
    data_dir: str,
    schedule: Sequence[ScheduledRun],
    selected_detectors: Sequence[detectors.Detector],
    settings: Settings,
) -> DataFrame:
    """Build per-run order states, limited to the lookback window of the selected detectors."""
    spans = build_order_spans(tables.scan_changes(spark, data_dir), schedule)
    return build_order_states(
        spans, schedule, detectors.max_age_days(selected_detectors, settings)
    )

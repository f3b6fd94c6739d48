"""The full batch run."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.operators import rollup
from parcelwatch.operators.detectors import (
    MONITOR_DETECTORS,
    Detector,
    Run,
    generate_alerts,
)
from parcelwatch.operators.order_key import with_order_key
from parcelwatch.plans import inputs
from parcelwatch.plans.monitor.publishing import publish_alerts, publish_catalog_alerts
from parcelwatch.settings import DEFAULT_SETTINGS, Settings
from parcelwatch.sources import schemas, storage, tables
from parcelwatch.sources.baselines import get_baseline_store, read_baseline


def run_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: Settings,
    detectors: Sequence[Detector] = MONITOR_DETECTORS,
) -> DataFrame:
    """Clean, roll up, enrich and compare, then overwrite one alert table per detector under ``alerts``.

    With ``catalog:<database>`` as the output location, the tables are named ``alert_<detector>``. The baseline is
    not modified. Returns the union of the written tables, with a ``detector`` column.
    """
    alerts = generate_alerts(
        inputs.build_full_comparison(spark, data_dir, settings),
        detectors,
        Run.of(settings),
    )
    if storage.is_catalog(output_dir):
        return publish_catalog_alerts(alerts, detectors, schemas.COMPARISON, output_dir)
    return publish_alerts(
        alerts,
        detectors,
        schemas.COMPARISON,
        f"{storage.output_root(spark, output_dir)}/alerts",
    )


@contextmanager
def saving_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: Settings,
    detectors: Sequence[Detector] = MONITOR_DETECTORS,
) -> Iterator[DataFrame]:
    """Publish and yield a full run's alerts, then commit its rollup as the baseline if the ``with`` block succeeds.

    The rollup is staged first and the detectors read the staged copy, so a package that arrives mid-run is reported by
    the next run. Such alerts are raised only once, so with directory output each run writes its own partition under
    ``alert_runs``. State is stored in ``settings.state_dir``, falling back to ``output_dir``.
    """
    state_dir = settings.state_dir or output_dir
    store = get_baseline_store(spark, state_dir)
    baseline = read_baseline(spark, data_dir, state_dir)
    version = store.next_version()
    lines = inputs.clean_lines(spark, data_dir)
    orders = with_order_key(
        store.stage_with_packages(rollup.rollup_orders(lines, settings), lines, version)
    )
    comparison = inputs.compare_and_enrich(
        orders, baseline, tables.scan_orders(spark, data_dir), settings
    )
    alerts = generate_alerts(comparison, detectors, Run.of(settings))
    if storage.is_catalog(output_dir):
        yield publish_catalog_alerts(alerts, detectors, schemas.COMPARISON, output_dir)
    else:
        partition_path = f"{storage.output_root(spark, output_dir)}/alert_runs/run_day={settings.run_day.isoformat()}"
        yield publish_alerts(
            alerts,
            detectors,
            schemas.COMPARISON,
            f"{partition_path}/baseline_version={version}",
        )
    store.commit(version)


def monitor_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    save_baseline: bool = False,
) -> DataFrame:
    """Publish the six alert tables, and return each alert with its counts, buyer and destination.

    With ``save_baseline``, the same rollup that the detectors evaluated is then committed as the baseline.
    """
    if not save_baseline:
        return list_alerts(run_monitor(spark, data_dir, output_dir, settings))
    with saving_run(spark, data_dir, output_dir, settings) as alerts:
        return list_alerts(alerts)


def list_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.select(
        "detector",
        "order_id",
        "created_date_utc_min",
        "tracking_number_count",
        "tracking_number_count_existing",
        "buyer_email_address",
        "shipping_address_line1",
        "shipping_country",
    )


def monitor_run_legacy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the six alert tables in legacy mode, and return each alert with the columns that the mode affects."""
    return run_monitor(
        spark, data_dir, output_dir, replace(settings, legacy=True)
    ).select(
        "detector",
        "order_id",
        "tracking_number_count",
        "external_fulfillment_status_list",
        "dc_list",
        "order_tags",
        "checkout_status",
        "shipping_address_line1",
        "shipping_postal_code",
    )


def legacy_parity_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the alert row counts, per detector and order, that differ between legacy and standard mode.

    Nothing is published, so only the few columns that the detectors evaluate are read.
    """

    def build_alerts(legacy: bool) -> DataFrame:
        run_settings = replace(settings, legacy=legacy)
        alerts = generate_alerts(
            inputs.build_full_comparison(spark, data_dir, run_settings),
            MONITOR_DETECTORS,
            Run.of(run_settings),
        )
        return alerts.select("detector", "order_id", F.lit(legacy).alias("legacy"))

    return (
        build_alerts(legacy=True)
        .union(build_alerts(legacy=False))
        .groupBy("detector", "order_id")
        .agg(
            F.count_if("legacy").alias("legacy_rows"),
            F.count_if(~F.col("legacy")).alias("standard_rows"),
        )
        .filter("legacy_rows != standard_rows")
    )

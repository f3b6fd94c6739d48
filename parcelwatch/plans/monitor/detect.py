"""Single-detector jobs. Each overwrites its own alert table, which includes all comparison columns."""

from pyspark.sql import DataFrame, SparkSession

from parcelwatch.operators import detectors
from parcelwatch.operators.sorting import sort_alerts
from parcelwatch.plans import inputs
from parcelwatch.plans.monitor.publishing import alert_table_path, alert_table_name
from parcelwatch.settings import DEFAULT_SETTINGS, Settings
from parcelwatch.sources import schemas, sinks, storage


def detect_more_packages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Flag recent orders that had a package at the last run and now have more, so the customer can be notified."""
    return sort_alerts(
        run_detector(spark, data_dir, output_dir, settings, detectors.MORE_PACKAGES)
    )


def detect_unshipped(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Flag recent orders that still have no tracking number after the warning period, allowing for weekends."""
    return run_detector(spark, data_dir, output_dir, settings, detectors.UNSHIPPED)


def detect_failed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Flag orders created within the warning period for which a warehouse reports a failure."""
    return run_detector(spark, data_dir, output_dir, settings, detectors.FAILED)


def detect_newly_failed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Flag failed orders that were present in the previous run without a failure."""
    return run_detector(spark, data_dir, output_dir, settings, detectors.NEWLY_FAILED)


def detect_international(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Orders of any age that ship outside the United States."""
    return run_detector(spark, data_dir, output_dir, settings, detectors.INTERNATIONAL)


def detect_po_box(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Flag orders of any age that are addressed to a post office box."""
    return run_detector(spark, data_dir, output_dir, settings, detectors.PO_BOX)


def detect_in_house(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Flag orders of any age with a line assigned to the seller's own distribution center."""
    return run_detector(spark, data_dir, output_dir, settings, detectors.IN_HOUSE)


def run_detector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: Settings,
    detector: detectors.Detector,
) -> DataFrame:
    """Overwrite one detector's table at the location a full run uses, and return the written table."""
    with storage.scratch_dir(spark, detector.name) as scratch_dir:
        comparison = inputs.build_full_comparison(
            spark, data_dir, settings, detector, scratch_dir
        )
        alerts = detectors.detect(comparison, detector, settings).select(
            schemas.COMPARISON.names
        )
        if storage.is_catalog(output_dir):
            return sinks.publish(alerts, output_dir, alert_table_name(detector))
        return sinks.replace_table(
            alerts,
            alert_table_path(
                f"{storage.output_root(spark, output_dir)}/alerts", detector
            ),
        )

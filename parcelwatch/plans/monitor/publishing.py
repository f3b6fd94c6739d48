"""Locate and write alert tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelwatch.operators.detectors import Detector
from parcelwatch.sources import sinks, storage
from parcelwatch.sources.tables import empty_table


def alert_table_path(path: str, detector: Detector) -> str:
    """Return a detector's table path. Partitioning by audience allows separate access to customer and staff tables."""
    return f"{path}/audience={detector.audience}/detector={detector.name}"


def alert_table_name(detector: Detector) -> str:
    """Return a detector's table name in the catalog."""
    return f"alert_{detector.name}"


def publish_alerts(
    alerts: DataFrame, detectors: Sequence[Detector], schema: StructType, path: str
) -> DataFrame:
    """Overwrite the alert tables under ``path`` with one table per detector, and return all written alerts.

    A single partitioned write populates every table, so the upstream comparison is computed once without caching. A
    detector with no alerts gets an empty table, which signals to consumers that the run took place.
    """
    audience_map = F.create_map(
        *(
            F.lit(item)
            for detector in detectors
            for item in (detector.name, detector.audience)
        )
    )
    routed = alerts.select(
        audience_map[F.col("detector")].alias("audience"), "detector", *schema.names
    )
    published = sinks.replace_table(routed, path, partition_by=["audience", "detector"])
    spark = alerts.sparkSession
    for detector in detectors:
        if not storage.exists(spark, alert_table_path(path, detector)):
            empty_table(spark, schema).write.parquet(alert_table_path(path, detector))
    return published.drop("audience")


def publish_catalog_alerts(
    alerts: DataFrame, detectors: Sequence[Detector], schema: StructType, database: str
) -> DataFrame:
    """Publish alerts like ``publish_alerts``, but to ``catalog:<database>``, leaving its other tables unchanged.

    All alerts are staged before the first table is overwritten, so a run that fails on its inputs changes nothing.
    """
    with storage.scratch_dir(alerts.sparkSession, "alerts") as scratch_dir:
        staged = publish_alerts(alerts, detectors, schema, f"{scratch_dir}/staged")
        published = []
        for detector in detectors:
            detector_alerts = staged.filter(F.col("detector") == detector.name).drop(
                "detector"
            )
            table = sinks.publish(detector_alerts, database, alert_table_name(detector))
            published.append(table.select(F.lit(detector.name).alias("detector"), "*"))
    return reduce(DataFrame.unionByName, published)

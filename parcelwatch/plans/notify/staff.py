"""Staff worklists and reports built from a run's alerts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwatch.functions.aggregates import sum_money
from parcelwatch.operators.detectors import MONITOR_DETECTORS, STAFF
from parcelwatch.operators.order_key import ORDER_KEY, with_order_key
from parcelwatch.plans import inputs
from parcelwatch.settings import DEFAULT_SETTINGS, Settings
from parcelwatch.sources import schemas, storage
from parcelwatch.sources.sinks import publish
from parcelwatch.sources.versioned import VersionedTable, VersionExistsError

STAFF_DETECTORS = tuple(
    detector for detector in MONITOR_DETECTORS if detector.audience == STAFF
)
ALERT_LEDGER = schemas.DATED_ALERT[:3]

# Hashes are counted in 65,536 bands, which bounds the broadcast size per detector.
_BAND_BITS = 16


def staff_worklist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write one row per flagged order, with a boolean column for each of the five staff detectors."""
    worklist = inputs.find_flagged_orders(
        spark, data_dir, settings, STAFF_DETECTORS
    ).select(
        "order_id",
        "created_date_utc_min",
        *(
            F.array_contains("detectors", detector.name).alias(detector.name)
            for detector in STAFF_DETECTORS
        ),
        F.size("detectors").alias("alert_count"),
    )
    return publish(worklist, output_dir, "staff_worklist")


def first_time_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return staff alerts deduplicated against earlier runs, since detectors re-emit their alerts on every run.

    Each run appends its new alerts to ``alert_ledger``, and a rerun returns the same rows. Only alerts in the
    ledger are suppressed, so the first run reports all historical alerts unless ``seed_alert_ledger`` ran first.
    """
    ledger = _get_alert_ledger(spark, output_dir)
    version = int(settings.as_of.strftime("%Y%m%d%H%M%S"))
    if not ledger.has(version):
        alerts = with_order_key(_build_staff_alerts(spark, data_dir, settings))
        known_alerts = ledger.read(*ledger.versions())
        ledger.save(
            alerts.join(with_order_key(known_alerts), [*ORDER_KEY, "detector"], "anti"),
            version,
        )
    return ledger.read(version)


def seed_alert_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Initialize the ledger with the current staff alerts, so that only later alerts are reported as new."""
    ledger = _get_alert_ledger(spark, output_dir)
    if ledger.versions():
        raise VersionExistsError(f"{ledger.path} is already in use")
    return ledger.read(ledger.save(_build_staff_alerts(spark, data_dir, settings)))


def alert_value_by_site(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate flagged order counts and value by detector and sales channel, without double counting in totals."""
    header_aggregates = [
        F.min(F.lower("site_name")).alias("site"),
        F.max("total_price").alias("value"),
    ]
    orders = inputs.find_flagged_orders(
        spark, data_dir, settings, header_aggregates=header_aggregates
    ).dropna(subset=["order_id"])
    # Emit one row per order and detector, plus a null-detector row for the totals across all detectors.
    exploded = orders.withColumn(
        "detector", F.explode(F.array_append("detectors", F.lit(None).cast("string")))
    )
    totals = exploded.groupingSets(
        [("detector", "site"), ("detector",)], "detector", "site"
    ).agg(
        (F.grouping("site") == 0).alias("by_site"),
        F.count("*").alias("order_count"),
        sum_money("value").alias("total_value"),
    )
    level_expr = "if(detector IS NULL, if(by_site, 'site', 'all'), if(by_site, 'detector_site', 'detector')) AS level"
    return totals.selectExpr(
        level_expr, "detector", "site", "order_count", "total_value"
    )


def alert_review_sample(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    sample_size: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Sample flagged orders for manual review, stratified by detector, with a sampling weight for each order.

    Selecting the lowest hashes makes the sample independent of row order and file layout. Only the hash bands
    that overlap the sample are ranked, so no single task receives a detector's entire population.
    """
    flagged = inputs.find_flagged_orders(spark, data_dir, settings).dropna(
        subset=["order_id"]
    )
    population = storage.materialize(
        flagged.select(F.explode("detectors").alias("detector"), "order_id")
    )
    hashed = population.withColumn(
        "hash", F.xxhash64(F.lit(seed), "detector", "order_id")
    )
    banded = hashed.withColumn("band", F.shiftright("hash", 64 - _BAND_BITS))
    detector_window = Window.partitionBy("detector")
    band_counts = (
        banded.groupBy("detector", "band")
        .count()
        .withColumns(
            {
                "before": F.sum("count").over(detector_window.orderBy("band"))
                - F.col("count"),
                "population_size": F.sum("count").over(detector_window),
            }
        )
    )
    candidates = banded.join(
        F.broadcast(band_counts.filter(F.col("before") < sample_size)),
        ["detector", "band"],
    )
    ranked = candidates.withColumn(
        "draw", F.row_number().over(detector_window.orderBy("hash"))
    )
    return ranked.filter(F.col("draw") <= sample_size).selectExpr(
        "detector",
        "order_id",
        "population_size",
        f"population_size / least(population_size, {sample_size}) AS weight",
    )


def _get_alert_ledger(spark: SparkSession, output_dir: str | None) -> VersionedTable:
    return VersionedTable(
        spark, f"{storage.output_root(spark, output_dir)}/alert_ledger", ALERT_LEDGER
    )


def _build_staff_alerts(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    flagged = inputs.find_flagged_orders(spark, data_dir, settings, STAFF_DETECTORS)
    return flagged.withColumn("detector", F.explode("detectors")).select(
        ALERT_LEDGER.names
    )

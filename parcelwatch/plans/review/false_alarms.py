"""Reports on alerts that match the detector rules but may be false positives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.functions.headers import is_international
from parcelwatch.functions.lines import created_on_or_after, valid_tracking_number
from parcelwatch.operators import detectors, rollup
from parcelwatch.operators.cleaning import key_by_order_id
from parcelwatch.operators.comparison import compare_to_baseline
from parcelwatch.operators.skew import join_many_to_one
from parcelwatch.plans import inputs
from parcelwatch.settings import DEFAULT_SETTINGS, Settings
from parcelwatch.sources import tables
from parcelwatch.sources.baselines import read_baseline

# Domestic country names, lowercased and stripped of all characters outside a-z.
NORMALIZED_DOMESTIC_COUNTRIES = ("us", "usa", "unitedstates", "unitedstatesofamerica")


def doubtful_package_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag more-packages alerts that may be caused solely by blank, placeholder or duplicate tracking numbers."""
    # Only recent orders can trigger an alert, so keep the tracking numbers of older lines out of the shuffle.
    is_recent = created_on_or_after(
        detectors.get_earliest_order_date([detectors.MORE_PACKAGES], settings)
    )
    lines = inputs.live_lines(spark, data_dir).withColumn(
        "package", F.when(is_recent, valid_tracking_number())
    )
    orders = rollup.aggregate_order_facts(
        lines,
        F.count("package").alias("real_lines"),
        F.count_distinct("package").alias("package_count"),
    )
    compared = compare_to_baseline(
        orders, read_baseline(spark, data_dir, settings.state_dir)
    )
    return detectors.detect(compared, detectors.MORE_PACKAGES, settings).selectExpr(
        "order_id",
        "tracking_number_count",
        "tracking_number_count_existing",
        "tracking_number_count - real_lines AS placeholder_lines",
        "real_lines - package_count AS repeat_lines",
        "package_count",
        "package_count <= tracking_number_count_existing AS doubtful",
    )


def country_spellings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count monitored orders by country spelling, marking which are flagged international and which look domestic."""
    headers = key_by_order_id(tables.scan_orders(spark, data_dir)).select(
        "order_id",
        F.lower("shipping_country").alias("country"),
        is_international(settings).alias("flagged"),
    )
    monitored_ids = inputs.live_lines(spark, data_dir).select("order_id").distinct()
    looks_domestic = F.regexp_replace("country", "[^a-z]", "").isin(
        *NORMALIZED_DOMESTIC_COUNTRIES
    )
    return (
        join_many_to_one(headers, monitored_ids, ["order_id"], "semi")
        .groupBy("country", "flagged")
        .agg(
            F.count("*").alias("header_count"),
            F.count_distinct("order_id").alias("order_count"),
        )
        .select(
            "country",
            "header_count",
            "order_count",
            "flagged",
            looks_domestic.alias("looks_domestic"),
        )
        .fillna(False)
    )

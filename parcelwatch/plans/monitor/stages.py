"""Materialize intermediate pipeline stages for analysis and debugging. A regular run does not persist them."""

from pyspark.sql import DataFrame, SparkSession

from parcelwatch.operators import cleaning, comparison, rollup
from parcelwatch.operators.conforming import extend_schema
from parcelwatch.plans import inputs
from parcelwatch.settings import DEFAULT_SETTINGS, Settings
from parcelwatch.sources import schemas, tables
from parcelwatch.sources.sinks import publish


def clean_fulfillments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write non-canceled shipment lines with their distribution center names."""
    return publish(
        inputs.clean_lines(spark, data_dir), output_dir, "clean_fulfillments"
    )


def clean_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order headers, filling missing notes, tags, payment details and companies with empty strings."""
    return publish(
        cleaning.clean_orders(tables.scan_orders(spark, data_dir)),
        output_dir,
        "clean_orders",
    )


def rollup_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per order: its earliest date, tracking count and five comma-separated lists of line values."""
    orders = rollup.rollup_orders(inputs.clean_lines(spark, data_dir))
    return publish(orders.select(schemas.ROLLUP.names), output_dir, "order_rollup")


def order_list_pages(
    spark: SparkSession, data_dir: str, lines_per_page: int = 100
) -> DataFrame:
    """Return the rollup's five lists without truncation, paginating orders with many lines."""
    return rollup.paginate_lists(inputs.clean_lines(spark, data_dir), lines_per_page)


def enrich_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each order's rollup enriched with the buyer, payment and address data from its header."""
    orders = rollup.rollup_orders(inputs.clean_lines(spark, data_dir))
    enriched = comparison.enrich_orders(orders, tables.scan_orders(spark, data_dir))
    return publish(
        extend_schema(enriched, schemas.ENRICHED), output_dir, "enriched_orders"
    )


def compare_to_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the detectors' input table: each order's current state joined to its baseline state."""
    compared = inputs.build_full_comparison(spark, data_dir, settings)
    return publish(
        extend_schema(compared, schemas.COMPARISON), output_dir, "order_comparison"
    )


def summarize_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each order's tracked lines: their count, tracking numbers, statuses and carriers."""
    return rollup.summarize_tracked(inputs.live_lines(spark, data_dir))


def annotate_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each cleaned line with its order's tracked count and lists, to reconcile a summary with its lines."""
    return publish(
        rollup.annotate_lines(inputs.clean_lines(spark, data_dir)),
        output_dir,
        "annotated_lines",
    )

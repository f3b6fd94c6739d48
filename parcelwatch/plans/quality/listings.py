"""Sorted listings of the full input tables, for browsing and export."""

from pyspark.sql import DataFrame, SparkSession

from parcelwatch.operators.sorting import rank_descending, rank_by_recency
from parcelwatch.sources import tables
from parcelwatch.sources.sinks import publish


def recently_updated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw fulfillment lines with their global rank, most recently updated first."""
    return rank_by_recency(tables.scan_fulfillments(spark, data_dir))


def orders_newest_first(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all order headers sorted by ID descending. Reading the files in name order preserves the sort."""
    ranked = rank_descending(tables.scan_orders(spark, data_dir), "id", "id_rank")
    publish(ranked, output_dir, "orders_newest_first")
    # Spark orders input files by size, not name, so return the sorted DataFrame instead of re-reading the output.
    return ranked

"""Readers for the input tables.

``data_dir`` is either a directory that contains each table as ``<name>.parquet`` (a file or a directory of files), or
``catalog:<database>`` for tables registered in Spark's catalog.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelwatch.functions.arrays import array_literal
from parcelwatch.sources import schemas, storage


class MissingColumnsError(ValueError):
    """Raised when an input table is missing columns declared in its schema."""


def scan_fulfillments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw shipment lines, many per order."""
    return scan(spark, data_dir, "fulfillments", schemas.FULFILLMENTS)


def scan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order headers. Ids may be duplicated or null."""
    return scan(spark, data_dir, "order_headers", schemas.ORDER_HEADERS)


def scan_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order snapshot from a previous run, or return an empty DataFrame if there is none."""
    if not has_table(spark, data_dir, "order_baseline"):
        return empty_table(spark, schemas.ORDER_BASELINE)
    return scan(spark, data_dir, "order_baseline", schemas.ORDER_BASELINE)


def scan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shipment line change feed. Changes may be duplicated, late or out of order."""
    return scan(spark, data_dir, "fulfillment_changes", schemas.FULFILLMENT_CHANGES)


def scan_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw text exports of order headers."""
    return scan(spark, data_dir, "order_exports", schemas.ORDER_EXPORTS)


def scan_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table that maps distribution center codes to names."""
    return scan(spark, data_dir, "distribution_centers", schemas.DISTRIBUTION_CENTERS)


def scan_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monitor's run schedule."""
    return scan(spark, data_dir, "monitor_runs", schemas.MONITOR_RUNS)


def scan_phrase_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staff-defined phrase detector rules."""
    return scan(spark, data_dir, "phrase_rules", schemas.PHRASE_RULES)


def scan(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a table with its declared schema, raising ``MissingColumnsError`` if a column is missing.

    The Parquet reader would otherwise fill a missing column with nulls, which would silently disable a detector.
    """
    df = scan_as_stored(spark, data_dir, name)
    require_columns(df, schema.names, name)
    df = df.select(schema.names)
    if df.schema.simpleString() == schema.simpleString():
        return df
    if storage.is_catalog(data_dir):
        return df.to(schema)
    return spark.read.schema(schema).parquet(_table_path(data_dir, name))


def scan_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, without validation."""
    read = spark.table if storage.is_catalog(data_dir) else spark.read.parquet
    return read(_table_path(data_dir, name))


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    if storage.is_catalog(data_dir):
        return spark.catalog.tableExists(_table_path(data_dir, name))
    return storage.exists(spark, _table_path(data_dir, name))


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    actual_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in required_columns if name.lower() not in actual_columns
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"{table_name} lacks the column(s) {', '.join(missing_columns)}"
        )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty, so it can eliminate joins against it."""
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def constant_table(
    spark: SparkSession, rows: Sequence[dict], schema: StructType
) -> DataFrame:
    """Build a small DataFrame from literal rows, so that reading it requires no Python worker."""
    return spark.range(1, numPartitions=1).select(F.inline(array_literal(rows, schema)))


def _table_path(data_dir: str, name: str) -> str:
    if storage.is_catalog(data_dir):
        return storage.catalog_table(data_dir, name)
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"

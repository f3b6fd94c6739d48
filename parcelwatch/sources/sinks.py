"""Writers for result tables, which a rerun can always rebuild. See ``versioned`` for durable state."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelwatch.sources import storage
from parcelwatch.sources.tables import empty_table


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire Parquet table at ``path`` and read it back."""
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def publish(
    df: DataFrame, output_dir: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table ``name`` in a job's output directory or ``catalog:<database>`` and read it back."""
    if storage.is_catalog(output_dir):
        table = storage.catalog_table(output_dir, name)
        df.write.saveAsTable(table, "parquet", "overwrite", list(partition_by) or None)
        return df.sparkSession.table(table).select(df.columns)
    return replace_table(
        df, f"{storage.output_root(df.sparkSession, output_dir)}/{name}", partition_by
    )


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_col: str,
    values: Iterable,
    subpartition_col: str,
) -> None:
    """Overwrite the partitions where ``partition_col`` is in ``values``, leaving other partitions unchanged.

    Spark's dynamic overwrite skips partitions that receive no new rows, so those are emptied in a second step.
    """
    spark = df.sparkSession
    file_pattern = f"{path}/{partition_col}={{{','.join(map(str, values))}}}/{subpartition_col}=*/*.parquet"
    existing_files = set(storage.glob_paths(spark, file_pattern))
    if storage.is_small(df):
        # Rebalancing would leave a single task to write all of the many small files.
        df = df.repartition(
            spark.sparkContext.defaultParallelism, partition_col, subpartition_col
        )
    else:
        df = df.hint("rebalance", partition_col, subpartition_col)
    writer = df.write.partitionBy(partition_col, subpartition_col)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    stale_files = (
        existing_files.intersection(storage.glob_paths(spark, file_pattern))
        if existing_files
        else ()
    )
    for partition_dir in {file.rpartition("/")[0] for file in stale_files}:
        df.drop(partition_col, subpartition_col).limit(0).write.mode(
            "overwrite"
        ).parquet(partition_dir)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by this module, in schema column order. Return an empty DataFrame if it does not exist."""
    if not storage.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)

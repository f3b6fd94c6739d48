"""Spark helpers for the operators: code distribution, size-bounded batches, materialization and row ids."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelwatch.llm.arrays import sizes_to_offsets
from parcelwatch.session import configured, get_shuffle_partitions
from parcelwatch.sources import storage

# Texts are processed in slices of about this size, which bounds the memory used by intermediate arrays.
SLICE_BYTES = 2 << 20

# Buckets are hash-partitioned, so several per partition are needed to balance the load.
BUCKETS_PER_PARTITION = 4

_ARCHIVE = "parcelwatch-code.zip"
_STEP_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Split skewed partitions in every join, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffle files are no longer needed once a step is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once, so that it only has to be installed where the job is submitted."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    location = f"{storage.new_work_dir(spark, 'code')}/{_ARCHIVE}"
    storage.write_bytes(spark, location, buffer.getvalue())
    spark.sparkContext.addPyFile(location)


def store(rows: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage and read it back, so that it is computed only once."""
    with configured(rows.sparkSession, _STEP_SETTINGS):
        return storage.materialize(rows, output_dir)


def write_arrays(spark: SparkSession, location: str, **arrays) -> None:
    """Write a model's arrays and scalars to a compressed ``.npz`` file. Fails if the file already exists."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    storage.write_bytes(spark, location, buffer.getvalue())


def read_arrays(spark: SparkSession, location: str) -> dict[str, np.ndarray]:
    return dict(
        np.load(io.BytesIO(storage.read_bytes(spark, location)), allow_pickle=False)
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a table if it has so few row groups that most cores would be idle. Rows are unchanged.

    Processing text costs far more than shuffling it. A table that keeps half the cores busy is not shuffled.
    """
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        storage.get_size_on_disk(df) // SLICE_BYTES,
    )
    if 2 * len(df.inputFiles()) >= n_partitions or not (
        stats := storage.get_parquet_stats(df)
    ):
        return df
    return (
        df.repartition(n_partitions) if 0 < 2 * stats.row_groups < n_partitions else df
    )


def bucket_count(spark: SparkSession, items: int, items_per_bucket: int) -> int:
    """Return the number of buckets needed to stay within ``items_per_bucket`` and use every shuffle partition."""
    return max(
        -(-items // items_per_bucket),
        BUCKETS_PER_PARTITION * get_shuffle_partitions(spark),
    )


def sample_by_hash(rows: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Sample the ``size`` rows with the lowest 64-bit hashes, regardless of row order.

    Rows are prefiltered to about twice the sample size; otherwise every task would emit a full sample of its own.
    """
    fraction = (2 * size + 100) / max(rows.count(), 1)
    return (
        rows.filter(hash_col < (fraction - 0.5) * 2.0**64).orderBy(hash_col).limit(size)
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_row_ids(rows: DataFrame, key: Column) -> tuple[DataFrame, str]:
    """Add a unique numeric row id that is stable across reads. Return the DataFrame and the new column's name.

    Uses ``key`` if it is unique and non-null. Otherwise ids are generated and the result is materialized.
    """
    id_col = unique_column_name(rows, "row_id")
    keyed = rows.withColumn(id_col, key.try_cast("long"))
    if keyed.select(F.count("*") == F.count_distinct(id_col)).first()[0]:
        return keyed, id_col
    return store(rows.withColumn(id_col, F.monotonically_increasing_id())), id_col


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    name = unique_column_name(rows, "fields")
    rows = rows.withColumn(name, struct)
    return rows.withColumns(
        {field: F.col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def sanitize_text(column: str | Column = "text") -> Column:
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def sliced_udf(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    result: str,
    slice_bytes: int = SLICE_BYTES,
):
    """Create an Arrow UDF that calls ``function`` on slices bounded by the byte size of the first input column."""
    distribute_package(spark)

    def apply_in_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in _slice_by_bytes(columns[0], slice_bytes):
                yield function(*(column[row_slice] for column in columns))

    # The UDF is deterministic, but is marked otherwise so the optimizer won't re-evaluate it for each filter on it.
    return F.arrow_udf(apply_in_slices, result).asNondeterministic()


def map_texts(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of rows, bounded by the byte size of ``text``, to a dict of output columns of any row count."""

    def apply_in_slices(batch: pa.RecordBatch) -> Iterator[dict]:
        return (
            function(batch[row_slice])
            for row_slice in _slice_by_bytes(batch["text"], slice_bytes)
        )

    return map_batches(
        rows.withColumn("text", sanitize_text()), apply_in_slices, schema
    )


def map_batches(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    """Map each Arrow batch to zero or more output batches, each a dict of columns keyed by name."""
    distribute_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return rows.mapInArrow(
        lambda batches: (
            pa.record_batch(columns, arrow_schema)
            for batch in batches
            for columns in function(batch)
        ),
        schema,
    )


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but ``function`` receives an iterator over all batches in a partition."""
    distribute_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return rows.mapInArrow(
        lambda batches: (
            pa.record_batch(columns, arrow_schema) for columns in function(batches)
        ),
        schema,
    )


def map_groups(
    rows: DataFrame, keys: list[str], function: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Map each group to a dict of output columns of any row count. The caller must ensure groups fit in memory."""
    distribute_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.table(function(group), arrow_schema), schema
    )


def _slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    if pa.types.is_list(values.type):
        sizes = (
            pc.list_value_length(values).fill_null(0).to_numpy()
            * values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(values):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop

"""File and directory utilities for any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import unquote

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
CATALOG_PREFIX = "catalog:"

# A DataFrame with inputs within these limits is safe to broadcast and too small for skew to matter. Size on disk alone
# is unreliable, since Parquet can compress millions of rows, or copies of a long string, into a few kilobytes.
SMALL_BYTES = 8 * 1024 * 1024
SMALL_MAX_DECODED_BYTES = 64 * 1024 * 1024
SMALL_ROWS = 1_000_000
SMALL_MAX_FILES = 256

# A file stream skips files much older than the latest it has seen, unless maxFileAge is set to a value this large.
UNLIMITED_FILE_AGE = "36500d"


class ParquetStats(NamedTuple):
    """Size statistics for a set of Parquet files. Each row group is read by a single task."""

    row_groups: int = 0
    rows: int = 0
    decoded_bytes: int = 0


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path under the cluster's shared directory."""
    return f"{_get_shared_dir(spark)}/parcelwatch/{name}-{uuid.uuid4().hex}"


def output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return the root directory for a job's tables: ``output_dir`` if given, otherwise a new work directory."""
    if is_catalog(output_dir):
        raise ValueError(
            f"this job keeps files, so it needs a folder and not {output_dir}"
        )
    return str(output_dir).rstrip("/") if output_dir else new_work_dir(spark, "output")


def is_catalog(location: str | None) -> bool:
    """Return whether a location is a Spark catalog database (``catalog:<database>``) rather than a directory."""
    return str(location).startswith(CATALOG_PREFIX)


def catalog_table(location: str, name: str) -> str:
    return f"{location.removeprefix(CATALOG_PREFIX)}.{name}"


@contextmanager
def scratch_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """Create a work directory and delete it on success. It is kept on failure, since a restart may need it."""
    work_dir = new_work_dir(spark, name)
    file_system, path = _resolve_hadoop_path(spark, work_dir)
    file_system.mkdirs(path)
    yield work_dir
    file_system.delete(path, True)


def materialize(rows: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Materialize a DataFrame in shared storage to truncate lineage, survive executor loss and expose its size."""
    spark = rows.sparkSession
    path = f"{work_dir}/{uuid.uuid4().hex}" if work_dir else new_work_dir(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_if_large(rows: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Materialize a DataFrame unless its inputs are small enough that recomputing it is cheaper."""
    return rows if is_small(rows) else materialize(rows, work_dir)


def is_small(rows: DataFrame) -> bool:
    """Return whether a DataFrame's inputs are known to be small. Uses Parquet footers and triggers no Spark job."""
    if get_size_on_disk(rows) > SMALL_BYTES or not (stats := get_parquet_stats(rows)):
        return False
    return stats.decoded_bytes <= SMALL_MAX_DECODED_BYTES and stats.rows <= SMALL_ROWS


def get_parquet_stats(rows: DataFrame) -> ParquetStats | None:
    """Sum the footer statistics of a DataFrame's input files; None if there are too many or any is not Parquet."""
    files = rows.inputFiles()
    if len(files) > SMALL_MAX_FILES or not all(
        file.endswith(".parquet") for file in files
    ):
        return None
    return ParquetStats(
        *map(
            sum,
            zip(*(_get_file_stats(rows.sparkSession, unquote(file)) for file in files)),
        )
    )


def get_size_on_disk(rows: DataFrame) -> int:
    """Return the total on-disk size of a DataFrame's inputs, which is the estimate Spark's planner uses."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file. Fails if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file. Fails if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes())


def make_dir(spark: SparkSession, location: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def _get_shared_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_DIR_CONF_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="parcelwatch-"))
    return context.getCheckpointDir()


def _get_file_stats(spark: SparkSession, location: str) -> ParquetStats:
    file_system, path = _resolve_hadoop_path(spark, location)
    status = file_system.getFileStatus(path)
    return _read_footer(
        spark.sparkContext, location, (status.getLen(), status.getModificationTime())
    )


@lru_cache(maxsize=4 * SMALL_MAX_FILES)
def _read_footer(
    context: SparkContext, location: str, version: tuple[int, int]
) -> ParquetStats:
    """Read footer statistics, cached for repeated lookups. ``version`` forces a cache miss if the file is replaced."""
    reader = getattr(context._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    groups = _to_python_list(
        reader.readFooter(
            context._jsc.hadoopConfiguration(),
            _resolve_hadoop_path(context, location)[1],
        ).getBlocks()
    )
    return ParquetStats(
        len(groups),
        sum(group.getRowCount() for group in groups),
        sum(map(_decoded_bytes, groups)),
    )


def _decoded_bytes(group) -> int:
    """Estimate a row group's decoded size, counting each string once per row that contains it.

    Older writers do not record this statistic, in which case the encoded size is used.
    """
    column_stats = (
        column.getSizeStatistics() for column in _to_python_list(group.getColumns())
    )
    string_bytes = sum(
        stats.getUnencodedByteArrayDataBytes().orElse(0)
        for stats in column_stats
        if stats is not None
    )
    return max(string_bytes, group.getTotalByteSize())


def _to_python_list(java_list) -> list:
    return [java_list.get(i) for i in range(java_list.size())]


def _resolve_hadoop_path(spark: SparkSession | SparkContext, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

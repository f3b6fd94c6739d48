"""Shared infrastructure for streaming jobs: input feeds, checkpointing and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from parcelwatch.session import configured
from parcelwatch.sources import schemas, storage

# Without a watermark, keys are never evicted from state, so store it on disk rather than on the heap.
_STATE_STORE = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """A streaming Parquet source and its archive table."""

    table: str
    schema: StructType
    arrival_column: str

    def only(self, *columns: str) -> "Feed":
        """Return a copy of the feed with its schema pruned to ``columns`` and the arrival time column."""
        selected_cols = {*columns, self.arrival_column}
        return replace(
            self,
            schema=StructType(
                [field for field in self.schema if field.name in selected_cols]
            ),
        )

    def follow(
        self, spark: SparkSession, input_dir: str, max_batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream files from ``input_dir`` and its subdirectories using the declared schema."""
        reader = spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, maxFileAge=storage.UNLIMITED_FILE_AGE
        )
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        return reader.parquet(input_dir)


CHANGES = Feed("fulfillment_changes", schemas.FULFILLMENT_CHANGES, "received_at")
EXPORTS = Feed("order_exports", schemas.ORDER_EXPORTS, "exported_at")


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and tables under one directory.

    On restart, Spark replays the incomplete micro-batch with the same id, so ``apply`` must be idempotent.
    Writing through ``IncrementalTable`` or ``VersionedTable`` satisfies this.
    """

    name: ClassVar[str]
    feeds: ClassVar[tuple[Feed, ...]] = (CHANGES,)

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.path = f"{storage.output_root(spark, output_dir)}/{self.name}"

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint, with one input stream per feed.

        Aggregation state is stored in RocksDB. The number of state partitions is permanently fixed on the first start
        by ``spark.sql.shuffle.partitions``, so size it for production traffic even when replaying a small archive.

        Args:
            interval: Trigger interval, such as ``"1 minute"``. If omitted, process all available data and stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.plan(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )
        with configured(self.spark, ROCKSDB_STATE_CONF):
            return (
                writer.option("checkpointLocation", f"{self.path}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def plan(self, *streams: DataFrame) -> DataFrame:
        """Define the streaming transformations. Aggregations emit only the groups updated by each micro-batch."""
        return streams[0]

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the output of ``plan``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""


def aggregate_first_seen(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit one row per key in the micro-batch where it first appears, aggregated over that batch's rows.

    Unlike a streaming ``dropDuplicates``, this combines duplicates map-side, so a hot key cannot overload one task.
    ``current_timestamp`` is constant within a micro-batch, so it reveals whether a key appeared in an earlier one.
    """
    grouped = stream_df.withColumn("_batch_time", F.current_timestamp()).groupBy(*keys)
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        grouped.agg(is_new.alias("_is_new"), *aggregates)
        .filter("_is_new")
        .drop("_is_new")
    )

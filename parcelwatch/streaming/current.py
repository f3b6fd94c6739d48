"""Current shipment lines and order counts, maintained incrementally from the change stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelwatch.functions.lines import has_failure_status
from parcelwatch.operators import rollup
from parcelwatch.operators.changes import LINE_KEY, latest_changes
from parcelwatch.operators.cleaning import drop_canceled
from parcelwatch.operators.order_view import MaterializedOrderView
from parcelwatch.sources import schemas
from parcelwatch.sources.incremental import BATCH_ID, IncrementalTable
from parcelwatch.sources.ranges import BLOCK_KEY
from parcelwatch.streaming.job import CHANGES, StreamJob
from parcelwatch.streaming.replay import DEFAULT_BATCHES, replay

ORDER_COUNTS = StructType(
    [
        schemas.bigint("order_id"),
        schemas.day("created_date_utc_min"),
        schemas.bigint("live_lines"),
        schemas.bigint("tracking_number_count"),
        schemas.bigint("failed_lines"),
    ]
)


class LineUpsert(StreamJob):
    """Upserts shipment lines using merge-on-read: batches are appended, and reads keep the latest change per line."""

    name = "line_upsert"

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self.lines = IncrementalTable(
            spark, f"{self.path}/lines", schemas.CURRENT_LINES, latest_changes
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lines.append(latest_changes(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.lines.read().drop(BATCH_ID)


class OrderRollup(StreamJob):
    """Maintains per-order counts over non-canceled lines.

    ``orders.changed_in(batch_id)`` returns the orders that a batch updated or deleted.
    """

    name = "order_counts"
    feeds = (CHANGES.only(*schemas.LINE_STATE.names),)

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        lines = IncrementalTable(
            spark, f"{self.path}/lines", schemas.LINE_STATE, latest_changes, LINE_KEY
        )
        self.orders = MaterializedOrderView(
            spark,
            f"{self.path}/orders",
            ORDER_COUNTS,
            lines,
            _count_lines,
            _merge_block_counts,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.orders.apply(latest_changes(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.orders.read().drop(BATCH_ID)


def stream_line_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the archived change feed and return the current shipment lines."""
    return replay(LineUpsert(spark, output_dir), data_dir, batches)


def stream_order_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the archived change feed and return order counts, applying retractions for canceled or corrected lines."""
    return replay(OrderRollup(spark, output_dir), data_dir, batches)


def _count_lines(lines: DataFrame) -> DataFrame:
    return (
        drop_canceled(lines)
        .groupBy(BLOCK_KEY)
        .agg(
            rollup.min_created_date(),
            F.count("*").alias("live_lines"),
            rollup.count_tracking_numbers(),
            F.count_if(has_failure_status()).alias("failed_lines"),
        )
    )


def _merge_block_counts(blocks: DataFrame) -> DataFrame:
    _, min_date_col, *count_cols = ORDER_COUNTS.names
    sum_exprs = (F.sum(name).alias(name) for name in count_cols)
    return blocks.groupBy("order_id").agg(
        F.min(min_date_col).alias(min_date_col), *sum_exprs
    )

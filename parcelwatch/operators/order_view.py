"""A materialized per-order summary, refreshed incrementally by recomputing only what each batch affects."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelwatch.operators.skew import join_many_to_one
from parcelwatch.sources import schemas
from parcelwatch.sources.incremental import (
    BATCH_ID,
    IncrementalTable,
    keep_latest_batch,
)
from parcelwatch.sources.ranges import BLOCK_KEY, get_id_ranges, with_line_block

_ORDER_ID_COLUMNS = ["order_id"]


class MaterializedOrderView:
    """Materialized view of ``combine(condense(detail.read()))``, with ``detail`` range-partitioned by order and line.

    ``condense`` partially aggregates each block of an order's lines, and ``combine`` merges those results into the
    order's summary. A batch reads only its own id ranges and aggregates only its own blocks, so a change to a very
    large order does not rescan all its lines. Blocks are recomputed rather than adjusted by deltas so that a
    cancellation or correction can retract its contribution to a minimum, distinct count or list.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        detail: IncrementalTable,
        condense: Callable[[DataFrame], DataFrame],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.detail = detail
        self.condense = condense
        self.combine = combine
        tombstone_field = schemas.boolean("removed")
        block_schema = StructType(
            [
                *condense(with_line_block(detail.batches.read())).schema.toNullable(),
                tombstone_field,
            ]
        )
        self.blocks = IncrementalTable(
            spark,
            f"{path}_blocks",
            block_schema,
            keep_latest_batch(*BLOCK_KEY),
            _ORDER_ID_COLUMNS,
        )
        self.summaries = IncrementalTable(
            spark,
            path,
            StructType([*schema, tombstone_field]),
            keep_latest_batch(*_ORDER_ID_COLUMNS),
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch of detail rows and refresh the affected summaries. Safe to retry after an interruption."""
        self.detail.append(rows, batch_id)
        self.refresh()

    def refresh(self) -> None:
        """Apply the latest detail batch if not yet applied. Must be called after each batch, before adding the next.

        Batch ids start at 0, and rows must already be merged within each batch.
        """
        batch_id = self.detail.last_batch()
        if self.summaries.last_batch() == batch_id:
            return
        batch = with_line_block(self.detail.batches.read(batch_id))
        if batch_id == 0:
            self.blocks.append(
                self.condense(batch).withColumn("removed", F.lit(False)), batch_id
            )
            orders = self.combine(
                _drop_tombstones(self.blocks.batches.read(batch_id)).drop(BATCH_ID)
            )
            self.summaries.append(orders.withColumn("removed", F.lit(False)), batch_id)
            return

        line_ranges, order_ranges = get_id_ranges(
            batch, self.detail.batches.ranged_by, _ORDER_ID_COLUMNS
        )
        blocks = batch.select(BLOCK_KEY).distinct()
        orders = batch.select(_ORDER_ID_COLUMNS).distinct()
        block_lines = join_many_to_one(
            with_line_block(self.detail.unmerged(line_ranges)),
            blocks,
            BLOCK_KEY,
            "semi",
        )
        self.blocks.append(
            _with_tombstones(blocks, self.condense(self.detail.merge(block_lines))),
            batch_id,
        )
        order_blocks = self.blocks.merge(
            join_many_to_one(
                self.blocks.unmerged(order_ranges), orders, _ORDER_ID_COLUMNS, "semi"
            )
        )
        self.summaries.append(
            _with_tombstones(
                orders, self.combine(_drop_tombstones(order_blocks).drop(BATCH_ID))
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the current summaries, each with the ``batch_id`` that last updated its order."""
        return _drop_tombstones(self.summaries.read())

    def changed_in(self, batch_id: int) -> DataFrame:
        """Return a batch's new summaries, plus a tombstone (``removed``) for each order left without a summary."""
        return self.summaries.batches.read(batch_id)


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter("NOT removed").drop("removed")


def _with_tombstones(affected_keys: DataFrame, rows: DataFrame) -> DataFrame:
    return affected_keys.join(
        rows.withColumn("removed", F.lit(False)), affected_keys.columns, "left"
    ).fillna({"removed": True})

"""Prefilter irrelevant rows at scan time, before any shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwatch.sources import storage

_ID_BITS = 64
_BITS_PER_STEP = 7


class IdRanges:
    """Ranges that cover a set of ids and stay small enough to broadcast regardless of the set's size.

    A small set is stored exactly. For a larger one, low-order bits are dropped until its stored size allows a
    broadcast. Ids tend to increase over time, so recent ones fall into few ranges. Wider ranges can produce false
    positives, so this is a cheap prefilter and never a substitute for a join.
    """

    def __init__(
        self, rows: DataFrame, id_column: str = "order_id", scratch: str | None = None
    ) -> None:
        self._id_column = id_column
        self._dropped_bits = 0
        ranges = storage.materialize_if_large(
            rows.select(self._range(None).alias("_range")).distinct(), scratch
        )
        while (
            not storage.is_small(ranges)
            and self._dropped_bits + _BITS_PER_STEP < _ID_BITS
        ):
            self._dropped_bits += _BITS_PER_STEP
            wider_ranges = ranges.select(
                F.shiftright("_range", _BITS_PER_STEP).alias("_range")
            )
            ranges = storage.materialize(wider_ranges.distinct(), scratch)
        self._ranges = F.broadcast(ranges)

    def inside(self, rows: DataFrame, id_column: str | None = None) -> DataFrame:
        """Return all rows whose id falls in the ranges, which may include neighboring ids outside the set."""
        return rows.join(
            self._ranges, self._range(id_column) == F.col("_range"), "semi"
        )

    def outside(self, rows: DataFrame, id_column: str | None = None) -> DataFrame:
        """Return exactly the rows that ``inside`` excludes."""
        return rows.join(
            self._ranges, self._range(id_column) == F.col("_range"), "anti"
        )

    def _range(self, id_column: str | None) -> Column:
        return F.expr(
            f"shiftright(coalesce({id_column or self._id_column}, 0), {self._dropped_bits})"
        )

"""Skew-tolerant window functions over groups of any size.

A standard window sends each group to one task. Here the rows of a hot key are split into consecutive buckets. The
window runs within each bucket, then over one summary row per bucket, and the two results are combined. Other groups
are not split, and without hot keys the plan is just a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from parcelwatch.functions.arrays import array_literal, count_less_than
from parcelwatch.operators import skew

_BUCKET_COLUMN = "_piece"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed per bucket and then combined.

    Attributes:
        value: The input expression for each row.
        over: Applies the function to values over an ordered window.
        summarize: Aggregates a bucket to one value, given each row's value and sort key.
        combine: Merges the within-bucket result with the cross-bucket result, which may be null.
        backward: Whether the window is ordered descending.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool = False


def previous_row(*columns: Column | str) -> WindowMeasure:
    """Build a lag measure: a struct of the previous row's columns, or null for a group's first row."""
    return WindowMeasure(
        F.struct(*columns),
        lambda value, window: F.lag(value).over(window),
        F.max_by,
        F.coalesce,
    )


def next_row(*columns: Column | str) -> WindowMeasure:
    """Build a lead measure: a struct of the next row's columns, or null for a group's last row."""
    return WindowMeasure(
        F.struct(*columns),
        lambda value, window: F.lead(value).over(window),
        F.min_by,
        F.coalesce,
    )


def sum_before(value: Column) -> WindowMeasure:
    """Build a measure for the sum over all preceding rows; zero for a group's first row."""
    return _cumulative_measure(
        value, F.sum, lambda local, offset: F.zeroifnull(local) + F.zeroifnull(offset)
    )


def max_before(value: Column) -> WindowMeasure:
    """Build a measure for the maximum over all preceding rows."""
    return _cumulative_measure(value, F.max, F.greatest)


def min_after(value: Column) -> WindowMeasure:
    """Build a measure for the minimum over all following rows."""
    return _cumulative_measure(value, F.min, F.least, backward=True)


def group_aggregate(
    value: Column, agg_fn: Callable[[Column], Column] = F.sum
) -> WindowMeasure:
    """Build a measure for the ``sum``, ``min`` or ``max`` over the whole group."""
    return WindowMeasure(
        value,
        lambda values, window: agg_fn(values).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        lambda values, _: agg_fn(values),
        lambda local, overall: F.coalesce(overall, local),
    )


def _cumulative_measure(
    value: Column, agg_fn: Callable, combine_fn: Callable, backward: bool = False
) -> WindowMeasure:
    return WindowMeasure(
        value,
        lambda values, window: agg_fn(values).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda values, _: agg_fn(values),
        combine_fn,
        backward,
    )


class BucketedWindow:
    """A window partitioned by ``keys`` and sorted ascending by ``order``, nulls first.

    ``like`` is sampled once to find bucket boundaries. It only needs a distribution similar to the rows passed to
    ``measure``, so a cheap scan can substitute for an expensive aggregate. Rows that tie in ``order`` stay in one
    bucket; ``collapse`` them first if there can be many.
    """

    def __init__(
        self, keys: Sequence[str], order: Sequence[str], like: DataFrame
    ) -> None:
        self.keys = list(keys)
        self.order = list(order)
        positions = like.select(*keys, *order)
        self._position_type = positions.schema
        self._cuts = self._find_cuts(positions)

    def collapse(
        self, rows: DataFrame, group_by: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate rows by the partition keys and ``group_by``.

        Without hot keys, this shares its shuffle with the subsequent window. With hot keys, it aggregates map-side
        first so that large numbers of tied rows never reach a single task.
        """
        if not self._cuts:
            rows = rows.repartition(*self.keys)
        return rows.groupBy(*self.keys, *group_by).agg(*aggregates)

    def thin_copies(self, rows: DataFrame) -> DataFrame:
        """Drop exact duplicates if hot keys could overload a task. Use only for measures unaffected by duplicates."""
        return rows.distinct() if self._cuts else rows

    def measure(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure."""
        if self._cuts:
            return self._measure_in_pieces(rows, measures)
        results = {
            name: _apply_measure(spec, spec.value, self.keys, self.order)
            for name, spec in measures.items()
        }
        return rows.withColumns(
            {
                name: spec.combine(results[name], F.lit(None))
                for name, spec in measures.items()
            }
        )

    def _measure_in_pieces(
        self, rows: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        is_hot, bucket = self._placement()
        sort_key = F.struct(*self.order)
        summaries = (
            rows.filter(is_hot)
            .groupBy(bucket.alias(_BUCKET_COLUMN))
            .agg(
                *(
                    spec.summarize(spec.value, sort_key).alias(name)
                    for name, spec in measures.items()
                )
            )
        )
        cross_bucket = (
            _apply_measure(
                spec,
                F.col(name),
                [f"{_BUCKET_COLUMN}.key"],
                [f"{_BUCKET_COLUMN}.number"],
            ).alias(name)
            for name, spec in measures.items()
        )
        # Safe to broadcast: at most two buckets per boundary, and boundaries scale with shuffle partitions, not data.
        bucket_lookup = F.broadcast(
            summaries.select(_BUCKET_COLUMN, F.struct(*cross_bucket).alias("_carried"))
        )
        within_bucket = {
            name: _apply_measure(
                spec, spec.value, [*self.keys, _BUCKET_COLUMN], self.order
            )
            for name, spec in measures.items()
        }
        combined = {
            name: spec.combine(F.col(name), F.col("_carried")[name])
            for name, spec in measures.items()
        }
        return (
            rows.withColumn(_BUCKET_COLUMN, F.when(is_hot, bucket))
            .withColumns(within_bucket)
            .join(bucket_lookup, _BUCKET_COLUMN, "left")
            .withColumns(combined)
            .drop(_BUCKET_COLUMN, "_carried")
        )

    def _placement(self) -> tuple[Column, Column]:
        """Return expressions for whether a row has a hot key and, if so, which bucket it belongs to."""
        key = F.struct(*self.keys)
        hot_keys = dict.fromkeys(
            tuple(boundary[name] for name in self.keys) for boundary in self._cuts
        )
        hot_key_array = array_literal(
            [dict(zip(self.keys, hot_key)) for hot_key in hot_keys],
            self._position_type[: len(self.keys)],
        )
        boundaries = F.sort_array(array_literal(self._cuts, self._position_type))
        bucket_index = count_less_than(
            boundaries, len(self._cuts), F.struct(*self.keys, *self.order)
        )
        return F.array_contains(hot_key_array, key), F.struct(
            key.alias("key"), bucket_index.alias("number")
        )

    def _find_cuts(self, positions: DataFrame) -> list[dict]:
        """Return boundaries that split each hot key's rows into roughly equal buckets, at most one per bucket."""
        sample = skew.sample_for_splits(positions)
        if sample is None:
            return []
        numbered = sample.withColumn(
            "_n",
            F.row_number().over(Window.partitionBy(*self.keys).orderBy(*self.order)),
        )
        boundaries = (
            numbered.filter(F.col("_n") % skew.SAMPLES_PER_PIECE == 0)
            .drop("_n")
            .distinct()
        )
        return [row.asDict() for row in boundaries.collect()]


def _apply_measure(
    measure: WindowMeasure, value: Column, keys: Sequence[str], order: Sequence[str]
) -> Column:
    direction = F.desc if measure.backward else F.asc
    return measure.over(
        value, Window.partitionBy(*keys).orderBy(*map(direction, order))
    )

"""Skew-aware joins for tables in which one key accounts for a large share of the rows.

A standing trade order, a placeholder tracking number or a heavily duplicated record can each make up a third of all
rows. Adaptive query execution (AQE) cannot split a skewed key on the null-supplying side of an outer join, or when
the other side is an aggregate already partitioned by the key. Most joins here fall into one of those two cases.

Hot keys are detected by sampling, which affects only partitioning and never the result. Salts are deterministic,
so a retried task sends the same rows to the same partitions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwatch.functions.arrays import array_literal
from parcelwatch.session import get_shuffle_partitions
from parcelwatch.sources import storage

# Number of equal-sized logical splits per shuffle partition. A key is hot if its rows exceed one split.
SPLITS_PER_PARTITION = 2
SAMPLES_PER_PIECE = 64
MIN_PIECE_ROWS = 10_000
MAX_SPLITS = 100_000

SALT_COLUMN = "_salt"
_LEFT_PRESERVING_JOINS = ("left", "full", "anti")
_RIGHT_PRESERVING_JOINS = ("right", "full")


class HotKeys(NamedTuple):
    """A table's skewed keys. ``salts`` is the number of salt buckets for a row's key, which is 1 unless it is hot."""

    salts: Column
    are_lumped: bool

    def salt(self, rows: DataFrame) -> DataFrame:
        """Add ``SALT_COLUMN``, assigning each row to one of its key's salt buckets."""
        if self.are_lumped:
            return add_round_robin_salt(rows, self.salts)
        return rows.withColumn(SALT_COLUMN, F.spark_partition_id() % self.salts)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if a stored table is small enough on disk; otherwise return it unchanged."""
    return F.broadcast(rows) if storage.is_small(rows) else rows


def join_many_to_one(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Compute ``left.join(right, keys, how)``, where ``left`` may be arbitrarily skewed on the join keys.

    If ``right`` is small, it is broadcast. Otherwise hot keys are salted and the matching rows of ``right`` are
    replicated once per salt. Falls back to a regular join if there are no hot keys.

    Args:
        how: ``inner``, ``left``, ``right``, ``full``, ``semi`` or ``anti``.
        like: A DataFrame to sample instead of ``left``, such as the scan it was aggregated from. For a right or
            full join, every key in it must also exist in ``left``.
    """
    if how not in _RIGHT_PRESERVING_JOINS and storage.is_small(right):
        return left.join(F.broadcast(right), list(keys), how)
    return join_salted(left, right, keys, how, like)


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Like ``join_many_to_one``, but rely on the session's auto-broadcast threshold instead of a broadcast hint."""
    keys = list(keys)
    if any(map(_is_size_underestimated, (left, right))):
        right = right.hint("merge")
    has_null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in keys))
    if how not in _LEFT_PRESERVING_JOINS:
        left = left.filter(~has_null_key)
    hot_keys = find_hot_keys(left if like is None else like, keys)
    if hot_keys is None:
        return left.join(right, keys, how)

    replica_count = F.when(has_null_key, 1).otherwise(hot_keys.salts)
    replicated = right.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), replica_count - 1))
    )
    joined = (
        hot_keys.salt(left)
        .withColumn("_matched", F.lit(True))
        .join(replicated, [*keys, SALT_COLUMN], how)
    )
    if how in _RIGHT_PRESERVING_JOINS:
        # Hot keys are known to exist on the left, so their unmatched replicas must be dropped.
        joined = joined.filter(F.isnotnull("_matched") | (replica_count == 1))
    return joined.drop(SALT_COLUMN, "_matched")


def add_round_robin_salt(rows: DataFrame, salt_count: Column) -> DataFrame:
    """Assign ``SALT_COLUMN`` round-robin in ``[0, salt_count)``, which distributes even exact duplicates.

    Each partition is sorted first so that the result does not depend on input row order.
    """
    sorted_rows = rows.sortWithinPartitions(F.xxhash64(*rows.columns), *rows.columns)
    return sorted_rows.withColumn(
        SALT_COLUMN, (F.monotonically_increasing_id() % salt_count).cast("int")
    )


def sample_for_splits(
    rows: DataFrame, max_splits: int = MAX_SPLITS
) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_PIECE`` rows per split, or return None if the input is too small to split.

    The sample size scales with the number of shuffle partitions, not the table size.
    """
    if storage.is_small(rows):
        return None
    row_count = rows.count()
    split_count = min(
        get_shuffle_partitions(rows.sparkSession) * SPLITS_PER_PARTITION, max_splits
    )
    rows_per_split = max(row_count / split_count, MIN_PIECE_ROWS)
    if row_count <= rows_per_split:
        return None
    return rows.sample(fraction=min(SAMPLES_PER_PIECE / rows_per_split, 1.0), seed=0)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the hot keys, backed by a map literal with at most one entry per split, or None if there are none.

    A hot key is usually spread across input partitions, so the partition id is a cheap salt. However, duplicates
    compress so well that a large number of them can be concentrated in a single partition.
    """
    sample = sample_for_splits(rows.select(F.struct(*keys).alias("key")))
    if sample is None:
        return None
    partition_counts = (
        sample.withColumn("origin", F.spark_partition_id())
        .groupBy("key", "origin")
        .count()
    )
    key_stats = partition_counts.groupBy("key").agg(
        F.ceil(F.sum("count") / SAMPLES_PER_PIECE).cast("int").alias("salts"),
        (F.max("count") > SAMPLES_PER_PIECE * SPLITS_PER_PARTITION).alias("is_lumped"),
    )
    hot_keys = [
        row.asDict(recursive=True) for row in key_stats.filter("salts > 1").collect()
    ]
    if not hot_keys:
        return None
    salt_count = F.try_element_at(
        F.map_from_entries(array_literal(hot_keys, key_stats.schema[:2])),
        F.struct(*keys),
    )
    return HotKeys(
        F.coalesce(salt_count, F.lit(1)), any(key["is_lumped"] for key in hot_keys)
    )


def _is_size_underestimated(rows: DataFrame) -> bool:
    """Check whether Spark might broadcast a DataFrame that is small on disk but large once decoded."""
    return storage.get_size_on_disk(
        rows
    ) <= storage.SMALL_BYTES and not storage.is_small(rows)

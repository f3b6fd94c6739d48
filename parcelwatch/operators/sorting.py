"""Global sorting and ranking."""

from collections.abc import Iterable
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType

from parcelwatch.functions.arrays import array_literal, count_less_than
from parcelwatch.operators import skew

# Keeps the task count within Spark's five-digit part file numbers, so output files sort correctly by name.
_MAX_SPLITS = 20_000


def sort_alerts(alerts: DataFrame) -> DataFrame:
    """Sort alerts by order id ascending."""
    return _sort_with_tiebreaker(alerts, F.asc("order_id"))


def sort_orders_desc(rows: DataFrame, key: str = "order_id") -> DataFrame:
    """Sort by order id descending, nulls last."""
    return _sort_with_tiebreaker(rows, F.desc(key))


def rank_by_recency(lines: DataFrame) -> DataFrame:
    """Sort lines by update time descending and add a global ``recency_rank``."""
    return rank_descending(lines, "updated_date_utc", "recency_rank")


def rank_descending(rows: DataFrame, column: str, rank_column: str) -> DataFrame:
    """Sort by ``column`` descending, nulls last, and prepend a global rank column.

    An unpartitioned window would run in a single task. Instead, values are assigned to range buckets, a scan of
    ``column`` counts each bucket, and a row's rank is its rank within its bucket plus the row count of all earlier
    buckets. Rows are shuffled once, and partition ids follow the sort order.
    """
    bucket, bucket_count = _assign_range_buckets(rows, column)
    row_counts = dict(rows.groupBy(bucket.alias("band")).count().collect())
    bucket_sizes = [row_counts.get(bucket_id, 0) for bucket_id in range(bucket_count)]
    rows_per_task = max(sum(bucket_sizes) // (bucket_count // 2), 1)
    # Odd-numbered buckets hold a single value. Their rows all tie, so they can be split across any number of tasks.
    task_counts = [
        ceil(size / rows_per_task) if bucket_id % 2 else min(size, 1)
        for bucket_id, size in enumerate(bucket_sizes)
    ]

    def lookup_by_bucket(values: Iterable[int], element_type: DataType) -> Column:
        return F.get(array_literal(list(values), element_type), "_band")

    bucketed = rows.withColumn("_band", bucket)
    task_id = lookup_by_bucket(accumulate(task_counts, initial=0), IntegerType())
    if max(task_counts) > 1:
        bucketed = skew.add_round_robin_salt(
            bucketed, lookup_by_bucket(task_counts, IntegerType())
        )
        task_id = task_id + F.col(skew.SALT_COLUMN)
    rank_in_bucket = F.rank().over(Window.partitionBy("_task").orderBy(F.desc(column)))
    return (
        bucketed.withColumn("_task", task_id)
        .repartitionById(max(sum(task_counts), 1), "_task")
        .withColumn(
            rank_column,
            lookup_by_bucket(accumulate(bucket_sizes, initial=0), LongType())
            + rank_in_bucket,
        )
        .sortWithinPartitions("_task", F.desc(column))
        .select(rank_column, *rows.columns)
    )


def _assign_range_buckets(rows: DataFrame, column: str) -> tuple[Column, int]:
    """Return the bucket id and bucket count. Open ranges and boundary values alternate, descending, nulls last."""
    value = F.col(column)
    bounds = _compute_range_bounds(rows.select(column).dropna())
    if not bounds:
        return value.isNull().cast("int"), 2
    bounds_array = array_literal(bounds, rows.schema[column].dataType)
    bound_index = count_less_than(bounds_array, len(bounds), value)
    is_boundary = F.get(bounds_array, bound_index).eqNullSafe(value).cast("int")
    return (
        F.when(value.isNull(), 2 * len(bounds) + 1).otherwise(
            2 * (len(bounds) - bound_index) - is_boundary
        ),
        2 * len(bounds) + 2,
    )


def _compute_range_bounds(values: DataFrame) -> list:
    """Estimate boundaries for roughly equal-sized splits. A value frequent enough to fill a split is a boundary."""
    sample = skew.sample_for_splits(values, _MAX_SPLITS)
    if sample is None:
        return []
    sorted_values = sorted(value for (value,) in sample.collect())
    return sorted(set(sorted_values[skew.SAMPLES_PER_PIECE :: skew.SAMPLES_PER_PIECE]))


def _sort_with_tiebreaker(rows: DataFrame, order: Column) -> DataFrame:
    """Sort with the input partition id as a tiebreaker, so the range partitioner can split a skewed value."""
    return (
        rows.withColumn("_origin", F.spark_partition_id())
        .orderBy(order, "_origin")
        .drop("_origin")
    )

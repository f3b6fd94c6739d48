"""Tests that skew-aware operators match Spark's native operators and distribute hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from parcelwatch.operators import ordered, skew
from parcelwatch.operators.narrowing import IdRanges
from parcelwatch.operators.sorting import rank_descending
from parcelwatch.session import configured
from parcelwatch.sources import storage
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 1 and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 4 = 1 THEN id % 97 END AS key"
    return spark.range(4000, numPartitions=8).selectExpr(
        key_expr, "id", "nullif(id * 7919 % 13, 0) AS value"
    )


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    with configured(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_ids = [
            row[-1] for row in df.select("*", F.spark_partition_id()).collect()
        ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize("how", ["inner", "left", "right", "full", "semi", "anti"])
@pytest.mark.parametrize("input_partitions", [1, 8])
def test_salted_join_matches_native_join(spark, skewed, how, input_partitions):
    lookup = spark.range(120).selectExpr("nullif(id, 5) AS key", "-id AS label")
    salted = skew.join_many_to_one(
        skewed.coalesce(input_partitions), lookup, ["key"], how
    )
    assert_same_rows(salted.collect(), skewed.join(lookup, "key", how).collect())


def test_salted_join_distributes_exact_duplicates_from_single_partition(spark):
    duplicates = spark.range(4000, numPartitions=1).selectExpr("id div 4000 AS key")
    lookup = spark.range(1000).toDF("key")
    assert max_partition_share(duplicates.join(lookup, "key")) == 1
    assert (
        max_partition_share(skew.join_many_to_one(duplicates, lookup, ["key"])) < 0.35
    )


def test_salted_join_matches_and_distributes_hot_binary_key(spark):
    key_expr = "unhex(md5(string(id))) AS key"
    duplicates = (
        spark.range(4000, numPartitions=1)
        .selectExpr("id div 3990 AS id")
        .selectExpr(key_expr)
    )
    lookup = spark.range(1000).selectExpr(key_expr, "id AS label")
    salted = skew.join_salted(duplicates, lookup, ["key"])
    assert dict(salted.groupBy("label").count().collect()) == {0: 3990, 1: 10}
    assert max_partition_share(salted) < 0.5


def test_salts_are_independent_of_row_order(skewed):
    results = [
        skew.add_round_robin_salt(
            skewed.sortWithinPartitions(F.rand(seed)), F.lit(5)
        ).collect()
        for seed in (1, 2)
    ]
    assert_same_rows(*results)


def test_bucketed_window_matches_native_window(skewed):
    value = F.col("value")
    actual = ordered.BucketedWindow(["key"], ["id"], like=skewed).measure(
        skewed,
        before=ordered.previous_row("value"),
        after=ordered.next_row("value"),
        sum_before=ordered.sum_before(value),
        max_before=ordered.max_before(value),
        min_after=ordered.min_after(value),
        total=ordered.group_aggregate(value),
    )
    window = Window.partitionBy("key").orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected = skewed.select(
        "*",
        F.lag(F.struct("value")).over(window),
        F.lead(F.struct("value")).over(window),
        F.zeroifnull(F.sum(value).over(preceding)),
        F.max(value).over(preceding),
        F.min(value).over(following),
        F.sum(value).over(Window.partitionBy("key")),
    )
    assert_same_rows(actual.collect(), expected.collect())
    assert max_partition_share(actual) < 0.35 < 0.5 <= max_partition_share(expected)


@pytest.mark.parametrize("column", ["key", "id"])
def test_global_rank_is_exact_sorted_and_distributed(skewed, column):
    ranked = rank_descending(skewed, column, "rank")
    expected = skewed.select(F.rank().over(Window.orderBy(F.desc(column))), "*")
    rows = ranked.collect()
    assert_same_rows(rows, expected.collect())
    assert [row.rank for row in rows] == sorted(row.rank for row in rows)
    assert max_partition_share(ranked) < 0.2


def test_id_ranges_widen_to_fit_limit_and_cover_all_ids(spark):
    df = spark.range(-20_000, 20_000).selectExpr("nullif(id, 19999) AS order_id")
    target_ids = df.filter(
        "order_id BETWEEN 5000 AND 8000 AND order_id % 3 = 0 OR order_id = -7 OR order_id IS NULL"
    )
    assert not storage.is_small(storage.materialize(target_ids))
    ranges = IdRanges(target_ids)
    in_range = ranges.inside(df)
    assert target_ids.exceptAll(in_range).isEmpty()
    assert target_ids.count() < in_range.count() < 4000
    assert in_range.count() + ranges.outside(df).count() == 40_000

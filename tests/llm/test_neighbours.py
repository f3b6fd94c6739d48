"""Test the vector index against brute-force nearest neighbour search."""

import math
from dataclasses import replace

import numpy as np
import pytest

from parcelwatch.llm import neighbours
from parcelwatch.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    brute_force_knn,
    l2_normalize,
)
from parcelwatch.llm.neighbours import (
    BLOCK_ROWS,
    IndexSettings,
    VectorIndex,
    build_index,
    measure_recall,
    search,
)
from parcelwatch.sources import storage
from tests.compare import assert_same_rows
from tests.llm.corpora import make_df

SCHEMA = "vec_id long, embedding array<float>"


def scattered(count: int) -> np.ndarray:
    return np.random.default_rng(1).normal(size=(count, 32)).astype(np.float32)


def clustered(count: int) -> np.ndarray:
    rng = np.random.default_rng(2)
    return (
        rng.normal(size=(40, 32))[rng.zipf(1.3, count) % 40] + 0.2 * scattered(count)
    ).astype(np.float32)


@pytest.mark.parametrize(
    ("make", "sample_rows"), [(scattered, 5000), (clustered, 5000), (scattered, 1000)]
)
def test_recall_and_exact_scores(spark, make, sample_rows):
    vectors = make(5000)
    df = make_df(spark, list(enumerate(vectors)), SCHEMA)
    index = build_index(df, IndexSettings(sample_values=32 * sample_rows))
    actual = search(index, df.filter("vec_id % 20 = 0")).collect()

    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    cosines = {
        query_id: unit_vectors @ unit_vectors[query_id]
        for query_id in range(0, 5000, 20)
    }
    ground_truth = {
        (query_id, vec_id)
        for query_id, scores in cosines.items()
        for vec_id in np.argsort(-scores)[1:6]
    }
    assert len(actual) == len(ground_truth) and index.sample_recall >= 0.9
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.9 * len(ground_truth)
    assert all(
        row.score == pytest.approx(cosines[row.query_id][row.vec_id], abs=1e-12)
        for row in actual
    )
    indexed_ids = np.concatenate(
        [
            np.frombuffer(row.records, index.record)["id"]
            for row in index.blocks.collect()
        ]
    )
    assert len(set(indexed_ids)) == 5000 < len(indexed_ids)


def test_posting_lists_are_balanced_and_mostly_pruned():
    points = l2_normalize(clustered(6000))
    graph = CentroidGraph(fit_balanced_centroids(points, 200, np.random.default_rng(0)))
    nearest = brute_force_knn(points, graph.centroids, 1)[:, 0]
    assert np.bincount(nearest).max() < 3 * len(points) / 200
    assert np.mean(graph.search(points, 32)[0][:, 0] == nearest) > 0.95
    assert len(graph.probes(points[:100], 1.5, 4)[0]) < 100 * 200 / 5


def test_splits_duplicate_vectors_into_blocks_and_breaks_ties_by_lowest_id(spark):
    vectors = scattered(4000)
    vectors[1000:] = vectors[1000]
    df = make_df(spark, list(enumerate(vectors)), SCHEMA)
    index = build_index(df)
    assert (
        max(len(row.records) for row in index.blocks.collect())
        == BLOCK_ROWS * index.record.itemsize
    )
    actual = search(index, df.filter("vec_id = 1002")).orderBy("rank").collect()
    assert [row.vec_id for row in actual] == [1000, 1001, 1003, 1004, 1005]


def test_vectors_in_multiple_posting_lists_are_stored_once(spark):
    vectors = scattered(5000)
    index = build_index(make_df(spark, list(enumerate(vectors)), SCHEMA))
    assert sum(len(row.records) for row in index.blocks.collect()) > 3 * vectors.nbytes
    assert storage.get_size_on_disk(index.blocks) < 1.5 * vectors.nbytes


@pytest.mark.parametrize("ratio", [1.2, math.inf])
def test_multi_pass_sharded_search_is_exact_within_probed_lists(
    spark, monkeypatch, ratio
):
    vectors = scattered(1500)
    vectors[1000:1400] = vectors[1000]
    vectors[1400:] = vectors[0] + 1e-4 * vectors[1400:]
    df = make_df(spark, list(enumerate(vectors)), SCHEMA)
    index = replace(build_index(df), ratio=ratio)
    task_bytes = []
    original_map_partitions = neighbours.map_partitions

    def record_task_bytes(input_df, *args):
        sizes_df = (
            input_df.selectExpr(
                "spark_partition_id() AS task", "length(records) AS size"
            )
            .groupBy("task")
            .sum("size")
        )
        task_bytes.append([size for _, size in sizes_df.collect()])
        return original_map_partitions(input_df, *args)

    monkeypatch.setattr(neighbours, "map_partitions", record_task_bytes)
    monkeypatch.setattr(neighbours, "SHARD_BYTES", 120_000)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    actual = search(index, df).select("query_id", "rank", "vec_id").collect()
    assert len(task_bytes) > 1 and max(map(max, task_bytes)) < 2.2 * 120_000

    list_membership = np.zeros((len(index.graph.value.centroids), len(vectors)), bool)
    for row in index.blocks.collect():
        list_membership[row.list, np.frombuffer(row.records, index.record)["id"]] = True
    is_candidate = (
        index.graph.value.reads(l2_normalize(vectors), ratio, index.fewest_lists)
        @ list_membership
    )
    np.fill_diagonal(is_candidate, False)
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    cosines = np.where(
        is_candidate,
        [(unit_vectors * query).sum(axis=1) for query in unit_vectors],
        -np.inf,
    )
    nearest = np.argsort(-cosines, axis=1, kind="stable")[:, :5]
    assert_same_rows(
        actual,
        [
            (query_id, rank + 1, int(vec_id))
            for (query_id, rank), vec_id in np.ndenumerate(nearest)
        ],
    )


def test_assigns_every_vector_to_its_nearest_centroid():
    points = l2_normalize(scattered(3000))
    graph = CentroidGraph(points[1000:])
    assignments = set(zip(*graph.homes(points[:1000], 1.5, 6)))
    assert (
        set(enumerate(brute_force_knn(points[:1000], graph.centroids, 1)[:, 0]))
        <= assignments
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (10, [1e300, 0.0]),
        (11, [1e-300, 1e-300]),
        (11, [1e-300, 1e-300]),
        (12, [-2.0, 0.0]),
    ]
    rows = [
        (*row, 0, 0, 0)
        for row in [*enumerate(invalid_vectors), (None, [1.0, 0.0]), *valid_rows]
    ]
    df = make_df(
        spark,
        rows,
        "vec_id long, embedding array<double>, score int, list int, rank int",
    )
    cos_45 = math.sqrt(0.5)
    expected = [
        (10, 1, 11, cos_45),
        (10, 2, 12, -1.0),
        (11, 1, 10, cos_45),
        (11, 2, 12, -cos_45),
    ]
    assert_same_rows(
        search(build_index(df), df.filter("NOT vec_id <=> 12")).collect(), expected
    )


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0, 2.0])]])
def test_handles_input_without_neighbours(spark, rows):
    df = make_df(spark, rows, SCHEMA)
    index = build_index(df)
    assert search(index, df).collect() == [] and measure_recall(index, df) == 1


def test_measured_recall_reflects_aggressive_pruning(spark):
    vectors = scattered(2000)
    df = make_df(spark, list(enumerate(vectors)), SCHEMA)
    index = replace(build_index(df, IndexSettings(replicas=2)), ratio=1.0)
    queries_df = df.filter("vec_id % 20 = 0")
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 2000, 20)
        for vec_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
    }
    recall = len(
        ground_truth
        & {(row.query_id, row.vec_id) for row in search(index, queries_df).collect()}
    ) / len(ground_truth)
    assert recall < 0.9 and measure_recall(index, queries_df) == pytest.approx(recall)


def test_reloaded_index_returns_same_neighbours(spark, output_dir):
    df = make_df(spark, list(enumerate(clustered(900))), SCHEMA)
    index = build_index(df)
    index.save(spark, output_dir)
    assert_same_rows(
        search(VectorIndex.load(spark, output_dir), df).collect(),
        search(index, df).collect(),
    )

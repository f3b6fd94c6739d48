"""Approximate nearest neighbour search by cosine over balanced posting lists (based on Chen et al., "SPANN", 2021).

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are assigned to several
lists. A query finds nearby centroids in a graph and probes the lists whose centroid distance is within a pruning ratio
of the nearest one. The ratio is calibrated on measured recall: clustered data needs few lists, unclustered data many.

To limit replication, each vector is stored once with its list ids, and each query is sent once per shard of
consecutive lists, with a bitmask of the lists to probe. Shards are searched a few at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from parcelwatch.functions.arrays import array_literal
from parcelwatch.llm.arrays import (
    binary_array,
    get_string_buffers,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from parcelwatch.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    cosine_to_distance,
    brute_force_knn,
    l2_normalize,
)
from parcelwatch.llm.cosines import (
    BLOCK_ROWS,
    search_block_pairs,
    nearest_in_shard,
    slice_queries,
)
from parcelwatch.llm.runtime import (
    sample_by_hash,
    map_batches,
    map_partitions,
    read_arrays,
    store,
    write_arrays,
)
from parcelwatch.sources import storage

# Target posting bytes per task, regardless of skew. Also the approximate limit on query bytes per task.
SHARD_BYTES = 16 << 20
# Fraction of shards shuffled per pass, raised if needed to use all cores. Shuffle files are removed between passes.
PASS_FRACTION = 1 / 8
TASKS_PER_CORE = 2

_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Index training settings. Only the sample is collected to the driver, and only the centroids are broadcast.

    Attributes:
        list_size: Target number of vectors per centroid. Lists grow beyond this once ``max_lists`` is reached.
        sample_values: Maximum total number of vector components in the hash-based sample.
        replicas: Maximum number of posting lists per vector.
        boundary_ratio: A vector may be replicated to centroids within this ratio of its nearest centroid's distance.
        recall: Target recall after pruning, measured on the ``neighbours`` exact nearest neighbours of ``trials``
            sampled vectors.
    """

    list_size: int = 48
    max_lists: int = 16_384
    sample_values: int = 8_000_000
    replicas: int = 6
    boundary_ratio: float = 1.5
    fewest_lists: int = 8
    recall: float = 0.98
    neighbours: int = 5
    trials: int = 400
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """Posting lists, centroid graph and sample recall. The ``records`` of a ``list`` may span any number of rows."""

    postings: DataFrame
    graph: Broadcast
    record: np.dtype
    ratio: float
    fewest_lists: int
    sample_recall: float

    @property
    def blocks(self) -> DataFrame:
        """The postings grouped by list, with at most ``BLOCK_ROWS`` records per row."""
        return _pack_posting_blocks(self.postings, self.record)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the index to a new folder. The centroids are written last and act as a completion marker."""
        self.blocks.write.parquet(f"{folder}/lists")
        arrays = {
            "centroids": self.graph.value.centroids,
            "record": np.zeros(0, self.record),
        }
        pruning_params = {
            "ratio": self.ratio,
            "fewest_lists": self.fewest_lists,
            "sample_recall": self.sample_recall,
        }
        write_arrays(spark, f"{folder}/centroids.npz", **arrays, **pruning_params)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "VectorIndex":
        saved = read_arrays(spark, f"{folder}/centroids.npz")
        graph = spark.sparkContext.broadcast(CentroidGraph(saved.pop("centroids")))
        record = saved.pop("record").dtype
        pruning_params = {name: value.item() for name, value in saved.items()}
        return cls(
            spark.read.parquet(f"{folder}/lists"), graph, record, **pruning_params
        )


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Build an index from all valid (``vec_id``, ``embedding``) rows.

    A row is skipped if its id or vector is null, or if its vector is empty, all zeros, has a null or non-finite
    component, or does not have the most common dimension (ties go to the larger one). The input may be empty.
    """
    precision = (
        "float"
        if dict(vectors.select("embedding").dtypes)["embedding"] == "array<float>"
        else "double"
    )
    valid_vectors = _filter_valid_vectors(vectors, precision)
    dimension_counts = valid_vectors.groupBy(
        F.size("embedding").alias("dimension")
    ).count()
    dimension, n_vectors = dimension_counts.orderBy(
        F.desc("count"), F.desc("dimension")
    ).first() or (1, 0)
    valid_vectors = valid_vectors.filter(F.size("embedding") == dimension)
    record = np.dtype(
        [
            ("id", "<i8"),
            ("vector", "<f4" if precision == "float" else "<f8", (dimension,)),
        ]
    )

    rng = np.random.default_rng(settings.seed)
    sample = _sample_vectors(valid_vectors, dimension, settings)
    n_lists = min(
        n_vectors // settings.list_size + 1, settings.max_lists, -(-len(sample) // 8)
    )
    graph = CentroidGraph(fit_balanced_centroids(sample, n_lists, rng))
    ratio, recall = _calibrate_pruning_ratio(graph, sample, settings, rng)

    broadcast_graph = vectors.sparkSession.sparkContext.broadcast(graph)
    replication_args = settings.boundary_ratio, settings.replicas

    def assign_lists(batch: pa.RecordBatch) -> Iterator[dict]:
        for start in range(0, len(batch), BLOCK_ROWS):
            records = _batch_to_records(batch.slice(start, BLOCK_ROWS), record)
            rows, list_ids = broadcast_graph.value.homes(
                l2_normalize(records["vector"]), *replication_args
            )
            yield {
                "records": _rows_to_binary(records),
                "lists": _group_values_by_row(rows, list_ids, len(records)),
            }

    assignments = store(
        map_batches(valid_vectors, assign_lists, "records binary, lists array<long>")
    )
    postings = assignments.select(F.explode("lists").alias("list"), "records")
    return VectorIndex(
        postings, broadcast_graph, record, ratio, settings.fewest_lists, recall
    )


def search(index: VectorIndex, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours: ``query_id``, ``rank`` (1-based), ``vec_id``, ``score``.

    The score is the double-precision cosine similarity of the original vectors, and ties go to the smaller id. A query
    never matches its own id. Invalid queries (see ``build_index``) produce no rows. Rows that share an id are
    deduplicated, keeping the highest score.
    """
    with storage.scratch_dir(queries.sparkSession, "search") as scratch:
        return store(
            _search_lists(index, _filter_valid_queries(index, queries), k, scratch)
        )


def measure_recall(index: VectorIndex, queries: DataFrame, k: int = 5) -> float:
    """Measure the recall@k of ``search`` on a hash-based sample of at most ``BLOCK_ROWS`` queries.

    Unlike ``sample_recall``, the ground truth comes from a brute-force search of every indexed vector, in one pass
    over the posting lists. Returns 1 if no query has a neighbour.
    """
    spark = queries.sparkSession
    record = index.record
    sample_hash = F.xxhash64("vec_id", "embedding")
    with storage.scratch_dir(spark, "recall") as scratch:
        sample = store(
            sample_by_hash(
                _filter_valid_queries(index, queries), sample_hash, BLOCK_ROWS
            ),
            scratch,
        )
        query_blocks = spark.sparkContext.broadcast(
            [
                _batch_to_records(batch, record)
                for batch in sample.toArrow().to_batches()
            ]
        )
        if not sum(map(len, query_blocks.value)):
            return 1.0

        def score_blocks(batch: pa.RecordBatch) -> Iterator[dict]:
            records = np.frombuffer(get_string_buffers(batch["records"])[0], record)
            blocks = np.split(records, range(BLOCK_ROWS, len(records), BLOCK_ROWS))
            yield search_block_pairs(
                (
                    (query_block, block)
                    for block in blocks
                    for query_block in query_blocks.value
                ),
                k,
            )

        ground_truth = _rank_top_k(
            map_batches(index.postings, score_blocks, _RESULT_SCHEMA), k
        ).select("query_id", "vec_id")
        joined = ground_truth.join(
            _search_lists(index, sample, k, scratch), ground_truth.columns, "left"
        )
        return joined.selectExpr("coalesce(avg(int(rank IS NOT NULL)), 1D)").first()[0]


def _search_lists(
    index: VectorIndex, queries: DataFrame, k: int, scratch: str
) -> DataFrame:
    """Search in passes, keeping only the running top ``k``. Each task handles one shard and a subset of its queries."""
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    postings, first_lists, last_lists = _assign_shards(index, n_cores)
    routed = _route_queries_to_shards(
        index, queries, max(index.fewest_lists, k + 1), first_lists, last_lists, scratch
    )
    query_bytes = index.record.itemsize + (last_lists - first_lists) // 8
    task_offsets = sizes_to_offsets(
        -(
            -_sum_by_key(routed, "shard", F.lit(1), len(first_lists))
            * query_bytes
            // SHARD_BYTES
        )
    )

    first_task = _look_up(task_offsets, "shard")
    task_count = _look_up(np.diff(task_offsets), "shard")
    postings = postings.filter(task_count > 0).withColumn(
        "task", F.explode(F.sequence(first_task, first_task + task_count - 1))
    )
    routed = routed.withColumn(
        "task", first_task + F.pmod(F.xxhash64("records"), task_count)
    )
    task_inputs = postings.unionByName(routed, allowMissingColumns=True)

    tasks_per_pass = n_cores * max(
        TASKS_PER_CORE, round(PASS_FRACTION * len(first_lists) / n_cores)
    )
    top_k = None
    n_tasks = max(int(task_offsets[-1]), 1)
    for start in range(0, n_tasks, tasks_per_pass):
        partition_id = (F.col("task") - start).cast("int")
        n_partitions = min(tasks_per_pass, n_tasks - start)
        partitioned = task_inputs.filter(
            partition_id.between(0, n_partitions - 1)
        ).repartitionById(n_partitions, partition_id)
        postings_first = partitioned.sortWithinPartitions(F.isnotnull("reads")).select(
            "list", "records", "reads"
        )
        hits = map_partitions(
            postings_first,
            partial(nearest_in_shard, record=index.record, k=k),
            _RESULT_SCHEMA,
        )
        top_k = _rank_top_k(
            (
                hits
                if top_k is None
                else hits.unionByName(store(top_k.drop("rank"), scratch))
            ),
            k,
        )
    return top_k


def _assign_shards(
    index: VectorIndex, n_cores: int
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return the postings with a ``shard`` column, plus the first and last list id of each shard.

    The lists are concatenated and split into equal byte ranges. A list that crosses a shard boundary, such as an
    oversized one in skewed data, is split by hash.
    """
    sizes = _sum_by_key(
        index.postings, "list", F.length("records"), len(index.graph.value.centroids)
    )
    offsets = sizes_to_offsets(np.maximum(sizes, 1))
    total_bytes = int(offsets[-1])
    shard_bytes = min(
        max(-(-total_bytes // n_cores), BLOCK_ROWS * index.record.itemsize), SHARD_BYTES
    )
    byte_offset = _look_up(offsets, "list") + F.pmod(
        F.xxhash64("records"), _look_up(np.diff(offsets), "list")
    )
    bounds = np.append(np.arange(0, total_bytes, shard_bytes), total_bytes)
    first_lists, last_lists = (
        np.searchsorted(offsets, pos, "right") - 1
        for pos in (bounds[:-1], bounds[1:] - 1)
    )
    return (
        index.postings.withColumn("shard", F.floor(byte_offset / shard_bytes)),
        first_lists,
        last_lists,
    )


def _route_queries_to_shards(
    index: VectorIndex,
    queries: DataFrame,
    min_probes: int,
    first_lists: np.ndarray,
    last_lists: np.ndarray,
    scratch: str,
) -> DataFrame:
    """Return one row per query and probed ``shard``. ``reads`` is a bitmask of lists to probe, starting at ``list``."""
    graph = index.graph
    record = index.record
    ratio = index.ratio

    def route_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        for query_slice in slice_queries(batch, len(graph.value.centroids)):
            records = _batch_to_records(query_slice, record)
            probe_mask = graph.value.reads(
                l2_normalize(records["vector"]), ratio, min_probes
            )
            shard_mask = (
                np.logical_or.reduceat(probe_mask, first_lists, axis=1)
                | probe_mask[:, last_lists]
            )
            shards = _group_values_by_row(*np.nonzero(shard_mask), len(records))
            yield {
                "records": _rows_to_binary(records),
                "reads": _rows_to_binary(np.packbits(probe_mask, axis=1)),
                "shards": shards,
            }

    routed = store(
        map_batches(
            queries, route_batch, "records binary, reads binary, shards array<long>"
        ),
        scratch,
    )
    first_byte = _look_up(first_lists // 8, "shard")
    last_byte = _look_up(last_lists // 8, "shard")
    return routed.select(
        F.explode("shards").alias("shard"), "records", "reads"
    ).withColumns(
        {
            "list": 8 * first_byte,
            "reads": F.substring(
                "reads",
                (first_byte + 1).cast("int"),
                (last_byte - first_byte + 1).cast("int"),
            ),
        }
    )


def _sum_by_key(rows: DataFrame, key: str, value_col: Column, size: int) -> np.ndarray:
    """Sum ``value_col`` by ``key`` into a dense array. Keys must be less than ``size``."""
    keys, sums = (
        column.to_numpy()
        for column in rows.groupBy(key).agg(F.sum(value_col)).toArrow().columns
    )
    totals = np.zeros(size, np.int64)
    totals[keys] = sums
    return totals


def _look_up(values: np.ndarray, index_col: str) -> Column:
    return F.get(
        array_literal(values.tolist(), LongType()), F.col(index_col).cast("int")
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    deduplicated = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _filter_valid_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    vector_dtype = index.record["vector"]
    valid_queries = _filter_valid_vectors(
        queries, "float" if vector_dtype.base == np.float32 else "double"
    )
    return valid_queries.filter(F.size("embedding") == vector_dtype.shape[0])


def _filter_valid_vectors(vectors: DataFrame, precision: str) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector with no null components.

    Relies on Spark ordering NaN above all numbers, and on ``array_contains`` never being false for an array with nulls.
    """
    min_value = F.array_min("embedding")
    max_value = F.array_max("embedding")
    return (
        vectors.select(
            F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{precision}>")
        )
        .filter(
            F.isnotnull("vec_id")
            & ~F.array_contains("embedding", F.lit(-np.inf).cast(precision))
        )
        .filter((max_value < np.inf) & ((max_value != 0) | (min_value != 0)))
    )


def _sample_vectors(
    vectors: DataFrame, dimension: int, settings: IndexSettings
) -> np.ndarray:
    """Return a non-empty sample of unit vectors, deduplicated so that repeated vectors do not bias the centroids."""
    sample_hash = F.xxhash64("vec_id", "embedding", F.lit(settings.seed))
    sample = (
        sample_by_hash(vectors, sample_hash, settings.sample_values // dimension)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    values = sample.flatten().to_numpy() if len(sample) else np.ones(dimension)
    return np.unique(l2_normalize(values.reshape(-1, dimension)), axis=0)


def _calibrate_pruning_ratio(
    graph: CentroidGraph,
    sample: np.ndarray,
    settings: IndexSettings,
    rng: np.random.Generator,
) -> tuple[float, float]:
    """Return the smallest pruning ratio that meets the recall target, and the recall measured with that ratio."""
    trial_ids = rng.permutation(len(sample))[: settings.trials]
    neighbours = brute_force_knn(sample[trial_ids], sample, settings.neighbours + 1)
    query_idx, neighbour_idx = np.nonzero(neighbours != trial_ids[:, None])
    if not len(query_idx):
        return 1.0, 1.0
    pair_idx, list_ids = graph.homes(
        sample[neighbours[query_idx, neighbour_idx]],
        settings.boundary_ratio,
        settings.replicas,
    )

    distances = cosine_to_distance(sample[trial_ids] @ graph.centroids.T)
    nearest_distances = np.sort(distances, axis=1)[:, : settings.fewest_lists]
    ratios = np.where(
        distances <= nearest_distances[:, -1:], 1, distances / nearest_distances[:, :1]
    )
    pair_starts = run_offsets(pair_idx)[:-1]
    ratio = float(
        np.quantile(
            np.minimum.reduceat(ratios[query_idx[pair_idx], list_ids], pair_starts),
            settings.recall,
        )
    )

    probe_mask = np.zeros(distances.shape, bool)
    probe_mask[graph.probes(sample[trial_ids], ratio, settings.fewest_lists)] = True
    return ratio, float(
        np.logical_or.reduceat(
            probe_mask[query_idx[pair_idx], list_ids], pair_starts
        ).mean()
    )


def _pack_posting_blocks(postings: DataFrame, record: np.dtype) -> DataFrame:
    def pack_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        list_ids, (data, offsets) = batch["list"].to_numpy(), get_string_buffers(
            batch["records"]
        )
        runs = run_offsets(list_ids)
        block_bytes = BLOCK_ROWS * record.itemsize
        counts = -(-np.diff(offsets[runs]) // block_bytes)
        starts = np.repeat(offsets[runs[:-1]], counts) + block_bytes * concat_ranges(
            np.zeros_like(counts), counts
        )
        yield {
            "list": np.repeat(list_ids[runs[:-1]], counts),
            "records": binary_array(data, np.append(starts, len(data))),
        }

    by_list = postings.hint("rebalance", "list").sortWithinPartitions("list")
    return map_batches(by_list, pack_batch, "list long, records binary")


def _batch_to_records(batch: pa.RecordBatch, record: np.dtype) -> np.ndarray:
    records = np.empty(len(batch), record)
    records["id"] = batch["vec_id"].to_numpy()
    records["vector"] = (
        batch["embedding"].flatten().to_numpy().reshape(records["vector"].shape)
    )
    return records


def _rows_to_binary(rows: np.ndarray) -> pa.Array:
    return binary_array(rows.tobytes(), np.arange(len(rows) + 1) * rows[:1].nbytes)


def _group_values_by_row(rows: np.ndarray, values: np.ndarray, n_rows: int) -> pa.Array:
    """Group (row, value) pairs into one list per row. The pairs must be sorted by row."""
    return list_array(
        values.astype(np.int64), np.searchsorted(rows, np.arange(n_rows + 1))
    )

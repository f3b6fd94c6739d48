"""Pack documents into training sequences with little padding, splitting only those that exceed the sequence length.

Chunks are hash-partitioned into shards of bounded size, so a large source or many duplicates cannot skew a task. Each
shard is packed by an island-model genetic algorithm. After every epoch, a shuffle migrates each island's best packing
to the next island in a ring. The search uses only lengths and bin ids, never the tokens.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwatch.llm.arrays import (
    binary_array,
    list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    struct_array,
)
from parcelwatch.llm.encoding import ENCODING_SLICE_BYTES, broadcast_encoder
from parcelwatch.llm.genetic import Island
from parcelwatch.llm.runtime import (
    map_groups,
    sliced_udf,
    store,
    sanitize_text,
    with_row_ids,
)
from parcelwatch.llm.vocabulary import Vocabulary
from parcelwatch.session import get_shuffle_partitions
from parcelwatch.sources import storage

_CHUNKS_SCHEMA = "array<struct<piece int, start long, length long, ids binary>>"
_ISLAND_SCHEMA = "shard long, island int, lengths array<int>, packings array<array<int>>, cost double"


@dataclass(frozen=True)
class EvolutionSettings:
    """Genetic algorithm settings. Rounding up to whole sequences wastes half a sequence per shard on average."""

    pieces_per_shard: int = 16_384
    islands: int = 4
    epochs: int = 3
    generations_per_epoch: int = 30
    seed: int = 0


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of ``capacity`` tokens (the last may be shorter).

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
    A null or empty text produces one chunk containing only ``end_id``. Every row is chunked, including duplicates and
    rows with a null id. Other columns are dropped.
    """
    encoder = broadcast_encoder(docs.sparkSession, vocabulary, None)

    def chunk_texts(texts: pa.Array) -> pa.Array:
        encoded = encoder.value.encode(texts)
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype("<u4")
        sizes = np.diff(offsets) + 1
        counts = -(-sizes // capacity)
        chunk_idx = concat_ranges(np.zeros_like(counts), counts)
        chunk_offsets = sizes_to_offsets(counts)
        lengths = np.minimum(
            sizes[offsets_to_segment_ids(chunk_offsets)] - chunk_idx * capacity,
            capacity,
        )
        payload = binary_array(ids, ids.itemsize * sizes_to_offsets(lengths)).cast(
            pa.binary()
        )
        chunks = struct_array(
            piece=chunk_idx.astype(np.int32),
            start=chunk_idx * capacity,
            length=lengths,
            ids=payload,
        )
        return list_array(chunks, chunk_offsets)

    chunk_udf = sliced_udf(
        docs.sparkSession, chunk_texts, _CHUNKS_SCHEMA, ENCODING_SLICE_BYTES
    )
    return docs.select("doc_id", chunk_udf(sanitize_text()).alias("pieces")).select(
        "doc_id", F.inline("pieces")
    )


def pack_sequences(
    chunks: DataFrame, capacity: int, evolution: EvolutionSettings = EvolutionSettings()
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``. Sequences are filled contiguously from offset 0.

    Every row is assigned exactly once. If (``doc_id``, ``piece``) is a unique key, the packing is deterministic for
    the same rows and settings, regardless of input partitioning.

    Raises:
        ValueError: If a ``length`` is null or not between 1 and ``capacity``.
    """
    chunks, key = with_row_ids(
        store(chunks.drop("sequence_id", "offset")), F.xxhash64("doc_id", "piece")
    )
    n_chunks, n_valid = chunks.select(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_chunks:
        raise ValueError(
            f"{n_chunks - n_valid} pieces do not have between 1 and {capacity} tokens"
        )
    n_shards = max(-(-n_chunks // evolution.pieces_per_shard), 1)

    with storage.scratch_dir(chunks.sparkSession, "packing") as scratch:
        item = F.struct(
            F.col(key).alias("id"), F.col("length").cast("int").alias("length")
        )
        by_shard = chunks.groupBy(
            F.pmod(F.xxhash64(key), F.lit(n_shards)).alias("shard")
        )
        shards = store(
            by_shard.agg(F.sort_array(F.collect_list(item)).alias("items")), scratch
        )
        best_packings = _evolve_packings(
            shards.selectExpr("shard", "items.length AS lengths"),
            n_shards,
            capacity,
            evolution,
        )
        binned = shards.join(best_packings, "shard").selectExpr(
            "shard", "inline(arrays_zip(items, bin))"
        )
        binned = binned.selectExpr(
            "items.*", f"bin * {n_shards}L + shard AS sequence_id"
        )
        offset = F.sum("length").over(
            Window.partitionBy("sequence_id").orderBy("id")
        ) - F.col("length")
        assignments = store(
            binned.select(F.col("id").alias(key), "sequence_id", offset.alias("offset"))
        )
    return chunks.join(assignments, key).drop(key)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with the concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _evolve_packings(
    shards: DataFrame, n_shards: int, capacity: int, evolution: EvolutionSettings
) -> DataFrame:
    """Return each shard's lowest-cost packing across all islands, as the ``bin`` assigned to each item."""
    # Islands are small but CPU-intensive, so set the partition count explicitly instead of basing it on data size.
    n_partitions = min(
        n_shards * evolution.islands, get_shuffle_partitions(shards.sparkSession)
    )
    islands = shards.withColumn(
        "island", F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1)))
    )
    for epoch in range(evolution.epochs):
        partitioned = islands.repartition(n_partitions, "shard", "island")
        islands = map_groups(
            partitioned,
            ["shard", "island"],
            partial(_run_epoch, epoch, capacity, evolution),
            _ISLAND_SCHEMA,
        )
    best_packing = F.min_by(F.col("packings")[0], F.struct("cost", "island"))
    return (
        islands.filter("lengths IS NOT NULL")
        .groupBy("shard")
        .agg(best_packing.alias("bin"))
    )


def _run_epoch(
    epoch: int, capacity: int, evolution: EvolutionSettings, arrivals: pa.Table
) -> dict:
    """Evolve one island for an epoch and return its new state row and a migrant row for the next island.

    ``arrivals`` holds the island's current state row and any incoming migrant row, which has null ``lengths``.
    """
    arrivals = arrivals.take(np.argsort(arrivals["lengths"].is_null().to_numpy()))
    shard_id = arrivals["shard"][0].as_py()
    island_id = arrivals["island"][0].as_py()
    lengths = arrivals["lengths"][0].values.to_numpy()
    island = Island(
        lengths,
        capacity,
        np.random.default_rng([evolution.seed, shard_id, island_id, epoch]),
    )
    if epoch:
        population = [
            packing.values.to_numpy()
            for row in arrivals["packings"]
            for packing in row.values
        ]
    else:
        population = island.found()
    population = island.evolve(population, evolution.generations_per_epoch)
    return {
        "shard": [shard_id, shard_id],
        "island": [island_id, (island_id + 1) % evolution.islands],
        "lengths": [lengths, None],
        "packings": [population, population[:1]],
        "cost": [island.cost(population[0])] * 2,
    }

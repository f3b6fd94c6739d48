"""Compute each document's set of word shingles, keeping only those shared with other documents.

Shingles are shuffled as 64-bit hashes, in buckets sized to fit in a task's memory. Each task computes document
frequencies for its bucket and reduces its output in two ways. Shingles found in only one document cannot match, so
they are dropped. Shingles with identical posting lists are interchangeable, so they are merged into one weighted token.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.llm.arrays import (
    get_string_buffers,
    find_sorted_indices,
    list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    group_indices_by_key,
    concat_ranges,
    run_offsets,
    struct_array,
)
from parcelwatch.llm.runtime import bucket_count, map_groups, map_texts, store
from parcelwatch.llm.words import combine, split_words, window_hashes

SHINGLES_PER_BUCKET = 1_000_000

# Shingles above this document frequency are salted across all buckets. The threshold scales with the corpus so that
# at most MAX_COMMON_SHINGLES exceed it.
COMMON_FROM = 1000
MAX_COMMON_SHINGLES = 1_000_000
# Shingle sets with more copies than this are deduplicated before the shuffle. This threshold scales in the same way.
COPIED_FROM = 16
MAX_TRACKED_DUPLICATES = 1_000_000

_SLICE_BYTES = 4 << 20
_DIGEST_DTYPE = "S16"
_SUMMARY_SCHEMA = (
    "members array<struct<row long, doc_id long, digest binary, size long>>, "
    "repeated array<struct<shingle long, documents long>>"
)
_TOKEN_SCHEMA = "row long, frequency long, leader long, signature long, weight long"


class ShingleSets(NamedTuple):
    """The shingle sets of a corpus.

    Attributes:
        members: Each document's ``row`` and ``doc_id`` with the ``size`` and ``digest`` of its set. Documents have
            the same digest if their sets are equal and non-empty.
        distinct: Each ``digest`` with its ``size``, its minimum ``row``, and its ``first`` document by id.
        tokens: Each ``row`` with its shared tokens, keyed by ``leader`` and ``signature``, and their ``frequency``
            and ``weight``. Among rows with the same digest, only the minimum row id is guaranteed to be present.
    """

    members: DataFrame
    distinct: DataFrame
    tokens: DataFrame


def shingle_corpus(docs: DataFrame, width: int, scratch: str) -> ShingleSets:
    """Build the shingle sets in two passes over ``row``, ``doc_id`` and ``text``.

    The first pass finds duplicate sets and common shingles. The second partitions the shingles into buckets.
    """
    summaries = store(
        map_texts(
            docs, partial(_summarize_batch, width), _SUMMARY_SCHEMA, _SLICE_BYTES
        ),
        scratch,
    )
    members = summaries.select(F.inline("members"))
    first_doc = F.min(
        F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "row")
    ).alias("first")
    distinct = members.groupBy("digest", "size").agg(
        F.min("row").alias("row"), first_doc, F.count("*").alias("copies")
    )
    distinct = store(distinct, scratch)
    n_docs, n_shingles = (
        value or 0
        for value in distinct.selectExpr("sum(copies)", "sum(copies * size)").first()
    )

    doc_counts = (
        summaries.select(F.inline("repeated"))
        .groupBy("shingle")
        .agg(F.sum("documents").alias("documents"))
    )
    common = _broadcast_sorted(
        doc_counts.filter(
            F.col("documents") > max(COMMON_FROM, n_shingles // MAX_COMMON_SHINGLES)
        ),
        np.int64,
    )
    frequent_sets = distinct.filter(
        F.col("copies") > max(COPIED_FROM, n_docs // MAX_TRACKED_DUPLICATES)
    )
    duplicates = _broadcast_sorted(frequent_sets.select("digest", "row"), _DIGEST_DTYPE)
    n_buckets = bucket_count(docs.sparkSession, n_shingles, SHINGLES_PER_BUCKET)
    postings = map_texts(
        docs.select("row", "text"),
        lambda batch: _partition_shingles(
            *_build_postings(batch, width, *duplicates.value),
            common.value[0],
            n_buckets,
        ),
        "bucket int, shingles binary, rows binary",
        _SLICE_BYTES,
    )
    bucket_tokens = map_groups(
        postings,
        ["bucket"],
        lambda bucket: _build_shared_tokens(bucket, *common.value),
        _TOKEN_SCHEMA,
    )
    tokens = bucket_tokens.groupBy("row", "frequency", "leader", "signature").agg(
        F.sum("weight").alias("weight")
    )
    return ShingleSets(members, distinct, tokens)


def shingle_texts(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, with their offsets.

    A text with at least one word but fewer than ``width`` yields a single shingle.
    """
    words = split_words(texts, lower=True)
    starts = sizes_to_offsets(words.counts + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = window_hashes(padded, width)[concat_ranges(starts[:-1], counts)].view(
        np.int64
    )
    offsets = sizes_to_offsets(counts)
    for start, stop in zip(offsets, offsets[1:]):
        shingles[start:stop].sort()
    runs = run_offsets(shingles, offsets_to_segment_ids(offsets))
    return shingles[runs[:-1]], np.searchsorted(runs, offsets)


def _broadcast_sorted(lookup: DataFrame, key_dtype) -> Broadcast:
    """Broadcast a key-value table as two arrays sorted by key. The caller must bound the table's size."""
    keys, values = (
        column.to_numpy()
        for column in lookup.toArrow().sort_by(lookup.columns[0]).columns
    )
    return lookup.sparkSession.sparkContext.broadcast((keys.astype(key_dtype), values))


def _compute_digests(
    rows: np.ndarray, shingles: np.ndarray, offsets: np.ndarray
) -> list[bytes]:
    shingle_sets = np.split(shingles, offsets[1:-1])
    return [
        xxhash.xxh3_128_digest(hashes) if len(hashes) else row.tobytes()
        for row, hashes in zip(rows, shingle_sets)
    ]


def _summarize_batch(width: int, batch: pa.RecordBatch) -> dict:
    """Summarize a batch in one row: its documents, and counts of the shingles found in multiple distinct sets.

    Summing these counts across batches estimates the document frequency of common shingles.
    """
    shingles, offsets = shingle_texts(batch["text"], width)
    digests = _compute_digests(batch["row"].to_numpy(), shingles, offsets)
    sizes = np.diff(offsets)
    _, unique_indices = np.unique(np.array(digests, _DIGEST_DTYPE), return_index=True)
    shingles, doc_counts = np.unique(
        shingles[concat_ranges(offsets[unique_indices], sizes[unique_indices])],
        return_counts=True,
    )
    members = struct_array(
        row=batch["row"], doc_id=batch["doc_id"], digest=digests, size=sizes
    )
    repeated = struct_array(
        shingle=shingles[doc_counts > 1], documents=doc_counts[doc_counts > 1]
    )
    return {
        "members": list_array(members, [0, len(members)]),
        "repeated": list_array(repeated, [0, len(repeated)]),
    }


def _build_postings(
    batch: pa.RecordBatch,
    width: int,
    duplicate_digests: np.ndarray,
    canonical_rows: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of shingles and row ids, skipping known duplicates of a canonical row."""
    rows, (shingles, offsets) = batch["row"].to_numpy(), shingle_texts(
        batch["text"], width
    )
    indices = find_sorted_indices(
        duplicate_digests,
        np.array(_compute_digests(rows, shingles, offsets), _DIGEST_DTYPE),
    )
    sizes = np.diff(offsets)
    matched = np.flatnonzero(indices >= 0)
    sizes[matched[canonical_rows[indices[matched]] != rows[matched]]] = 0
    return shingles[concat_ranges(offsets[:-1], sizes)], np.repeat(rows, sizes)


def _partition_shingles(
    shingles: np.ndarray, rows: np.ndarray, common_shingles: np.ndarray, n_buckets: int
) -> dict:
    """Hash-partition postings into one row per bucket, salting common shingles with the row id.

    Row ids occur in runs, so delta encoding lets them compress to a few bits each.
    """
    keys = shingles.astype(np.uint64)
    is_common = find_sorted_indices(common_shingles, shingles) >= 0
    keys[is_common] = combine(keys[is_common], rows[is_common].view(np.uint64))
    buckets = dict(group_indices_by_key(keys % n_buckets))
    compress = zstandard.ZstdCompressor(level=1).compress
    return {
        "bucket": list(buckets),
        "shingles": [shingles[indices].tobytes() for indices in buckets.values()],
        "rows": [
            compress(np.diff(rows[indices], prepend=0)) for indices in buckets.values()
        ],
    }


def _build_shared_tokens(
    bucket: pa.Table, common_shingles: np.ndarray, common_frequencies: np.ndarray
) -> dict:
    """Merge a bucket's shared shingles into weighted tokens.

    A token is keyed by its minimum row id and a hash of all its row ids. A common shingle is keyed by its own hash.
    """
    decompress = zstandard.ZstdDecompressor().decompress
    shingles = get_string_buffers(bucket["shingles"].combine_chunks())[0].view(np.int64)
    rows = np.concatenate(
        [
            np.frombuffer(decompress(chunk), np.int64).cumsum()
            for chunk in bucket["rows"].to_pylist()
        ]
    )
    order = np.argsort(shingles)
    shingles, rows = shingles[order], rows[order]

    offsets = run_offsets(shingles)
    starts, sizes = offsets[:-1], np.diff(offsets)
    frequency = sizes.copy()
    leader = np.minimum.reduceat(rows, starts)
    signature = np.add.reduceat(combine(rows.view(np.uint64), 1), starts).view(np.int64)
    indices = find_sorted_indices(shingles[starts], common_shingles)
    common_indices = indices[indices >= 0]
    frequency[common_indices] = common_frequencies[indices >= 0]
    leader[common_indices] = signature[common_indices] = common_shingles[indices >= 0]

    shared = np.flatnonzero(frequency > 1)
    shared = shared[np.lexsort([signature[shared], leader[shared]])]
    token_offsets = run_offsets(leader[shared], signature[shared])
    tokens = shared[token_offsets[:-1]]
    per_token = {
        "frequency": frequency[tokens],
        "leader": leader[tokens],
        "signature": signature[tokens],
    }
    per_row = {
        name: np.repeat(values, sizes[tokens]) for name, values in per_token.items()
    }
    weights = np.repeat(np.diff(token_offsets), sizes[tokens])
    return {
        "row": rows[concat_ranges(starts[tokens], sizes[tokens])],
        **per_row,
        "weight": weights,
    }

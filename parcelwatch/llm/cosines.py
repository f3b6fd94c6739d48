"""Per-task vector search: find each query's top-k neighbours by cosine similarity in the task's posting lists.

Input vectors are records with ``id`` and ``vector`` fields. Results have the columns ``query_id``, ``vec_id`` and
``score``.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from parcelwatch.llm.arrays import get_string_buffers, concat_ranges, run_offsets
from parcelwatch.llm.centroids import l2_normalize

# Maximum vectors per block. Posting lists and the queries that probe them are split to this size, regardless of skew.
BLOCK_ROWS = 1024

# Maximum number of (query, posting list) pairs processed at once.
_MAX_PAIRS_PER_BATCH = 1_000_000


class _Shard(NamedTuple):
    """A task's postings, split into blocks. Block ``i`` is ``members[blocks[i]]`` and belongs to ``lists[i]``."""

    members: np.ndarray
    directions: np.ndarray
    blocks: list[slice]
    lists: np.ndarray


def slice_queries(queries: pa.RecordBatch, n_lists: int) -> Iterator[pa.RecordBatch]:
    step = min(max(_MAX_PAIRS_PER_BATCH // n_lists, 1), BLOCK_ROWS)
    return (queries.slice(start, step) for start in range(0, len(queries), step))


def nearest_in_shard(
    batches: Iterator[pa.RecordBatch], record: np.dtype, k: int
) -> Iterator[dict]:
    """Buffer the postings, then stream the queries in slices and yield their top-k neighbours.

    Posting rows must come first and are identified by a null ``reads``.
    """
    postings, shard = [], None
    for batch in batches:
        if n_postings := batch["reads"].null_count:
            postings.append(
                pa.table(batch[:n_postings])
                .group_by(["list", "records"], use_threads=False)
                .aggregate([])
            )
        if n_postings == len(batch) or not postings:
            continue
        shard = shard or _load_shard(pa.concat_tables(postings).sort_by("list"), record)
        for chunk in slice_queries(
            batch[n_postings:], max(len(shard.blocks), np.ptp(shard.lists))
        ):
            bits = np.unpackbits(
                get_string_buffers(chunk["reads"])[0].reshape(len(chunk), -1), axis=1
            ).view(bool)
            probe_mask = bits.T[shard.lists - chunk["list"][0].as_py()]
            yield _search_shard(
                shard,
                np.frombuffer(get_string_buffers(chunk["records"])[0], record),
                probe_mask,
                k,
            )


def search_block_pairs(pairs: Iterable, k: int) -> dict:
    """Return the top-k results per query across (query block, member block) pairs."""
    return _merge_top_k((_search_block(*pair, k) for pair in pairs), k)


def _load_shard(postings: pa.Table, record: np.dtype) -> _Shard:
    data, offsets = get_string_buffers(postings["records"].combine_chunks())
    members = np.frombuffer(data, record)
    list_ids = np.repeat(
        postings["list"].to_numpy(), np.diff(offsets) // record.itemsize
    )
    runs = run_offsets(list_ids)
    bounds = run_offsets(
        list_ids,
        concat_ranges(np.zeros(len(runs) - 1, np.int64), np.diff(runs)) // BLOCK_ROWS,
    )
    return _Shard(
        members,
        l2_normalize(members["vector"]),
        list(map(slice, bounds, bounds[1:])),
        list_ids[bounds[:-1]],
    )


def _search_shard(
    shard: _Shard, queries: np.ndarray, probe_mask: np.ndarray, k: int
) -> dict:
    """Prune candidates that cannot reach the top k in single precision, then score the rest in double precision."""
    unit_queries = l2_normalize(queries["vector"])
    max_scores, thresholds = _compute_score_bounds(
        shard, queries["id"], unit_queries, probe_mask, k
    )
    candidates = [np.zeros((2, 0), np.int64)]
    results = []
    for block, is_active in zip(shard.blocks, probe_mask & (max_scores >= thresholds)):
        if not len(active := np.flatnonzero(is_active)):
            continue
        query_idx, member_idx = np.nonzero(
            unit_queries[active] @ shard.directions[block].T >= thresholds[active, None]
        )
        if len(query_idx) > (k + 1) * len(active):
            results.append(_search_block(queries[active], shard.members[block], k))
        else:
            candidates.append([active[query_idx], block.start + member_idx])

    pairs = np.concatenate(candidates, axis=1)
    for query_idx, member_idx in np.split(
        pairs, range(BLOCK_ROWS, pairs.shape[1], BLOCK_ROWS), axis=1
    ):
        not_self = queries["id"][query_idx] != shard.members["id"][member_idx]
        query_rows = queries.take(query_idx[not_self])
        member_rows = shard.members.take(member_idx[not_self])
        (left, left_norms), (right, right_norms) = _rescale_vectors(
            query_rows["vector"]
        ), _rescale_vectors(member_rows["vector"])
        results.append(
            (
                query_rows["id"].copy(),
                member_rows["id"].copy(),
                (left * right).sum(axis=1) / (left_norms * right_norms),
            )
        )
    return _merge_top_k(results, k)


def _compute_score_bounds(
    shard: _Shard,
    query_ids: np.ndarray,
    unit_queries: np.ndarray,
    probe_mask: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's maximum cosine per block, and a lower bound on its top-k scores that allows for rounding."""
    max_scores = np.full(probe_mask.shape, -np.inf, np.float32)
    top_ids = np.zeros(probe_mask.shape, np.int64)
    for block_idx, block in enumerate(shard.blocks):
        if len(active := np.flatnonzero(probe_mask[block_idx])):
            cosines = unit_queries.take(active, axis=0) @ shard.directions[block].T
            best_idx = cosines.argmax(axis=1)
            max_scores[block_idx, active] = cosines[np.arange(len(active)), best_idx]
            top_ids[block_idx, active] = shard.members["id"][block.start + best_idx]

    remaining_scores = np.where(top_ids == query_ids, -np.inf, max_scores)
    for _ in range(min(k - 1, len(shard.blocks))):
        remaining_scores[
            top_ids
            == top_ids[remaining_scores.argmax(axis=0), np.arange(len(query_ids))]
        ] = -np.inf
    return (
        max_scores,
        remaining_scores.max(axis=0)
        - 2 * (unit_queries.shape[1] + 8) * np.finfo(np.float32).eps,
    )


def _merge_top_k(results: Iterable, k: int) -> dict:
    return dict(
        zip(
            ("query_id", "vec_id", "score"),
            _top_k_per_query(*map(np.concatenate, zip(*results)), k),
        )
    )


def _search_block(
    queries: np.ndarray, members: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Select candidates with a matrix product, then rescore them pairwise because its rounding varies by position."""
    if len(np.unique(members["id"])) < len(members):
        members = np.unique(members.view(f"V{members.itemsize}")).view(members.dtype)
    n_candidates = min(k + len(members) - len(np.unique(members["id"])), len(members))
    (left, left_norms), (right, right_norms) = _rescale_vectors(
        queries["vector"]
    ), _rescale_vectors(members["vector"])
    not_self = queries["id"][:, None] != members["id"]
    approx = np.where(
        not_self, left @ right.T / np.outer(left_norms, right_norms), -np.inf
    )
    query_idx, member_idx = np.nonzero(
        not_self
        & (
            approx
            >= np.partition(approx, -n_candidates, axis=1)[:, [-n_candidates]] - 1e-9
        )
    )

    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), BLOCK_ROWS):
        chunk = slice(start, start + BLOCK_ROWS)
        scores[chunk] = (left[query_idx[chunk]] * right[member_idx[chunk]]).sum(axis=1)
    return _top_k_per_query(
        queries["id"][query_idx],
        members["id"][member_idx],
        scores / (left_norms[query_idx] * right_norms[member_idx]),
        k,
    )


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled float64 vectors and their norms. Power-of-two scaling preserves cosines and prevents overflow."""
    vectors = vectors.astype(np.float64)
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled, np.sqrt((scaled * scaled).sum(axis=1))


def _top_k_per_query(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the ``k`` highest-scoring results per query, deduplicated by vector id."""
    order = np.lexsort([-scores, vec_ids, query_ids])
    order = order[run_offsets(query_ids[order], vec_ids[order])[:-1]]
    order = order[np.lexsort([-scores[order], query_ids[order]])]
    runs = run_offsets(query_ids[order])
    order = order[concat_ranges(runs[:-1], np.minimum(np.diff(runs), k))]
    return query_ids[order], vec_ids[order], scores[order]

"""Find repeats using word-level suffix trees, partitioned to fit in one task (based on Mansour et al., "ERa", 2011).

Suffixes that share a prefix form a subtree. Each prefix is extended until its subtree is small enough, and the
subtrees are then hash-partitioned into groups that are built independently.

Shuffling suffixes as text would copy the corpus once per word of depth. Instead, each suffix is shuffled as
fingerprints of its first 1, 4, 16, ... words, so node depths are resolved only at those steps, up to one word past the
minimum repeat length. A longer repeat is a chain of deep nodes, and only the chain's two endpoints are reported.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.llm.arrays import (
    find_sorted_indices,
    offsets_to_segment_ids,
    group_indices_by_key,
    run_offsets,
)
from parcelwatch.llm.runtime import bucket_count, map_groups, map_texts
from parcelwatch.llm.words import combine, split_words, window_hashes

SUFFIXES_PER_GROUP = 500_000
SUBTREES_PER_GROUP = 2
# Subtree capacity scales so that at most this many prefixes per length need extending, bounding the partition plan.
MAX_PREFIXES = 1_000_000


class SuffixTree(NamedTuple):
    """Suffix indices in leaf order (``leaves``) and the depth at which each branches from its predecessor."""

    leaves: np.ndarray
    branch_depths: np.ndarray

    @classmethod
    def build(cls, labels: list[np.ndarray], depths: list[int]) -> "SuffixTree":
        """Build the tree by sorting each node's leaves by their next label, skipping single-leaf nodes."""
        n_leaves = len(labels[0])
        leaves = np.arange(n_leaves)
        branch_depths = np.zeros(n_leaves, np.int64)
        active = np.arange(n_leaves)
        nodes = np.zeros(n_leaves, np.int64)
        for label, depth in zip(labels, depths):
            leaves[active] = leaves[active][np.lexsort([label[leaves[active]], nodes])]
            child_offsets = run_offsets(nodes, label[leaves[active]])
            branch_depths[np.delete(active, child_offsets[:-1])] = depth
            nodes = offsets_to_segment_ids(child_offsets)
            is_shared = np.diff(child_offsets)[nodes] > 1
            active = active[is_shared]
            nodes = nodes[is_shared]
        return cls(leaves, branch_depths)

    def nodes_at(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's shallowest node at ``depth`` or deeper, and whether that node is internal."""
        nodes = np.empty_like(self.leaves)
        nodes[self.leaves] = np.cumsum(self.branch_depths < depth)
        return nodes, np.bincount(nodes)[nodes] > 1


def find_maximal_repeats(passages: DataFrame, min_words: int) -> DataFrame:
    """Return each ``passage`` containing repeats of at least ``min_words``, with the word ``spans`` they cover.

    Args:
        passages: A materialized table with a unique ``passage`` id, ``text``, ``n_suffixes`` (the number of suffixes
            of at least ``min_words``) and ``has_copies`` (whether the corpus has duplicates omitted from this table).
    """
    spark = passages.sparkSession
    depths = [1 << bit for bit in range(0, (min_words - 1).bit_length(), 2)] + [
        min_words
    ]
    total_suffixes = passages.select(F.sum("n_suffixes")).first()[0] or 0
    n_groups = bucket_count(spark, total_suffixes, SUFFIXES_PER_GROUP)
    capacity = max(
        total_suffixes // min(SUBTREES_PER_GROUP * n_groups, MAX_PREFIXES), 1
    )
    skewed_prefixes = spark.sparkContext.broadcast(
        find_skewed_prefixes(passages, depths, capacity)
    )

    partitioned = map_texts(
        passages.select("passage", "has_copies", "text"),
        lambda batch: _partition_suffixes(
            batch, depths, skewed_prefixes.value, n_groups
        ),
        "group int, suffixes binary",
    )
    schema = "passage long, start int, opens boolean, closes boolean"
    boundaries = map_groups(
        partitioned,
        ["group"],
        lambda group: _find_repeat_boundaries(group, depths),
        schema,
    )
    first_starts, last_starts = (
        F.sort_array(F.collect_list(F.when(F.col(flag), F.col("start"))))
        for flag in ("opens", "closes")
    )
    spans = F.zip_with(
        first_starts, last_starts, lambda first, last: F.array(first, last + min_words)
    )
    return boundaries.groupBy("passage").agg(spans.alias("spans"))


def find_skewed_prefixes(
    passages: DataFrame, depths: list[int], capacity: int
) -> list[np.ndarray]:
    """Return the prefixes shared by more than ``capacity`` suffixes, as one sorted array per depth that has any."""
    skewed_prefixes: list[np.ndarray] = []
    for level in range(len(depths)):
        ancestor_prefixes = tuple(skewed_prefixes)

        def count_prefixes(batch: pa.RecordBatch) -> dict:
            fingerprints, _, _ = _fingerprint_suffixes(
                batch["text"], depths[: level + 1], depths[-1]
            )
            prefixes, counts = np.unique(
                fingerprints[-1][
                    _compute_prefix_levels(fingerprints, ancestor_prefixes) == level
                ],
                return_counts=True,
            )
            return {"prefix": prefixes.view(np.int64), "suffixes": counts}

        partial_counts = map_texts(
            passages.select("text"), count_prefixes, "prefix long, suffixes long"
        )
        totals = partial_counts.groupBy("prefix").agg(
            F.sum("suffixes").alias("suffixes")
        )
        over_capacity = (
            totals.filter(F.col("suffixes") > capacity).toArrow()["prefix"].to_numpy()
        )
        if not len(over_capacity):
            break
        skewed_prefixes.append(np.sort(over_capacity.view(np.uint64)))
    return skewed_prefixes


def _fingerprint_suffixes(
    texts: pa.Array, depths: list[int], min_words: int
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return the fingerprints, text index and starting word index of every suffix of at least ``min_words``."""
    words = split_words(texts)
    hashes, (starts, offsets) = words.hashes(), words.windows(min_words)
    text_ids = offsets_to_segment_ids(offsets)
    return (
        [window_hashes(hashes, depth)[starts] for depth in depths],
        text_ids,
        starts - words.offsets[text_ids],
    )


def _compute_prefix_levels(
    fingerprints: list[np.ndarray], skewed_prefixes
) -> np.ndarray:
    """Return the number of times each suffix's prefix must be extended."""
    levels = np.zeros(len(fingerprints[0]), np.int64)
    active = np.arange(len(fingerprints[0]))
    for level_fingerprints, prefixes in zip(fingerprints, skewed_prefixes):
        active = active[find_sorted_indices(prefixes, level_fingerprints[active]) >= 0]
        levels[active] += 1
    return levels


def _suffix_dtype(depths: list[int]) -> np.dtype:
    """Return the structured dtype of a suffix record.

    ``before`` and ``after`` hash the deepest prefix extended by one word on that side, or are 0 if there is none.
    """
    path_fields = [
        ("shallow", "<u4", (len(depths) - 1,)),
        ("deep", "<u8"),
        ("before", "<u8"),
        ("after", "<u8"),
    ]
    return np.dtype(
        [*path_fields, ("passage", "<i8"), ("start", "<i4"), ("has_copies", "?")]
    )


def _partition_suffixes(
    batch: pa.RecordBatch,
    depths: list[int],
    skewed_prefixes: list[np.ndarray],
    n_groups: int,
) -> dict:
    """Partition a batch's suffixes by prefix, returning one row per group of subtrees.

    A prefix that is still skewed at full depth is a known repeat and needs no tree. A run of such suffixes is
    treated as a duplicated passage, and only its two endpoints are emitted, to arbitrary groups.
    """
    fingerprints, text_ids, starts = _fingerprint_suffixes(
        batch["text"], depths, depths[-1]
    )
    levels = _compute_prefix_levels(fingerprints, skewed_prefixes)
    is_known_repeat = levels == len(depths)
    is_same_run = (text_ids[1:] == text_ids[:-1]) & (
        is_known_repeat[1:] == is_known_repeat[:-1]
    )

    suffixes = np.zeros(len(starts), _suffix_dtype(depths))
    for level, level_fingerprints in enumerate(fingerprints[:-1]):
        suffixes["shallow"][:, level] = level_fingerprints >> 32
    suffixes["deep"], suffixes["start"], suffixes["passage"] = (
        fingerprints[-1],
        starts,
        batch["passage"].to_numpy()[text_ids],
    )
    suffixes["before"][1:] = suffixes["after"][:-1] = np.where(
        is_same_run, window_hashes(fingerprints[-1], 2) | 1, 0
    )
    suffixes["has_copies"] = np.asarray(batch["has_copies"])[text_ids] | is_known_repeat

    position_hashes = combine(
        suffixes["passage"].astype(np.uint64), starts.view(np.uint64)
    )
    partition_keys = np.choose(levels, [*fingerprints, position_hashes])
    emit_indices = np.flatnonzero(
        ~is_known_repeat | (suffixes["before"] == 0) | (suffixes["after"] == 0)
    )
    groups = dict(group_indices_by_key(partition_keys[emit_indices] % n_groups))
    return {
        "group": list(groups),
        "suffixes": [
            _pack_byte_planes(suffixes.take(emit_indices[indices]))
            for indices in groups.values()
        ],
    }


def _pack_byte_planes(records: np.ndarray) -> bytes:
    """Transpose records into byte planes so that low-entropy bytes compress well in the shuffle."""
    return records.view(np.uint8).reshape(len(records), -1).T.tobytes()


def _unpack_byte_planes(blocks: list[bytes], record: np.dtype) -> np.ndarray:
    planes = np.hstack(
        [
            np.frombuffer(block, np.uint8).reshape(record.itemsize, -1)
            for block in blocks
        ]
    )
    return np.frombuffer(planes.T.tobytes(), record)


def _find_repeat_boundaries(group: pa.Table, depths: list[int]) -> dict:
    """Return the suffixes under deep internal nodes where a repeat cannot be extended to the left or to the right."""
    suffixes = _unpack_byte_planes(group["suffixes"].to_pylist(), _suffix_dtype(depths))
    before = suffixes["before"]
    after = suffixes["after"]
    has_copies = suffixes["has_copies"]
    tree = SuffixTree.build(
        [*suffixes["shallow"].T, suffixes["deep"], after], [*depths, depths[-1] + 1]
    )
    nodes, is_repeat = tree.nodes_at(depths[-1])
    _, extends_right = tree.nodes_at(depths[-1] + 1)
    _, extends_left = SuffixTree.build([nodes, before], [1, 2]).nodes_at(2)

    opens_span = (is_repeat | has_copies) & (
        (before == 0) | ~(extends_left | has_copies)
    )
    closes_span = (is_repeat | has_copies) & (
        (after == 0) | ~(extends_right | has_copies)
    )
    columns = {
        "passage": suffixes["passage"],
        "start": suffixes["start"],
        "opens": opens_span,
        "closes": closes_span,
    }
    return {name: values[opens_span | closes_span] for name, values in columns.items()}

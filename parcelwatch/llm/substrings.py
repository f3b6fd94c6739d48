"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus.

Duplicates are found with suffix trees. Most suffixes become unique well before the minimum match length, so they are
pruned first. Each word window has an anchor (minimizer): the shorter n-gram within it that has the lowest hash. Equal
windows have equal anchors, so a window whose anchor occurs only once cannot be a duplicate.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.llm.arrays import (
    offsets_to_segment_ids,
    run_offsets,
    struct_array,
    segment_sums,
)
from parcelwatch.llm.runtime import (
    map_texts,
    sliced_udf,
    store,
    sanitize_text,
    with_struct_fields,
    with_row_ids,
)
from parcelwatch.llm.suffix_trees import find_maximal_repeats
from parcelwatch.llm.words import split_words, window_hashes
from parcelwatch.sources import storage

_ANCHOR_SCHEMA = "row long, anchor long, start int, stop int, uses int"
_PASSAGE_SCHEMA = "row long, start int, n_suffixes int, digest binary, text string"
_REMOVAL_SCHEMA = "struct<n_words long, n_removed long, removed_spans array<array<int>>, kept_text string>"


def remove_duplicate_substrings(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that also occurs elsewhere, in any document.

    All occurrences are removed, including the first, and duplicates are detected on the original input. Words are
    split on ASCII whitespace and compared exactly. Adds ``n_words``, ``n_removed``, ``removed_spans`` (zero-based,
    half-open word ranges) and ``kept_text``, in which the remaining words keep their trailing whitespace.

    Text without duplicates is preserved byte for byte, and null text is treated as empty. Duplicate rows match each
    other, so all their words are removed if they have at least ``min_words``. Null ids do not affect the result.
    """
    if min_words < 1:
        raise ValueError("a repeat must have at least one word")
    docs, id_col = with_row_ids(docs.drop("removed_spans"), F.col("doc_id"))
    spans = _find_duplicate_spans(
        docs.select(F.col(id_col).alias("row"), "text"), min_words
    )
    joined = _hash_join_to_docs(
        docs, spans.toDF(id_col, "removed_spans"), id_col, "left"
    ).drop(id_col)
    return with_struct_fields(
        joined,
        sliced_udf(docs.sparkSession, _remove_spans, _REMOVAL_SCHEMA)(
            sanitize_text(), "removed_spans"
        ),
    )


def _find_duplicate_spans(docs: DataFrame, min_words: int) -> DataFrame:
    """Return the duplicate spans of each ``row`` that has any. Passages are deduplicated before building the trees."""
    with storage.scratch_dir(docs.sparkSession, "substrings") as scratch:
        candidates = _hash_join_to_docs(
            docs, _find_candidate_windows(docs, min_words, scratch), "row", "inner"
        )
        occurrences = store(
            map_texts(
                candidates, partial(_extract_passages, min_words), _PASSAGE_SCHEMA
            ),
            scratch,
        )
        distinct = occurrences.groupBy("digest", "n_suffixes").agg(
            F.first("text").alias("text"), (F.count("*") > 1).alias("has_copies")
        )
        passages = store(
            distinct.withColumn("passage", F.monotonically_increasing_id()), scratch
        )

        repeats = find_maximal_repeats(passages, min_words).join(
            passages.select("passage", "digest"), "passage"
        )
        doc_spans = F.expr(
            "transform(spans, span -> array(start + span[0], start + span[1]))"
        )
        return store(
            occurrences.join(repeats, "digest")
            .groupBy("row")
            .agg(F.flatten(F.collect_list(doc_spans)))
        )


def _hash_join_to_docs(
    docs: DataFrame, annotations: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Use a shuffle hash join with the much smaller annotations as the build side, to avoid sorting the texts."""
    return docs.join(annotations.hint("shuffle_hash"), join_key, how)


def _find_candidate_windows(
    docs: DataFrame, min_words: int, output_dir: str
) -> DataFrame:
    """Return, per ``row``, the ranges of ``windows`` whose anchor occurs more than once."""
    with storage.scratch_dir(docs.sparkSession, "anchors") as scratch:
        anchors = store(
            map_texts(docs, partial(_compute_anchors, min_words), _ANCHOR_SCHEMA),
            scratch,
        )
        repeated = (
            anchors.groupBy("anchor")
            .agg(F.sum("uses").alias("total"))
            .filter("total > 1")
        )
        # Materialize first: AQE only splits a skewed anchor if the other side isn't partitioned by its aggregation.
        candidates = anchors.join(
            store(repeated.select("anchor"), scratch), "anchor", "semi"
        )
        return store(
            candidates.groupBy("row").agg(
                F.collect_list(F.array("start", "stop")).alias("windows")
            ),
            output_dir,
        )


def _compute_anchors(min_words: int, batch: pa.RecordBatch) -> dict:
    """Return one row per run of consecutive windows with the same anchor, about one for every twelve words."""
    words = split_words(batch["text"])
    anchor_width = -(-min_words // 3)
    ngram_hashes = window_hashes(words.hashes(), anchor_width)
    starts, offsets = words.windows(min_words)
    anchors = _sliding_minimum(ngram_hashes, min_words - anchor_width + 1)[starts]
    doc_indices = offsets_to_segment_ids(offsets)
    runs = run_offsets(anchors, doc_indices)
    # If a run continues after its anchor leaves the window, the same n-gram has occurred again.
    is_occurrence_end = ngram_hashes[starts] == anchors
    is_occurrence_end[runs[1:] - 1] = True
    run_starts = runs[:-1]
    start = starts[run_starts] - words.offsets[doc_indices[run_starts]]
    return {
        "row": batch["row"].to_numpy()[doc_indices[run_starts]],
        "anchor": anchors[run_starts].view(np.int64),
        "start": start,
        "stop": start + np.diff(runs),
        "uses": segment_sums(is_occurrence_end, runs),
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_passages(min_words: int, batch: pa.RecordBatch) -> dict:
    """Extract the text of each run of consecutive candidate windows."""
    words, passages = split_words(batch["text"]), []
    for row, windows, word_offset in zip(
        batch["row"].to_pylist(), batch["windows"].to_pylist(), words.offsets
    ):
        for start, stop in _merge_spans(windows):
            text = words.data[
                words.starts[word_offset + start] : words.ends[
                    word_offset + stop + min_words - 2
                ]
            ]
            passages.append(
                (row, start, stop - start, xxhash.xxh3_128_digest(text), text)
            )
    return dict(zip(("row", "start", "n_suffixes", "digest", "text"), zip(*passages)))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = split_words(texts)
    removed_spans = [_merge_spans(raw_spans or []) for raw_spans in spans.to_pylist()]
    kept_texts = []
    for i, doc_spans in enumerate(removed_spans):
        starts = words.starts[words.offsets[i] : words.offsets[i + 1]]
        begin, end = words.text_starts[i], words.text_starts[i + 1] - 1
        bounds = [
            begin,
            *(
                starts[word] if word < len(starts) else end
                for span in doc_spans
                for word in span
            ),
            end,
        ]
        kept_texts.append(
            b"".join(
                words.data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
            )
        )
    return struct_array(
        n_words=words.counts,
        n_removed=[
            sum(stop - start for start, stop in doc_spans)
            for doc_spans in removed_spans
        ],
        removed_spans=pa.array(removed_spans, pa.list_(pa.list_(pa.int32()))),
        kept_text=pa.array(kept_texts, pa.string()),
    )


def _merge_spans(spans: list[list[int]]) -> list[list[int]]:
    """Sort spans and merge those that overlap or are adjacent."""
    merged: list[list[int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged

"""Test that packing preserves all tokens, respects sequence capacity, and beats best-fit decreasing where possible."""

import numpy as np
import pytest

from parcelwatch.llm.genetic import Island
from parcelwatch.llm.packing import (
    EvolutionSettings,
    assemble_sequences,
    chunk_documents,
    pack_sequences,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import make_df, edge_case_rows, random_text

HARD_TO_PACK_LENGTHS = np.random.default_rng(0).integers(900, 2000, 300)


def assert_gapless(packed_chunks: list, capacity: int) -> None:
    sequence_lengths = {}
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths.get(chunk.sequence_id, 0)
        sequence_lengths[chunk.sequence_id] = chunk.offset + chunk.length
    assert max(sequence_lengths.values()) <= capacity


def test_edge_case_rows_round_trip_through_packed_sequences(
    documents, vocabulary, tokenizer
):
    rows = [
        *edge_case_rows(),
        (1, "a " * 511),
        (2, "a " * 512),
        *((size, random_text(size, size)) for size in range(3, 99)),
    ]
    chunks_df = chunk_documents(
        documents(rows, "piece", "length", "pieces"), vocabulary, 512, end_id=1
    )
    packed_df = pack_sequences(
        chunks_df.selectExpr("*", "0 AS offset", "0 AS shard", "0 AS row_id"),
        512,
        EvolutionSettings(500, epochs=2),
    )
    packed_chunks = packed_df.collect()
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert_gapless(packed_chunks, 512)

    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start // 512, start, ids[start : start + 512])
            for start in range(0, len(ids), 512)
        ]
    unpacked_ids = (
        np.frombuffer(sequences[chunk.sequence_id], "<u4")[chunk.offset :][
            : chunk.length
        ]
        for chunk in packed_chunks
    )
    assert_same_rows(
        [(*chunk[:3], ids.tolist()) for chunk, ids in zip(packed_chunks, unpacked_ids)],
        expected,
    )


def test_island_model_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(HARD_TO_PACK_LENGTHS)]
    chunks_df = make_df(spark, rows, "doc_id long, piece int, length int")
    packed_chunks = pack_sequences(chunks_df, 4096).collect()
    assert_gapless(packed_chunks, 4096)
    baseline = Island(HARD_TO_PACK_LENGTHS, 4096, np.random.default_rng(0)).found()[0]
    assert len({chunk.sequence_id for chunk in packed_chunks}) < len(set(baseline))
    assert_same_rows(
        pack_sequences(chunks_df.repartition(5), 4096).collect(), packed_chunks
    )


def test_crossover_inherits_whole_donor_bins_and_assigns_each_item_once():
    def get_bins(packing: np.ndarray) -> set[frozenset]:
        return {frozenset(np.flatnonzero(packing == bin_id)) for bin_id in set(packing)}

    island = Island(HARD_TO_PACK_LENGTHS, 4096, np.random.default_rng(0))
    receiver = np.arange(300, dtype=np.int32)
    donor = island.found()[0]
    child = island.cross(receiver, donor)
    assert get_bins(child) & get_bins(donor) - get_bins(receiver)
    assert child.min() == 0 and np.bincount(child, HARD_TO_PACK_LENGTHS).max() <= 4096


def test_handles_empty_input(documents, vocabulary):
    assert (
        pack_sequences(
            chunk_documents(documents([]), vocabulary, 512, 1), 512
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 513])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 512"):
        pack_sequences(
            make_df(spark, [(1, 0, length)], "doc_id long, piece int, length int"), 512
        )

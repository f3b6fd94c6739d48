"""Exact, vectorized byte-pair encoding (BPE) merges over batches of words."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from parcelwatch.llm.arrays import get_string_buffers, list_array, sizes_to_offsets
from parcelwatch.llm.token_counts import MERGED_SENTINEL, merge_symbols
from parcelwatch.llm.vocabulary import Vocabulary

# Vectorized merging is quadratic in word length, so longer words fall back to a per-word, heap-based merge.
MAX_VECTORIZED_WORD_LENGTH = 48


class BpeMerger:
    """Encodes words as token ids by repeatedly merging the lowest-ranked pair, leftmost first."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._inner_ids = np.array(vocabulary.inner_ids, np.int32)
        self._final_ids = np.array(vocabulary.final_ids, np.int32)
        pairs_by_rank = sorted(vocabulary.merges, key=vocabulary.merges.get)
        self._pairs = pd.Index(
            [left << 32 | right for left, right in pairs_by_rank], dtype=np.int64
        )
        self._results = np.array(
            [vocabulary.merges[pair][1] for pair in pairs_by_rank], np.int32
        )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each word. Words must be non-empty."""
        data, offsets = get_string_buffers(words)
        starts, sizes = offsets[:-1], np.diff(offsets)
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]

        added = self._vocabulary.added
        use_fallback = (sizes > MAX_VECTORIZED_WORD_LENGTH) | np.asarray(
            pc.is_in(words, pa.array(list(added), words.type))
        )
        for word_idx in np.flatnonzero(use_fallback):
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            if (token_id := added.get(data[span].tobytes())) is not None:
                merged = [token_id] + [MERGED_SENTINEL] * (sizes[word_idx] - 1)
            else:
                merge_symbols(merged := symbols[span].tolist(), self._vocabulary.merges)
            symbols[span] = merged
        self._merge_in_step(symbols, starts[~use_fallback], sizes[~use_fallback])

        is_token = symbols != MERGED_SENTINEL
        return list_array(symbols[is_token], sizes_to_offsets(is_token)[offsets])

    def _merge_in_step(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge in place, batching equal-length words as matrix rows. Merged rows move to the next shorter batch."""
        max_size = sizes.max(initial=1)
        row_starts = starts[:0]
        rows = np.zeros((0, max_size), np.int32)
        ranks = np.zeros((0, max_size - 1), np.uint32)
        for size in range(max_size, 1, -1):
            positions = starts[sizes == size, None] + np.arange(size)
            new_rows, symbols[positions] = symbols[positions], MERGED_SENTINEL
            row_starts = np.concatenate([row_starts, positions[:, 0]])
            rows = np.concatenate([rows, new_rows])
            ranks = np.concatenate(
                [ranks, self._ranks(new_rows[:, :-1], new_rows[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            row_indices = np.arange(len(rows))
            min_ranks = ranks[row_indices, merge_pos]
            can_merge = min_ranks < len(self._results)
            symbols[row_starts[~can_merge, None] + np.arange(size)] = rows[~can_merge]

            keep_mask = np.repeat(can_merge, size).reshape(-1, size)
            keep_mask[row_indices, merge_pos + 1] = False
            row_starts = row_starts[can_merge]
            merge_pos = merge_pos[can_merge]
            min_ranks = min_ranks[can_merge]
            rows = rows[keep_mask].reshape(len(merge_pos), size - 1)
            ranks = ranks[keep_mask[:, 1:]].reshape(len(merge_pos), size - 2)
            rows[np.arange(len(merge_pos)), merge_pos] = self._results[min_ranks]
            for pair_pos in (merge_pos - 1, merge_pos):
                valid_rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < size - 2))
                left = pair_pos[valid_rows]
                ranks[valid_rows, left] = self._ranks(
                    rows[valid_rows, left], rows[valid_rows, left + 1]
                )
        symbols[row_starts] = rows[:, 0]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up merge ranks. They are unsigned so that -1 (no merge rule) wraps around and ranks last."""
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel()).astype(np.uint32).reshape(left.shape)
        )

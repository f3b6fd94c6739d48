"""Vectorized word splitting and hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from parcelwatch.llm.arrays import sizes_to_offsets, concat_ranges

# Translation tables that map bytes allowed in a word to 1.
NON_WHITESPACE_MASK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALNUM_OR_NON_ASCII_MASK = bytes(
    byte > 127 or bytes([byte]).isalnum() for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_LONG_WORD_BYTES = 32

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class Words(NamedTuple):
    """Word boundaries for a batch of texts stored in a single buffer.

    Word ``j`` is ``data[starts[j]:ends[j]]``. Text ``i`` contains the words from ``offsets[i]`` to ``offsets[i + 1]``.
    It begins at ``text_starts[i]`` in ``data`` and is followed by one separator space.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        hashes = combine(
            sizes.view(np.uint64),
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)],
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = sizes[pending] - offset
            next_chunks = (
                chunks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = combine(hashes[pending], next_chunks)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``width``-word window within a text, and each text's window offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), sizes_to_offsets(counts)


def split_words(
    texts: pa.Array, word_byte_mask: bytes = NON_WHITESPACE_MASK, lower: bool = False
) -> Words:
    """Split non-null texts into maximal runs of bytes set in ``word_byte_mask``. ``lower`` lowercases ASCII only."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = b" ".join([b"", *encoded, b" " * 8])
    if lower:
        data = data.lower()
    is_word_byte = np.frombuffer(data.translate(word_byte_mask), bool)
    starts, ends = (
        (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1)
        .reshape(-1, 2)
        .T.copy()
    )
    text_starts = sizes_to_offsets([len(text) + 1 for text in encoded]) + 1
    return Words(data, text_starts, starts, ends, np.searchsorted(starts, text_starts))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` consecutive hashes in O(log width) passes."""
    if len(hashes) < width:
        return hashes[:0]
    if width == 1:
        return hashes
    if width % 2:
        return combine(window_hashes(hashes, width - 1)[:-1], hashes[width - 1 :])
    half_hashes = window_hashes(hashes, width // 2)
    return combine(half_hashes[: -(width // 2)], half_hashes[width // 2 :])


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash each ordered pair of unsigned 64-bit values."""
    mixed = first * _GOLDEN
    mixed += second
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed

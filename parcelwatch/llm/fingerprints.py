"""Locality-sensitive hashing of text: similar texts produce similar digests.

Byte triplets from a five-byte sliding window are counted in 256 hash buckets, and each bucket is encoded as the
quartile of its count (based on Oliver, Cheng and Chen, "TLSH: a locality sensitive hash", 2013). A digest has
134 hexadecimal digits: one byte for the log of the length, one byte each for the quartile ratios Q1/Q3 and Q2/Q3,
and two bits per bucket.
"""

from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwatch.llm.arrays import sizes_to_offsets
from parcelwatch.llm.runtime import sliced_udf, sanitize_text

BUCKETS = 256
WINDOW = 5
LENGTH_STEPS_PER_DOUBLING = 4
RATIO_STEPS = 16

# Distance cost per step of difference. Buckets in opposite quartiles cost more than their three-step gap.
LENGTH_COST, MAX_LENGTH_STEPS = 6, 32
RATIO_COST = 2
OPPOSITE_COST = 6
MAX_DIFFERENCE = (
    LENGTH_COST * MAX_LENGTH_STEPS
    + 2 * RATIO_COST * RATIO_STEPS
    + OPPOSITE_COST * BUCKETS
)

_HEADER_DIGITS = 6
_BYTES_PER_PASS = 1 << 16
# The two multipliers of the MurmurHash3 finalizer.
_FIRST, _SECOND = np.array([0x85EBCA6B, 0xC2B2AE35], np.uint32)


def fingerprint(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add the digest of a text column's UTF-8 bytes, in one pass without a shuffle.

    There is no minimum text length, and null is treated as an empty string. Identical texts have identical digests.
    Duplicate rows are preserved, and no other column is read.
    """
    return docs.withColumn(
        output_col,
        sliced_udf(docs.sparkSession, _compute_digests, "string")(
            sanitize_text(text_col)
        ),
    )


def digest_distance(left: Column, right: Column) -> Column:
    """Return the distance between two digests, from 0 (identical) to ``MAX_DIFFERENCE``, or null if either is null."""

    def parse_hex(start: int, digits: int) -> list[Column]:
        return [
            F.conv(F.substring(digest, start + 1, digits), 16, 10).cast("long")
            for digest in (left, right)
        ]

    length_diff, *ratio_diffs = (
        F.abs(a - b)
        for a, b in (parse_hex(start, 2) for start in range(0, _HEADER_DIGITS, 2))
    )
    costs = [
        LENGTH_COST * F.least(length_diff, F.lit(MAX_LENGTH_STEPS)),
        *(RATIO_COST * diff for diff in ratio_diffs),
    ]
    costs += [
        _bucket_costs(*parse_hex(_HEADER_DIGITS + start, 8))
        for start in range(0, BUCKETS // 2, 8)
    ]
    return reduce(add, costs)


def digest_similarity(left: Column, right: Column) -> Column:
    """Rescale ``digest_distance`` to a similarity between 0 and 1, where 1 means identical digests."""
    return 1 - digest_distance(left, right) / MAX_DIFFERENCE


def _bucket_costs(a: Column, b: Column) -> Column:
    """Sum the distance costs of 16 pairs of packed two-bit quartile codes."""
    low_mask, diff_bits = 0x55555555, a.bitwiseXOR(b)
    low = diff_bits.bitwiseAND(low_mask)
    high = F.shiftright(diff_bits, 1).bitwiseAND(low_mask)
    # Both bits differ for the adjacent middle quartiles (01, 10) as well as for the opposite outer ones (00, 11).
    both = low.bitwiseAND(high)
    opposite = both.bitwiseAND(F.bitwise_not(a.bitwiseXOR(F.shiftright(a, 1))))
    return (
        F.bit_count(low)
        + 2 * F.bit_count(high.bitwiseXOR(both))
        + (OPPOSITE_COST - 1) * F.bit_count(opposite)
    )


def _compute_digests(texts: pa.Array) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    counts = _count_triplets(encoded)
    quartiles = np.sort(counts, axis=1)[:, BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    quartile_codes = sum(counts > quartiles[:, [i]] for i in range(3))
    body = quartile_codes.reshape(len(encoded), -1, 4) @ [64, 16, 4, 1]
    log_length = np.floor(
        LENGTH_STEPS_PER_DOUBLING * np.log2([len(text) + 1 for text in encoded])
    )
    ratios = RATIO_STEPS * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    return pa.array(
        [
            digest.tobytes().hex()
            for digest in np.column_stack([log_length, ratios, body]).astype(np.uint8)
        ]
    )


def _count_triplets(texts: list[bytes]) -> np.ndarray:
    """Count each text's byte triplets per hash bucket.

    Each byte forms six triplets, one with each pair of the four preceding bytes. Texts are left-padded with zeros.
    """
    pad = WINDOW - 1
    data = np.frombuffer(bytes(pad).join([b"", *texts, b""]), np.uint8)
    # The padding after each text is counted in a separate row, which is dropped from the result.
    bounds = sizes_to_offsets([size for text in texts for size in (len(text), pad)])
    counts = np.zeros((len(bounds) - 1, BUCKETS), np.int64)
    for start in range(0, bounds[-1], _BYTES_PER_PASS):
        chunk = data[start : start + pad + _BYTES_PER_PASS].astype(np.uint32)
        stop = start + len(chunk) - pad
        start_row = np.searchsorted(bounds, start, "right") - 1
        stop_row = np.searchsorted(bounds, stop)
        sizes = np.diff(np.clip(bounds[start_row : stop_row + 1], start, stop))
        row_offsets = np.repeat(np.arange(stop_row - start_row) * BUCKETS, sizes)
        counts_view = counts[start_row:stop_row].reshape(-1)
        for salt, (lag1, lag2) in enumerate(combinations(range(1, WINDOW), 2)):
            hashes = (
                chunk[pad:]
                | chunk[pad - lag1 : -lag1] << 8
                | chunk[pad - lag2 : -lag2] << 16
                | salt << 24
            )
            hashes *= _FIRST
            hashes ^= hashes >> 15
            hashes *= _SECOND
            counts_view += np.bincount(
                row_offsets + (hashes >> 24), minlength=len(counts_view)
            )
    return counts[::2]

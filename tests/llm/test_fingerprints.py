"""Test the quartile digest against a byte-by-byte reference implementation."""

import math
from itertools import combinations

from pyspark.sql import functions as F

from parcelwatch.llm.fingerprints import (
    MAX_DIFFERENCE,
    digest_distance,
    fingerprint,
    digest_similarity,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import make_df, edge_case_rows, random_text, random_words


def reference_digest(text: str | None) -> str:
    data = bytes(4) + (text or "").encode()
    counts = [0] * 256
    for salt, (near_lag, far_lag) in enumerate(combinations(range(1, 5), 2)):
        for i in range(4, len(data)):
            hashed = (
                (
                    data[i]
                    | data[i - near_lag] << 8
                    | data[i - far_lag] << 16
                    | salt << 24
                )
                * 0x85EBCA6B
                % 2**32
            )
            counts[(hashed ^ hashed >> 15) * 0xC2B2AE35 % 2**32 >> 24] += 1
    quartiles = [sorted(counts)[i] for i in (63, 127, 191)]
    header = [
        int(4 * math.log2(len(data) - 3)),
        *(16 * quartile // (quartiles[2] or 1) for quartile in quartiles[:2]),
    ]
    levels = "".join(
        str(sum(count > quartile for quartile in quartiles)) for count in counts
    )
    return f"{bytes(header).hex()}{int(levels, 4):0128x}"


def reference_distance(left: str, right: str) -> int:
    length_diff, *ratio_diffs = (
        abs(a - b) for a, b in zip(bytes.fromhex(left[:6]), bytes.fromhex(right[:6]))
    )
    level_diffs = (
        abs((int(left, 16) >> bit & 3) - (int(right, 16) >> bit & 3))
        for bit in range(0, 512, 2)
    )
    return (
        6 * min(length_diff, 32)
        + 2 * sum(ratio_diffs)
        + sum(6 if diff == 3 else diff for diff in level_diffs)
    )


def test_handles_edge_cases_and_column_name_collisions(documents):
    rows = [(doc_id, text and text[:150_000]) for doc_id, text in edge_case_rows()] + [
        (1, "a"),
        (2, "abcd"),
    ]
    result_df = fingerprint(documents(rows, "fingerprint")).select(
        "doc_id", "fingerprint"
    )
    assert_same_rows(
        result_df.collect(), [(doc_id, reference_digest(text)) for doc_id, text in rows]
    )


def test_long_text_is_not_truncated(documents):
    prefix = random_text(320_000, 1)
    digests_df = fingerprint(
        documents([(1, prefix + "x" * 99_999), (2, prefix + "y" * 99_999)])
    ).select("fingerprint")
    assert digests_df.distinct().count() == 2


def test_distance_is_exact_symmetric_and_bounded(spark):
    digests = [
        reference_digest(random_text(size, size)) for size in (0, 1, 10, 300, 301)
    ] + ["ff1010" + "ff" * 64]
    pairs_df = make_df(
        spark, [(a, b) for a in digests for b in digests], "a string, b string"
    )
    actual = pairs_df.select(
        "*", digest_distance(F.col("a"), F.col("b")).alias("apart")
    ).collect()
    assert all(row.apart == reference_distance(row.b, row.a) for row in actual)
    assert (min(row.apart for row in actual), max(row.apart for row in actual)) == (
        0,
        MAX_DIFFERENCE,
    )


def test_similarity_decreases_as_more_words_are_replaced(spark):
    base = random_words(400, "base")
    replacements = random_words(400, "other")
    rows = [
        (" ".join(base), " ".join(replacements[:count] + base[count:]), count)
        for count in (0, 4, 40, 200, 400)
    ]
    pairs_df = fingerprint(
        fingerprint(make_df(spark, rows, "text string, edited string, replaced int")),
        "edited",
        "other",
    )
    scores = [
        row[0]
        for row in pairs_df.orderBy("replaced")
        .select(digest_similarity(pairs_df.fingerprint, pairs_df.other))
        .collect()
    ]
    assert scores[0] == 1 and scores == sorted(set(scores), reverse=True)


def test_handles_empty_input(documents):
    assert fingerprint(documents([])).collect() == []

"""Test the license scan against a brute-force comparison of every block with every template."""

import random
import textwrap
from itertools import pairwise

import pytest

from parcelwatch.llm.license_texts import TEMPLATES
from parcelwatch.llm.licenses import MIN_BLOCK_STRIDE, scan_licenses
from tests.compare import assert_same_rows
from tests.llm.corpora import edge_case_rows, random_text


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_filters_keep_all_matching_blocks(documents, percent):
    rng = random.Random(percent)
    stride = MIN_BLOCK_STRIDE
    templates = [
        (f"t{size}", " ".join(rng.choices("abcdefgh", k=size))) for size in range(4, 16)
    ]
    rows = [
        (doc_id, " ".join(rng.choices("aaabbcdefghxy", k=rng.randrange(200))))
        for doc_id in range(80)
    ]
    expected = []
    for doc_id, text in rows:
        for start in range(0, len(text.split()), stride):
            block_bigrams = set(pairwise(text.split()[start : start + 2 * stride + 1]))
            for label, template in templates:
                template_bigrams = set(pairwise(template.split()))
                if 100 * len(template_bigrams & block_bigrams) >= percent * len(
                    template_bigrams
                ):
                    expected.append(
                        (
                            doc_id,
                            start,
                            label,
                            len(template_bigrams & block_bigrams)
                            / len(template_bigrams),
                        )
                    )
    result_df = scan_licenses(documents(rows), {}, templates, percent).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert expected
    assert_same_rows(result_df.collect(), expected)


def test_detects_reworded_notice_regardless_of_offset_and_line_wrapping(documents):
    notice = dict(TEMPLATES)["bsd"].replace("permitted", "allowed")
    comment = textwrap.fill(notice, 30, initial_indent=" * ", subsequent_indent=" * ")
    rows = [
        (offset, f"{random_text(offset, offset)}\n{comment}\n{random_text(50, 0)}")
        for offset in range(90)
    ]
    assert all(
        row.labels == ["bsd"] and 0.8 <= row.score < 1
        for row in scan_licenses(documents(rows)).collect()
    )


def test_phrases_match_whole_words_within_one_document(documents):
    texts = [
        "CC_BY-NC, cc\nby; MIT License",
        "under the MIT",
        "License",
        "émit license, MIT licensed",
        "cc",
        "by",
    ]
    result_df = scan_licenses(
        documents(list(enumerate(texts))).coalesce(1).sortWithinPartitions("doc_id")
    )
    matched_row, *unmatched_rows = result_df.orderBy("doc_id").collect()
    assert matched_row.places == [(0, "cc-by"), (3, "cc-by"), (5, "mit")]
    assert (matched_row.n_words, matched_row.labels, matched_row.score) == (
        7,
        ["cc-by", "cc-by-nc", "mit"],
        1,
    )
    assert all((row.labels, row.score) == ([], 0) for row in unmatched_rows)


def test_handles_edge_cases_and_column_name_collisions(documents):
    rows = [
        *edge_case_rows(),
        (None, "All rights reserved."),
        (-6, f"{random_text(400_000, 1)} Apache License"),
    ]
    result_df = scan_licenses(
        documents(rows, "row", "labels", "score", "tokens")
    ).select("doc_id", "labels")
    expected = [(doc_id, []) for doc_id, _ in edge_case_rows()] + [
        (None, ["all-rights-reserved"]),
        (-6, ["apache"]),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_handles_empty_input(documents):
    assert scan_licenses(documents([])).collect() == []

"""Validate suffix-tree substring deduplication against a brute-force n-gram count."""

import random
from collections import Counter

import numpy as np
import pytest

from parcelwatch.llm import suffix_trees
from parcelwatch.llm.substrings import remove_duplicate_substrings
from tests.compare import assert_same_rows
from tests.llm.corpora import edge_case_rows, random_text, random_words


def assert_removal_matches_reference(docs, rows: list[tuple], min_words: int) -> None:
    tokenized = [(text or "").encode().split() for _, text in rows]
    doc_ngrams = [
        [b" ".join(doc[i : i + min_words]) for i in range(len(doc) - min_words + 1)]
        for doc in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    expected = []
    for (doc_id, _), tokens, ngrams in zip(rows, tokenized, doc_ngrams):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(min_words)
        }
        expected.append(
            (
                doc_id,
                len(tokens),
                removed,
                [token for i, token in enumerate(tokens) if i not in removed],
            )
        )
    actual = remove_duplicate_substrings(docs, min_words).collect()
    positions = [
        [i for span in row.removed_spans for i in range(*span)] for row in actual
    ]
    assert [row.n_removed for row in actual] == list(map(len, positions))
    assert_same_rows(
        [
            (row.doc_id, row.n_words, removed, row.kept_text.encode().split())
            for row, removed in zip(actual, positions)
        ],
        [
            (doc_id, n_words, sorted(removed), kept_tokens)
            for doc_id, n_words, removed, kept_tokens in expected
        ],
    )


@pytest.mark.parametrize("suffixes_per_group", [500_000, 40])
def test_removes_overlapping_duplicate_passages(
    documents, monkeypatch, suffixes_per_group
):
    """With small groups, the footer shared by a third of the documents exceeds the capacity of a single tree."""
    monkeypatch.setattr(suffix_trees, "SUFFIXES_PER_GROUP", suffixes_per_group)
    rng = random.Random(1)
    sources = [random_words(120, seed) for seed in "abcdefgh"]
    texts = []
    for doc_id in range(150):
        parts = [
            random_words(rng.randrange(30), (doc_id, part).__repr__())
            for part in range(3)
        ]
        parts += [
            rng.choice(sources)[rng.randrange(70) :][: rng.choice([20, 34, 35, 36, 50])]
            for _ in range(2)
        ]
        parts += [random_words(45, "footer")] * (doc_id % 3 == 0)
        rng.shuffle(parts)
        texts.append(" ".join(word for part in parts for word in part))
    rows = list(
        enumerate(
            [
                *texts,
                *texts[:5],
                "go " * 35,
                "on " * 36,
                "a b c " * 300,
                f"{random_text(40, 1)} x " * 2,
            ]
        )
    )
    assert_removal_matches_reference(documents(rows), rows, 35)


@pytest.mark.parametrize("min_words", [1, 8, 13])
def test_small_vocabulary_with_many_duplicates(documents, min_words):
    rng = random.Random(min_words)
    rows = [
        (doc_id, " ".join(rng.choices("aab", k=rng.randrange(80))) + f" end{doc_id}")
        for doc_id in range(60)
    ]
    assert_removal_matches_reference(documents(rows), rows, min_words)


def test_edge_case_rows_and_column_name_collisions(documents):
    docs = documents(
        edge_case_rows(),
        "row",
        "row_id",
        "fields",
        "n_words",
        "removed_spans",
        "kept_text",
        "windows",
    )
    assert_removal_matches_reference(docs, edge_case_rows(), 35)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, random_text(90, 1))]])
def test_tables_without_duplicates(documents, rows):
    assert_removal_matches_reference(documents(rows), rows, 35)


def test_removal_preserves_whitespace_and_is_case_sensitive(documents):
    texts = ["  A\tb\n\nx y\nz  end\n", "x  y z", "X y z ", "start\nx y z \n"]
    deduplicated = remove_duplicate_substrings(
        documents(list(enumerate(texts))), 3
    ).orderBy("doc_id")
    assert [row.kept_text for row in deduplicated.collect()] == [
        "  A\tb\n\nend\n",
        "",
        "X y z ",
        "start\n",
    ]


def test_only_skewed_prefixes_are_extended(documents):
    texts = [
        f"the {word} {i} ." for i, word in enumerate(["cat"] * 4 + ["dog"] * 2)
    ] + ["a cat 9 ."]
    skewed_prefixes = suffix_trees.find_skewed_prefixes(
        documents(list(enumerate(texts))), [1, 2, 4], capacity=3
    )
    assert list(map(len, skewed_prefixes)) == [len(["the"]), len(["the cat"])]


def test_suffix_tree_internal_nodes():
    suffixes = ["ban", "ana", "nan", "ana", "na$", "a$$"]
    tree = suffix_trees.SuffixTree.build(
        [np.array([ord(s[i]) for s in suffixes]) for i in range(3)], [1, 2, 3]
    )
    assert [suffixes[leaf] for leaf in tree.leaves] == sorted(suffixes)
    assert tree.branch_depths.tolist() == [0, 1, 3, 0, 0, 2]
    assert tree.nodes_at(2)[1].tolist() == [False, True, True, True, True, False]

"""Test the adaptive prefix join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from parcelwatch.llm import jaccard, shingles
from parcelwatch.llm.jaccard import (
    SimilaritySettings,
    choose_prefixes,
    group_near_duplicates,
    find_similar_pairs,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import make_df, edge_case_rows, random_text, random_words


def shingle_set(text: str | None, width: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def brute_force_pairs(sets: list[frozenset], percent: int) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and (100 + percent) * len(a & b) >= percent * (len(a) + len(b))
    ]


def assert_groups_match_reference(
    docs_df, rows: list[tuple], similarity: SimilaritySettings = SimilaritySettings()
) -> None:
    sets = [shingle_set(text, similarity.width) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in brute_force_pairs(sets, similarity.percent):
        if labels[i] != labels[j]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_label = {
        label: [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        for label in labels
    }
    actual = (
        group_near_duplicates(docs_df, similarity)
        .select("doc_id", "n_shingles", "component_id", "is_first")
        .collect()
    )
    expected = [
        (row[0], len(doc_shingles), min(ids_by_label[label], default=None))
        for row, doc_shingles, label in zip(rows, sets, labels)
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert_same_rows(
        [row[:1] for row in actual if row.is_first],
        [(min(ids, default=None),) for ids in ids_by_label.values()],
    )


def apply_random_edits(
    tokens: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    tokens = list(tokens)
    for _ in range(num_edits):
        start = rng.randrange(len(tokens) + 1)
        tokens[start : start + rng.randint(0, 2)] = random_words(
            rng.randint(0, 2), rng.random()
        )
    return tokens


def make_near_duplicates(seed: int) -> list[tuple]:
    """Generate chained and branching near-duplicate clusters of varied text length; a third share a boilerplate line."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(40):
        members = [
            random_words(rng.choice([1, 4, 5, 9, 30, 60, 150]), cluster_id)
            + random_words(12, "line") * (cluster_id % 3 == 0)
        ]
        for _ in range(rng.randint(0, 12)):
            members.append(
                apply_random_edits(rng.choice(members[-2:]), rng.randint(0, 3), rng)
            )
        texts += map(" ".join, members)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "similarity",
    [SimilaritySettings(), SimilaritySettings(1, 55), SimilaritySettings(3, 100)],
)
def test_groups_match_brute_force(documents, monkeypatch, similarity):
    monkeypatch.setattr(shingles, "COMMON_FROM", 6)
    monkeypatch.setattr(shingles, "COPIED_FROM", 2)
    assert_groups_match_reference(
        documents(make_near_duplicates(1)), make_near_duplicates(1), similarity
    )


@pytest.mark.parametrize(
    "similarity", [SimilaritySettings(), SimilaritySettings(2, 40)]
)
def test_similar_pairs_match_brute_force(documents, similarity):
    rows = make_near_duplicates(2)
    sets = [shingle_set(text, similarity.width) for _, text in rows]
    canonical_ids = [
        sets.index(doc_shingles) if doc_shingles else i
        for i, doc_shingles in enumerate(sets)
    ]
    edges_df, membership_df = find_similar_pairs(documents(rows), similarity)
    canonical_pairs = [
        (i, j)
        for i, j in brute_force_pairs(sets, similarity.percent)
        if (canonical_ids[i], canonical_ids[j]) == (i, j)
    ]
    expected = [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in canonical_pairs
    ]
    assert_same_rows(
        [(*sorted(edge[:2]), edge.jaccard) for edge in edges_df.collect()], expected
    )
    assert_same_rows(membership_df.collect(), enumerate(canonical_ids))


def test_dense_clusters_merge_via_hubs_without_losing_outliers(documents, monkeypatch):
    rng = random.Random(3)
    base = random_words(150, "crowd")
    members = [
        apply_random_edits(centre, 1, rng)
        for centre in (base, base[:110] + random_words(40, "other"))
        for _ in range(150)
    ]
    rows = list(
        enumerate(
            map(
                " ".join,
                members
                + [apply_random_edits(members[i], 3, rng) for i in range(0, 300, 15)],
            )
        )
    )
    pair_counts = []
    original_count_pairs = jaccard._count_crowded_pairs

    def record_pair_count(*args):
        pair_counts.append(original_count_pairs(*args))
        return pair_counts[-1]

    monkeypatch.setattr(jaccard, "_count_crowded_pairs", record_pair_count)
    assert_groups_match_reference(documents(rows), rows)
    assert pair_counts[-1] < pair_counts[0] / 10


def test_hubs_connect_outliers_in_cluster_with_shared_edits(documents, monkeypatch):
    """Each close variant shares both of its edits with other variants. Each outlier has eight unique edits."""
    rng = random.Random(4)
    base = random_words(400, "crowd")

    def make_variant(positions, suffix) -> str:
        return " ".join(
            f"{word}{suffix}" if i in positions else word for i, word in enumerate(base)
        )

    close_variants = [
        make_variant(positions, "!") for positions in combinations(range(5, 395, 15), 2)
    ]
    outliers = [make_variant(rng.sample(range(12, 395, 15), 8), i) for i in range(20)]
    rows = list(enumerate([*close_variants, *outliers, " ".join(base)]))
    group_counts = []
    original_links_between_groups = jaccard._links_between_groups

    def record_group_count(sets_df, similarity):
        group_counts.append(sets_df.select("root").distinct().count())
        return original_links_between_groups(sets_df, similarity)

    monkeypatch.setattr(jaccard, "_links_between_groups", record_group_count)
    assert_groups_match_reference(documents(rows), rows)
    assert group_counts == [1]


def test_groups_many_exact_duplicates_in_large_corpus(documents, as_if_large):
    duplicate_text = random_text(60, "copied")
    rows = list(
        enumerate(
            [
                *(random_text(30, seed) for seed in range(40)),
                f"{duplicate_text} more",
                *[duplicate_text] * 200,
            ]
        )
    )
    assert_groups_match_reference(documents(rows), rows)


def test_handles_edge_cases_threshold_boundary_and_column_name_collisions(documents):
    tokens = [f"w{i}" for i in range(14)]
    boundary_texts = [
        " ".join(tokens),
        "\t".join(tokens[:12]).upper(),
        " ".join(tokens[3:]),
        "É",
        "é",
        "a b",
        "A  B",
        "a b c",
    ]
    rows = [*edge_case_rows(), (None, boundary_texts[0]), *enumerate(boundary_texts)]
    docs_df = documents(
        rows, "row", "row_id", "size", "digest", "component_id", "is_first"
    )
    assert_groups_match_reference(docs_df, rows)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, random_text(9, 1)), (2, random_text(9, 2))]]
)
def test_handles_input_without_similar_pairs(documents, rows):
    assert_groups_match_reference(documents(rows), rows)


def test_extends_prefix_only_when_it_reduces_cost(spark):
    """Both sets have 20 shingles and a minimum prefix of 5. Only in the second is the next shingle very frequent."""
    tokens = [(1, 20, 50, 0, i, 1) for i in range(20)]
    tokens += [(2, 20, 2 if i < 5 else 9000, 0, i, 1) for i in range(20)]
    tokens_df = make_df(
        spark,
        tokens,
        "row long, size long, frequency long, leader long, signature long, weight long",
    )
    matches = dict(
        choose_prefixes(tokens_df, SimilaritySettings())
        .select("row", "matches")
        .collect()
    )
    assert matches[1] > 1 and matches[2] == 1

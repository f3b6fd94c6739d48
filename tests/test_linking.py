"""Validate connected components and near-duplicate search against brute-force results."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from parcelwatch.operators import components
from parcelwatch.operators.similarity import find_similar_pairs
from tests.compare import assert_same_rows


def test_connected_components_with_long_chain_hot_key_and_singletons(
    spark, as_if_large
):
    ids = random.Random(1).sample(range(-5000, 5000), 1000)
    chain_ids = ids[:600]
    hot_key_ids = ids[600:990]
    singleton_ids = ids[990:]
    memberships = [
        *(
            (order_id, f"link {i + offset}")
            for i, order_id in enumerate(chain_ids)
            for offset in (0, 1)
        ),
        *((order_id, "crowd") for order_id in hot_key_ids * 2),
        *((order_id, None) for order_id in singleton_ids + chain_ids[:5]),
    ]
    groups = components.group_linked_orders(
        spark.createDataFrame(memberships, "order_id bigint, link string")
    )
    expected = [chain_ids, hot_key_ids, *([order_id] for order_id in singleton_ids)]
    assert_same_rows(
        groups.collect(),
        [(member, min(group), len(group)) for group in expected for member in group],
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(7, 10), Fraction(1)])
@pytest.mark.parametrize("crowded", [False, True])
def test_similar_pairs_match_brute_force(spark, request, threshold, crowded):
    if crowded:
        request.getfixturevalue("as_if_large")
    rng = random.Random(2)
    texts = {
        "".join(rng.choices("ab𠮷", k=rng.randrange(1, 40))) for _ in range(250)
    } | {"aaa", "aaaa"}
    texts |= {text + "b" for text in texts}
    grams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)}
        for text in texts
        if len(text) >= 3
    }
    scored_pairs = (
        (a, b, Fraction(len(grams[a] & grams[b]), len(grams[a] | grams[b])))
        for a, b in combinations(sorted(grams), 2)
    )
    expected = [
        (a, b, float(similarity))
        for a, b, similarity in scored_pairs
        if similarity >= threshold
    ]

    df = spark.createDataFrame(
        [(1, text) for text in texts] + [(2, "aaaaa")], "block int, text string"
    )
    actual = find_similar_pairs(df, "block", "text", threshold).select(
        "a.text", "b.text", "similarity"
    )
    assert expected
    assert_same_rows(actual.collect(), expected)

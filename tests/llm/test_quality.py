"""Test the quality classifier, including its accuracy on held-out documents."""

from itertools import combinations

import numpy as np
import pytest

from parcelwatch.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    TrainingSettings,
)
from parcelwatch.llm.quality import QualityModel, fit_quality, score_quality
from tests.compare import assert_same_rows
from tests.llm.corpora import make_df, edge_case_rows, random_text, random_words

LABELS_SCHEMA = "doc_id long, quality int"
SHORT_TRAINING = TrainingSettings(steps=150)


def make_synthetic_text(doc_id: int) -> str:
    """Return clean text for even ids and one of three kinds of deliberately corrupted text for odd ids."""
    tokens = random_words(30 + doc_id, doc_id)
    corrupted_texts = {
        1: "### ".join(tokens),
        3: " ".join(tokens[:3] * 20),
        5: "!! ".join(tokens).upper(),
    }
    return corrupted_texts.get(doc_id % 6, " ".join(tokens))


@pytest.mark.parametrize("bounds", [{}, {"max_documents": 60}, {"max_entries": 12_000}])
def test_held_out_accuracy(spark, documents, bounds):
    docs_df = documents(
        [(doc_id, make_synthetic_text(doc_id)) for doc_id in range(300)]
    )
    labels_df = make_df(
        spark,
        [(doc_id, 1 - doc_id % 2) for doc_id in range(300) if doc_id % 5],
        LABELS_SCHEMA,
    )
    scored_df = score_quality(
        docs_df.filter("doc_id % 5 = 0"),
        fit_quality(docs_df, labels_df, training=SHORT_TRAINING, **bounds),
    )
    assert (
        np.mean(
            [(row.score >= 0.5) == (row.doc_id % 2 == 0) for row in scored_df.collect()]
        )
        >= 0.95
    )


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(0, 0.5, (9, 4)))
    features = np.array([0, 3, 4, 8])
    values = rng.normal(size=4)
    pairs = combinations(zip(model.factors[features], values), 2)
    log_odds = (
        0.3
        + model.weights[features] @ values
        + sum(u @ v * x * y for (u, x), (v, y) in pairs)
    )
    expected = 1 / (1 + np.exp([-0.3, -log_odds]))
    assert model.predict(
        SparseRows(features, values, np.array([0, 0, 4]))
    ) == pytest.approx(expected)


def test_learns_interaction_between_word_and_metadata(spark):
    """The labels follow an XOR pattern, so the model needs feature interactions to fit them."""
    rows = [(doc_id, "ab"[doc_id % 2], "xy"[doc_id // 2 % 2]) for doc_id in range(80)]
    docs_df = make_df(spark, rows, "doc_id long, text string, site string")
    labels_df = make_df(
        spark,
        [(doc_id, int(doc_id % 4 in (0, 3))) for doc_id in range(80)],
        LABELS_SCHEMA,
    )
    scored_df = score_quality(
        docs_df,
        fit_quality(
            docs_df, labels_df, ["site"], training=TrainingSettings(factor_rate=0.1)
        ),
    )
    assert all(
        (row.score >= 0.5) == (row.doc_id % 4 in (0, 3)) for row in scored_df.collect()
    )


def test_handles_edge_case_rows_and_labels_with_column_name_collisions(
    spark, documents
):
    docs_df = documents(
        edge_case_rows(), "score", "label", "quality", "draw", "metadata"
    ).selectExpr("*", "NULL AS site")
    labels_df = make_df(
        spark,
        [(-1, 0), (-4, 1), (-6, 1), (-6, 0), (-5, None), (None, 1), (77, 0)],
        LABELS_SCHEMA,
    )
    scored_rows = score_quality(
        docs_df,
        fit_quality(
            docs_df, labels_df, ["site", "label"], training=TrainingSettings(steps=5)
        ),
    ).collect()
    assert len(scored_rows) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({(row.text or "", row.score) for row in scored_rows}) == len(
        {row.text or "" for row in scored_rows}
    )


def test_scores_default_to_one_half_without_labels(spark, documents):
    model = fit_quality(documents([]), make_df(spark, [], LABELS_SCHEMA))
    assert [
        row.score
        for row in score_quality(
            documents([(1, random_text(9, 1)), (2, None)]), model
        ).collect()
    ] == [0.5] * 2
    assert score_quality(documents([]), model).collect() == []


def test_trains_on_every_example_regardless_of_step_count():
    rows = SparseRows(np.arange(500), np.ones(500), np.arange(501))
    labels = np.arange(500) % 2
    model = FactorisationMachine.fit(rows, labels, 500, TrainingSettings(steps=1))
    assert np.array_equal(np.sign(model.weights), 2 * labels - 1)


def test_reloaded_model_returns_same_scores(spark, documents, output_dir):
    docs_df = documents(
        [(doc_id, make_synthetic_text(doc_id)) for doc_id in range(20)], "site"
    )
    labels_df = make_df(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(20)], LABELS_SCHEMA
    )
    model = fit_quality(
        docs_df, labels_df, ["site"], training=TrainingSettings(steps=5)
    )
    model.save(spark, output_dir)
    loaded_model = QualityModel.load(spark, output_dir)
    assert_same_rows(
        score_quality(docs_df, loaded_model).collect(),
        score_quality(docs_df, model).collect(),
    )

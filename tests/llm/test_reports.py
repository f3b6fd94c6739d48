"""Validate sample corpus reports against reference SQL, the tokenizers library, brute force and held-out labels."""

import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from parcelwatch.llm import reports
from parcelwatch.statements import build_statement
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.test_packing import assert_gapless


@pytest.fixture(scope="module")
def encoded(sample_dir, tokenizer):
    """Return (doc_id, text, token IDs) for each sample document."""
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return [
        (
            row["doc_id"],
            row["text"],
            tokenizer.encode(row["text"], add_special_tokens=False).ids,
        )
        for row in rows
    ]


@pytest.mark.parametrize(
    "report", [reports.near_duplicate_components, reports.repeated_passage_removal]
)
def test_exact_reports(spark, sample_dir, report):
    assert_matches_sql(
        report(spark, sample_dir), build_statement(report.__name__), sample_dir
    )


def test_license_labels(spark, sample_dir):
    report = reports.license_labels(spark, sample_dir)
    assert_matches_sql(
        report.drop("labels", "score"), build_statement("named_licenses"), sample_dir
    )
    labels = [
        (set(row.base_labels.split(",")) - {""}, set(row.labels.split(",")))
        for row in report.collect()
    ]
    assert all(base <= final for base, final in labels) and any(
        "cc-by-nc" in final for _, final in labels
    )


def test_url_verdicts(spark, sample_dir):
    report = reports.url_verdicts(spark, sample_dir)
    rule_verdicts = report.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_sql(rule_verdicts, build_statement("ruled_urls"), sample_dir)
    assert (
        np.mean(
            [(row.score > 0.5) == (row.verdict == "block") for row in report.collect()]
        )
        > 0.95
    )


def test_token_counts(spark, sample_dir, encoded):
    expected = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 2048)
        for doc_id, text, ids in encoded
    ]
    assert_same_rows(
        reports.document_token_counts(spark, sample_dir).collect(), expected
    )


def test_encoding_round_trip(spark, sample_dir, encoded, tokenizer):
    def compute_digests(ids: list[int]) -> list[str]:
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return [sha256(text.encode()).hexdigest() for text in texts]

    expected = [(doc_id, len(ids), *compute_digests(ids)) for doc_id, _, ids in encoded]
    assert_same_rows(reports.encoding_round_trip(spark, sample_dir).collect(), expected)


def test_packing_plan(spark, sample_dir, encoded):
    plan = reports.packing_plan(spark, sample_dir).collect()
    expected = []
    for doc_id, _, ids in encoded:
        for chunk_index, chunk in enumerate(
            np.split(np.array([*ids, 1], "<u4"), range(4096, len(ids) + 1, 4096))
        ):
            expected.append(
                (doc_id, chunk_index, 4096 * chunk_index, len(chunk), zlib.crc32(chunk))
            )
    assert_same_rows([row[:5] for row in plan], expected)
    assert_gapless(plan, 4096)
    assert len({row.sequence_id for row in plan}) == -(
        -sum(row.length for row in plan) // 4096
    )


def test_quality_scores(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    scored = reports.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_nearest_neighbours(spark, large_sample_dir):
    table = pq.read_table(f"{large_sample_dir}/embeddings.parquet")
    ids, vectors = table["vec_id"].to_numpy(), np.array(table["embedding"].to_pylist())
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries = np.flatnonzero(ids % 50 == 0)
    expected = {
        (ids[query], ids[i])
        for query in queries
        for i in np.argsort(-vectors @ vectors[query])[1:6]
    }
    actual = (
        reports.nearest_neighbours(spark, large_sample_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(
        expected & set(map(tuple, actual))
    ) >= 0.9 * len(expected)

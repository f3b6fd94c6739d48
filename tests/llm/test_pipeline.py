"""Test that each corpus pipeline stage catches its injected defects and leaves clean documents unchanged."""

import pytest

import corpus_pipeline
from parcelwatch.sources import storage
from tests.compare import assert_same_rows
from tests.llm.corpora import make_df, edge_case_rows, random_text
from tests.llm.test_packing import assert_gapless
from tests.llm.test_quality import LABELS_SCHEMA, make_synthetic_text

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, n_chars long"


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(docs_df, labels: list[tuple]) -> str:
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        make_df(spark, labels, LABELS_SCHEMA).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_removes_low_quality_documents_duplicates_and_repeated_passages(
    spark, corpus, tokenizer
):
    passage = random_text(60, "passage")
    duplicate_text = random_text(300, "copied")
    texts = {doc_id: make_synthetic_text(doc_id) for doc_id in range(120)}
    texts |= {
        200: duplicate_text,
        201: duplicate_text,
        202: f"{duplicate_text} more",
        203: passage,
    }
    texts |= {
        doc_id: f"{random_text(90, doc_id)}\n{passage}\nthe end{doc_id}"
        for doc_id in (204, 205)
    }
    docs_df = make_df(
        spark,
        [(doc_id, text, None, len(text)) for doc_id, text in texts.items()],
        DOCUMENTS_SCHEMA,
    )
    data_dir = corpus(docs_df, [(doc_id, 1 - doc_id % 2) for doc_id in range(120)])

    expected_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if doc_id % 2 == 0 and doc_id <= 200
    }
    expected_texts |= {
        doc_id: f"{random_text(90, doc_id)}\nend{doc_id}" for doc_id in (204, 205)
    }
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = make_df(
            spark, stage(spark, docs_df, data_dir).collect(), DOCUMENTS_SCHEMA
        )
    assert_same_rows(
        docs_df.collect(),
        [(doc_id, text, None, len(text)) for doc_id, text in expected_texts.items()],
    )

    packed_chunks = corpus_pipeline.run(spark, data_dir).collect()
    assert_gapless(packed_chunks, 4096)
    expected_lengths = [
        (doc_id, len(tokenizer.encode(text).ids) + 1)
        for doc_id, text in expected_texts.items()
    ]
    assert_same_rows(
        [(chunk.doc_id, chunk.length) for chunk in packed_chunks], expected_lengths
    )


def test_each_stage_handles_edge_cases_and_column_name_collisions(
    spark, documents, corpus
):
    extra_columns = (
        "score",
        "original",
        "size_class",
        "is_first",
        "component_id",
        "kept_text",
        "n_words",
        "row_id",
        "a.b",
    )
    docs_df = documents(edge_case_rows(), *extra_columns)
    data_dir = corpus(docs_df, [])
    rows = [(*row, *["extra"] * len(extra_columns)) for row in edge_case_rows()]
    filtered_df, deduplicated_df, trimmed_df, packed_df = (
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert (
        filtered_df.dtypes
        == deduplicated_df.dtypes
        == trimmed_df.dtypes
        == docs_df.dtypes
    )
    assert_same_rows(filtered_df.collect(), rows)
    assert_same_rows(deduplicated_df.collect(), set(rows))
    assert_same_rows(
        trimmed_df.collect(), [row for row in rows if rows.count(row) == 1]
    )
    assert packed_df.filter("piece = 0").count() == len(rows)


def test_keeps_one_of_many_exact_duplicates_in_large_corpus(spark, as_if_large):
    texts = [
        *(random_text(30, seed) for seed in range(40)),
        *[random_text(60, "copied")] * 200,
    ]
    rows = [(doc_id, text, "web", len(text)) for doc_id, text in enumerate(texts)]
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, make_df(spark, rows, DOCUMENTS_SCHEMA), ""
    )
    assert_same_rows(deduplicated_df.collect(), rows[:41])


def test_large_retained_id_set_is_not_broadcast_regardless_of_compression(
    spark, corpus, monkeypatch, capsys
):
    monkeypatch.setattr(storage, "SMALL_ROWS", 20)
    rows = [(doc_id, random_text(300, doc_id % 40), "web", 0) for doc_id in range(50)]
    data_dir = corpus(make_df(spark, rows, DOCUMENTS_SCHEMA), [])
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert_same_rows(deduplicated_df.collect(), rows[:40])
    deduplicated_df.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan


def test_handles_empty_corpus(spark, corpus):
    assert (
        corpus_pipeline.run(
            spark, corpus(make_df(spark, [], DOCUMENTS_SCHEMA), [])
        ).collect()
        == []
    )

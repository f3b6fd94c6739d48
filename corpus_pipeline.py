"""Build a packing plan from raw documents: quality filtering, near-duplicate removal, substring dedup and packing.

Each stage takes a Spark session, the previous stage's output and the corpus directory. Every stage except the last
preserves its input columns, regardless of their names. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.llm import jaccard, quality, reports, substrings
from parcelwatch.llm.runtime import repartition_if_needed, store
from parcelwatch.session import build_session
from parcelwatch.sources import storage
from parcelwatch.sources.tables import scan_as_stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier trained on ``labels``. Null text is scored as empty; without labels, keep all rows."""
    scored_df = reports.with_quality_score(
        _pack_columns(docs), scan_as_stored(spark, sf_dir, "labels"), "score"
    )
    return _unpack_columns(
        scored_df.filter(F.col("score") >= quality.QUALITY_THRESHOLD)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of exact or near duplicates. Texts with no words are all kept."""
    return _unpack_columns(
        jaccard.group_near_duplicates(_pack_columns(docs)).filter("is_first")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate substrings and update ``n_chars``. Drop documents whose words are all removed.

    Documents with nothing to remove are unchanged, including those with null or empty text.
    """
    deduped_df = substrings.remove_duplicate_substrings(_pack_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    is_modified = F.col("n_removed") > 0
    updates = {"text": F.col("kept_text")}
    if "n_chars" in docs.columns:
        n_chars = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updates["original"] = F.col("original").withField("n_chars", n_chars)
    return _unpack_columns(
        deduped_df.withColumns(
            {
                name: F.when(is_modified, expr).otherwise(F.col(name))
                for name, expr in updates.items()
            }
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence. Null or empty text counts as a single EOS token."""
    return reports.build_packing_plan(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = repartition_if_needed(scan_as_stored(spark, sf_dir, "documents"))
    with storage.scratch_dir(spark, "corpus") as scratch:
        for name, stage in STAGES[:-1]:
            docs = store(stage(spark, docs, sf_dir), f"{scratch}/{name}")
        return store(STAGES[-1][1](spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="where to write the plan, as a new Parquet table"
    )
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so operators cannot overwrite them, without duplicating the text."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("original")
    )


def _unpack_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("original").withField("text", F.col("text")).alias("original")
    ).select("original.*")


if __name__ == "__main__":
    main()

"""Reports that run each operator on a full corpus table with default settings, given a session and a data directory.

Reports contain counts and digests instead of texts and token ids, so that they are small and runs are easy to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.llm import (
    encoding,
    jaccard,
    licenses,
    neighbours,
    packing,
    quality,
    substrings,
    urls,
)
from parcelwatch.llm.runtime import (
    repartition_if_needed,
    unique_column_name,
    sanitize_text,
)
from parcelwatch.llm.token_counts import count_tokens
from parcelwatch.llm.vocabulary import load_vocabulary
from parcelwatch.sources.tables import scan_as_stored

URL_RULES = (
    urls.Rule("net", "/", urls.BLOCK),
    urls.Rule("example.net", "/en/", urls.ALLOW),
    urls.Rule("example.com", "/de/", urls.BLOCK),
    urls.Rule("org", "/fr/", urls.ALLOW),
)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 2048
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``limit`` tokens."""
    token_counts = count_tokens(
        scan_documents(spark, data_dir), load_vocabulary(tokenizer)
    )
    n_bytes = F.octet_length(sanitize_text()).cast("long").alias("n_bytes")
    return token_counts.select(
        "doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def encoding_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its space-separated decimal token ids and decoded text."""
    return encoding.round_trip(
        scan_documents(spark, data_dir), load_vocabulary(tokenizer)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document chunk in the packed training sequences."""
    return build_packing_plan(scan_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label. ``held_out`` documents are excluded from training."""
    scored = with_quality_score(
        scan_documents(spark, data_dir),
        scan_as_stored(spark, data_dir, "labels"),
        "score",
    )
    predicted = (
        (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def nearest_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 50, k: int = 5
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    vectors = scan_as_stored(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors),
        vectors.filter(F.col("vec_id") % query_every == 0),
        k,
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels. The base columns describe exact matches of license names."""
    return licenses.scan_licenses(scan_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places.word) AS first_word",
        "array_max(places.word) AS last_word",
        "array_join(array_sort(array_distinct(places.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its connected component of near-duplicates."""
    return jaccard.group_near_duplicates(scan_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages, returning per-document word counts and a digest of the whitespace-normalized text."""
    normalized_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    deduplicated = substrings.remove_duplicate_substrings(
        scan_documents(spark, data_dir)
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[urls.Rule] = URL_RULES
) -> DataFrame:
    """Classify each page as allowed or blocked. URLs that match a rule train the model that classifies the rest."""
    pages = scan_as_stored(spark, data_dir, "pages")
    return urls.classify_urls(
        pages, rules, urls.fit_url_model(urls.apply_rules(pages, rules))
    ).drop("url")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        scan_as_stored(spark, data_dir, "documents").select("doc_id", "text")
    )


def build_packing_plan(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Chunk documents and pack them into sequences, replacing each chunk's token ids with a checksum."""
    chunks = packing.chunk_documents(docs, load_vocabulary(tokenizer), capacity, end_id)
    return packing.pack_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def with_quality_score(
    docs: DataFrame, labels: DataFrame, output_col: str
) -> DataFrame:
    """Score documents with a model trained on two thirds of the labels, using bucketed text size as its only metadata."""
    size_class_col = unique_column_name(docs, "size_class")
    docs_with_size = docs.withColumn(
        size_class_col, F.floor(F.log2(F.octet_length(sanitize_text()) + 1))
    )
    model = quality.fit_quality(
        docs_with_size, labels.filter(~_is_held_out()), [size_class_col]
    )
    return quality.score_quality(docs_with_size, model, output_col).drop(size_class_col)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)

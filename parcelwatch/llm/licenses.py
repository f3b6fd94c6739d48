"""Detect license notices with an exact set-similarity join between text blocks and templates.

A token is a word bigram. Texts are split into blocks with 50% overlap, so every notice falls entirely within some
block regardless of line breaks. A block matches a template if it contains enough of the template's tokens. Tokens are
ordered by ascending corpus frequency, and prefix, length and positional filters prune the candidate pairs with no
false negatives (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
"""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from parcelwatch.functions.arrays import array_literal
from parcelwatch.llm.arrays import (
    find_sorted_indices,
    list_array,
    run_offsets,
    struct_array,
)
from parcelwatch.llm.license_texts import PHRASES, TEMPLATES
from parcelwatch.llm.runtime import map_texts, store
from parcelwatch.llm.words import (
    ALNUM_OR_NON_ASCII_MASK,
    Words,
    split_words,
    window_hashes,
)
from parcelwatch.sources.tables import constant_table

# Cap the total token count because the templates are broadcast.
MAX_TEMPLATE_TOKENS = 200_000
MIN_BLOCK_STRIDE = 32

_SCAN_SCHEMA = (
    "doc_id long, n_words long, places array<struct<word long, phrase long>>, "
    "blocks array<struct<word long, tokens array<long>>>"
)
_TEMPLATE_SCHEMA = "label string, needed int, tokens array<int>"
_POSTING_SCHEMA = "token int, template int, needed int"


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold_pct: int = 80,
) -> DataFrame:
    """Detect the licenses named or quoted anywhere in each document. Texts are read once and never shuffled.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. Each input row produces
    one output row, including duplicates and rows with a null id. A null or empty text has no words and no labels.

    Returns:
        ``doc_id``; ``n_words``; ``places``, the starting ``word`` (0-based) and ``label`` of each phrase occurrence;
        ``matches``, the starting ``word``, ``label`` and ``containment`` of each block that contains at least
        ``threshold_pct`` percent of a template's tokens; the distinct, sorted ``labels`` from both; and ``score``,
        the maximum containment (1 if a phrase matches, 0 if nothing matches).
    """
    token_sets = [
        np.unique(window_hashes(hashes, 2))
        for hashes in _word_hashes([text for _, text in templates])
    ]
    phrase_hashes = _word_hashes(list(phrases))
    if (
        not 0 < threshold_pct <= 100
        or not token_sets
        or not all(map(len, [*token_sets, *phrase_hashes]))
    ):
        raise ValueError(
            "give a percentage from 1 to 100, templates of two or more words, and phrases of one or more"
        )
    if sum(map(len, token_sets)) > MAX_TEMPLATE_TOKENS:
        raise ValueError(f"the templates have more than {MAX_TEMPLATE_TOKENS} tokens")
    vocabulary = np.unique(np.concatenate(token_sets))
    max_template_words = _tokenize(
        pa.array([text for _, text in templates])
    ).counts.max()
    step = max(MIN_BLOCK_STRIDE, int(max_template_words) * 100 // threshold_pct)

    inputs = docs.select(F.col("doc_id").cast("long"), "text")
    scanned = map_texts(
        inputs, partial(_scan, phrase_hashes, vocabulary, step), _SCAN_SCHEMA
    )
    scanned = store(scanned.withColumn("row", F.monotonically_increasing_id()))
    encoded = [
        (label, np.searchsorted(vocabulary, tokens))
        for (label, _), tokens in zip(templates, token_sets)
    ]
    matches = containment_join(
        scanned.select("row", F.inline("blocks")),
        encoded,
        len(vocabulary),
        threshold_pct,
    )
    match = F.struct("word", "label", "containment")
    matches_by_doc = matches.groupBy("row").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )

    def label_occurrence(occurrence: Column) -> Column:
        label = array_literal(list(phrases.values()), StringType())[
            occurrence["phrase"]
        ]
        return F.struct(occurrence["word"].alias("word"), label.alias("label"))

    results = scanned.join(matches_by_doc, "row", "left").select(
        "doc_id",
        "n_words",
        F.transform("places", label_occurrence).alias("places"),
        F.coalesce("matches", F.array()).alias("matches"),
    )
    return results.selectExpr(
        "*",
        "array_sort(array_union(places.label, matches.label)) AS labels",
        "greatest(array_max(matches.containment), double(size(places) > 0)) AS score",
    )


def containment_join(
    blocks: DataFrame,
    templates: Sequence[tuple[str, np.ndarray]],
    n_tokens: int,
    threshold_pct: int,
) -> DataFrame:
    """Return one row per (block, template) pair meeting the containment threshold. Token ids are below ``n_tokens``."""
    frequencies = np.zeros(n_tokens, np.int64)
    for token, count in (
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    ):
        frequencies[token] = count
    ranks = np.argsort(np.argsort(frequencies, kind="stable"))
    ranked = [
        {
            "label": label,
            "needed": -(-threshold_pct * len(tokens) // 100),
            "tokens": np.sort(ranks[tokens]).tolist(),
        }
        for label, tokens in templates
    ]
    postings = [
        {"token": token, "template": template_id, "needed": template["needed"]}
        for template_id, template in enumerate(ranked)
        for token in template["tokens"][
            : len(template["tokens"]) - template["needed"] + 1
        ]
    ]
    min_overlap = min(template["needed"] for template in ranked)
    rank_lookup = array_literal(ranks.tolist(), IntegerType())

    probes = (
        blocks.filter(F.size("tokens") >= min_overlap)
        .withColumn(
            "tokens",
            F.sort_array(F.transform("tokens", lambda token: rank_lookup[token])),
        )
        .select(
            "*",
            F.posexplode(
                F.slice("tokens", 1, F.size("tokens") - min_overlap + 1)
            ).alias("position", "token"),
        )
    )
    inverted_index = constant_table(
        blocks.sparkSession, postings, StructType.fromDDL(_POSTING_SCHEMA)
    )
    candidates = (
        probes.join(F.broadcast(inverted_index), "token")
        .filter("size(tokens) >= needed")  # Length filter: the block has enough tokens.
        .filter(
            "size(tokens) - position >= needed"
        )  # Positional filter: enough tokens remain from this position.
        .withColumn(
            "template",
            array_literal(ranked, StructType.fromDDL(_TEMPLATE_SCHEMA))[
                F.col("template")
            ],
        )
    )
    # Deduplicate without a shuffle by keeping only the row that joined on each pair's rarest shared token.
    return (
        candidates.withColumn("shared", F.array_intersect("tokens", "template.tokens"))
        .filter("size(shared) >= needed AND array_min(shared) = token")
        .selectExpr(
            "row",
            "word",
            "template.label",
            "size(shared) / size(template.tokens) AS containment",
        )
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(texts, ALNUM_OR_NON_ASCII_MASK, lower=True)


def _word_hashes(texts: list[str]) -> list[np.ndarray]:
    return [_tokenize(pa.array([text])).hashes() for text in texts]


def _scan(
    phrases: list[np.ndarray], known: np.ndarray, step: int, batch: pa.RecordBatch
) -> dict:
    words = _tokenize(batch["text"])
    hashes = words.hashes()
    occurrences = _find_phrases(words, hashes, phrases)
    blocks = _split_into_blocks(words, hashes, known, step)
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "places": occurrences,
        "blocks": blocks,
    }


def _find_phrases(
    words: Words, hashes: np.ndarray, phrases: list[np.ndarray]
) -> pa.Array:
    matches = [np.zeros((0, 3), np.int64)]
    for phrase_id, phrase in enumerate(phrases):
        starts, rows = _filter_valid_windows(
            words, np.flatnonzero(hashes == phrase[0]), len(phrase)
        )
        is_match = (hashes[starts[:, None] + np.arange(len(phrase))] == phrase).all(
            axis=1
        )
        matches.append(
            np.column_stack(
                [rows, starts - words.offsets[rows], np.full_like(rows, phrase_id)]
            )[is_match]
        )
    rows, positions, phrase = np.unique(np.concatenate(matches), axis=0).T
    return list_array(
        struct_array(word=positions, phrase=phrase),
        np.searchsorted(rows, np.arange(len(words.offsets))),
    )


def _split_into_blocks(
    words: Words, hashes: np.ndarray, known: np.ndarray, step: int
) -> pa.Array:
    """Split texts into blocks of ``2 * step`` words, dropping non-template tokens, which cannot affect containment."""
    tokens = find_sorted_indices(known, window_hashes(hashes, 2))
    starts, rows = _filter_valid_windows(words, np.flatnonzero(tokens >= 0), 2)
    block_ids = (starts - words.offsets[rows]) // step
    entries = [
        np.column_stack([rows, ids * step, tokens[starts]])
        for ids in (block_ids, np.maximum(block_ids - 1, 0))
    ]
    rows, block_starts, tokens = np.unique(np.concatenate(entries), axis=0).T
    runs = run_offsets(rows, block_starts)
    blocks = struct_array(word=block_starts[runs[:-1]], tokens=list_array(tokens, runs))
    return list_array(
        blocks, np.searchsorted(rows[runs[:-1]], np.arange(len(words.offsets)))
    )


def _filter_valid_windows(
    words: Words, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and text row index of each ``width``-word window that fits within a single text."""
    rows = np.searchsorted(words.offsets, starts, "right") - 1
    in_bounds = starts + width <= words.offsets[rows + 1]
    return starts[in_bounds], rows[in_bounds]

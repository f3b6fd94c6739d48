"""Exact text similarity self-join within blocks, using prefix filtering to avoid comparing all pairs.

Similarity is the Jaccard index of two texts' trigram sets. With every set sorted by ascending trigram frequency,
two similar sets must share a trigram in their prefixes (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
duplicate detection", 2008), and must share two if the prefixes are extended by one. The join keys are single prefix
trigrams or, in large blocks, trigram pairs, which distribute the block over many more keys. Each candidate pair is
then verified against the full texts.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from parcelwatch.functions.arrays import array_literal
from parcelwatch.functions.text import trigrams
from parcelwatch.operators.skew import join_many_to_one
from parcelwatch.sources import storage

# Trigrams are counted in 2^14 hash buckets to bound the data collected to the driver. Any fixed ordering finds the
# same pairs; its accuracy only affects performance.
BUCKET_BITS = 14

# Blocks with more texts than this are large and use trigram pair keys, except for long texts with too many pairs.
CROWDED_BLOCK_TEXTS = 50_000
MAX_PAIRED_SIZE = 40

# A bitmap filter prunes most candidates cheaply. It uses this many 64-bit words in large blocks and one elsewhere.
BITMAP_WORDS = 3


def find_similar_pairs(
    texts: DataFrame, blocking_key: str, text: str, threshold: Fraction
) -> DataFrame:
    """Return pairs of rows in the same block whose text ``similarity`` is at least ``threshold``.

    ``texts`` must have one row per block and text. Each pair is returned as the structs ``a`` and ``b``, where
    ``a`` holds the text that sorts first.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = storage.materialize(texts)
    large_blocks = (
        texts.groupBy(blocking_key)
        .agg((F.count("*") > CROWDED_BLOCK_TEXTS).alias("crowded"))
        .filter("crowded")
    )
    flagged = join_many_to_one(
        texts, storage.materialize_if_large(large_blocks), [blocking_key], "left"
    )
    trigram_sets = storage.materialize_if_large(
        _with_ordered_trigrams(flagged, text, _rank_buckets_by_frequency(texts, text))
    )

    # A Jaccard index of t implies an overlap of t / (1 + t) of the summed set sizes. Integers keep comparisons exact.
    overlap = threshold / (1 + threshold)
    # The smaller set in a pair determines the key type, so the larger set emits every type it could match on.
    uses_pair_keys = f"crowded AND size <= {MAX_PAIRED_SIZE}"
    may_match_pair_keys = f"crowded AND size <= {MAX_PAIRED_SIZE // threshold}"
    smaller = _explode_join_keys(
        trigram_sets, 2 * overlap, by_pairs=uses_pair_keys, by_pairs_only=uses_pair_keys
    )
    larger = _explode_join_keys(
        trigram_sets,
        threshold,
        by_pairs=may_match_pair_keys,
        by_pairs_only=uses_pair_keys,
    )

    # Each differing bit implies at least one trigram that occurs on only one side.
    hamming_distance = " + ".join(
        f"bit_count(s.bitmap{word} ^ l.bitmap{word})" for word in range(BITMAP_WORDS)
    )
    max_overlap = f"least((s.size + l.size - ({hamming_distance})) div 2, s.size - s.place, l.size - l.place)"
    row_structs = [
        F.struct(*(f"{side}.{column}" for column in texts.columns)) for side in "sl"
    ]
    is_ordered = F.expr(f"s.{text} < l.{text}")
    candidates = (
        smaller.alias("s")
        .join(larger.alias("l").hint("merge"), [blocking_key, "first", "second"])
        .filter(
            f"{max_overlap} * {overlap.denominator} >= (s.size + l.size) * {overlap.numerator}"
        )
        .filter(F.expr("s.size < l.size") | F.expr("s.size = l.size") & is_ordered)
        .select(
            F.when(is_ordered, row_structs[0]).otherwise(row_structs[1]).alias("a"),
            F.when(is_ordered, row_structs[1]).otherwise(row_structs[0]).alias("b"),
        )
        .distinct()
    )
    # Explode a one-element array to prevent pushdown of the expensive similarity predicate into the join.
    similarity_expr = "explode(array(size(array_intersect(in_a, in_b)) / size(array_union(in_a, in_b)))) AS similarity"
    return (
        candidates.withColumns(
            {f"in_{side}": trigrams(f"{side}.{text}") for side in "ab"}
        )
        .selectExpr("a", "b", similarity_expr)
        .filter(F.col("similarity") >= float(threshold))
    )


def _rank_buckets_by_frequency(texts: DataFrame, text: str) -> list[int]:
    """Return each hash bucket's rank by ascending trigram count."""
    grams = texts.select(F.explode(trigrams(text)).alias("gram"))
    counts = dict(grams.groupBy(_hash_bucket(F.xxhash64("gram"))).count().collect())
    ranks = [0] * (1 << BUCKET_BITS)
    for rank, bucket in enumerate(
        sorted(counts, key=lambda bucket_id: (counts[bucket_id], bucket_id))
    ):
        ranks[bucket] = rank
    return ranks


def _hash_bucket(hashed: Column) -> Column:
    return hashed.bitwiseAND((1 << BUCKET_BITS) - 1).cast("int")


def _with_ordered_trigrams(
    texts: DataFrame, text: str, bucket_ranks: list[int]
) -> DataFrame:
    """Add each text's integer-encoded trigrams in ascending frequency order, their ``size`` and their bitmap."""
    ranks = array_literal(bucket_ranks, LongType())

    def encode_trigram(gram: Column) -> Column:
        hashed = F.xxhash64(gram)
        return F.shiftleft(
            ranks[_hash_bucket(hashed)], 63 - BUCKET_BITS
        ) + F.shiftrightunsigned(hashed, BUCKET_BITS + 1)

    def build_bitmap_expr(word: int) -> str:
        word_count = f"if(crowded, {BITMAP_WORDS}, 1)"
        bit_mask = f"if(gram div 64 % {word_count} = {word}, shiftleft(1L, int(gram % 64)), 0L)"
        return f"if({word} < {word_count}, aggregate(grams, 0L, (bits, gram) -> bits ^ {bit_mask}), 0L) AS bitmap{word}"

    encoded = texts.withColumn(
        "grams", F.sort_array(F.transform(trigrams(text), encode_trigram))
    )
    return encoded.selectExpr(
        "*", "bigint(size(grams)) AS size", *map(build_bitmap_expr, range(BITMAP_WORDS))
    )


def _explode_join_keys(
    trigram_sets: DataFrame, min_overlap: Fraction, by_pairs: str, by_pairs_only: str
) -> DataFrame:
    """Explode each set into prefix join keys, given that a match shares at least ``min_overlap`` of the set.

    A key consists of the ``first`` shared trigram, at index ``place``, and the ``second``. ``second`` is -1 for a
    single-trigram key, and -2 if ``first`` may be the only shared trigram.
    """
    max_unshared = (
        f"int(size * {(1 - min_overlap).numerator} div {(1 - min_overlap).denominator})"
    )
    prefixes = trigram_sets.selectExpr(
        "*", f"posexplode(slice(grams, 1, {max_unshared} + 1)) AS (place, first)"
    )
    second_grams_expr = (
        f"slice(array_append(grams, -2L), place + 2, {max_unshared} + 1 - place)"
    )
    keys_expr = f"concat(if({by_pairs}, {second_grams_expr}, array()), if({by_pairs_only}, array(), array(-1L)))"
    return prefixes.selectExpr("*", f"explode({keys_expr}) AS second")

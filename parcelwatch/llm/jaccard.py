"""An exact Jaccard similarity self-join of shingle sets using adaptive prefix filtering (Wang, Li and Feng, 2012).

With shingles sorted by ascending frequency, two sets that meet an overlap threshold ``t`` share at least ``m``
of the first ``size - t + m`` shingles of each. A larger ``m`` scans more postings but leaves fewer candidate pairs
to verify, so each set uses the ``m`` with the lowest estimated cost.

A large cluster of near-duplicates would still produce a quadratic number of pairs. When grouping, hot tokens are
therefore first joined through one hub set each, and the full join then skips pairs that are already connected.
"""

from dataclasses import dataclass
from itertools import count
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwatch.llm.runtime import store, with_row_ids
from parcelwatch.llm.shingles import shingle_corpus
from parcelwatch.operators.components import connected_components
from parcelwatch.operators.skew import join_salted
from parcelwatch.sources import storage

# Maximum number of prefix matches a set can require. The value does not affect the result.
MAX_MATCHES = 6
# Fixed cost of verifying a pair, excluding reading its tokens, in units of postings scanned.
VERIFICATION_COST = 8
# A token is hot if its indexed sets produce more than this many cross-group pairs per posting.
PAIRS_PER_POSTING = 64
# Hub joins repeat until hot tokens produce at most this many pairs, or a round leaves more than this fraction of them.
SMALL_PAIR_COUNT = 100_000
PROGRESS_THRESHOLD = 0.8

_TOKEN_KEY = ["leader", "signature"]


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle ``width`` in words, and the minimum Jaccard similarity, in ``percent``, for two sets to be similar.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``width`` words is one shingle.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "the width must be positive, and the percentage between 1 and 100"
            )

    def least_overlap(self, size: str) -> Column:
        """Return the minimum overlap a set of this size needs to be similar to any other set."""
        return F.expr(f"({self.percent} * {size} + 99) DIV 100")

    def overlap(self, size: str, other_size: str) -> Column:
        """Return the minimum overlap two sets of these sizes need to be similar."""
        return F.expr(
            f"({self.percent} * ({size} + {other_size}) + {99 + self.percent}) DIV {100 + self.percent}"
        )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the connected component) and ``is_first``.

    ``is_first`` is true for exactly one row per group, which has that smallest id, even with duplicate rows. A text
    that is null or has no words has no shingles and forms its own group. Rows with a null id are matched as usual,
    and ``component_id`` is null only if every id in the group is null.
    """
    docs, row_id = with_row_ids(docs, F.col("doc_id"))
    with storage.scratch_dir(docs.sparkSession, "jaccard") as scratch:
        members, distinct_sets, sets = _prepare_shingle_sets(
            docs, row_id, similarity, scratch
        )
        components = store(
            distinct_sets.join(_find_components(sets, similarity, scratch), "row"),
            scratch,
        )
        representatives = store(
            components.groupBy("root").agg(F.min("first").alias("first")), scratch
        )
        labelled_sets = join_salted(
            components.select("digest", "root"), representatives, ["root"]
        ).drop("root")
        singletons = distinct_sets.join(components, "digest", "anti").select(
            "digest", "first"
        )
        grouped = join_salted(
            members, labelled_sets.unionByName(singletons), ["digest"]
        ).selectExpr(
            f"row AS {row_id}",
            "size AS n_shingles",
            "first.doc_id AS component_id",
            "first.row = row AS is_first",
        )
        grouped = store(grouped)
    return (
        docs.drop(*grouped.columns[1:])
        .join(_shuffle_unless_small(grouped), row_id)
        .drop(row_id)
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and map each document to its set.

    Nulls, empty texts and duplicate rows are handled as in ``group_near_duplicates``.

    Returns:
        Two DataFrames. The first has one row per pair, with ``doc_id``, ``other_id`` and ``jaccard``, identifying each
        set by its smallest document id. The second maps every input row's ``doc_id`` to that id, ``representative``.
    """
    docs, row_id = with_row_ids(docs.select("doc_id", "text"), F.col("doc_id"))
    with storage.scratch_dir(docs.sparkSession, "jaccard") as scratch:
        members, distinct_sets, sets = _prepare_shingle_sets(
            docs, row_id, similarity, scratch
        )
        pairs = (
            _links_between_groups(sets.withColumn("root", F.col("row")), similarity)
            .join(distinct_sets.selectExpr("row", "first.doc_id"), "row")
            .join(
                distinct_sets.selectExpr(
                    "row AS other_row", "first.doc_id AS other_id"
                ),
                "other_row",
            )
        )
        membership = members.join(
            distinct_sets.selectExpr("digest", "first.doc_id AS representative"),
            "digest",
        )
        return store(pairs.select("doc_id", "other_id", "jaccard")), store(
            membership["doc_id", "representative"]
        )


def _prepare_shingle_sets(
    docs: DataFrame, row_id: str, similarity: SimilaritySettings, scratch: str
) -> tuple[DataFrame, ...]:
    """Return all documents, their distinct shingle sets, and the sets with enough shared shingles to be candidates."""
    inputs = docs.select(
        F.col(row_id).alias("row"), F.col("doc_id").cast("long"), "text"
    )
    members, distinct_sets, tokens = shingle_corpus(inputs, similarity.width, scratch)
    sets = choose_prefixes(
        tokens.join(_shuffle_unless_small(distinct_sets.select("row", "size")), "row"),
        similarity,
    )
    return members, distinct_sets, store(sets, scratch)


def _shuffle_unless_small(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join unless the DataFrame is small.

    Spark would otherwise broadcast a narrow table with millions of rows, since it takes only a few megabytes on disk.
    """
    return df if storage.is_small(df) else df.hint("merge")


def choose_prefixes(tokens: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return one row per set with its ``tokens``, their positions in frequency order, and its required ``matches``."""
    set_window = Window.partitionBy("row")
    suffix_window = set_window.orderBy(
        *(F.desc(name) for name in ("frequency", *_TOKEN_KEY))
    ).rowsBetween(Window.unboundedPreceding, 0)
    ranked_tokens = tokens.withColumns(
        {
            "shared": F.sum("weight").over(set_window),
            "verification": F.count("*").over(set_window) + VERIFICATION_COST,
            "position": F.col("size") - F.sum("weight").over(suffix_window),
        }
    ).filter(F.col("shared") >= similarity.least_overlap("size"))

    def estimate_cost(matches: int) -> Column:
        """Estimate the cost of scanning the postings and verifying as many sets as could reach ``matches``."""
        prefix_length = F.col("size") - similarity.least_overlap("size") + matches
        prefix_weight = F.least(
            prefix_length - F.col("position"), F.col("weight"), F.lit(matches)
        )
        cost = F.sum(
            F.when(
                prefix_weight > 0,
                (F.col("frequency") - 1)
                * (1 + F.col("verification") * prefix_weight / matches),
            )
        )
        option = F.struct(cost.alias("cost"), F.lit(matches).alias("matches"))
        return F.when(similarity.least_overlap("size") >= matches, option)

    return ranked_tokens.groupBy("row", "size", "shared").agg(
        F.collect_list(F.struct(*_TOKEN_KEY, "weight", "position")).alias("tokens"),
        F.array_min(F.array(*map(estimate_cost, range(1, MAX_MATCHES + 1))))[
            "matches"
        ].alias("matches"),
    )


def _find_components(
    sets: DataFrame, similarity: SimilaritySettings, scratch: str
) -> DataFrame:
    """Map each set's ``row`` to the ``root`` of its connected component in the similarity graph."""
    sets = sets.withColumn("root", F.col("row"))
    prev_hot_pairs = inf
    for attempt in count():
        n_hot_pairs = _count_crowded_pairs(sets, similarity)
        if (
            n_hot_pairs <= SMALL_PAIR_COUNT
            or n_hot_pairs > PROGRESS_THRESHOLD * prev_hot_pairs
        ):
            break
        sets = store(
            _merge_groups(
                sets, _find_hub_edges(sets, similarity, attempt, scratch), scratch
            ),
            scratch,
        )
        prev_hot_pairs = n_hot_pairs
    return _merge_groups(
        sets.select("row", "root"), _links_between_groups(sets, similarity), scratch
    )


def _merge_groups(sets: DataFrame, pairs: DataFrame, scratch: str) -> DataFrame:
    edges = store(
        pairs.selectExpr(
            "least(root, other_root) AS low", "greatest(root, other_root) AS high"
        ),
        scratch,
    )
    root_mapping = connected_components(edges, scratch).selectExpr(
        "node AS root", "root AS target"
    )
    joined = join_salted(sets, root_mapping, ["root"], "left")
    return joined.withColumn("root", F.coalesce("target", "root")).drop("target")


def _build_prefix_postings(
    sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Explode prefixes into postings, flagged ``probes`` to look up smaller sets and ``indexed`` for larger ones to find."""
    probe_end = F.col("size") - similarity.least_overlap("size") + F.col("matches")
    index_overlap = similarity.overlap("size", "size")
    index_end = F.when(
        F.col("shared") >= index_overlap, F.col("size") - index_overlap + MAX_MATCHES
    ).otherwise(0)
    prefix = F.filter(
        "tokens", lambda token: token["position"] < F.greatest(probe_end, index_end)
    )
    postings = sets.select("row", "root", "size", "shared", "matches", F.inline(prefix))
    return postings.withColumns(
        {
            "probes": F.col("position") < probe_end,
            "indexed": F.col("position") < index_end,
        }
    )


def _build_inverted_index(postings: DataFrame) -> DataFrame:
    columns = ("row", "root", "size", "shared", "position")
    return postings.filter("indexed").select(
        *_TOKEN_KEY, *(F.col(name).alias(f"other_{name}") for name in columns)
    )


def _filter_base_prefixes(
    index: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Keep postings in the base (shortest) prefixes, which always include the first token two similar sets share."""
    return index.filter(
        F.expr("other_size - other_position")
        >= similarity.overlap("other_size", "other_size")
    )


def _count_crowded_pairs(sets: DataFrame, similarity: SimilaritySettings) -> float:
    index = _filter_base_prefixes(
        _build_inverted_index(_build_prefix_postings(sets, similarity)), similarity
    )
    token_stats = (
        index.groupBy(*_TOKEN_KEY, "other_root")
        .agg(F.count("*").cast("double").alias("n"))
        .groupBy(*_TOKEN_KEY)
        .agg(
            F.expr("sum(n) * sum(n) - sum(n * n) AS pairs"),
            F.sum("n").alias("postings"),
        )
    )
    return (
        token_stats.filter(f"pairs > {PAIRS_PER_POSTING} * postings")
        .select(F.sum("pairs"))
        .first()[0]
        or 0.0
    )


def _find_hub_edges(
    sets: DataFrame, similarity: SimilaritySettings, attempt: int, scratch: str
) -> DataFrame:
    """Find similar pairs by joining against one hub set per token.

    The first attempt picks the set with the fewest unshared shingles, and later attempts pick by hash. Edits recur in
    large clusters, so many sets have no unshared shingles. Ties go to the longest suffix from the token onwards, as
    that set is closest to the original. A set that the hubs miss is later joined with the whole cluster, so only one
    prefix match is required here: further matches could be spread over several hubs.
    """
    postings = _build_prefix_postings(sets.withColumn("matches", F.lit(1)), similarity)
    index = _build_inverted_index(postings)
    hub_rank = (
        F.expr("array(other_size - other_shared, other_position - other_size)")
        if attempt == 0
        else F.lit(0)
    )
    hub = F.min_by(
        F.struct(*index.columns[2:]),
        F.struct(hub_rank, F.xxhash64("other_row", F.lit(attempt))),
    )
    hubs = index.groupBy(*_TOKEN_KEY).agg(hub.alias("hub")).select(*_TOKEN_KEY, "hub.*")
    token_matches = join_salted(
        postings.filter("probes"), store(hubs, scratch), _TOKEN_KEY
    )
    return _verify_candidates(
        token_matches.filter("root != other_root"), sets, similarity
    )


def _links_between_groups(sets: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Run the full similarity join between sets in different groups.

    Base prefixes first identify each set's candidate groups and the set sizes within them. Its extended prefix is
    then joined against only those. This avoids generating pairs within a group, or between a large cluster and the
    many sets that fall just below the similarity threshold.
    """
    postings = _build_prefix_postings(sets, similarity)
    probes = postings.filter("probes")
    index = _build_inverted_index(postings)
    group_key = ["other_root", "other_size"]
    max_suffix = F.expr("max(other_size - other_position) AS other_left")
    can_match = F.expr("least(size - position, other_left)") >= similarity.overlap(
        "size", "other_size"
    )
    candidate_groups = (
        probes.join(
            _filter_base_prefixes(index, similarity)
            .groupBy(*_TOKEN_KEY, *group_key)
            .agg(max_suffix),
            _TOKEN_KEY,
        )
        .filter(F.expr("root != other_root AND other_size <= size") & can_match)
        .select("row", *group_key)
        .distinct()
    )
    token_matches = probes.join(candidate_groups, "row").join(
        index, [*_TOKEN_KEY, *group_key]
    )
    return _verify_candidates(
        token_matches.filter("other_size < size OR other_row < row"), sets, similarity
    )


def _verify_candidates(
    token_matches: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Keep candidate pairs with enough prefix matches, then verify that their full overlap meets the threshold."""
    min_overlap = similarity.overlap("size", "other_size")
    prefix_remaining = (
        F.expr("least(size - position, other_size - other_position) + matches")
        - min_overlap
    )
    candidates = (
        token_matches.filter(
            (prefix_remaining > 0) & (min_overlap <= F.least("shared", "other_shared"))
        )
        .groupBy("row", "other_row", "matches")
        .agg(F.sum(F.least(F.col("weight"), prefix_remaining)).alias("found"))
        .filter("found >= matches")
    )
    weighted_sets = sets.selectExpr(
        "row",
        "root",
        "size",
        "map_from_arrays(tokens.signature, tokens.weight) AS weights",
    )
    other_sets = weighted_sets.toDF(
        *(f"other_{name}" for name in weighted_sets.columns)
    )
    intersection = "map_zip_with(weights, other_weights, (token, mine, theirs) -> if(mine = theirs, mine, 0L))"
    return (
        candidates.join(weighted_sets, "row")
        .join(other_sets, "other_row")
        .withColumn(
            "overlap",
            F.expr(
                f"aggregate(map_values({intersection}), 0L, (total, weight) -> total + weight)"
            ),
        )
        .filter(F.col("overlap") >= min_overlap)
        .selectExpr(
            "row",
            "root",
            "other_row",
            "other_root",
            "overlap / (size + other_size - overlap) AS jaccard",
        )
    )

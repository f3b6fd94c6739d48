"""Allow or block pages by URL using rules, falling back to boosted trees on lexical features when no rule matches.

Everything, including training, uses DataFrame and SQL functions and runs in the JVM.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelwatch.functions.arrays import array_literal
from parcelwatch.llm.boosting import (
    BoostingSettings,
    Node,
    bin_feature,
    predict_probability,
    fit_trees,
)
from parcelwatch.operators.skew import join_many_to_one
from parcelwatch.sources import storage

ALLOW, BLOCK = "allow", "block"

# An affix found in fewer labeled URLs than this is treated as unseen, since its statistics would leak the label.
MIN_SUPPORT = 5

# Target-encoded URL parts: the top-level domain, the last two host labels, the file extension, the first directory.
_AFFIXES = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": "regexp_extract(substring_index(path, '/', -1), '[.]([A-Za-z0-9]{1,8})$')",
    "section": "regexp_extract(path, '^/([^/]*)/')",
}


class Rule(NamedTuple):
    """A verdict for URLs on a host or any of its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees and the materialized affix statistics they use as features."""

    trees: list[Node]
    statistics: DataFrame

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model to a new directory. The trees are written last, so their presence marks a complete save."""
        self.statistics.write.parquet(f"{model_dir}/statistics")
        storage.write_bytes(
            spark,
            f"{model_dir}/trees.json",
            json.dumps(self.trees, default=asdict).encode(),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "UrlModel":
        def to_node(fields: dict) -> Node:
            return Node(**fields | {"children": tuple(fields["children"])})

        trees = json.loads(
            storage.read_bytes(spark, f"{model_dir}/trees.json"), object_hook=to_node
        )
        return cls(trees, spark.read.parquet(f"{model_dir}/statistics"))


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each ``page_id`` and ``url`` with its ``host``, ``path``, matching ``rule`` and ``verdict``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    extends from there to the next ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``. The longest
    matching rule takes precedence, with ties broken by list order. If no rule matches, rule and verdict are null.
    """
    sorted_rules = [
        rule._asdict()
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]

    def matches_url(rule: Column) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return host_matches & F.col("path").startswith(rule["path"])

    rule_array = array_literal(
        sorted_rules, StructType.fromDDL("host string, path string, verdict string")
    )
    parsed = _parse_urls(pages.select("page_id", "url")).withColumn(
        "winner", F.get(F.filter(rule_array, matches_url), 0)
    )
    return parsed.selectExpr(
        "page_id",
        "url",
        "host",
        "path",
        "winner.host || winner.path AS rule",
        "winner.verdict",
    )


def fit_url_model(
    labeled_urls: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> UrlModel:
    """Train on ``url`` and ``verdict``, ignoring null verdicts. With no labeled rows, the model allows every URL."""
    examples = _parse_urls(
        labeled_urls.select("url", (F.col("verdict") == BLOCK).alias("blocked")).dropna(
            subset=["blocked"]
        )
    )
    affixes = F.explode(F.array(*(_affix(name) for name in _AFFIXES))).alias("affix")
    counts = (
        examples.select(affixes, "blocked")
        .groupBy("affix")
        .agg(
            F.count("*").alias("support"),
            ((F.count_if("blocked") + 1) / (F.count("*") + 2)).alias("block_rate"),
        )
    )
    statistics = storage.materialize(counts.filter(F.col("support") >= MIN_SUPPORT))
    featurized, feature_names = with_features(examples, statistics)
    return UrlModel(
        fit_trees(featurized, feature_names, "blocked", settings), statistics
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Run ``apply_rules`` and add the model's ``score``. Where no rule matches, block scores above ``threshold``.

    Every input row produces one row with a verdict, including duplicates and rows with a null id. A null URL is
    treated as an empty string. Other columns are dropped.
    """
    rule_results = apply_rules(pages, rules)
    scored = with_features(rule_results, model.statistics)[0].select(
        *rule_results.columns, predict_probability(model.trees).alias("score")
    )
    model_verdict = F.when(F.col("score") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


def with_features(
    parsed: DataFrame, statistics: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Add features derived from ``url``, ``host`` and ``path``. Return the DataFrame and the feature names."""
    url = F.coalesce("url", F.lit(""))
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, "^[^?#]*[?]([^#]*)", 1)
    scaled_features = {
        "url_length": _log_scale(F.length(url), 10),
        "host_length": _log_scale(F.length(host), 8),
        "path_length": _log_scale(F.length(path), 10),
        "host_depth": _count_matches(host, "[^.]+") / 16,
        "path_depth": _count_matches(path, "[^/]+") / 16,
        "host_hyphens": _count_matches(host, "-") / 16,
        "digit_ratio": _count_matches(url, "[0-9]")
        / F.greatest(F.length(url), F.lit(1)),
        "host_digit_ratio": _count_matches(host, "[0-9]")
        / F.greatest(F.length(host), F.lit(1)),
        "url_entropy": entropy(url) / 6,
        "host_entropy": entropy(host) / 6,
        "parameters": _count_matches(query, "[^&]+") / 16,
    }
    featurized = parsed.withColumns(
        {name: bin_feature(value) for name, value in scaled_features.items()}
    )
    feature_names = list(scaled_features)
    for name in _AFFIXES:
        affix_features = {
            f"{name}_block_rate": bin_feature(F.coalesce("block_rate", F.lit(0.5))),
            f"{name}_support": bin_feature(
                _log_scale(F.coalesce("support", F.lit(0)), 32)
            ),
        }
        keyed = featurized.withColumn("affix", _affix(name))
        join_keys = parsed.select(_affix(name).alias("affix"))
        joined = join_many_to_one(keyed, statistics, ["affix"], "left", like=join_keys)
        featurized = joined.withColumns(affix_features).drop(*statistics.columns)
        feature_names = [*feature_names, *affix_features]
    return featurized, feature_names


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy in bits, using the run lengths of the sorted characters."""
    runs = F.regexp_extract_all(
        F.array_join(F.sort_array(F.split(text, "")), ""), F.lit(r"(?s)(.)\1*+"), 0
    )
    probabilities = F.transform(runs, lambda run: F.length(run) / F.length(text))
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))


def _parse_urls(df: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return df.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )


def _affix(name: str) -> Column:
    return F.expr(f"'{name} ' || {_AFFIXES[name]}")


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _log_scale(value: Column, max_log2: int) -> Column:
    return F.log2(value + 1) / max_log2

"""Gradient-boosted trees for binary classification, trained and scored using only SQL expressions.

Features are small integers, so rows with identical features are pre-aggregated once. Each tree level then needs one
histogram aggregation, whose size depends on the number of features rather than the row count.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwatch.sources import storage

NUM_BINS = 32

# Gradients are quantized to integer multiples of this step before summing, so trees do not depend on row order.
_QUANTIZATION_STEP = 2.0**-20


@dataclass(frozen=True)
class BoostingSettings:
    """Training hyperparameters. A node is split only if the loss reduction exceeds ``least_gain``."""

    trees: int = 12
    depth: int = 4
    learning_rate: float = 0.5
    shrinkage: float = 1.0
    least_gain: float = 0.5


@dataclass
class Node:
    """A leaf with a ``value``, or a split that routes rows left if ``feature <= threshold`` and right otherwise."""

    number: int
    value: float = 0.0
    feature: str | None = None
    threshold: int = 0
    children: tuple["Node", ...] = ()

    def sql(self, leaf_attr: str) -> str:
        """Build a SQL expression that returns ``leaf_attr`` of the leaf each row reaches."""
        if not self.children:
            return f"{getattr(self, leaf_attr)!r}D"
        left, right = (child.sql(leaf_attr) for child in self.children)
        return f"if({self.feature} <= {self.threshold}, {left}, {right})"


def bin_feature(fraction: Column) -> Column:
    """Discretize a value between 0 and 1 into a bin index. Out-of-range values are clamped to the outer bins."""
    return F.greatest(
        F.least(F.floor(fraction * NUM_BINS), F.lit(NUM_BINS - 1)), F.lit(0)
    ).cast("int")


def predict_probability(trees: Sequence[Node]) -> Column:
    """Return the predicted probability of the positive class."""
    return F.expr(
        f"1 / (1 + exp(-({' + '.join(tree.sql('value') for tree in trees)})))"
    )


def fit_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    settings: BoostingSettings = BoostingSettings(),
) -> list[Node]:
    """Fit all rows by Newton boosting on logistic loss. The first tree is a constant prior (0.5 for empty input)."""
    count_exprs = F.count("*").alias("rows"), F.count_if(label).alias("positives")
    with storage.scratch_dir(df.sparkSession, "boosting") as scratch:
        counts_df = storage.materialize(
            df.groupBy(*features).agg(*count_exprs), scratch
        )
        total, positives = (
            value or 0
            for value in counts_df.select(F.sum("rows"), F.sum("positives")).first()
        )
        trees = [Node(1, math.log((positives + 1) / (total - positives + 1)))]
        while (
            len(trees) <= settings.trees
            and (tree := _grow_tree(counts_df, features, trees, settings)).children
        ):
            trees.append(tree)
    return trees


def _grow_tree(
    counts_df: DataFrame,
    features: Sequence[str],
    trees: list[Node],
    settings: BoostingSettings,
) -> Node:
    scored_df = counts_df.withColumn("chance", predict_probability(trees)).selectExpr(
        *features,
        f"bigint((positives - rows * chance) / {_QUANTIZATION_STEP}D) AS pull",
        f"bigint(rows * chance * (1 - chance) / {_QUANTIZATION_STEP}D) AS weight",
    )
    root = Node(1)
    level = [root]
    for _ in range(settings.depth):
        histograms = defaultdict(lambda: defaultdict(list))
        exploded_df = scored_df.selectExpr(
            f"int({root.sql('number')}) AS node",
            f"posexplode(array({', '.join(features)}))",
            "pull",
            "weight",
        )
        histogram_df = exploded_df.groupBy("node", "pos", "col").sum("pull", "weight")
        for node, feature_idx, bin_id, neg_grad, hess in sorted(
            histogram_df.coalesce(1).collect()
        ):
            histograms[node][features[feature_idx]].append(
                (bin_id, neg_grad * _QUANTIZATION_STEP, hess * _QUANTIZATION_STEP)
            )
        level = [
            child
            for node in level
            for child in _split_node(node, histograms[node.number], settings)
        ]
        if not level:
            break
    return root


def _split_node(
    node: Node, histograms: dict[str, list[tuple]], settings: BoostingSettings
) -> tuple[Node, ...]:
    """Apply the best split above the minimum gain, if any, and return the children. Ties go to the earlier feature."""

    def leaf_score(neg_grad: float, hess: float) -> float:
        return neg_grad * neg_grad / (hess + settings.shrinkage) / 2

    best_gain = settings.least_gain
    for feature, bins in histograms.items():
        bin_ids, neg_grads, hessians = zip(*bins)
        parent = sum(neg_grads), sum(hessians)
        for threshold, *left in zip(
            bin_ids[:-1], accumulate(neg_grads), accumulate(hessians)
        ):
            child_stats = left, (parent[0] - left[0], parent[1] - left[1])
            if (
                gain := leaf_score(*child_stats[0])
                + leaf_score(*child_stats[1])
                - leaf_score(*parent)
            ) > best_gain:
                best_gain, node.feature, node.threshold = gain, feature, threshold
                node.children = tuple(
                    Node(
                        2 * node.number + child_idx,
                        settings.learning_rate * neg_grad / (hess + settings.shrinkage),
                    )
                    for child_idx, (neg_grad, hess) in enumerate(child_stats)
                )
    return node.children

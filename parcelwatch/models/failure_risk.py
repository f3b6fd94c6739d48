"""Predict the risk of a warehouse failure for each new order line."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.functions.aggregates import any_true
from parcelwatch.functions.lines import has_failure_status
from parcelwatch.functions.times import timestamp_literal
from parcelwatch.models import linear
from parcelwatch.models.linear import DEFAULT_TRAIN_BEFORE, categorical_feature
from parcelwatch.models.traits import (
    destination_features,
    get_order_destinations,
    service_level,
)
from parcelwatch.operators.changes import LINE_KEY
from parcelwatch.operators.skew import join_many_to_one
from parcelwatch.plans import inputs
from parcelwatch.settings import DEFAULT_SETTINGS, Settings
from parcelwatch.sources import storage, tables
from parcelwatch.sources.sinks import replace_table


def failure_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    train_before: datetime = DEFAULT_TRAIN_BEFORE,
) -> DataFrame:
    """Train on lines first seen before ``train_before`` and predict the failure probability of each later line.

    The model, the scores and the area under the ROC curve are stored under ``failure_risk_model``.
    """
    root = f"{storage.output_root(spark, output_dir)}/failure_risk_model"
    examples = build_line_examples(
        inputs.read_labeled_changes(spark, data_dir),
        tables.scan_orders(spark, data_dir),
        settings,
    )
    is_training = F.col("first_received_at") < timestamp_literal(train_before)
    with storage.scratch_dir(spark, "examples") as scratch_dir:
        lines = storage.materialize(examples, scratch_dir)
        linear.train_classifier(
            lines.filter(is_training), "has_failed", f"{root}/model"
        )
        scored = linear.score_probability(
            lines.filter(~is_training), f"{root}/model", "failure_probability"
        )
        scores = replace_table(
            scored.select(*LINE_KEY, "has_failed", "failure_probability"),
            f"{root}/scores",
        )
    linear.save_metrics(
        linear.area_under_roc(scores, "has_failed", "failure_probability"),
        f"{root}/metrics",
    )
    return scores


def build_line_examples(
    changes: DataFrame, headers: DataFrame, settings: Settings
) -> DataFrame:
    """Build one labeled example per line, with features from its first change and its order's destination."""
    line_changes = changes.select(
        *LINE_KEY,
        F.struct(
            "received_at", "change_id", "dc", service_level().alias("service")
        ).alias("change"),
        has_failure_status().alias("failed"),
    )
    lines = line_changes.groupBy(*LINE_KEY).agg(
        F.min("change").alias("first"), any_true(F.col("failed")).alias("has_failed")
    )
    features = F.array(
        categorical_feature("dc", "first.dc"),
        categorical_feature("service", "first.service"),
        *destination_features(),
    )
    return join_many_to_one(
        lines,
        get_order_destinations(headers, settings),
        ["order_id"],
        "left",
        like=changes,
    ).select(
        *LINE_KEY,
        F.col("first.received_at").alias("first_received_at"),
        "has_failed",
        features.alias("traits"),
    )

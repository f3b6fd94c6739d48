"""Predict which new orders will have no shipments within the warning period."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.functions.lines import shipped_at
from parcelwatch.functions.times import hours, timestamp_literal
from parcelwatch.models import linear
from parcelwatch.models.linear import DEFAULT_TRAIN_BEFORE, categorical_feature
from parcelwatch.models.traits import (
    destination_features,
    get_order_destinations,
    service_level,
    time_of_week_features,
)
from parcelwatch.operators.cleaning import drop_canceled
from parcelwatch.operators.skew import join_many_to_one
from parcelwatch.plans import inputs
from parcelwatch.settings import DEFAULT_SETTINGS, Settings
from parcelwatch.sources import storage, tables
from parcelwatch.sources.sinks import replace_table


def late_order_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    train_before: datetime = DEFAULT_TRAIN_BEFORE,
) -> DataFrame:
    """Train on orders started before ``train_before`` and predict each subsequent order's probability of being late.

    ``is_late`` is null until an order's deadline is reached. The model, the scores and the area under the
    ROC curve are stored under ``late_order_model``.
    """
    root = f"{storage.output_root(spark, output_dir)}/late_order_model"
    examples = build_order_examples(
        inputs.read_labeled_lines(spark, data_dir),
        tables.scan_orders(spark, data_dir),
        settings,
    )
    is_training = F.col("started_at") < timestamp_literal(train_before)
    with storage.scratch_dir(spark, "examples") as scratch_dir:
        orders = storage.materialize(examples, scratch_dir)
        linear.train_classifier(
            orders.filter(is_training).dropna(subset=["is_late"]),
            "is_late",
            f"{root}/model",
        )
        scored = linear.score_probability(
            orders.filter(~is_training), f"{root}/model", "late_probability"
        )
        scores = replace_table(
            scored.select("order_id", "is_late", "late_probability"), f"{root}/scores"
        )
    linear.save_metrics(
        linear.area_under_roc(scores, "is_late", "late_probability"), f"{root}/metrics"
    )
    return scores


def build_order_examples(
    lines: DataFrame, headers: DataFrame, settings: Settings
) -> DataFrame:
    """Build one example per order with its start time, label and features.

    Features come from the lines that exist at the start time. Canceled lines are included because cancellation
    happens later. Each line number is counted once because a stale duplicate would leak a later update.
    """
    lines = lines.dropna(subset=["order_id"])
    outcomes = (
        drop_canceled(lines)
        .groupBy("order_id")
        .agg(
            F.min("created_date_utc").alias("started_at"),
            F.min(shipped_at()).alias("first_shipped_at"),
        )
    )
    route = F.struct("dc", service_level().alias("service")).alias("route")
    line_routes = lines.select("order_id", "fulfillment_seq", "created_date_utc", route)
    orders = (
        join_many_to_one(line_routes, outcomes, ["order_id"])
        .filter("created_date_utc <= started_at")
        .groupBy(outcomes.columns)
        .agg(
            F.collect_set("route").alias("routes"),
            F.greatest(F.count_distinct("fulfillment_seq"), F.lit(1)).alias(
                "line_count"
            ),
        )
    )
    # One fast route is enough to be on time, so a route's effect depends on whether it is the only one.
    is_only_route = F.size("routes") == 1
    features = F.concat(
        F.transform(
            "routes",
            lambda route: categorical_feature("dc", route["dc"], is_only_route),
        ),
        F.transform(
            "routes", lambda route: categorical_feature("service", route["service"])
        ),
        F.array(
            categorical_feature("lines", F.ceil(F.log2("line_count"))),
            *time_of_week_features("started_at"),
            *destination_features(),
        ),
    )
    deadline = F.col("started_at") + hours(24 * settings.warning_days)
    missed_deadline = F.isnull("first_shipped_at") | (
        F.col("first_shipped_at") > deadline
    )
    is_late = F.when(
        deadline <= timestamp_literal(settings.as_of), missed_deadline
    ).alias("is_late")
    with_destinations = orders.join(
        get_order_destinations(headers, settings), "order_id", "left"
    )
    return with_destinations.select(
        "order_id",
        "started_at",
        is_late,
        F.sort_array(F.array_distinct(features)).alias("traits"),
    )

"""Predict how many hours an order line will take to ship."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.functions.lines import hours_to_ship
from parcelwatch.functions.times import timestamp_literal
from parcelwatch.models import linear
from parcelwatch.models.linear import DEFAULT_TRAIN_BEFORE, categorical_feature
from parcelwatch.models.traits import service_level, time_of_week_features
from parcelwatch.plans import inputs
from parcelwatch.sources import storage
from parcelwatch.sources.sinks import replace_table


def ship_hours_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: datetime = DEFAULT_TRAIN_BEFORE,
) -> DataFrame:
    """Train on lines created before ``train_before`` and predict the hours to ship for each later line.

    The target is log-transformed, so the model predicts the typical time and is robust to a few stuck lines.
    The model, the scores and the mean absolute errors of the model and of a training-median baseline are stored under
    ``ship_hours_model``.
    """
    root = f"{storage.output_root(spark, output_dir)}/ship_hours_model"
    weekday = F.weekday("created_date_utc")
    features = F.array(
        categorical_feature("dc", "dc"),
        categorical_feature("service", service_level()),
        categorical_feature("dc_on", "dc", weekday),
        categorical_feature("service_on", service_level(), weekday),
        *time_of_week_features("created_date_utc"),
    )
    lines = inputs.clean_lines(spark, data_dir).withColumns(
        {"traits": features, "actual_hours": hours_to_ship()}
    )
    is_training = F.col("created_date_utc") < timestamp_literal(train_before)
    training = lines.filter(is_training).dropna(subset=["actual_hours"])

    linear.train_regressor(
        training, F.log1p("actual_hours"), f"{root}/model", ridge=5.0
    )
    scored = linear.score_value(
        lines.filter(~is_training), f"{root}/model", "log_hours"
    )
    prediction_sql = "expm1(greatest(log_hours, 0)) AS predicted_hours"
    scores = replace_table(
        scored.selectExpr(
            "order_id",
            "fulfillment_seq",
            "created_date_utc",
            "actual_hours",
            prediction_sql,
        ),
        f"{root}/scores",
    )

    median = training.agg(F.percentile_approx("actual_hours", 0.5)).scalar()
    metrics = scores.withColumn("median_hours", median).selectExpr(
        "count(actual_hours) AS labeled_rows",
        "avg(abs(predicted_hours - actual_hours)) AS model_error_hours",
        "avg(abs(median_hours - actual_hours)) AS median_error_hours",
    )
    linear.save_metrics(metrics, f"{root}/metrics")
    return scores

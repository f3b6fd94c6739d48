"""Linear models over categorical features such as ``dc=Ostrevane`` or ``weekday=4``.

Features are stored in the array column ``traits``. Feature hashing avoids collecting a vocabulary and tolerates
unseen values. Rows with identical features are aggregated into one weighted row before fitting, so the solver
iterates over the few distinct combinations instead of the full table.
"""

import logging
from datetime import datetime

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from parcelwatch.sources import storage
from parcelwatch.sources.sinks import replace_table
from parcelwatch.sources.tables import constant_table

log = logging.getLogger(__name__)

# Like the default as-of time, the cutoff is fixed so that calls with default arguments are reproducible.
DEFAULT_TRAIN_BEFORE = datetime(2024, 1, 15)

NUM_HASHED_FEATURES = 1 << 13
MAX_ITERATIONS = 25

ROC_METRICS = (
    StructType().add("labeled_rows", LongType()).add("area_under_roc", DoubleType())
)


def categorical_feature(name: str, *values: Column | str) -> Column:
    """Build the feature ``name=value``. Multiple values form a feature cross, and null is a regular category."""
    return F.format_string(f"{name}={'|'.join(['%s'] * len(values))}", *values)


def train_classifier(
    examples: DataFrame, label_col: str, model_path: str, ridge: float = 1.0
) -> None:
    """Fit and save a logistic regression on a boolean label. ``ridge`` shrinks the coefficients of rare features."""
    weighted_examples = examples.groupBy(
        "traits", F.col(label_col).cast("double").alias("label")
    ).agg(F.count("*").alias("weight"))
    _train(LogisticRegression(family="binomial"), weighted_examples, ridge, model_path)


def train_regressor(
    examples: DataFrame, target: Column, model_path: str, ridge: float = 1.0
) -> None:
    """Fit and save a least-squares regression."""
    weighted_examples = examples.groupBy("traits").agg(
        F.avg(target).alias("label"), F.count("*").alias("weight")
    )
    _train(LinearRegression(solver="l-bfgs"), weighted_examples, ridge, model_path)


def score_probability(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Load a saved classifier and add the positive-class probability as ``output_col``."""
    scored = PipelineModel.load(model_path).transform(df)
    return scored.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
    )


def score_value(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Load a saved regressor and add its prediction as ``output_col``."""
    return (
        PipelineModel.load(model_path)
        .transform(df)
        .select(*df.columns, F.col("prediction").alias(output_col))
    )


def area_under_roc(
    scored: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with ``labeled_rows`` and ``area_under_roc``, which is null unless both classes are present."""
    labeled = scored.select(
        F.col(label_col).cast("double").alias("label"), probability_col
    ).dropna()
    row_count, has_both_classes = labeled.agg(
        F.count("*"), F.min("label") < F.max("label")
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol=probability_col).evaluate(
            labeled
        )
        if has_both_classes
        else None
    )
    return constant_table(
        scored.sparkSession,
        [{"labeled_rows": row_count, "area_under_roc": auc}],
        ROC_METRICS,
    )


def save_metrics(metrics: DataFrame, path: str) -> None:
    """Write and log a single-row metrics DataFrame."""
    log.info("%s: %s", path, replace_table(metrics, path).first().asDict())


def _train(
    estimator: Estimator, weighted_examples: DataFrame, ridge: float, model_path: str
) -> None:
    # Two low-weight pseudo-examples keep the problem well-posed when the training data is empty or constant.
    pseudo_examples = weighted_examples.sparkSession.range(1).select(
        F.expr("CAST(array() AS array<string>) AS traits"),
        F.explode(F.lit([0.0, 1.0])).alias("label"),
        F.lit(0.01).alias("weight"),
    )
    hasher = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )
    with storage.scratch_dir(weighted_examples.sparkSession, "training") as scratch_dir:
        weighted_examples = storage.materialize(
            weighted_examples.unionByName(pseudo_examples).hint("rebalance"),
            scratch_dir,
        )
        (total_weight,) = weighted_examples.agg(F.sum("weight")).first()
        estimator.setParams(
            weightCol="weight",
            regParam=ridge / total_weight,
            standardization=False,
            maxIter=MAX_ITERATIONS,
        )
        PipelineModel(
            [hasher, estimator.fit(hasher.transform(weighted_examples))]
        ).write().overwrite().save(model_path)

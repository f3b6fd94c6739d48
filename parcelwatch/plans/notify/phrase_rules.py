"""Table-driven phrase-matching detectors that let staff add alerts without code changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelwatch.operators.cleaning import key_by_order_id
from parcelwatch.operators.skew import join_many_to_one
from parcelwatch.plans import inputs
from parcelwatch.sources import schemas, storage, tables
from parcelwatch.sources.sinks import publish

TEXT_FIELDS = [
    field.name for field in schemas.ORDER_HEADERS if field.dataType == StringType()
]


def phrase_rule_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag orders that have an active line and a header field containing a rule's phrase.

    Alerts are written to ``phrase_alerts``, partitioned by detector. Invalid rules are written to
    ``unusable_phrase_rules`` with the rejection reason.
    """
    output_root = storage.output_root(spark, output_dir)
    rules = validate_rules(tables.scan_phrase_rules(spark, data_dir))
    publish(rules.filter("problem IS NOT NULL"), output_root, "unusable_phrase_rules")

    matches = match_rules(
        key_by_order_id(tables.scan_orders(spark, data_dir)),
        rules.filter("problem IS NULL"),
    )
    alerts = (
        matches.distinct()
        .join(
            inputs.live_lines(spark, data_dir).select("order_id").distinct(),
            "order_id",
            "semi",
        )
        .groupBy("detector", "order_id")
        .agg(F.count("*").alias("rule_count"), F.min("rule_id").alias("first_rule_id"))
    )
    with_partition_key = alerts.withColumn(
        "table", _safe_folder_name(F.col("detector"))
    )
    return publish(
        with_partition_key, output_root, "phrase_alerts", partition_by=["table"]
    ).drop("table")


def validate_rules(rules: DataFrame) -> DataFrame:
    """Add a ``problem`` column with each rule's validation error, or null if the rule is valid."""
    is_text_field = F.col("field_name").isin(TEXT_FIELDS)
    validation_error = F.when(~is_text_field, "not_a_text_field").when(
        F.col("phrase") == "", "empty_phrase"
    )
    return rules.withColumn("problem", validation_error)


def match_rules(headers: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per matching (header, valid rule) pair, reading only the columns the rules reference."""
    rule_fields = (
        sorted(rules.agg(F.collect_set("field_name")).first()[0]) or TEXT_FIELDS[:1]
    )
    field_values = headers.select(
        "order_id", *(F.lower(name).alias(name) for name in rule_fields)
    )
    field_values = field_values.unpivot(
        "order_id", rule_fields, "field_name", "text"
    ).dropna(subset=["text"])
    candidates = join_many_to_one(
        field_values, rules.withColumn("phrase", F.lower("phrase")), ["field_name"]
    )
    return candidates.filter("contains(text, phrase)").select(
        "detector", "order_id", "rule_id"
    )


def _safe_folder_name(detector: Column) -> Column:
    """Return the user-defined detector name, or its hash if it may not be a valid directory name."""
    return F.when(detector.rlike(r"\A[A-Za-z0-9][\w-]{0,99}\z"), detector).otherwise(
        F.sha2(detector, 256)
    )

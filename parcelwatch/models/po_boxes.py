"""Train a PO box classifier with weak supervision, using the PO box warning's phrases as the only label source.

Phrase matching produces noisy labels: it misses ``POBox 9`` and flags ``1 Expo Box Ln``, and a character-level model
would memorize those errors. The labels are therefore first checked against the address layout, its pattern of words
and numbers, which is independent of spelling. A character trigram model is then trained on the corrected labels and
scores every address.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.functions.headers import normalize_address, is_po_box
from parcelwatch.functions.text import trigrams
from parcelwatch.models import linear
from parcelwatch.operators.cleaning import key_by_order_id
from parcelwatch.operators.skew import join_many_to_one
from parcelwatch.settings import DEFAULT_SETTINGS, Settings
from parcelwatch.sources import storage, tables
from parcelwatch.sources.sinks import replace_table

# A layout is informative if its phrase match rate is above or below the overall rate by at least this factor.
MIN_LIFT = 4

VERDICT_SQL = """
    CASE WHEN po_box_probability >= 0.5 THEN if(phrase_match, 'confirmed', 'missed_variant')
         ELSE if(phrase_match, 'false_alarm', 'street') END AS verdict
"""


def po_box_variant_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Classify each order's first address line as a confirmed PO box, a missed variant, a false alarm or a street.

    The model, the scores and the number of rows per verdict are stored under ``po_box_variant_model``.
    """
    root = f"{storage.output_root(spark, output_dir)}/po_box_variant_model"
    with storage.scratch_dir(spark, "examples") as scratch_dir:
        addresses = storage.materialize(
            build_address_examples(tables.scan_orders(spark, data_dir), settings),
            scratch_dir,
        )
        linear.train_classifier(
            with_trigram_features(correct_weak_labels(addresses, scratch_dir)),
            "is_box",
            f"{root}/model",
        )
        scored = linear.score_probability(
            with_trigram_features(addresses), f"{root}/model", "po_box_probability"
        )
        scores = replace_table(
            scored.selectExpr(
                "order_id",
                "shipping_address_line1",
                "phrase_match",
                "po_box_probability",
                VERDICT_SQL,
            ),
            f"{root}/scores",
        )
    verdicts = ("confirmed", "missed_variant", "false_alarm", "street")
    counts = scores.selectExpr(
        *(f"count_if(verdict = '{verdict}') AS {verdict}" for verdict in verdicts)
    )
    linear.save_metrics(counts, f"{root}/metrics")
    return scores


def build_address_examples(headers: DataFrame, settings: Settings) -> DataFrame:
    """Return each order's distinct first address lines with their ``phrase_match``, ``spelling`` and ``layout``."""
    addresses = (
        key_by_order_id(headers)
        .select("order_id", "shipping_address_line1")
        .dropna()
        .distinct()
    )
    # Strip spacing and punctuation, since variants differ in both. Replace every number with 9, as well as a trailing
    # single letter in an address without digits, since that letter serves as the number.
    normalized = F.regexp_replace(normalize_address(), r"\A(\P{Nd}* )\p{L}\z", "$1 9")
    spelling = F.regexp_replace(F.replace(normalized, F.lit(" ")), r"\p{Nd}+", "9")
    examples = addresses.withColumns(
        {"phrase_match": is_po_box(settings), "spelling": spelling}
    )
    return examples.withColumn("layout", F.regexp_replace("spelling", "[^9]+", "a"))


def with_trigram_features(addresses: DataFrame) -> DataFrame:
    """Add the character trigrams of ``spelling`` as features.

    PO box keywords precede the box number, so text after the last number is uppercased to distinguish it.
    """
    up_to_last_number, suffix = (
        F.regexp_extract("spelling", "(.*9|.*)(.*)", group) for group in (1, 2)
    )
    return addresses.withColumn(
        "traits",
        trigrams(F.format_string("^%s%s$", up_to_last_number, F.upper(suffix))),
    )


def correct_weak_labels(
    addresses: DataFrame, scratch_dir: str | None = None
) -> DataFrame:
    """Derive each spelling's ``is_box`` label from its phrase match, unless the layout strongly contradicts it.

    A match in a layout that rarely matches is relabeled as a street. A non-match in a typical PO box layout may be a
    variant or a street with a trailing number, so it is excluded from training. Plain street addresses are augmented
    with a number-last copy so that the model does not predict a PO box from that ordering alone.
    """
    match_rate = F.avg(F.col("phrase_match").cast("int"))
    overall_rate = addresses.agg(match_rate).first()[0] or 1.0
    layouts = addresses.groupBy("layout").agg((match_rate / overall_rate).alias("lift"))
    corrected = (
        join_many_to_one(
            addresses, storage.materialize_if_large(layouts, scratch_dir), ["layout"]
        )
        .filter(f"phrase_match OR lift < {MIN_LIFT}")
        .selectExpr("spelling", f"phrase_match AND lift > 1 / {MIN_LIFT} AS is_box")
    )
    streets = addresses.filter("layout = '9a' AND NOT phrase_match")
    augmented_streets = streets.selectExpr(
        "concat(substring(spelling, 2), '9') AS spelling", "false AS is_box"
    )
    return corrected.unionByName(augmented_streets)

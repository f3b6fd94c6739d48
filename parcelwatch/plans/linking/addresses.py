"""Fuzzy matching of near-duplicate shipping addresses."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.functions.headers import normalize_address
from parcelwatch.operators.cleaning import key_by_order_id
from parcelwatch.operators.similarity import find_similar_pairs
from parcelwatch.sources import tables


def similar_addresses(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.7
) -> DataFrame:
    """Find all near-duplicate address pairs within each postal code, such as typos and abbreviations."""
    postal_code = F.upper(F.trim("shipping_postal_code"))
    addresses = (
        key_by_order_id(tables.scan_orders(spark, data_dir))
        .select(
            "order_id",
            postal_code.alias("postal_code"),
            normalize_address().alias("address"),
        )
        .filter("postal_code != ''")
        .groupBy("postal_code", "address")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    return find_similar_pairs(
        addresses,
        "postal_code",
        "address",
        Fraction(min_similarity).limit_denominator(),
    ).selectExpr(
        "a.postal_code",
        "a.address AS address_a",
        "b.address AS address_b",
        "similarity",
        "a.orders AS orders_a",
        "b.orders AS orders_b",
    )

"""Connected components of orders linked by shared values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.functions.headers import normalize_billing_phone, normalize_buyer_email
from parcelwatch.functions.lines import valid_tracking_number
from parcelwatch.operators.cleaning import key_by_order_id
from parcelwatch.operators.components import group_linked_orders
from parcelwatch.plans import inputs
from parcelwatch.sources import tables


def shipment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders that share valid tracking numbers, to trace a lost shipment to every order it affects."""
    tracking_links = inputs.live_lines(spark, data_dir).select(
        "order_id", valid_tracking_number().alias("link")
    )
    return group_linked_orders(tracking_links.dropna())


def buyer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders that share an email or a billing phone, to handle notices per customer or household."""
    # Emails contain an @ and phone numbers contain only digits, so the two link types cannot collide.
    links = F.explode(F.array(normalize_buyer_email(), normalize_billing_phone()))
    return group_linked_orders(
        key_by_order_id(tables.scan_orders(spark, data_dir)).select(
            "order_id", links.alias("link")
        )
    )

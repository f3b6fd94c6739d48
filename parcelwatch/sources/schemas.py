"""Schemas for the monitor's input and derived tables.

Timestamps are timezone-naive UTC. A string column may declare a width in characters, which raw values can exceed.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def text(name: str, width: int | None = None) -> StructField:
    return StructField(name, StringType(), metadata={"width": width} if width else None)


def bigint(name: str) -> StructField:
    return StructField(name, LongType())


def timestamp(name: str) -> StructField:
    return StructField(name, TimestampNTZType())


def day(name: str) -> StructField:
    return StructField(name, DateType())


def money(name: str) -> StructField:
    return StructField(name, DecimalType(10, 2))


def boolean(name: str) -> StructField:
    return StructField(name, BooleanType())


def get_declared_width(field: StructField) -> int | None:
    """Return the declared width of a string column, or None if it has none."""
    return field.metadata.get("width")


FULFILLMENTS = StructType(
    [
        bigint("order_id"),
        timestamp("created_date_utc"),
        timestamp("updated_date_utc"),
        text("delivery_status", 100),
        text("tracking_number", 255),
        text("shipping_carrier", 100),
        text("shipping_class", 100),
        text("distribution_center_id", 50),
        text("external_fulfillment_status", 100),
        text("shipped_date_utc", 50),
        bigint("fulfillment_seq"),
    ]
)

ORDER_HEADERS = StructType(
    [
        bigint("id"),
        text("site_name", 50),
        text("site_order_id", 50),
        timestamp("created_date_utc"),
        text("public_notes"),
        text("private_notes"),
        text("special_instructions"),
        money("total_price"),
        money("total_tax_price"),
        money("total_shipping_price"),
        money("total_shipping_tax_price"),
        text("requested_shipping_carrier", 50),
        text("requested_shipping_class", 50),
        text("flag_id", 10),
        text("flag_description"),
        text("order_tags"),
        text("distribution_center_type_rollup", 100),
        text("checkout_status", 25),
        text("payment_status", 25),
        text("shipping_status", 25),
        timestamp("checkout_date_utc"),
        timestamp("payment_date_utc"),
        timestamp("shipping_date_utc"),
        text("buyer_user_id", 150),
        text("buyer_email_address", 150),
        text("payment_method", 50),
        text("payment_transaction_id", 100),
        text("payment_credit_card_last4", 5),
        text("shipping_company_name", 150),
        text("shipping_daytime_phone", 50),
        text("shipping_address_line1", 250),
        text("shipping_address_line2", 250),
        text("shipping_city", 100),
        text("shipping_state_or_province", 50),
        text("shipping_postal_code", 15),
        text("shipping_country", 50),
        text("billing_company_name", 150),
        text("billing_daytime_phone", 50),
        text("billing_address_line1", 250),
        text("billing_address_line2", 250),
        text("billing_city", 100),
        text("billing_state_or_province_name", 50),
        text("billing_postal_code", 15),
        text("billing_country", 50),
        text("promotion_code", 30),
        money("promotion_amount"),
    ]
)

ORDER_BASELINE = StructType(
    [
        bigint("order_id"),
        bigint("tracking_number_count"),
        text("tracking_number_list"),
        text("external_fulfillment_status_list"),
    ]
)

FULFILLMENT_CHANGES = StructType(
    [bigint("change_id"), timestamp("received_at"), *FULFILLMENTS]
)
CURRENT_LINES = StructType([bigint("change_id"), *FULFILLMENTS])

# Line state keeps only the columns needed to compute order-level counts.
_SHIPPING_DETAILS = (
    "shipping_carrier",
    "shipping_class",
    "distribution_center_id",
    "shipped_date_utc",
)
LINE_STATE = StructType(
    [field for field in CURRENT_LINES if field.name not in _SHIPPING_DETAILS]
)

# Exports share the header columns, but every column after the id arrives as a string.
TYPED_EXPORTS = StructType(
    [bigint("export_id"), timestamp("exported_at"), *ORDER_HEADERS]
)
ORDER_EXPORTS = StructType(
    [*TYPED_EXPORTS[:3], *(text(field.name) for field in TYPED_EXPORTS[3:])]
)

DISTRIBUTION_CENTERS = StructType([text("distribution_center_id"), text("dc")])
MONITOR_RUNS = StructType([bigint("run_id"), timestamp("as_of")])
PHRASE_RULES = StructType(
    [bigint("rule_id"), text("detector"), text("field_name"), text("phrase")]
)

ROLLUP = StructType(
    [
        bigint("order_id"),
        day("created_date_utc_min"),
        text("tracking_number_list", 250),
        bigint("tracking_number_count"),
        text("delivery_status_list", 100),
        text("shipping_carrier_list", 100),
        text("external_fulfillment_status_list", 100),
        text("dc_list", 250),
    ]
)

# The flags preserve information that may be lost when the lists are truncated.
SAVED_BASELINE = StructType([*ROLLUP, boolean("has_failure"), boolean("has_in_house")])

ENRICHED = StructType(
    [
        *ROLLUP,
        *(
            field
            for field in ORDER_HEADERS
            if field.name not in ("id", "flag_description")
        ),
    ]
)

EXISTING = StructType(
    [
        bigint("tracking_number_count_existing"),
        text("tracking_number_list_existing"),
        text("external_fulfillment_status_list_existing"),
    ]
)

COMPARISON = StructType([*ENRICHED, *EXISTING])
CYCLE_COMPARISON = StructType([*ROLLUP, *EXISTING])

# Order-level inputs to the date-based detectors, and the alert columns persisted across runs.
ORDER_FACTS = StructType(
    [
        bigint("order_id"),
        day("created_date_utc_min"),
        bigint("tracking_number_count"),
        boolean("has_failure"),
    ]
)
DATED_ALERT = StructType(
    [text("detector"), *ORDER_FACTS[:3], bigint("tracking_number_count_existing")]
)

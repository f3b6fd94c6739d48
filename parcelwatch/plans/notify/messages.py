"""Render a run's alerts as emails and write them to an outbox table for a mailer to consume."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.functions.headers import is_international, is_po_box
from parcelwatch.functions.text import blank_to_null
from parcelwatch.operators.detectors import CUSTOMER, MORE_PACKAGES, STAFF
from parcelwatch.operators.ordered import BucketedWindow, sum_before
from parcelwatch.operators.packages import find_new_packages
from parcelwatch.operators.skew import join_many_to_one
from parcelwatch.plans import inputs
from parcelwatch.settings import DEFAULT_SETTINGS, Settings
from parcelwatch.sources import storage, tables
from parcelwatch.sources.baselines import get_baseline_store
from parcelwatch.sources.sinks import publish

# Orders with more new packages than this are split across multiple messages.
PACKAGES_PER_MESSAGE = 25

_SINGLE_EMAIL_PATTERN = r"\A[^\s@,;<>]+@[^\s@,;<>]+\z"

CUSTOMER_SUBJECT = "More of your order %s is on its way"
CUSTOMER_BODY = "Hello,\n\nYour order %s is shipping in more than one package. New tracking numbers:\n\n%s\n"

# Maps each detector to (subject, body, columns for the body placeholders after the order label).
STAFF_TEMPLATES = {
    "more_packages": (
        "Order %s gained a package, but the buyer was not told",
        "Order %s went from %s to %s tracking numbers, but it has no usable email or no number that is surely new.",
        ("tracking_number_count_existing", "tracking_number_count"),
    ),
    "unshipped": (
        "Order %s has not shipped",
        "Order %s began on %s and still has no tracking number.",
        ("created_date_utc_min",),
    ),
    "failed": (
        "A warehouse reports a failure on order %s",
        "Order %s began on %s, and a warehouse reports that it cannot fulfill at least one line.",
        ("created_date_utc_min",),
    ),
    "international": (
        "Order %s ships abroad",
        'Order %s ships to "%s". Check its carrier and customs papers.',
        ("country",),
    ),
    "po_box": (
        "Order %s ships to a PO box",
        'Order %s ships to "%s". Check that its carrier delivers there.',
        ("address",),
    ),
    "in_house": (
        "Order %s ships from our own stock",
        "Order %s has a line that our own warehouse must ship.",
        (),
    ),
}


def alert_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    staff_mailbox: str = "fulfillment@example.com",
) -> DataFrame:
    """Write the run's emails to ``outbox``: package updates for customers and one warning per alert for staff.

    If a customer cannot be notified of a new package, the alert goes to staff. ``message_id`` is deterministic
    across reruns, so a mailer can use it as an idempotency key. A tracking number is reported as new only if it
    is definitely absent from the baseline, which a saved baseline can determine for an order of any size.
    """
    header_aggregates = [
        F.min(blank_to_null(F.trim("site_order_id"))).alias("site_order_id"),
        F.min(F.when(is_international(settings), F.col("shipping_country"))).alias(
            "country"
        ),
        F.min(F.when(is_po_box(settings), F.col("shipping_address_line1"))).alias(
            "address"
        ),
    ]
    flagged = inputs.find_flagged_orders(
        spark, data_dir, settings, header_aggregates=header_aggregates
    )
    lines = inputs.live_lines(spark, data_dir)
    headers = tables.scan_orders(spark, data_dir)
    baseline_packages = get_baseline_store(spark, settings.state_dir).latest_packages()
    message_key = F.struct(
        F.lit(settings.as_of.isoformat()).alias("as_of"),
        "detector",
        "order_id",
        "recipient",
        "part",
    )

    with storage.scratch_dir(spark, "messages") as scratch:
        alerts = storage.materialize(
            flagged.withColumn("detector", F.explode("detectors")).drop("detectors"),
            scratch,
        )
        package_alerts = alerts.filter(F.col("detector") == MORE_PACKAGES.name)
        notifications = find_new_packages(
            lines, headers, package_alerts, settings, baseline_packages
        )
        notifications = storage.materialize(
            notifications.filter(F.col("recipient").rlike(_SINGLE_EMAIL_PATTERN)),
            scratch,
        )
        undeliverable = package_alerts.join(
            notifications.select("order_id").distinct(), "order_id", "anti"
        )
        staff_alerts = alerts.filter(
            F.col("detector") != MORE_PACKAGES.name
        ).unionByName(undeliverable)
        messages = _build_customer_messages(notifications, package_alerts).unionByName(
            _build_staff_messages(staff_alerts, staff_mailbox)
        )
        return publish(
            messages.select(
                F.sha2(F.to_json(message_key), 256).alias("message_id"), "*"
            ),
            output_dir,
            "outbox",
        )


def _build_customer_messages(
    notifications: DataFrame, package_alerts: DataFrame
) -> DataFrame:
    recipient_window = BucketedWindow(
        ["order_id", "recipient"], ["tracking_number"], like=notifications
    )
    enriched = join_many_to_one(
        notifications, package_alerts.select("order_id", "site_order_id"), ["order_id"]
    )
    numbered = recipient_window.measure(enriched, earlier=sum_before(F.lit(1)))
    package_text = _remove_line_breaks(
        F.concat_ws(
            " with ", "tracking_number", blank_to_null(F.trim("shipping_carrier"))
        )
    )
    message_parts = numbered.groupBy(
        "order_id",
        "site_order_id",
        "recipient",
        F.expr(f"earlier div {PACKAGES_PER_MESSAGE} + 1 AS part"),
    ).agg(
        F.array_join(
            F.sort_array(F.collect_list(F.concat(F.lit("- "), package_text))), "\n"
        ).alias("packages")
    )
    # Prefer the sales channel's order ID, since that is the one customers recognize.
    order_label = _remove_line_breaks(
        F.coalesce("site_order_id", F.col("order_id").cast("string"))
    )
    return message_parts.select(
        F.lit(CUSTOMER).alias("audience"),
        F.lit(MORE_PACKAGES.name).alias("detector"),
        "order_id",
        "recipient",
        "part",
        F.format_string(CUSTOMER_SUBJECT, order_label).alias("subject"),
        F.format_string(CUSTOMER_BODY, order_label, "packages").alias("body"),
    )


def _build_staff_messages(alerts: DataFrame, mailbox: str) -> DataFrame:
    order_label = F.coalesce(F.col("order_id").cast("string"), F.lit("(without an id)"))
    message_exprs = (
        F.when(
            F.col("detector") == detector,
            F.struct(
                F.format_string(subject, order_label).alias("subject"),
                F.format_string(
                    body,
                    order_label,
                    *(F.col(column).cast("string") for column in body_columns),
                ).alias("body"),
            ),
        )
        for detector, (subject, body, body_columns) in STAFF_TEMPLATES.items()
    )
    return alerts.withColumn("text", F.coalesce(*message_exprs)).select(
        F.lit(STAFF).alias("audience"),
        "detector",
        "order_id",
        F.lit(mailbox).alias("recipient"),
        F.lit(1).cast("bigint").alias("part"),
        "text.*",
    )


def _remove_line_breaks(text: Column) -> Column:
    """Collapse whitespace to single spaces so line breaks in raw data cannot inject email headers via the subject."""
    return F.regexp_replace(text, r"\s+", " ")

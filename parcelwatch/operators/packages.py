"""Package-level operators. A package is a distinct tracking number within an order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.functions.headers import normalize_buyer_email
from parcelwatch.functions.lines import (
    created_on_or_after,
    normalize_tracking_number,
    valid_tracking_number,
)
from parcelwatch.operators import detectors
from parcelwatch.operators.cleaning import key_by_order_id
from parcelwatch.operators.narrowing import IdRanges
from parcelwatch.operators.ordered import BucketedWindow, group_aggregate, sum_before
from parcelwatch.operators.rollup import MIN_TRUNCATED_LENGTH
from parcelwatch.operators.skew import join_many_to_one
from parcelwatch.settings import Settings
from parcelwatch.sources import storage


def package_manifest(lines: DataFrame) -> DataFrame:
    """Aggregate active lines into packages, numbered per order by earliest creation time, then tracking number."""
    normalized = lines.select(
        "order_id",
        normalize_tracking_number().alias("tracking_number"),
        F.col("created_date_utc").alias("first_created"),
    )
    null_date_flag = {"undated": F.isnull("first_created")}
    sort_columns = ["undated", "first_created", "tracking_number"]
    order_window = BucketedWindow(
        ["order_id"], sort_columns, like=normalized.withColumns(null_date_flag)
    )
    packages = order_window.collapse(
        normalized.dropna(subset=["order_id", "tracking_number"]),
        ["tracking_number"],
        F.count("*").alias("line_count"),
        F.min("first_created").alias("first_created"),
    ).withColumns(null_date_flag)
    return order_window.measure(
        packages, earlier=sum_before(F.lit(1)), package_total=group_aggregate(F.lit(1))
    ).selectExpr(
        "order_id",
        "tracking_number",
        "earlier + 1 AS package_no",
        "package_total",
        "line_count",
        "first_created",
    )


def build_package_notices(
    lines: DataFrame, headers: DataFrame, flagged_orders: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per flagged order, recipient and tracking number missing from the order's baseline list.

    Args:
        flagged_orders: Comparison rows that triggered the more-packages detector, one per order.
    """
    tracked_lines = _recent(lines, settings).withColumn(
        "tracking_number", F.trim("tracking_number")
    )
    tracked_lines = tracked_lines.filter("tracking_number != ''")
    joined = join_many_to_one(
        tracked_lines,
        flagged_orders.select("order_id", "tracking_number_list_existing"),
        ["order_id"],
    )
    new_lines = joined.filter(
        "NOT contains(tracking_number_list_existing, tracking_number)"
    )
    return _join_recipients(new_lines, headers, flagged_orders, like=tracked_lines)


def find_new_packages(
    lines: DataFrame,
    headers: DataFrame,
    flagged_orders: DataFrame,
    settings: Settings,
    baseline: DataFrame | None,
) -> DataFrame:
    """Like ``build_package_notices``, but only for valid tracking numbers that are confirmed to be new.

    Args:
        baseline: Packages saved with the baseline. If None, fall back to each order's saved tracking list and
            skip orders whose list may have been truncated.
    """
    tracked_lines = _recent(lines, settings).withColumn(
        "tracking_number", valid_tracking_number()
    )
    tracked_lines = tracked_lines.dropna(subset=["tracking_number"])
    if baseline is None:
        saved_lists = flagged_orders.selectExpr(
            "order_id", "tracking_number_list_existing AS list"
        )
        joined = join_many_to_one(
            tracked_lines,
            saved_lists.filter(F.length("list") < MIN_TRUNCATED_LENGTH),
            ["order_id"],
        )
        delimited_list = F.regexp_replace(
            F.format_string(",%s,", F.upper("list")), " *, *", ","
        )
        delimited_number = F.regexp_replace(
            F.format_string(",%s,", "tracking_number"), " *, *", ","
        )
        new_lines = joined.filter(~F.contains(delimited_list, delimited_number))
    else:
        candidates = join_many_to_one(
            tracked_lines, flagged_orders.select("order_id"), ["order_id"], "semi"
        )
        new_lines = join_many_to_one(
            candidates,
            IdRanges(flagged_orders).inside(baseline).distinct(),
            baseline.columns,
            "anti",
            like=tracked_lines,
        )
    return _join_recipients(new_lines, headers, flagged_orders, like=tracked_lines)


def _recent(lines: DataFrame, settings: Settings) -> DataFrame:
    return lines.filter(
        created_on_or_after(
            detectors.get_earliest_order_date([detectors.MORE_PACKAGES], settings)
        )
    )


def _join_recipients(
    lines: DataFrame, headers: DataFrame, flagged_orders: DataFrame, like: DataFrame
) -> DataFrame:
    packages = lines.groupBy("order_id", "tracking_number").agg(
        F.min("shipping_carrier").alias("shipping_carrier")
    )
    emails = get_buyer_emails(IdRanges(flagged_orders).inside(headers, "id"))
    joined = join_many_to_one(packages, emails, ["order_id"], "left", like=like)
    return joined.selectExpr(
        "order_id", "email AS recipient", "tracking_number", "shipping_carrier"
    )


def find_shared_tracking_numbers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return order, line and buyer counts for each tracking number used by multiple orders."""
    tracked_lines = lines.select(
        "order_id", normalize_tracking_number().alias("tracking_number")
    ).dropna()
    shared_flags = tracked_lines.groupBy("tracking_number").agg(
        (F.min("order_id") < F.max("order_id")).alias("is_shared")
    )
    shared_lines = join_many_to_one(
        tracked_lines,
        storage.materialize_if_large(shared_flags.filter("is_shared")),
        ["tracking_number"],
        "semi",
    )
    packages = shared_lines.groupBy("tracking_number", "order_id").agg(
        F.count("*").alias("lines")
    )
    emails = storage.materialize_if_large(get_buyer_emails(headers))
    email_counts = emails.groupBy("order_id").agg(F.count("*").alias("emails"))
    packages = storage.materialize(
        join_many_to_one(
            packages, email_counts, ["order_id"], "left", like=tracked_lines
        )
    )

    tracking_stats = packages.groupBy("tracking_number").agg(
        F.count("*").alias("order_count"),
        F.sum("lines").alias("line_count"),
        F.min("order_id").alias("first_order_id"),
        F.max(F.struct("emails", "order_id")).alias("richest"),
    )
    # For each tracking number, reuse the count of the order with the most emails and join emails only for the other
    # orders. This avoids a join explosion on an order with many tracking numbers and many headers.
    other_orders = join_many_to_one(
        packages, tracking_stats, ["tracking_number"]
    ).filter("order_id != richest.order_id")
    extra_buyer_counts = (
        join_many_to_one(other_orders, emails, ["order_id"], like=packages)
        .select("tracking_number", "richest.order_id", "email")
        .distinct()
        .join(emails, ["order_id", "email"], "anti")
        .groupBy("tracking_number")
        .count()
    )
    return tracking_stats.join(
        extra_buyer_counts, "tracking_number", "left"
    ).selectExpr(
        "tracking_number",
        "order_count",
        "line_count",
        "first_order_id",
        "coalesce(richest.emails, 0) + coalesce(count, 0) AS buyer_count",
    )


def get_buyer_emails(headers: DataFrame) -> DataFrame:
    """Return the distinct valid buyer emails for each order."""
    return (
        key_by_order_id(headers)
        .select("order_id", normalize_buyer_email().alias("email"))
        .dropna()
        .distinct()
    )

"""Deduplicate out-of-order change feeds to their current state and merge the result into stored tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwatch.functions.times import timestamp_literal
from parcelwatch.operators.conforming import conform_to_schema
from parcelwatch.operators.ordered import (
    BucketedWindow,
    next_row,
    previous_row,
    sum_before,
)
from parcelwatch.operators.skew import join_many_to_one
from parcelwatch.sources.schemas import FULFILLMENTS, TYPED_EXPORTS

LINE_KEY = ["order_id", "fulfillment_seq"]
LINE_VALUES = [name for name in FULFILLMENTS.names if name not in LINE_KEY]

# Changes are ordered by event time, not arrival time. A null timestamp sorts as the oldest.
CHANGE_ORDER = ["updated_date_utc", "change_id"]
EXPORT_ORDER = ["exported_at", "export_id"]

# A change to any of these columns starts a new version in a line's history.
VERSIONED_VALUES = [
    "delivery_status",
    "tracking_number",
    "shipping_carrier",
    "external_fulfillment_status",
]


def keep_latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Each map task emits at most one row per key, so hot keys cause no skew."""
    newest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    return (
        rows.withColumn("_age", F.row_number().over(newest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return each line's latest change. Filter out canceled lines only afterwards, or cancellations are lost."""
    return keep_latest(changes, LINE_KEY, CHANGE_ORDER)


def received_through(changes: DataFrame, cutoff: datetime) -> DataFrame:
    return changes.filter(F.col("received_at") <= timestamp_literal(cutoff))


def received_after(changes: DataFrame, cutoff: datetime) -> DataFrame:
    return changes.filter(F.col("received_at") > timestamp_literal(cutoff))


def received_from(changes: DataFrame, cutoff: datetime) -> DataFrame:
    return changes.filter(F.col("received_at") >= timestamp_literal(cutoff))


def get_lines_as_of(changes: DataFrame, as_of: datetime) -> DataFrame:
    """Return the shipment lines as they were known at ``as_of``."""
    return latest_changes(received_through(changes, as_of))


def merge_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert each line's latest change into ``target`` and add the ``action`` taken on each row.

    A change replaces a row only if it is strictly newer, so stale and duplicate changes have no effect.
    """
    incoming = latest_changes(changes).select(
        *LINE_KEY, F.struct(*LINE_VALUES).alias("incoming")
    )
    existing = target.select(*LINE_KEY, F.struct(*LINE_VALUES).alias("existing"))
    is_newer = F.expr(
        "coalesce(incoming.updated_date_utc > existing.updated_date_utc, incoming.updated_date_utc IS NOT NULL)"
    )
    action = (
        F.when(F.isnull("existing"), "inserted")
        .when(is_newer, "updated")
        .otherwise("kept")
    )
    return (
        join_many_to_one(existing, incoming, LINE_KEY, "full")
        .withColumn("action", action)
        .withColumn("merged", F.expr("if(action = 'kept', existing, incoming)"))
        .select(
            *(
                name if name in LINE_KEY else f"merged.{name}"
                for name in FULFILLMENTS.names
            ),
            "action",
        )
    )


def upsert_headers(target: DataFrame, exports: DataFrame) -> DataFrame:
    """Upsert the latest raw export per id into ``target``, replacing all rows with that id, and add ``action``.

    Rows that come from an export retain their ``exported_at`` and ``export_id``.
    """
    exports = exports.filter("id IS NOT NULL")
    latest_exports = conform_to_schema(
        keep_latest(exports, ["id"], EXPORT_ORDER), TYPED_EXPORTS, clip=True
    )
    existing_ids = (
        target.select("id").distinct().withColumn("action", F.lit("replaced"))
    )
    upserted = latest_exports.join(existing_ids, "id", "left").fillna(
        {"action": "inserted"}
    )
    unchanged = join_many_to_one(
        target, exports.select("id").distinct(), ["id"], "anti"
    )
    return unchanged.withColumn("action", F.lit("kept")).unionByName(
        upserted, allowMissingColumns=True
    )


def filter_newer_exports(exports: DataFrame, target: DataFrame) -> DataFrame:
    """Keep exports with a non-null id that are newer than the export already applied to ``target``, if any."""
    applied = target.dropna(subset=["export_id"]).select(
        "id", F.struct(*EXPORT_ORDER).alias("_applied")
    )
    is_newer = F.isnull("_applied") | (F.struct(*EXPORT_ORDER) > F.col("_applied"))
    return (
        join_many_to_one(exports.dropna(subset=["id"]), applied, ["id"], "left")
        .filter(is_newer)
        .drop("_applied")
    )


def build_line_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per line version, from ``valid_from`` to ``valid_to`` (exclusive)."""
    events = changes.filter("updated_date_utc IS NOT NULL").withColumnRenamed(
        "updated_date_utc", "valid_from"
    )
    window = BucketedWindow(LINE_KEY, ["valid_from"], like=events)
    states = window.collapse(
        events,
        ["valid_from"],
        F.max_by(F.struct(*VERSIONED_VALUES), "change_id").alias("state"),
    )
    transitions = window.measure(states, before=previous_row("state")).filter(
        "NOT before.state <=> state"
    )
    versions = window.measure(
        transitions, earlier=sum_before(F.lit(1)), after=next_row("valid_from")
    )
    return versions.selectExpr(
        *LINE_KEY,
        "earlier + 1 AS version_no",
        "valid_from",
        "after.valid_from AS valid_to",
        "state.*",
    )


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each line that was valid at ``as_of``, given the output of ``build_line_history``."""
    as_of_ts = timestamp_literal(as_of)
    return history.filter(
        (F.col("valid_from") <= as_of_ts)
        & (F.isnull("valid_to") | (F.col("valid_to") > as_of_ts))
    )

"""Detect packages in transit to an address that the customer has since changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.functions.lines import is_active, valid_tracking_number
from parcelwatch.operators.changes import (
    CHANGE_ORDER,
    EXPORT_ORDER,
    LINE_KEY,
    latest_changes,
)
from parcelwatch.operators.cleaning import key_by_order_id
from parcelwatch.operators.ordered import BucketedWindow, max_before
from parcelwatch.operators.skew import join_many_to_one
from parcelwatch.sources import storage, tables
from parcelwatch.sources.sinks import publish

ADDRESS_COLUMNS = (
    "address_line1",
    "address_line2",
    "city",
    "state_or_province",
    "postal_code",
    "country",
)

_ORDER_ID_COLUMNS = ["order_id"]
_PACKAGE_KEY = ["order_id", "tracking_number"]


def packages_to_old_address(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the packages labeled before their order's address changed, so that staff can redirect them.

    A label's address comes from the latest export as of the time its tracking number first appeared. Address
    comparison ignores case and padding, and an address change that was reverted does not raise an alert.
    """
    address = F.struct(
        *(
            F.expr(f"lower(trim(coalesce(shipping_{column}, ''))) AS {column}")
            for column in ADDRESS_COLUMNS
        )
    )
    export = F.struct(
        *EXPORT_ORDER, "shipping_address_line1", address.alias("address")
    ).alias("export")
    exports = key_by_order_id(tables.scan_exports(spark, data_dir)).select(
        "order_id", export
    )
    orders = exports.groupBy("order_id").agg(
        F.max("export").alias("new"),
        (F.min("export.address") != F.max("export.address")).alias("has_moved"),
    )
    with storage.scratch_dir(spark, "redirects") as scratch:
        # Address changes are rare, so filter to the affected orders before any further processing.
        changed_orders = storage.materialize(orders.filter("has_moved"), scratch)
        packages = _get_packages_first_seen(
            tables.scan_changes(spark, data_dir), changed_orders, scratch
        )
        export_events = join_many_to_one(
            exports, changed_orders, _ORDER_ID_COLUMNS, "semi"
        ).withColumn("at", F.col("export.exported_at"))
        events = storage.materialize(
            packages.unionByName(export_events, allowMissingColumns=True), scratch
        )

        # Exports have a null tracking number, so they sort before labels with the same timestamp.
        order_window = BucketedWindow(
            _ORDER_ID_COLUMNS, ["at", "tracking_number"], like=events
        )
        deduplicated = order_window.collapse(
            events, ["at", "tracking_number"], F.max("export").alias("export")
        )
        labels = order_window.measure(
            deduplicated, old=max_before(F.col("export"))
        ).dropna(subset=["tracking_number"])
        misdirected = join_many_to_one(
            labels, changed_orders, _ORDER_ID_COLUMNS, like=events
        ).filter("old.address != new.address")
        alerts = misdirected.selectExpr(
            *_PACKAGE_KEY,
            "at AS labeled_at",
            *(
                f"{version}.export_id AS {version}_export_id"
                for version in ("old", "new")
            ),
            *(
                f"{version}.shipping_address_line1 AS {version}_address_line1"
                for version in ("old", "new")
            ),
        )
        return publish(alerts, output_dir, "packages_to_old_address")


def _get_packages_first_seen(
    changes: DataFrame, orders: DataFrame, scratch: str
) -> DataFrame:
    """Return the tracking numbers on the given orders' active lines, with their first-seen timestamp in ``at``."""
    tracking_changes = changes.select(
        *LINE_KEY,
        *CHANGE_ORDER,
        F.when(is_active(), valid_tracking_number()).alias("tracking_number"),
    )
    tracking_changes = storage.materialize_if_large(
        join_many_to_one(tracking_changes, orders, _ORDER_ID_COLUMNS, "semi"), scratch
    )
    first_seen = (
        tracking_changes.dropna()
        .groupBy(_PACKAGE_KEY)
        .agg(F.min("updated_date_utc").alias("at"))
    )
    return first_seen.join(
        latest_changes(tracking_changes).select(_PACKAGE_KEY).distinct(), _PACKAGE_KEY
    )

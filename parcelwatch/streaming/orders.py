"""Streaming address alerts and shipping deadline checks for exported order headers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelwatch.functions.lines import is_active, has_tracking_number
from parcelwatch.functions.times import hours
from parcelwatch.operators.changes import EXPORT_ORDER, keep_latest
from parcelwatch.operators.cleaning import key_by_order_id
from parcelwatch.operators.detectors import INTERNATIONAL, PO_BOX, Run
from parcelwatch.settings import DEFAULT_SETTINGS, Settings
from parcelwatch.sources.incremental import BATCH_ID, IncrementalTable
from parcelwatch.sources.schemas import bigint, boolean, text, timestamp
from parcelwatch.streaming.job import CHANGES, EXPORTS, StreamJob
from parcelwatch.streaming.replay import DEFAULT_BATCHES, replay

ADDRESS_DETECTORS = (INTERNATIONAL, PO_BOX)

ADDRESS_ALERTS = StructType(
    [
        bigint("order_id"),
        text("detector"),
        timestamp("first_exported_at"),
        boolean("still_applies"),
    ]
)
ORDER_TIMES = StructType(
    [
        bigint("order_id"),
        timestamp("first_exported_at"),
        timestamp("first_tracked_at"),
        timestamp("last_seen_at"),
    ]
)


class AddressAlerts(StreamJob):
    """Raises international and PO box alerts once per order and flags those resolved by an address update."""

    name = "address_alerts"
    feeds = (
        EXPORTS.only("export_id", "id", "shipping_address_line1", "shipping_country"),
    )

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, output_dir)
        self.settings = settings
        merge_fn = partial(keep_latest, keys=["order_id", "detector"], order=[BATCH_ID])
        self.alerts = IncrementalTable(
            spark, f"{self.path}/alerts", ADDRESS_ALERTS, merge_fn
        )

    def plan(self, exports_df: DataFrame) -> DataFrame:
        run = Run.of(self.settings)
        flags = {
            detector.name: F.coalesce(detector.test(run), F.lit(False))
            for detector in ADDRESS_DETECTORS
        }
        orders_df = (
            key_by_order_id(exports_df)
            .withColumns(flags)
            .groupBy("order_id")
            .agg(
                F.max(F.struct(*EXPORT_ORDER, *flags)).alias("latest"),
                *(
                    F.min(F.when(F.col(name), F.col("exported_at"))).alias(name)
                    for name in flags
                ),
            )
        )
        stack_args = ", ".join(f"'{name}', {name}, latest.{name}" for name in flags)
        alerts_df = orders_df.selectExpr(
            "order_id", f"stack({len(flags)}, {stack_args})"
        ).toDF(*ADDRESS_ALERTS.names)
        return alerts_df.dropna(subset=["first_exported_at"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().drop(BATCH_ID)


class ShipDeadlines(StreamJob):
    """Checks whether each exported order received a tracking number within the warning period.

    The two streams are unioned and aggregated, which keeps one small state row per order, whereas a stream-stream
    join would buffer every row. Only timestamps are stored. The status is derived on read from those and the latest
    arrival time across all rows, so an order can become overdue without receiving a new record.
    """

    name = "ship_deadlines"
    feeds = (
        EXPORTS.only("id"),
        CHANGES.only("order_id", "delivery_status", "tracking_number"),
    )

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, output_dir)
        self.settings = settings
        merge_fn = partial(keep_latest, keys=["order_id"], order=[BATCH_ID])
        self.times = IncrementalTable(
            spark, f"{self.path}/times", ORDER_TIMES, merge_fn
        )

    def plan(self, exports_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        # Keep rows without an id or tracking number, because they still advance the latest arrival time.
        export_events_df = exports_df.selectExpr(
            "id AS order_id", "exported_at", "exported_at AS seen_at"
        )
        received_at = F.col("received_at")
        tracked_at = F.when(is_active() & has_tracking_number(), received_at)
        change_events_df = changes_df.select(
            "order_id", tracked_at.alias("tracked_at"), received_at.alias("seen_at")
        )
        return (
            export_events_df.unionByName(change_events_df, allowMissingColumns=True)
            .groupBy("order_id")
            .agg(
                F.min("exported_at").alias("first_exported_at"),
                F.min("tracked_at").alias("first_tracked_at"),
                F.max("seen_at").alias("last_seen_at"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.times.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        unmerged_df = self.times.unmerged()
        max_seen_at = unmerged_df.agg(F.max("last_seen_at")).scalar()
        deadline = F.col("first_exported_at") + hours(24 * self.settings.warning_days)
        tracked_at = F.col("first_tracked_at")
        status = (
            F.when(tracked_at <= deadline, "on_time")
            .when(tracked_at > deadline, "late")
            .when(max_seen_at > deadline, "overdue")
            .otherwise("waiting")
        )
        orders_df = self.times.merge(
            unmerged_df.dropna(subset=["order_id", "first_exported_at"])
        )
        return orders_df.select(
            "order_id", "first_exported_at", "first_tracked_at", status.alias("status")
        )


def stream_address_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the archived exports and return international and PO box alerts, flagging whether each still applies."""
    return replay(AddressAlerts(spark, output_dir, settings), data_dir, batches)


def stream_ship_deadlines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the archived exports and changes and classify each order as on time, late, overdue or waiting."""
    return replay(ShipDeadlines(spark, output_dir, settings), data_dir, batches)

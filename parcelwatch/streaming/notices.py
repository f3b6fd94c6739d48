"""Customer notifications from the change stream: a package outbox and sessionized tracking updates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelwatch.functions.lines import valid_tracking_number
from parcelwatch.functions.times import floor_to_hours, hours
from parcelwatch.operators.changes import LINE_KEY
from parcelwatch.operators.cleaning import drop_canceled, filter_tracked
from parcelwatch.operators.order_view import MaterializedOrderView
from parcelwatch.sources.incremental import BATCH_ID, IncrementalTable
from parcelwatch.sources.ranges import BLOCK_KEY
from parcelwatch.sources.schemas import bigint, text, timestamp
from parcelwatch.streaming.job import CHANGES, StreamJob, aggregate_first_seen
from parcelwatch.streaming.replay import DEFAULT_BATCHES, replay

# An inactivity gap longer than this closes an order's session.
SESSION_GAP_HOURS = 4

OUTBOX = StructType(
    [
        bigint("order_id"),
        text("tracking_number"),
        bigint("change_id"),
        text("shipping_carrier"),
    ]
)
TRACKING_UPDATES = StructType(
    [*map(bigint, LINE_KEY), bigint("change_id"), timestamp("received_at")]
)
SESSIONS = StructType(
    [
        bigint("order_id"),
        timestamp("session_start"),
        timestamp("session_end"),
        bigint("change_count"),
        bigint("line_count"),
    ]
)


class PackageOutbox(StreamJob):
    """Enqueues each valid tracking number exactly once per order. A mailer consumes ``outbox.batches`` in sequence."""

    name = "package_outbox"
    feeds = (CHANGES.only(*OUTBOX.names, "delivery_status"),)

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self.outbox = IncrementalTable(spark, f"{self.path}/outbox", OUTBOX)

    def plan(self, changes_df: DataFrame) -> DataFrame:
        package_key = ["order_id", "tracking_number"]
        cleaned_df = drop_canceled(changes_df).withColumn(
            "tracking_number", valid_tracking_number()
        )
        first_change = F.min(F.struct("change_id", "shipping_carrier")).alias("source")
        return aggregate_first_seen(
            cleaned_df.dropna(subset=package_key), package_key, first_change
        ).select(*package_key, "source.*")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.outbox.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.outbox.read().drop(BATCH_ID)


class NoticeSessions(StreamJob):
    """Groups each order's tracking updates into sessions, including sessions that are still open.

    Spark's session windows would drop late changes and hold every line of a hot order's unbounded session in a single
    state row. Instead, this job stores the updates and recomputes sessions for the orders in each micro-batch.
    """

    name = "notice_sessions"
    feeds = (
        CHANGES.only("change_id", *LINE_KEY, "delivery_status", "tracking_number"),
    )

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        updates = IncrementalTable(
            spark,
            f"{self.path}/updates",
            TRACKING_UPDATES,
            _deduplicate_changes,
            LINE_KEY,
        )
        self.sessions = MaterializedOrderView(
            spark,
            f"{self.path}/sessions",
            SESSIONS,
            updates,
            _aggregate_time_slots,
            _sessionize,
        )

    def plan(self, changes_df: DataFrame) -> DataFrame:
        return filter_tracked(drop_canceled(changes_df)).select(TRACKING_UPDATES.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sessions.apply(batch_df.distinct(), batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read().drop(BATCH_ID)


def stream_package_outbox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the archived change feed and return an outbox with one row per order and tracking number."""
    return replay(PackageOutbox(spark, output_dir), data_dir, batches)


def stream_notice_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the archived change feed and sessionize tracking updates, so each session yields one notification."""
    return replay(NoticeSessions(spark, output_dir), data_dir, batches)


def _deduplicate_changes(updates: DataFrame) -> DataFrame:
    return updates.groupBy(updates.drop(BATCH_ID).columns).agg(
        F.min(BATCH_ID).alias(BATCH_ID)
    )


def _aggregate_time_slots(updates: DataFrame) -> DataFrame:
    """Pre-aggregate updates by block, time slot and the previous slot in which the line was updated.

    Slots are no longer than the session gap, so all of an order's updates in a slot belong to the same session.
    """
    slot = floor_to_hours(F.col("received_at"), SESSION_GAP_HOURS).alias("slot")
    line_slots_df = updates.groupBy(*BLOCK_KEY, "fulfillment_seq", slot).agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.count("*").alias("changes"),
    )
    return (
        line_slots_df.withColumn(
            "line_before",
            F.lag("slot").over(Window.partitionBy(*LINE_KEY).orderBy("slot")),
        )
        .groupBy(*BLOCK_KEY, "slot", "line_before")
        .agg(*_span_aggregates(), F.count("*").alias("lines"))
    )


def _sessionize(slots: DataFrame) -> DataFrame:
    """Merge each order's time slots into sessions.

    The window runs over one row per slot, so its size is bounded by elapsed time rather than update volume.
    Each line is counted once per session, in the slot where it has no previous update within that session.
    """
    order_window = Window.partitionBy("order_id").orderBy("slot")
    prev_update_at = F.lag("last_at").over(order_window)
    is_session_start = prev_update_at.isNull() | (
        F.col("first_at") > prev_update_at + hours(SESSION_GAP_HOURS)
    )
    session_starts_df = (
        slots.groupBy("order_id", "slot")
        .agg(*_span_aggregates())
        .withColumn("opening_slot", F.when(is_session_start, F.col("slot")))
        .select(
            "order_id",
            "slot",
            F.max("opening_slot").over(order_window).alias("opening_slot"),
        )
    )
    return (
        slots.join(session_starts_df, ["order_id", "slot"])
        .groupBy("order_id", "opening_slot")
        .agg(
            *_span_aggregates(),
            F.expr("sum(if(line_before >= opening_slot, 0, lines))"),
        )
        .drop("opening_slot")
        .toDF(*SESSIONS.names)
    )


def _span_aggregates() -> list[Column]:
    return [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("changes").alias("changes"),
    ]

"""Hourly failure rates per distribution center, computed from the change stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelwatch.functions.lines import has_failure_status
from parcelwatch.functions.times import floor_to_hours
from parcelwatch.operators.cleaning import with_dc_name
from parcelwatch.operators.skew import join_many_to_one
from parcelwatch.sources import tables
from parcelwatch.sources.incremental import BATCH_ID, IncrementalTable
from parcelwatch.sources.schemas import bigint, boolean, text, timestamp
from parcelwatch.sources.ranges import get_id_ranges
from parcelwatch.streaming.job import CHANGES, StreamJob
from parcelwatch.streaming.replay import DEFAULT_BATCHES, replay

COUNTED_CHANGES = StructType(
    [bigint("change_id"), text("dc"), timestamp("hour_start"), boolean("failed")]
)
HOURLY_COUNTS = StructType(
    [
        text("dc"),
        timestamp("hour_start"),
        bigint("change_count"),
        bigint("failed_changes"),
    ]
)

_DEDUP_KEY = ["change_id"]


class FailureWindows(StreamJob):
    """Counts changes and failures per distribution center and hour.

    Counts are additive across batches, so a late change updates its event-time window.

    Duplicates can arrive at any time, so every processed change id is retained for deduplication. The ids are stored
    in a table at a few bytes each; in the state store they would take more space than the feed itself. Each batch
    reads only the id ranges it touches.
    """

    name = "failure_windows"
    feeds = (
        CHANGES.only(
            "change_id",
            "updated_date_utc",
            "distribution_center_id",
            "external_fulfillment_status",
        ),
    )

    def __init__(
        self, spark: SparkSession, centers: DataFrame, output_dir: str | None = None
    ) -> None:
        super().__init__(spark, output_dir)
        self.centers = centers
        self.counted = IncrementalTable(
            spark, f"{self.path}/counted", COUNTED_CHANGES, lambda df: df, _DEDUP_KEY
        )
        self.hours = IncrementalTable(
            spark, f"{self.path}/hours", HOURLY_COUNTS, _merge_counts
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = with_dc_name(
            batch_df.dropna(subset=["updated_date_utc"]), self.centers
        ).select(
            "change_id",
            "dc",
            floor_to_hours(F.col("updated_date_utc")).alias("hour_start"),
            has_failure_status().alias("failed"),
        )
        if self.counted.versions():
            (ranges,) = get_id_ranges(batch_df, _DEDUP_KEY)
            changes_df = join_many_to_one(
                changes_df,
                self.counted.read(ranges).select(_DEDUP_KEY),
                _DEDUP_KEY,
                "anti",
            )
        self.counted.append(changes_df.distinct(), batch_id)

        by_dc_hour = self.counted.batches.read(batch_id).groupBy("dc", "hour_start")
        counts_df = by_dc_hour.agg(
            F.count("*").alias("change_count"),
            F.count_if("failed").alias("failed_changes"),
        )
        self.hours.append(counts_df, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read().selectExpr(
            *HOURLY_COUNTS.names, "failed_changes / change_count AS fail_rate"
        )


def stream_failure_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the archived change feed and return the hourly failure rate per distribution center."""
    return replay(
        FailureWindows(spark, tables.scan_centers(spark, data_dir), output_dir),
        data_dir,
        batches,
    )


def _merge_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("change_count", "failed_changes"))
    return counts.groupBy("dc", "hour_start").agg(
        *sum_exprs, F.max(BATCH_ID).alias(BATCH_ID)
    )

"""Streaming implementation of the change detection cycle."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from parcelwatch.functions.times import day_of, timestamp_literal
from parcelwatch.operators.changes import (
    CHANGE_ORDER,
    LINE_KEY,
    keep_latest,
    received_after,
)
from parcelwatch.operators.detectors import (
    CYCLE_DETECTORS,
    Run,
    get_earliest_order_date,
    max_age_days,
    generate_alerts,
)
from parcelwatch.operators.schedule import (
    ScheduledRun,
    merge_facts,
    filter_final_spans,
    build_order_spans,
    build_order_states,
    read_schedule,
    build_constant_spans,
    with_previous_run,
)
from parcelwatch.operators.skew import join_many_to_one
from parcelwatch.settings import DEFAULT_SETTINGS, Settings, to_naive_utc
from parcelwatch.sources import schemas, sinks, storage, tables
from parcelwatch.sources.incremental import IncrementalTable, keep_latest_batch
from parcelwatch.sources.progress import HighWater
from parcelwatch.sources.ranges import BLOCK_KEY, get_id_ranges, with_line_block
from parcelwatch.streaming.job import CHANGES, StreamJob
from parcelwatch.streaming.replay import DEFAULT_BATCHES, replay

RECEIVED_LINES = StructType([schemas.timestamp("received_at"), *schemas.LINE_STATE])
BLOCK_FACTS = StructType([*map(schemas.bigint, BLOCK_KEY), *schemas.ORDER_FACTS[1:]])
RUN_ALERTS = StructType([schemas.bigint("run_id"), *schemas.DATED_ALERT])

_ORDER = ["order_id"]
_MICROSECOND = timedelta(microseconds=1)


class Monitor(StreamJob):
    """Consumes the change feed and publishes each scheduled run's alerts once, partitioned by run id.

    Changes are expected in ``received_at`` order. A run is due as soon as the feed advances past its scheduled
    time. Due runs are published together, and the baseline then advances to the last of them.

    The baseline stores aggregated facts for each block of an order's lines. Publishing reads only the id ranges with
    changes or orders awaiting a tracking number, and appends only the changed blocks. Baseline versions are derived
    from the run timestamp, so the latest version also records which runs have been published.

    Late changes are never dropped. A change that arrives after its run was published takes effect from the next run.
    """

    name = "monitor"
    feeds = (CHANGES.only(*RECEIVED_LINES.names),)

    def __init__(
        self,
        spark: SparkSession,
        schedule: Sequence[ScheduledRun],
        output_dir: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, output_dir)
        self.schedule = sorted(schedule)
        self.settings = settings
        self.alerts_path = f"{self.path}/alerts"
        self.lines = IncrementalTable(
            spark,
            f"{self.path}/lines",
            RECEIVED_LINES,
            self._forget_superseded,
            LINE_KEY,
        )
        self.baselines = IncrementalTable(
            spark,
            f"{self.path}/baseline",
            BLOCK_FACTS,
            keep_latest_batch(*BLOCK_KEY),
            _ORDER,
        )
        self._writing = Lock()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        (max_received_at,) = batch_df.agg(F.max("received_at")).first()
        with self._writing:
            lower_bound = self._published_through() + _MICROSECOND
            clamped_df = batch_df.withColumn(
                "received_at", F.greatest("received_at", timestamp_literal(lower_bound))
            )
            self.lines.append(
                clamped_df,
                batch_id,
                HighWater(max(max_received_at or lower_bound, lower_bound)),
            )
        if max_received_at:
            # Exclude the maximum timestamp, since the next batch may contain more changes with the same value.
            self.publish_through(max_received_at - _MICROSECOND)

    def keep_time(self, query: StreamingQuery, poll_seconds: float = 60) -> None:
        """Poll until the query terminates, publishing runs that become due while the feed is idle.

        Orders can become overdue without any new changes, in which case no micro-batch is triggered to detect them.
        """
        while not query.awaitTermination(poll_seconds):
            now = datetime.now(UTC)
            query.processAllAvailable()
            if query.isActive:
                self.publish_through(now)

    def publish_through(self, cutoff: datetime) -> None:
        """Publish pending runs up to and including ``cutoff``. The feed must be complete through that time."""
        with self._writing:
            last_run_at = self._published_through()
            if due_runs := [
                run
                for run in self.schedule
                if last_run_at < run.as_of <= to_naive_utc(cutoff)
            ]:
                self._publish(due_runs, last_run_at)

    def result(self) -> DataFrame:
        return sinks.read_table(self.spark, self.alerts_path, RUN_ALERTS)

    def _publish(self, due_runs: Sequence[ScheduledRun], last_run_at: datetime) -> None:
        min_order_date = get_earliest_order_date(
            CYCLE_DETECTORS, replace(self.settings, as_of=due_runs[0].as_of)
        )
        with storage.scratch_dir(self.spark, self.name) as tmp_dir:
            all_spans_df = storage.materialize(
                self._spans(due_runs, last_run_at), tmp_dir
            )
            spans_df = all_spans_df.filter("role != 'replaced'")
            baseline_df = all_spans_df.filter("role != 'changed'")
            states_df = build_order_states(
                spans_df, due_runs, max_age_days(CYCLE_DETECTORS, self.settings)
            )
            comparison_df = with_previous_run(
                states_df, merge_facts(baseline_df, _ORDER)
            )
            alerts_df = generate_alerts(
                comparison_df,
                CYCLE_DETECTORS,
                Run.of(self.settings, day=day_of("as_of")),
            )
            run_ids = [run.run_id for run in due_runs]
            sinks.replace_partitions(
                alerts_df.select(RUN_ALERTS.names),
                self.alerts_path,
                "run_id",
                run_ids,
                "detector",
            )

            # An unchanged order can trigger an alert only if it is still awaiting its first tracking number.
            untracked_df = filter_final_spans(spans_df, due_runs).filter(
                "tracking_number_count = 0"
            )
            awaiting_tracking_df = untracked_df.filter(
                f"created_date_utc_min >= DATE '{min_order_date}'"
            ).select(_ORDER)
            sinks.replace_table(
                awaiting_tracking_df, self._waiting_path(due_runs[-1].as_of)
            )
            changed_df = merge_facts(
                filter_final_spans(all_spans_df.filter("role = 'changed'"), due_runs),
                BLOCK_KEY,
            )
            self.baselines.append(changed_df, _timestamp_to_version(due_runs[-1].as_of))

    def _spans(
        self, due_runs: Sequence[ScheduledRun], last_run_at: datetime
    ) -> DataFrame:
        """Build block-level spans over ``due_runs`` for orders that need to be re-evaluated.

        These are the orders that changed since ``last_run_at`` or may still be awaiting a tracking number.

        A span's ``role`` is ``changed`` if it was recomputed from lines. Baseline blocks are ``replaced`` if a
        recomputed span supersedes them, and ``kept`` otherwise.
        """
        changed_role = {"role": F.lit("changed")}
        if not self.baselines.versions():
            return build_order_spans(
                self.lines.unmerged(), due_runs, BLOCK_KEY
            ).withColumns(changed_role)
        pending_df = received_after(
            self.lines.unmerged(past=last_run_at), last_run_at
        ).select(LINE_KEY)
        awaiting_tracking_df = self.spark.read.schema(BLOCK_FACTS[:1]).parquet(
            self._waiting_path(last_run_at)
        )
        affected_df = pending_df.unionByName(
            awaiting_tracking_df, allowMissingColumns=True
        )
        line_ranges, order_ranges = get_id_ranges(affected_df, LINE_KEY, _ORDER)

        blocks_df = (
            with_line_block(pending_df)
            .select(*BLOCK_KEY, F.lit("replaced").alias("role"))
            .distinct()
        )
        changes_df = join_many_to_one(
            with_line_block(self.lines.unmerged(line_ranges)),
            blocks_df,
            BLOCK_KEY,
            "semi",
        )
        orders_df = affected_df.select(_ORDER).distinct()
        baseline_df = self.baselines.merge(
            join_many_to_one(
                self.baselines.unmerged(order_ranges), orders_df, _ORDER, "semi"
            )
        )
        baseline_df = (
            baseline_df.select(BLOCK_FACTS.names)
            .join(blocks_df, BLOCK_KEY, "left")
            .fillna({"role": "kept"})
        )
        return (
            build_order_spans(changes_df, due_runs, BLOCK_KEY)
            .withColumns(changed_role)
            .unionByName(build_constant_spans(baseline_df, due_runs))
        )

    def _waiting_path(self, as_of: datetime) -> str:
        return f"{self.path}/waiting/version={_timestamp_to_version(as_of)}"

    def _published_through(self) -> datetime:
        return datetime.min + max(self.baselines.versions(), default=0) * _MICROSECOND

    def _forget_superseded(self, changes_df: DataFrame) -> DataFrame:
        """Compact published changes to the latest per line, and pending ones to the latest per line and arrival time."""
        received_at = F.col("received_at")
        is_pending = received_at > timestamp_literal(self._published_through())
        tagged_df = changes_df.withColumn("pending_at", F.when(is_pending, received_at))
        return keep_latest(tagged_df, [*LINE_KEY, "pending_at"], CHANGE_ORDER).drop(
            "pending_at"
        )


def stream_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    batches: int = DEFAULT_BATCHES,
    complete_through: datetime = datetime.max,
) -> DataFrame:
    """Replay the archived change feed through the monitor and return the alerts for every scheduled run.

    Runs after the last change are also published, up to ``complete_through``. Set it if the schedule includes
    future runs.
    """
    monitor = Monitor(
        spark, read_schedule(tables.scan_runs(spark, data_dir)), output_dir, settings
    )
    replay(monitor, data_dir, batches)
    monitor.publish_through(complete_through)
    return monitor.result()


def _timestamp_to_version(timestamp: datetime) -> int:
    return (timestamp - datetime.min) // _MICROSECOND

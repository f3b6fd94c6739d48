"""Streaming jobs produce the same results regardless of micro-batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from parcelwatch.operators.schedule import ScheduledRun, read_schedule
from parcelwatch.session import configured
from parcelwatch.sources import incremental
from parcelwatch.sources.tables import scan_centers, scan_runs
from parcelwatch.streaming.current import LineUpsert, OrderRollup
from parcelwatch.streaming.failures import FailureWindows
from parcelwatch.streaming.monitor import Monitor, stream_monitor
from parcelwatch.streaming.notices import (
    NoticeSessions,
    PackageOutbox,
    stream_package_outbox,
)
from parcelwatch.streaming.orders import AddressAlerts, ShipDeadlines
from tests.builders import SCHEMAS, change, export, write_parquet
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.faults import stopping_at_commit


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch, narrow_ranges):
    """Write rows to the source directories and process all available input, using a low compaction threshold."""
    monkeypatch.setattr(incremental, "PARTS_PER_MERGE", 2)
    file_ids = count()

    def write_and_process(job, **rows_by_table):
        for feed in job.feeds:
            path = tmp_path / feed.table / f"{next(file_ids)}.parquet"
            write_parquet(path, SCHEMAS[feed.table], rows_by_table.get(feed.table, []))
        streams = [feed.follow(spark, str(tmp_path / feed.table)) for feed in job.feeds]
        job.start(*streams).awaitTermination()

    return write_and_process


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def deliver_shuffled_with_restart(
    deliver, make_job, data_dir: str, after_commit: bool
) -> None:
    batches = [{}, {}]
    for feed in make_job().feeds:
        rows = read_table_rows(data_dir, feed.table)
        random.Random(1).shuffle(rows)
        batches[0][feed.table], batches[1][feed.table] = rows[::2], rows[1::2]
    deliver(make_job(), **batches[0])
    with stopping_at_commit("batches", after_commit), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        deliver(make_job(), **batches[1])
    deliver(make_job(), **batches[0])


@pytest.mark.parametrize(
    ("stream", "definition", "after_commit"),
    [
        (LineUpsert, "stream_line_upsert", False),
        (OrderRollup, "stream_order_rollup", True),
        (NoticeSessions, "stream_notice_sessions", True),
        (FailureWindows, "stream_failure_windows", True),
        (AddressAlerts, "stream_address_alerts", True),
        (ShipDeadlines, "stream_ship_deadlines", False),
    ],
)
def test_handles_out_of_order_input_duplicates_and_restart(
    spark, hostile_dir, output_dir, deliver, stream, definition, after_commit
):
    def make_job():
        lookups = (
            {"centers": scan_centers(spark, hostile_dir)}
            if stream is FailureWindows
            else {}
        )
        return stream(spark, output_dir=output_dir, **lookups)

    deliver_shuffled_with_restart(deliver, make_job, hostile_dir, after_commit)
    assert_same_rows(
        make_job().result().collect(), fetch_sql_rows(definition, hostile_dir)
    )


def assert_each_package_queued_once(outbox_df, data_dir: str) -> None:
    queued_rows = outbox_df.collect()
    announcements = set(fetch_sql_rows("package_announcements", data_dir))
    assert set(map(tuple, queued_rows)) <= announcements
    assert_same_rows(
        [row[:2] for row in queued_rows], {row[:2] for row in announcements}
    )


@pytest.mark.parametrize("after_commit", [False, True])
def test_outbox_queues_each_package_exactly_once_across_restart(
    spark, hostile_dir, output_dir, deliver, after_commit
):
    deliver_shuffled_with_restart(
        deliver, lambda: PackageOutbox(spark, output_dir), hostile_dir, after_commit
    )
    assert_each_package_queued_once(
        PackageOutbox(spark, output_dir).result(), hostile_dir
    )


def test_outbox_replay_is_idempotent(spark, sample_dir, output_dir):
    stream_package_outbox(spark, sample_dir, output_dir)
    original_files = {
        path: path.read_bytes() for path in Path(output_dir).rglob("*.parquet")
    }
    assert_each_package_queued_once(
        stream_package_outbox(spark, sample_dir, output_dir, batches=1), sample_dir
    )
    assert all(path.read_bytes() == content for path, content in original_files.items())


def test_interrupted_replay_can_be_rerun(spark, hostile_dir, output_dir):
    with stopping_at_commit("baseline/batches", after=True), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        stream_monitor(spark, hostile_dir, output_dir)
    assert_same_rows(
        stream_monitor(spark, hostile_dir, output_dir).collect(),
        fetch_sql_rows("stream_monitor", hostile_dir),
    )


def test_monitor_persists_baseline_across_batches_and_restart(
    spark, hostile_dir, output_dir, deliver
):
    monitor = Monitor(spark, read_schedule(scan_runs(spark, hostile_dir)), output_dir)
    feed = sorted(
        read_table_rows(hostile_dir, "fulfillment_changes"),
        key=lambda row: row["received_at"],
    )
    deliver(monitor, fulfillment_changes=feed[:900])
    with stopping_at_commit("baseline/batches"), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        deliver(monitor, fulfillment_changes=feed[900:2200])
    deliver(monitor, fulfillment_changes=feed[2200:])
    monitor.publish_through(datetime.max)
    assert len(monitor.baselines.versions()) == 4
    assert_same_rows(
        monitor.result().collect(), fetch_sql_rows("stream_monitor", hostile_dir)
    )


def test_monitor_handles_timestamp_ties_idle_periods_and_late_data(
    spark, output_dir, deliver
):
    monitor = Monitor(
        spark,
        [ScheduledRun(datetime(2024, 2, day, 12), day) for day in (14, 15, 16)],
        output_dir,
    )
    deliver(
        monitor,
        fulfillment_changes=[change(1, 1, 1, "2024-02-14 12:00", tracking=None)],
    )
    deliver(
        monitor,
        fulfillment_changes=[change(2, 2, 1, "2024-02-14 12:00", tracking=None)],
    )
    monitor.publish_through(datetime(2024, 2, 15, 12))
    late_changes = [
        change(3, 2, 1, "2024-02-14 13:00"),
        change(4, 3, 1, "2024-02-11", tracking=None),
    ]
    deliver(monitor, fulfillment_changes=late_changes)
    monitor.publish_through(datetime(2024, 2, 17))
    unshipped = monitor.result().select("run_id", "order_id").collect()
    assert_same_rows(unshipped, [(14, 1), (14, 2), (15, 1), (15, 2), (16, 1), (16, 3)])


def test_running_monitor_publishes_due_run_when_feed_is_idle(
    spark, tmp_path, output_dir
):
    unshipped_changes = [change(1, 1, 1, "2024-02-10", tracking=None)]
    write_parquet(
        tmp_path / "inbox" / "first.parquet",
        SCHEMAS["fulfillment_changes"],
        unshipped_changes,
    )
    schedule = [
        ScheduledRun(datetime(2024, 2, 14), 1),
        ScheduledRun(datetime(9000, 1, 1), 2),
    ]
    monitor = Monitor(spark, schedule, output_dir)
    query = monitor.start(
        monitor.feeds[0].follow(spark, str(tmp_path / "inbox")), interval="1 second"
    )
    with ThreadPoolExecutor() as pool:
        scheduler_future = pool.submit(monitor.keep_time, query, poll_seconds=0.5)
        deadline = time.monotonic() + 120
        while (
            not monitor.baselines.versions()
            and not scheduler_future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        query.stop()
        scheduler_future.result()
    assert len(monitor.baselines.versions()) == 1
    assert monitor.result().select("run_id", "detector", "order_id").collect() == [
        (1, "unshipped", 1)
    ]


def test_disk_backed_state_preserves_outbox_results_and_session_config(
    spark, hostile_dir, as_if_large
):
    original_conf = spark.conf.getAll
    assert_each_package_queued_once(
        stream_package_outbox(spark, hostile_dir, batches=2), hostile_dir
    )
    assert spark.conf.getAll == original_conf


def test_small_archive_uses_rocksdb_with_configured_partition_count(
    spark, tables, output_dir
):
    with configured(spark, {"spark.sql.shuffle.partitions": "6"}):
        stream_package_outbox(
            spark,
            tables(fulfillment_changes=[change(1, 1, 1, "2024-02-10")]),
            output_dir,
            batches=1,
        )
    checkpoint = Path(output_dir, "package_outbox", "checkpoint")
    assert "RocksDBStateStoreProvider" in (checkpoint / "offsets" / "0").read_text()
    assert len(list(checkpoint.glob("state/0/[0-9]*"))) == 6


def test_each_batch_publishes_changed_and_removed_orders(spark, output_dir, deliver):
    job = OrderRollup(spark, output_dir)
    deliver(
        job,
        fulfillment_changes=[
            change(order_id, order_id, 1, "2024-02-10") for order_id in (1, 2, 3)
        ],
    )
    second_batch = [
        change(4, 1, 1, "2024-02-11", status="Canceled"),
        change(5, 2, 2, "2024-02-11"),
    ]
    deliver(job, fulfillment_changes=second_batch)
    published_df = job.orders.changed_in(1).select("order_id", "live_lines", "removed")
    assert_same_rows(published_df.collect(), [(1, None, True), (2, 2, False)])


def test_order_becomes_overdue_when_other_orders_advance_stream_time(
    spark, output_dir, deliver
):
    job = ShipDeadlines(spark, output_dir)
    deliver(
        job,
        order_exports=[export(1, 1, "2024-02-12")],
        fulfillment_changes=[change(1, 9, 1, "2024-02-14")],
    )
    assert job.result().first().status == "waiting"
    deliver(job, order_exports=[export(2, None, "2024-02-14 00:00:01")])
    assert job.result().first().status == "overdue"
    deliver(job, fulfillment_changes=[change(2, 1, 1, "2024-02-15")])
    assert job.result().first().status == "late"


def test_late_update_merges_two_sessions(spark, output_dir, deliver):
    job = NoticeSessions(spark, output_dir)
    deliver(
        job,
        fulfillment_changes=[
            change(1, 1, 1, "2024-02-12 01:00"),
            change(2, 1, 1, "2024-02-12 09:00"),
        ],
    )
    assert job.result().count() == 2
    deliver(job, fulfillment_changes=[change(3, 1, 2, "2024-02-12 05:00")])
    assert job.result().collect() == [
        (1, datetime(2024, 2, 12, 1), datetime(2024, 2, 12, 9), 3, 2)
    ]

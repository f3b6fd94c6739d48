"""Tests that a batch reads and rewrites only its own ID range partitions, and that superseded parts can be deleted."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from shutil import copytree

import pytest

from parcelwatch.operators.changes import get_lines_as_of
from parcelwatch.operators.schedule import ScheduledRun
from parcelwatch.plans.ingest.headers import upsert_order_headers
from parcelwatch.plans.ingest.lines import (
    compact_change_feed,
    incremental_rollup,
    merge_fulfillment_changes,
)
from parcelwatch.sources import incremental, ranges
from parcelwatch.sources.tables import scan_centers, scan_changes
from parcelwatch.streaming.current import OrderRollup
from parcelwatch.streaming.failures import FailureWindows
from parcelwatch.streaming.monitor import Monitor
from parcelwatch.streaming.notices import NoticeSessions
from tests.builders import change, export, header, line
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.faults import Stop, stopping_at_commit

DISTANT_ID = 5 << ranges.RANGE_BITS

# Order 1 spans both the first and the distant ID range; order DISTANT_ID is entirely in the distant range.
INITIAL_CHANGES = [
    change(1, 1, 1, "2024-02-10"),
    change(DISTANT_ID, 1, DISTANT_ID, "2024-02-10"),
    change(DISTANT_ID + 1, DISTANT_ID, 1, "2024-02-10"),
]
NEW_CHANGE = change(2, 1, 2, "2024-02-15", tracking="B")


@contextmanager
def far_range_unreadable(folder: str) -> Iterator[None]:
    """Temporarily corrupt the distant range's files so that any job that reads them fails."""
    contents = {
        path: path.read_bytes()
        for path in Path(folder).rglob(f"{ranges.ID_RANGE}=5/*.parquet")
    }
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        path.write_bytes(content)


def copy_without_superseded_parts(folder: str) -> str:
    """Copy a state directory, omitting parts already compacted into a higher tier, and return the new path."""

    def find_superseded_parts(parent: str, names: list[str]) -> list[str]:
        tier = Path(parent)
        higher_tier_parts = [
            part
            for part in tier.parent.glob("merged*/version=*")
            if part.parent.name > tier.name
        ]
        merged_version = max(
            (int(part.name.partition("=")[2]) for part in higher_tier_parts), default=-1
        )
        return [
            name
            for name in names
            if name.startswith("version=")
            and int(name.partition("=")[2]) <= merged_version
        ]

    copy_dir = copytree(folder, f"{folder}-copy", ignore=find_superseded_parts)
    assert not list(Path(copy_dir).rglob("batches/version=0"))
    return copy_dir


@pytest.fixture
def feed(spark, tables):
    return lambda *rows: scan_changes(spark, tables(fulfillment_changes=rows))


@pytest.mark.parametrize(
    ("stream", "column", "expected"),
    [
        (OrderRollup, "live_lines", [(1, 3), (DISTANT_ID, 1)]),
        (NoticeSessions, "line_count", [(1, 2), (1, 1), (DISTANT_ID, 1)]),
    ],
)
def test_streaming_view_skips_unaffected_orders_and_blocks(
    spark, feed, output_dir, stream, column, expected
):
    job = stream(spark, output_dir)
    job.apply(job.plan(feed(*INITIAL_CHANGES)), 0)
    with far_range_unreadable(output_dir):
        job.apply(job.plan(feed(NEW_CHANGE)), 1)
    assert_same_rows(job.result().select("order_id", column).collect(), expected)


def test_monitor_skips_unaffected_orders_and_blocks(spark, feed, output_dir):
    job = Monitor(
        spark,
        [ScheduledRun(datetime(2024, 2, day, 12), day) for day in (14, 15)],
        output_dir,
    )
    job.apply(feed(*INITIAL_CHANGES), 0)
    job.publish_through(datetime(2024, 2, 14, 12))
    with far_range_unreadable(output_dir):
        job.apply(feed(NEW_CHANGE), 1)
        job.publish_through(datetime.max)
    assert [
        (alert.run_id, alert.order_id, *alert[-2:]) for alert in job.result().collect()
    ] == [(15, 1, 3, 2)]
    assert job.baselines.batches.latest().select(ranges.BLOCK_KEY).collect() == [(1, 0)]


def test_failure_windows_deduplicate_within_affected_id_ranges_only(
    spark, tables, feed, output_dir
):
    job = FailureWindows(spark, scan_centers(spark, tables()), output_dir)
    job.apply(feed(*INITIAL_CHANGES), 0)
    with far_range_unreadable(output_dir):
        job.apply(feed(NEW_CHANGE, INITIAL_CHANGES[0]), 1)
    assert sorted(hour.change_count for hour in job.result().collect()) == [1, 3]


def test_incremental_rollup_skips_unaffected_orders_and_blocks(
    spark, tables, output_dir
):
    incremental_rollup(
        spark,
        tables(fulfillment_changes=INITIAL_CHANGES),
        output_dir,
        datetime(2024, 2, 12),
    )
    with far_range_unreadable(output_dir):
        data_dir = tables(fulfillment_changes=[*INITIAL_CHANGES, NEW_CHANGE])
        orders = incremental_rollup(spark, data_dir, output_dir, datetime(2024, 2, 14))
    expected = [(1, "A,B,A", True), (DISTANT_ID, "A", False)]
    assert_same_rows(
        orders.select("order_id", "tracking_number_list", "refreshed").collect(),
        expected,
    )


def test_incremental_rollup_handles_skipped_days_and_deleted_superseded_parts(
    spark, tables, output_dir, monkeypatch
):
    monkeypatch.setattr(incremental, "PARTS_PER_MERGE", 2)
    changes = [
        change(day, day % 2, day, f"2024-02-{day}", tracking=f"T{day}")
        for day in range(10, 16)
    ]
    for count, since_day in ((2, 10), (3, 11)):
        incremental_rollup(
            spark,
            tables(fulfillment_changes=changes[:count]),
            output_dir,
            datetime(2024, 2, since_day),
        )
    state_dir = copy_without_superseded_parts(output_dir)
    data_dir = tables(fulfillment_changes=changes)
    orders = incremental_rollup(
        spark, data_dir, state_dir, datetime(2024, 2, 14)
    ).select("tracking_number_list")
    assert_same_rows(orders.collect(), [("T10,T12,T14",), ("T11,T13,T15",)])


def test_lagging_feed_catches_up_including_changes_at_high_watermark(
    spark, tables, output_dir
):
    updated_by_order = {1: "2024-02-10", 2: "2024-02-10", 3: "2024-02-15"}
    changes = [
        change(order_id, order_id, 1, updated)
        for order_id, updated in updated_by_order.items()
    ]
    incremental_rollup(spark, tables(fulfillment_changes=changes[:1]), output_dir)
    assert (
        incremental_rollup(
            spark, tables(fulfillment_changes=changes), output_dir
        ).count()
        == 3
    )


def test_duplicates_are_detected_after_compaction_and_cleanup(
    spark, tables, feed, output_dir, monkeypatch
):
    monkeypatch.setattr(incremental, "PARTS_PER_MERGE", 2)
    centers = scan_centers(spark, tables())
    for batch_id, row in enumerate(INITIAL_CHANGES):
        FailureWindows(spark, centers, output_dir).apply(feed(row), batch_id)
    job = FailureWindows(spark, centers, copy_without_superseded_parts(output_dir))
    job.apply(feed(*INITIAL_CHANGES, NEW_CHANGE), 3)
    assert sorted(hour.change_count for hour in job.result().collect()) == [1, 3]


def test_second_merge_rewrites_one_range_and_recovers_from_crash(
    spark, tables, output_dir
):
    latest_change = change(3, 2, 1, "2024-02-11")
    initial_dir = tables(
        fulfillments=[line(None)], fulfillment_changes=[*INITIAL_CHANGES, latest_change]
    )
    merge_fulfillment_changes(spark, initial_dir, output_dir)
    data_dir = tables(fulfillment_changes=[*INITIAL_CHANGES, latest_change, NEW_CHANGE])
    with far_range_unreadable(output_dir):
        with stopping_at_commit("merged_lines"), pytest.raises(Stop):
            merge_fulfillment_changes(spark, data_dir, output_dir)
        merged = merge_fulfillment_changes(spark, data_dir, output_dir)
    assert [
        path.name for path in Path(output_dir).glob("merged_lines/version=1/id_range=*")
    ] == ["id_range=0"]
    unchanged_keys = [(None, None), (1, 1), (1, DISTANT_ID), (DISTANT_ID, 1), (2, 1)]
    expected = [(1, 2, "inserted"), *((*key, "kept") for key in unchanged_keys)]
    assert_same_rows(
        merged.select("order_id", "fulfillment_seq", "action").collect(), expected
    )


def test_second_upsert_rewrites_one_range_and_ignores_stale_export(
    spark, tables, output_dir
):
    initial_exports = [
        export(1, 1, "2024-02-17", country="CA"),
        export(2, DISTANT_ID, "2024-02-17"),
    ]
    upsert_order_headers(
        spark,
        tables(order_headers=[header(1), header(2)], order_exports=initial_exports),
        output_dir,
    )
    late_exports = [
        export(3, 1, "2024-02-16", country="MX"),
        export(4, 2, "2024-02-15", country="MX"),
    ]
    with far_range_unreadable(output_dir):
        headers = upsert_order_headers(
            spark, tables(order_exports=initial_exports + late_exports), output_dir
        )
    assert [
        path.name
        for path in Path(output_dir).glob("current_headers/version=1/id_range=*")
    ] == ["id_range=0"]
    expected = [(1, "CA", "kept"), (2, "MX", "replaced"), (DISTANT_ID, "US", "kept")]
    assert_same_rows(
        headers.select("id", "shipping_country", "action").collect(), expected
    )


@pytest.mark.parametrize("after_commit", [False, True])
def test_incremental_compaction_with_crash_matches_single_compaction(
    spark, hostile_dir, output_dir, after_commit
):
    with stopping_at_commit("compacted_feed", after_commit), pytest.raises(Stop):
        compact_change_feed(spark, hostile_dir, output_dir, datetime(2024, 1, 15))
    compacted = compact_change_feed(spark, hostile_dir, output_dir)
    assert_same_rows(
        compacted.collect(), fetch_sql_rows("compact_change_feed", hostile_dir)
    )
    feeds = compacted.filter("stored_in = 'feed'").drop("stored_in"), scan_changes(
        spark, hostile_dir
    )
    assert_same_rows(
        *(
            get_lines_as_of(changes, datetime(2024, 1, 22)).collect()
            for changes in feeds
        )
    )

"""Tests for persisted state: baselines, cycles, merges and crash recovery."""

from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelwatch import DEFAULT_SETTINGS
from parcelwatch.operators import changes as change_operators
from parcelwatch.plans.ingest.headers import upsert_order_headers
from parcelwatch.plans.ingest.lines import (
    incremental_rollup,
    line_history,
    merge_fulfillment_changes,
)
from parcelwatch.plans.monitor import cycle
from parcelwatch.plans.monitor.history import alert_backfill
from parcelwatch.plans.monitor.run import monitor_run, saving_run
from parcelwatch.plans.notify.staff import first_time_alerts, seed_alert_ledger
from parcelwatch.sources import incremental, schemas
from parcelwatch.sources.baselines import get_baseline_store
from parcelwatch.sources.tables import scan_changes
from parcelwatch.sources.versioned import VersionedTable, VersionExistsError
from tests.builders import change, export, header, line, saved, write_tables
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.faults import Stop, stopping_at_commit

ID_SCHEMA = StructType([schemas.bigint("id")])


def collect_detector_names(alerts) -> list[str]:
    return sorted(alert.detector for alert in alerts.collect())


def test_partial_write_is_not_visible_and_can_be_retried(spark, output_dir):
    table = VersionedTable(spark, output_dir, ID_SCHEMA)
    assert table.latest().count() == 0
    table.save(spark.range(3))
    with pytest.raises(Exception, match="executor lost"):
        table.save(
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('executor lost')) AS id"
            )
        )
    table.stage(spark.range(50), 1)
    assert table.latest().count() == 3
    with pytest.raises(LookupError):
        table.read(1)
    assert table.save(spark.range(5)) == 1
    assert (table.read(0).count(), table.latest().count()) == (3, 5)
    with pytest.raises(VersionExistsError):
        table.stage(spark.range(1), 0)


def test_compaction_and_replayed_batches_do_not_change_results(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(incremental, "PARTS_PER_MERGE", 2)
    table = incremental.IncrementalTable(
        spark,
        output_dir,
        ID_SCHEMA,
        lambda df: df.selectExpr("sum(id) AS id", "max(batch_id) AS batch_id"),
    )
    for batch_id in (0, 1, 1, 2, 3, 4, 4, 5, 6):
        table.append(spark.range(1).select(F.lit(10**batch_id).alias("id")), batch_id)
    assert sorted(part.id for part in table.unmerged().collect()) == [
        1111,
        110000,
        1000000,
    ]
    assert table.read().first().id == 1111111


def test_reseeding_baseline_is_rejected(spark, tables, output_dir):
    cycle.baseline_seed(spark, tables(fulfillments=[line(1)]), output_dir)
    with pytest.raises(VersionExistsError):
        cycle.baseline_seed(spark, tables(fulfillments=[line(2)]), output_dir)
    assert [
        order.order_id
        for order in get_baseline_store(spark, output_dir).latest().collect()
    ] == [1]


def test_monitor_run_compares_against_latest_baseline(spark, tables, output_dir):
    settings = replace(DEFAULT_SETTINGS, state_dir=output_dir)
    cycle.baseline_seed(spark, tables(fulfillments=[line(1, "A")]), output_dir)
    next_day_dir = tables(fulfillments=[line(1, "A"), line(1, "B")])
    assert collect_detector_names(
        monitor_run(spark, next_day_dir, settings=settings)
    ) == ["more_packages"]
    assert get_baseline_store(spark, output_dir).versions() == [0]
    cycle.baseline_advance(spark, next_day_dir, output_dir)
    assert (
        collect_detector_names(monitor_run(spark, next_day_dir, settings=settings))
        == []
    )


def test_package_added_between_run_and_baseline_save_alerts_on_next_run(
    spark, tables, output_dir
):
    data_dir = tables(fulfillments=[line(1, "A")], order_baseline=[saved(1, 1)])
    with saving_run(spark, data_dir, output_dir, DEFAULT_SETTINGS) as alerts:
        write_tables(Path(data_dir), fulfillments=[line(1, "A"), line(1, "B")])
    assert collect_detector_names(alerts) == []
    with pytest.raises(Stop), saving_run(spark, data_dir, output_dir, DEFAULT_SETTINGS):
        raise Stop
    next_run_alerts = monitor_run(spark, data_dir, output_dir, save_baseline=True)
    assert (
        collect_detector_names(
            monitor_run(spark, data_dir, output_dir, save_baseline=True)
        )
        == []
    )
    assert collect_detector_names(next_run_alerts) == ["more_packages"]


def test_saving_baseline_does_not_change_alerts(spark, hostile_dir, as_if_large):
    alerts = monitor_run(spark, hostile_dir, save_baseline=True)
    assert_same_rows(alerts.collect(), fetch_sql_rows("monitor_run", hostile_dir))


@pytest.fixture
def eventful_dir(tables):
    """Write three orders: one with a new package, one unshipped, and one with a new failure truncated from its list."""
    failed_order_lines = [line(3, created="2024-02-13")] * 12 + [
        line(3, created="2024-02-13 01:00", external="Failed")
    ]
    lines = [line(1, "A"), line(1, "B"), line(2, None), *failed_order_lines]
    return tables(fulfillments=lines, order_baseline=[saved(1, 1), saved(3, 13)])


def test_second_cycle_on_unchanged_input_emits_only_unshipped_alert(
    spark, eventful_dir, output_dir
):
    first_run_detectors = collect_detector_names(
        cycle.change_cycle(spark, eventful_dir, output_dir)
    )
    assert first_run_detectors == ["more_packages", "newly_failed", "unshipped"]
    assert collect_detector_names(
        cycle.change_cycle(spark, eventful_dir, output_dir)
    ) == ["unshipped"]


def test_cycle_crash_before_baseline_commit_loses_no_alerts(
    spark, eventful_dir, output_dir
):
    with stopping_at_commit("baseline"), pytest.raises(Stop):
        cycle.change_cycle(spark, eventful_dir, output_dir)
    assert spark.read.parquet(f"{output_dir}/cycle_alerts").count() == 3
    assert cycle.change_cycle(spark, eventful_dir, output_dir).count() == 3


def test_daily_cycles_skip_completed_days_and_reject_earlier_dates(
    spark, sample_dir, output_dir
):
    cycle.daily_change_cycles(spark, sample_dir, output_dir)
    rerun_result = cycle.daily_change_cycles(spark, sample_dir, output_dir)
    assert_same_rows(
        rerun_result.collect(), fetch_sql_rows("daily_change_cycles", sample_dir)
    )
    backdated_settings = replace(DEFAULT_SETTINGS, as_of=datetime(2024, 2, 1))
    with pytest.raises(VersionExistsError):
        cycle.DailyCycles(spark, output_dir).run(
            scan_changes(spark, sample_dir), backdated_settings
        )


def test_backfill_overwrites_only_selected_run(spark, tables, output_dir):
    runs = [
        {"run_id": run_id, "as_of": f"2024-02-{run_id} 12:00"}
        for run_id in (14, 15, 16)
    ]
    original = [
        change(1, 1, 1, "2024-02-10", tracking=None),
        change(2, 2, 1, "2024-02-10"),
    ]
    alert_backfill(
        spark, tables(fulfillment_changes=original, monitor_runs=runs), output_dir
    )
    corrected = [
        *original,
        change(3, 1, 1, "2024-02-11"),
        change(4, 2, 2, "2024-02-15"),
    ]
    history = alert_backfill(
        spark,
        tables(fulfillment_changes=corrected, monitor_runs=runs),
        output_dir,
        run_ids=[15],
    )
    expected = [(14, "unshipped", 1), (15, "more_packages", 2), (16, "unshipped", 1)]
    assert_same_rows(
        history.select("run_id", "detector", "order_id").collect(), expected
    )


def test_alert_is_reported_as_new_exactly_once(spark, tables, output_dir):
    def collect_new_alerts(days_later: int) -> list[tuple]:
        settings = replace(
            DEFAULT_SETTINGS, as_of=DEFAULT_SETTINGS.as_of + timedelta(days=days_later)
        )
        return sorted(
            first_time_alerts(spark, updated_dir, output_dir, settings)
            .select("detector", "order_id")
            .collect()
        )

    lines = [line(1), line(2), line(3)]
    baseline = [saved(order_id, 1) for order_id in (1, 2, 3)]
    initial_dir = tables(
        fulfillments=lines,
        order_headers=[header(1, "CA"), header(3)],
        order_baseline=baseline,
    )
    assert collect_detector_names(
        seed_alert_ledger(spark, initial_dir, output_dir)
    ) == ["international"]
    updated_dir = tables(
        fulfillments=[
            *lines,
            line(2, None, distribution_center_id="3"),
            line(None, None),
        ],
        order_headers=[header(1, "CA"), header(3, address="PO Box 3")],
        order_baseline=baseline,
    )
    assert (
        collect_new_alerts(1)
        == collect_new_alerts(1)
        == [("in_house", 2), ("po_box", 3), ("unshipped", None)]
    )
    assert collect_new_alerts(2) == []
    with pytest.raises(VersionExistsError):
        seed_alert_ledger(spark, updated_dir, output_dir)


@pytest.mark.parametrize(
    "job", [merge_fulfillment_changes, upsert_order_headers, incremental_rollup]
)
def test_ingest_jobs_are_idempotent(spark, hostile_dir, output_dir, job):
    first_run_rows = job(spark, hostile_dir, output_dir).drop("action").collect()
    assert_same_rows(
        job(spark, hostile_dir, output_dir).drop("action").collect(), first_run_rows
    )


def test_exports_with_null_id_are_quarantined(spark, tables, output_dir):
    exports = [
        export(1, None, "2024-02-15"),
        export(2, 5, "2024-02-15"),
        export(3, None, "2024-02-13"),
    ]
    headers = upsert_order_headers(spark, tables(order_exports=exports), output_dir)
    assert headers.select("id", "action").collect() == [(5, "inserted")]
    assert [
        row.export_id
        for row in spark.read.parquet(f"{output_dir}/header_quarantine").collect()
    ] == [1]


def test_incremental_rollup_writes_only_changed_orders_and_recovers_from_crash(
    spark, tables, output_dir
):
    initial_changes = [
        change(order_id, order_id, 1, "2024-02-10") for order_id in (1, 2, 3)
    ]
    new_changes = [
        change(4, 2, 2, "2024-02-21", tracking="B"),
        change(5, 3, 1, "2024-02-21", status="Canceled"),
    ]
    data_dir = tables(fulfillment_changes=initial_changes + new_changes)
    with stopping_at_commit("orders/batches"), pytest.raises(Stop):
        incremental_rollup(spark, data_dir, output_dir)
    orders = incremental_rollup(spark, data_dir, output_dir).select(
        "order_id", "tracking_number_list", "refreshed"
    )
    assert_same_rows(orders.collect(), [(1, "A", False), (2, "A,B", True)])
    written = spark.read.parquet(
        f"{output_dir}/incremental_rollup/orders/batches/version=1"
    )
    assert_same_rows(
        written.select("order_id", "removed").collect(), [(2, False), (3, True)]
    )


def test_line_history_point_in_time_lookup(spark, tables):
    changes = [
        change(1, 1, 1, "2024-02-10", tracking=None),
        change(2, 1, 1, "2024-02-12"),
        change(3, 1, 1, "2024-02-13"),
    ]
    history = line_history(spark, tables(fulfillment_changes=changes))
    for day, expected_versions in ((9, []), (11, [1]), (12, [2]), (20, [2])):
        snapshot = change_operators.get_versions_as_of(history, datetime(2024, 2, day))
        assert [row.version_no for row in snapshot.collect()] == expected_versions

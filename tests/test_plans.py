"""Tests for the physical plans that matter most at scale."""

import re
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from parcelwatch import DEFAULT_SETTINGS
from parcelwatch.jobs import JOBS
from parcelwatch.operators import rollup
from parcelwatch.operators.changes import latest_changes, build_line_history
from parcelwatch.operators.cleaning import with_dc_name
from parcelwatch.operators.detectors import FAILED, IN_HOUSE, INTERNATIONAL, PO_BOX
from parcelwatch.operators.schedule import (
    ScheduledRun,
    build_order_spans,
    build_order_states,
)
from parcelwatch.operators.skew import join_many_to_one
from parcelwatch.operators.sorting import rank_descending
from parcelwatch.plans import inputs
from parcelwatch.session import configured
from parcelwatch.sources import storage
from parcelwatch.sources.tables import scan_centers, scan_changes, scan_fulfillments
from tests.builders import change


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with automatic broadcast joins disabled."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        yield explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_full_comparison_shuffles_once_per_input(spark, sample_dir, plan_of):
    plan = plan_of(inputs.build_full_comparison(spark, sample_dir, DEFAULT_SETTINGS))
    assert count_shuffles(plan) == len(["lines", "baseline", "headers"])
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("summary", [rollup.rollup_orders, rollup.summarize_tracked])
def test_rollup_without_skew_scans_shuffles_and_sorts_once(
    spark, sample_dir, plan_of, summary
):
    plan = plan_of(summary(inputs.clean_lines(spark, sample_dir)))
    assert (
        plan.count("fulfillments.parquet"),
        count_shuffles(plan),
        plan.count("- Sort "),
    ) == (1, 1, 1)


@pytest.mark.parametrize(("thin_empty_slots", "bound"), [(False, 251), (True, 998)])
def test_hot_order_lines_are_limited_in_two_salted_stages_before_aggregation(
    spark, hostile_dir, as_if_large, plan_of, thin_empty_slots, bound
):
    plan = plan_of(
        rollup.rollup_orders(
            inputs.clean_lines(spark, hostile_dir), thin_empty_slots=thin_empty_slots
        )
    )
    assert len(re.findall(r"Exchange hashpartitioning.*_salt", plan)) == 2
    assert len(re.findall(rf"Filter .*<= {bound}\)", plan)) == 3


@pytest.mark.parametrize(
    "detector",
    [INTERNATIONAL, PO_BOX, IN_HOUSE, FAILED],
    ids=lambda detector: detector.name,
)
def test_lists_are_built_only_for_flagged_orders(spark, sample_dir, plan_of, detector):
    plan = plan_of(
        inputs.build_full_comparison(spark, sample_dir, DEFAULT_SETTINGS, only=detector)
    )
    assert re.search(r"Join \[_id_or_zero.*LeftSemi", plan.partition("collect_list")[2])


def test_small_file_with_many_rows_avoids_broadcast_and_single_partition_rank(
    spark, tmp_path, capsys
):
    path = tmp_path / "dense ids.parquet"
    ids = pa.table({"id": np.arange(50_000_000)})
    pq.write_table(
        ids, path, use_dictionary=False, column_encoding="DELTA_BINARY_PACKED"
    )
    assert path.stat().st_size < 1_000_000
    df = spark.read.parquet(str(path))
    join_many_to_one(spark.range(10), df, ["id"], "left").explain()
    assert "Broadcast" not in capsys.readouterr().out
    rank_descending(df, "id", "rank").explain()
    assert "SinglePartition" not in capsys.readouterr().out


def test_order_states_exclude_orders_past_max_age(spark, tables):
    changes = [
        change(1, 1, 1, "2024-02-01", created="2024-02-01"),
        change(2, 1, 2, "2024-02-20", created="2024-02-20"),
    ]
    schedule = [ScheduledRun(datetime(2024, 2, day, 12), day) for day in range(1, 29)]
    spans = build_order_spans(
        scan_changes(spark, tables(fulfillment_changes=changes)), schedule
    )
    assert sorted(
        state.run_id
        for state in build_order_states(spans, schedule, max_age_days=2).collect()
    ) == [1, 2, 3, 4]


def test_latest_changes_applies_map_side_window_limit(spark, sample_dir, plan_of):
    assert "row_number(), 1, Partial" in plan_of(
        latest_changes(scan_changes(spark, sample_dir))
    )


def test_detector_date_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    plan = plan_of(
        inputs.build_full_comparison(spark, sample_dir, DEFAULT_SETTINGS, only=FAILED)
    )
    assert "GreaterThanOrEqual(created_date_utc,2024-02-12T00:00)" in plan


def test_reports_prune_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(inputs.find_flagged_orders(spark, sample_dir, DEFAULT_SETTINGS))
    assert (
        "struct<id:bigint,shipping_address_line1:string,shipping_country:string>"
        in plan
    )
    assert "shipping_carrier" not in plan


def test_line_history_without_skew_shuffles_once(spark, sample_dir, plan_of):
    assert (
        count_shuffles(plan_of(build_line_history(scan_changes(spark, sample_dir))))
        == 1
    )


def test_global_rank_shuffles_once(spark, sample_dir, plan_of, as_if_large):
    plan = plan_of(JOBS["recently_updated_lines"](spark, sample_dir))
    assert count_shuffles(plan) == 1 and "SinglePartition" not in plan


def test_lookup_is_broadcast_only_below_size_threshold(
    spark, sample_dir, plan_of, monkeypatch
):
    lines = scan_fulfillments(spark, sample_dir)
    centers = scan_centers(spark, sample_dir)
    assert "BroadcastHashJoin" in plan_of(with_dc_name(lines, centers))
    monkeypatch.setattr(storage, "SMALL_BYTES", 10)
    assert "Broadcast" not in plan_of(with_dc_name(lines, centers))


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("detect_more_packages", "order_id", False),
        ("distinct_dc_lists", "dc_list", False),
        ("duplicate_fulfillments", "order_id", True),
        ("duplicate_orders", "id", True),
        ("recently_updated_lines", "updated_date_utc", True),
        ("orders_newest_first", "id", True),
    ],
)
def test_results_are_sorted_with_nulls_last(
    spark, hostile_dir, name, column, descending
):
    values = [row[column] for row in JOBS[name](spark, hostile_dir).collect()]
    non_null_values = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    assert len(non_null_values) > 1 and values == non_null_values + [
        None
    ] * values.count(None)


def test_exported_files_preserve_sort_order_when_read_by_filename(
    spark, hostile_dir, output_dir, as_if_large
):
    JOBS["orders_newest_first"](spark, hostile_dir, output_dir)
    files = sorted(Path(output_dir, "orders_newest_first").glob("*.parquet"))
    ranks = [
        rank for file in files for rank in pq.read_table(file)["id_rank"].to_pylist()
    ]
    assert len(files) > 4 and ranks == sorted(ranks)

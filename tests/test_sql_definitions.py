"""Tests that every job with an exact result matches its reference SQL definition."""

import pytest

from parcelwatch.jobs import JOBS
from parcelwatch.statements import has_statement, build_statement
from tests.compare import assert_matches_sql

EXACT_JOBS = [name for name in JOBS if has_statement(name)]


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), build_statement(name), sample_dir)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_sql_on_edge_case_tables_using_large_input_code_paths(
    spark, hostile_dir, as_if_large, name
):
    assert_matches_sql(
        JOBS[name](spark, hostile_dir), build_statement(name), hostile_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "alert_backfill",
        "alert_value_by_site",
        "audit_columns",
        "order_grain_check",
        "orders_newest_first",
        "phrase_rule_alerts",
        "shipment_groups",
        "stream_monitor",
        "stream_ship_deadlines",
        "threshold_sweep",
        "unshipped_alert_outcomes",
    ],
)
def test_matches_sql_on_empty_tables(spark, tables, name):
    data_dir = tables()
    assert_matches_sql(JOBS[name](spark, data_dir), build_statement(name), data_dir)

"""Tests for alert detectors, using one handcrafted order per rule edge case."""

from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from parcelwatch import DEFAULT_SETTINGS, Settings
from parcelwatch.operators.detectors import MONITOR_DETECTORS, STAFF, Detector
from parcelwatch.plans.monitor import detect
from parcelwatch.plans.monitor.publishing import alert_table_path
from parcelwatch.plans.monitor.run import (
    legacy_parity_report,
    monitor_run,
    monitor_run_legacy,
    run_monitor,
)
from parcelwatch.settings import PO_BOX_PHRASES
from parcelwatch.sources import schemas
from tests.builders import (
    CENTERS,
    SCHEMAS,
    header,
    line,
    saved,
    write_parquet,
    write_tables,
)


def case(lines=({},), headers=({},), baseline=None, fires=""):
    """Build a test case for a run on 2024-02-14.

    Defaults to one tracked line created on 2024-02-10, one domestic header and no baseline.
    """
    return {
        "lines": lines,
        "headers": headers,
        "baseline": baseline,
        "fires": sorted(fires.split()),
    }


TWO_PACKAGES = ({"tracking": "A"}, {"tracking": "B"})
FRESH_FAILURE = ({"created": "2024-02-12", "external": "Failed"},)
LATE_FAILURE = ({"created": "2024-02-13"},) * 12 + (
    {"created": "2024-02-13 01:00", "external": "Failed"},
)

CASES = {
    "a second package": case(
        TWO_PACKAGES, baseline={"count": 1}, fires="more_packages"
    ),
    "the first two packages at once": case(TWO_PACKAGES, baseline={"count": 0}),
    "a new order with two packages": case(TWO_PACKAGES),
    "a swapped number": case(baseline={"count": 1, "tracking": "Z"}),
    "a repeated line counts as a package": case(
        ({}, {}), baseline={"count": 1}, fires="more_packages"
    ),
    "the lookback's first day": case(
        ({"created": "2024-01-15"}, {}), baseline={"count": 1}, fires="more_packages"
    ),
    "the earliest line sets the age": case(
        ({"created": "2024-01-14 23:59:59"}, {}), baseline={"count": 1}
    ),
    "untracked since the cutoff day": case(
        [{"tracking": None, "created": "2024-02-12 23:59:59"}], fires="unshipped"
    ),
    "untracked but too new": case([{"tracking": None, "created": "2024-02-13"}]),
    "untracked but too old": case([{"tracking": None, "created": "2024-01-14"}]),
    "untracked without a creation time": case([{"tracking": None, "created": None}]),
    "a blank number counts as shipped": case([{"tracking": ""}]),
    "a canceled line": case([{"tracking": None, "status": "CANCELED"}]),
    "a line without a status": case([{"tracking": None, "status": None}]),
    "another spelling of canceled stays live": case(
        [{"tracking": None, "status": "Cancelled"}], fires="unshipped"
    ),
    "changed to failed": case(
        FRESH_FAILURE, baseline={"count": 1}, fires="failed newly_failed"
    ),
    "still failed": case(
        FRESH_FAILURE, baseline={"count": 1, "external": "New,FAILED"}, fires="failed"
    ),
    "failed from the start": case(FRESH_FAILURE, fires="failed"),
    "failed but too old": case([{"created": "2024-02-11", "external": "Failed"}]),
    "a failure beyond the list's width": case(LATE_FAILURE, fires="failed"),
    "an old in-house line": case(
        [{"distribution_center_id": " 3 ", "created": "2023-01-01"}], fires="in_house"
    ),
    "codes compare as text": case([{"distribution_center_id": "03"}]),
    "USA is not a listed spelling": case(
        headers=[{"country": "USA"}], fires="international"
    ),
    "a blank country": case(headers=[{"country": ""}], fires="international"),
    "no country": case(headers=[{"country": None}]),
    "a box phrase inside a street name": case(
        headers=[{"address": "1 Expo Box Ln"}], fires="po_box"
    ),
    "a box on the second line": case(
        headers=[{"address": "POBox 9", "shipping_address_line2": "PO Box 9"}]
    ),
    "no header": case([{"tracking": None}], headers=[], fires="unshipped"),
    "a header without lines": case([], headers=[{"country": "Canada"}]),
    "a repeated header": case(
        headers=[{"country": "Canada"}] * 2, fires="international international"
    ),
    **{
        phrase: case(headers=[{"address": f"{phrase.upper()} 9"}], fires="po_box")
        for phrase in PO_BOX_PHRASES
    },
}
ORDER_IDS = {name: order_id for order_id, name in enumerate(CASES)}


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory):
    orders = list(enumerate(CASES.values()))
    return write_tables(
        tmp_path_factory.mktemp("cases"),
        fulfillments=[
            line(order_id, **values)
            for order_id, order in orders
            for values in order["lines"]
        ],
        order_headers=[
            header(order_id, **values)
            for order_id, order in orders
            for values in order["headers"]
        ],
        order_baseline=[
            saved(order_id, **order["baseline"])
            for order_id, order in orders
            if order["baseline"]
        ],
    )


@pytest.fixture(scope="module")
def fired(spark, cases_dir):
    detectors_by_order = defaultdict(list)
    for alert in monitor_run(spark, cases_dir).collect():
        detectors_by_order[alert.order_id].append(alert.detector)
    for alert in detect.detect_newly_failed(spark, cases_dir).collect():
        detectors_by_order[alert.order_id].append("newly_failed")
    return detectors_by_order


@pytest.mark.parametrize("name", CASES)
def test_expected_detectors_fire(fired, name):
    assert sorted(fired[ORDER_IDS[name]]) == CASES[name]["fires"]


@pytest.mark.parametrize(
    ("run_day", "newest_flagged"),
    [(12, 8), (13, 8), (14, 12), (15, 13), (16, 14), (17, None), (18, None)],
)
def test_unshipped_cutoff_from_monday_to_sunday(spark, tables, run_day, newest_flagged):
    data_dir = tables(
        fulfillments=[line(day, None, f"2024-02-{day:02}") for day in range(1, 19)]
    )
    alerts = detect.detect_unshipped(
        spark, data_dir, settings=Settings(datetime(2024, 2, run_day, 9))
    )
    assert alerts.agg(F.max("order_id")).first()[0] == newest_flagged


def test_lookback_and_warning_days_are_configurable(spark, tables):
    data_dir = tables(
        fulfillments=[line(day, None, f"2024-02-{day:02}") for day in range(1, 15)]
    )
    alerts = monitor_run(
        spark,
        data_dir,
        settings=replace(DEFAULT_SETTINGS, lookback_days=7, warning_days=5),
    )
    assert sorted(alert.order_id for alert in alerts.collect()) == [7, 8, 9]


def test_run_day_uses_utc():
    local_as_of = datetime(2024, 2, 13, 22, tzinfo=timezone(timedelta(hours=-5)))
    assert Settings(local_as_of).run_day == date(2024, 2, 14)


def test_rerun_overwrites_all_alert_tables_including_empty_ones(
    spark, tables, cases_dir, output_dir
):
    monitor_run(spark, cases_dir, output_dir)
    monitor_run(spark, tables(fulfillments=[line(1, None)]), output_dir)
    for detector in MONITOR_DETECTORS:
        alerts = spark.read.parquet(alert_table_path(f"{output_dir}/alerts", detector))
        assert alerts.columns == schemas.COMPARISON.names and len(alerts.columns) == 55
        assert alerts.count() == (detector.name == "unshipped")


def test_missing_baseline_is_treated_as_empty(spark, tmp_path):
    inputs = {
        "fulfillments": [line(1, None)],
        "order_headers": [],
        "distribution_centers": CENTERS,
    }
    for name, rows in inputs.items():
        write_parquet(tmp_path / f"{name}.parquet", SCHEMAS[name], rows)
    (alert,) = monitor_run(spark, str(tmp_path)).collect()
    assert (alert.detector, alert.tracking_number_count_existing) == ("unshipped", None)


def test_legacy_mode_truncates_text_swaps_tags_and_fans_out_on_duplicate_baseline_rows(
    spark, tables
):
    data_dir = tables(
        fulfillments=[line(1)],
        order_headers=[
            header(
                1,
                "CA",
                "x" * 250 + "PO Box 1",
                order_tags="gift",
                flag_description="call first",
            )
        ],
        order_baseline=[saved(1, 1)] * 2,
    )
    alerts = (
        monitor_run_legacy(spark, data_dir)
        .select("detector", "order_tags", "shipping_address_line1")
        .collect()
    )
    assert alerts == [("international", "call first", "x" * 250)] * 2


def test_parity_report_shows_failure_missed_by_legacy_mode(spark, cases_dir):
    missed_order_id = ORDER_IDS["a failure beyond the list's width"]
    assert legacy_parity_report(spark, cases_dir).collect() == [
        ("failed", missed_order_id, 0, 1)
    ]


def test_custom_detector(spark, tables):
    high_value_detector = Detector(
        "valuable", STAFF, lambda run: F.col("total_price") > 1000
    )
    headers = [header(1, total_price="1000.01"), header(2, total_price="5.00")]
    data_dir = tables(fulfillments=[line(1), line(2)], order_headers=headers)
    alerts = run_monitor(
        spark,
        data_dir,
        None,
        DEFAULT_SETTINGS,
        [*MONITOR_DETECTORS, high_value_detector],
    )
    assert alerts.select("detector", "order_id").collect() == [("valuable", 1)]

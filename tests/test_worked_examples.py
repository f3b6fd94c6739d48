"""Test each job on small inputs against hand-calculated results. The run date is Wednesday 2024-02-14."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from parcelwatch.jobs import JOBS
from tests.builders import change, export, header, line, saved
from tests.compare import assert_same_rows


def feb_date(day: int) -> date:
    return date(2024, 2, day)


def feb_datetime(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 2, day, hour)


@pytest.fixture
def check(spark, tables):
    """Run a job on the given tables and compare its output with the expected rows, optionally on selected columns."""

    def assert_job_output(
        job_name: str,
        expected: list[tuple],
        columns: str = "*",
        options: dict | None = None,
        **rows_by_table,
    ) -> None:
        result_df = JOBS[job_name](spark, tables(**rows_by_table), **(options or {}))
        assert_same_rows(result_df.select(*columns.split()).collect(), expected)

    return assert_job_output


def test_clean_orders(check):
    headers = [header(1, public_notes=" Kept "), header(None), header(None)]
    expected = [
        (1, " Kept ", "", None, None),
        (None, "", "", None, None),
        (None, "", "", None, None),
    ]
    check(
        "clean_orders",
        expected,
        "id public_notes promotion_code payment_date_utc site_name",
        order_headers=headers,
    )


def test_enrich_orders(check):
    check(
        "enrich_orders",
        [
            (1, "A,B", "gift", ""),
            (1, "A,B", "gift", ""),
            (2, "A", None, None),
            (None, "A", None, None),
        ],
        "order_id tracking_number_list order_tags public_notes",
        fulfillments=[
            line(1, "B"),
            line(1, "A"),
            line(2),
            line(3, status="Canceled"),
            line(None),
        ],
        order_headers=[
            *[header(1, order_tags="gift", flag_description="red")] * 2,
            header(3),
            header(None),
        ],
    )


def test_compare_to_baseline(check):
    check(
        "compare_to_baseline",
        [(1, 2, 1, ",A"), (2, 1, None, None), (None, 1, None, None)],
        "order_id tracking_number_count tracking_number_count_existing tracking_number_list_existing",
        fulfillments=[line(1), line(1), line(2), line(None)],
        order_baseline=[
            saved(1, 1, ",A"),
            saved(1, 1, ",A"),
            saved(3, 1),
            saved(None, 5),
        ],
    )


def test_order_list_pages(check):
    check(
        "order_list_pages",
        [(1, 1, 3, 2, "A,"), (1, 2, 3, 2, "B,B"), (1, 3, 3, 1, "B"), (2, 1, 1, 1, "A")],
        "order_id page_no page_total line_count tracking_number_list",
        {"lines_per_page": 2},
        fulfillments=[
            *[line(1, "B", "2024-02-12")] * 3,
            line(1, None, "2024-02-11"),
            line(1, "A"),
            line(2),
        ],
    )


def test_change_cycle_restart(check):
    feed = [
        change(1, 1, 1, "2024-02-11"),
        change(2, 1, 2, "2024-02-13"),
        change(3, 2, 1, "2024-02-09", tracking=None, created="2024-02-09"),
        change(4, 3, 1, "2024-02-13", created="2024-02-13"),
        change(5, 3, 1, "2024-02-14", created="2024-02-13", external="FAILED"),
    ]
    expected = [
        (feb_date(13), "more_packages", 1, feb_date(10), 2, 1),
        (feb_date(14), "unshipped", 2, feb_date(9), 0, 0),
        (feb_date(14), "newly_failed", 3, feb_date(13), 1, 1),
    ]
    check("change_cycle_restart", expected, fulfillment_changes=feed)


def test_unshipped_alert_outcomes(check):
    feed = [
        change(order_id, order_id, 1, "2024-02-10", tracking=None)
        for order_id in (1, 2, 3)
    ] + [
        change(4, 4, 1, "2024-01-16", tracking=None, created="2024-01-16"),
        change(5, 1, 1, "2024-02-17"),
        change(6, 2, 1, "2024-02-15", status="Canceled"),
    ]
    closed_alerts = [
        (1, 14, 16, 3, "shipped"),
        (2, 14, 14, 1, "canceled"),
        (4, 14, 15, 2, "out_of_window"),
    ]
    check(
        "unshipped_alert_outcomes",
        [*closed_alerts, (3, 14, 19, 4, "open")],
        fulfillment_changes=feed,
        monitor_runs=[
            {"run_id": day, "as_of": feb_datetime(day, 12)}
            for day in (14, 15, 16, 17, 19)
        ],
    )


def test_package_manifest(check):
    lines = [
        line(1, " b ", "2024-02-11"),
        line(1, "B", "2024-02-09"),
        line(1, "A", None),
        line(1, "C,D"),
        line(1, " "),
    ]
    expected = [
        (1, "B", 1, 3, 2, feb_datetime(9)),
        (1, "C,D", 2, 3, 1, feb_datetime(10)),
        (1, "A", 3, 3, 1, None),
    ]
    check(
        "package_manifest",
        expected,
        fulfillments=[*lines, line(1, "E", status="Canceled"), line(None)],
    )


def test_tracking_corrections(check):
    feed = [
        change(order_id, order_id, 1, "2024-02-10", tracking="T1")
        for order_id in (1, 2, 3, 4)
    ] + [
        change(5, 1, 1, "2024-02-11", tracking="T2"),
        change(6, 2, 1, "2024-02-11", tracking="T1", status="Canceled"),
        change(7, 3, 1, "2024-02-11", tracking="T3"),
        change(8, 3, 2, "2024-02-11", tracking=" t1"),
        change(9, 4, 1, "2024-02-09", received="2024-02-12", tracking="N/A"),
    ]
    check(
        "tracking_corrections",
        [(1, "T1", "T2", feb_datetime(10)), (2, "T1", None, feb_datetime(10))],
        fulfillment_changes=feed,
    )


def test_packages_to_old_address(check):
    addresses_by_order = {
        1: ["1 Old St", "2 New St"],
        2: ["1 Old St", "2 New St", " 1 OLD St"],
    }
    exports = [
        export(
            10 * order_id + version,
            order_id,
            feb_datetime(12 + 2 * version),
            address=address,
        )
        for order_id, history in addresses_by_order.items()
        for version, address in enumerate(history)
    ]
    feed = [
        change(day, 1, day, feb_datetime(day), tracking=f"t{day}")
        for day in (11, 12, 13, 14)
    ] + [
        change(20, 1, 13, feb_datetime(15), tracking="t13", status="Canceled"),
        change(21, 2, 1, feb_datetime(13), tracking="T1"),
    ]
    expected = [(1, "T12", feb_datetime(12), 10, 11, "1 Old St", "2 New St")]
    check(
        "packages_to_old_address",
        expected,
        fulfillment_changes=feed,
        order_exports=exports,
    )


def test_staff_worklist(check):
    check(
        "staff_worklist",
        [
            (1, feb_date(10), True, False, False, True, True, 3),
            (None, feb_date(12), False, True, True, False, False, 2),
        ],
        fulfillments=[
            line(1, None),
            line(2),
            line(
                None,
                "A",
                feb_datetime(12),
                external="Fail",
                distribution_center_id=" 3",
            ),
        ],
        order_headers=[
            header(1, "USA"),
            header(1, address="P.O. Box 1"),
            header(2, None),
            header(3, "CA"),
        ],
    )


def test_alert_value_by_site(check):
    ten, zero = Decimal("10.00"), Decimal("0.00")
    expected = [
        ("detector_site", "unshipped", "a", 1, ten),
        ("detector_site", "international", "a", 1, ten),
        ("detector_site", "unshipped", None, 1, zero),
        ("detector", "unshipped", None, 2, ten),
        ("detector", "international", None, 1, ten),
        ("site", None, "a", 1, ten),
        ("site", None, None, 1, zero),
        ("all", None, None, 2, ten),
    ]
    headers = [
        header(1, "CA", site_name="B", total_price="10.00"),
        header(1, site_name="a", total_price="4.00"),
    ]
    lines = [line(order_id, None) for order_id in (1, 2, None)]
    check("alert_value_by_site", expected, fulfillments=lines, order_headers=headers)


def test_unmonitored_orders(check):
    canceled_lines = [line(order_id, status="CANCELED") for order_id in (2, 3, 4, 6)]
    check(
        "unmonitored_orders",
        [
            (1, "no_lines", 2, 0),
            (2, "null_status", 1, 2),
            (3, "all_canceled", 1, 1),
            (4, "no_header", 0, 2),
        ],
        fulfillments=[
            *canceled_lines,
            line(2, status=None),
            line(4),
            line(5),
            line(None),
        ],
        order_headers=[header(order_id) for order_id in (1, 1, 2, 3, 5, None)],
    )


def test_partly_shipped_overdue(check):
    unshipped_lines = [
        line(1, None, day)
        for day in ("2024-01-14", "2024-01-15", "2024-02-12 23:59", "2024-02-13", None)
    ]
    lines = [line(1, "", "2023-01-01"), *unshipped_lines, line(2, None), line(3)]
    check(
        "partly_shipped_overdue", [(1, 1, 2, datetime(2024, 1, 15))], fulfillments=lines
    )


def test_missed_failures(check):
    failures = [
        (1, feb_datetime(11), feb_datetime(12)),
        (1, feb_datetime(13), feb_datetime(13)),
        (1, feb_datetime(11), feb_datetime(11)),
        (2, feb_datetime(12), feb_datetime(13)),
        (3, None, feb_datetime(14)),
    ]
    lines = [
        line(order_id, "A", created_at, external="Failed", updated_date_utc=updated_at)
        for order_id, created_at, updated_at in failures
    ]
    check(
        "missed_failures",
        [(1, feb_date(11), 2, feb_datetime(13)), (3, None, 1, feb_datetime(14))],
        fulfillments=lines,
    )


def test_baseline_diff(check):
    check(
        "baseline_diff",
        [
            (1, "new", 1, None),
            (2, "vanished", None, 1),
            (3, "more", 1, 0),
            (4, "fewer", 0, 1),
            (5, "swapped", 1, 1),
        ],
        fulfillments=[
            line(1),
            line(3),
            line(4, None),
            line(5, "a"),
            line(6, "B"),
            line(7),
        ],
        order_baseline=[
            saved(2, 1),
            saved(3, 0),
            saved(4, 1),
            saved(5, 1),
            saved(6, 1, "A" * 249),
            saved(7, 1),
        ],
    )


def test_list_overflow_report(check):
    lines = [
        line(1, external="x" * 100),
        line(1, None, feb_datetime(11), external="Fail"),
        line(2, external="x" * 100),
    ]
    check(
        "list_overflow_report",
        [(1, 2, 2, 11, 17, 1, 105, True, False)],
        fulfillments=lines,
    )


def test_doubtful_package_alerts(check):
    tracking_by_order = {
        1: ["T1", " t1", "N/A", "000", None],
        2: ["T1", "T2"],
        3: ["T1"],
    }
    check(
        "doubtful_package_alerts",
        [(1, 4, 1, 2, 1, 1, True), (2, 2, 1, 0, 0, 2, False)],
        fulfillments=[
            line(order_id, tracking_number)
            for order_id, tracking_numbers in tracking_by_order.items()
            for tracking_number in tracking_numbers
        ],
        order_baseline=[saved(order_id, 1) for order_id in tracking_by_order],
    )


def test_country_spellings(check):
    check(
        "country_spellings",
        [
            ("u.s.a.", 3, 2, True, True),
            ("us", 1, 1, False, True),
            (None, 1, 1, False, False),
            ("", 1, 1, True, False),
        ],
        fulfillments=[line(1), line(1), line(2)],
        order_headers=[
            *(header(order_id, "U.S.A.") for order_id in (1, 1, 2, 3)),
            header(1),
            header(2, None),
            header(2, ""),
        ],
    )


def test_unshipped_week_outlook(check):
    lines = [
        line(1, None, "2024-01-16"),
        line(2, None, "2024-02-15"),
        line(3, None, None),
        line(4),
    ]
    expiring_alerts = [
        (feb_date(14), 1, date(2024, 1, 16), 29),
        (feb_date(15), 1, date(2024, 1, 16), 30),
    ]
    check(
        "unshipped_week_outlook",
        [
            *expiring_alerts,
            (feb_date(19), 2, feb_date(15), 4),
            (feb_date(20), 2, feb_date(15), 5),
        ],
        fulfillments=lines,
    )


def test_threshold_sweep(spark, tables):
    lines = [
        line(1, "A", feb_datetime(1)),
        line(1, "B"),
        line(2, None, feb_datetime(11)),
    ]
    lines += [line(3, external="Fail"), line(4, external="Fail")]
    sweep_df = JOBS["threshold_sweep"](
        spark, tables(fulfillments=lines, order_baseline=[saved(1, 1), saved(3, 1)])
    )
    counts = {row[:2]: row[2:] for row in sweep_df.collect()}
    assert len(counts) == 25
    assert (counts[7, 3], counts[14, 3], counts[14, 5]) == (
        (0, 1, 0, 0),
        (1, 1, 0, 0),
        (1, 0, 2, 1),
    )


def test_order_grain_check(check):
    expected = [
        ("clean_lines", 5, 3, 2, False),
        ("rollup", 3, 3, 1, True),
        ("clean_orders", 5, 3, 2, False),
        ("enriched", 4, 3, 1, False),
        ("baseline", 0, 0, 0, True),
    ]
    lines = map(line, (1, 1, 2, None, None))
    headers = map(header, (1, 1, 3, None, None))
    check(
        "order_grain_check",
        expected,
        fulfillments=list(lines),
        order_headers=list(headers),
    )


def test_snapshot_feed_reconcile(check):
    snapshot = [(1, "A"), (1, "stale"), (2, "a"), (2, "a"), (3, "A"), (None, "A")]
    check(
        "snapshot_feed_reconcile",
        [
            (2, 1, "differs", 2, 2),
            (3, 1, "snapshot_only", 1, None),
            (4, 1, "feed_only", 0, 4),
        ],
        fulfillments=[
            line(
                order_id,
                tracking_number,
                fulfillment_seq=1,
                updated_date_utc=feb_datetime(11),
            )
            for order_id, tracking_number in snapshot
        ],
        fulfillment_changes=[
            change(
                order_id,
                order_id,
                1,
                feb_datetime(11),
                feb_datetime(15 if order_id == 3 else 11),
            )
            for order_id in (1, 2, 3, 4)
        ],
    )


def test_unmapped_dc_ids(check):
    dc_assignments = [
        (1, " 99 ", feb_datetime(9)),
        (1, "99", feb_datetime(11)),
        (None, "99", None),
        (2, "3\t", feb_datetime(9)),
    ]
    dc_assignments += [(3, None, None), (4, " 3", None)]
    check(
        "unmapped_dc_ids",
        [
            ("99", 3, 1, feb_datetime(9), feb_datetime(11)),
            ("3\t", 1, 1, feb_datetime(9), feb_datetime(9)),
            (None, 1, 1, None, None),
        ],
        fulfillments=[
            line(order_id, "A", created_at, distribution_center_id=dc_id)
            for order_id, dc_id, created_at in dc_assignments
        ],
    )


def test_shared_tracking_numbers(check):
    order_tracking_pairs = [(2, "T1"), (1, " t1"), (1, "T1"), (3, "N/A"), (4, "N/A")]
    order_tracking_pairs += [(5, "T2"), (5, "T2"), (None, "T2"), (1, ""), (2, "")]
    emails = [
        (1, "a@example.com"),
        (2, " A@example.com"),
        (2, "b@example.com"),
        (3, "none"),
    ]
    check(
        "shared_tracking_numbers",
        [("T1", 2, 3, 1, 2), ("N/A", 2, 2, 3, 0)],
        fulfillments=[line(*pair) for pair in order_tracking_pairs],
        order_headers=[
            header(order_id, buyer_email_address=email) for order_id, email in emails
        ],
    )


def test_header_status_crosscheck(check):
    header_values = [
        (1, "Shipped", "2.50"),
        (1, "shipped", "2.50"),
        (2, "Shipped", None),
        (None, "Shipped", "1.00"),
    ]
    expected = [
        ("shipped", "tracked", 2, Decimal("5.00"), 0.5),
        ("shipped", "partly_tracked", 1, Decimal("0.00"), 0.25),
        ("shipped", "no_lines", 1, Decimal("1.00"), 0.25),
        (None, "untracked", 1, Decimal("0.00"), 1.0),
    ]
    headers = [
        header(order_id, shipping_status=status, total_price=price)
        for order_id, status, price in header_values
    ]
    lines = [line(1, ""), line(2), line(2, None), line(3, None), line(None)]
    check(
        "header_status_crosscheck",
        expected,
        fulfillments=lines,
        order_headers=[*headers, header(3)],
    )


def test_dc_weekly_scorecard(check):
    north_dc_lines = [
        line(1),
        line(1, None),
        line(2, status="Canceled", external="Failed"),
        line(None, status=None),
    ]
    other_dc_lines = [
        line(3, distribution_center_id=dc_id) for dc_id in ("-1001", "-1002", "99")
    ]
    expected = [
        ("North", feb_date(5), 4, 2, 1, 1, 1, 0.25, 1),
        ("Süd", feb_date(5), 2, 1, 0, 2, 0, 0.0, 2),
        (None, feb_date(5), 1, 1, 0, 1, 0, 0.0, 2),
        ("North", feb_date(12), 1, 1, 0, 1, 0, 0.0, 1),
    ]
    check(
        "dc_weekly_scorecard",
        expected,
        fulfillments=[*north_dc_lines, *other_dc_lines, line(4, "A", feb_datetime(12))],
    )


def test_dc_failure_spikes(check):
    baseline_lines = [
        line(1, "A", feb_datetime(1), external="Failed"),
        *[line(1, "A", feb_datetime(1))] * 4,
    ]
    check(
        "dc_failure_spikes",
        [
            ("North", date(2024, 1, 1), 1, 1, None, None, False),
            ("North", feb_date(1), 5, 1, None, None, False),
            ("North", feb_date(10), 4, 4, 0.2, 4.0, True),
        ],
        fulfillments=[
            line(1, "A", "2024-01-01", external="Failed"),
            *baseline_lines,
            *[line(2, external="fail")] * 4,
        ],
    )


def test_daily_backlog(check):
    feed = [
        change(1, 1, 1, feb_datetime(10), tracking=None),
        change(2, 1, 2, feb_datetime(10), tracking=None),
        change(3, 1, 1, feb_datetime(12)),
        change(4, 1, 1, feb_datetime(13), tracking=None, distribution_center_id="99"),
        change(5, 2, 1, None, feb_datetime(11), tracking=None),
    ]
    expected = [
        (feb_date(10), "North", 2),
        (feb_date(12), "North", 1),
        (feb_date(13), "North", 1),
        (feb_date(13), None, 1),
    ]
    check("daily_backlog", expected, fulfillment_changes=feed)


def test_ship_time_percentiles(check):
    ship_times = [
        "2024-02-10 02:00:00",
        "2024-02-12 00:00:00",
        "2024-02-12 10:00:00",
        "2024-02-09 00:00:00",
        "2024-02-11",
    ]
    lines = [
        line(1, shipped_date_utc=shipped_at, shipping_class="Air")
        for shipped_at in ship_times
    ]
    check(
        "ship_time_percentiles",
        [("North", "air", 3, 36.0, 1 / 3, 48.0, 56.0, 57.8)],
        fulfillments=lines,
    )


def test_feed_lateness(check):
    on_time = change(1, 1, 1, feb_datetime(10, 5), feb_datetime(10, 6))
    out_of_order = change(2, 1, 1, feb_datetime(10), feb_datetime(11, 1))
    feed = [
        on_time,
        on_time,
        out_of_order,
        change(3, 1, 1, None, feb_datetime(11)),
        change(4, 1, 2, feb_datetime(11), feb_datetime(11, 2)),
    ]
    expected = [
        (feb_date(10), 2, 1, 0, 0, 0, 3600, 0),
        (feb_date(11), 3, 3, 1, 2, 1, 90_000, 1),
    ]
    check("feed_lateness", expected, fulfillment_changes=feed)


def test_status_transitions(check):
    status_updates = [
        (1, 0, "New"),
        (1, 1, "NEW"),
        (1, 4, "Accepted"),
        (2, 0, "New"),
        (2, 2, "accepted"),
    ]
    status_updates += [(3, 0, "New"), (3, 1, None)]
    feed = [
        change(change_id, 1, seq, feb_datetime(10, hour), external=status)
        for change_id, (seq, hour, status) in enumerate(status_updates)
    ]
    expected = [
        ("new", "accepted", 2, 2 / 3, 3.0, 4.0),
        ("new", None, 1, 1 / 3, 1.0, 1.0),
    ]
    check("status_transitions", expected, fulfillment_changes=feed * 2)


def test_failure_recovery(check):
    failures = [
        change(
            order_id, order_id, 1, feb_datetime(10), tracking=None, external="Failed"
        )
        for order_id in (1, 2, 3)
    ]
    shipments = [
        change(4, 1, 1, feb_datetime(10, 1)),
        change(5, 2, 1, feb_datetime(12)),
        change(6, 2, 2, feb_datetime(11)),
        change(7, 3, 2, feb_datetime(10)),
    ]
    recovered = [
        (1, 1, feb_datetime(10), feb_datetime(10, 1), 3600, True),
        (2, 1, feb_datetime(10), feb_datetime(11), 86_400, False),
    ]
    check(
        "failure_recovery",
        [*recovered, (3, 1, feb_datetime(10), None, None, None)],
        fulfillment_changes=failures + shipments,
    )


def test_status_outcome_odds(check):
    """Transition probabilities: new to shipped (1/4), canceled (1/4) or failed (1/2); failed to new or stuck (1/2 each)."""
    fields_by_state = {
        "new": {"tracking": None, "external": None},
        "failed": {"tracking": None, "external": "Failure"},
        "shipped": {},
        "canceled": {"status": "Canceled"},
    }
    state_paths = ["new failed new shipped canceled", "new canceled", "new failed"]
    feed = [
        change(
            10 * seq + step, 1, seq, feb_datetime(10, step), **fields_by_state[state]
        )
        for seq, path in enumerate(state_paths)
        for step, state in enumerate(path.split())
    ]
    expected = [
        ("North", "new", 1 / 3, 1 / 3, 1 / 3),
        ("North", "failed", 1 / 6, 1 / 6, 2 / 3),
    ]
    check("status_outcome_odds", expected, fulfillment_changes=feed)

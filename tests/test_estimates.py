"""Check that approximation and sampling jobs stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from parcelwatch.plans.notify.staff import alert_review_sample
from parcelwatch.plans.operations.centers import approx_active_orders
from parcelwatch.plans.operations.feed import noisy_orders
from parcelwatch.plans.operations.ship_times import (
    PERCENTILES,
    approx_ship_time_quantiles,
)
from tests.builders import change
from tests.compare import assert_same_rows, fetch_sql_rows


@pytest.fixture(params=["large_sample_dir", "hostile_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_ship_time_quantile_rank_error_is_within_one_percent(spark, data_dir):
    exact = {
        tuple(group): hours
        for *group, hours in fetch_sql_rows("weekly_ship_hours", data_dir)
    }
    estimates = approx_ship_time_quantiles(spark, data_dir).collect()
    assert {row[:3]: row.line_count for row in estimates} == {
        group: len(hours) for group, hours in exact.items()
    }
    for row in estimates:
        hours = exact[row[:3]]
        for name, quantile in PERCENTILES.items():
            min_rank = bisect_left(hours, row[name] - 1e-9) + 1
            max_rank = bisect_right(hours, row[name] + 1e-9)
            tolerance = 0.01 * len(hours) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(hours)
                <= max_rank + tolerance
            )


def test_active_order_estimates_are_within_five_percent(spark, data_dir):
    exact = {
        row[:3]: row[3:] for row in fetch_sql_rows("exact_active_orders", data_dir)
    }
    estimates = {
        row[:3]: row[3:] for row in approx_active_orders(spark, data_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    for group, counts in exact.items():
        assert estimates[group] == pytest.approx(counts, rel=0.05, abs=2)


def test_active_order_estimates_ignore_duplicates_and_row_order(spark, tables):
    feed = [change(i, i * 7, 1, f"2024-02-{10 + i % 3}") for i in range(30_000)]
    duplicated_feed = random.Random(1).sample(feed + feed[:9000], 39_000)
    estimates = (
        approx_active_orders(spark, tables(fulfillment_changes=rows))
        for rows in (feed, duplicated_feed)
    )
    assert_same_rows(*(estimate.drop("row_count").collect() for estimate in estimates))


def assert_noisy_orders_correct(spark, data_dir):
    reported = {row[:2]: row[2:] for row in noisy_orders(spark, data_dir).collect()}
    assert reported
    for week, order_id, row_count, week_total in fetch_sql_rows(
        "weekly_order_traffic", data_dir
    ):
        if (week, order_id) in reported:
            assert row_count >= 0.001 * week_total
            assert reported.pop((week, order_id)) == (
                week_total,
                pytest.approx(row_count, abs=0.001 * week_total),
            )
        else:
            assert row_count < 0.002 * week_total
    assert not reported


def test_noisy_orders(spark, data_dir):
    assert_noisy_orders_correct(spark, data_dir)


def test_noisy_orders_when_cardinality_exceeds_sketch_capacity(spark, tables):
    order_ids = list(range(1000, 81_000)) + [
        row_count for row_count in range(60, 260, 5) for _ in range(row_count)
    ]
    random.Random(1).shuffle(order_ids)
    feed = [
        change(i, order_id, 1, "2024-02-13") for i, order_id in enumerate(order_ids)
    ]
    assert_noisy_orders_correct(spark, tables(fulfillment_changes=feed))


def test_review_sample_is_uniform_and_weighted_per_detector(spark, data_dir):
    populations = defaultdict(set)
    samples = defaultdict(list)
    for detector, order_id, *_ in fetch_sql_rows("monitor_run", data_dir):
        populations[detector] |= {order_id} - {None}
    for row in alert_review_sample(spark, data_dir).collect():
        size = len(populations[row.detector])
        assert (row.population_size, row.weight) == (size, size / min(size, 200))
        samples[row.detector].append(row.order_id)
    for detector, population in populations.items():
        sample = sorted(samples[detector])
        assert (
            len(population.intersection(sample))
            == len(sample)
            == min(len(population), 200)
        )
        for rank, order_id in enumerate(sorted(population)):
            assert bisect_left(sample, order_id) / len(sample) == pytest.approx(
                rank / len(population), abs=0.2
            )


def test_review_sample_is_independent_of_row_order(spark, hostile_dir, tables):
    names = ("fulfillments", "order_headers", "order_baseline")
    reversed_dir = tables(
        **{
            name: pq.read_table(f"{hostile_dir}/{name}.parquet").to_pylist()[::-1]
            for name in names
        }
    )
    samples = [
        alert_review_sample(spark, path, sample_size=10).collect()
        for path in (hostile_dir, reversed_dir)
    ]
    assert_same_rows(*samples)

"""Tests for model accuracy on held-out data and for target leakage."""

import math
from bisect import bisect_left, bisect_right
from datetime import datetime
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from parcelwatch import DEFAULT_SETTINGS
from parcelwatch.models import linear
from parcelwatch.models.failure_risk import failure_risk_model, build_line_examples
from parcelwatch.models.late_orders import late_order_model, build_order_examples
from parcelwatch.models.po_boxes import (
    build_address_examples,
    po_box_variant_model,
    with_trigram_features,
)
from parcelwatch.models.ship_hours import ship_hours_model
from parcelwatch.models.volume import dc_volume_forecast
from parcelwatch.plans import inputs
from parcelwatch.sources.tables import scan_orders
from tests.builders import change, header, line
from tests.compare import assert_same_rows


def area_under_roc(labeled_scores) -> float:
    """Return the ROC AUC: the probability that a positive scores above a negative, counting ties as half."""
    negatives = sorted(score for label, score in labeled_scores if label is False)
    positives = [score for label, score in labeled_scores if label]
    ranks = (
        (bisect_left(negatives, score) + bisect_right(negatives, score)) / 2
        for score in positives
    )
    return fmean(ranks) / len(negatives)


@pytest.mark.parametrize(
    ("job", "least_area"), [(late_order_model, 0.75), (failure_risk_model, 0.65)]
)
def test_classifiers_meet_and_report_holdout_auc(
    spark, large_sample_dir, output_dir, job, least_area
):
    auc = area_under_roc(
        [row[-2:] for row in job(spark, large_sample_dir, output_dir).collect()]
    )
    assert auc >= least_area
    metrics = spark.read.parquet(f"{output_dir}/{job.__name__}/metrics").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.002)


def test_late_order_labels_are_correct_and_do_not_leak_into_features(spark, tables):
    lines = [
        line(1, shipped_date_utc="2024-02-12 00:00:00"),
        line(2, shipped_date_utc="2024-02-12 00:00:01"),
        line(
            3,
            None,
            status="Pending",
            external="Failed",
            shipped_date_utc="pending",
            updated_date_utc="2024-02-13",
        ),
        line(4, created="2024-02-12 12:00:00"),
        line(5, created="2024-02-12 12:00:01"),
        line(6, status="Canceled"),
        line(7, created=None),
        line(None),
    ]
    data_dir = tables(fulfillments=lines)
    examples = build_order_examples(
        inputs.read_labeled_lines(spark, data_dir),
        scan_orders(spark, data_dir),
        DEFAULT_SETTINGS,
    )
    orders = examples.orderBy("order_id").collect()
    assert [order.is_late for order in orders] == [False, True, True, True, None]
    assert orders[0].traits == orders[1].traits == orders[2].traits


def test_order_features_ignore_later_lines_and_stale_duplicates(spark, tables):
    initial_lines = [line(order_id, fulfillment_seq=1) for order_id in (1, 2, 2)]
    later_line = line(
        2,
        created="2024-02-10 00:00:01",
        fulfillment_seq=2,
        distribution_center_id="3",
        shipping_class="Air",
    )
    data_dir = tables(fulfillments=[*initial_lines, later_line])
    examples = build_order_examples(
        inputs.read_labeled_lines(spark, data_dir),
        scan_orders(spark, data_dir),
        DEFAULT_SETTINGS,
    )
    first, second = examples.collect()
    assert first.traits == second.traits


def test_failure_features_use_only_first_change(spark, tables):
    rerouted = change(
        3,
        1,
        2,
        "2024-02-09",
        received="2024-02-11",
        external="Failed",
        distribution_center_id="3",
    )
    changes = [change(1, 1, 1, "2024-02-10"), change(2, 1, 2, "2024-02-10"), rerouted]
    data_dir = tables(
        fulfillment_changes=changes, order_headers=[header(1), header(1, "CA")]
    )
    examples = build_line_examples(
        inputs.read_labeled_changes(spark, data_dir),
        scan_orders(spark, data_dir),
        DEFAULT_SETTINGS,
    )
    healthy, failed = examples.orderBy("fulfillment_seq").collect()
    assert (healthy.has_failed, failed.has_failed) == (
        False,
        True,
    ) and healthy.traits == failed.traits


def test_ship_hours_model_beats_median_baseline(spark, sample_dir, output_dir):
    predictions = (
        ship_hours_model(spark, sample_dir, output_dir)
        .dropna(subset=["actual_hours"])
        .collect()
    )
    metrics = spark.read.parquet(f"{output_dir}/ship_hours_model/metrics").first()
    assert metrics.model_error_hours == pytest.approx(
        fmean(abs(row[-1] - row[-2]) for row in predictions)
    )
    assert metrics.model_error_hours < 0.9 * metrics.median_error_hours


@pytest.mark.parametrize(
    "job", [late_order_model, failure_risk_model, ship_hours_model]
)
def test_model_predicts_without_training_data(spark, tables, job):
    null_dc = {"distribution_center_id": None}
    data_dir = tables(
        fulfillments=[line(1, **null_dc)],
        fulfillment_changes=[change(1, 1, 1, "2024-02-10", **null_dc)],
    )
    ((*_, prediction),) = job(spark, data_dir).collect()
    assert math.isfinite(prediction) and prediction >= 0


def test_volume_forecast_error_is_within_tolerance(spark, large_sample_dir):
    days = dc_volume_forecast(spark, large_sample_dir).collect()
    assert len(days) == 7 * len({day.dc for day in days})
    absolute_error = sum(abs(day.forecast_lines - day.actual_lines) for day in days)
    assert absolute_error <= 0.25 * sum(day.actual_lines for day in days)


def test_volume_forecast_extrapolates_trend_without_leaking_forecast_week(
    spark, tables, hostile_dir
):
    monday_counts = {
        "2024-01-15": 100,
        "2024-01-22": 200,
        "2024-01-29": 300,
        "2024-02-05": 7,
    }
    lines = [
        line(1, created=day)
        for day, count in monday_counts.items()
        for _ in range(count)
    ]
    days = (
        dc_volume_forecast(spark, tables(fulfillments=lines))
        .orderBy("forecast_day")
        .collect()
    )
    assert [day.actual_lines for day in days] == [7, 0, 0, 0, 0, 0, 0]
    assert (
        sum(day.forecast_lines for day in days) == pytest.approx(400)
        and days[0].forecast_lines > 390
    )

    lines = pq.read_table(f"{hostile_dir}/fulfillments.parquet").to_pylist()
    train_lines = [
        row
        for row in lines
        if row["created_date_utc"] and row["created_date_utc"] < datetime(2024, 2, 5)
    ]
    forecasts = (
        dc_volume_forecast(spark, data_dir)
        for data_dir in (hostile_dir, tables(fulfillments=train_lines))
    )
    assert_same_rows(
        *(forecast.drop("actual_lines").collect() for forecast in forecasts)
    )


def test_volume_forecast_trains_on_full_history(spark, tables):
    def forecast_total(old_line_count: int) -> float:
        lines = [line(1, created="2023-10-16")] * old_line_count + [
            line(1, created="2024-01-29")
        ] * 100
        return sum(
            day.forecast_lines
            for day in dc_volume_forecast(spark, tables(fulfillments=lines)).collect()
        )

    assert forecast_total(100) < 0.99 * forecast_total(1)


def test_po_box_model_corrects_phrase_match_false_positives_and_negatives(
    spark, large_sample_dir, tables, output_dir
):
    verdicts = {
        row.verdict
        for row in po_box_variant_model(spark, large_sample_dir, output_dir).collect()
    }
    assert verdicts == {"confirmed", "missed_variant", "false_alarm", "street"}

    # Synthetic addresses that are not in the training data.
    po_boxes = [
        "POBox 77",
        "P O Box 5",
        "P.O.B. 12",
        "Box 4",
        "PO  Box 1",
        "P. O. Box #8",
        "PO Bx 3",
        "Post Box 31",
    ]
    streets = [
        "1 Expo Box Ln",
        "77 Tempo Box Road",
        "12 Main St",
        "4 Boxwood Ave",
        "9 Post Office Rd",
        "Boxwood Dr 5",
    ]
    po_boxes += [
        "PO Box A",
        "P.O. Box K",
        "po box ten",
        "Post Office Box 2210",
        "PO-Box 640",
        "P.O.Box 18B",
    ]
    streets += [
        "450 Boxelder Ct",
        "2 Poplar Ave",
        "Harbor View Road",
        "300 Oak St Apt C",
        "61 Hippo Box Way",
    ]
    data_dir = tables(
        order_headers=[
            header(1, address=address)
            for address in po_boxes + streets + ["", "置き配"]
        ]
    )
    features = with_trigram_features(
        build_address_examples(scan_orders(spark, data_dir), DEFAULT_SETTINGS)
    )
    scored = linear.score_probability(
        features, f"{output_dir}/po_box_variant_model/model", "chance"
    )
    assert {
        row.shipping_address_line1 for row in scored.filter("chance >= 0.5").collect()
    } == set(po_boxes)

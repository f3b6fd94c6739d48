"""Cleaned inputs shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.functions.aggregates import any_true
from parcelwatch.functions.lines import created_on_or_after
from parcelwatch.operators import cleaning, detectors, rollup
from parcelwatch.operators.comparison import compare_to_baseline, enrich_orders
from parcelwatch.operators.detectors import Detector, RequiredInput
from parcelwatch.operators.narrowing import IdRanges
from parcelwatch.operators.order_key import ORDER_KEY, with_order_key
from parcelwatch.settings import Settings
from parcelwatch.sources import storage, tables
from parcelwatch.sources.baselines import read_baseline


def live_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shipment lines that are not canceled."""
    return cleaning.drop_canceled(tables.scan_fulfillments(spark, data_dir))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read non-canceled lines with their distribution center names."""
    return cleaning.clean_lines(
        tables.scan_fulfillments(spark, data_dir), tables.scan_centers(spark, data_dir)
    )


def read_labeled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lines, including canceled ones, with their distribution center names."""
    return cleaning.with_dc_name(
        tables.scan_fulfillments(spark, data_dir), tables.scan_centers(spark, data_dir)
    )


def read_labeled_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed with distribution center names."""
    return cleaning.with_dc_name(
        tables.scan_changes(spark, data_dir), tables.scan_centers(spark, data_dir)
    )


def build_full_comparison(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    only: Detector | None = None,
    scratch_dir: str | None = None,
) -> DataFrame:
    """Join each order's rollup to its headers and its baseline.

    Args:
        only: Orders that cannot trigger this detector may be pruned. Candidates are first identified from a few
            columns, and lists are built only for them. If they are all recent, only their rows are shuffled.
        scratch_dir: Temporary directory for materializing the candidate order ids.
    """
    lines = clean_lines(spark, data_dir)
    headers = tables.scan_orders(spark, data_dir)
    baseline = read_baseline(spark, data_dir, settings.state_dir)
    candidates = None
    if only and only.evidence is not RequiredInput.COMPARISON and not settings.legacy:
        candidates = _find_flagged_ids(lines, headers, baseline, only, settings)
        if earliest_date := detectors.get_earliest_order_date([only], settings):
            candidates = storage.materialize(candidates, scratch_dir)
            id_ranges = IdRanges(candidates, scratch=scratch_dir)
            lines = id_ranges.inside(lines.filter(created_on_or_after(earliest_date)))
            headers = id_ranges.inside(headers, "id")
            baseline = id_ranges.inside(baseline)
        candidates = with_order_key(candidates).select(ORDER_KEY)
    return compare_and_enrich(
        rollup.rollup_orders(lines, settings, only=candidates),
        baseline,
        headers,
        settings,
    )


def compare_and_enrich(
    orders: DataFrame, baseline: DataFrame, headers: DataFrame, settings: Settings
) -> DataFrame:
    return enrich_orders(
        compare_to_baseline(orders, baseline, settings), headers, settings
    )


def find_flagged_orders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    selected_detectors: Sequence[Detector] = detectors.MONITOR_DETECTORS,
    header_aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per flagged order, with the names of the triggered detectors in ``detectors``.

    Intended for reports that need the flagged orders but not the 55 alert columns: no list columns are built, and
    every input is aggregated to one row per order before it is joined.
    """
    run = detectors.Run.of(settings)
    predicates = {detector.name: detector.test(run) for detector in selected_detectors}
    header_flags = [
        detector.name
        for detector in selected_detectors
        if detector.evidence is RequiredInput.HEADER
    ]
    orders = rollup.aggregate_order_facts(
        clean_lines(spark, data_dir), rollup.has_in_house(settings)
    )
    if any(
        detector.evidence is RequiredInput.BASELINE for detector in selected_detectors
    ):
        orders = compare_to_baseline(
            orders, read_baseline(spark, data_dir, settings.state_dir)
        )
    if header_flags or header_aggregates:
        headers = cleaning.key_by_order_id(tables.scan_orders(spark, data_dir)).groupBy(
            "order_id"
        )
        header_facts = headers.agg(
            *(any_true(predicates[name]).alias(name) for name in header_flags),
            *header_aggregates,
        )
        orders = orders.join(header_facts, "order_id", "left")
    triggered_names = detectors.matching_names(
        predicates | {name: F.col(name) for name in header_flags}
    )
    return orders.withColumn("detectors", triggered_names).filter("size(detectors) > 0")


def _find_flagged_ids(
    lines: DataFrame,
    headers: DataFrame,
    baseline: DataFrame,
    detector: Detector,
    settings: Settings,
) -> DataFrame:
    if detector.evidence is RequiredInput.HEADER:
        return (
            detectors.detect(cleaning.key_by_order_id(headers), detector, settings)
            .select("order_id")
            .distinct()
        )
    facts = rollup.aggregate_order_facts(lines, rollup.has_in_house(settings))
    if detector.evidence is RequiredInput.BASELINE:
        facts = compare_to_baseline(facts, baseline)
    return detectors.detect(facts, detector, settings).select("order_id")

"""Tests for order rollups and their comma-separated list columns."""

import pytest
from pyspark.sql import functions as F

from parcelwatch.operators import rollup
from parcelwatch.plans import inputs
from parcelwatch.sources.schemas import ROLLUP
from tests.builders import line
from tests.compare import assert_same_rows, fetch_sql_rows

# Each case is (tracking numbers in line order, expected list, expected list with thin_empty_slots=True).
TRACKING_LISTS = [
    (["A", "B"], "A,B", "A,B"),
    ([None], "", ""),
    ([None, "A"], "A", "A"),
    ([None, None, "A"], ",A", "A"),
    (["A", None], "A,", "A,"),
    (["A", None, "B"], "A,,B", "A,B"),
    ([None] * 3, ",", ""),
    (["A", *[None] * 4, "B"], "A,,,,,B", "A,,B"),
    ([None] * 249 + ["AB"], "," * 248 + "A", "," * 62 + "AB"),
    ([None] * 996 + ["AB"], "," * 249, "," * 248 + "A"),
    ([None] * 997 + ["AB"], "," * 249, "," * 249),
]


@pytest.mark.parametrize("thinned", [False, True])
def test_tracking_lists(spark, tables, thinned):
    rows = [
        line(order_id, tracking_number, fulfillment_seq=seq)
        for order_id, (tracking_numbers, *_) in enumerate(TRACKING_LISTS)
        for seq, tracking_number in enumerate(tracking_numbers)
    ]
    orders = rollup.rollup_orders(
        inputs.clean_lines(spark, tables(fulfillments=rows[::-1])),
        thin_empty_slots=thinned,
    )
    actual = [
        order.tracking_number_list for order in orders.orderBy("order_id").collect()
    ]
    assert actual == [expected[1 + thinned] for expected in TRACKING_LISTS]


def test_null_order_id_is_distinct_from_zero(spark, tables):
    lines = inputs.clean_lines(
        spark, tables(fulfillments=[line(None, "A"), line(None, "B"), line(0, "C")])
    )
    orders = rollup.rollup_orders(lines).select(
        "order_id", "tracking_number_list", "tracking_number_count"
    )
    assert_same_rows(orders.collect(), [(None, "A,B", 2), (0, "C", 1)])
    annotated = rollup.annotate_lines(lines).select("order_id", "tracking_number_list")
    assert_same_rows(annotated.collect(), [(None, ""), (None, ""), (0, "C")])


def test_carrier_list_includes_carrier_near_end_of_large_order(spark, tables):
    rows = [
        line(1, fulfillment_seq=seq, shipping_carrier="Zelvo" if seq == 900 else None)
        for seq in range(1000)
    ]
    (order,) = rollup.summarize_tracked(
        inputs.live_lines(spark, tables(fulfillments=rows))
    ).collect()
    assert (order.tracking_number_count, order.shipping_carrier_list) == (1000, "Zelvo")


def test_rollup_is_independent_of_row_order_and_partitioning(spark, hostile_dir):
    shuffled = (
        inputs.clean_lines(spark, hostile_dir)
        .repartition(7)
        .sortWithinPartitions(F.rand(1))
    )
    orders = rollup.rollup_orders(shuffled).select(ROLLUP.names)
    assert_same_rows(orders.collect(), fetch_sql_rows("rollup_orders", hostile_dir))


def test_concatenated_pages_match_full_lists(spark, hostile_dir):
    pages = (
        rollup.paginate_lists(inputs.clean_lines(spark, hostile_dir), lines_per_page=7)
        .orderBy("page_no")
        .collect()
    )
    assert max(page.line_count for page in pages) == 7
    for order_id, _, full_list, *_ in fetch_sql_rows("whole_lists", hostile_dir):
        assert (
            ",".join(
                page.tracking_number_list for page in pages if page.order_id == order_id
            )
            == full_list
        )

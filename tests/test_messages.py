"""Tests for outbox messages, package notices, phrase alerts and their output tables."""

import re
from dataclasses import replace

from parcelwatch import DEFAULT_SETTINGS
from parcelwatch.plans.monitor.cycle import baseline_seed
from parcelwatch.plans.notify.customers import customer_package_notices
from parcelwatch.plans.notify.messages import PACKAGES_PER_MESSAGE, alert_messages
from parcelwatch.plans.notify.phrase_rules import phrase_rule_alerts
from tests.builders import header, line, saved
from tests.compare import assert_same_rows, fetch_sql_rows


def test_messages_cover_all_alerts_and_are_deterministic(spark, hostile_dir):
    messages = alert_messages(spark, hostile_dir).collect()
    assert {(row.detector, row.order_id) for row in messages} == {
        alert[:2] for alert in fetch_sql_rows("monitor_run", hostile_dir)
    }
    assert len({row.message_id for row in messages}) == len(messages)
    assert all(
        row.recipient and row.subject and "null" not in row.body for row in messages
    )
    assert {row.detector for row in messages if row.audience == "customer"} == {
        "more_packages"
    }
    assert_same_rows(alert_messages(spark, hostile_dir).collect(), messages)


def test_buyer_is_notified_once_per_new_valid_tracking_number(
    spark, tables, as_if_large
):
    new_numbers = [f"N{i:03}" for i in range(1, 2 * PACKAGES_PER_MESSAGE + 2)]
    # The site_order_id simulates an email header injection attempt.
    order_header = header(
        1,
        buyer_email_address=" Buyer@Example.com",
        site_order_id="W-1\r\nBcc: other@example.com",
    )
    data_dir = tables(
        fulfillments=[
            line(1, number, shipping_carrier="Zelvo")
            for number in ["OLD1", "N/A", " ", *new_numbers * 2]
        ],
        order_headers=[order_header] * 2,
        order_baseline=[saved(1, 1, "OLD1")],
    )
    messages = alert_messages(spark, data_dir).orderBy("part").collect()
    assert [(row.recipient, row.part) for row in messages] == [
        ("buyer@example.com", part) for part in (1, 2, 3)
    ]
    assert (
        re.findall(r"- (.*) with Zelvo", "".join(row.body for row in messages))
        == new_numbers
    )
    assert "\n" not in messages[0].subject


def test_truncated_baseline_requires_state_to_identify_new_tracking_number(
    spark, tables, output_dir
):
    lines = [line(1, f"1Z{i:016}") for i in range(20)]
    order_header = header(1, buyer_email_address="b@example.com")
    (baseline,) = baseline_seed(spark, tables(fulfillments=lines), output_dir).collect()
    truncated = saved(1, 20, baseline.tracking_number_list)
    data_dir = tables(
        fulfillments=[*lines, line(1, "1Z000")],
        order_headers=[order_header],
        order_baseline=[truncated],
    )
    (message,) = alert_messages(
        spark, data_dir, settings=replace(DEFAULT_SETTINGS, state_dir=output_dir)
    ).collect()
    assert re.findall(r"- (.*)", message.body) == ["1Z000"]
    assert [row.audience for row in alert_messages(spark, data_dir).collect()] == [
        "staff"
    ]


def test_untruncated_baseline_list_is_matched_by_element(spark, tables):
    data_dir = tables(
        fulfillments=[line(1, number) for number in ("T10", "T2", "T1")],
        order_headers=[header(1, buyer_email_address="b@example.com")],
        order_baseline=[saved(1, 2, "T10,, t2 ")],
    )
    assert re.findall(r"- (.*)", alert_messages(spark, data_dir).first().body) == ["T1"]


def test_routes_to_staff_when_buyer_email_is_invalid(spark, tables, output_dir):
    data_dir = tables(
        fulfillments=[
            line(order_id, number) for order_id in (1, 2) for number in ("A", "B1")
        ],
        order_headers=[
            header(1, buyer_email_address="none"),
            header(2, buyer_email_address="b@example.com"),
        ],
        order_baseline=[saved(1, 1), saved(2, 1)],
    )
    messages = alert_messages(spark, data_dir, staff_mailbox="desk@example.com").select(
        "order_id", "recipient"
    )
    assert_same_rows(
        messages.collect(), [(1, "desk@example.com"), (2, "b@example.com")]
    )
    customer_package_notices(spark, data_dir, output_dir)
    notices = spark.read.parquet(f"{output_dir}/package_notices").select(
        "order_id", "queue"
    )
    assert_same_rows(notices.collect(), [(1, "staff"), (2, "outbox")])


def test_phrase_alerts_write_table_per_detector_and_report_invalid_rules(
    spark, hostile_dir, output_dir
):
    phrase_rule_alerts(spark, hostile_dir, output_dir)
    assert {
        row.detector
        for row in spark.read.parquet(f"{output_dir}/phrase_alerts/table=box").collect()
    } == {"box"}
    invalid_rules = spark.read.parquet(f"{output_dir}/unusable_phrase_rules").select(
        "rule_id", "problem"
    )
    assert_same_rows(
        invalid_rules.collect(),
        [(5, "not_a_text_field"), (6, "not_a_text_field"), (7, "empty_phrase")],
    )

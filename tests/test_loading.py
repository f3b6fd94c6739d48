"""Tests for schema enforcement and ingestion of dirty exports and warehouse files."""

import csv
import io
from datetime import UTC, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from parcelwatch.operators.conforming import conform_to_schema
from parcelwatch.operators.csv_lines import parse_lines
from parcelwatch.plans.ingest.files import load_warehouse_files
from parcelwatch.plans.ingest.headers import load_order_exports
from parcelwatch.plans.monitor.stages import clean_fulfillments
from parcelwatch.plans.quality.columns import audit_columns
from parcelwatch.session import configured
from parcelwatch.sources import schemas
from parcelwatch.sources.tables import (
    MissingColumnsError,
    scan_baseline,
    scan_fulfillments,
    scan_runs,
)
from tests.builders import export, line
from tests.compare import assert_same_rows

CSV_HEADER = ",".join(schemas.FULFILLMENTS.names)
GOOD_LINE = '1,2024-02-13 18:16:10,,Complete,"A,B", Zelvo,"48"" pallet",3,"",soon,-6'

# Synthetic malformed CSV lines, each with a single defect.
BAD_LINES = [
    "1,2024-02-13 18:16:10,2024-02-1",
    GOOD_LINE + ",extra",
    "W-" + GOOD_LINE,
    " " + GOOD_LINE,
    "9" * 19 + GOOD_LINE,
    GOOD_LINE.replace("2024-02-13", "2023-02-29"),
    GOOD_LINE.replace('"A,B"', '"A'),
    GOOD_LINE.replace('"A,B"', '"A"B'),
    CSV_HEADER,
    " ",
]


def rewrite_lines(data_dir: str, transform) -> None:
    path = f"{data_dir}/fulfillments.parquet"
    pq.write_table(transform(pq.read_table(path)), path)


def test_missing_column_fails_job(spark, tables):
    data_dir = tables(fulfillments=[line(1)])
    rewrite_lines(data_dir, lambda lines: lines.drop_columns("tracking_number"))
    with pytest.raises(MissingColumnsError, match="tracking_number"):
        clean_fulfillments(spark, data_dir)


def test_audit_reports_missing_columns_and_type_changes(spark, tables, output_dir):
    data_dir = tables(fulfillments=[line(1), line(2)])
    rewrite_lines(
        data_dir,
        lambda lines: lines.drop_columns("tracking_number").set_column(
            0, "order_id", [["1", "x"]]
        ),
    )
    audit = (
        audit_columns(spark, data_dir, output_dir)
        .filter("table_name = 'fulfillments'")
        .collect()
    )
    counts = {row.column_name: (row.null_count, row.uncastable_count) for row in audit}
    assert (counts["order_id"], counts["tracking_number"]) == ((0, 1), (2, 0))
    drift = (
        spark.read.parquet(f"{output_dir}/schema_drift").drop("table_name").collect()
    )
    assert_same_rows(
        drift, [("order_id", "bigint", "string"), ("tracking_number", "string", None)]
    )


def test_columns_are_resolved_by_name_and_cast_to_declared_types(spark, tmp_path):
    columns = {
        "note": ["x"],
        "as_of": [datetime(2024, 2, 14, 12, tzinfo=UTC)],
        "run_id": pa.array([1], pa.int32()),
    }
    pq.write_table(pa.table(columns), tmp_path / "monitor_runs.parquet")
    runs = scan_runs(spark, str(tmp_path))
    assert (runs.schema, runs.collect()) == (
        schemas.MONITOR_RUNS,
        [(1, datetime(2024, 2, 14, 12))],
    )


def test_inputs_can_be_catalog_tables(spark, tables):
    scan_fulfillments(spark, tables(fulfillments=[line(1)])).write.mode(
        "overwrite"
    ).saveAsTable("fulfillments")
    assert scan_fulfillments(spark, "catalog:default").count() == 1
    assert scan_baseline(spark, "catalog:default").count() == 0


def test_export_load_coerces_values_and_reports_counts(spark, tables, output_dir):
    prices = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "99999999.995": "99999999.99",
        "$5": None,
        "1e3": None,
        None: None,
    }
    exports = [
        export(
            export_id,
            1,
            "2024-02-15",
            total_price=raw_price,
            flag_id="x" * (8 + export_id),
            payment_date_utc="",
        )
        for export_id, raw_price in enumerate(prices)
    ]
    actual = (
        load_order_exports(spark, tables(order_exports=exports), output_dir)
        .orderBy("export_id")
        .collect()
    )
    assert [row.total_price for row in actual] == [
        price and Decimal(price) for price in prices.values()
    ]
    report = {
        row[0]: row[-3:]
        for row in spark.read.parquet(f"{output_dir}/typed_exports_report").collect()
    }
    coercion_counts = {
        column: counts for column, counts in report.items() if any(counts)
    }
    assert coercion_counts == {
        "flag_id": (3, 0, 0),
        "total_price": (0, 1, 2),
        "payment_date_utc": (0, 0, 6),
    }


def test_conform_truncates_and_clamps_only_when_clip_is_enabled(spark):
    df = spark.sql("SELECT 1e12 AS amount, 'abcdef' AS code")
    schema = StructType([schemas.text("code", 3), schemas.money("amount")])
    assert conform_to_schema(df, schema).collect() == [("abcdef", None)]
    assert conform_to_schema(df, schema, clip=True).collect() == [
        ("abc", Decimal("99999999.99"))
    ]


def test_warehouse_load_is_idempotent_and_quarantines_malformed_lines(
    spark, tmp_path, output_dir
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    (landing_dir / "monday.csv").write_text(
        "\r\n".join([CSV_HEADER, *BAD_LINES, "", GOOD_LINE, GOOD_LINE])
    )
    actual = load_warehouse_files(spark, str(landing_dir), output_dir).collect()
    created = datetime(2024, 2, 13, 18, 16, 10)
    values = (
        1,
        created,
        None,
        "Complete",
        "A,B",
        " Zelvo",
        '48" pallet',
        "3",
        None,
        "soon",
        -6,
    )
    valid_rows = [("monday.csv", "loaded", *values, None)] * 2
    assert_same_rows(
        actual,
        valid_rows
        + [("monday.csv", "rejected", *[None] * 11, text) for text in BAD_LINES],
    )

    assert load_warehouse_files(spark, str(landing_dir), output_dir).count() == len(
        actual
    )
    (landing_dir / "tuesday.csv").write_text(f"{CSV_HEADER}\n{GOOD_LINE}\n")
    assert (
        load_warehouse_files(spark, str(landing_dir), output_dir).count()
        == len(actual) + 1
    )


def test_header_is_skipped_once_when_file_spans_partitions(spark, tmp_path):
    (tmp_path / "large one.csv").write_text(
        "\n".join(f"{order_id},,,,,,,,,," for order_id in range(5000))
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        actual = load_warehouse_files(spark, str(tmp_path)).collect()
    assert sorted(row.order_id for row in actual) == list(range(1, 5000))
    assert {row.file_name for row in actual} == {"large one.csv"}


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.text('ab ,"\\é\u2028', max_size=6)] * 3),
        min_size=40,
        max_size=60,
    )
)
def test_csv_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines = spark.createDataFrame(
        [(csv_line,) for csv_line in buffer.getvalue().split("\n")[:-1]], "line string"
    )
    parsed = (
        parse_lines(lines, StructType([*map(schemas.text, "abc")]))
        .select("record.*")
        .collect()
    )
    assert parsed == [tuple(field or None for field in record) for record in records]

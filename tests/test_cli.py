"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from parcelwatch.cli import build_parser, main
from parcelwatch.jobs import JOBS
from parcelwatch.sources import schemas
from tests.builders import SCHEMAS, change, header, line, write_parquet


def test_run_with_custom_as_of_and_warning_days(spark, tables, output_dir, capsys):
    data_dir = tables(
        fulfillments=[line(1, None, "2024-03-05"), line(2, None, "2024-03-06")]
    )
    time_args = ["--as-of", "2024-03-06T08:00", "--warning-days", "1"]
    main(
        [
            "monitor_run",
            data_dir,
            "--output-dir",
            output_dir,
            "--save",
            f"{output_dir}/summary",
            *time_args,
        ]
    )
    assert capsys.readouterr().out == "monitor_run: 1 rows\n"
    for table in ("alerts", "summary"):
        assert [
            row.order_id
            for row in spark.read.parquet(f"{output_dir}/{table}").collect()
        ] == [1]


def test_run_with_catalog_tables_and_custom_detector_settings(
    spark, tables, output_dir
):
    data_dir = tables(
        fulfillments=[
            line(1, distribution_center_id="-1001"),
            line(2, distribution_center_id="3"),
            line(3),
        ],
        order_headers=[
            header(1, "Deutschland"),
            header(2, "US", "PO Box 1"),
            header(3, "DE", "Postfach 12"),
        ],
    )
    for database in ("shop", "desk"):
        spark.sql(f"CREATE DATABASE {database} LOCATION '{output_dir}/{database}'")
    for name in SCHEMAS:
        spark.catalog.createTable(f"shop.{name}", f"{data_dir}/{name}.parquet")
    spark.range(1).toDF("order_id").write.saveAsTable("desk.notes")

    command = [
        "monitor_run",
        "catalog:shop",
        "--output-dir",
        "catalog:desk",
        "--as-of",
        "2024-02-14",
    ]
    main(command)
    main(
        [
            *command,
            "--own-center",
            "SÜD",
            "--home-countries",
            "de",
            "DEUTSCHLAND",
            "--box-phrases",
            "postfach",
        ]
    )
    names = [table.name for table in spark.catalog.listTables("desk")]
    assert {
        name: [row.order_id for row in spark.table(f"desk.{name}").collect()]
        for name in names
    } == {
        "alert_more_packages": [],
        "alert_unshipped": [],
        "alert_failed": [],
        "alert_in_house": [1],
        "alert_international": [2],
        "alert_po_box": [3],
        "notes": [0],
    }
    assert spark.table("desk.alert_failed").columns == schemas.COMPARISON.names


def test_follow_command_publishes_due_runs(spark, tables, output_dir):
    data_dir = tables(
        monitor_runs=[
            {"run_id": day, "as_of": f"2024-02-{day} 12:00"} for day in (14, 15, 16)
        ]
    )
    feed_file = Path(data_dir, "fulfillment_changes", "first.parquet")
    write_parquet(
        feed_file,
        schemas.FULFILLMENT_CHANGES,
        [change(1, 1, 1, "2024-02-10", tracking=None)],
    )
    main(
        [
            "follow",
            "monitor",
            data_dir,
            "--output-dir",
            output_dir,
            "--as-of",
            "2024-02-15T13:00",
        ]
    )
    assert sorted(
        row.run_id
        for row in spark.read.parquet(f"{output_dir}/monitor/alerts").collect()
    ) == [14, 15]


def test_output_dir_and_taken_at_are_required(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["upsert_order_headers", "somewhere"])
    assert "required: --output-dir, --taken-at" in capsys.readouterr().err


def test_every_job_is_listed_in_help_and_readme():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    help_text = build_parser().format_help()
    assert [
        name for name in JOBS if name not in help_text or f"`{name}`" not in readme
    ] == []

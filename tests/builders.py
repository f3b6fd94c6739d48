"""Builders for small test input tables. All names, addresses, emails and numbers are synthetic."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType, TimestampNTZType

from parcelwatch.sources import schemas

SCHEMAS = {
    "fulfillments": schemas.FULFILLMENTS,
    "order_headers": schemas.ORDER_HEADERS,
    "order_baseline": schemas.ORDER_BASELINE,
    "fulfillment_changes": schemas.FULFILLMENT_CHANGES,
    "order_exports": schemas.ORDER_EXPORTS,
    "distribution_centers": schemas.DISTRIBUTION_CENTERS,
    "monitor_runs": schemas.MONITOR_RUNS,
    "phrase_rules": schemas.PHRASE_RULES,
}

CENTERS = [
    {"distribution_center_id": "-1000", "dc": "North"},
    {"distribution_center_id": "-1001", "dc": "Süd"},
    {"distribution_center_id": "-1002", "dc": "Süd"},
    {"distribution_center_id": "3", "dc": "InHouse Stockroom"},
]


def line(
    order_id,
    tracking="A",
    created="2024-02-10",
    status="Complete",
    external="Accepted",
    **more,
) -> dict:
    return {
        "order_id": order_id,
        "tracking_number": tracking,
        "created_date_utc": created,
        "delivery_status": status,
        "external_fulfillment_status": external,
        "distribution_center_id": "-1000",
        **more,
    }


def header(order_id, country="US", address="12 Main St", **more) -> dict:
    return {
        "id": order_id,
        "shipping_country": country,
        "shipping_address_line1": address,
        **more,
    }


def saved(order_id, count, tracking="A", external="Accepted") -> dict:
    return {
        "order_id": order_id,
        "tracking_number_count": count,
        "tracking_number_list": tracking,
        "external_fulfillment_status_list": external,
    }


def change(change_id, order_id, seq, updated, received=None, **line_values) -> dict:
    timestamps = {"updated_date_utc": updated, "received_at": received or updated}
    return {
        "change_id": change_id,
        **line(order_id, fulfillment_seq=seq, **line_values),
        **timestamps,
    }


def export(export_id, order_id, exported_at, **header_values) -> dict:
    return {
        "export_id": export_id,
        "exported_at": exported_at,
        **header(order_id, **header_values),
    }


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are empty, except centers, which default to ``CENTERS``."""
    for name, schema in SCHEMAS.items():
        default_rows = CENTERS if name == "distribution_centers" else []
        write_parquet(
            data_dir / f"{name}.parquet", schema, rows.get(name, default_rows)
        )
    return str(data_dir)


def write_parquet(path: Path, schema: StructType, rows: list[dict]) -> None:
    """Write rows to a Parquet file, parsing any timestamps and decimals given as strings.

    Small row groups let Spark split the file across tasks.
    """
    parsers = {TimestampNTZType: datetime.fromisoformat, DecimalType: Decimal}

    def parse_value(name: str, value):
        return (
            parsers.get(type(schema[name].dataType), str)(value)
            if isinstance(value, str)
            else value
        )

    path.parent.mkdir(parents=True, exist_ok=True)
    records = [
        {name: parse_value(name, value) for name, value in row.items()} for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), path, row_group_size=500
    )

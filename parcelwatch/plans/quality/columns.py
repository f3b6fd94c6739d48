"""Validate the input tables against their declared schemas."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelwatch.operators import conforming
from parcelwatch.sources import schemas, tables
from parcelwatch.sources.sinks import publish

log = logging.getLogger(__name__)

# Maps each table to (documented storage schema, target schema with the types and widths its values should fit).
AUDITED_TABLES = {
    "fulfillments": (schemas.FULFILLMENTS, schemas.FULFILLMENTS),
    "order_headers": (schemas.ORDER_HEADERS, schemas.ORDER_HEADERS),
    "order_exports": (schemas.ORDER_EXPORTS, schemas.TYPED_EXPORTS),
}

SCHEMA_DRIFT = StructType(
    [
        *map(
            schemas.text,
            ("table_name", "column_name", "documented_type", "stored_type"),
        )
    ]
)


def audit_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count nulls, over-length strings and unparseable values in every input column, in one pass per table.

    Missing columns and type mismatches against the documented schema are logged and written to ``schema_drift``.
    """
    audits, drift = [], []
    for name, (documented_schema, target_schema) in AUDITED_TABLES.items():
        df = tables.scan_as_stored(spark, data_dir, name)
        drift += [
            {"table_name": name, **finding}
            for finding in conforming.detect_schema_drift(df, documented_schema)
        ]
        audits.append(
            conforming.audit_columns(df, target_schema).select(
                F.lit(name).alias("table_name"), "*"
            )
        )
    for finding in drift:
        log.warning("schema drift: %s", finding)
    publish(
        tables.constant_table(spark, drift, SCHEMA_DRIFT), output_dir, "schema_drift"
    )
    return reduce(DataFrame.unionByName, audits)

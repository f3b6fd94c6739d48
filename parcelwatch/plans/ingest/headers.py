"""Load raw text exports of order headers and upsert them into the stored headers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelwatch.functions.times import timestamp_literal
from parcelwatch.operators.changes import filter_newer_exports, upsert_headers
from parcelwatch.operators.conforming import conform_to_schema, conversion_report
from parcelwatch.settings import DEFAULT_AS_OF
from parcelwatch.sources import schemas, storage, tables
from parcelwatch.sources.ranges import get_id_ranges
from parcelwatch.sources.sinks import publish
from parcelwatch.sources.versioned import PatchedTable

UPSERTED_HEADERS = StructType([*schemas.TYPED_EXPORTS, schemas.text("action")])


def load_order_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the exports to their declared schema and write them, without failing on bad values or dropping rows.

    ``typed_exports_report`` counts the truncated, clamped and nulled values in each column.
    """
    root = storage.output_root(spark, output_dir)
    exports = tables.scan_exports(spark, data_dir)
    typed_exports = publish(
        conform_to_schema(exports, schemas.TYPED_EXPORTS, clip=True),
        root,
        "typed_exports",
    )
    publish(
        conversion_report(exports, schemas.TYPED_EXPORTS), root, "typed_exports_report"
    )
    return typed_exports


def upsert_order_headers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    taken_at: datetime = DEFAULT_AS_OF,
    reread: bool = False,
) -> DataFrame:
    """Upsert exports newer than the header snapshot time ``taken_at`` into the stored headers.

    The first run starts from ``order_headers``. Later runs read exports above the last processed ``export_id`` and
    rewrite only the affected id ranges; ``reread`` reprocesses all exports to pick up late arrivals with a lower
    ``export_id``. Each run writes a new version, so the previous one stays readable after a failure. Exports with a
    null ``id`` go to ``header_quarantine`` under the same version number.
    """
    root = storage.output_root(spark, output_dir)
    store = PatchedTable(spark, f"{root}/current_headers", UPSERTED_HEADERS, ["id"])
    version = store.next_version()
    exports = tables.scan_exports(spark, data_dir).filter(
        F.col("exported_at") > timestamp_literal(taken_at)
    )
    high_water_mark = None if reread else store.note(version - 1).get("last_export_id")
    if high_water_mark is not None:
        exports = exports.filter(F.col("export_id") > high_water_mark)
    publish(exports.filter("id IS NULL"), root, f"header_quarantine/version={version}")

    if version:
        existing_headers = store.latest(
            *get_id_ranges(exports.dropna(subset=["id"]), ["id"])
        ).drop("action")
        upserted = upsert_headers(
            existing_headers, filter_newer_exports(exports, existing_headers)
        )
    else:
        upserted = upsert_headers(tables.scan_orders(spark, data_dir), exports)
    (last_export_id,) = exports.agg(
        F.coalesce(F.max("export_id"), F.lit(high_water_mark))
    ).first()
    store.save(upserted, version, {"last_export_id": last_export_id})
    headers = store.read(version).unionByName(
        store.inherited().withColumn("action", F.lit("kept"))
    )
    return headers.select(*schemas.ORDER_HEADERS.names, "action")

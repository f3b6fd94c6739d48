"""Ingest warehouse CSV files that confirm changes to shipment lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelwatch.operators.csv_lines import parse_lines
from parcelwatch.sources import schemas, storage
from parcelwatch.sources.versioned import VersionedTable

LOADED_LINES = StructType([schemas.text("file_name"), *schemas.FULFILLMENTS])
REJECTED_LINES = StructType([schemas.text("file_name"), schemas.text("rejected_line")])

FILES_PER_BATCH = 10_000


def load_warehouse_files(
    spark: SparkSession,
    inbox: str,
    output_dir: str | None = None,
    *,
    file_name: Column | None = None,
    line_separator: str | None = None,
) -> DataFrame:
    """Incrementally load new files under ``inbox`` and quarantine malformed lines.

    The streaming checkpoint tracks processed files, so the job can be safely rerun on the same directory.
    Returns every line written so far with its ``verdict``, either ``loaded`` or ``rejected``.

    Args:
        file_name: Expression for a line's source file name. Defaults to the base name of its path.
        line_separator: The exact line delimiter. By default CR, LF and CRLF are all accepted.
    """
    root = storage.output_root(spark, output_dir)
    loaded_table = VersionedTable(spark, f"{root}/warehouse_lines", LOADED_LINES)
    quarantine_table = VersionedTable(
        spark, f"{root}/warehouse_quarantine", REJECTED_LINES
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(
            _drop_headers(batch).filter("line != ''"), schemas.FULFILLMENTS
        )
        records = parsed.selectExpr(
            "file_name", "record.*", "if(record IS NULL, line, NULL) AS rejected_line"
        )
        records.persist()
        try:
            for table, predicate in (
                (loaded_table, "rejected_line IS NULL"),
                (quarantine_table, "rejected_line IS NOT NULL"),
            ):
                if not table.has(batch_id):
                    table.save(records.filter(predicate), batch_id)
        finally:
            records.unpersist()

    reader = spark.readStream.options(
        maxFilesPerTrigger=FILES_PER_BATCH, maxFileAge=storage.UNLIMITED_FILE_AGE
    )
    lines = reader.text(inbox, lineSep=line_separator, recursiveFileLookup=True).select(
        (_decoded_file_name() if file_name is None else file_name).alias("file_name"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").alias("line"),
    )
    writer = lines.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", f"{root}/warehouse_checkpoint"
    )
    writer.trigger(availableNow=True).start().awaitTermination()

    loaded_lines = loaded_table.read(*loaded_table.versions()).withColumn(
        "verdict", F.lit("loaded")
    )
    rejected_lines = quarantine_table.read(*quarantine_table.versions()).withColumn(
        "verdict", F.lit("rejected")
    )
    all_lines = loaded_lines.unionByName(rejected_lines, allowMissingColumns=True)
    return all_lines.select(
        "file_name", "verdict", *schemas.FULFILLMENTS.names, "rejected_line"
    )


def _decoded_file_name() -> Column:
    """Decode the file name, preserving plus signs, which are literal in the URI that Spark reports."""
    return F.expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")


def _drop_headers(lines: DataFrame) -> DataFrame:
    """Drop each file's first line regardless of content. Relies on row ids being deterministic for a file scan."""
    indexed = lines.withColumn("row_id", F.monotonically_increasing_id())
    first_blocks = indexed.filter("file_block_start = 0")
    header_ids = (
        first_blocks.groupBy("file_path")
        .agg(F.min("row_id").alias("row_id"))
        .select("row_id")
    )
    # Safe to broadcast: one id per file, so at most FILES_PER_BATCH rows.
    return indexed.join(F.broadcast(header_ids), "row_id", "anti")

"""Apply the change feed to stored shipment lines and to the order rollup."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelwatch.operators import changes, cleaning, rollup
from parcelwatch.operators.changes import LINE_KEY
from parcelwatch.operators.order_view import MaterializedOrderView
from parcelwatch.sources import schemas, storage, tables
from parcelwatch.sources.incremental import BATCH_ID, IncrementalTable
from parcelwatch.sources.progress import HighWater
from parcelwatch.sources.ranges import BLOCK_KEY, id_range, get_id_ranges
from parcelwatch.sources.sinks import publish
from parcelwatch.sources.versioned import PatchedTable, VersionedTable

MERGED_LINES = StructType([*schemas.FULFILLMENTS, schemas.text("action")])

# Fixed timestamps, like the default as-of time, keep calls with default arguments deterministic.
DEFAULT_REFRESH_SINCE = datetime(2024, 2, 20, 12)
DEFAULT_HORIZON = datetime(2024, 1, 22)

_MICROSECOND = timedelta(microseconds=1)


def merge_fulfillment_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reread: bool = False,
) -> DataFrame:
    """Merge the change feed into the stored lines. Late or duplicate changes never overwrite newer data.

    The first run starts from ``fulfillments``. Later runs read the feed from the high-water mark, or in full with
    ``reread``, and rewrite only the id ranges containing changed rows. Each run writes a new version, so the previous
    one stays readable after a failure.
    """
    store = PatchedTable(
        spark,
        f"{storage.output_root(spark, output_dir)}/merged_lines",
        MERGED_LINES,
        LINE_KEY,
    )
    version = store.next_version()
    high_water_mark = HighWater() if reread else HighWater.noted(store, version - 1)
    feed = high_water_mark.unread(tables.scan_changes(spark, data_dir))
    if version:
        merge_preview = changes.merge_changes(
            store.latest(*get_id_ranges(feed, LINE_KEY)), feed
        )
        (changed_ranges,) = get_id_ranges(
            merge_preview.filter("action != 'kept'"), LINE_KEY
        )
        merged = changes.merge_changes(
            store.latest(changed_ranges),
            feed.filter(id_range(LINE_KEY).isin(changed_ranges)),
        )
    else:
        merged = changes.merge_changes(tables.scan_fulfillments(spark, data_dir), feed)
    store.save(merged, version, high_water_mark.after_reading(feed).note())
    return store.read(version).unionByName(
        store.inherited().withColumn("action", F.lit("kept"))
    )


def compact_change_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: datetime = DEFAULT_HORIZON,
) -> DataFrame:
    """Compact the feed by archiving changes that were both received and superseded before ``horizon``.

    From the horizon on, ``compacted_feed`` yields the same line states as the full feed. Later runs ingest new changes
    and append to ``change_archive``. Returns one row per change, with ``stored_in`` identifying its table.
    """
    root = storage.output_root(spark, output_dir)
    schema = schemas.FULFILLMENT_CHANGES
    feed, archive = (
        VersionedTable(spark, f"{root}/{name}", schema)
        for name in ("compacted_feed", "change_archive")
    )
    version = feed.next_version()
    # The feed commit is authoritative: a run that failed right after it left a fully staged archive version to commit.
    if archive.next_version() < version:
        archive.commit(version - 1)

    high_water_mark = HighWater.noted(feed, version - 1)
    new_changes = high_water_mark.unread(tables.scan_changes(spark, data_dir))
    recently_archived = changes.received_from(
        archive.read(*archive.versions()), high_water_mark.moment
    )
    current = feed.latest().unionByName(
        new_changes.join(recently_archived, "change_id", "anti")
    )
    old = changes.received_through(current, horizon - _MICROSECOND)
    recent = changes.received_from(current, horizon)
    compacted = feed.stage(
        changes.latest_changes(old).unionByName(recent.distinct()), version
    )
    archive.stage(
        old.dropDuplicates(["change_id"]).join(compacted, "change_id", "anti"), version
    )
    feed.commit(version, high_water_mark.after_reading(new_changes).note())
    archive.commit(version)
    all_archived = archive.read(*archive.versions()).withColumn(
        "stored_in", F.lit("archive")
    )
    return compacted.withColumn("stored_in", F.lit("feed")).unionByName(all_archived)


def line_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each line with its validity interval (SCD Type 2), for point-in-time lookups."""
    return publish(
        changes.build_line_history(tables.scan_changes(spark, data_dir)),
        output_dir,
        "line_history",
    )


def incremental_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = DEFAULT_REFRESH_SINCE,
) -> DataFrame:
    """Incrementally refresh the stored rollup for orders with changes received after ``since``.

    Changes between the high-water mark and ``since`` are applied first, so a skipped day loses no data. Returns the
    full rollup; ``refreshed`` marks the orders with a change after ``since``.
    """
    root = f"{storage.output_root(spark, output_dir)}/incremental_rollup"
    feed = tables.scan_changes(spark, data_dir)
    centers = tables.scan_centers(spark, data_dir)
    lines = IncrementalTable(
        spark, f"{root}/lines", schemas.CURRENT_LINES, changes.latest_changes, LINE_KEY
    )

    def preaggregate(current_lines: DataFrame) -> DataFrame:
        return rollup.preaggregate_lines(
            cleaning.clean_lines(current_lines, centers), BLOCK_KEY
        )

    view = MaterializedOrderView(
        spark,
        f"{root}/orders",
        schemas.ROLLUP,
        lines,
        preaggregate,
        rollup.rollup_condensed,
    )

    def apply_changes(new_changes: DataFrame) -> None:
        high_water_mark = lines.high_water().after_reading(new_changes)
        lines.append(
            changes.latest_changes(new_changes), lines.last_batch() + 1, high_water_mark
        )
        view.refresh()

    view.refresh()
    backlog = changes.received_through(lines.high_water().unread(feed), since)
    if not backlog.isEmpty():
        apply_changes(backlog)
    apply_changes(changes.received_after(feed, since))
    return view.read().select(
        *schemas.ROLLUP.names,
        (F.col(BATCH_ID) == lines.last_batch()).alias("refreshed"),
    )

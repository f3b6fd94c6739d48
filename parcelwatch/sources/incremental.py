"""Incremental tables. Each batch writes only its own rows and can prune reads to the id ranges it needs."""

from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelwatch.sources import schemas
from parcelwatch.sources.progress import HighWater
from parcelwatch.sources.versioned import VersionedTable

BATCH_ID = "batch_id"

# Number of parts in one tier that are compacted into one part of the next, so a row is rewritten only once per tier.
PARTS_PER_MERGE = 16
_TIERS = ("batches", "merged1", "merged2", "merged3")


class IncrementalTable:
    """A merge-on-read table with tiered compaction, to which each batch appends one part.

    Every stored row includes its ``batch_id``. ``merge`` reduces stored rows to fewer rows with the same schema,
    and must give the same result whether applied in one pass or in stages. Without ``merge`` the table is
    append-only, and no row is ever rewritten. A part superseded by a higher tier is never read and can be deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        ranged_by: Sequence[str] = (),
    ) -> None:
        stored_schema = StructType([*schema, schemas.bigint(BATCH_ID)])
        self._tiers = [
            VersionedTable(spark, f"{path}/{tier}", stored_schema, ranged_by)
            for tier in _TIERS
        ]
        self.batches = self._tiers[0]
        self.merge = merge

    def versions(self) -> list[int]:
        """Return the distinct ending batch ids of the stored parts across all tiers, in ascending order."""
        return sorted({version for tier in self._tiers for version in tier.versions()})

    def last_batch(self) -> int:
        return max(self.versions(), default=-1)

    def high_water(self) -> HighWater:
        """Return the maximum high-water mark across all batches, breaking ties by the latest batch."""
        marks = [
            HighWater.noted(tier, v)
            for tier, versions in self._live_parts().items()
            for v in versions
        ]
        return max(reversed(marks), default=HighWater())

    def append(
        self, rows: DataFrame, batch_id: int, high_water_mark: HighWater = HighWater()
    ) -> None:
        """Append a batch idempotently. The write is skipped unless ``batch_id`` exceeds every stored batch id.

        Compaction runs before the new part is written, so the latest batch can always be read from ``batches``.
        """
        if batch_id <= self.last_batch():
            # A replayed micro-batch must still be fully consumed, or the stream's state store is not committed.
            rows.write.format("noop").mode("append").save()
            return
        if self.merge:
            self._merge_full_tiers()
        self.batches.save(
            rows.withColumn(BATCH_ID, F.lit(batch_id)), batch_id, high_water_mark.note()
        )

    def read(self, ranges: Collection[int] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given id ranges."""
        return (
            self.merge(self.unmerged(ranges)) if self.merge else self.unmerged(ranges)
        )

    def unmerged(
        self, ranges: Collection[int] | None = None, past: datetime | None = None
    ) -> DataFrame:
        """Read the stored rows without merging, so that callers can filter them first.

        Args:
            ranges: Read only these id ranges.
            past: Read only the parts whose high-water mark is after this timestamp.
        """
        parts = []
        for tier, versions in self._live_parts().items():
            if selected_versions := [
                v
                for v in versions
                if past is None or HighWater.noted(tier, v).moment > past
            ]:
                parts.append(tier.read(*selected_versions, ranges=ranges))
        return reduce(DataFrame.unionByName, parts) if parts else self.batches.read()

    def _merge_full_tiers(self) -> None:
        for tier, next_tier in pairwise(self._tiers):
            versions = self._live_parts()[tier]
            if len(versions) < PARTS_PER_MERGE:
                return
            high_water_mark = max(
                HighWater.noted(tier, version) for version in reversed(versions)
            )
            next_tier.save(
                self.merge(tier.read(*versions)), versions[-1], high_water_mark.note()
            )

    def _live_parts(self) -> dict[VersionedTable, list[int]]:
        """Return active versions by tier. A part supersedes lower-tier parts up to its version (its last batch id)."""
        active_versions, superseded_up_to = {}, -1
        for tier in reversed(self._tiers):
            active_versions[tier] = [
                version for version in tier.versions() if version > superseded_up_to
            ]
            superseded_up_to = max(active_versions[tier], default=superseded_up_to)
        return active_versions


def keep_latest_batch(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``merge`` function that keeps, for each key, all rows from the latest batch containing that key."""

    def merge(rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(F.desc(BATCH_ID))
        return (
            rows.withColumn("_age", F.rank().over(window))
            .filter("_age = 1")
            .drop("_age")
        )

    return merge

"""Versioned Parquet tables that update state by writing new immutable versions."""

import json
import re
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelwatch.sources import storage
from parcelwatch.sources.ranges import ID_RANGE, id_range
from parcelwatch.sources.tables import empty_table

_COMMIT_MARKER = "_COMMITTED"
_METADATA_FILE = "_note.json"
_COMMITTED_VERSION = re.compile(rf"/version=(-?\d+)/{_COMMIT_MARKER}$")


class VersionExistsError(RuntimeError):
    """Raised on an attempt to overwrite a committed version."""


class VersionedTable:
    """A Parquet table with one directory per version. Only versions with a commit marker are visible to readers.

    Writes have two phases, ``stage`` and ``commit``. A failure before the commit leaves a directory that readers
    ignore and the next attempt overwrites. Committed versions are immutable. Concurrent writers are not supported.

    If ``ranged_by`` is set, each version is range-partitioned by those id columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        ranged_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.ranged_by = ranged_by

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        markers = storage.glob_paths(
            self.spark, f"{self.path}/version=*/{_COMMIT_MARKER}"
        )
        return sorted(int(_COMMITTED_VERSION.search(marker)[1]) for marker in markers)

    def has(self, version: int) -> bool:
        return storage.exists(self.spark, f"{self._folder(version)}/{_COMMIT_MARKER}")

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def latest(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        return self.read(*self.versions()[-1:])

    def read(self, *versions: int, ranges: Collection[int] | None = None) -> DataFrame:
        """Read the given committed versions, pruning partitions to ``ranges`` if provided."""
        for version in versions:
            if not self.has(version):
                raise LookupError(f"{self.path} has no committed version {version}")
        if ranges is None:
            return self._scan(map(self._folder, versions))
        partitions = {
            version: self._ranges(version).intersection(ranges) for version in versions
        }
        return self._scan(
            self._folder(version, range_id)
            for version in versions
            for range_id in partitions[version]
        )

    def note(self, version: int) -> dict:
        """Return the metadata committed with a version, such as the job's high-water mark."""
        location = f"{self._folder(version)}/{_METADATA_FILE}"
        return (
            json.loads(storage.read_bytes(self.spark, location))
            if storage.exists(self.spark, location)
            else {}
        )

    def stage(self, df: DataFrame, version: int) -> DataFrame:
        """Write a version without committing it and return a DataFrame over the staged files."""
        self._write(df, version)
        return self._scan([self._folder(version)])

    def commit(self, version: int, metadata: dict | None = None) -> None:
        if metadata:
            storage.write_bytes(
                self.spark,
                f"{self._folder(version)}/{_METADATA_FILE}",
                json.dumps(metadata).encode(),
            )
        storage.create_marker(self.spark, f"{self._folder(version)}/{_COMMIT_MARKER}")

    def save(
        self, df: DataFrame, version: int | None = None, metadata: dict | None = None
    ) -> int:
        """Stage and commit a version (the next one by default) and return its number."""
        version = self.next_version() if version is None else version
        self._write(df, version)
        self.commit(version, metadata)
        return version

    def _write(self, df: DataFrame, version: int) -> None:
        if self.has(version):
            raise VersionExistsError(f"{self.path} already has version {version}")
        df = df.select(self.schema.names).to(self.schema)
        writer = df.write
        if self.ranged_by:
            with_range_df = df.withColumn(ID_RANGE, id_range(self.ranged_by))
            writer = with_range_df.hint("rebalance", ID_RANGE).write.partitionBy(
                ID_RANGE
            )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self._folder(version)
        )

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        if not (paths := list(paths)):
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _ranges(self, version: int) -> set[int]:
        partition_paths = storage.glob_paths(
            self.spark, f"{self._folder(version)}/{ID_RANGE}=*"
        )
        return {int(path.rpartition("=")[2]) for path in partition_paths}

    def _folder(self, version: int, range_id: int | None = None) -> str:
        return f"{self.path}/version={version}" + (
            "" if range_id is None else f"/{ID_RANGE}={range_id}"
        )


class PatchedTable(VersionedTable):
    """A range-partitioned, copy-on-write table.

    Each version stores only the partitions it replaces. Its metadata maps every range to the version that stores it.
    """

    def commit(self, version: int, metadata: dict | None = None) -> None:
        version_by_range = self._homes() | dict.fromkeys(self._ranges(version), version)
        super().commit(version, {**(metadata or {}), "ranges": version_by_range})

    def latest(self, ranges: Collection[int] | None = None) -> DataFrame:
        """Read the latest snapshot, pruning partitions to ``ranges`` if provided."""
        version_by_range = self._homes()
        selected_ranges = (
            version_by_range.keys()
            if ranges is None
            else version_by_range.keys() & ranges
        )
        return self._scan(
            self._folder(version_by_range[range_id], range_id)
            for range_id in selected_ranges
        )

    def inherited(self) -> DataFrame:
        """Read the partitions that the latest version did not rewrite."""
        latest_version = self.next_version() - 1
        return self._scan(
            self._folder(version, range_id)
            for range_id, version in self._homes().items()
            if version != latest_version
        )

    def _homes(self) -> dict[int, int]:
        return {
            int(range_id): version
            for range_id, version in self.note(self.next_version() - 1)
            .get("ranges", {})
            .items()
        }

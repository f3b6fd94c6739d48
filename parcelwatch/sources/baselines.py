"""Storage for the baseline, a snapshot of every order as of the previous run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelwatch.functions.lines import valid_tracking_number
from parcelwatch.sources import schemas, sinks, storage, tables
from parcelwatch.sources.versioned import VersionedTable

SAVED_PACKAGES = StructType(
    [schemas.bigint("order_id"), schemas.text("tracking_number")]
)


class BaselineStore(VersionedTable):
    """Versioned rollups. Tracking lists may be truncated, so each version also saves valid tracking numbers as rows."""

    def stage_with_packages(
        self, orders: DataFrame, lines: DataFrame, version: int
    ) -> DataFrame:
        """Stage an order rollup together with the packages from its lines. A single commit publishes both."""
        staged = self.stage(orders, version)
        packages = lines.select(
            "order_id", valid_tracking_number().alias("tracking_number")
        ).dropna()
        sinks.replace_table(packages, self._packages_folder(version))
        return staged

    def latest_packages(self) -> DataFrame | None:
        """Return the latest baseline's packages, including duplicates; None if it or its package table is missing."""
        path = self._packages_folder(self.next_version() - 1)
        return (
            sinks.read_table(self.spark, path, SAVED_PACKAGES)
            if storage.exists(self.spark, path)
            else None
        )

    def _packages_folder(self, version: int) -> str:
        """Return the packages path. The underscore prefix hides it from version readers, and restaging clears it."""
        return f"{self._folder(version)}/_saved_with/packages"


def get_baseline_store(spark: SparkSession, state_dir: str | None) -> BaselineStore:
    """Return the baseline store for a state directory."""
    return BaselineStore(
        spark,
        f"{storage.output_root(spark, state_dir)}/baseline",
        schemas.SAVED_BASELINE,
    )


def read_baseline(
    spark: SparkSession, data_dir: str, state_dir: str | None
) -> DataFrame:
    """Read the latest saved baseline, falling back to the ``order_baseline`` table and then to an empty DataFrame."""
    if state_dir and (store := get_baseline_store(spark, state_dir)).versions():
        return store.latest()
    return tables.scan_baseline(spark, data_dir)

"""The change cycle: compare with the saved baseline, publish the alerts, and only then commit the next baseline.

If a cycle fails before the commit, the previous baseline stays current and a retry raises the same alerts.
"""

from collections.abc import Iterable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelwatch.functions.lines import has_failure_status
from parcelwatch.operators import rollup
from parcelwatch.operators.changes import get_lines_as_of
from parcelwatch.operators.cleaning import drop_canceled
from parcelwatch.operators.comparison import compare_to_baseline
from parcelwatch.operators.conforming import extend_schema
from parcelwatch.operators.detectors import CYCLE_DETECTORS, Run, generate_alerts
from parcelwatch.plans import inputs
from parcelwatch.plans.monitor.publishing import publish_alerts
from parcelwatch.settings import DEFAULT_SETTINGS, Settings
from parcelwatch.sources import schemas, sinks, storage, tables
from parcelwatch.sources.baselines import (
    BaselineStore,
    get_baseline_store,
    read_baseline,
)
from parcelwatch.sources.versioned import VersionedTable, VersionExistsError

DAILY_ALERTS = StructType([schemas.day("run_day"), *schemas.DATED_ALERT])


def seed_baseline(lines: DataFrame, store: BaselineStore) -> int:
    """Save the order rollup of the cleaned lines as the initial baseline."""
    _require_empty_store(store)
    return advance_baseline(lines, store)


def import_baseline(baseline: DataFrame, store: BaselineStore) -> int:
    """Seed the store from a plain ``order_baseline`` table, filling missing columns with null."""
    _require_empty_store(store)
    orders = baseline.dropDuplicates(["order_id"])
    flagged = orders.withColumn(
        "has_failure", has_failure_status("external_fulfillment_status_list")
    )
    return store.save(extend_schema(flagged, store.schema))


def advance_baseline(lines: DataFrame, store: BaselineStore) -> int:
    """Save the order rollup of the cleaned lines as the next baseline. Orders absent from ``lines`` are dropped."""
    version = store.next_version()
    store.stage_with_packages(rollup.rollup_orders(lines), lines, version)
    store.commit(version)
    return version


def baseline_seed(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Initialize the store by saving the current state of every order as the first baseline."""
    store = get_baseline_store(spark, state_dir)
    version = seed_baseline(inputs.clean_lines(spark, data_dir), store)
    return _read_with_version(store, version, schemas.ROLLUP.names)


def baseline_advance(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Save the current orders as the next baseline, and return both the previous and the new version.

    An empty store is seeded from the ``order_baseline`` table. The lines are reread, so packages that no run has
    processed yet never raise an alert; to advance after a run, use that run's ``save_baseline`` option.
    """
    store = get_baseline_store(spark, state_dir)
    versions = store.versions()
    old_version = (
        versions[-1]
        if versions
        else import_baseline(tables.scan_baseline(spark, data_dir), store)
    )
    new_version = advance_baseline(inputs.clean_lines(spark, data_dir), store)
    columns = schemas.ORDER_BASELINE.names
    return _read_with_version(store, old_version, columns).unionByName(
        _read_with_version(store, new_version, columns)
    )


def change_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish alerts against the saved baseline (more packages, unshipped, newly failed), then advance it.

    Does not read headers. State is stored in ``state_dir``, falling back to ``settings.state_dir`` and then
    ``output_dir``. The first cycle in a location compares with the ``order_baseline`` table, if it exists.
    """
    state_dir = state_dir or settings.state_dir or output_dir
    store = get_baseline_store(spark, state_dir)
    baseline = read_baseline(spark, data_dir, state_dir)
    version = store.next_version()
    lines = inputs.clean_lines(spark, data_dir)
    # The staged rollup serves as the cycle's working copy; it becomes the baseline only on commit.
    orders = store.stage_with_packages(
        rollup.rollup_orders(lines, thin_empty_slots=True), lines, version
    )
    alerts = generate_alerts(
        compare_to_baseline(orders, baseline), CYCLE_DETECTORS, Run.of(settings)
    )
    path = f"{storage.output_root(spark, output_dir)}/cycle_alerts"
    published = publish_alerts(alerts, CYCLE_DETECTORS, schemas.CYCLE_COMPARISON, path)
    store.commit(version)
    return published


class DailyCycles:
    """Run one change cycle per day on the change feed, with alerts partitioned by ``run_day``.

    Baselines are versioned by date, so a day is complete exactly when its baseline is committed. Scheduler reruns are
    therefore idempotent: a completed day is skipped, and an interrupted day overwrites only its own partition.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        root = storage.output_root(spark, output_dir)
        self.spark = spark
        self.alerts_path = f"{root}/daily_alerts"
        self.baselines = VersionedTable(
            spark, f"{root}/daily_baseline", schemas.ORDER_FACTS
        )

    def run(self, changes: DataFrame, settings: Settings) -> None:
        """Run the cycle for ``settings.run_day`` unless it is already committed."""
        if not self.baselines.has(self._version(settings)):
            self.baselines.commit(self.publish(changes, settings))

    def catch_up(self, changes: DataFrame, settings: Settings, days: int) -> None:
        """Run the cycles for the last ``days`` days in order, ending with ``settings.run_day``."""
        for days_ago in reversed(range(days)):
            self.run(
                changes,
                replace(settings, as_of=settings.as_of - timedelta(days=days_ago)),
            )

    def publish(self, changes: DataFrame, settings: Settings) -> int:
        """Stage the day's baseline, publish its alerts, and return the version without committing it."""
        version = self._version(settings)
        if version < self.baselines.next_version():
            raise VersionExistsError(
                f"the baseline has already advanced to {settings.run_day} or beyond"
            )
        lines = drop_canceled(get_lines_as_of(changes, settings.as_of))
        orders = self.baselines.stage(rollup.aggregate_order_facts(lines), version)
        alerts = generate_alerts(
            compare_to_baseline(orders, self.baselines.latest()),
            CYCLE_DETECTORS,
            Run.of(settings),
        )
        partition_path = f"{self.alerts_path}/run_day={settings.run_day.isoformat()}"
        sinks.replace_table(
            alerts.select(schemas.DATED_ALERT.names),
            partition_path,
            partition_by=["detector"],
        )
        return version

    def alerts(self) -> DataFrame:
        """Read the stored alerts for all days."""
        return sinks.read_table(self.spark, self.alerts_path, DAILY_ALERTS)

    @staticmethod
    def _version(settings: Settings) -> int:
        return int(settings.run_day.strftime("%Y%m%d"))


def daily_change_cycles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = 3,
) -> DataFrame:
    """Run any pending daily cycles for the last ``days`` days, and return all stored alerts."""
    cycles = DailyCycles(spark, output_dir)
    cycles.catch_up(tables.scan_changes(spark, data_dir), settings, days)
    return cycles.alerts()


def change_cycle_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Test recovery in a new location by running three daily cycles and interrupting the second before its commit.

    Run it once on the storage that will hold the state. The alerts must equal those of ``daily_change_cycles``.
    """
    root = storage.output_root(spark, output_dir)
    changes = tables.scan_changes(spark, data_dir)
    first_day, second_day = (
        replace(settings, as_of=settings.as_of - timedelta(days=days))
        for days in (2, 1)
    )
    interrupted = DailyCycles(spark, root)
    interrupted.run(changes, first_day)
    interrupted.publish(changes, second_day)
    restarted = DailyCycles(spark, root)
    restarted.catch_up(changes, settings, days=3)
    return restarted.alerts()


def _require_empty_store(store: BaselineStore) -> None:
    """Raise if the store is already initialized, since reseeding would suppress pending alerts."""
    if store.versions():
        raise VersionExistsError(f"{store.path} is already set up")


def _read_with_version(
    store: VersionedTable, version: int, columns: Iterable[str]
) -> DataFrame:
    return store.read(version).select(
        F.lit(version).cast("bigint").alias("baseline_version"), *columns
    )

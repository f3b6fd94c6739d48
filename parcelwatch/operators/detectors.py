"""Rules that decide which orders need an alert.

A detector has a name, an audience and a predicate on an order's row. The batch run, change cycle, backfill, stream
and what-if reports all evaluate the same predicates. A predicate that evaluates to null does not fire.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from enum import Enum
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwatch.functions.headers import is_international, is_po_box
from parcelwatch.functions.times import overdue, within_days
from parcelwatch.settings import Settings

CUSTOMER = "customer"
STAFF = "staff"


class RequiredInput(Enum):
    """The minimum input needed to evaluate a detector's predicate."""

    LINES = "an order's first day, tracking count and flags"
    BASELINE = "those, and their values at the earlier run"
    HEADER = "one raw header"
    COMPARISON = "any column of the full comparison"


@dataclass(frozen=True)
class Run:
    """Evaluation context for detectors. The run date and periods are columns, so one job can cover many runs."""

    settings: Settings
    day: Column
    lookback_days: Column
    warning_days: Column

    @classmethod
    def of(cls, settings: Settings, **overrides: Column) -> "Run":
        """Build a run from ``settings``, applying any ``overrides`` to the run date or periods."""
        day = F.expr(f"DATE '{settings.run_day.isoformat()}'")
        return replace(
            cls(
                settings,
                day,
                F.lit(settings.lookback_days),
                F.lit(settings.warning_days),
            ),
            **overrides,
        )

    def in_lookback(self, day: Column) -> Column:
        return within_days(day, self.day, self.lookback_days)

    def in_warning_period(self, day: Column) -> Column:
        return within_days(day, self.day, self.warning_days)

    def is_overdue(self, day: Column) -> Column:
        """Check whether an order created on ``day`` is overdue to ship but still within the lookback period."""
        return overdue(day, self.day, self.warning_days) & self.in_lookback(day)


@dataclass(frozen=True)
class Detector:
    """The rule for one alert type.

    ``evidence`` (the required input) and ``max_age_days`` (the maximum order age at which the rule can fire) let
    jobs skip work. Their defaults are safe for any predicate.
    """

    name: str
    audience: str
    test: Callable[[Run], Column]
    evidence: RequiredInput = RequiredInput.COMPARISON
    max_age_days: Callable[[Settings], int] | None = None


def _order_created_date() -> Column:
    return F.col("created_date_utc_min")


def _has_new_package(run: Run) -> Column:
    count_increased = F.expr(
        "tracking_number_count_existing >= 1 AND tracking_number_count > tracking_number_count_existing"
    )
    return count_increased & run.in_lookback(_order_created_date())


def _is_unshipped(run: Run) -> Column:
    return F.expr("tracking_number_count = 0") & run.is_overdue(_order_created_date())


def _is_failed(run: Run) -> Column:
    return F.col("has_failure") & run.in_warning_period(_order_created_date())


def _is_newly_failed(run: Run) -> Column:
    return _is_failed(run) & ~F.col("had_failure")


MORE_PACKAGES = Detector(
    "more_packages",
    CUSTOMER,
    _has_new_package,
    RequiredInput.BASELINE,
    attrgetter("lookback_days"),
)
UNSHIPPED = Detector(
    "unshipped", STAFF, _is_unshipped, RequiredInput.LINES, attrgetter("lookback_days")
)
FAILED = Detector(
    "failed", STAFF, _is_failed, RequiredInput.LINES, attrgetter("warning_days")
)
NEWLY_FAILED = Detector(
    "newly_failed",
    STAFF,
    _is_newly_failed,
    RequiredInput.BASELINE,
    attrgetter("warning_days"),
)
INTERNATIONAL = Detector(
    "international",
    STAFF,
    lambda run: is_international(run.settings),
    RequiredInput.HEADER,
)
PO_BOX = Detector(
    "po_box", STAFF, lambda run: is_po_box(run.settings), RequiredInput.HEADER
)
IN_HOUSE = Detector(
    "in_house", STAFF, lambda run: F.col("has_in_house"), RequiredInput.LINES
)

MONITOR_DETECTORS = (MORE_PACKAGES, UNSHIPPED, FAILED, IN_HOUSE, INTERNATIONAL, PO_BOX)
CYCLE_DETECTORS = (MORE_PACKAGES, UNSHIPPED, NEWLY_FAILED)


def detect(comparison: DataFrame, detector: Detector, settings: Settings) -> DataFrame:
    """Return the rows on which ``detector`` fires."""
    return comparison.filter(detector.test(Run.of(settings)))


def generate_alerts(
    comparison: DataFrame, detectors: Sequence[Detector], run: Run
) -> DataFrame:
    """Emit each row once per matching detector, named in ``detector``. All predicates are evaluated in one pass."""
    matched_detectors = matching_names(
        {detector.name: detector.test(run) for detector in detectors}
    )
    return comparison.select(F.explode(matched_detectors).alias("detector"), "*")


def matching_names(predicates: Mapping[str, Column]) -> Column:
    """Return an array of the names whose predicate is true."""
    return F.array_remove(
        F.array(
            *(
                F.when(predicate, name).otherwise("")
                for name, predicate in predicates.items()
            )
        ),
        "",
    )


def get_earliest_order_date(
    detectors: Sequence[Detector], settings: Settings
) -> date | None:
    """Return the earliest order creation date that can trigger a detector, or None if any has no age limit."""
    if not all(detector.max_age_days for detector in detectors):
        return None
    return settings.run_day - timedelta(days=max_age_days(detectors, settings))


def max_age_days(detectors: Sequence[Detector], settings: Settings) -> int:
    """Return the maximum order age at which any of the detectors can fire. Each must have an age limit."""
    return max(detector.max_age_days(settings) for detector in detectors)

"""Date and time arithmetic on naive UTC timestamps, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelwatch.settings import to_naive_utc

SECONDS_PER_HOUR = 3600

# Days added to the warning period to allow for the preceding weekend, indexed by run weekday (Monday to Friday).
WEEKEND_GRACE_DAYS = (2, 3, 0, 0, 0)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. Avoids ``lit``, which would apply the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(timestamp).isoformat(sep=' ')}'")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def hours_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end).cast("double") / SECONDS_PER_HOUR


def hours(num_hours: int) -> Column:
    return F.expr(f"INTERVAL {num_hours} HOURS")


def floor_to_hours(timestamp: Column, step: int = 1) -> Column:
    """Round down to a multiple of ``step`` hours since midnight."""
    hour = F.hour(timestamp)
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=hour - hour % step
    )


def day_of(column: str) -> Column:
    return F.col(column).cast("date")


def week_start(column: str) -> Column:
    """Return the Monday on or before the column's date."""
    day = day_of(column)
    return F.date_sub(day, F.weekday(day))


def within_days(event_date: Column, run_date: Column, lookback_days: Column) -> Column:
    """Return whether ``event_date`` is at most ``lookback_days`` before ``run_date``. Future dates also match."""
    return event_date >= F.date_sub(run_date, lookback_days)


def overdue(created_date: Column, run_date: Column, warning_days: Column) -> Column:
    """Return whether an item created on ``created_date`` was due to ship by ``run_date``. Never true on weekends."""
    grace_days = F.get(F.lit(list(WEEKEND_GRACE_DAYS)), F.weekday(run_date))
    return F.datediff(run_date, created_date) >= warning_days + grace_days

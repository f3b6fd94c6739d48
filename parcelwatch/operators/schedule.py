"""The monitor's run schedule and point-in-time order state for each run."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from parcelwatch.functions.arrays import array_literal, count_less_than
from parcelwatch.functions.lines import (
    is_active,
    has_tracking_number,
    has_failure_status,
)
from parcelwatch.functions.times import day_of
from parcelwatch.operators.changes import CHANGE_ORDER, LINE_KEY, received_through
from parcelwatch.operators.comparison import compare_to_baseline
from parcelwatch.operators.ordered import BucketedWindow, max_before, next_row
from parcelwatch.sources.ranges import with_line_block
from parcelwatch.sources.schemas import MONITOR_RUNS

# The schedule is configuration and is embedded in the query plan as a literal. This allows a decade of hourly runs.
MAX_RUNS = 100_000


@dataclass(frozen=True, order=True)
class ScheduledRun:
    as_of: datetime
    run_id: int


def read_schedule(runs: DataFrame) -> list[ScheduledRun]:
    """Collect the scheduled runs in chronological order."""
    rows = runs.take(MAX_RUNS + 1)
    if len(rows) > MAX_RUNS:
        raise ValueError(
            f"the schedule has over {MAX_RUNS} runs; archive the older ones"
        )
    return sorted(ScheduledRun(row.as_of, row.run_id) for row in rows)


def build_order_spans(
    changes: DataFrame,
    schedule: Sequence[ScheduledRun],
    group_keys: Sequence[str] = ("order_id",),
) -> DataFrame:
    """Aggregate line facts per order and span of runs, from ``run_no`` through ``last_run_no``.

    Spans allow the change feed to be scanned once instead of once per run. Each line is reduced to the spans in which
    it is unchanged, then lines with the same span are aggregated, so an order has at most one row per span.

    Args:
        group_keys: The order id, or ``BLOCK_KEY`` to aggregate each block of an order's lines separately.
    """
    return (
        with_line_block(_build_line_spans(changes, schedule))
        .select(*group_keys, "run_no", "last_run_no", "line.*")
        .groupBy(*group_keys, "run_no", "last_run_no")
        .agg(*_fact_aggregates())
    )


def build_order_states(
    spans: DataFrame, schedule: Sequence[ScheduledRun], max_age_days: int
) -> DataFrame:
    """Build each order's state per run, from its first appearance through the run in which it permanently expires.

    Returns ``run_no`` (the run's index in the schedule), ``run_id``, ``as_of`` and the columns of
    ``rollup.aggregate_order_facts``, which are null while the order has no active lines.
    """
    run_dates = array_literal([run.as_of.date() for run in schedule], DateType())
    expiry_run_no = count_less_than(
        run_dates, len(schedule), F.date_add("created_date_utc_min", max_age_days + 1)
    )
    # An order expires permanently once all its lines exceed the maximum age, or one that lasts to the final run does.
    final_span_expiry = F.when(
        _is_final_span(schedule) & F.isnotnull("created_date_utc_min"),
        F.greatest("run_no", expiry_run_no),
    )
    order_window = Window.partitionBy("order_id")
    spans = (
        spans.withColumn(
            "end",
            F.least(
                F.max(expiry_run_no).over(order_window),
                F.min(final_span_expiry).over(order_window),
            ),
        )
        .filter("end > 0 AND run_no <= end")
        .withColumn("last_run_no", F.least("last_run_no", "end"))
    )
    runs = array_literal([vars(run) for run in schedule], MONITOR_RUNS)
    return (
        spans.withColumn("run_no", F.explode(F.sequence("run_no", "last_run_no")))
        .groupBy("order_id", "run_no")
        .agg(*_fact_aggregates())
        .withColumns({name: F.get(runs, "run_no")[name] for name in MONITOR_RUNS.names})
    )


def filter_final_spans(spans: DataFrame, schedule: Sequence[ScheduledRun]) -> DataFrame:
    """Return the spans that include the last run."""
    return spans.filter(_is_final_span(schedule))


def build_constant_spans(
    facts: DataFrame, schedule: Sequence[ScheduledRun]
) -> DataFrame:
    """Convert facts to spans that cover the entire schedule."""
    return facts.withColumns(
        {"run_no": F.lit(0), "last_run_no": F.lit(len(schedule) - 1)}
    )


def merge_facts(facts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates per order or block. Facts are null for groups with no active lines."""
    return facts.groupBy(*group_keys).agg(*_fact_aggregates())


def with_previous_run(
    states: DataFrame, baseline: DataFrame | None = None
) -> DataFrame:
    """Add the previous run's values as ``compare_to_baseline`` would, using ``baseline`` for the first run."""
    lag_sources = {
        "tracking_number_count_existing": "tracking_number_count",
        "had_failure": "has_failure",
    }
    lag_columns = {
        name: F.lag(source).over(order_runs_window())
        for name, source in lag_sources.items()
    }
    if baseline is None:
        return states.withColumns(lag_columns)
    return compare_to_baseline(states, baseline).withColumns(
        {
            name: F.when(F.col("run_no") > 0, value).otherwise(F.col(name))
            for name, value in lag_columns.items()
        }
    )


def order_runs_window() -> WindowSpec:
    """Return a window for ``build_order_states`` output. Partitions have one row per run regardless of order size."""
    return Window.partitionBy("order_id").orderBy("run_no")


def _build_line_spans(
    changes: DataFrame, schedule: Sequence[ScheduledRun]
) -> DataFrame:
    """Return each line's states, valid from the first run that includes a change through the run before the next."""
    run_times = array_literal(
        [run.as_of for run in schedule], MONITOR_RUNS["as_of"].dataType
    )
    received = (
        received_through(changes, schedule[-1].as_of) if schedule else changes.limit(0)
    )
    received = received.select(
        *LINE_KEY,
        count_less_than(run_times, len(schedule), F.col("received_at")).alias("run_no"),
        F.struct(*CHANGE_ORDER, _live_line_facts().alias("line")).alias("change"),
    )
    line_window = BucketedWindow(LINE_KEY, ["run_no"], like=received)
    latest_per_run = line_window.collapse(
        received, ["run_no"], F.max("change").alias("change")
    )
    return line_window.measure(
        latest_per_run, known=max_before(F.col("change")), after=next_row("run_no")
    ).select(
        *LINE_KEY,
        "run_no",
        F.expr(f"coalesce(after.run_no, {len(schedule)}) - 1 AS last_run_no"),
        F.greatest("change", "known")["line"].alias("line"),
    )


def _is_final_span(schedule: Sequence[ScheduledRun]) -> Column:
    return F.col("last_run_no") == len(schedule) - 1


def _live_line_facts() -> Column:
    """Return a struct of line-level facts, or null if the line is canceled after the change."""
    facts = F.struct(
        day_of("created_date_utc").alias("created_date_utc_min"),
        has_tracking_number().cast("int").alias("tracking_number_count"),
        F.coalesce(has_failure_status(), F.lit(False)).alias("has_failure"),
    )
    return F.when(is_active(), facts)


def _fact_aggregates() -> list[Column]:
    agg_funcs = {
        "created_date_utc_min": F.min,
        "tracking_number_count": F.sum,
        "has_failure": F.max,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

"""Warehouse status transitions and final outcomes of fulfillment lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.functions.lines import (
    is_canceled,
    is_active,
    has_tracking_number,
    has_failure_status,
)
from parcelwatch.functions.times import hours_between, seconds_between
from parcelwatch.operators.changes import CHANGE_ORDER, LINE_KEY
from parcelwatch.operators.ordered import (
    BucketedWindow,
    group_aggregate,
    max_before,
    min_after,
    next_row,
    previous_row,
)
from parcelwatch.plans import inputs
from parcelwatch.sources import storage, tables

OPEN_STATES = ("new", "accepted", "backordered", "failed")
FINAL_STATES = ("shipped", "canceled", "stuck")


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each warehouse status transition and the time spent in its source status."""
    changes = tables.scan_changes(spark, data_dir).dropna(subset=["updated_date_utc"])
    changes = changes.select(
        *LINE_KEY, *CHANGE_ORDER, F.lower("external_fulfillment_status").alias("status")
    )
    line_window = BucketedWindow(LINE_KEY, CHANGE_ORDER, like=changes)
    with_previous = line_window.measure(
        line_window.thin_copies(changes), before=previous_row("status")
    )
    status_starts = with_previous.filter(
        "before IS NULL OR NOT before.status <=> status"
    )
    transitions = line_window.measure(
        status_starts, after=next_row("status", "updated_date_utc")
    ).filter("after IS NOT NULL")

    transition_stats = storage.materialize_if_large(
        transitions.withColumn(
            "hours",
            hours_between(F.col("updated_date_utc"), F.col("after.updated_date_utc")),
        )
        .groupBy(
            F.col("status").alias("from_status"),
            F.col("after.status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transition_count"),
            F.avg("hours").alias("mean_hours"),
            F.max("hours").alias("max_hours"),
        )
    )
    # Statuses are free text, so the number of target statuses per source status is unbounded.
    source_window = BucketedWindow(
        ["from_status"], ["to_status"], like=transition_stats
    )
    return source_window.measure(
        transition_stats, leaving=group_aggregate(F.col("transition_count"))
    ).selectExpr(
        "from_status",
        "to_status",
        "transition_count",
        "transition_count / leaving AS share",
        "mean_hours",
        "max_hours",
    )


def failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failed line, return the time of its order's next shipment and whether the same line shipped then.

    This as-of join uses a window over each order's failure and shipment events to avoid a many-to-many join.
    """
    event_time = F.col("updated_date_utc")
    changes = (
        tables.scan_changes(spark, data_dir)
        .dropna(subset=["updated_date_utc"])
        .select(
            *LINE_KEY,
            F.when(has_failure_status(), event_time).alias("failed_at"),
            F.when(is_active() & has_tracking_number(), event_time).alias("shipped_at"),
        )
    )
    lines = (
        changes.dropna(how="all", subset=["failed_at", "shipped_at"])
        .groupBy(*LINE_KEY)
        .agg(
            F.min("failed_at").alias("failed_at"),
            F.min("shipped_at").alias("shipped_at"),
        )
    )

    def unpivot_events(df: DataFrame) -> DataFrame:
        events = df.selectExpr(
            "*", "stack(2, shipped_at, false, failed_at, true) AS (moment, is_failure)"
        )
        return events.dropna(subset=["moment"])

    # Shipments sort before failures on timestamp ties, so a simultaneous shipment does not count as a recovery.
    order_window = BucketedWindow(
        ["order_id"],
        ["moment", "is_failure", "fulfillment_seq"],
        like=unpivot_events(changes),
    )
    with_recovery = order_window.measure(
        unpivot_events(lines),
        recovered_at=min_after(F.expr("if(is_failure, NULL, moment)")),
    )
    recovered_at = F.col("recovered_at")
    return with_recovery.filter("is_failure").select(
        *LINE_KEY,
        "failed_at",
        "recovered_at",
        F.floor(seconds_between(F.col("failed_at"), recovered_at))
        .cast("bigint")
        .alias("recovery_seconds"),
        F.when(
            recovered_at.isNotNull(), recovered_at.eqNullSafe(F.col("shipped_at"))
        ).alias("same_line"),
    )


def status_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability, per center, that a line in a given state ends up shipped, canceled or stuck.

    The observed state transitions form an absorbing Markov chain for each center, which is solved exactly.
    """
    changes = inputs.read_labeled_changes(spark, data_dir).select(
        *LINE_KEY, *CHANGE_ORDER, "dc", _lifecycle_state().alias("state")
    )
    line_window = BucketedWindow(LINE_KEY, CHANGE_ORDER, like=changes)
    is_final = F.col("state").isin(*FINAL_STATES)
    # A duplicate change only adds a self-transition, which does not affect the absorption probabilities.
    state_history = line_window.measure(
        line_window.thin_copies(changes),
        ended=max_before(is_final),
        after=next_row("state"),
        last=group_aggregate(F.struct(*CHANGE_ORDER, "dc"), F.max),
    )
    transition_counts = (
        state_history.filter(~is_final & F.expr("ended IS NOT TRUE"))
        .groupBy("last.dc", "state", F.expr("coalesce(after.state, 'stuck') AS target"))
        .count()
    )

    def build_count_expr(state: str, target: str) -> str:
        return f"sum(if(state = '{state}' AND target = '{target}', double(count), 0))"

    row_exprs = (
        f"array({', '.join(build_count_expr(state, target) for target in OPEN_STATES + FINAL_STATES)})"
        for state in OPEN_STATES
    )
    matrices = transition_counts.groupBy("dc").agg(
        F.expr(f"array({', '.join(row_exprs)})").alias("weights")
    )
    solved = matrices.select(
        "dc",
        F.posexplode(_absorption_probabilities(F.col("weights"))).alias(
            "place", "odds"
        ),
    )
    probabilities = {
        f"p_{state}": F.col("odds")[index]
        for index, state in enumerate(FINAL_STATES, len(OPEN_STATES))
    }
    return solved.filter("array_max(odds) > 0").select(
        "dc",
        F.get(F.lit(list(OPEN_STATES)), "place").alias("state"),
        *(value.alias(name) for name, value in probabilities.items()),
    )


def _lifecycle_state() -> Column:
    status = F.coalesce(F.lower("external_fulfillment_status"), F.lit("new"))
    return (
        F.when(is_canceled(), "canceled")
        .when(has_tracking_number(), "shipped")
        .when(has_failure_status(), "failed")
        .when(status.isin("new", "backordered"), status)
        .otherwise("accepted")
    )


def _absorption_probabilities(weights: Column) -> Column:
    """Convert a transition count matrix, with one row per open state, into absorption probabilities.

    Open states are eliminated one at a time by redistributing their incoming weight across their outgoing
    transitions. A state that is never observed keeps a row of zeros.
    """

    def eliminate_state(matrix: Column, state: Column) -> Column:
        exit_weights = F.transform(
            matrix[state],
            lambda weight, target: F.when(target != state, weight).otherwise(0.0),
        )
        total = F.aggregate(exit_weights, F.lit(0.0), lambda acc, weight: acc + weight)
        exit_probs = F.transform(
            exit_weights,
            lambda weight: F.coalesce(F.try_divide(weight, total), F.lit(0.0)),
        )

        def redistribute(row: Column) -> Column:
            return F.transform(
                row,
                lambda weight, target: F.when(
                    target != state, weight + row[state] * exit_probs[target]
                ).otherwise(0.0),
            )

        return F.transform(
            matrix,
            lambda row, source: F.when(source == state, exit_probs).otherwise(
                redistribute(row)
            ),
        )

    return F.aggregate(F.lit(list(range(len(OPEN_STATES)))), weights, eliminate_state)

"""Seven-day forecast of daily line volume per distribution center."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.plans import inputs

# Fixed, like the default clock, so that calls using the defaults are reproducible.
DEFAULT_FIRST_DAY = date(2024, 2, 5)

HALF_LIFE_WEEKS = 4.0


def dc_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = DEFAULT_FIRST_DAY,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Return forecast and actual volume for the seven days from ``first_day``, fitting on earlier days only."""
    return forecast_week(
        inputs.clean_lines(spark, data_dir), first_day, half_life_weeks
    )


def forecast_week(
    lines: DataFrame, first_day: date, half_life_weeks: float = HALF_LIFE_WEEKS
) -> DataFrame:
    """Extrapolate each center's linear trend in weekly volume by one week and distribute it across weekdays.

    All earlier weeks are used, with weights that decay exponentially with a half-life of ``half_life_weeks``. Weekday
    shares are pooled across centers because a single center's daily counts are too noisy to estimate them.
    """
    start_date_sql = f"DATE '{first_day.isoformat()}'"
    daily_counts = (
        lines.dropna(subset=["dc", "created_date_utc"])
        .groupBy(
            "dc",
            F.expr(f"datediff(date(created_date_utc), {start_date_sql}) AS day_no"),
        )
        .agg(F.count("*").alias("lines"))
        .filter("day_no < 7")
        .selectExpr(
            "dc", "lines", "floor(day_no / 7) AS week", "pmod(day_no, 7) AS weekday"
        )
    )

    def decay_weight(week: Column) -> Column:
        return F.pow(2.0, (week + 1) / half_life_weeks)

    week, weekday = F.col("week"), F.col("weekday")
    weighted = F.when(week < 0, decay_weight(week) * F.col("lines"))
    # Add-one smoothing gives uniform weekday shares when there is no history.
    shares = (
        (_sum_or_zero(F.when(weekday == day, weighted)) + 1)
        / (_sum_or_zero(weighted) + 7)
        for day in range(7)
    )
    weekday_shares = daily_counts.select(F.array(*shares)).scalar()

    actuals = (
        _sum_or_zero(F.when((week == 0) & (weekday == day), F.col("lines")))
        for day in range(7)
    )
    center_stats = daily_counts.groupBy("dc").agg(
        F.min("week").alias("first_week"),
        _sum_or_zero(weighted).alias("total"),
        _sum_or_zero(weighted * week).alias("moment"),
        F.array(*actuals).alias("actual"),
    )
    week_total = _forecast_weekly_total(decay_weight).alias("week_total")
    return (
        center_stats.filter("first_week < 0")
        .select(
            "dc", week_total, weekday_shares.alias("shares"), F.posexplode("actual")
        )
        .selectExpr(
            "dc",
            f"{start_date_sql} + pos AS forecast_day",
            "col AS actual_lines",
            "week_total * shares[pos] AS forecast_lines",
        )
    )


def _sum_or_zero(values: Column) -> Column:
    return F.zeroifnull(F.sum(values))


def _forecast_weekly_total(weight_fn: Callable[[Column], Column]) -> Column:
    """Predict week 0 from a weighted least-squares fit of weeks ``first_week`` to -1. Empty weeks count as zero."""

    def weighted_power_sum(power: int) -> Column:
        weeks = F.sequence("first_week", F.lit(-1))
        return F.aggregate(
            weeks, F.lit(0.0), lambda acc, week: acc + weight_fn(week) * week**power
        )

    sum_w, sum_wx, sum_wxx = map(weighted_power_sum, range(3))
    sum_wy, mean_week = F.col("total"), sum_wx / sum_w
    slope = F.try_divide(
        F.col("moment") - mean_week * sum_wy, sum_wxx - mean_week * sum_wx
    )
    return F.greatest(sum_wy / sum_w - mean_week * F.zeroifnull(slope), F.lit(0.0))

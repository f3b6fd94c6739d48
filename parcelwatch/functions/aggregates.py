"""Null-safe aggregates that never return null for a non-empty group."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_true(condition: Column) -> Column:
    """Return whether the condition is true for any row, treating null as false."""
    return F.count_if(condition) > 0


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts, returning zero if all are null."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(20,2)")

"""Helpers for text matching and comma-separated lists."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of consecutive commas that ``collapse_commas`` replaces with one.
COMMA_COLLAPSE_FACTOR = 4


def contains_any(text: Column | str, phrases: Iterable[str]) -> Column:
    """Return whether the text contains any of the literal phrases, ignoring case and word boundaries."""
    lowered = F.lower(text)
    return reduce(
        or_, (lowered.contains(phrase.lower()) for phrase in phrases), F.lit(False)
    )


def truncate(text: Column | str, max_length: int) -> Column:
    """Truncate the text to fit a column of ``max_length`` characters."""
    return F.substring(text, 1, max_length)


def blank_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def strip_leading_comma(values: Column | str) -> Column:
    """Remove a single leading comma, preserving any other empty list elements."""
    return F.regexp_replace(values, "^,", "")


def collapse_commas(values: Column | str) -> Column:
    """Collapse each run of commas to a quarter of its length, rounded up, to reduce empty list elements."""
    return F.regexp_replace(values, f",{{2,{COMMA_COLLAPSE_FACTOR}}}", ",")


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams of the entire text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))

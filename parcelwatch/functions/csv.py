"""Strict RFC 4180 parsing of single CSV lines.

Spark's CSV parser silently repairs stray quotes, which would load malformed lines as valid records.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelwatch.functions.text import blank_to_null

# Possessive quantifiers prevent backtracking, so matching takes linear time on any input.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'


def split_fields(line: Column, field_count: int) -> Column:
    """Split a line into fields, keeping quotes. Return null unless it has exactly ``field_count`` valid fields."""
    is_well_formed = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{field_count - 1}}}\z"
    )
    return F.when(
        is_well_formed,
        F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
        ),
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a well-formed field, returning null if it is empty."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return blank_to_null(F.when(field.startswith('"'), unescaped).otherwise(field))

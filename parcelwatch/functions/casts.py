"""Strict parsers for string columns. Malformed input returns null instead of raising."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, LongType, TimestampNTZType

# Validate the format first, because Spark casts also accept padding, exponents, time zones and partial dates.
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_PATTERNS_BY_TYPE = {
    LongType: _INTEGER_PATTERN,
    DecimalType: _DECIMAL_PATTERN,
    TimestampNTZType: _TIMESTAMP_PATTERN,
}


def parse(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``. Decimals round half away from zero; out-of-range numbers return null."""
    pattern = _PATTERNS_BY_TYPE.get(type(data_type))
    return (
        F.when(text.rlike(pattern), text.try_cast(data_type))
        if pattern
        else text.try_cast(data_type)
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format."""
    return parse(text, TimestampNTZType())


def parse_clamped(text: Column, data_type: DecimalType) -> Column:
    """Parse a decimal, clamping out-of-range values to the type's bounds."""
    max_value = Decimal((0, (9,) * data_type.precision, -data_type.scale))
    nearest_bound = F.when(text.startswith("-"), F.lit(-max_value)).otherwise(
        F.lit(max_value)
    )
    return F.when(
        text.rlike(_DECIMAL_PATTERN),
        F.coalesce(text.try_cast(data_type), nearest_bound),
    )

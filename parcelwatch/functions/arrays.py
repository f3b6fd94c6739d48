"""Array literals for lookups in column expressions."""

import json
from base64 import b64encode
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build an array literal in a single call, regardless of length. Pass struct elements as dicts."""
    json_str = json.dumps(values, default=_json_default)
    return F.from_json(F.lit(json_str), ArrayType(element_type), {"mode": "FAILFAST"})


def count_less_than(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements less than ``value`` by binary search on an ascending array of length ``size``."""
    steps = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(max(size, 1).bit_length())))
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(sorted_array, acc + step - 1) < value, acc + step
        ).otherwise(acc),
    )


def _json_default(value) -> str:
    """Serialize a value with no native JSON type to a string that Spark can parse."""
    if isinstance(value, bytes | bytearray):
        return b64encode(value).decode()
    return value.isoformat() if isinstance(value, date) else str(value)

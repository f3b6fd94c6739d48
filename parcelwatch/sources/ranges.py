"""Id range partitioning of persisted state, so that a batch reads and rewrites only the affected partitions.

Ids tend to increase over time, so a batch spans few ranges. These constants are part of the storage layout: state
must be read with the same values it was written with.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_RANGE = "id_range"

# A range is about a million consecutive ids. Range numbers wrap around, which caps the partition count for any ids.
RANGE_BITS = 20
MAX_RANGES = 16_384

# An order's lines are aggregated in blocks of consecutive line numbers. A block never spans two ranges.
BLOCK_BITS = 14
BLOCK_KEY = ["order_id", "line_block"]


def id_range(id_columns: Sequence[str]) -> Column:
    """Compute a row's id range. Passing the line number as a second id spreads a very large order across ranges."""
    range_expr = " + ".join(
        f"shiftright(coalesce({name}, 0L), {RANGE_BITS})" for name in id_columns
    )
    return F.expr(f"int(pmod({range_expr}, {MAX_RANGES}))")


def get_id_ranges(rows: DataFrame, *id_column_lists: Sequence[str]) -> list[list[int]]:
    """Collect the distinct id ranges (at most ``MAX_RANGES``) for each list of id columns."""
    return list(
        rows.select(
            *(F.collect_set(id_range(columns)) for columns in id_column_lists)
        ).first()
    )


def with_line_block(lines: DataFrame) -> DataFrame:
    return lines.withColumn(BLOCK_KEY[1], F.shiftright("fulfillment_seq", BLOCK_BITS))

"""A non-null composite join key that treats lines with a null order id as one ordinary order.

A null-safe join on ``order_id`` is equivalent, but Spark reshuffles both sides for it and again for each
subsequent join. Partitioning by these two columns up front lets every downstream join reuse the shuffle.
"""

from pyspark.sql import DataFrame

ORDER_KEY = ["_id_or_zero", "_has_id"]


def with_order_key(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*", "coalesce(order_id, 0) AS _id_or_zero", "order_id IS NOT NULL AS _has_id"
    )


def align_join_keys(orders: DataFrame, other: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the rows of ``other`` with a non-null order id, and the cheapest keys for joining them to ``orders``."""
    other = other.filter("order_id IS NOT NULL")
    if ORDER_KEY[0] in orders.columns:
        return with_order_key(other).drop("order_id"), ORDER_KEY
    return other, ["order_id"]

"""Order-level aggregations of shipment lines.

Counts, dates and flags cover all lines. The comma-separated lists are truncated to their declared widths, which
bounds them for orders of any size: every line adds at least a comma, so only an order's first ``width + 1`` lines can
appear in a list. Detectors depend on these lists only in legacy mode. ``paginate_lists`` returns them untruncated.

Every line is shuffled once. Skewed orders are salted across tasks, each of which emits only its first lines and
partial aggregates.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from parcelwatch.functions.aggregates import any_true
from parcelwatch.functions.lines import has_tracking_number, has_failure_status
from parcelwatch.functions.text import (
    COMMA_COLLAPSE_FACTOR,
    collapse_commas,
    contains_any,
    truncate,
    strip_leading_comma,
)
from parcelwatch.functions.times import day_of
from parcelwatch.operators.cleaning import filter_tracked
from parcelwatch.operators.order_key import ORDER_KEY, with_order_key
from parcelwatch.operators.ordered import BucketedWindow, group_aggregate, sum_before
from parcelwatch.operators.skew import SALT_COLUMN, find_hot_keys, join_many_to_one
from parcelwatch.settings import DEFAULT_SETTINGS, Settings
from parcelwatch.sources.schemas import ROLLUP, get_declared_width

# Maps each list's source column to the list's declared width.
LIST_WIDTHS = {
    column.name.removesuffix("_list"): get_declared_width(column)
    for column in ROLLUP
    if get_declared_width(column)
}
TRACKED_LISTS = ("tracking_number", "delivery_status", "shipping_carrier")
_UNTRACKED_DEFAULTS = {
    "tracking_number_count": 0,
    **{f"{name}_list": "" for name in TRACKED_LISTS},
}

# A saved tracking list of this length may have been truncated. Subtract one for a stripped leading comma.
MIN_TRUNCATED_LENGTH = LIST_WIDTHS["tracking_number"] - 1

# All lists share this sort order, so their entries are aligned and independent of input row order.
LINE_SORT_COLUMNS = ("created_date_utc", "fulfillment_seq", *LIST_WIDTHS)

# The function that merges partial aggregates for each fact column.
_FACT_AGGREGATES = {
    "created_date_utc_min": F.min,
    "tracking_number_count": F.sum,
    "has_failure": F.max,
    "has_in_house": F.max,
}

# Number of a skewed order's salt buckets merged per task before the final per-order merge.
BUCKETS_PER_MERGE = 256


@dataclass(frozen=True)
class _ListSpec:
    """Defines which lines can appear in a group's lists and which columns are aggregated over all its lines."""

    order_by: Sequence[str]
    is_shown: Callable[[WindowSpec], Column]
    totals: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)

    def condense(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Pre-aggregate each group to its list-eligible lines, with mergeable group totals on the first row."""
        return self._number(rows, keys).select(rows.columns)

    def gather(
        self,
        rows: DataFrame,
        list_columns: Sequence[str],
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row per order with its totals and list-eligible ``_lines``, limited to ``only`` if given."""
        rows = with_order_key(
            rows.select(
                "order_id",
                *dict.fromkeys([*self.order_by, *list_columns]),
                *self.totals,
            )
        )
        if hot_keys := find_hot_keys(rows, ORDER_KEY):
            partials = self.condense(
                hot_keys.salt(rows.filter(hot_keys.salts > 1)),
                [*ORDER_KEY, SALT_COLUMN],
            )
            merged = self.condense(
                partials.withColumn(
                    SALT_COLUMN, F.floor(F.col(SALT_COLUMN) / BUCKETS_PER_MERGE)
                ),
                [*ORDER_KEY, SALT_COLUMN],
            )
            rows = rows.filter(hot_keys.salts == 1).unionByName(
                merged.drop(SALT_COLUMN)
            )
        if only is not None:
            rows = rows.join(only, ORDER_KEY, "semi")
        # Collect over the same window to reuse its sort; a grouped aggregation would sort again.
        lines = F.collect_list(F.struct(*list_columns)).over(
            _unbounded_window(Window.partitionBy(*ORDER_KEY).orderBy(*self.order_by))
        )
        return (
            self._number(rows, ORDER_KEY)
            .withColumn("_lines", lines)
            .filter("_is_first")
        )

    def _number(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self.order_by)
        is_first = F.row_number().over(window) == 1
        totals = {
            name: F.when(is_first, agg_func(name).over(_unbounded_window(window)))
            for name, agg_func in self.totals.items()
        }
        flagged = rows.withColumns(
            {"_is_first": is_first, "_is_shown": self.is_shown(window), **totals}
        )
        return flagged.filter("_is_shown")


def min_created_date() -> Column:
    """Aggregate: the creation date of the order's earliest line."""
    return F.min("created_date_utc").cast("date").alias("created_date_utc_min")


def count_tracking_numbers() -> Column:
    """Aggregate: the count of the order's tracking numbers, including blanks and duplicates."""
    return F.count("tracking_number").alias("tracking_number_count")


def has_failure() -> Column:
    """Aggregate: whether a warehouse reports a failure on any line."""
    return any_true(has_failure_status()).alias("has_failure")


def has_in_house(settings: Settings) -> Column:
    """Aggregate: whether the seller's own distribution center ships any line."""
    return any_true(contains_any("dc", [settings.in_house_marker])).alias(
        "has_in_house"
    )


def aggregate_order_facts(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the date-based detectors' inputs and ``extra_aggs`` per order. Null order ids form one group."""
    return lines.groupBy("order_id").agg(
        min_created_date(), count_tracking_numbers(), has_failure(), *extra_aggs
    )


def get_list_widths(*columns: str) -> dict[str, int]:
    """Return the declared list width for each of the given columns."""
    return {name: LIST_WIDTHS[name] for name in columns}


def aggregate_lists(
    lines: DataFrame,
    widths: Mapping[str, int],
    order_by: Sequence[str] = LINE_SORT_COLUMNS,
) -> DataFrame:
    """Return one row per order with ``<column>_list`` for each column in ``widths``. Nulls become empty entries."""
    collected = _ListSpec(order_by, _within_list_limit(widths)).gather(
        lines, list(widths)
    )
    return collected.select(
        "order_id", *_build_list_columns(widths, empty_slot=""), *ORDER_KEY
    )


def paginate_lists(lines: DataFrame, lines_per_page: int) -> DataFrame:
    """Paginate each order's five untruncated lists. Concatenating its pages with commas gives the full lists."""
    order_window = BucketedWindow(["order_id"], LINE_SORT_COLUMNS, like=lines)
    deduplicated = order_window.collapse(
        lines, LINE_SORT_COLUMNS, F.count("*").alias("copies")
    )
    with_offsets = order_window.measure(
        deduplicated,
        first=sum_before(F.col("copies")),
        total=group_aggregate(F.col("copies")),
    )
    # Duplicate lines occupy consecutive positions and may span many pages. They are expanded after the shuffle.
    page_size = int(lines_per_page)
    page_no_expr = f"explode(sequence(first div {page_size} + 1, (first + copies - 1) div {page_size} + 1))"
    entry_count_expr = f"int(least(first + copies, page_no * {page_size}) - greatest(first, (page_no - 1) * {page_size}))"
    value_exprs = (
        f"array_join(array_repeat({name}, slots), ',', '') AS {name}"
        for name in LIST_WIDTHS
    )
    return (
        with_offsets.withColumn("page_no", F.expr(page_no_expr))
        .repartition("order_id", "page_no")
        .withColumn("slots", F.expr(entry_count_expr))
        .groupBy("order_id", "page_no")
        .agg(
            F.expr(f"(max(total) - 1) div {page_size} + 1 AS page_total"),
            F.sum("slots").alias("line_count"),
            F.sort_array(
                F.collect_list(F.struct("first", *map(F.expr, value_exprs)))
            ).alias("_lines"),
        )
        .withColumns(
            {
                f"{name}_list": F.array_join(f"_lines.{name}", ",")
                for name in LIST_WIDTHS
            }
        )
        .drop("_lines")
    )


def rollup_orders(
    lines: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    thin_empty_slots: bool = False,
    only: DataFrame | None = None,
) -> DataFrame:
    """Aggregate cleaned lines per order into the ``ROLLUP`` columns, ``has_failure``, ``has_in_house`` and order key.

    Args:
        thin_empty_slots: Collapse consecutive commas in the tracking list before truncation, as the change cycle does.
        only: Order keys to include. Other orders are filtered out before their lists are built.
    """
    return rollup_condensed(
        _with_line_facts(lines, settings),
        settings,
        thin_empty_slots=thin_empty_slots,
        only=only,
    )


def preaggregate_lines(
    lines: DataFrame, keys: Sequence[str], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reduce each group of an order's lines to at most 251 rows that give the same ``rollup_condensed`` result."""
    rows = _with_line_facts(lines, settings).select(
        *keys, *LINE_SORT_COLUMNS, *_FACT_AGGREGATES
    )
    return _ListSpec(
        LINE_SORT_COLUMNS, _within_list_limit(LIST_WIDTHS), _FACT_AGGREGATES
    ).condense(rows, keys)


def rollup_condensed(
    rows: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    thin_empty_slots: bool = False,
    only: DataFrame | None = None,
) -> DataFrame:
    """Like ``rollup_orders``, but for rows that already have the fact columns."""
    widths = LIST_WIDTHS
    tracking_list = F.col("tracking_number_list")
    if thin_empty_slots:
        width = LIST_WIDTHS["tracking_number"]
        widths = {
            **LIST_WIDTHS,
            "tracking_number": (width - 1) * COMMA_COLLAPSE_FACTOR + 1,
        }
        tracking_list = truncate(collapse_commas(tracking_list), width)

    overrides = {"tracking_number_list": strip_leading_comma(tracking_list)}
    if settings.legacy:
        overrides["has_failure"] = has_failure_status(
            "external_fulfillment_status_list"
        )
        overrides["has_in_house"] = contains_any("dc_list", [settings.in_house_marker])
    collected = _ListSpec(
        LINE_SORT_COLUMNS, _within_list_limit(widths), _FACT_AGGREGATES
    ).gather(rows, list(widths), only)
    orders = collected.select(
        "*", *_build_list_columns(widths, empty_slot="")
    ).withColumns(overrides)
    return orders.select(*ROLLUP.names, "has_failure", "has_in_house", *ORDER_KEY)


def summarize_tracked(lines: DataFrame) -> DataFrame:
    """Return the count and three lists of each order's tracked lines. Nulls are omitted from these lists."""
    return _aggregate_tracked_lines(lines).select("order_id", *_UNTRACKED_DEFAULTS)


def annotate_lines(lines: DataFrame) -> DataFrame:
    """Left join each line to its order's ``summarize_tracked`` row. Lines with a null order id get the defaults."""
    summary = _aggregate_tracked_lines(lines.filter("order_id IS NOT NULL")).drop(
        "order_id"
    )
    annotated = join_many_to_one(with_order_key(lines), summary, ORDER_KEY, "left")
    return annotated.select(*lines.columns, *_UNTRACKED_DEFAULTS).fillna(
        _UNTRACKED_DEFAULTS
    )


def _aggregate_tracked_lines(lines: DataFrame) -> DataFrame:
    widths = get_list_widths(*TRACKED_LISTS)

    def is_list_eligible(window: WindowSpec) -> Column:
        """Allow later lines for the carrier list, the only one whose values can be null on active tracked lines."""
        carrier_count = F.count("shipping_carrier").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return _within_list_limit(widths)(window) | F.isnotnull("shipping_carrier") & (
            carrier_count <= widths["shipping_carrier"] + 1
        )

    order_by = ("created_date_utc", "fulfillment_seq", *TRACKED_LISTS)
    tracked_lines = filter_tracked(lines).withColumn(
        "tracking_number_count", F.lit(1).cast("bigint")
    )
    collected = _ListSpec(
        order_by, is_list_eligible, {"tracking_number_count": F.sum}
    ).gather(tracked_lines, TRACKED_LISTS)
    return collected.select(
        "order_id", "tracking_number_count", *_build_list_columns(widths), *ORDER_KEY
    )


def _with_line_facts(lines: DataFrame, settings: Settings) -> DataFrame:
    """Add the line-level fact columns that are later aggregated per order."""
    return lines.withColumns(
        {
            "created_date_utc_min": day_of("created_date_utc"),
            "tracking_number_count": has_tracking_number().cast("bigint"),
            "has_failure": has_failure_status().eqNullSafe(True),
            "has_in_house": contains_any("dc", [settings.in_house_marker]).eqNullSafe(
                True
            ),
        }
    )


def _within_list_limit(widths: Mapping[str, int]) -> Callable[[WindowSpec], Column]:
    return lambda window: F.row_number().over(window) <= max(widths.values()) + 1


def _build_list_columns(
    widths: Mapping[str, int], empty_slot: str | None = None
) -> list[Column]:
    """Build list columns from ``_lines``. Without ``empty_slot``, nulls are skipped and an all-null list is null."""

    def concat_values(name: str) -> Column:
        text = F.array_join(f"_lines.{name}", ",", empty_slot)
        return (
            text
            if empty_slot is not None
            else F.when(F.array_max(f"_lines.{name}").isNotNull(), text)
        )

    return [
        truncate(concat_values(name), width).alias(f"{name}_list")
        for name, width in widths.items()
    ]


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

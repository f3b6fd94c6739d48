"""Cast raw tables to their declared schemas and report data quality metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from parcelwatch.functions.casts import parse, parse_clamped
from parcelwatch.functions.text import truncate
from parcelwatch.sources.schemas import get_declared_width
from parcelwatch.sources.tables import require_columns


def conform_to_schema(
    rows: DataFrame, schema: StructType, clip: bool = False
) -> DataFrame:
    """Cast columns to their declared types by name, without raising on invalid values or dropping rows.

    Uncastable values become null. With ``clip``, strings are truncated to their declared width and out-of-range
    decimals are clamped; without it, strings are left intact and out-of-range decimals become null.
    """
    require_columns(rows, schema.names, "the input")
    source_types = _get_column_types(rows)
    return rows.select(
        *(_conform_column(field, source_types[field.name], clip) for field in schema)
    )


def extend_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Project onto the schema's columns, matched by name. Missing columns are added as typed nulls."""
    existing = set(rows.columns)
    missing = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in existing
    }
    return (rows.withColumns(missing) if missing else rows).to(schema)


def conversion_report(rows: DataFrame, schema: StructType) -> DataFrame:
    """Count the values per column that ``conform_to_schema`` with ``clip`` truncates, clamps or sets to null."""
    source_types = _get_column_types(rows)
    checks = {}
    for field in schema:
        checks[field.name] = {"cut_count": _exceeds_width(field)}
        if source_types[field.name] != field.dataType:
            cast_value = _cast_column(field, source_types[field.name], clip=True)
            uncastable = _is_uncastable(field, source_types[field.name])
            checks[field.name]["nulled_count"] = uncastable & cast_value.isNull()
            if isinstance(field.dataType, DecimalType):
                checks[field.name]["clamped_count"] = (
                    uncastable & cast_value.isNotNull()
                )
    return _count_per_column(
        rows, checks, ["cut_count", "clamped_count", "nulled_count"]
    )


def audit_columns(rows: DataFrame, schema: StructType) -> DataFrame:
    """Count null, overlong and uncastable values per declared column. A missing column counts as all null."""
    source_types = _get_column_types(rows)
    checks = {
        field.name: (
            {
                "null_count": F.expr(f"`{field.name}` IS NULL"),
                "too_long_count": _exceeds_width(field),
                "uncastable_count": _is_uncastable(field, source_types[field.name]),
            }
            if field.name in source_types
            else {"null_count": F.lit(True)}
        )
        for field in schema
    }
    return _count_per_column(
        rows, checks, ["null_count", "too_long_count", "uncastable_count"]
    )


def detect_schema_drift(
    rows: DataFrame, schema: StructType
) -> list[dict[str, str | None]]:
    """Return the declared columns that are missing (``stored_type`` is None) or stored with a different type."""
    source_types = {
        name: data_type.simpleString()
        for name, data_type in _get_column_types(rows).items()
    }
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    return [
        {
            "column_name": name,
            "documented_type": data_type,
            "stored_type": source_types.get(name),
        }
        for name, data_type in expected_types.items()
        if source_types.get(name) != data_type
    ]


def _count_per_column(
    rows: DataFrame, checks: dict[str, dict[str, Column | None]], metrics: list[str]
) -> DataFrame:
    """Count the rows matching each check in one pass and return one row per column. Missing checks report 0."""
    aggregates = {
        f"{column}:{metric}": F.count_if(predicate)
        for column, column_checks in checks.items()
        for metric, predicate in column_checks.items()
        if predicate is not None
    }
    totals = rows.agg(F.count("*"), *aggregates.values()).toDF("row_count", *aggregates)

    def build_row_sql(column: str) -> str:
        values = (
            f"`{column}:{metric}`" if f"{column}:{metric}" in aggregates else "0L"
            for metric in metrics
        )
        fields = ", ".join(
            f"{value} AS {metric}" for value, metric in zip(values, metrics)
        )
        return f"struct('{column}' AS column_name, row_count, {fields})"

    return totals.selectExpr(f"inline(array({', '.join(map(build_row_sql, checks))}))")


def _conform_column(field: StructField, source_type, clip: bool) -> Column | str:
    width = get_declared_width(field) if clip else None
    if source_type == field.dataType and not width:
        return field.name
    value = (
        field.name
        if source_type == field.dataType
        else _cast_column(field, source_type, clip)
    )
    return (truncate(value, width) if width else value).alias(field.name)


def _cast_column(field: StructField, source_type, clip: bool) -> Column:
    value = F.col(field.name)
    if clip and isinstance(field.dataType, DecimalType):
        decimal_string = (
            value
            if source_type == StringType()
            else value.try_cast("decimal(38,6)").cast("string")
        )
        return parse_clamped(decimal_string, field.dataType)
    return (
        parse(value, field.dataType)
        if source_type == StringType()
        else value.try_cast(field.dataType)
    )


def _exceeds_width(field: StructField) -> Column | None:
    width = get_declared_width(field)
    # Check the byte length first: it is cheap and short-circuits the character count for nearly every value.
    return (
        F.expr(
            f"octet_length(`{field.name}`) > {width} AND length(`{field.name}`) > {width}"
        )
        if width
        else None
    )


def _is_uncastable(field: StructField, source_type) -> Column | None:
    if source_type == field.dataType:
        return None
    return (
        F.isnotnull(field.name) & _cast_column(field, source_type, clip=False).isNull()
    )


def _get_column_types(rows: DataFrame) -> dict:
    return {field.name.lower(): field.dataType for field in rows.schema}

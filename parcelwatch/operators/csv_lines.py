"""Parse CSV lines into typed rows. Each line is parsed independently, so a malformed line never affects another."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from parcelwatch.functions.casts import parse
from parcelwatch.functions.csv import split_fields, unquote


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse the ``line`` column into a ``record`` struct matching ``schema``; null if the line is malformed."""
    fields = F.col("_fields")
    raw_record = F.struct(
        *(
            unquote(F.get(fields, index)).alias(name)
            for index, name in enumerate(schema.names)
        )
    )
    non_string_fields = [field for field in schema if field.dataType != StringType()]
    raw_values = {name: F.col(f"_text.{name}") for name in schema.names}
    parsed_values = {
        field.name: parse(raw_values[field.name], field.dataType)
        for field in non_string_fields
    }
    null_or_parsed = (
        raw_values[name].isNull() | F.isnotnull(f"record.{name}")
        for name in parsed_values
    )
    is_valid = reduce(and_, null_or_parsed, fields.isNotNull())
    return (
        lines.withColumn("_fields", split_fields(F.col("line"), len(schema)))
        .withColumn("_text", raw_record)
        .withColumn(
            "record",
            F.struct(
                *(
                    value.alias(name)
                    for name, value in (raw_values | parsed_values).items()
                )
            ),
        )
        .withColumn("record", F.when(is_valid, F.col("record")))
        .drop("_fields", "_text")
    )

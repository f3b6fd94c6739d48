"""Synthetic text data for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba de ki lo mu na pe ri so tu the and ing é ü".split()


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame from rows and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type).repartition(3)


def random_words(num_words: int, seed) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(num_words: int, seed) -> str:
    return " ".join(random_words(num_words, seed))


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and very long text, a very long word, null ids, and duplicate rows and ids."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\v\f\r"),
        (-4, random_text(320_000, "long")),
        (-5, "ab" * 20_000),
        (None, random_text(60, "no id")),
        (None, None),
        (-6, random_text(50, "twice")),
        (-6, random_text(50, "twice")),
        (-6, random_text(50, "same id")),
        (-(2**63), "İstanbul ΟΔΟΣ é 中文 x \x00 it's 42²"),
    ]

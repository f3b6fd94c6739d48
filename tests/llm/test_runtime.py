"""Tests for partitioning a corpus across Spark tasks."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from parcelwatch.llm import runtime
from tests.compare import assert_same_rows
from tests.llm.corpora import random_text

CORES = 8
ROWS = [(None, None), *((i % 7, random_text(50, i % 90)) for i in range(199))]


@pytest.fixture
def stored(spark, tmp_path, monkeypatch):
    """Return a factory that writes ROWS to one Parquet file with the given row group count and reads it back."""
    monkeypatch.setattr(SparkContext, "defaultParallelism", CORES)

    def make_parquet_df(row_groups: int):
        path = str(tmp_path / "documents.parquet")
        table = pa.table(list(zip(*ROWS)), ["doc_id", "text"])
        pq.write_table(table, path, row_group_size=len(ROWS) // row_groups)
        return spark.read.parquet(path)

    return make_parquet_df


def test_repartitions_single_large_row_group_across_all_cores(stored, monkeypatch):
    monkeypatch.setattr(runtime, "SLICE_BYTES", 100)
    rows = (
        runtime.repartition_if_needed(stored(1))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len({row.task for row in rows}) == CORES
    assert_same_rows([row[:2] for row in rows], ROWS)


@pytest.mark.parametrize(
    ("row_groups", "slice_bytes"), [(CORES // 2, 100), (1, runtime.SLICE_BYTES)]
)
def test_skips_repartition_with_enough_row_groups_or_small_input(
    stored, monkeypatch, row_groups, slice_bytes
):
    monkeypatch.setattr(runtime, "SLICE_BYTES", slice_bytes)
    df = stored(row_groups)
    assert runtime.repartition_if_needed(df) is df

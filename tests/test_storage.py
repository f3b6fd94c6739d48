"""Tests for work directory placement, scratch cleanup and DataFrame size estimation."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from parcelwatch.sources import storage


def make_mock_session(master: str, shared_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = shared_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_work_dir_uses_shared_storage_on_cluster():
    work_dir = storage.new_work_dir(
        make_mock_session("yarn", "hdfs:///shared/"), "step"
    )
    assert work_dir.startswith("hdfs:///shared/parcelwatch/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_work_dir_does_not_fall_back_to_local_storage_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_work_dir(make_mock_session(master, None), "step")


def test_scratch_dir_cleanup_preserves_other_directories(spark):
    materialized = storage.materialize(spark.range(3))
    with storage.scratch_dir(spark, "test") as scratch:
        storage.materialize(spark.range(3), scratch)
        assert storage.exists(spark, scratch)
    assert not storage.exists(spark, scratch) and storage.exists(
        spark, str(Path(scratch).parent)
    )
    assert materialized.count() == 3


def test_dataframe_of_unknown_size_is_not_small(spark, sample_dir):
    df = spark.read.parquet(f"{sample_dir}/monitor_runs.parquet").select("run_id")
    assert storage.is_small(df)
    assert not storage.is_small(
        df.union(spark.createDataFrame([(1,)], "run_id bigint"))
    )


def test_highly_compressed_long_strings_are_not_small(spark):
    df = storage.materialize(
        spark.range(100_000, numPartitions=1).selectExpr("repeat('note ', 200) AS note")
    )
    assert storage.get_size_on_disk(df) < 100_000
    assert storage.get_parquet_stats(df) == (
        1,
        100_000,
        100_000_000,
    ) and not storage.is_small(df)


def test_parquet_stats_refresh_after_file_is_overwritten(spark, tmp_path):
    path = str(tmp_path / "ids.parquet")
    for row_count in (4, 6):
        pq.write_table(pa.table({"id": range(row_count)}), path, row_group_size=2)
        assert storage.get_parquet_stats(spark.read.parquet(path))[:2] == (
            row_count // 2,
            row_count,
        )

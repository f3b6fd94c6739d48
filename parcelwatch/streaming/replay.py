"""Replay archived data through a streaming job to backfill its state before going live or to validate its output."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.functions.times import timestamp_literal
from parcelwatch.sources import storage, tables
from parcelwatch.streaming.job import StreamJob

DEFAULT_BATCHES = 3


def replay(
    job: StreamJob, data_dir: str, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay the job's feeds in arrival order, split into equal time intervals, and return the job's result.

    Rows are replayed unchanged. The job stops after each batch and resumes from its checkpoint. An interrupted
    replay is safe to rerun, because every job handles duplicate rows idempotently.
    """
    if num_batches < 1:
        raise ValueError("batches must be at least 1")
    spark = job.spark
    archive_dfs = [
        tables.scan(spark, data_dir, feed.table, feed.schema) for feed in job.feeds
    ]
    arrival_dfs = [
        df.select(feed.arrival_column).toDF("at")
        for feed, df in zip(job.feeds, archive_dfs)
    ]
    boundaries = _compute_batch_boundaries(
        reduce(DataFrame.union, arrival_dfs), num_batches
    )

    with storage.scratch_dir(spark, "replay") as tmp_dir:
        for feed, df in zip(job.feeds, archive_dfs):
            arrival_time = F.col(feed.arrival_column)
            batch_index = sum(
                (
                    (arrival_time > timestamp_literal(end)).cast("int")
                    for end in boundaries
                ),
                F.lit(0),
            )
            df.withColumn("span", batch_index).write.partitionBy("span").parquet(
                f"{tmp_dir}/waiting/{feed.table}"
            )
            storage.make_dir(spark, f"{tmp_dir}/inbox/{feed.table}")

        streams = [
            feed.follow(spark, f"{tmp_dir}/inbox/{feed.table}") for feed in job.feeds
        ]
        for batch_index in range(num_batches):
            for feed in job.feeds:
                staging_path = f"{tmp_dir}/waiting/{feed.table}/span={batch_index}"
                if storage.exists(spark, staging_path):
                    storage.move(
                        spark,
                        staging_path,
                        f"{tmp_dir}/inbox/{feed.table}/{batch_index}",
                    )
            job.start(*streams).awaitTermination()
    return job.result()


def _compute_batch_boundaries(
    arrivals_df: DataFrame, num_batches: int
) -> list[datetime]:
    start, end = arrivals_df.agg(F.min("at"), F.max("at")).first()
    return (
        [start + (end - start) * i / num_batches for i in range(1, num_batches)]
        if start
        else []
    )

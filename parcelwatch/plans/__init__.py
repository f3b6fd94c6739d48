"""Batch jobs.

Every job takes a SparkSession and the location of the input tables, and returns its result as a DataFrame. Jobs that
write output also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

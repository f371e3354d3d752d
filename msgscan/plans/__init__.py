"""Runnable jobs.

Each job takes a SparkSession and the input data directory and returns a DataFrame. Jobs that write output
also accept `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. The `*_sql` modules
contain equivalent DuckDB queries that the tests use as reference implementations.
"""

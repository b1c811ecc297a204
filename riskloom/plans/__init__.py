"""Batch jobs. Each takes a Spark session and a data directory, writes its outputs and returns its result.

Outputs are written to ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. A job module's
``*_sql`` counterpart holds equivalent DuckDB queries, which the tests use as reference implementations.
"""

"""End-to-end batch jobs, grouped by domain.

Every job is called as ``job(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take an
``output_dir``; without one they write to a new directory under ``spark.checkpoint.dir``. Each package's
``sql`` module contains equivalent DuckDB queries, which the tests use as reference implementations.
"""

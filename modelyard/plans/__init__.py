"""Batch jobs and named queries, one module per domain.

A job (``run_...``) takes its inputs and an output directory, publishes a release there and returns its main
table. A query takes ``(spark, data_dir)``, where ``data_dir`` holds the raw tables as Parquet. The
``..._sql`` modules contain equivalent DuckDB reference queries, which the tests compare against.
"""

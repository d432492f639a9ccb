"""Runnable jobs.

A job takes ``(spark, data_dir)`` plus optional settings and returns a DataFrame. Jobs that write
files also take ``output_dir``, which defaults to a new directory under the shared output root.
Each module's companion ``*_sql`` module holds equivalent DuckDB queries used as a test reference.
"""

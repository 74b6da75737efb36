"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

A job reads the monitoring tables from ``tables_dir`` (one Parquet file per
table), applies the library's operators with the job's standard parameters
and returns the result lazily.  Modules also hold reference SQL (DuckDB
dialect) that states each result independently, for tests.
"""

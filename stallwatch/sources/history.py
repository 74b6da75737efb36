"""The history table: read a window with partition pruning, append, write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwatch.operators.reports import filter_window
from stallwatch.schemas import HISTORY, HISTORY_COLUMNS


def read_history(spark: SparkSession, path: str, start=None, end=None, prune_dates: bool = False) -> DataFrame:
    """The history table (a Parquet folder partitioned by event_date, or one file).

    With ``start`` and ``end`` only rows with ``start < event_time <= end``.
    """
    df = spark.read.schema(HISTORY).parquet(path)
    if start is not None and end is not None:
        df = filter_window(df, start, end, prune_dates=prune_dates)
    return df


def read_history_window(spark: SparkSession, path: str, start, end, prune_dates: bool = False) -> DataFrame:
    """History rows with ``start < event_time <= end``.

    The time bounds reach the Parquet scan as pushed filters.  For a history
    written by this library (``event_date`` derived from ``event_time``), pass
    ``prune_dates=True`` so the date bounds also prune ``event_date`` partitions.
    """
    return read_history(spark, path, start, end, prune_dates)


def append_history(rows: DataFrame, path: str) -> None:
    """Append rows (history columns) to the table, partitioned by ``event_date``.

    Plain Parquet appends are not transactional: a failed job can leave part of
    a batch.  Each path must have one writer; streaming ingest uses its own
    sink with a commit log instead.
    """
    rows.select(*HISTORY_COLUMNS).write.mode("append").partitionBy("event_date").parquet(path)


def write_history(rows: DataFrame, path: str) -> None:
    """Write a new history table (fails if the path exists), partitioned by ``event_date``."""
    rows.select(*HISTORY_COLUMNS).write.mode("errorifexists").partitionBy("event_date").parquet(path)

"""Old history folded into hourly totals, from which reports still follow.

Each run writes the history that remains and the archive as new tables in a
ledger; nothing is overwritten.  A run counts once its history is complete.  Until
then :func:`current_tables` gives the tables of the run before, so a broken run
loses nothing and can be repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from stallwatch.functions.keys import display_name, name_key
from stallwatch.functions.times import HOUR_MICROS, ntz, truncate_ntz
from stallwatch.operators.common import broadcast_if_small
from stallwatch.operators.history import last_id
from stallwatch.operators.reports import merge_totals, spelled_totals, window_predicate
from stallwatch.schemas import HISTORY_COLUMNS
from stallwatch.sources.history import read_history
from stallwatch.sources.ledger import RunLedger

SUMS = {"sum_cpu": "cpu_time", "sum_duration": "duration", "sum_physical_reads": "physical_reads",
        "sum_logical_reads": "logical_reads", "sum_writes": "writes", "sum_row_count": "row_count"}
COUNTS = {"n_duration": "duration", "n_row_count": "row_count"}
KEYS = ["server_name", "hour_end", "hour", "query_type", "result"]
ARCHIVE_COLUMNS = ["server_name", "hour_end", "hour", "object_name", "query_type", "result", "n_rows", "sum_cpu", "sum_duration",
                   "n_duration", "sum_physical_reads", "sum_logical_reads", "sum_writes", "sum_row_count", "n_row_count"]


def foldable_rows(history: DataFrame, cutoff: str | dt.datetime) -> DataFrame:
    """Rows with ``event_time <= cutoff`` that neither a cursor nor the next id depends on.

    Each server's newest rows and the row with the greatest id stay in history.
    """
    newest = broadcast_if_small(history.groupBy("server_name").agg(F.max("event_time").alias("_newest")))
    return history.filter((F.col("event_time") <= ntz(cutoff)) & (F.col("id") < last_id(history).scalar())).join(
        newest, "server_name").filter("event_time < _newest").select(*HISTORY_COLUMNS)


def hourly_totals(rows: DataFrame) -> DataFrame:
    """Archive rows by original spelling.  An hour has the events after its start up to its end, the end included."""
    end = truncate_ntz(F.timestamp_add("MICROSECOND", F.lit(HOUR_MICROS - 1), F.col("event_time")), HOUR_MICROS)
    timed = rows.withColumns({"hour_end": end, "hour": F.lpad(F.hour("event_time").cast("string"), 2, "0")})
    return timed.groupBy(*KEYS, "object_name").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.sum(c).alias(name) for name, c in SUMS.items()],
        *[F.count(c).alias(name) for name, c in COUNTS.items()]).select(*ARCHIVE_COLUMNS)


def merged_archive(parts: DataFrame) -> DataFrame:
    """One archive row per hour, statement, type and result; a statement shows its smallest spelling."""
    return parts.groupBy(*KEYS, name_key("object_name").alias("_key")).agg(
        display_name("object_name").alias("object_name"),
        *[F.sum(c).alias(c) for c in ["n_rows", *SUMS, *COUNTS]]).select(*ARCHIVE_COLUMNS)


def current_tables(spark: SparkSession, history_path: str, ledger_path: str) -> tuple[str, str | None]:
    """Paths of the history to read and append to now, and of its archive; before any run, the given history and None."""
    steps = RunLedger(spark, ledger_path).complete()
    last = max((run for run, step in steps if step == "history"), default=None)
    return (steps[last, "history"], steps[last, "archive"]) if last else (history_path, None)


def archive_history(spark: SparkSession, history_path: str, ledger_path: str, cutoff: str | dt.datetime) -> DataFrame:
    """Fold stored rows up to ``cutoff``, a whole hour in server time, into the archive; returns the archive.

    The cutoffs of runs rise; a run that is complete, or older than the last
    complete one, changes nothing.  Rows without a time stay in history.
    """
    at = dt.datetime.fromisoformat(cutoff) if isinstance(cutoff, str) else cutoff
    if at != at.replace(minute=0, second=0, microsecond=0):
        raise ValueError(f"the cutoff must be a whole hour, not {at}")
    ledger, run = RunLedger(spark, ledger_path), f"{at:%Y%m%dT%H}"
    history_now, archive_now = current_tables(spark, history_path, ledger_path)
    if archive_now and max(r for r, step in ledger.complete() if step == "history") >= run:
        return spark.read.parquet(archive_now)
    history = read_history(spark, history_now).select(*HISTORY_COLUMNS)
    # What leaves is stored first, so rows that are loaded before a broken run is repeated stay in history.
    folded = ledger.once(run, "folded", lambda: foldable_rows(history, at))

    def archive() -> DataFrame:
        totals = hourly_totals(folded)
        return merged_archive(totals.union(spark.read.parquet(archive_now).select(*ARCHIVE_COLUMNS)) if archive_now else totals)

    def remaining() -> DataFrame:
        old = F.coalesce(F.col("event_time") <= ntz(at), F.lit(False))
        gone = folded.select("id", "server_name", "event_time")
        return history.filter(~old).unionByName(history.filter(old).join(gone, gone.columns, "left_anti"))

    totals = ledger.once(run, "archive", archive)
    ledger.store(run, "history", remaining, partition_by=["event_date"])
    return totals


def summarize_with_archive(history: DataFrame, archive: DataFrame, start, end) -> DataFrame:
    """The summary of each server over ``start < event_time <= end``, both whole hours, from history and its archive."""
    old = archive.filter(window_predicate(start, end, "hour_end")).select(
        "server_name", name_key("object_name").alias("_okey"), "query_type", "result", "object_name", "sum_cpu",
        F.col("sum_duration").alias("_sum_duration"), F.col("n_duration").alias("_n_duration"), "sum_physical_reads",
        "sum_logical_reads", "sum_writes", F.col("sum_row_count").alias("_sum_rows"), F.col("n_row_count").alias("_n_rows"),
        F.when(F.col("object_name").isNotNull(), F.col("n_rows")).otherwise(0).alias("n_timeouts"))
    new = spelled_totals(history.filter(window_predicate(start, end)), ["server_name"])
    return merge_totals(new.unionByName(old), ["server_name"])

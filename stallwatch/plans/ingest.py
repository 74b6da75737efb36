"""Ingest runs that write history: full load, scheduled incremental run, merge by key."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stallwatch.operators.history import assign_ids, hidden_timeouts, incremental_batch, landed_by, merge_history, with_load_bounds
from stallwatch.plans.capture import capture_outputs
from stallwatch.schemas import HISTORY_COLUMNS
from stallwatch.session import checkpoint_root
from stallwatch.sources.history import append_history, read_history, write_history


REJECT_KEY = ["file_name", "file_offset"]


def append_rejects(rejects: DataFrame, path: str) -> None:
    """Append rejected records to the quarantine table at ``path``, each record once over all runs."""
    spark = rejects.sparkSession
    try:
        known = spark.read.schema(rejects.schema).parquet(path).select(*REJECT_KEY)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        new = rejects
    else:
        same = reduce(Column.__and__, [rejects[c].eqNullSafe(known[c]) for c in REJECT_KEY])
        new = fixed_batch(rejects.join(known, same, "left_anti"))
    new.write.mode("append").parquet(path)


def full_load(spark: SparkSession, records: DataFrame, servers: DataFrame, rules: DataFrame,
              history_path: str, quarantine_path: str) -> DataFrame:
    """Load every landed record into a new history table; returns the table as written.

    Surviving timeouts of distinct, well-formed records get ids 1, 2, 3, ... in
    load order; rejected records go to the quarantine table.
    """
    out = capture_outputs(records, servers, rules)
    out.quarantine.write.mode("append").parquet(quarantine_path)
    rows = assign_ids(out.surviving, 1)
    write_history(rows.select(*HISTORY_COLUMNS), history_path)
    return read_history(spark, history_path)


def fixed_batch(batch: DataFrame) -> DataFrame:
    """Materialise a batch in the shared checkpoint folder.

    Cursors and the last id are read from the same table the batch is appended
    to; fixing the batch first keeps the lazy plan from seeing its own rows.
    """
    checkpoint_root(batch.sparkSession)
    return batch.checkpoint(eager=True)


def ingest_run(spark: SparkSession, records: DataFrame, files: DataFrame, servers: DataFrame,
               rules: DataFrame, history_path: str, now_utc, quarantine_path: str | None = None) -> DataFrame:
    """One scheduled ingest run appending to the history table at ``history_path``.

    Appends surviving timeouts newer than each server's cursor and not after
    the run time, from files landed by ``now_utc``; returns the appended rows.
    Files that land later are not parsed.  A second run with the same inputs
    appends nothing, since every candidate is then at or before the cursor, and
    rejected records are quarantined once.
    """
    out = capture_outputs(landed_by(records, files, now_utc), servers, rules)
    if quarantine_path:
        append_rejects(out.quarantine, quarantine_path)
    history = read_history(spark, history_path)
    batch = fixed_batch(incremental_batch(out.surviving, files, history, servers, now_utc)
                        .select(*HISTORY_COLUMNS))
    append_history(batch, history_path)
    return batch


OUTCOMES = ["rejected", "not_timeout", "stale", "early", "suppressed", "appended"]


def ingest_folder(records: DataFrame, servers: DataFrame, rules: DataFrame, history_path: str, quarantine_path: str,
                  now_utc) -> DataFrame:
    """Append the new timeouts among ``records`` to history, and tell what became of every record.

    ``records`` come from :func:`stallwatch.sources.event_files.read_event_records`.
    One row per file: ``records`` and how many of them are each of

    - ``rejected``: set aside in the quarantine table, with a reason;
    - ``not_timeout``: of another kind, or with another result;
    - ``stale``: not newer than the server's newest stored event;
    - ``early``: after the run time in the server's clock, so a later run takes them;
    - ``suppressed`` by an exception rule;
    - ``appended``.

    A second run over the same files appends nothing.
    """
    spark = records.sparkSession
    out = capture_outputs(records, servers, rules)
    history = read_history(spark, history_path)
    bounded = with_load_bounds(out.timeouts.select("server_name", "file_name", "event_time"), history, servers, now_utc)
    batch = fixed_batch(incremental_batch(out.surviving, None, history, servers, now_utc))

    # A row adds one to its outcome and takes one from the outcome that it was counted under before.
    outcome = F.when(F.col("event_time") <= F.col("_cursor"), "stale").when(
        F.col("event_time") > F.col("_now_local"), "early").otherwise("suppressed")
    steps = [(out.records, F.when(F.col("reject_reason").isNull(), "not_timeout").otherwise("rejected"), None),
             (bounded, outcome, "not_timeout"), (batch, F.lit("appended"), "suppressed")]
    moves = reduce(DataFrame.union, [rows.select("server_name", "file_name", now.alias("now"), F.lit(before).cast("string").alias("before"))
                                     for rows, now, before in steps])
    counts = fixed_batch(moves.groupBy("server_name", "file_name").agg(
        F.count_if(F.col("before").isNull()).alias("records"),
        *[(F.count_if(F.col("now") == o) - F.count_if(F.col("before").eqNullSafe(o))).alias(o) for o in OUTCOMES]))
    append_rejects(out.quarantine, quarantine_path)
    append_history(batch, history_path)
    return counts


def merge_into_history(spark: SparkSession, source: DataFrame, history_path: str) -> DataFrame:
    """Upsert ``source`` rows into the history table in place; returns the merged table.

    Existing rows never change, so the merge appends only the inserted rows;
    they are fixed before the append because they are computed from the same
    table.  Running it again with the same source appends nothing.
    """
    history = read_history(spark, history_path)
    merged = merge_history(history, source)
    inserted = fixed_batch(merged.join(history.select("id"), "id", "left_anti"))
    append_history(inserted, history_path)
    return read_history(spark, history_path)


def restore_hidden_timeouts(spark: SparkSession, timeouts: DataFrame, rules: DataFrame, withdrawn: DataFrame,
                            history_path: str) -> DataFrame:
    """Append the timeouts that only the ``withdrawn`` rules had kept out of history; returns them.

    Stored rows and cursors don't change, and a second run restores nothing.
    """
    restored = fixed_batch(hidden_timeouts(read_history(spark, history_path), timeouts, rules, withdrawn))
    append_history(restored, history_path)
    return restored

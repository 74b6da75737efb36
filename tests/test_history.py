"""History maintenance: identifiers, incremental runs appending in place, merge idempotence."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stallwatch import scheduled
from stallwatch.operators.history import assign_ids, merge_history, with_continued_ids
from stallwatch.plans.ingest import ingest_run, merge_into_history
from stallwatch.scheduled import scheduled_run
from stallwatch.schemas import HISTORY_COLUMNS
from stallwatch.sources.history import append_history, read_history, write_history
from stallwatch.sources.tables import Tables


def test_ids_continue_across_loads_under_any_partitioning(spark):
    base = dt.datetime(2025, 10, 1)
    first = spark.createDataFrame([(base + dt.timedelta(minutes=i), "s", f"f{i}", i) for i in (3, 1, 2)],
                                  "event_utc timestamp_ntz, server_name string, file_name string, file_offset bigint")
    loaded = assign_ids(first.repartition(3), 1)
    second = spark.createDataFrame([(base + dt.timedelta(minutes=i), "s", f"f{i}", i) for i in (5, 4)],
                                   "event_utc timestamp_ntz, server_name string, file_name string, file_offset bigint")
    more = with_continued_ids(second.repartition(2), loaded.select("id"))
    ids = sorted((r["file_offset"], r["id"]) for r in loaded.unionByName(more.select(*loaded.columns)).collect())
    assert ids == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]


def test_incremental_run_appends_in_place_once(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.01"
    t = Tables(spark, tables)
    path = str(tmp_path / "history")
    write_history(t.timeouts_history, path)
    before = read_history(spark, path).count()
    now = "2025-12-06 00:00:00"
    added = ingest_run(spark, t.xe_records, t.export_files, t.monitored_servers, t.timeout_exceptions, path, now)
    n_added = added.count()
    assert n_added > 0
    after = read_history(spark, path)
    assert after.count() == before + n_added
    assert after.select("id").distinct().count() == before + n_added
    again = ingest_run(spark, t.xe_records, t.export_files, t.monitored_servers, t.timeout_exceptions, path, now)
    assert again.count() == 0
    assert read_history(spark, path).count() == before + n_added


def test_runs_are_separate_and_can_be_repeated(spark, data_root, tmp_path, monkeypatch):
    t = Tables(spark, f"{data_root}/sf0.001")
    history, ledger, rejects = (str(tmp_path / name) for name in ("history", "ledger", "rejects"))
    write_history(t.timeouts_history, history)
    # A made-up broken record in a file that landed early.
    first_file = t.export_files.orderBy("landed_utc").select("server_name", "file_name").limit(1)
    broken = first_file.select("*", F.lit(1).cast("bigint").alias("file_offset"), F.lit("login").alias("event_name"),
                               F.lit("<event").alias("event_data"))
    records = t.xe_records.union(broken)

    def run(now, **parameters):
        rows = scheduled_run(spark, records, t.export_files, t.monitored_servers, t.timeout_exceptions, history,
                             ledger, now, rejects, recipients="team@example.com", **parameters)
        return {r["server_name"]: r for r in rows.collect()}

    before = read_history(spark, history).count()
    first = run("2025-11-01 00:00:00", threshold=0)
    n_first = sum(r["appended_rows"] for r in first.values())
    batches = lambda: spark.read.parquet(f"{ledger}/*/batch-*").count()
    assert 0 < n_first <= batches() and read_history(spark, history).count() == before + batches()

    # The second run breaks off after half of its batch was appended.
    def half(batch, path):
        append_history(batch.filter("id % 2 = 0"), path)
        raise RuntimeError("interrupted")

    monkeypatch.setattr(scheduled, "append_history", half)
    with pytest.raises(RuntimeError, match="interrupted"):
        run("2025-12-06 00:00:00", threshold=0)
    monkeypatch.undo()
    assert before + n_first < read_history(spark, history).count() < before + batches()
    second = run("2025-12-06 00:00:00", threshold=0)
    after = read_history(spark, history)
    assert after.count() == after.select("id").distinct().count() == before + batches()
    assert all(row["window_start"] >= first[server]["window_start"] for server, row in second.items())
    assert all(r["alert"] == r["mailed"] == (r["total_timeouts"] > 0) for r in second.values())
    n_rejects = spark.read.parquet(rejects).count()

    assert run("2025-12-06 00:00:00", threshold=0) == second
    with pytest.raises(ValueError, match="time order"):
        run("2025-11-20 00:00:00")
    third = run("2025-12-06 00:00:01")
    assert sum(r["total_timeouts"] for r in third.values()) == 0
    assert n_rejects == spark.read.parquet(rejects).select("file_name", "file_offset").distinct().count() > 0

    report = run("2025-12-06 00:00:00", only_report=True, start="2025-10-01", end="2025-11-01", threshold=10 ** 6)
    assert sum(r["total_timeouts"] for r in report.values()) > 0 and not any(r["alert"] for r in report.values())
    assert read_history(spark, history).count() == after.count()


def test_merge_is_idempotent_in_place(spark, data_root, tmp_path):
    from stallwatch.plans.capture import surviving_timeouts
    tables = f"{data_root}/sf0.01"
    t = Tables(spark, tables)
    path = str(tmp_path / "history")
    write_history(t.timeouts_history, path)
    source = surviving_timeouts(t.xe_records, t.monitored_servers, t.timeout_exceptions)
    once = merge_into_history(spark, source, path)
    n_once = once.count()
    twice = merge_into_history(spark, source, path)
    assert twice.count() == n_once
    pure = merge_history(read_history(spark, path), source)
    assert pure.count() == n_once
    assert set(once.columns) == set(HISTORY_COLUMNS)
    assert once.filter(F.col("id").isNull()).count() == 0

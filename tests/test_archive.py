"""The archive of old history and timeouts brought back after rules were withdrawn, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stallwatch.operators.reports import filter_window, summarize_timeouts
from stallwatch.plans import archive as arch
from stallwatch.plans.ingest import restore_hidden_timeouts
from stallwatch.schemas import HISTORY, HISTORY_COLUMNS
from stallwatch.sources.history import append_history, read_history, write_history

DAY = dt.datetime(2025, 9, 1)
KEY = "file_name string, file_offset bigint"


def history_rows(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(c) for c in HISTORY.names) for r in rows], HISTORY).select(*HISTORY_COLUMNS)


def random_history(spark, n: int = 300, first_id: int = 1):
    r = random.Random(first_id)
    rows = []
    for i in range(n):
        at = r.choice([None, *[DAY + dt.timedelta(minutes=30 * r.randrange(200)) for _ in range(9)]])
        rows.append({"id": first_id + i, "server_name": r.choice("ab"), "event_time": at, "event_date": at and at.date(),
                     "object_name": r.choice([None, "p", "P ", "q"]), "query_type": r.choice([None, "rpc"]), "result": "2",
                     **{c: r.choice([None, -3, 5, 8]) for c in ("cpu_time", "duration", "physical_reads", "writes", "row_count")}})
    return history_rows(spark, rows)


def same(a, b) -> bool:
    return a.exceptAll(b.select(a.columns)).isEmpty() and b.exceptAll(a.select(b.columns)).isEmpty()


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('history')}/history"
    write_history(random_history(spark), path)
    return path


def test_reports_stay_the_same_and_cutoffs_rise(spark, stored, tmp_path):
    before = read_history(spark, stored)
    step, once = f"{tmp_path}/steps", f"{tmp_path}/once"
    arch.archive_history(spark, stored, step, "2025-09-02 05:00:00")
    got = arch.archive_history(spark, stored, step, "2025-09-03 07:00:00")
    assert same(got, arch.archive_history(spark, stored, once, "2025-09-03 07:00:00")) and got.count() > 20
    assert same(got, arch.archive_history(spark, stored, step, "2025-09-01 07:00:00"))
    left = read_history(spark, arch.current_tables(spark, stored, step)[0])
    assert same(left, read_history(spark, arch.current_tables(spark, stored, once)[0]))
    assert left.count() + got.agg(F.sum("n_rows")).first()[0] == before.count()
    newest = lambda h: {tuple(r) for r in h.groupBy("server_name").agg(F.max("event_time")).collect()} | set(h.agg(F.max("id")).first())
    assert newest(left) == newest(before) and left.filter("event_time is null").count() == before.filter("event_time is null").count()
    for start, end in (("2025-08-01 00:00:00", "2025-10-01 00:00:00"), ("2025-09-01 04:00:00", "2025-09-03 11:00:00")):
        want = summarize_timeouts(filter_window(before, start, end), ["server_name"])
        assert same(arch.summarize_with_archive(left, got, start, end), want)
        hour = F.date_format("event_time", "HH").alias("hour")
        hours = filter_window(left, start, end).select("server_name", hour, F.lit(1).cast("bigint").alias("n_rows")).union(
            filter_window(got, start, end, col="hour_end").select("server_name", "hour", "n_rows"))
        assert same(hours.groupBy("server_name", "hour").agg(F.sum("n_rows").alias("n")),
                    filter_window(before, start, end).groupBy("server_name", hour).agg(F.count("id").alias("n")))


@pytest.mark.parametrize("step", ["hourly_totals", "merged_archive"])
def test_broken_run_is_repeated(spark, stored, tmp_path, monkeypatch, step):
    path, ledger = f"{tmp_path}/history", f"{tmp_path}/ledger"
    write_history(read_history(spark, stored), path)

    def broken(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as m:
        m.setattr(arch, step, broken)
        with pytest.raises(RuntimeError):
            arch.archive_history(spark, path, ledger, "2025-09-03 07:00:00")
    assert arch.current_tables(spark, path, ledger) == (path, None)
    # Rows loaded before the repetition stay in history.
    append_history(random_history(spark, 20, 1000), path)
    got = arch.archive_history(spark, path, ledger, "2025-09-03 07:00:00")
    assert same(got, arch.archive_history(spark, stored, f"{tmp_path}/other", "2025-09-03 07:00:00"))
    left = read_history(spark, arch.current_tables(spark, path, ledger)[0])
    assert left.count() + got.agg(F.sum("n_rows")).first()[0] == 320 and left.filter("id >= 1000").count() == 20


def test_cutoff_within_an_hour_and_empty_history(spark, stored, tmp_path):
    with pytest.raises(ValueError):
        arch.archive_history(spark, stored, f"{tmp_path}/l", "2025-09-03 07:30:00")
    write_history(random_history(spark).limit(0), f"{tmp_path}/none")
    assert arch.archive_history(spark, f"{tmp_path}/none", f"{tmp_path}/l", "2025-09-03 07:00:00").isEmpty()


def test_withdrawn_rules(spark, tmp_path):
    row = lambda sql, session=1, **more: {"server_name": "s", "event_utc": DAY, "event_time": DAY, "event_date": DAY.date(), "username": "u",
                                          "database_name": "d", "sql_text": sql, "session_id": session, **more}
    path = f"{tmp_path}/history"
    write_history(history_rows(spark, [row("stored", id=7), row("newest", id=9, event_time=DAY + dt.timedelta(hours=1))]), path)
    late = DAY + dt.timedelta(hours=2)
    found = [row("hidden"), row("hidden"), row("hidden", None), row("stored"), row("twin"), row("later", event_time=late),
             row("other user", username="x"), row(None), row("elsewhere", server_name="new")]
    found = [tuple(r.get(c) for c in HISTORY.names) + ("f", i) for i, r in enumerate(found)]
    timeouts = spark.createDataFrame(found, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in HISTORY) + ", " + KEY)
    rules = spark.createDataFrame([(1, "%", "U ", "d"), (2, "%win", "u", "d"), (3, "tw%", "u", "d")],
                                  "id int, sql_text string, username string, database_name string")
    gone = lambda *ids: rules.filter(F.col("id").isin(*ids)).select("id")
    assert restore_hidden_timeouts(spark, timeouts, rules, gone(2), path).isEmpty()  # rules 1 and 3 still hide it
    got = restore_hidden_timeouts(spark, timeouts, rules, gone(1), path).collect()
    assert sorted((r.id, r.sql_text, r.session_id) for r in got) == [(10, "hidden", 1), (11, "hidden", None)]
    assert restore_hidden_timeouts(spark, timeouts, rules, gone(1), path).isEmpty()
    assert read_history(spark, path).count() == 4

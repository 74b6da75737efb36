"""Running sums over all tasks, against brute force on made-up spans and files."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from stallwatch.operators.analysis import blocked_time, timeout_bursts
from stallwatch.operators.audit import rollover_losses
from stallwatch.streaming.bursts import joined_runs

START = dt.datetime(2025, 11, 3)  # a Monday


def test_blocked_time_of_random_spans(spark):
    r = random.Random(12)
    rows = [(s, START + dt.timedelta(microseconds=r.randrange(60, 400)), r.choice([None, 0, -3, *range(1, 50)]))
            for s in ("a", "b", "b", "b") for _ in range(60)]
    rows += [("alone", START, 7), ("alone", START + dt.timedelta(microseconds=5), 5), ("none", START, None)]
    got = {g.server_name: g for g in blocked_time(
        spark.createDataFrame(rows, "server_name string, event_utc timestamp_ntz, duration bigint").repartition(5)).collect()}
    assert got.keys() == {"a", "b", "alone"}
    for server, row in got.items():
        spans = [(e - dt.timedelta(microseconds=d), e) for s, e, d in rows if s == server and d and d > 0]
        running = {}
        for a, b in spans:
            while a < b:
                running[a] = running.get(a, 0) + 1
                a += dt.timedelta(microseconds=1)
        peak = max(running.values())
        assert (row.n_requests, row.blocked_us, row.sum_duration) == (len(spans), len(running), sum(running.values()))
        assert (row.peak, row.peak_start) == (peak, min(t for t, n in running.items() if n == peak))
    assert got["alone"].peak == 1 and got["alone"].blocked_us == got["alone"].sum_duration


def test_bursts_of_random_times(spark):
    r = random.Random(4)
    rows = [(s, r.choice(["p", "P ", "q", None]), r.choice([None, *[r.randrange(40) * 60 * k for k in (1, 5, 9)]])) for s in "aaab" for _ in range(90)]
    df = spark.createDataFrame([(s, n, t if t is None else START + dt.timedelta(seconds=t)) for s, n, t in rows],
                               "server_name string, object_name string, event_utc timestamp_ntz")
    want = set()
    for server in "ab":
        for key, shown in (("p", "P "), ("q", "q")):
            times = [(t, t, 1) for s, n, t in rows if s == server and n and n.lower().strip() == key and t is not None]
            want |= {(server, shown, START + dt.timedelta(seconds=a), START + dt.timedelta(seconds=b), n)
                     for a, b, n in joined_runs(times, 120) if n >= 3}
    got = [tuple(b) for b in timeout_bursts(df.repartition(5), gap_minutes=2, min_rows=3).collect()]
    assert len(got) == len(want) > 6 and set(got) == want


def test_files_overwritten_before_they_are_read(spark):
    # Files of one hour each: the run at 16:00 finds those closed since 06:00, with up to nine newer ones.
    hour = lambda h: START + dt.timedelta(hours=h)
    rows = [("s", f"f{h:02d}", hour(h), hour(h + 1) if h < 20 else None) for h in range(21)]
    files = spark.createDataFrame(rows, "server_name string, file_name string, o timestamp_ntz, c timestamp_ntz")
    instant = lambda c: F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(c)))
    files = files.select("server_name", "file_name", instant("o").alias("opened_utc"), instant("c").alias("closed_utc"))
    timeouts = spark.createDataFrame([("f06",), ("f06",), ("f15",)], "file_name string")
    servers = spark.createDataFrame([], "server_name string, utc_offset_minutes int")
    (row,) = rollover_losses(files, timeouts, servers, ring_files=10).collect()
    # f06 closes at 07:00 and is read at 16:00, when f07 to f16 are there; f15 closes at 16:00 and is read at once.
    assert tuple(row) == ("s", 20, 10, 1, 2)

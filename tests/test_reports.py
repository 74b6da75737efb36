"""Report semantics on hand-built history rows."""

from __future__ import annotations

import datetime as dt

import pytest

from stallwatch.functions.calendar import next_report_time
from stallwatch.operators import render, reports
from stallwatch.schemas import HISTORY

T0 = dt.datetime(2025, 9, 10, 9, 0, 0)


def _history(spark, rows):
    """Rows given as dicts of history columns; the rest NULL."""
    full = []
    for i, r in enumerate(rows):
        base = {f.name: None for f in HISTORY.fields}
        base.update({"id": i + 1, "server_name": "s1", "event_time": T0, "query_type": "rpc", "result": "Abort"})
        base.update(r)
        base["event_date"] = base["event_time"].date() if base["event_time"] else None
        full.append(tuple(base[f.name] for f in HISTORY.fields))
    return spark.createDataFrame(full, HISTORY)


def test_name_keys_and_integer_averages(spark):
    h = _history(spark, [{"object_name": "A", "duration": 1}, {"object_name": "a ", "duration": 2},
                         {"object_name": "a", "duration": None}, {"object_name": "B", "duration": None}])
    rows = {r["object_name"]: r for r in reports.summarize_timeouts(h).collect()}
    assert set(rows) == {"A", "B"}
    assert rows["A"]["n_timeouts"] == 3 and rows["A"]["avg_duration"] == 1
    assert rows["B"]["avg_duration"] is None


def test_null_names_count_zero_but_total_counts_all(spark):
    h = _history(spark, [{"object_name": None, "cpu_time": 5}] * 3)
    s = reports.summarize_timeouts(h).first()
    assert s["n_timeouts"] == 0 and s["sum_cpu"] == 15
    assert reports.count_timeouts(h).first()["total_timeouts"] == 3
    tl = reports.hourly_timeline(h).collect()
    assert len(tl) == 24 and all(r["pos1"] is None for r in tl)
    alert = reports.evaluate_alert(reports.count_timeouts(h), threshold=0).first()
    assert alert["alert"] is True


def test_ties_break_by_name_and_keep_ten(spark):
    h = _history(spark, [{"object_name": f"obj{c}"} for c in "kjihgfedcba"])
    top = reports.top_timeouts(h, 10).orderBy("pos").collect()
    assert [r["object_name"] for r in top] == [f"obj{c}" for c in "abcdefghij"]


def test_timeline_folds_days_and_sums_to_counts(spark):
    h = _history(spark, [{"object_name": "p", "event_time": T0},
                         {"object_name": "p", "event_time": T0 + dt.timedelta(days=1)},
                         {"object_name": "q", "event_time": T0 + dt.timedelta(hours=5)}])
    tl = {r["hour"]: r for r in reports.hourly_timeline(h).collect()}
    assert tl["09"]["pos1"] == 2 and tl["14"]["pos2"] == 1 and tl["10"]["pos1"] is None


def test_window_bounds(spark):
    start, end = dt.datetime(2025, 9, 1), dt.datetime(2025, 9, 2)
    h = _history(spark, [{"event_time": start}, {"event_time": end}, {"event_time": None}])
    kept = reports.filter_window(h, start, end).collect()
    assert [r["event_time"] for r in kept] == [end]


def test_threshold_is_strict(spark):
    totals = spark.createDataFrame([("a", 5), ("b", 6), ("c", 0)], "server_name string, total_timeouts bigint")
    got = {r["server_name"]: r["alert"] for r in reports.evaluate_alert(totals, threshold=5).collect()}
    assert got == {"a": False, "b": True, "c": False}


def test_display_text(spark):
    top = spark.createDataFrame(
        [("s", 1, "<b>&_x0020_ż", "rpc", None, 1999, 125000, 0, None, 1234567, -1234, 1)],
        "server_name string, pos int, object_name string, query_type string, result string, sum_cpu bigint, "
        "avg_duration bigint, sum_physical_reads bigint, sum_logical_reads bigint, sum_writes bigint, "
        "avg_row_count bigint, n_timeouts bigint")
    r = render.format_summary(top).first()
    assert (r["cpu"], r["duration_s"], r["physical_reads"], r["logical_reads"], r["writes"]) == \
        ("1", "0.13", "", "0", "1 234 567")
    assert r["row_count"] == "-1 234" and r["result"] == "n/a"
    html = render.render_rows(render.format_summary(top), "pos", ["object_name"]).first()["_body"]
    assert "&lt;b&gt;&amp;_x0020_ż" in html


@pytest.mark.parametrize("ts,expected", [
    (dt.datetime(2025, 10, 3, 16, 0, 0), dt.datetime(2025, 10, 3, 16, 0, 0)),      # Friday 16:00
    (dt.datetime(2025, 10, 3, 16, 0, 1), dt.datetime(2025, 10, 6, 6, 0, 0)),       # Friday 16:00:01
    (dt.datetime(2025, 10, 4, 12, 0, 0), dt.datetime(2025, 10, 6, 6, 0, 0)),       # Saturday
    (dt.datetime(2025, 10, 5, 23, 0, 0), dt.datetime(2025, 10, 6, 6, 0, 0)),       # Sunday
    (dt.datetime(2025, 10, 7, 5, 59, 59), dt.datetime(2025, 10, 7, 6, 0, 0)),      # Tuesday early
    (dt.datetime(2025, 10, 7, 6, 0, 1), dt.datetime(2025, 10, 7, 16, 0, 0)),
])
def test_report_calendar(spark, ts, expected):
    df = spark.createDataFrame([(ts,)], "t timestamp_ntz")
    assert df.select(next_report_time("t").alias("r")).first()["r"] == expected


def test_hour_truncation_ignores_session_zone(spark):
    from stallwatch.functions.times import HOUR_MICROS, truncate_ntz

    df = spark.createDataFrame([(dt.datetime(2025, 10, 26, 2, 59, 59, 999999),), (dt.datetime(1969, 12, 31, 23, 30),)],
                               "t timestamp_ntz")
    got = [r["h"] for r in df.select(truncate_ntz("t", HOUR_MICROS).alias("h")).collect()]
    assert got == [dt.datetime(2025, 10, 26, 2, 0), dt.datetime(1969, 12, 31, 23, 0)]
    assert dict(df.select(truncate_ntz("t", HOUR_MICROS).alias("h")).dtypes)["h"] == "timestamp_ntz"


def test_local_time_by_offset_and_by_zone(spark):
    from stallwatch.operators.timeouts import to_local_time

    df = spark.createDataFrame([(dt.datetime(2024, 7, 1, 10, 0),), (dt.datetime(2024, 1, 1, 10, 0),)],
                               "event_utc timestamp_ntz")
    fixed = [r["event_time"] for r in to_local_time(df, 60).orderBy("event_utc").collect()]
    zoned = [r["event_time"] for r in to_local_time(df, tz="Europe/Warsaw").orderBy("event_utc").collect()]
    assert fixed == [dt.datetime(2024, 1, 1, 11, 0), dt.datetime(2024, 7, 1, 11, 0)]
    assert zoned == [dt.datetime(2024, 1, 1, 11, 0), dt.datetime(2024, 7, 1, 12, 0)]

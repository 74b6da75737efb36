"""Contending statements, lasting changes and tables behind timeouts, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from stallwatch.operators.contention import contending_statements
from stallwatch.operators.shifts import level_shifts
from stallwatch.operators.table_use import tables_behind_timeouts

START = dt.datetime(2025, 11, 3)


@pytest.mark.parametrize("tasks", [1, 7])
def test_pairs_of_requests_that_ran_together(spark, tasks):
    r = random.Random(3)
    rows = [(s, r.choice(["a", "A ", "b", "c", None]), START + dt.timedelta(microseconds=r.randrange(300)), r.choice([None, 0, *range(1, 40)]))
            for s in ("hot", "hot", "hot", "cold") for _ in range(60)]
    # One request that runs all the time, equal ones, and two that only touch.
    rows += [("hot", "long", START + dt.timedelta(microseconds=400), 500), *[("same", "x", START, 9)] * 4]
    rows += [("touch", "x", START, 9), ("touch", "y", START + dt.timedelta(microseconds=5), 5)]
    df = spark.createDataFrame(rows, "server_name string, object_name string, event_utc timestamp_ntz, duration bigint")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(g.server_name, g.object_a, g.object_b): (g.meetings, g.shared_us) for g in contending_statements(df).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spans = [(s, n.lower().strip(), int((e - START) / dt.timedelta(microseconds=1)), d) for s, n, e, d in rows if n and d]
    shown = defaultdict(lambda: "~")
    for s, n, _, d in rows:
        if n and d:
            shown[s, n.lower().strip()] = min(shown[s, n.lower().strip()], n)
    want = defaultdict(lambda: (0, 0))
    for i, (s, n, e, d) in enumerate(spans):
        for s2, n2, e2, d2 in spans[:i]:
            shared = min(e, e2) - max(e - d, e2 - d2)
            if s == s2 and shared > 0:
                pair = s, *sorted([shown[s, n], shown[s, n2]])
                want[pair] = want[pair][0] + 1, want[pair][1] + shared
    assert got == dict(want) and got["same", "x", "x"] == (6, 54)
    assert not any(s == "touch" for s, _, _ in got)


def best_cut(counts: list[int]) -> tuple[int, Fraction]:
    def squares(part: list[int]) -> Fraction:
        return sum((n - Fraction(sum(part), len(part))) ** 2 for n in part)
    left = [squares(counts[:c]) + squares(counts[c:]) for c in range(1, len(counts))]
    return left.index(min(left)) + 1, 1 - min(left) / squares(counts)


def test_best_cut_of_random_counts(spark):
    r = random.Random(8)
    days = 9
    counts = {f"s{i}": [r.choice([0, 0, 0, 1, 2, 5]) for _ in range(days)] for i in range(60)}
    counts |= {"tie": [1, 0, 0, 0, 0, 0, 0, 0, 1], "steady": [2] * days, "last": [0] * 8 + [1], "rise": [1] * 4 + [3] * 5}
    day = dt.date(2025, 10, 1)
    rows = [(n.upper() if i % 2 else n + " ", day + dt.timedelta(i)) for n, c in counts.items() for i in range(days) for _ in range(c[i])]
    rows += [("rise", day - dt.timedelta(1)), ("rise", day + dt.timedelta(days)), (None, day), ("rise", None)]
    got = {g.object_name.lower().strip(): g for g in level_shifts(
        spark.createDataFrame(rows, "object_name string, event_date date"), "2025-10-01", "2025-10-09").collect()}
    assert got.keys() == {n for n, c in counts.items() if len(set(c)) > 1}
    for name, g in got.items():
        c = counts[name]
        cut, explained = best_cut(c)
        assert (g.n_timeouts, (g.shift_date - day).days) == (sum(c), cut), name
        assert (g.mean_before, g.mean_after) == pytest.approx((sum(c[:cut]) / cut, sum(c[cut:]) / (days - cut)))
        assert g.explained == pytest.approx(float(explained)) and 0 < g.explained <= 1
    assert got["rise"].explained == 1


STATEMENTS = {
    "select * from Orders o join [dbo].[Order Lines] as l on l.id = o.id -- from Nothing": {"dbo.Orders": 0, "dbo.Order Lines": 0},
    "/* from Nothing */ INSERT INTO sales.T (a) SELECT 'from x' FROM other..S": {"sales.T": 1, "other:dbo.S": 0},
    "update a set x = 1 from dbo.T a where 1 = 1": {"dbo.T": 1},
    "DELETE TOP (5) FROM [T]]x]": {"dbo.T]x": 1},
    "delete t from T t join U on 1 = 1": {"dbo.T": 1, "dbo.U": 0},
    "with c as (select 1 from A), d (x) as (select 2 from B) select * from c join d on 1 = 1": {"dbo.A": 0, "dbo.B": 0},
    "merge into T using (select 1 from S) s on 1 = 1 when matched then update set x = 1 when not matched then insert values (1)":
        {"dbo.T": 1, "dbo.S": 0},
    "exec sp_executesql N'select * from T where a = ''from U'' and b = @b', N'@b int', @b = 1": {"dbo.T": 0},
    "EXEC ('truncate me; update X set a = ''it'''": {"dbo.X": 1},
    "select * from #tmp, dbo.f(1) cross apply dbo.g(2) x join @rows r on 1 = 1": {},
    "select * from srv.db.dbo.Far": {"srv.db.dbo.Far": 0},
    "exec dbo.usp_Load @id = 1": {}, "": {}, "select 'open from T": {}, "select * from T t1 join T t2 on 1 = 1": {"dbo.T": 0},
}


def test_tables_of_statements(spark):
    rows = [(str(i), "f", i, "db", text, 10, None) for i, text in enumerate([*STATEMENTS, None])]
    rows += [("sum", "g", i, db, "SELECT 1 FROM " + t, 10, i) for i, (db, t) in enumerate([("Db", "T"), ("db ", "dbo.t"), (None, "T")])]
    got = defaultdict(dict)
    for g in tables_behind_timeouts(spark.createDataFrame(
            rows, "server_name string, file_name string, file_offset bigint, database_name string, sql_text string, duration bigint, "
                  "logical_reads bigint")).collect():
        if g.server_name == "sum":
            got["sum"][g.database_name] = g.table_name, g.n_timeouts, g.sum_duration, g.sum_logical_reads
        else:
            name = g.table_name if g.database_name == "db" else f"{g.database_name}:{g.table_name}"
            got[g.server_name][name] = g.n_writing
            assert g.n_timeouts == 1
    assert got.pop("sum") == {"Db": ("dbo.T", 2, 20, 1), None: ("dbo.T", 1, 10, 2)}
    assert {text: got[str(i)] for i, text in enumerate(STATEMENTS)} == STATEMENTS

"""Distributed numbering, exact percentiles and components against brute force."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from stallwatch.operators.common import global_row_number, nearest_rank_percentiles
from stallwatch.operators.components import connected_components, hub_components


def test_global_row_number_matches_sorting(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int, i int").repartition(7)
    got = {(r["k"], r["i"]): r["rn"] for r in
           global_row_number(df, [F.col("v").asc(), F.col("i").asc()], ["k"], "rn").collect()}
    for k in {r[0] for r in rows}:
        part = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        assert [got[(k, r[2])] for r in part] == list(range(1, len(part) + 1))


def test_global_row_number_without_keys(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(5)
    got = sorted((r["v"], r["rn"]) for r in global_row_number(df, [F.col("v")], (), "rn").collect())
    assert [rn for _, rn in got] == list(range(1, 1001))


def test_nearest_rank_percentiles(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice("xyz"), rnd.choice([None, rnd.randint(0, 10_000)])) for _ in range(700)]
    df = spark.createDataFrame(rows, "k string, v bigint")
    got = {r["k"]: r for r in nearest_rank_percentiles(df, ["k"], "v", {"p50": 50, "p95": 95}).collect()}
    for k in "xyz":
        vals = sorted(v for kk, v in rows if kk == k and v is not None)
        n = len(vals)
        assert got[k]["n"] == n
        assert got[k]["p50"] == vals[math.ceil(0.5 * n) - 1]
        assert got[k]["p95"] == vals[math.ceil(0.95 * n) - 1]
        assert got[k]["max_value"] == vals[-1]


def test_components_match_breadth_first_search(spark):
    rnd = random.Random(11)
    edges = [(f"n{rnd.randint(0, 40):02d}", rnd.randint(0, 25)) for _ in range(60)]
    df = spark.createDataFrame(edges, "node string, hub int").withColumn("label", F.col("node"))
    got = {r["node"]: r["component"] for r in hub_components(df, ["node"], ["hub"], "label").collect()}
    adj: dict[str, set] = {}
    for n, h in edges:
        adj.setdefault(n, set()).update(m for m, g in edges if g == h)
    for start in adj:
        seen, todo = {start}, [start]
        while todo:
            for m in adj[todo.pop()]:
                if m not in seen:
                    seen.add(m)
                    todo.append(m)
        assert got[start] == min(seen)


def test_scan_extreme_matches_brute_force(spark):
    from stallwatch.operators.common import scan_extreme

    rnd = random.Random(7)
    # One hot key holds most rows, so it spans several range partitions.
    rows = [(rnd.choice(["hot"] * 8 + ["a", "b"]), i, rnd.randint(0, 1000)) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, o int, v int").repartition(6)
    before = {(r["k"], r["o"]): r["m"] for r in
              scan_extreme(df, ["k"], ["o"], F.col("v"), "m", kind="max").collect()}
    after = {(r["k"], r["o"]): r["m"] for r in
             scan_extreme(df, ["k"], ["o"], F.col("v"), "m", kind="min", following=True).collect()}
    for k, o, _ in rows:
        prev = [v for kk, oo, v in rows if kk == k and oo < o]
        nxt = [v for kk, oo, v in rows if kk == k and oo > o]
        assert before[(k, o)] == (max(prev) if prev else None)
        assert after[(k, o)] == (min(nxt) if nxt else None)

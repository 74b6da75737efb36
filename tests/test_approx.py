"""Approximate answers stay within their stated error against exact brute force."""

from __future__ import annotations

from collections import Counter

from stallwatch.operators.approx import approx_distinct_statements, approx_duration_quantiles, approx_heavy_hitters
from stallwatch.plans.capture import surviving_timeouts
from stallwatch.sources.tables import Tables


def _surviving(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    return surviving_timeouts(t.xe_records, t.monitored_servers, t.timeout_exceptions).cache()


def test_heavy_hitters_error_bounds(spark, data_root):
    s = _surviving(spark, data_root)
    rows = [r["object_name"] for r in s.select("object_name").collect()]
    keys = Counter(None if n is None else n.rstrip(" ").lower() for n in rows)
    total = sum(keys.values())
    got = {r["object_name"]: r["est_count"] for r in approx_heavy_hitters(s).collect()}
    got_keys = {None if n is None else n.rstrip(" ").lower(): c for n, c in got.items()}
    for k, c in keys.items():
        if c >= 0.01 * total:
            assert k in got_keys
        if c < 0.009 * total:
            assert k not in got_keys
    for k, est in got_keys.items():
        assert abs(est - keys[k]) <= 0.001 * total


def test_heavy_hitters_with_tiny_summaries(spark, data_root):
    s = _surviving(spark, data_root).repartition(8)
    total = s.count()

    def key(n):
        return None if n is None else n.rstrip(" ").lower()

    exact = Counter(key(r["object_name"]) for r in s.select("object_name").collect())
    got = {key(r["object_name"]): r["est_count"] for r in approx_heavy_hitters(s, 0.05, k=50).collect()}
    for k, est in got.items():
        assert est <= exact[k] and exact[k] - est <= total / 51
    for k, c in exact.items():
        if c >= 0.05 * total:
            assert k in got


def test_quantiles_rank_error(spark, data_root):
    s = _surviving(spark, data_root)
    values: dict = {}
    for r in s.select("object_name", "duration").collect():
        if r["duration"] is not None:
            key = None if r["object_name"] is None else r["object_name"].rstrip(" ").lower()
            values.setdefault(key, []).append(r["duration"])
    for r in approx_duration_quantiles(s).collect():
        key = None if r["object_name"] is None else r["object_name"].rstrip(" ").lower()
        vals = sorted(values[key])
        assert r["n"] == len(vals)
        for col, p in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert r[col] in vals
            rank = sum(v <= r[col] for v in vals) / len(vals)
            assert rank >= p - 0.01 - 1e-9 and sum(v < r[col] for v in vals) / len(vals) <= p + 0.01


def test_distinct_statements_within_five_percent(spark, data_root):
    s = _surviving(spark, data_root)
    exact: dict = {}
    for r in s.select("server_name", "sql_text").collect():
        exact.setdefault(r["server_name"], set())
        if r["sql_text"] is not None:
            exact[r["server_name"]].add(r["sql_text"])
    for r in approx_distinct_statements(s).collect():
        truth = len(exact[r["server_name"]])
        if truth < 100:
            assert r["distinct_statements"] == truth
        else:
            assert abs(r["distinct_statements"] - truth) <= 0.05 * truth

"""Outputs without fixed SQL: reports, outbox, components, near duplicates, clusters, forecast."""

from __future__ import annotations

from collections import defaultdict
from random import Random

from pyspark.sql import functions as F

from stallwatch.jobs import analysis, reports
from stallwatch.operators.analysis import fingerprint
from stallwatch.operators.similarity import near_duplicate_batches
from stallwatch.plans.capture import surviving_timeouts
from stallwatch.sources.tables import Tables


def test_report_bodies_and_outbox(spark, data_root):
    tables = f"{data_root}/sf0.01"
    html = {r["server_name"]: r for r in reports.render_report_html(spark, tables).collect()}
    alerts = {r["server_name"]: r for r in reports.evaluate_alert(spark, tables).collect()}
    assert set(html) == set(alerts)
    for name, r in html.items():
        assert r["body"].startswith("<html>") and r["body"].endswith("</html>")
        assert f"Total timeouts: {alerts[name]['total_timeouts']}" in r["body"]
        assert "<b>" not in r["body"].replace("<body>", "")
    top = reports.format_summary(spark, tables).filter(F.col("pos") == 1).collect()
    for r in top:
        if r["server_name"] not in html:
            continue  # inactive servers get no report
        escaped = r["object_name"].replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
        assert escaped in html[r["server_name"]]["body"]
    servers = {r["server_name"]: r for r in Tables(spark, tables).monitored_servers.collect()}
    outbox = reports.build_outbox(spark, tables).collect()
    expected = {n for n, a in alerts.items() if a["alert"] and servers[n]["recipients"] is not None}
    assert {r["server_name"] for r in outbox} == expected
    for r in outbox:
        assert r["subject"].startswith(f"[{r['server_name']}]") and r["subject"].endswith("2025-10-04")
        assert r["body_format"] == "HTML" and r["profile"] == servers[r["server_name"]]["mail_profile"]
        assert r["recipients"] == servers[r["server_name"]]["recipients"]


def test_co_timeout_components_match_search(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    s = surviving_timeouts(t.xe_records, t.monitored_servers, t.timeout_exceptions)
    rows = s.select("server_name", "object_name", "transaction_id").collect()
    names, by_tx = {}, defaultdict(set)
    for r in rows:
        if r["object_name"] is None:
            continue
        key = (r["server_name"], r["object_name"].rstrip(" ").lower())
        names[key] = min(names.get(key, r["object_name"]), r["object_name"])
        if r["transaction_id"] not in (None, 0):
            by_tx[(r["server_name"], r["transaction_id"])].add(key)
    adj = defaultdict(set)
    for keys in by_tx.values():
        for k in keys:
            adj[k] |= keys - {k}
    got = {(r["server_name"], r["object_name"]): (r["component"], r["size"])
           for r in analysis.co_timeout_components(spark, f"{data_root}/sf0.01").collect()}
    want = {}
    for start in [k for k in adj if adj[k]]:
        seen, todo = {start}, [start]
        while todo:
            for m in adj[todo.pop()]:
                if m not in seen:
                    seen.add(m)
                    todo.append(m)
        want[(start[0], names[start])] = (min(names[k] for k in seen), len(seen))
    assert got == want


def test_near_duplicates_group_equal_shapes(spark, data_root):
    out = analysis.near_duplicate_batches(spark, f"{data_root}/sf0.01").collect()
    assert out and all(r["group_texts"] >= 2 for r in out)
    groups = defaultdict(set)
    for r in out:
        groups[r["shape"]].add(r["group_key"])
    assert all(len(keys) == 1 for keys in groups.values())
    t = Tables(spark, f"{data_root}/sf0.01")
    s = surviving_timeouts(t.xe_records, t.monitored_servers, t.timeout_exceptions)
    shapes = (s.filter((F.col("query_type") == "batch") & F.col("sql_text").isNotNull())
              .select(F.col("sql_text"), fingerprint(F.col("sql_text")).alias("shape")).distinct()
              .groupBy("shape").agg(F.count("*").alias("texts")).filter("texts >= 2").collect())
    grouped = {r["shape"] for r in out}
    assert {r["shape"] for r in shapes} <= grouped


def test_near_duplicates_keep_unrelated_statements_apart(spark):
    # Made-up statements: all share a long phrase, which is under half of each.
    r = Random(8)
    name = lambda: "".join(r.choice("abcdefgh") for _ in range(6))
    phrase = " ".join(name() for _ in range(20))
    apart = [f"select {phrase} from {' '.join(name() for _ in range(24))}" for _ in range(40)]
    copies = [apart[0] + " option", apart[0] + " where x = 1", apart[0] + " where x = 2"]
    rows = [("batch", text) for text in [*apart, *copies, copies[0]]] + [("rpc", apart[1] + " x"), ("batch", None)]
    out = near_duplicate_batches(spark.createDataFrame(rows, "query_type string, sql_text string")).collect()
    assert {row.sql_text: row.n_timeouts for row in out} == {apart[0]: 1, copies[0]: 2, copies[1]: 1, copies[2]: 1}
    assert {(row.group_key, row.group_texts, row.group_timeouts) for row in out} == {(apart[0], 4, 5)}


def test_clusters_and_forecast_shapes(spark, data_root):
    clusters = analysis.statement_clusters(spark, f"{data_root}/sf0.01").collect()
    assert clusters and {r["cluster"] for r in clusters} <= {0, 1, 2, 3}
    assert all(r["profile"] in {"cpu-bound", "scan", "write-heavy", "waiting (blocking)", "light"} for r in clusters)
    fc = analysis.timeout_forecast(spark, f"{data_root}/sf0.01").collect()
    per_server = defaultdict(list)
    for r in fc:
        per_server[r["server_name"]].append(r)
    assert all(len(v) == 7 for v in per_server.values())
    assert all(r["predicted_timeouts"] >= 0 for r in fc)

"""Properties: idempotent suppression, timeline sums, independence from partitioning,
and the rule-pattern translation against a brute-force matcher."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from compare import rows_of_spark
from stallwatch.functions.patterns import like_pattern_regex
from stallwatch.operators import reports
from stallwatch.operators.suppression import suppress_exceptions
from stallwatch.plans.capture import timeouts_from_records
from stallwatch.sources.history import read_history
from stallwatch.sources.tables import Tables, table_path


def test_suppression_is_idempotent(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    once = suppress_exceptions(timeouts_from_records(t.xe_records, t.monitored_servers), t.timeout_exceptions)
    twice = suppress_exceptions(once, t.timeout_exceptions)
    assert rows_of_spark(once) == rows_of_spark(twice)


def test_timeline_columns_sum_to_legend_counts(spark, data_root):
    h = read_history(spark, table_path(f"{data_root}/sf0.01", "timeouts_history"))
    w = reports.filter_window(h, "2025-09-01 00:00:00", "2025-10-04 00:00:00")
    legend = {(r["server_name"], r["pos"]): (r["object_name"], r["n_timeouts"])
              for r in reports.top_objects(w).collect()}
    sums = (reports.hourly_timeline(w).groupBy("server_name")
            .agg(*[F.sum(f"pos{i}").alias(f"s{i}") for i in range(1, 11)]).collect())
    for r in sums:
        for i in range(1, 11):
            name, n = legend.get((r["server_name"], i), (None, 0))
            assert (r[f"s{i}"] or 0) == (n if name is not None else 0)


def test_reports_ignore_partitioning(spark, data_root):
    h = read_history(spark, table_path(f"{data_root}/sf0.01", "timeouts_history"))
    w = reports.filter_window(h, "2025-09-01 00:00:00", "2025-10-04 00:00:00")
    base = rows_of_spark(reports.top_timeouts(w))
    for n in (1, 5, 13):
        assert rows_of_spark(reports.top_timeouts(w.repartition(n))) == base


def _like(pattern: str, text: str) -> bool:
    """Brute-force matcher: does the pattern match some substring of the text?"""
    tokens, i = [], 0
    while i < len(pattern):
        if pattern[i] == "[":
            j = pattern.find("]", i + 1)
            if j < 0:
                return False
            tokens.append(("class", pattern[i + 1:j]))
            i = j + 1
        else:
            tokens.append(("char", pattern[i]))
            i += 1

    def one(tok, ch):
        kind, val = tok
        if kind == "char":
            return val == "_" or val.lower() == ch.lower()
        neg = val.startswith("^")
        body = val[1:] if neg else val
        if body == "":
            return False
        hit, k = False, 0
        while k < len(body):
            if k + 2 < len(body) and body[k + 1] == "-":
                lo, hi = body[k].lower(), body[k + 2].lower()
                hit = hit or lo <= ch.lower() <= hi
                k += 3
            else:
                hit = hit or body[k].lower() == ch.lower()
                k += 1
        return hit != neg

    def match_at(ti, si, s):
        if ti == len(tokens):
            return True
        if tokens[ti] == ("char", "%"):
            return any(match_at(ti + 1, k, s) for k in range(si, len(s) + 1))
        return si < len(s) and one(tokens[ti], s[si]) and match_at(ti + 1, si + 1, s)

    return any(match_at(0, start, text) for start in range(len(text) + 1))


def test_patterns_agree_with_brute_force(spark):
    rnd = random.Random(17)
    alphabet = ["a", "B", "c", "1", "%", "_", "[a-c]", "[^1]", "[", ".", "\\", " ", "é"]
    cases = []
    for _ in range(400):
        pattern = "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 4)))
        text = "".join(rnd.choice("aAbBcC1. \\é\n") for _ in range(rnd.randint(0, 8)))
        cases.append((pattern, text))
    df = spark.createDataFrame(cases, "p string, t string")
    got = df.select("p", "t", F.regexp_like("t", like_pattern_regex("p")).alias("m")).collect()
    for r in got:
        assert r["m"] == _like(r["p"], r["t"]), (r["p"], r["t"])

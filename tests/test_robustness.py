"""Odd input that must neither stop a job nor change other rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stallwatch.functions.patterns import like_pattern_regex
from stallwatch.operators.analysis import fingerprint, inner_statement, timeout_bursts
from stallwatch.operators.components import connected_components
from stallwatch.operators.forecast import timeout_forecast
from stallwatch.operators.parsing import parse_events, quarantine_bad_records


def test_long_and_unended_literals(spark):
    # Made-up statements with very long or unterminated string literals.
    texts = ["select '" + "x" * 200_000 + "'", "select '" + "''" * 100_000 + "' + 5", "select 'a''b''c", "select 'abc"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    shapes = [r[0] for r in df.orderBy("i").select(fingerprint(F.col("t"))).collect()]
    assert shapes == ["select ?", "select ? + ?", "select ?'c", "select 'abc"]
    inner = spark.createDataFrame([("exec N'a''b' , N'c'",), ("exec 'a'",), ("N'" + "y" * 200_000 + "'",)], "t string")
    assert [r[0] for r in inner.select(inner_statement(F.col("t"))).collect()] == ["a'b", None, "y" * 200_000]


def test_backward_ranges_match_nothing(spark):
    cases = [("[z-a]", "m", False), ("[z-ab]", "b", True), ("[^z-a]", "m", True), ("[a-c]", "b", True), ("[]", "x", False)]
    df = spark.createDataFrame(cases, "p string, t string, want boolean").withColumn("rx", like_pattern_regex("p"))
    assert all(r.want == r.got for r in df.select("want", F.expr("t rlike rx").alias("got")).collect())


def test_text_after_the_root_element_is_malformed(spark):
    # Made-up event records.
    event = '<event name="rpc_completed" timestamp="2025-10-01T00:00:00.000Z"></event>'
    bodies = [event, event + "\n ", event + "garbage", event + event]
    df = spark.createDataFrame([("s", "f", i, "rpc_completed", b) for i, b in enumerate(bodies)],
                               "server_name string, file_name string, file_offset bigint, event_name string, event_data string")
    assert {r.file_offset for r in parse_events(df).collect()} == {0, 1}
    assert {(r.file_offset, r.reason) for r in quarantine_bad_records(df).collect()} == {(2, "malformed"), (3, "malformed")}


def test_unused_columns_are_not_shuffled(spark):
    df = spark.createDataFrame([("s", "f", 1, "rpc_completed", "<event/>")],
                               "server_name string, file_name string, file_offset bigint, event_name string, event_data string")
    plan = parse_events(df).groupBy("server_name").count()._jdf.queryExecution().optimizedPlan().toString()
    above = plan[:plan.index("Generate")]
    assert "statement" not in above and "batch_text" not in above


def test_long_chain_is_one_component(spark):
    order = [(i * 7919) % 1009 for i in range(1009)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a int, b int")
    found = connected_components(edges).collect()
    assert len(found) == 1009 and {r.component for r in found} == {0}


def test_forecast_starts_after_the_run_and_ignores_later_events(spark):
    # Made-up history: ten timeouts on Mondays and two on other days, and one event from a clock years ahead.
    days = [dt.date(2025, 9, 1) + dt.timedelta(days=i) for i in range(56)]
    rows = [("s", d) for d in days for _ in range(10 if d.weekday() == 0 else 2)] + [("s", dt.date(2029, 1, 1))]
    got = timeout_forecast(spark.createDataFrame(rows, "server_name string, event_date date"), "2025-10-26").collect()
    assert sorted(r.forecast_date for r in got) == [dt.date(2025, 10, 27) + dt.timedelta(days=i) for i in range(7)]
    assert all(abs(r.predicted_timeouts - (10 if r.forecast_date.weekday() == 0 else 2)) < 1 for r in got)


def test_burst_gap_is_exact(spark):
    start = dt.datetime(2025, 10, 1)
    at = lambda name, gap: [("s", name, start + i * gap) for i in range(5)]
    rows = at("within", dt.timedelta(minutes=5)) + at("beyond", dt.timedelta(minutes=5, microseconds=1))
    df = spark.createDataFrame(rows, "server_name string, object_name string, event_utc timestamp_ntz")
    assert [r.object_name for r in timeout_bursts(df).collect()] == ["within"]

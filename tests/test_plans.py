"""Physical plans: JVM-side parsing, pushed filters, broadcast suppression, partial top-k."""

from __future__ import annotations

from stallwatch.jobs import reports
from stallwatch.plans.capture import surviving_timeouts
from stallwatch.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_surviving_timeouts_plan(spark, data_root):
    spark.catalog.clearCache()
    t = Tables(spark, f"{data_root}/sf0.01")
    df = surviving_timeouts(t.xe_records, t.monitored_servers, t.timeout_exceptions)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("from_xml(") == 1
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "PushedFilters: [In(event_name" in plan


def test_report_window_is_pushed_and_top_k_is_partial(spark, data_root):
    spark.catalog.clearCache()
    df = reports.top_timeouts(spark, f"{data_root}/sf0.01")
    plan = _plan(df)
    assert "GreaterThan(event_time" in plan and "LessThanOrEqual(event_time" in plan
    assert "WindowGroupLimit" in plan
    assert "ReadSchema: struct<server_name" in plan and "sql_text" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_written_history_prunes_partitions(spark, data_root, tmp_path):
    from stallwatch.plans.capture import surviving_timeouts
    from stallwatch.operators.history import assign_ids
    from stallwatch.sources.history import read_history, write_history

    t = Tables(spark, f"{data_root}/sf0.001")
    path = str(tmp_path / "history")
    write_history(assign_ids(surviving_timeouts(t.xe_records, t.monitored_servers, t.timeout_exceptions), 1), path)
    window = read_history(spark, path, "2025-10-05 00:00:00", "2025-10-06 00:00:00", prune_dates=True)
    plan = _plan(window)
    assert "PartitionFilters: [isnotnull(event_date" in plan and "event_date#" in plan.split("PartitionFilters:")[1]
    every = read_history(spark, path).filter("event_time > '2025-10-05' and event_time <= '2025-10-06'").count()
    assert window.count() == every

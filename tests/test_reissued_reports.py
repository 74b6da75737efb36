"""Live reports and their corrections: the same for any batches and repeated batches, on made-up records."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from stallwatch.schemas import RULES, SERVERS
from stallwatch.streaming.reissue import LIVE_RECORDS, ReportPaths, corrected_reports, process_batch, run_reports

MONDAY = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)


def record(i: int, server: str, hour: float, landed: float) -> tuple:
    """A made-up timeout ``hour`` hours after Monday 00:00 UTC."""
    at = (MONDAY + dt.timedelta(hours=hour)).strftime("%Y-%m-%dT%H:%M:%S")
    return (server, f"{server}.xel", i, "sql_batch_completed", f'<event name="sql_batch_completed" timestamp="{at}Z"><data name="result">'
            '<value>2</value></data></event>', MONDAY + dt.timedelta(hours=landed))


# Server a is an hour ahead of UTC: its 06:00 report is sent at 05:00 UTC.  Server z isn't in the inventory.
ROWS = [record(0, "a", 1, 1), record(1, "a", 2, 5), record(2, "a", 3, 5.5), record(3, "a", 4, 40), record(4, "a", 6, 7),
        record(5, "b", 1, 50), record(6, "z", 5, 6), record(7, "z", 5, 6.5), record(8, "a", 20, 51),
        ("a", "a.xel", 9, "sql_batch_completed", "<event", MONDAY + dt.timedelta(hours=9))]


def test_reports_do_not_depend_on_batches(spark, tmp_path):
    inventory = [("a", True, 60, 2), ("b", True, None, None)]
    servers = spark.createDataFrame([tuple(dict(zip(("server_name", "active", "utc_offset_minutes", "threshold"), s)).get(c)
                                           for c in SERVERS.names) for s in inventory], SERVERS)
    rules = spark.createDataFrame([], RULES)
    day = lambda d, h: dt.datetime(2025, 12, d, h)
    want = {("a", day(1, 6)): (2, 4, False, True, 40), ("b", day(1, 6)): (0, 1, False, True, 50), ("z", day(1, 6)): (1, 2, True, True, 6.5),
            ("a", day(2, 6)): (0, 1, False, False, 51)}
    sent = []
    for parts in ([len(ROWS)], [3, 5, 6, 8, len(ROWS)]):
        folder = tmp_path / str(len(parts))
        paths = ReportPaths(*(str(folder / name) for name in ("reports", "states", "rejects", "checkpoint")))
        rows, start = sorted(ROWS, key=lambda r: r[-1]), 0
        for end in parts:  # each part lands while the stream is stopped, with a copy of the first record
            spark.createDataFrame([*rows[start:end], rows[0]], LIVE_RECORDS).coalesce(1).write.mode("append").parquet(str(folder / "landing"))
            run_reports(spark, str(folder / "landing"), servers, rules, paths)
            start = end
        got = {(r.server_name, r.report_time): (r.first_total, r.final_total, r.first_alert, r.final_alert, r.hours) for r in corrected_reports(
            spark, servers, paths.states).withColumn("hours", (F.unix_seconds("corrected_utc") - MONDAY.timestamp()) / 3600).collect()}
        assert got == want
        log = spark.read.parquet(paths.reports).collect()
        first = Counter((r.server_name, r.report_time, r.total) for r in log if r.kind == "report")
        assert set(first.values()) == {1} and ("b", day(2, 16), 0) in first
        last = {(r.server_name, r.report_time): r.total for r in sorted(log, key=lambda r: r.batch) if r.kind == "correction"}
        assert last == {key: values[1] for key, values in want.items()}
        assert spark.read.parquet(paths.quarantine).count() == 1
        sent.append(first)
    assert sent[0] == sent[1]
    # A batch that is repeated after a restart changes nothing.
    process_batch(spark.createDataFrame(rows[8:], LIVE_RECORDS), 4, servers, rules, paths)
    assert sorted(map(str, spark.read.parquet(paths.reports).collect())) == sorted(map(str, log))

"""Live bursts: the same result for any batching, order and restarts, and every change logged once."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from stallwatch.schemas import RULES, SERVERS, XE_RECORDS
from stallwatch.streaming.bursts import current_bursts, joined_runs, run_bursts
from stallwatch.streaming.ingest import IngestPaths

START = dt.datetime(2025, 12, 1)


def record(i: int, second: int, name: str) -> tuple:
    """A made-up timeout of a procedure."""
    at = (START + dt.timedelta(seconds=second)).isoformat()
    return ("srv", f"srv/live_{i % 7}.xel", i, "rpc_completed",
            f'<event name="rpc_completed" timestamp="{at}Z"><data name="result"><value>2</value></data>'
            f'<data name="object_name"><value>{name}</value></data></event>')


def test_runs_join_across_a_late_row():
    assert joined_runs([(0, 4, 2), (9, 9, 1)], 4) == [(0, 4, 2), (9, 9, 1)]
    assert joined_runs([(0, 4, 2), (9, 9, 1), (6, 6, 1)], 4) == [(0, 9, 4)]


def test_bursts_do_not_depend_on_batches_or_restarts(spark, tmp_path):
    r = random.Random(9)
    times = [r.randrange(3600 * 6) for _ in range(140)] + [300 * i for i in range(5)]
    rows = [record(i, t, r.choice(["usp_A", "USP_A ", "usp_b"])) for i, t in enumerate(times)]
    rows += rows[:20] + [("srv", "srv/live_9.xel", 1, "rpc_completed", "<event")]
    names = {row[2]: row[4].split("<value>")[2].split("<")[0].rstrip().lower() for row in rows[:-1]}
    want = {("srv", name, START + dt.timedelta(seconds=a), START + dt.timedelta(seconds=b), n) for name in ("usp_a", "usp_b")
            for a, b, n in joined_runs([(t, t, 1) for i, t in enumerate(times) if names[i] == name], 300) if n >= 5}
    assert len(want) > 3
    servers, rules = spark.createDataFrame([], SERVERS), spark.createDataFrame([], RULES)
    for parts in (1, 4):
        folder = tmp_path / str(parts)
        paths = IngestPaths(*(str(folder / name) for name in ("log", "rejects", "checkpoint")))
        r.shuffle(rows)
        for part in range(parts):  # each part lands while the stream is stopped
            spark.createDataFrame(rows[part::parts], XE_RECORDS).coalesce(2).write.mode("append").parquet(str(folder / "landing"))
            run_bursts(spark, str(folder / "landing"), servers, rules, paths, files_per_trigger=1)
        assert {tuple(b) for b in current_bursts(spark, paths.sink).collect()} == want
        log = spark.read.parquet(paths.sink).groupBy("server_name", "object_key", "burst_start", "burst_end", "n_timeouts").agg(
            F.count_if(F.col("change") == "emit").alias("emits"), F.count_if(F.col("change") == "withdraw").alias("withdrawals")).collect()
        assert all(row.emits == 1 and row.withdrawals <= 1 for row in log) and (len(log) > len(want))
        assert spark.read.parquet(paths.quarantine).count() == 1

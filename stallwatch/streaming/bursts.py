"""Bursts of one statement's timeouts, shown live while they grow.

A burst is a run of timeouts of one statement on one server with short gaps.  A
late row can extend a burst, join two, or turn a run that was too short into one.
So the stream writes a change log: a burst that changes is withdrawn as it was
emitted, then emitted anew.

The state of a statement is its runs, each as start, end and number of rows; rows
themselves are not kept.  It has no watermark, since files may land at any time.
Two runs whose spans touch within the gap are one run, so every task reduces its
rows to runs before the shuffle, and a busy statement burdens no task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stallwatch.functions.keys import name_key
from stallwatch.functions.times import EPOCH_NTZ, micros_between, ntz
from stallwatch.streaming.ingest import IngestPaths, rejected_records, store_parsed, surviving_records

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GAP_MICROS = 5 * 60 * 1_000_000
LEAST_ROWS = 5
KEY = ["server_name", "object_key"]
CHANGE = "change string, server_name string, object_key string, first bigint, last bigint, n_timeouts bigint"
LOG = "change string, server_name string, object_key string, burst_start timestamp_ntz, burst_end timestamp_ntz, n_timeouts bigint"


def joined_runs(runs: Iterable[tuple[int, int, int]], gap: int) -> list[tuple[int, int, int]]:
    """Runs ``(first, last, rows)`` in order, those at most ``gap`` apart made one."""
    found: list[tuple[int, int, int]] = []
    for first, last, rows in sorted(runs):
        if found and first - found[-1][1] <= gap:
            start, end, held = found[-1]
            found[-1] = start, max(end, last), held + rows
        else:
            found.append((first, last, rows))
    return found


def burst_changes(timeouts: DataFrame, gap: int = GAP_MICROS, least_rows: int = LEAST_ROWS) -> DataFrame:
    """The change log of bursts over a stream of timeouts: ``emit`` and ``withdraw`` rows.

    Rows without an object name or a time are left out.  Names are compared in
    lower case without trailing spaces.  Times at most ``gap`` microseconds apart
    belong to one run, and a run of ``least_rows`` rows or more is a burst.
    """

    def runs_of_task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(*key, *run) for key, times in frame.groupby(KEY)["at"] for run in joined_runs(((t, t, 1) for t in times), gap)]
            yield pd.DataFrame(rows, columns=[*KEY, "first", "last", "n"])

    def step(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = list(zip(*state.get)) if state.exists else []
        new = [run for frame in frames for run in zip(frame["first"].tolist(), frame["last"].tolist(), frame["n"].tolist())]
        after = joined_runs([*before, *new], gap)
        state.update(tuple(map(list, zip(*after))))
        old, now = ({run for run in runs if run[2] >= least_rows} for runs in (before, after))
        rows = [("withdraw", *key, *run) for run in sorted(old - now)] + [("emit", *key, *run) for run in sorted(now - old)]
        yield pd.DataFrame(rows, columns=["change", *KEY, "first", "last", "n_timeouts"])

    named = timeouts.filter(F.col("object_name").isNotNull() & F.col("event_utc").isNotNull())
    times = named.select("server_name", name_key("object_name").alias("object_key"), micros_between(ntz(EPOCH_NTZ), F.col("event_utc")).alias("at"))
    runs = times.mapInPandas(runs_of_task, "server_name string, object_key string, first bigint, last bigint, n bigint")
    changes = runs.groupBy(*KEY).applyInPandasWithState(
        step, CHANGE, "first array<bigint>, last array<bigint>, n array<bigint>", "append", GroupStateTimeout.NoTimeout)
    time = lambda micros: F.timestamp_add("MICROSECOND", F.col(micros), ntz(EPOCH_NTZ))
    return changes.select("change", *KEY, time("first").alias("burst_start"), time("last").alias("burst_end"), "n_timeouts")


def run_bursts(spark: SparkSession, landing_dir: str, servers: DataFrame, rules: DataFrame, paths: IngestPaths,
               files_per_trigger: int | None = None) -> None:
    """Process all that has landed into the change log at ``paths.sink``; rejected records go to quarantine.

    Both sinks have a commit log, so a restart loses and repeats no change.
    """
    _, schema = store_parsed(spark, landing_dir, paths, files_per_trigger=files_per_trigger)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        # Each task of the parser writes a file.
        reader = reader.option("maxFilesPerTrigger", files_per_trigger * spark.sparkContext.defaultParallelism)
    parsed = reader.parquet(paths.parsed)
    changes = burst_changes(surviving_records(parsed, servers, rules))
    started = [rows.writeStream.format("parquet").outputMode("append").option("path", path)
               .option("checkpointLocation", f"{paths.checkpoint}/{name}").trigger(availableNow=True).start()
               for rows, path, name in ((changes, paths.sink, "bursts"), (rejected_records(parsed), paths.quarantine, "quarantine"))]
    for query in started:
        query.awaitTermination()


def current_bursts(spark: SparkSession, log: str) -> DataFrame:
    """The bursts in a change log that have not been withdrawn."""
    burst = [*KEY, "burst_start", "burst_end", "n_timeouts"]
    return (spark.read.schema(LOG).parquet(log).groupBy(*burst)
            .agg((F.count_if(F.col("change") == "emit") - F.count_if(F.col("change") == "withdraw")).alias("held"))
            .filter("held > 0").select(*burst))

"""Live views over the surviving-timeout stream: window counts and threshold alerts.

Window counts keep one state row per server and window, a size set by the
number of servers and the time covered, not by the number of events.  No
event-time watermark is used, so late files of any age still update their
windows; results are emitted in update mode and written by ``foreachBatch``
into an upsert log (one folder per micro-batch, rewritten when a batch is
replayed), whose newest version per key is the current answer.
"""

from __future__ import annotations

import sys
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stallwatch.functions.calendar import next_report_time

# Functions of this module run inside Python workers; shipping them by value
# means executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _write_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def latest_versions(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The newest row per key of an upsert log written by :func:`_write_batch`."""
    full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    log = spark.read.schema(full).parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return log.withColumn("_v", F.row_number().over(w)).filter(F.col("_v") == 1).drop("_v", "batch")


def window_counts(rows: DataFrame, duration: str, slide: str | None = None,
                  with_duration_sum: bool = True) -> DataFrame:
    """Per server and event-time window on ``event_utc``: rows (and summed duration)."""
    win = F.window("event_utc", duration, slide) if slide else F.window("event_utc", duration)
    aggs = [F.count(F.lit(1)).alias("n_timeouts")]
    if with_duration_sum:
        aggs.append(F.sum("duration").alias("sum_duration"))
    return (rows.groupBy("server_name", win.alias("w")).agg(*aggs)
            .select("server_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *[a for a in ("n_timeouts", "sum_duration") if a == "n_timeouts" or with_duration_sum]))


def start_upsert_query(df: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run an updating aggregation into an upsert log; restarts replay idempotently."""
    w = (df.writeStream.outputMode("update").foreachBatch(_write_batch(out_path))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


ALERT_OUTPUT = T.StructType([
    T.StructField("server_name", T.StringType()),
    T.StructField("report_time", T.TimestampNTZType()),
    T.StructField("n_timeouts", T.LongType()),
    T.StructField("trigger_utc", T.TimestampNTZType()),
    T.StructField("first_alert", T.BooleanType()),
])
ALERT_STATE = T.StructType([
    T.StructField("n", T.LongType()),
    T.StructField("alerted", T.BooleanType()),
    T.StructField("utc", T.ArrayType(T.TimestampNTZType())),
    T.StructField("file", T.ArrayType(T.StringType())),
    T.StructField("offset", T.ArrayType(T.LongType())),
])


def _alert_step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per server and report: count rows and keep only the threshold+1 earliest.

    The state holds the count, whether an alert was already raised and the
    ``threshold + 1`` smallest (event_utc, file_name, file_offset) keys, so it
    stays small however many rows a report gets and late rows still land in
    the right order.
    """
    server, report_time, threshold = key
    keep = int(threshold) + 1
    if state.exists:
        n, alerted, utc, files, offsets = state.get
        kept = pd.DataFrame({"event_utc": list(utc), "file_name": list(files), "file_offset": list(offsets)})
    else:
        n, alerted = 0, False
        kept = pd.DataFrame({"event_utc": pd.Series(dtype="datetime64[us]"),
                             "file_name": pd.Series(dtype=object), "file_offset": pd.Series(dtype="int64")})
    for pdf in batches:
        n += len(pdf)
        fresh = pdf[["event_utc", "file_name", "file_offset"]]
        kept = fresh if kept.empty else pd.concat([kept, fresh], ignore_index=True)
        kept = kept.sort_values(["event_utc", "file_name", "file_offset"], kind="mergesort").head(keep)
    newly = False
    if n > threshold:
        newly = not alerted
        alerted = True
        trigger = kept.iloc[keep - 1]["event_utc"]
        yield pd.DataFrame({"server_name": [server], "report_time": [report_time], "n_timeouts": [n],
                            "trigger_utc": [trigger], "first_alert": [newly]})
    state.update((n, alerted, list(kept["event_utc"]), list(kept["file_name"]),
                  [int(x) for x in kept["file_offset"]]))


def alert_updates(rows: DataFrame, servers: DataFrame) -> DataFrame:
    """Stream of (server, report period) alert states whose count passed the threshold."""
    th = servers.select("server_name", F.coalesce("threshold", F.lit(0)).cast("long").alias("threshold"))
    keyed = (rows.join(th, "server_name", "left").fillna(0, ["threshold"])
             .withColumn("report_time", next_report_time("event_time"))
             .select("server_name", "report_time", "threshold", "event_utc", "file_name", "file_offset"))
    return (keyed.groupBy("server_name", "report_time", "threshold")
            .applyInPandasWithState(_alert_step, ALERT_OUTPUT, ALERT_STATE, "update",
                                    GroupStateTimeout.NoTimeout))


def start_alerts(rows: DataFrame, servers: DataFrame, out_path: str, outbox_path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Alert states into an upsert log, and each alert's first message into the outbox.

    The ``alerted`` flag lives in the checkpointed state, so an alert is sent
    once even across restarts; a replayed batch rewrites its own folders.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        # Both outputs come from one run of the state step.
        batch = batch.persist()
        try:
            batch.drop("first_alert").write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")
            (batch.filter(F.col("first_alert"))
             .select("server_name", "report_time", "n_timeouts", "trigger_utc",
                     F.concat(F.lit("["), F.col("server_name"), F.lit("] timeouts above threshold for report "),
                              F.date_format("report_time", "yyyy-MM-dd HH:mm")).alias("subject"))
             .write.mode("overwrite").parquet(f"{outbox_path}/batch={batch_id}"))
        finally:
            batch.unpersist()

    w = (alert_updates(rows, servers).writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()

"""Scheduled reports from the live feed: sent when due, and sent again when later files change them.

One stream reads the feed, each record once.  Every batch writes its own folders: the
reports that fell due, corrections of reports sent before, the changed states of
reports, and rejected records.  A batch that is repeated after a restart writes the
same folders again, so no report is lost or sent twice.

The state of a report is a row of counts.  Reports are never closed: a row may land
at any time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from stallwatch.functions.calendar import next_report_time, run_times_between
from stallwatch.functions.times import add_minutes, ntz, utc_wall
from stallwatch.operators.common import broadcast_if_small, materialize
from stallwatch.operators.parsing import parse_records
from stallwatch.operators.suppression import suppress_exceptions
from stallwatch.operators.timeouts import timeout_events, timeout_kinds_filter
from stallwatch.schemas import XE_RECORDS
from stallwatch.streaming.ingest import QUARANTINE_COLUMNS

KEY = ["server_name", "report_time"]
STATE = ("server_name string, report_time timestamp_ntz, due timestamp_ntz, on_time bigint, late bigint, last_landed timestamp, "
         "sent boolean, clock timestamp_ntz")


LIVE_RECORDS = T.StructType([*XE_RECORDS.fields, T.StructField("landed_utc", T.TimestampType())])


@dataclass
class ReportPaths:
    """Where a stream of reports keeps them, their states, rejected records and its checkpoint."""

    reports: str
    states: str
    quarantine: str
    checkpoint: str


def report_states(spark: SparkSession, path: str, before_batch: int | None = None) -> DataFrame:
    """The newest state of each report, of all batches or of those before ``before_batch``."""
    if before_batch == 0:
        return spark.createDataFrame([], STATE)
    log = spark.read.schema(f"{STATE}, batch bigint").parquet(path)
    log = log if before_batch is None else log.filter(F.col("batch") < before_batch)
    values = [c for c in log.columns if c not in (*KEY, "batch")]
    return log.groupBy(*KEY).agg(F.max_by(F.struct(*values), "batch").alias("s")).select(*KEY, "s.*")


def _settings(servers: DataFrame) -> DataFrame:
    return broadcast_if_small(servers.select("server_name", F.coalesce("utc_offset_minutes", F.lit(0)).alias("_offset")))


def _with_due(rows: DataFrame, servers: DataFrame) -> DataFrame:
    """``due``: when the report of ``report_time`` is sent, in UTC."""
    return rows.join(_settings(servers), "server_name", "left").withColumn(
        "due", add_minutes("report_time", -F.coalesce("_offset", F.lit(0)))).drop("_offset")


def reports_due(spark: SparkSession, servers: DataFrame, after: dt.datetime, until: dt.datetime) -> DataFrame:
    """The scheduled reports of active servers that fall due after ``after``, up to ``until`` (both UTC)."""
    days = [str((t + dt.timedelta(days=d)).date()) for t, d in ((after, -1), (until, 1))]
    times = servers.filter("active").select("server_name", F.explode(run_times_between(*days)).alias("report_time"))
    return _with_due(times, servers).filter((F.col("due") > ntz(after)) & (F.col("due") <= ntz(until)))


def with_alert(reports: DataFrame, servers: DataFrame, totals: dict[str, str]) -> DataFrame:
    """Add for each total, named by ``totals``, whether it is above 0 and above the server's threshold."""
    limit = broadcast_if_small(servers.select("server_name", F.coalesce("threshold", F.lit(0)).alias("_threshold")))
    above = lambda total: (F.col(total) > 0) & (F.col(total) > F.coalesce("_threshold", F.lit(0)))
    return reports.join(limit, "server_name", "left").withColumns({name: above(t) for name, t in totals.items()}).drop("_threshold")


def process_batch(batch: DataFrame, batch_id: int, servers: DataFrame, rules: DataFrame, paths: ReportPaths) -> None:
    """Write what a batch of new records, each with ``landed_utc``, changes."""
    spark = batch.sparkSession
    write = lambda rows, path: rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    parsed = materialize(parse_records(batch, keep_payload=True, carry=("landed_utc",)))
    write(parsed.filter(F.col("reject_reason").isNotNull()).withColumnRenamed("reject_reason", "reason").select(*QUARANTINE_COLUMNS),
          paths.quarantine)
    first, clock = parsed.agg(F.min(utc_wall("landed_utc")), F.max(utc_wall("landed_utc"))).first()
    if clock is None:
        return write(spark.createDataFrame([], STATE), paths.states)
    before = report_states(spark, paths.states, batch_id)
    last = before.agg(F.max("clock")).first()[0]
    clock = max(clock, last or clock)

    good = parsed.filter(F.col("reject_reason").isNull() & timeout_kinds_filter())
    rows = suppress_exceptions(timeout_events(good, servers, ("landed_utc",)), rules)
    rows = _with_due(rows.withColumn("report_time", next_report_time("event_time")), servers)
    on_time = utc_wall("landed_utc") <= F.col("due")
    new = rows.groupBy(*KEY, "due").agg(F.count_if(on_time).alias("on_time"), F.count_if(~on_time).alias("late"),
                                        F.max("landed_utc").alias("last_landed"), F.count(F.lit(1)).alias("new"))
    parts = before.unionByName(new, allowMissingColumns=True).unionByName(
        reports_due(spark, servers, last or first, clock), allowMissingColumns=True)
    now = parts.groupBy(*KEY).agg(
        F.min("due").alias("due"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("on_time", "late", "new")],
        F.max("last_landed").alias("last_landed"), F.coalesce(F.bool_or("sent"), F.lit(False)).alias("was_sent"))
    now = now.withColumn("sent", F.col("due") <= ntz(clock))
    changed = materialize(now.filter("new > 0 or sent != was_sent"))

    first_issue = changed.filter("sent and not was_sent").select(*KEY, F.lit("report").alias("kind"), F.col("on_time").alias("total"))
    again = changed.filter("sent and new > 0 and (was_sent or late > 0)").select(
        *KEY, F.lit("correction").alias("kind"), (F.col("on_time") + F.col("late")).alias("total"))
    write(with_alert(first_issue.union(again), servers, {"alert": "total"}), paths.reports)
    # The clock is kept even if no report changes.
    tick = spark.range(1).select(F.lit(None).cast("string").alias("server_name"), ntz(clock).alias("clock"))
    states = changed.withColumn("clock", ntz(clock)).drop("new", "was_sent")
    write(states.unionByName(tick, allowMissingColumns=True), paths.states)


def run_reports(spark: SparkSession, landing_dir: str, servers: DataFrame, rules: DataFrame, paths: ReportPaths,
                files_per_trigger: int | None = None) -> None:
    """Process all that has landed since the last call; files are read in order of their arrival."""
    reader = spark.readStream.schema(LIVE_RECORDS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    records = reader.parquet(landing_dir).dropDuplicates(["file_name", "file_offset"])
    records.writeStream.foreachBatch(lambda batch, i: process_batch(batch, i, servers, rules, paths)).option(
        "checkpointLocation", paths.checkpoint).trigger(availableNow=True).start().awaitTermination()


def corrected_reports(spark: SparkSession, servers: DataFrame, states: str) -> DataFrame:
    """Reports that rows landing after they were sent have changed: total and alert as sent, and as they are now."""
    late = report_states(spark, states).filter("late > 0").select(
        *KEY, F.col("on_time").alias("first_total"), (F.col("on_time") + F.col("late")).alias("final_total"),
        F.col("last_landed").alias("corrected_utc"))
    return with_alert(late, servers, {"first_alert": "first_total", "final_alert": "final_total"}).select(
        *KEY, "first_total", "final_total", "first_alert", "final_alert", "corrected_utc")

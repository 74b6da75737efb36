"""The scheduled job: ingest what has landed, then report on it, run after run.

``python -m stallwatch.scheduled TABLES_DIR --history PATH --ledger PATH`` does a run
for the current time; the other options choose run times, window, threshold and
recipients, a folder of event files as the source, or a report without a load.

Every step of a run is kept in a ledger, so a run that failed can be repeated: it
loads what is missing and nothing twice.
"""

from __future__ import annotations

import argparse
import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from stallwatch.functions.times import ntz
from stallwatch.operators.common import broadcast_if_small, materialize
from stallwatch.operators.history import cursors, incremental_batch, landed_by
from stallwatch.plans.capture import capture_outputs
from stallwatch.plans.ingest import append_rejects, fixed_batch
from stallwatch.plans.reporting import build_reports
from stallwatch.schemas import HISTORY_COLUMNS
from stallwatch.session import build_session
from stallwatch.sources.event_files import read_event_records
from stallwatch.sources.history import append_history, read_history
from stallwatch.sources.ledger import RunLedger
from stallwatch.sources.tables import Tables

REPORT_TABLES = ["summary", "timeline", "alerts", "html", "outbox"]


def append_missing(spark: SparkSession, batch: DataFrame, history_path: str) -> None:
    """Append the rows of a stored batch that history doesn't have yet."""
    first, last = batch.agg(F.min("event_date"), F.max("event_date")).first()
    if first is not None:
        stored = read_history(spark, history_path).filter(F.col("event_date").between(F.lit(first), F.lit(last)))
        append_history(fixed_batch(batch.join(stored.select("id"), "id", "left_anti")), history_path)


def settle_earlier_runs(spark: SparkSession, ledger: RunLedger, run: str, history_path: str) -> None:
    """Finish the loads of earlier runs that were interrupted after their batch was stored."""
    steps = ledger.complete()
    if any(step == "windows" and other > run for other, step in steps if not other.startswith("report")):
        raise ValueError(f"a later run than {run} has loaded already; runs follow in time order")
    for (other, step), path in steps.items():
        if step == "batch" and other < run and (other, "loaded") not in steps:
            append_missing(spark, spark.read.parquet(path), history_path)


def scheduled_run(spark: SparkSession, records: DataFrame, files: DataFrame | None, servers: DataFrame, rules: DataFrame,
                  history_path: str, ledger_path: str, now_utc: dt.datetime | str, quarantine_path: str | None = None,
                  only_report: bool = False, start: dt.datetime | str | None = None, end: dt.datetime | str | None = None,
                  threshold: int | None = None, recipients: str | None = None, profile: str | None = None,
                  top: int = 10) -> DataFrame:
    """Append new timeouts to the history at ``history_path`` and report on each active server.

    A server's window goes from the newest event stored before this run to the
    run time in its own clock, so runs report on separate windows.  With
    ``only_report`` nothing is loaded, and the window goes from ``start`` (or a day
    before the run time) to ``end`` (or the run time).  ``threshold``,
    ``recipients`` and ``profile`` replace those of the server inventory.
    ``files`` tells when files landed; without it all have.

    One row per active server: ``run_utc``, ``window_start``, ``window_end``,
    ``appended_rows``, ``total_timeouts``, ``threshold``, ``alert`` and ``mailed``.  The
    report tables, messages included, are steps of the run in the ledger.

    A load that is repeated gives the same rows and changes nothing.  One that was
    interrupted is finished by its repetition or by the next run.
    """
    now = dt.datetime.fromisoformat(now_utc) if isinstance(now_utc, str) else now_utc
    ledger = RunLedger(spark, ledger_path)
    run = f"report-{uuid.uuid4().hex[:12]}" if only_report else f"{now:%Y%m%dT%H%M%S%f}"
    if not only_report:
        settle_earlier_runs(spark, ledger, run, history_path)
    given = {"threshold": threshold, "recipients": recipients, "mail_profile": profile}
    active = servers.filter("active").withColumns({name: F.lit(value) for name, value in given.items() if value is not None})

    def windows() -> DataFrame:
        bounds = cursors(read_history(spark, history_path), servers, now)
        opened = (F.col("cursor") if not only_report else ntz(start) if start is not None
                  else F.timestamp_add("DAY", F.lit(-1), F.col("now_local")))
        closed = ntz(end) if only_report and end is not None else F.col("now_local")
        return active.select("server_name", "threshold", "recipients", "mail_profile").join(
            bounds.select("server_name", opened.alias("window_start"), closed.alias("window_end")), "server_name")

    def batch() -> DataFrame:
        out = capture_outputs(landed_by(records, files, now), servers, rules)
        if quarantine_path:
            append_rejects(out.quarantine, quarantine_path)
        return incremental_batch(out.surviving, files, read_history(spark, history_path), servers, now).select(*HISTORY_COLUMNS)

    # The windows are stored before history changes, and the batch before any of it is appended.
    keys = ledger.once(run, "windows", windows)
    appended = keys.select("server_name", F.lit(0).cast("bigint").alias("appended_rows"))
    if not only_report:
        new = ledger.once(run, "batch", batch)
        if (run, "loaded") not in ledger.complete():
            append_missing(spark, new, history_path)
        appended = ledger.once(run, "loaded", lambda: new.groupBy("server_name").agg(F.count("id").alias("appended_rows")))
    if any((run, table) not in ledger.complete() for table in REPORT_TABLES):
        write_reports(spark, ledger, run, keys, history_path, now, top)
    alerts = ledger.spark.read.parquet(ledger.complete()[run, "alerts"])
    return keys.drop("threshold").join(alerts, "server_name").join(appended, "server_name", "left").select(
        ntz(now).alias("run_utc"), "server_name", "window_start", "window_end",
        F.coalesce("appended_rows", F.lit(0)).alias("appended_rows"), "total_timeouts", "threshold", "alert",
        (F.col("alert") & F.col("recipients").isNotNull()).alias("mailed"))


def write_reports(spark: SparkSession, ledger: RunLedger, run: str, keys: DataFrame, history_path: str, now: dt.datetime,
                  top: int) -> None:
    """Store the report tables of a run for the servers and windows in ``keys``."""
    first, last = keys.agg(F.min("window_start"), F.max("window_end")).first()
    bounds = broadcast_if_small(keys.select("server_name", "window_start", "window_end"))
    rows = read_history(spark, history_path, first or now, last or now, prune_dates=True)
    rows = materialize(rows.join(bounds, "server_name").filter("event_time > window_start and event_time <= window_end"))
    reports = build_reports(rows.drop("window_start", "window_end"), keys.drop("recipients", "mail_profile"),
                            keys.select("server_name", "mail_profile", "recipients"),
                            F.col("window_start"), F.col("window_end"), ntz(now), top)
    for table in REPORT_TABLES:
        ledger.once(run, table, lambda: getattr(reports, table))


def scheduled_runs(spark: SparkSession, run_times: list[dt.datetime | str], **parameters) -> DataFrame:
    """The results of :func:`scheduled_run` at several times, one after the other."""
    return reduce(DataFrame.union, [scheduled_run(spark, now_utc=now, **parameters) for now in sorted(run_times)])


def main() -> None:
    parser = argparse.ArgumentParser(prog="stallwatch.scheduled", description=__doc__)
    parser.add_argument("tables_dir", help="folder with records, files, servers and rules")
    parser.add_argument("--history", required=True, help="history table that the run appends to")
    parser.add_argument("--ledger", required=True, help="folder for the steps and reports of all runs")
    parser.add_argument("--event-files", help="folder of exported event files to load instead of the record table")
    parser.add_argument("--glob", default="*.xml", help="names of the event files")
    parser.add_argument("--quarantine", help="table for rejected records")
    parser.add_argument("--now", type=dt.datetime.fromisoformat, nargs="+", help="run times in UTC (default: the current time)")
    parser.add_argument("--only-report", action="store_true", help="report on stored history and load nothing")
    parser.add_argument("--start", type=dt.datetime.fromisoformat, help="start of the reported window, in server time")
    parser.add_argument("--end", type=dt.datetime.fromisoformat, help="end of the reported window, in server time")
    parser.add_argument("--threshold", type=int, help="alert above this many timeouts")
    parser.add_argument("--recipients")
    parser.add_argument("--profile", help="mail profile")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args()
    spark = build_session(args.master)
    t = Tables(spark, args.tables_dir)
    records, files = ((read_event_records(spark, args.event_files, args.glob), None) if args.event_files
                      else (t.xe_records, t.export_files))
    scheduled_runs(spark, args.now or [dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)], records=records, files=files,
                   servers=t.monitored_servers, rules=t.timeout_exceptions, history_path=args.history, ledger_path=args.ledger,
                   quarantine_path=args.quarantine, only_report=args.only_report, start=args.start, end=args.end,
                   threshold=args.threshold, recipients=args.recipients, profile=args.profile).show(truncate=False)


if __name__ == "__main__":
    main()

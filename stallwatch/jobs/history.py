"""Jobs that read or maintain stored history: cursors, loads, merge, replay, report runs."""

from __future__ import annotations

from secrets import token_bytes

from pyspark.sql import DataFrame, SparkSession, functions as F

from stallwatch.functions.calendar import next_report_time, run_times_between
from stallwatch.functions.keys import display_name, name_key
from stallwatch.functions.times import FLOOR_TIME, add_minutes, ntz, utc_wall
from stallwatch.jobs.capture import INVALID_RULE_PATTERNS_SQL, RULE_REGEX_SQL, SUPPRESS_EXCEPTIONS_SQL, TIMEOUT_EVENTS_SQL
from stallwatch.jobs.params import (ALERT_CANDIDATES, ARCHIVE_CUTOFF, JOB_RUN_TIMES, NOW_UTC, RECONCILE_END, RECONCILE_START, REPLAY_FIRST_DAY, REPLAY_LAST_DAY,
                                    REPORT_END, REPORT_START, RUN_DATE, TOP_N)
from stallwatch.operators import history as hist
from stallwatch.operators import reports as rep
from stallwatch.operators import suppression as sup
from stallwatch.operators.common import broadcast_if_small, materialize
from stallwatch.operators.masking import mask_history
from stallwatch.operators.timeouts import timeout_kinds_filter
from stallwatch.plans import archive as arch
from stallwatch.plans import ingest as ing
from stallwatch.plans.capture import capture_outputs, surviving_timeouts
from stallwatch.plans.reporting import build_reports, report_overview
from stallwatch.plans.requests import request_messages
from stallwatch.scheduled import scheduled_runs
from stallwatch.schemas import HISTORY_COLUMNS
from stallwatch.session import new_run_folder
from stallwatch.sources.history import read_history, write_history
from stallwatch.sources.tables import Tables


def _surviving(t: Tables) -> DataFrame:
    return surviving_timeouts(t.xe_records, t.monitored_servers, t.timeout_exceptions)


def high_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monitored server: its ingest cursor and stored row count."""
    t = Tables(spark, tables_dir)
    return hist.high_watermark(t.timeouts_history, t.monitored_servers)


def assign_report_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored timeout with the scheduled report that first covers it."""
    return hist.assign_report_period(Tables(spark, tables_dir).timeouts_history)


def history_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of stored rows equal in every column but the id."""
    h = Tables(spark, tables_dir).timeouts_history
    others = [c for c in HISTORY_COLUMNS if c != "id"]
    return (h.groupBy(*others)
            .agg(F.min("id").alias("min_id"), F.count(F.lit(1)).alias("n_rows"),
                 F.sort_array(F.collect_list("id")).alias("ids"))
            .filter(F.col("n_rows") >= 2)
            .select("min_id", "n_rows", "ids"))


def object_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server and statement: first and last timeout, active days and count over history and new data."""
    t = Tables(spark, tables_dir)
    h = t.timeouts_history.select(*HISTORY_COLUMNS)
    stored_keys = h.select(*hist.NATURAL_KEY).dropna().distinct()
    new = _surviving(t).select(*HISTORY_COLUMNS).join(stored_keys, hist.NATURAL_KEY, "left_anti")
    rows = h.unionByName(new).filter(F.col("event_time").isNotNull() & F.col("object_name").isNotNull())
    return (rows.groupBy("server_name", name_key("object_name").alias("_okey"))
            .agg(display_name("object_name").alias("object_name"),
                 F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
                 F.count_distinct("event_date").alias("active_days"), F.count(F.lit(1)).alias("n_timeouts"))
            .select("server_name", "object_name", "first_seen", "last_seen", "active_days", "n_timeouts"))


def ingest_event_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load of every landed record into a new partitioned history table (read back)."""
    t = Tables(spark, tables_dir)
    folder = new_run_folder(spark, "ingest_event_files")
    return ing.full_load(spark, t.xe_records, t.monitored_servers, t.timeout_exceptions,
                         f"{folder}/history", f"{folder}/quarantine")


def _incremental(spark: SparkSession, t: Tables, surviving: DataFrame) -> DataFrame:
    return hist.incremental_batch(surviving, t.export_files, t.timeouts_history, t.monitored_servers,
                                  NOW_UTC).select(*HISTORY_COLUMNS)


def ingest_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scheduled ingest run at the standard time; the new rows, appended to a history table.

    The stored history is only read here; the appended rows are written
    (partitioned by event_date) to this run's history table and returned from
    it.  ``plans.ingest.ingest_run`` appends to a history table in place.
    """
    t = Tables(spark, tables_dir)
    folder = new_run_folder(spark, "ingest_incremental")
    out = capture_outputs(t.xe_records, t.monitored_servers, t.timeout_exceptions)
    out.quarantine.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    batch = ing.fixed_batch(_incremental(spark, t, out.surviving))
    batch.write.mode("append").partitionBy("event_date").parquet(f"{folder}/history")
    return read_history(spark, f"{folder}/history")


def scheduled_ingest_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each weekday 06:00/16:00 run would append over the capture period."""
    t = Tables(spark, tables_dir)
    out = hist.replay_scheduled_ingest(_surviving(t), t.export_files, t.timeouts_history,
                                       t.monitored_servers, REPLAY_FIRST_DAY, REPLAY_LAST_DAY)
    return out.select(*HISTORY_COLUMNS, "run_time")


def merge_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History after upserting the surviving timeouts by natural key, written as a new table."""
    t = Tables(spark, tables_dir)
    merged = hist.merge_history(t.timeouts_history, _surviving(t))
    path = new_run_folder(spark, "merge_history") + "/history"
    write_history(merged, path)
    return read_history(spark, path)


def restore_hidden_timeouts(spark: SparkSession, tables_dir: str, withdrawn: list[int] | None = None) -> DataFrame:
    """Timeouts brought back into a copy of history after rules were withdrawn.

    ``withdrawn`` has rule ids; by default it is the rules whose pattern is empty or
    matches every statement.
    """
    t = Tables(spark, tables_dir)
    out = capture_outputs(t.xe_records.filter(timeout_kinds_filter()), t.monitored_servers, t.timeout_exceptions)
    path = new_run_folder(spark, "restore_hidden_timeouts") + "/history"
    write_history(hist.merge_history(t.timeouts_history, out.surviving), path)
    gone = (F.arrays_overlap("problems", F.array(F.lit("empty"), F.lit("match_all"))) if withdrawn is None
            else F.col("id").isin(withdrawn))
    rules = sup.invalid_rule_patterns(t.timeout_exceptions) if withdrawn is None else t.timeout_exceptions
    return ing.restore_hidden_timeouts(spark, out.timeouts, t.timeout_exceptions, rules.filter(gone).select("id"), path)


def archive_history(spark: SparkSession, tables_dir: str, cutoff: str = ARCHIVE_CUTOFF) -> DataFrame:
    """Hourly totals of the stored timeouts up to ``cutoff``, which leave history."""
    return arch.archive_history(spark, f"{tables_dir.rstrip('/')}/timeouts_history.parquet",
                                new_run_folder(spark, "archive_history"), cutoff)


def reconcile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of a rebuilt load against stored history: missing, extra or stored with other values."""
    t = Tables(spark, tables_dir)
    out = capture_outputs(t.xe_records.filter(timeout_kinds_filter()), t.monitored_servers, t.timeout_exceptions)
    return hist.reconcile_history(t.timeouts_history, out.surviving, out.timeouts, RECONCILE_START, RECONCILE_END)


def correct_history_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History with UTC times filled in and local times by zone rules, written as a new table."""
    t = Tables(spark, tables_dir)
    path = new_run_folder(spark, "correct_history_times") + "/history"
    write_history(hist.correct_history_times(t.timeouts_history, t.monitored_servers), path)
    return read_history(spark, path)


def share_masked_history(spark: SparkSession, tables_dir: str, secret: bytes | None = None) -> DataFrame:
    """A copy of history without literals, user names or client machines, written as a new table.

    Give the same ``secret`` again to get the same pseudonyms; without one, a new
    secret is made and forgotten.
    """
    path = new_run_folder(spark, "share_masked_history") + "/history"
    write_history(mask_history(Tables(spark, tables_dir).timeouts_history, secret or token_bytes(32)), path)
    return read_history(spark, path)


def lost_late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server, surviving timeouts that cursor-based scheduled ingest never stores."""
    t = Tables(spark, tables_dir)
    surviving = materialize(_surviving(t))
    replayed = hist.replay_scheduled_ingest(surviving, t.export_files, t.timeouts_history,
                                            t.monitored_servers, REPLAY_FIRST_DAY, REPLAY_LAST_DAY)
    stored_keys = t.timeouts_history.select(*hist.NATURAL_KEY).dropna().distinct()
    last_run = F.array_max(run_times_between(REPLAY_FIRST_DAY, REPLAY_LAST_DAY))
    lost = (surviving.join(replayed.select("file_name", "file_offset"), ["file_name", "file_offset"], "left_anti")
            .join(stored_keys, hist.NATURAL_KEY, "left_anti")
            .filter(F.col("event_time") <= last_run))
    return (lost.groupBy("server_name")
            .agg(F.count(F.lit(1)).alias("lost_rows"), F.count_distinct("file_name").alias("lost_files"),
                 F.min("event_time").alias("first_lost"), F.max("event_time").alias("last_lost")))


def _settings(servers: DataFrame) -> DataFrame:
    return servers.select("server_name", "mail_profile", "recipients")


def report_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports on stored history for the standard window for every active server (history untouched)."""
    t = Tables(spark, tables_dir)
    active = t.monitored_servers.filter(F.col("active"))
    window = materialize(rep.filter_window(t.timeouts_history, REPORT_START, REPORT_END))
    reports = build_reports(window, active.select("server_name", "threshold"), _settings(active),
                            ntz(REPORT_START), ntz(REPORT_END), ntz(RUN_DATE), TOP_N)
    reports.write(new_run_folder(spark, "report_only"))
    return report_overview(reports)


def ingest_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled entry point: ingest new timeouts, then report on each server's new window."""
    t = Tables(spark, tables_dir)
    folder = new_run_folder(spark, "ingest_and_report")
    out = capture_outputs(t.xe_records, t.monitored_servers, t.timeout_exceptions)
    out.quarantine.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    cur = ing.fixed_batch(hist.cursors(t.timeouts_history, t.monitored_servers, NOW_UTC))
    batch = ing.fixed_batch(_incremental(spark, t, out.surviving))
    batch.write.mode("append").partitionBy("event_date").parquet(f"{folder}/history")
    after = t.timeouts_history.select(*HISTORY_COLUMNS).unionByName(read_history(spark, f"{folder}/history"))
    active = t.monitored_servers.filter(F.col("active"))
    keys = (active.select("server_name", "threshold").join(cur, "server_name")
            .withColumnRenamed("cursor", "window_start").withColumnRenamed("now_local", "window_end"))
    bounds = broadcast_if_small(keys.select("server_name", "window_start", "window_end"))
    window = materialize(after.join(bounds, "server_name")
                         .filter((F.col("event_time") > F.col("window_start"))
                                 & (F.col("event_time") <= F.col("window_end"))))
    reports = build_reports(window, keys, _settings(active), F.col("window_start"), F.col("window_end"),
                            ntz(NOW_UTC), TOP_N)
    reports.write(f"{folder}/reports")
    appended = batch.groupBy("server_name").agg(F.count(F.lit(1)).alias("appended_rows"))
    return (keys.join(appended, "server_name", "left").join(reports.alerts, "server_name")
            .select("server_name", "window_start", "window_end",
                    F.coalesce("appended_rows", F.lit(0)).cast("bigint").alias("appended_rows"),
                    "total_timeouts", "alert"))


def scheduled_job_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled job at its standard times, on a copy of the history that the runs append to."""
    t = Tables(spark, tables_dir)
    folder = new_run_folder(spark, "scheduled_job_runs")
    write_history(t.timeouts_history, f"{folder}/history")
    return scheduled_runs(spark, list(JOB_RUN_TIMES), records=t.xe_records, files=t.export_files, servers=t.monitored_servers,
                          rules=t.timeout_exceptions, history_path=f"{folder}/history", ledger_path=f"{folder}/ledger",
                          quarantine_path=f"{folder}/quarantine")


SENTINEL_START = "1900-01-01 00:00:00"
SENTINEL_END = "1901-01-01 00:00:00"


def resolve_requests(requests: DataFrame, servers: DataFrame, history: DataFrame) -> DataFrame:
    """Requests with the matched server, windows, threshold, recipients and status.

    Server names match ignoring case and surrounding spaces.  "Now" is the
    request time in the server's clock; sentinel bounds mean "now minus one
    day" and "now"; an ingest request reports from the server's cursor to now.
    """
    inv = broadcast_if_small(servers.select(
        F.col("server_name").alias("_srv"), F.lower(F.trim("server_name")).alias("_skey"),
        F.coalesce("utc_offset_minutes", F.lit(0)).alias("_offset"),
        F.col("threshold").alias("_sth"), F.col("recipients").alias("_srec"), "mail_profile"))
    wm = hist.high_watermark(history, servers).select(F.col("server_name").alias("_srv"), "watermark")
    r = (requests.join(inv, F.lower(F.trim(requests["server_name"])) == F.col("_skey"), "left")
         .join(broadcast_if_small(wm), "_srv", "left"))
    now = add_minutes(utc_wall("requested_utc"), F.col("_offset"))
    end = F.when(F.col("end_date").isNull() | (F.col("end_date") == ntz(SENTINEL_END)), now) \
        .otherwise(F.col("end_date"))
    start = F.when(F.col("start_date").isNull() | (F.col("start_date") == ntz(SENTINEL_START)),
                   F.timestamp_add("DAY", F.lit(-1), now)).otherwise(F.col("start_date"))
    ingest = ~F.col("only_report")
    known = F.col("_srv").isNotNull()
    ws = F.when(known, F.when(ingest, F.coalesce("watermark", ntz(FLOOR_TIME))).otherwise(start))
    we = F.when(known, F.when(ingest, now).otherwise(end))
    status = (F.when(F.col("server_name").isNull(), F.lit("unknown_server"))
              .when(F.col("window_end") <= F.col("window_start"), F.lit("empty_window"))
              .otherwise(F.lit("ok")))
    return (r.select("request_id", F.col("_srv").alias("server_name"), ws.alias("window_start"),
                     we.alias("window_end"),
                     F.when(known, F.coalesce(F.col("threshold"), F.col("_sth"), F.lit(0))).cast("int")
                     .alias("threshold"),
                     F.coalesce(requests["recipients"], F.col("_srec")).alias("recipients"), "mail_profile",
                     F.to_date(now).alias("run_date"))
            .withColumn("status", status))


def window_counts(requests: DataFrame, history: DataFrame) -> DataFrame:
    """History rows per request window, without joining every row to every request.

    A window splits into whole days, counted from per-day totals (a small
    table), and its first and last day, whose rows are matched one by one.
    """
    h = history.filter(F.col("event_time").isNotNull()).select(
        "server_name", "event_time", F.to_date("event_time").alias("_day"))
    daily = h.groupBy("server_name", "_day").agg(F.count(F.lit(1)).alias("_n"))
    req = requests.select("request_id", "server_name", "window_start", "window_end")
    # Days strictly between the first and last day of the window are whole days.
    first, last = F.to_date("window_start"), F.to_date("window_end")
    whole_days = F.when(F.datediff(last, first) >= 2, F.sequence(F.date_add(first, 1), F.date_sub(last, 1))) \
        .otherwise(F.array().cast("array<date>"))
    full = (req.select("request_id", "server_name", F.explode(whole_days).alias("_day"))
            .join(daily, ["server_name", "_day"])
            .groupBy("request_id").agg(F.sum("_n").alias("_full")))
    edges = req.select("request_id", "server_name", "window_start", "window_end",
                       F.explode(F.array_distinct(F.array(F.to_date("window_start"), F.to_date("window_end"))))
                       .alias("_day"))
    partial = (edges.join(h, ["server_name", "_day"])
               .filter((F.col("event_time") > F.col("window_start")) & (F.col("event_time") <= F.col("window_end")))
               .groupBy("request_id").agg(F.count(F.lit(1)).alias("_part")))
    return (req.select("request_id").join(full, "request_id", "left").join(partial, "request_id", "left")
            .select("request_id", (F.coalesce("_full", F.lit(0)) + F.coalesce("_part", F.lit(0)))
                    .cast("bigint").alias("total_timeouts")))


def _counted_requests(t: Tables) -> DataFrame:
    history = t.timeouts_history
    resolved = ing.fixed_batch(resolve_requests(t.report_requests, t.monitored_servers, history))
    counted = resolved.join(window_counts(resolved.filter(F.col("status") == "ok"), history), "request_id", "left")
    total = F.when(F.col("status") == "unknown_server", F.lit(None).cast("bigint")) \
        .otherwise(F.coalesce("total_timeouts", F.lit(0)))
    alert = F.when(F.col("status") == "unknown_server", F.lit(None).cast("boolean")) \
        .otherwise((total > 0) & (total > F.col("threshold")))
    return materialize(counted.select("request_id", "server_name", "window_start", "window_end", "threshold",
                                      total.alias("total_timeouts"), alert.alias("alert"), "status",
                                      "recipients", "mail_profile", "run_date"))


def process_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every queued report request resolved and counted; alerting ones get an outbox message."""
    t = Tables(spark, tables_dir)
    requests = _counted_requests(t)
    messages = request_messages(requests, t.timeouts_history, TOP_N)
    messages.write.mode("errorifexists").parquet(new_run_folder(spark, "request_outbox"))
    return requests.drop("recipients", "mail_profile", "run_date")


def report_requests_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mail message of every queued report request that alerts and has recipients."""
    t = Tables(spark, tables_dir)
    path = new_run_folder(spark, "request_outbox")
    request_messages(_counted_requests(t), t.timeouts_history, TOP_N).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def scheduled_reports(history: DataFrame, servers: DataFrame) -> DataFrame:
    """Every weekday report over the whole history: total, top statement and alert per report."""
    by = ["server_name", "report_time"]
    rows = (history.filter(F.col("event_time").isNotNull())
            .withColumn("report_time", next_report_time("event_time")))
    totals = rep.count_timeouts(rows, by)
    top1 = rep.top_timeouts(rows, 1, by).select(*by, F.col("object_name").alias("top_object"),
                                                F.col("n_timeouts").alias("top_count"))
    th = broadcast_if_small(servers.select("server_name", "threshold"))
    return (totals.join(top1, by, "left").join(th, "server_name", "left")
            .select(*by, "total_timeouts", "top_object", "top_count",
                    (F.col("total_timeouts") > F.coalesce("threshold", F.lit(0))).alias("alert")))


def backfill_scheduled_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All weekday 06:00/16:00 reports of the whole history in one pass."""
    t = Tables(spark, tables_dir)
    return scheduled_reports(t.timeouts_history, t.monitored_servers)


def alert_rate_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server and candidate threshold: scheduled reports and how many would alert."""
    t = Tables(spark, tables_dir)
    reports = scheduled_reports(t.timeouts_history, t.monitored_servers)
    cands = F.array(*[F.lit(c) for c in ALERT_CANDIDATES])
    return (reports.select("server_name", "total_timeouts", F.explode(cands).alias("threshold"))
            .groupBy("server_name", "threshold")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count(F.when(F.col("total_timeouts") > F.col("threshold"), 1)).alias("alerting"))
            .select("server_name", F.col("threshold").cast("int"), "reports", "alerting"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_S = f"({SUPPRESS_EXCEPTIONS_SQL})"
_HCOLS = ", ".join(c for c in HISTORY_COLUMNS if c != "id")
_LOAD_ORDER = "event_utc, server_name, file_name, file_offset"


def _next_report_sql(t: str) -> str:
    d = f"CAST({t} AS DATE)"
    return (f"CASE WHEN isodow({d}) <= 5 AND {t} <= {d} + INTERVAL 6 HOUR THEN {d} + INTERVAL 6 HOUR "
            f"WHEN isodow({d}) <= 5 AND {t} <= {d} + INTERVAL 16 HOUR THEN {d} + INTERVAL 16 HOUR "
            f"ELSE {d} + CAST(CASE isodow({d}) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END AS INTEGER) "
            f"+ INTERVAL 6 HOUR END")


HIGH_WATERMARK_SQL = """
SELECT s.server_name, coalesce(max(h.event_time), TIMESTAMP '2001-01-01 00:00:00') AS watermark,
  count(h.server_name) AS stored_rows
FROM monitored_servers s LEFT JOIN timeouts_history h ON h.server_name = s.server_name GROUP BY s.server_name
"""

ASSIGN_REPORT_PERIOD_SQL = f"""
SELECT id, server_name, {_next_report_sql("event_time")} AS report_time
FROM timeouts_history WHERE event_time IS NOT NULL
"""

HISTORY_DUPLICATES_SQL = f"""
SELECT min(id) AS min_id, count(*) AS n_rows, list_sort(list(id)) AS ids
FROM timeouts_history GROUP BY {_HCOLS} HAVING count(*) >= 2
"""

_NEW_NOT_STORED = f"""
SELECT * FROM {_S} s WHERE NOT EXISTS (SELECT 1 FROM timeouts_history h
  WHERE h.server_name = s.server_name AND h.event_utc = s.event_utc AND h.session_id = s.session_id
    AND h.transaction_id = s.transaction_id AND h.sql_text = s.sql_text)
"""

OBJECT_LIFECYCLE_SQL = f"""
WITH u AS (SELECT server_name, event_time, event_date, object_name FROM timeouts_history
           UNION ALL SELECT server_name, event_time, event_date, object_name FROM ({_NEW_NOT_STORED}))
SELECT server_name, min(object_name) AS object_name, min(event_time) AS first_seen, max(event_time) AS last_seen,
  count(DISTINCT event_date) AS active_days, count(*) AS n_timeouts
FROM u WHERE event_time IS NOT NULL AND object_name IS NOT NULL GROUP BY server_name, lower(rtrim(object_name))
"""

INGEST_EVENT_FILES_SQL = f"""
SELECT row_number() OVER (ORDER BY {_LOAD_ORDER}) AS id, {_HCOLS} FROM {_S}
"""

_INCREMENTAL_ROWS = f"""
SELECT s.* FROM {_S} s
JOIN export_files f ON f.file_name = s.file_name
LEFT JOIN (SELECT server_name, max(event_time) AS mx FROM timeouts_history GROUP BY 1) c ON c.server_name = s.server_name
LEFT JOIN monitored_servers m ON m.server_name = s.server_name
WHERE f.landed_utc <= TIMESTAMPTZ '{NOW_UTC}+00'
  AND s.event_time > coalesce(c.mx, TIMESTAMP '2001-01-01 00:00:00')
  AND s.event_time <= TIMESTAMP '{NOW_UTC}' + to_minutes(CAST(coalesce(m.utc_offset_minutes, 0) AS BIGINT))
"""

INGEST_INCREMENTAL_SQL = f"""
SELECT (SELECT coalesce(max(id), 0) FROM timeouts_history) + row_number() OVER (ORDER BY {_LOAD_ORDER}) AS id,
  {_HCOLS} FROM ({_INCREMENTAL_ROWS})
"""

_REPLAY_ROWS = f"""
WITH r AS (
  SELECT s.*, {_next_report_sql(
      "greatest(s.event_time, CAST(f.landed_utc AT TIME ZONE 'UTC' AS TIMESTAMP) "
      "+ to_minutes(CAST(coalesce(m.utc_offset_minutes, 0) AS BIGINT)), TIMESTAMP '" + REPLAY_FIRST_DAY + "')")}
    AS run_time
  FROM {_S} s JOIN export_files f ON f.file_name = s.file_name
  LEFT JOIN monitored_servers m ON m.server_name = s.server_name),
rr AS (SELECT * FROM r WHERE run_time < DATE '{REPLAY_LAST_DAY}' + 1),
per_run AS (SELECT server_name, run_time, max(event_time) AS mx FROM rr GROUP BY ALL),
cur AS (SELECT p.server_name, p.run_time,
          greatest(coalesce((SELECT max(h.event_time) FROM timeouts_history h WHERE h.server_name = p.server_name),
                            TIMESTAMP '2001-01-01'),
                   coalesce(max(p.mx) OVER (PARTITION BY p.server_name ORDER BY p.run_time
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMP '2001-01-01')) AS cursor
        FROM per_run p)
SELECT rr.* FROM rr JOIN cur ON cur.server_name = rr.server_name AND cur.run_time = rr.run_time
WHERE rr.event_time > cur.cursor
"""

SCHEDULED_INGEST_REPLAY_SQL = f"""
SELECT (SELECT coalesce(max(id), 0) FROM timeouts_history)
   + row_number() OVER (ORDER BY run_time, {_LOAD_ORDER}) AS id, {_HCOLS}, run_time
FROM ({_REPLAY_ROWS})
"""

MERGE_HISTORY_SQL = f"""
WITH src AS (SELECT * FROM {_S} s WHERE NOT EXISTS (SELECT 1 FROM timeouts_history h
       WHERE h.server_name = s.server_name AND h.event_utc = s.event_utc AND h.session_id = s.session_id
         AND h.transaction_id = s.transaction_id AND h.sql_text = s.sql_text)),
one AS (SELECT * FROM src WHERE server_name IS NULL OR event_utc IS NULL OR session_id IS NULL
          OR transaction_id IS NULL OR sql_text IS NULL
        UNION ALL
        SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY server_name, event_utc, session_id,
               transaction_id, sql_text ORDER BY {_LOAD_ORDER}) AS k FROM src
          WHERE server_name IS NOT NULL AND event_utc IS NOT NULL AND session_id IS NOT NULL
            AND transaction_id IS NOT NULL AND sql_text IS NOT NULL) WHERE k = 1)
SELECT id, {_HCOLS} FROM timeouts_history
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM timeouts_history) + row_number() OVER (ORDER BY {_LOAD_ORDER}),
  {_HCOLS} FROM one
"""

_KEY = ", ".join(hist.NATURAL_KEY)

# Timeouts with the number of withdrawn and of remaining rules that match them, against history and one another.
RESTORE_HIDDEN_TIMEOUTS_SQL = f"""
WITH h AS ({MERGE_HISTORY_SQL}),
w AS (SELECT id FROM ({INVALID_RULE_PATTERNS_SQL}) WHERE list_has_any(problems, ['empty', 'match_all'])),
m AS (SELECT t.file_name, t.file_offset, bool_and(r.id IN (SELECT id FROM w)) AS hidden FROM ({TIMEOUT_EVENTS_SQL}) t
      JOIN ({RULE_REGEX_SQL}) r ON r.ukey = lower(rtrim(t.username)) AND r.dkey = lower(rtrim(t.database_name))
        AND regexp_matches(t.sql_text, r.rx) GROUP BY ALL),
n AS (SELECT t.*, row_number() OVER (PARTITION BY {_KEY} ORDER BY file_name, file_offset) AS place
      FROM ({TIMEOUT_EVENTS_SQL}) t JOIN m USING (file_name, file_offset) WHERE hidden
        AND event_time <= (SELECT max(event_time) FROM h WHERE h.server_name = t.server_name)
        AND NOT EXISTS (SELECT 1 FROM h WHERE {" AND ".join(f"h.{c} IS NOT DISTINCT FROM t.{c}" for c in hist.NATURAL_KEY)}))
SELECT (SELECT max(id) FROM h) + row_number() OVER (ORDER BY {_LOAD_ORDER}) AS id, {_HCOLS} FROM n WHERE place = 1
"""

ARCHIVE_HISTORY_SQL = f"""
SELECT server_name, date_trunc('hour', event_time + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND) AS hour_end,
  strftime(event_time, '%H') AS hour, min(object_name) AS object_name, query_type, result, count(*) AS n_rows,
  CAST(sum(cpu_time) AS BIGINT) AS sum_cpu, CAST(sum(duration) AS BIGINT) AS sum_duration, count(duration) AS n_duration,
  CAST(sum(physical_reads) AS BIGINT) AS sum_physical_reads, CAST(sum(logical_reads) AS BIGINT) AS sum_logical_reads,
  CAST(sum(writes) AS BIGINT) AS sum_writes, CAST(sum(row_count) AS BIGINT) AS sum_row_count, count(row_count) AS n_row_count
FROM timeouts_history h WHERE event_time <= TIMESTAMP '{ARCHIVE_CUTOFF}' AND id < (SELECT max(id) FROM timeouts_history)
  AND event_time < (SELECT max(event_time) FROM timeouts_history o WHERE o.server_name = h.server_name)
GROUP BY server_name, hour_end, hour, lower(rtrim(object_name)), query_type, result
"""
_VALUES = sorted(c for c in HISTORY_COLUMNS if c != "id" and c not in hist.NATURAL_KEY)
_PERIOD = f"event_utc >= TIMESTAMP '{RECONCILE_START}' AND event_utc < TIMESTAMP '{RECONCILE_END}'"


def _differs_sql(c: str) -> str:
    texts = f"list(DISTINCT coalesce(CAST({c} AS VARCHAR), 'no value'))"
    return (f"CASE WHEN list_sort({texts} FILTER (side = 'l')) IS DISTINCT FROM list_sort({texts} FILTER (side = 's')) "
            f"THEN '{c}' END")


RECONCILE_HISTORY_SQL = f"""
WITH u AS (SELECT 'l' AS side, {_KEY}, {", ".join(_VALUES)} FROM {_S} WHERE {_PERIOD}
           UNION ALL SELECT 's', {_KEY}, {", ".join(_VALUES)} FROM timeouts_history WHERE {_PERIOD}
           UNION ALL SELECT 't', {_KEY}, {", ".join(_VALUES)} FROM ({TIMEOUT_EVENTS_SQL}) WHERE {_PERIOD}),
g AS (SELECT {_KEY}, count(*) FILTER (side = 'l') AS n_loaded, count(*) FILTER (side = 's') AS n_stored,
        count(*) FILTER (side = 't') AS n_known, [{", ".join(map(_differs_sql, _VALUES))}] AS differing FROM u GROUP BY {_KEY}),
c AS (SELECT *, CASE WHEN n_loaded > 0 AND n_stored > 0 THEN list_filter(differing, lambda x: x IS NOT NULL) ELSE [] END
        AS changed_columns FROM g WHERE n_loaded + n_stored > 0)
SELECT {_KEY}, n_loaded, n_stored, changed_columns,
  CASE WHEN n_stored = 0 THEN 'missing' WHEN n_loaded = 0 AND n_known > 0 THEN 'suppressed' WHEN n_loaded = 0 THEN 'extra'
       WHEN len(changed_columns) > 0 THEN 'changed' ELSE 'equal' END AS status FROM c
"""

_OTHER_COLUMNS = ", ".join(c for c in HISTORY_COLUMNS if c not in ("event_utc", "event_time", "event_date"))

CORRECT_HISTORY_TIMES_SQL = f"""
WITH h AS (SELECT h.* EXCLUDE (event_utc), z.name AS zone,
             coalesce(event_utc, event_time - to_minutes(CAST(m.utc_offset_minutes AS BIGINT))) AS event_utc
           FROM timeouts_history h LEFT JOIN monitored_servers m ON m.server_name = h.server_name
           LEFT JOIN (SELECT DISTINCT name FROM pg_timezone_names()) z ON z.name = m.time_zone),
t AS (SELECT * EXCLUDE (event_time), CASE WHEN event_utc IS NULL OR zone IS NULL THEN event_time
        ELSE (event_utc AT TIME ZONE 'UTC') AT TIME ZONE zone END AS event_time FROM h)
SELECT {_OTHER_COLUMNS}, event_utc, event_time, CAST(event_time AS DATE) AS event_date FROM t
"""

LOST_LATE_EVENTS_SQL = f"""
SELECT server_name, count(*) AS lost_rows, count(DISTINCT file_name) AS lost_files,
  min(event_time) AS first_lost, max(event_time) AS last_lost
FROM ({_NEW_NOT_STORED}) s
WHERE event_time <= TIMESTAMP '{REPLAY_LAST_DAY} 16:00:00'
  AND NOT EXISTS (SELECT 1 FROM ({_REPLAY_ROWS}) r WHERE r.file_name = s.file_name AND r.file_offset = s.file_offset)
GROUP BY server_name
"""

_WINDOW = (f"SELECT * FROM timeouts_history WHERE event_time > TIMESTAMP '{REPORT_START}' "
           f"AND event_time <= TIMESTAMP '{REPORT_END}'")

REPORT_ONLY_SQL = f"""
WITH w AS ({_WINDOW}),
g AS (SELECT server_name, min(object_name) AS object_name, query_type, result, count(object_name) AS n
      FROM w GROUP BY server_name, lower(rtrim(object_name)), query_type, result),
r AS (SELECT *, row_number() OVER (PARTITION BY server_name ORDER BY n DESC, object_name ASC NULLS LAST,
        query_type ASC NULLS LAST, result ASC NULLS LAST) AS pos FROM g)
SELECT s.server_name, (SELECT count(*) FROM w WHERE w.server_name = s.server_name) AS total_timeouts,
  CAST((SELECT count(*) FROM r WHERE r.server_name = s.server_name AND pos <= 10) AS INTEGER) AS summary_rows,
  (SELECT object_name FROM r WHERE r.server_name = s.server_name AND pos = 1) AS top_object,
  (SELECT n FROM r WHERE r.server_name = s.server_name AND pos = 1) AS top_count,
  (SELECT count(*) FROM r WHERE r.server_name = s.server_name) > 0
   AND (SELECT count(*) FROM w WHERE w.server_name = s.server_name) > coalesce(s.threshold, 0) AS alert
FROM monitored_servers s WHERE s.active
"""

INGEST_AND_REPORT_SQL = f"""
WITH b AS ({_INCREMENTAL_ROWS}),
c AS (SELECT m.server_name, m.threshold,
        coalesce((SELECT max(event_time) FROM timeouts_history h WHERE h.server_name = m.server_name),
                 TIMESTAMP '2001-01-01 00:00:00') AS window_start,
        TIMESTAMP '{NOW_UTC}' + to_minutes(CAST(coalesce(m.utc_offset_minutes, 0) AS BIGINT)) AS window_end
      FROM monitored_servers m WHERE m.active),
t AS (SELECT c.*, (SELECT count(*) FROM b WHERE b.server_name = c.server_name) AS appended_rows,
        (SELECT count(*) FROM (SELECT server_name, event_time FROM timeouts_history
                               UNION ALL SELECT server_name, event_time FROM b) u
         WHERE u.server_name = c.server_name AND u.event_time > c.window_start
           AND u.event_time <= c.window_end) AS total_timeouts FROM c)
SELECT server_name, window_start, window_end, appended_rows, total_timeouts,
  total_timeouts > 0 AND total_timeouts > coalesce(threshold, 0) AS alert FROM t
"""

_FIRST_RUN, _SECOND_RUN = JOB_RUN_TIMES

SCHEDULED_JOB_RUNS_SQL = f"""
WITH s AS (SELECT k.server_name, k.event_time, CAST(f.landed_utc AT TIME ZONE 'UTC' AS TIMESTAMP) AS landed,
             to_minutes(CAST(coalesce(m.utc_offset_minutes, 0) AS BIGINT)) AS shift
           FROM {_S} k JOIN export_files f ON f.file_name = k.file_name
           LEFT JOIN monitored_servers m ON m.server_name = k.server_name),
c1 AS (SELECT m.*, to_minutes(CAST(coalesce(m.utc_offset_minutes, 0) AS BIGINT)) AS shift,
         coalesce((SELECT max(event_time) FROM timeouts_history h WHERE h.server_name = m.server_name),
                  TIMESTAMP '2001-01-01') AS start1 FROM monitored_servers m WHERE active),
b1 AS (SELECT s.server_name, s.event_time FROM s JOIN c1 ON c1.server_name = s.server_name
       WHERE landed <= TIMESTAMP '{_FIRST_RUN}' AND event_time > start1 AND event_time <= TIMESTAMP '{_FIRST_RUN}' + s.shift),
c2 AS (SELECT c1.*, greatest(start1, (SELECT max(event_time) FROM b1 WHERE b1.server_name = c1.server_name)) AS start2 FROM c1),
b2 AS (SELECT s.server_name, s.event_time FROM s JOIN c2 ON c2.server_name = s.server_name
       WHERE landed <= TIMESTAMP '{_SECOND_RUN}' AND event_time > start2 AND event_time <= TIMESTAMP '{_SECOND_RUN}' + s.shift),
h1 AS (SELECT server_name, event_time FROM timeouts_history UNION ALL FROM b1),
h2 AS (FROM h1 UNION ALL FROM b2),
r AS (
  SELECT TIMESTAMP '{_FIRST_RUN}' AS run_utc, c2.*, start1 AS window_start, TIMESTAMP '{_FIRST_RUN}' + shift AS window_end,
    (SELECT count(*) FROM b1 WHERE b1.server_name = c2.server_name) AS appended_rows,
    (SELECT count(*) FROM h1 WHERE h1.server_name = c2.server_name AND event_time > start1
       AND event_time <= TIMESTAMP '{_FIRST_RUN}' + shift) AS total_timeouts FROM c2
  UNION ALL
  SELECT TIMESTAMP '{_SECOND_RUN}', c2.*, start2, TIMESTAMP '{_SECOND_RUN}' + shift,
    (SELECT count(*) FROM b2 WHERE b2.server_name = c2.server_name),
    (SELECT count(*) FROM h2 WHERE h2.server_name = c2.server_name AND event_time > start2
       AND event_time <= TIMESTAMP '{_SECOND_RUN}' + shift) FROM c2)
SELECT run_utc, server_name, window_start, window_end, appended_rows, total_timeouts, coalesce(threshold, 0) AS threshold,
  total_timeouts > 0 AND total_timeouts > coalesce(threshold, 0) AS alert,
  total_timeouts > 0 AND total_timeouts > coalesce(threshold, 0) AND recipients IS NOT NULL AS mailed
FROM r
"""

PROCESS_REPORT_REQUESTS_SQL = """
WITH r AS (
  SELECT q.*, m.server_name AS srv, m.threshold AS sth,
    CAST(q.requested_utc AT TIME ZONE 'UTC' AS TIMESTAMP)
      + to_minutes(CAST(coalesce(m.utc_offset_minutes, 0) AS BIGINT)) AS now_local,
    coalesce((SELECT max(event_time) FROM timeouts_history h WHERE h.server_name = m.server_name),
             TIMESTAMP '2001-01-01 00:00:00') AS wm
  FROM report_requests q LEFT JOIN monitored_servers m ON lower(trim(q.server_name, ' ')) = lower(trim(m.server_name, ' '))),
w AS (
  SELECT request_id, srv,
    CASE WHEN srv IS NULL THEN NULL WHEN NOT only_report THEN wm
         WHEN start_date IS NULL OR start_date = TIMESTAMP '1900-01-01' THEN now_local - INTERVAL 1 DAY
         ELSE start_date END AS window_start,
    CASE WHEN srv IS NULL THEN NULL WHEN NOT only_report THEN now_local
         WHEN end_date IS NULL OR end_date = TIMESTAMP '1901-01-01' THEN now_local ELSE end_date END AS window_end,
    CASE WHEN srv IS NULL THEN NULL ELSE CAST(coalesce(threshold, sth, 0) AS INTEGER) END AS threshold
  FROM r),
s AS (SELECT *, CASE WHEN srv IS NULL THEN 'unknown_server' WHEN window_end <= window_start THEN 'empty_window'
                     ELSE 'ok' END AS status FROM w),
c AS (SELECT s.*, CASE WHEN status = 'unknown_server' THEN NULL WHEN status = 'empty_window' THEN 0 ELSE
        (SELECT count(*) FROM timeouts_history h WHERE h.server_name = s.srv AND h.event_time > s.window_start
           AND h.event_time <= s.window_end) END AS total_timeouts FROM s)
SELECT request_id, srv AS server_name, window_start, window_end, threshold, total_timeouts,
  CASE WHEN status = 'unknown_server' THEN NULL ELSE total_timeouts > 0 AND total_timeouts > threshold END AS alert,
  status FROM c
"""

_SCHEDULED = f"""
WITH r AS (SELECT *, {_next_report_sql("event_time")} AS report_time FROM timeouts_history WHERE event_time IS NOT NULL),
g AS (SELECT server_name, report_time, min(object_name) AS object_name, query_type, result, count(object_name) AS n
      FROM r GROUP BY server_name, report_time, lower(rtrim(object_name)), query_type, result),
k AS (SELECT *, row_number() OVER (PARTITION BY server_name, report_time ORDER BY n DESC, object_name ASC NULLS LAST,
        query_type ASC NULLS LAST, result ASC NULLS LAST) AS pos FROM g),
t AS (SELECT server_name, report_time, count(*) AS total_timeouts FROM r GROUP BY ALL)
SELECT t.server_name, t.report_time, t.total_timeouts, k.object_name AS top_object, k.n AS top_count,
  t.total_timeouts > coalesce(m.threshold, 0) AS alert
FROM t LEFT JOIN k ON k.server_name = t.server_name AND k.report_time = t.report_time AND k.pos = 1
LEFT JOIN monitored_servers m ON m.server_name = t.server_name
"""

BACKFILL_SCHEDULED_REPORTS_SQL = _SCHEDULED

ALERT_RATE_BY_THRESHOLD_SQL = f"""
SELECT server_name, CAST(c AS INTEGER) AS threshold, count(*) AS reports,
  count(*) FILTER (WHERE total_timeouts > c) AS alerting
FROM ({_SCHEDULED}) CROSS JOIN (SELECT unnest([{", ".join(str(c) for c in ALERT_CANDIDATES)}]) AS c) GROUP BY ALL
"""

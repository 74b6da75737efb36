"""Audit jobs: file transfer completeness, late files, clocks, requests, names, fleet health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwatch.jobs.capture import (PARSE_EVENTS_SQL, QUARANTINE_BAD_RECORDS_SQL, SUPPRESS_EXCEPTIONS_SQL,
                                     TIMEOUT_EVENTS_SQL, TO_LOCAL_TIME_ZONE_SQL)
from stallwatch.jobs.params import MIN_GAP_HOURS
from stallwatch.operators import audit as au
from stallwatch.operators.parsing import parse_events as _parse_events
from stallwatch.plans.capture import capture_outputs, spread_for_parsing, timeouts_from_records
from stallwatch.sources.tables import Tables


def file_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exported or delivered file: declared events against records found."""
    t = Tables(spark, tables_dir)
    return au.file_completeness(t.export_files, t.xe_records)


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed after newer files of the same server."""
    return au.late_files(Tables(spark, tables_dir).export_files)


def rollover_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server: event files overwritten before the scheduled ingest read them, and their timeouts."""
    t = Tables(spark, tables_dir)
    return au.rollover_losses(t.export_files, timeouts_from_records(t.xe_records, t.monitored_servers), t.monitored_servers)


def clock_skew_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose timestamp is far outside their file's write span."""
    t = Tables(spark, tables_dir)
    return au.clock_skew_events(_parse_events(spread_for_parsing(t.xe_records)), t.export_files)


def invalid_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queued report requests with the problems found in each."""
    t = Tables(spark, tables_dir)
    return au.invalid_report_requests(t.report_requests, t.monitored_servers)


def unknown_servers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server names in data or requests that the inventory does not know exactly."""
    t = Tables(spark, tables_dir)
    return au.unknown_servers({"xe_records": t.xe_records, "export_files": t.export_files,
                               "timeouts_history": t.timeouts_history, "report_requests": t.report_requests},
                              t.monitored_servers)


def capture_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of more than a day without event files per server."""
    return au.capture_gaps(Tables(spark, tables_dir).export_files, MIN_GAP_HOURS)


def landing_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server: how long closed files take to land."""
    return au.landing_latency(Tables(spark, tables_dir).export_files)


def fleet_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One health row per monitored server."""
    t = Tables(spark, tables_dir)
    out = capture_outputs(t.xe_records, t.monitored_servers, t.timeout_exceptions)
    return au.fleet_overview(t.monitored_servers, t.export_files, t.xe_records,
                             out.quarantine, out.timeouts, out.surviving)


def offset_zone_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server: timeouts whose fixed-offset local time disagrees with the zone rules."""
    from stallwatch.operators.timeouts import to_local_time_zone

    t = Tables(spark, tables_dir)
    zone_times = to_local_time_zone(timeouts_from_records(t.xe_records, t.monitored_servers), t.monitored_servers)
    return au.offset_zone_mismatch(zone_times)


def exporter_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exporter version: incomplete, late and unparseable transfers."""
    from stallwatch.operators.parsing import quarantine_bad_records

    t = Tables(spark, tables_dir)
    return au.exporter_quality(t.export_files, au.file_completeness(t.export_files, t.xe_records),
                               au.late_files(t.export_files),
                               quarantine_bad_records(spread_for_parsing(t.xe_records)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

FILE_COMPLETENESS_SQL = """
WITH f AS (SELECT file_name, count(DISTINCT file_offset) AS found, min(server_name) AS srv FROM xe_records GROUP BY 1)
SELECT coalesce(e.file_name, f.file_name) AS file_name, coalesce(e.server_name, f.srv) AS server_name,
  e.declared_events AS declared, coalesce(f.found, 0) AS found,
  CASE WHEN e.file_name IS NULL THEN 'orphan' WHEN coalesce(f.found, 0) = 0 THEN 'absent'
       WHEN f.found < e.declared_events THEN 'short' WHEN f.found > e.declared_events THEN 'extra'
       ELSE 'complete' END AS status
FROM export_files e FULL OUTER JOIN f ON f.file_name = e.file_name
"""

LATE_FILES_SQL = """
SELECT f.file_name, f.server_name, f.opened_utc, f.landed_utc, count(*) AS overtaken_by,
  CAST(trunc(epoch(f.landed_utc) - epoch(min(g.landed_utc))) AS BIGINT) AS delay_s
FROM export_files f JOIN export_files g ON g.server_name = f.server_name
  AND g.opened_utc > f.opened_utc AND g.landed_utc < f.landed_utc
GROUP BY f.file_name, f.server_name, f.opened_utc, f.landed_utc
"""

CLOCK_SKEW_EVENTS_SQL = f"""
WITH j AS (SELECT p.file_name, p.file_offset, p.server_name, p.event_utc,
             CAST(f.opened_utc AT TIME ZONE 'UTC' AS TIMESTAMP) - INTERVAL 1 HOUR AS lo,
             CAST(coalesce(f.closed_utc, f.landed_utc) AT TIME ZONE 'UTC' AS TIMESTAMP) + INTERVAL 1 HOUR AS hi
           FROM ({PARSE_EVENTS_SQL}) p JOIN export_files f ON f.file_name = p.file_name)
SELECT file_name, file_offset, server_name, event_utc,
  CAST(trunc(CASE WHEN event_utc > hi THEN epoch(event_utc) - epoch(hi) ELSE epoch(event_utc) - epoch(lo) END) AS BIGINT)
    AS skew_s
FROM j WHERE event_utc < lo OR event_utc > hi
"""

INVALID_REPORT_REQUESTS_SQL = """
SELECT request_id, server_name, problems FROM (
  SELECT q.request_id, q.server_name, list_sort(list_filter([
    CASE WHEN NOT EXISTS (SELECT 1 FROM monitored_servers m WHERE lower(trim(m.server_name, ' ')) = lower(trim(q.server_name, ' ')))
         THEN 'unknown_server' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM monitored_servers m WHERE m.server_name = q.server_name)
          AND EXISTS (SELECT 1 FROM monitored_servers m WHERE lower(trim(m.server_name, ' ')) = lower(trim(q.server_name, ' ')))
         THEN 'name_mismatch' END,
    CASE WHEN q.start_date IS NOT NULL AND q.end_date IS NOT NULL
          AND q.start_date NOT IN (TIMESTAMP '1900-01-01', TIMESTAMP '1901-01-01')
          AND q.end_date NOT IN (TIMESTAMP '1900-01-01', TIMESTAMP '1901-01-01')
          AND q.end_date <= q.start_date THEN 'reversed_window' END,
    CASE WHEN EXISTS (SELECT 1 FROM report_requests o WHERE o.request_id < q.request_id
          AND o.server_name IS NOT DISTINCT FROM q.server_name AND o.requested_utc IS NOT DISTINCT FROM q.requested_utc
          AND o.only_report IS NOT DISTINCT FROM q.only_report AND o.start_date IS NOT DISTINCT FROM q.start_date
          AND o.end_date IS NOT DISTINCT FROM q.end_date AND o.threshold IS NOT DISTINCT FROM q.threshold
          AND o.recipients IS NOT DISTINCT FROM q.recipients) THEN 'resubmitted' END],
    lambda x: x IS NOT NULL)) AS problems
  FROM report_requests q)
WHERE len(problems) > 0
"""

UNKNOWN_SERVERS_SQL = """
SELECT * FROM (
  SELECT 'xe_records' AS source, server_name, count(*) AS n_rows FROM xe_records GROUP BY 2
  UNION ALL SELECT 'export_files', server_name, count(*) FROM export_files GROUP BY 2
  UNION ALL SELECT 'timeouts_history', server_name, count(*) FROM timeouts_history GROUP BY 2
  UNION ALL SELECT 'report_requests', server_name, count(*) FROM report_requests GROUP BY 2) u
WHERE server_name IS NULL OR server_name NOT IN (SELECT server_name FROM monitored_servers)
"""

CAPTURE_GAPS_SQL = f"""
SELECT server_name, gap_start, gap_end, gap_hours FROM (
  SELECT server_name, lag(coalesce(closed_utc, opened_utc)) OVER (PARTITION BY server_name
           ORDER BY opened_utc, file_name) AS gap_start, opened_utc AS gap_end,
    (epoch(opened_utc) - epoch(lag(coalesce(closed_utc, opened_utc)) OVER (PARTITION BY server_name
           ORDER BY opened_utc, file_name))) / 3600.0 AS gap_hours
  FROM export_files)
WHERE gap_start IS NOT NULL AND gap_hours > {MIN_GAP_HOURS}
"""

LANDING_LATENCY_SQL = """
WITH l AS (SELECT server_name, CAST(trunc(epoch(landed_utc) - epoch(closed_utc)) AS BIGINT) AS s
           FROM export_files WHERE closed_utc IS NOT NULL)
SELECT server_name, count(*) AS files, quantile_disc(s, 0.5) AS p50_s, quantile_disc(s, 0.95) AS p95_s,
  max(s) AS max_s FROM l GROUP BY 1
"""

FLEET_OVERVIEW_SQL = f"""
WITH sv AS ({SUPPRESS_EXCEPTIONS_SQL}),
top AS (SELECT server_name, arg_min(nm, (-n, nm)) AS top_object FROM (
          SELECT server_name, min(object_name) AS nm, count(*) AS n FROM sv WHERE object_name IS NOT NULL
          GROUP BY server_name, lower(rtrim(object_name))) GROUP BY 1)
SELECT m.server_name, m.environment, m.active,
  (SELECT count(*) FROM export_files f WHERE f.server_name = m.server_name) AS files,
  (SELECT count(*) FROM (SELECT DISTINCT server_name, file_name, file_offset FROM xe_records) r
    WHERE r.server_name = m.server_name) AS records,
  (SELECT count(*) FROM ({QUARANTINE_BAD_RECORDS_SQL}) q WHERE q.server_name = m.server_name) AS quarantined,
  (SELECT count(*) FROM ({TIMEOUT_EVENTS_SQL}) t WHERE t.server_name = m.server_name) AS timeouts,
  (SELECT count(*) FROM sv WHERE sv.server_name = m.server_name) AS surviving,
  top.top_object
FROM monitored_servers m LEFT JOIN top ON top.server_name = m.server_name
"""

OFFSET_ZONE_MISMATCH_SQL = f"""
WITH z AS ({TO_LOCAL_TIME_ZONE_SQL}),
d AS (SELECT server_name, datediff('minute', offset_time, zone_time) AS shift FROM z)
SELECT server_name, count(*) AS n_timeouts, count(*) FILTER (WHERE shift <> 0) AS mismatched,
  min(shift) AS min_shift_minutes, max(shift) AS max_shift_minutes FROM d GROUP BY 1
"""

EXPORTER_QUALITY_SQL = f"""
WITH c AS ({FILE_COMPLETENESS_SQL}), l AS ({LATE_FILES_SQL}), q AS ({QUARANTINE_BAD_RECORDS_SQL})
SELECT e.exporter_version, count(*) AS files,
  count(*) FILTER (WHERE c.status = 'short') AS short_files,
  count(*) FILTER (WHERE c.status = 'extra') AS extra_files,
  count(*) FILTER (WHERE c.status = 'absent') AS absent_files,
  count(l.file_name) AS late_files,
  coalesce((SELECT count(*) FROM q JOIN export_files e2 ON e2.file_name = q.file_name
            WHERE e2.exporter_version IS NOT DISTINCT FROM e.exporter_version), 0) AS quarantined_records
FROM export_files e LEFT JOIN c ON c.file_name = e.file_name LEFT JOIN l ON l.file_name = e.file_name
GROUP BY e.exporter_version
"""

_READ_AT = """CASE WHEN isodow(CAST(c AS DATE)) <= 5 AND c <= CAST(c AS DATE) + INTERVAL 6 HOUR THEN CAST(c AS DATE) + INTERVAL 6 HOUR
  WHEN isodow(CAST(c AS DATE)) <= 5 AND c <= CAST(c AS DATE) + INTERVAL 16 HOUR THEN CAST(c AS DATE) + INTERVAL 16 HOUR
  ELSE CAST(c AS DATE) + CAST(CASE isodow(CAST(c AS DATE)) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END AS INTEGER) + INTERVAL 6 HOUR END"""

ROLLOVER_LOSSES_SQL = f"""
WITH f AS (SELECT e.server_name, e.file_name,
             CAST(opened_utc AT TIME ZONE 'UTC' AS TIMESTAMP) + to_minutes(CAST(coalesce(m.utc_offset_minutes, 0) AS BIGINT)) AS o,
             CAST(closed_utc AT TIME ZONE 'UTC' AS TIMESTAMP) + to_minutes(CAST(coalesce(m.utc_offset_minutes, 0) AS BIGINT)) AS c
           FROM export_files e LEFT JOIN monitored_servers m ON m.server_name = e.server_name),
r AS (SELECT *, {_READ_AT} AS run FROM f WHERE c IS NOT NULL),
b AS (SELECT r.server_name, r.file_name, (SELECT count(*) FROM f WHERE f.server_name = r.server_name AND f.o <= r.run
        AND (f.o > r.o OR (f.o = r.o AND f.file_name > r.file_name))) AS backlog FROM r),
t AS (SELECT file_name, count(*) AS n FROM ({TIMEOUT_EVENTS_SQL}) GROUP BY 1)
SELECT b.server_name, count(*) AS files, max(backlog) AS worst_backlog, count(*) FILTER (backlog >= 10) AS overwritten_files,
  CAST(coalesce(sum(t.n) FILTER (backlog >= 10), 0) AS BIGINT) AS overwritten_timeouts
FROM b LEFT JOIN t ON t.file_name = b.file_name GROUP BY b.server_name
"""

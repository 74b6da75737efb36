"""Report jobs over stored history for the standard window (per server)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stallwatch.functions.times import ntz
from stallwatch.jobs.params import REPORT_END, REPORT_START, RUN_DATE, TOP_N
from stallwatch.operators import reports as rep
from stallwatch.operators import render as ren
from stallwatch.session import new_run_folder
from stallwatch.sources.history import read_history_window
from stallwatch.sources.tables import Tables, table_path


def _window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_history_window(spark, table_path(tables_dir, "timeouts_history"), REPORT_START, REPORT_END)


def summarize_timeouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server, statement, type and result: resource totals and timeout count."""
    return rep.summarize_timeouts(_window(spark, tables_dir))


def top_timeouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server, the ten statement groups with most timeouts (the flagship report)."""
    return rep.top_timeouts(_window(spark, tables_dir), TOP_N)


def top_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server, the ten object names with most timeouts: the timeline legend."""
    return rep.top_objects(_window(spark, tables_dir), TOP_N)


def _totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    servers = Tables(spark, tables_dir).monitored_servers
    counts = rep.count_timeouts(_window(spark, tables_dir))
    return (servers.select("server_name").join(counts, "server_name", "left")
            .select("server_name", F.coalesce("total_timeouts", F.lit(0)).cast("bigint").alias("total_timeouts")))


def count_timeouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored timeouts per monitored server in the window (0 when none)."""
    return _totals(spark, tables_dir)


def hourly_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server with timeouts: 24 hours by the ten top objects."""
    return rep.hourly_timeline(_window(spark, tables_dir), TOP_N)


def evaluate_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per active server: total, threshold and whether the total exceeds it."""
    servers = Tables(spark, tables_dir).monitored_servers
    active = servers.filter(F.col("active"))
    totals = active.select("server_name").join(_totals(spark, tables_dir), "server_name", "left")
    return rep.evaluate_alert(totals, active.select("server_name", "threshold"))


def format_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display text of the top-ten rows."""
    return ren.format_summary(top_timeouts(spark, tables_dir))


def format_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display text of the hour matrix."""
    return ren.format_timeline(hourly_timeline(spark, tables_dir), TOP_N)


def render_report_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One HTML report body per active server with its total, threshold and alert flag."""
    window = _window(spark, tables_dir)
    summary = ren.format_summary(rep.top_timeouts(window, TOP_N))
    timeline = ren.format_timeline(rep.hourly_timeline(window, TOP_N), TOP_N)
    return ren.render_report_html(summary, timeline, evaluate_alert(spark, tables_dir),
                                  ntz(REPORT_START), ntz(REPORT_END), TOP_N)


def build_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail messages for alerting servers with recipients, written to an outbox table."""
    servers = Tables(spark, tables_dir).monitored_servers
    out = ren.build_outbox(render_report_html(spark, tables_dir), servers, ntz(RUN_DATE))
    path = new_run_folder(spark, "outbox")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def null_name_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server, how many stored timeouts in the window have no object name."""
    w = _window(spark, tables_dir)
    null = F.col("object_name").isNull()
    return (w.groupBy("server_name")
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count(F.when(null, 1)).alias("null_name_rows"),
                 F.count(F.when(null & (F.col("query_type") == "rpc"), 1)).alias("null_rpc_rows"),
                 F.count(F.when(null & (F.col("query_type") == "batch"), 1)).alias("null_batch_rows"))
            .select("server_name", "total_rows", "null_name_rows",
                    (F.col("null_name_rows") / F.col("total_rows")).cast("double").alias("share"),
                    "null_rpc_rows", "null_batch_rows"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

# History rows in the standard window.
HISTORY_WINDOW_SQL = (f"SELECT * FROM timeouts_history WHERE event_time > TIMESTAMP '{REPORT_START}' "
                      f"AND event_time <= TIMESTAMP '{REPORT_END}'")

# Summary groups per server, object key, type and result.
SUMMARIZE_TIMEOUTS_SQL = f"""
SELECT server_name, min(object_name) AS object_name, query_type, result,
  CAST(sum(cpu_time) AS BIGINT) AS sum_cpu,
  CAST(sum(duration) // count(duration) AS BIGINT) AS avg_duration,
  CAST(sum(physical_reads) AS BIGINT) AS sum_physical_reads,
  CAST(sum(logical_reads) AS BIGINT) AS sum_logical_reads,
  CAST(sum(writes) AS BIGINT) AS sum_writes,
  CAST(sum(row_count) // count(row_count) AS BIGINT) AS avg_row_count,
  count(object_name) AS n_timeouts
FROM ({HISTORY_WINDOW_SQL}) GROUP BY server_name, lower(rtrim(object_name)), query_type, result
"""

# Ten ranked summary groups per server.
TOP_TIMEOUTS_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY server_name ORDER BY n_timeouts DESC,
      object_name ASC NULLS LAST, query_type ASC NULLS LAST, result ASC NULLS LAST) AS INTEGER) AS pos
  FROM ({SUMMARIZE_TIMEOUTS_SQL})) WHERE pos <= 10
"""

# Ten ranked object names per server.
TOP_OBJECTS_SQL = f"""
SELECT server_name, pos, object_name, n_timeouts FROM (
  SELECT server_name, min(object_name) AS object_name, count(object_name) AS n_timeouts,
    lower(rtrim(object_name)) AS okey,
    CAST(row_number() OVER (PARTITION BY server_name ORDER BY count(object_name) DESC,
                            min(object_name) ASC NULLS LAST) AS INTEGER) AS pos
  FROM ({HISTORY_WINDOW_SQL}) GROUP BY server_name, lower(rtrim(object_name))) WHERE pos <= 10
"""

# Window totals per monitored server.
COUNT_TIMEOUTS_SQL = f"""
SELECT s.server_name, count(w.server_name) AS total_timeouts
FROM monitored_servers s LEFT JOIN ({HISTORY_WINDOW_SQL}) w ON w.server_name = s.server_name
GROUP BY s.server_name
"""

# 24-hour matrix of the ten top objects per server.
HOURLY_TIMELINE_SQL = f"""
WITH w AS ({HISTORY_WINDOW_SQL}),
top AS (SELECT server_name, pos, okey FROM (
  SELECT server_name, lower(rtrim(object_name)) AS okey, min(object_name) AS nm,
    row_number() OVER (PARTITION BY server_name ORDER BY count(object_name) DESC,
                       min(object_name) ASC NULLS LAST) AS pos
  FROM w GROUP BY server_name, lower(rtrim(object_name))) WHERE pos <= 10 AND nm IS NOT NULL),
spine AS (SELECT DISTINCT server_name, lpad(CAST(h AS VARCHAR), 2, '0') AS hour
          FROM w, range(24) t(h)),
cells AS (SELECT w.server_name, strftime(w.event_time, '%H') AS hour, top.pos, count(*) AS n
          FROM w JOIN top ON top.server_name = w.server_name AND top.okey = lower(rtrim(w.object_name))
          GROUP BY ALL)
SELECT spine.server_name, spine.hour,
  {", ".join(f"max(CASE WHEN cells.pos = {i} THEN cells.n END) AS pos{i}" for i in range(1, 11))}
FROM spine LEFT JOIN cells ON cells.server_name = spine.server_name AND cells.hour = spine.hour
GROUP BY spine.server_name, spine.hour
"""

# Alert per active server.
EVALUATE_ALERT_SQL = f"""
SELECT s.server_name, c.total_timeouts, CAST(coalesce(s.threshold, 0) AS INTEGER) AS threshold,
  c.total_timeouts > 0 AND c.total_timeouts > coalesce(s.threshold, 0) AS alert
FROM monitored_servers s JOIN ({COUNT_TIMEOUTS_SQL}) c ON c.server_name = s.server_name
WHERE s.active
"""


def _grouped_sql(x: str) -> str:
    # Thousands separators as single spaces (DuckDB's format with a grouping).
    return f"replace(format('{{:,}}', {x}), ',', ' ')"


def _blank_zero_sql(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN '0' WHEN {x} = 0 THEN '' ELSE {_grouped_sql(x)} END"


# Display text of the ranked summary.
FORMAT_SUMMARY_SQL = f"""
SELECT server_name, pos, coalesce(substring(object_name, 1, 255), 'n/a') AS object_name,
  coalesce(query_type, 'n/a') AS query_type, coalesce(result, 'n/a') AS result,
  {_blank_zero_sql("(sum_cpu // 1000)")} AS cpu,
  CASE WHEN avg_duration IS NULL THEN '0' ELSE
    {_grouped_sql("CAST(floor(round(CAST(avg_duration AS DECIMAL(38,6)) / 1000000, 2)) AS BIGINT)")}
    || '.' || lpad(CAST(CAST(round(CAST(avg_duration AS DECIMAL(38,6)) / 1000000, 2) * 100 AS BIGINT) % 100
                        AS VARCHAR), 2, '0') END AS duration_s,
  {_blank_zero_sql("sum_physical_reads")} AS physical_reads,
  {_blank_zero_sql("sum_logical_reads")} AS logical_reads,
  {_blank_zero_sql("sum_writes")} AS writes,
  {_blank_zero_sql("avg_row_count")} AS row_count,
  {_blank_zero_sql("n_timeouts")} AS n_timeouts
FROM ({TOP_TIMEOUTS_SQL})
"""

# Display text of the hour matrix.
FORMAT_TIMELINE_SQL = f"""
SELECT server_name, hour,
  {", ".join(f"coalesce({_grouped_sql(f'pos{i}')}, '') AS c{i}" for i in range(1, 11))}
FROM ({HOURLY_TIMELINE_SQL})
"""

# Window share of stored rows without an object name.
NULL_NAME_SHARE_SQL = f"""
SELECT server_name, count(*) AS total_rows, count(*) FILTER (WHERE object_name IS NULL) AS null_name_rows,
  CAST(count(*) FILTER (WHERE object_name IS NULL) AS DOUBLE) / count(*) AS share,
  count(*) FILTER (WHERE object_name IS NULL AND query_type = 'rpc') AS null_rpc_rows,
  count(*) FILTER (WHERE object_name IS NULL AND query_type = 'batch') AS null_batch_rows
FROM ({HISTORY_WINDOW_SQL}) GROUP BY server_name
"""

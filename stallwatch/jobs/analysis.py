"""Analysis jobs over the surviving timeouts of all landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwatch.jobs.capture import SUPPRESS_EXCEPTIONS_SQL, PARSE_EVENTS_SQL
from stallwatch.jobs.params import MIN_SERVERS, NOW_UTC, TOP_N_PER_DATABASE
from stallwatch.operators import analysis as an
from stallwatch.operators import approx, clustering, forecast, graphs, similarity
from stallwatch.operators.history import NATURAL_KEY
from stallwatch.schemas import HISTORY_COLUMNS
from stallwatch.operators.parsing import parse_events as _parse_events
from stallwatch.plans.capture import spread_for_parsing, surviving_timeouts
from stallwatch.sources.tables import Tables


def _surviving(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return surviving_timeouts(t.xe_records, t.monitored_servers, t.timeout_exceptions)


def timeouts_by_user_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server, which users and databases suffer most timeouts."""
    return an.timeouts_by_user_database(_surviving(spark, tables_dir))


def blocked_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server: how long doomed requests were waiting, and how many at once at worst."""
    return an.blocked_time(_surviving(spark, tables_dir))


def unstable_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server: queries that timed out under several execution plans, and the newest plan."""
    t = Tables(spark, tables_dir)
    return an.unstable_plans(surviving_timeouts(t.xe_records, t.monitored_servers, t.timeout_exceptions, ("query_hash", "plan_handle")))


def timeouts_by_client_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client host: timeouts, servers, first and last seen."""
    return an.timeouts_by_client_host(_surviving(spark, tables_dir))


def daily_timeout_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server and day: counts, CPU and seven-day average."""
    return an.daily_timeout_trend(_surviving(spark, tables_dir))


def weekday_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server: timeouts by weekday and hour of local time."""
    return an.weekday_hour_heatmap(_surviving(spark, tables_dir))


def week_over_week_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server and object: weekly timeouts against the previous week."""
    return an.week_over_week_change(_surviving(spark, tables_dir))


def new_offenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server: statements timing out in new data but absent from history."""
    return an.new_offenders(_surviving(spark, tables_dir), Tables(spark, tables_dir).timeouts_history)


def resolved_offenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server: statements in history that no longer time out."""
    return an.resolved_offenders(_surviving(spark, tables_dir), Tables(spark, tables_dir).timeouts_history)


def transaction_repeat_timeouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that timed out more than once."""
    return an.transaction_repeat_timeouts(_surviving(spark, tables_dir))


def cpu_share_by_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server: each object's share of the CPU of timed-out requests, ranked."""
    return an.cpu_share_by_object(_surviving(spark, tables_dir))


def cross_server_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements timing out on at least five servers."""
    return an.cross_server_objects(_surviving(spark, tables_dir), MIN_SERVERS)


def duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duration percentiles per object across the fleet."""
    return an.duration_percentiles(_surviving(spark, tables_dir))


def truncated_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch names that cover several different statements."""
    return an.truncated_name_collisions(_surviving(spark, tables_dir))


def statement_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed-out statements grouped by shape (literals removed)."""
    return an.statement_fingerprints(_surviving(spark, tables_dir))


def executesql_inner_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameterised statements behind dynamic-SQL RPC timeouts."""
    return an.executesql_inner_statements(_surviving(spark, tables_dir))


def top_timeouts_per_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server and database, the five statements with most timeouts."""
    return an.top_timeouts_per_database(_surviving(spark, tables_dir), TOP_N_PER_DATABASE)


def timeout_duration_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server: timeouts by duration band."""
    return an.timeout_duration_bands(_surviving(spark, tables_dir))


def cpu_to_duration_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server and object: CPU time over duration."""
    return an.cpu_to_duration_ratio(_surviving(spark, tables_dir))


def result_code_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server, event kind and result code: what the capture delivers."""
    return an.result_code_mix(_parse_events(spread_for_parsing(Tables(spark, tables_dir).xe_records)))


def timeout_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC hours far above the server's usual level for that hour of the week."""
    return an.timeout_spikes(_surviving(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the surviving timeouts.

_S = f"({SUPPRESS_EXCEPTIONS_SQL})"

TIMEOUTS_BY_USER_DATABASE_SQL = f"""
SELECT server_name, min(username) AS username, min(database_name) AS database_name, count(*) AS n_timeouts,
  CAST(sum(duration) AS BIGINT) AS sum_duration, count(DISTINCT lower(rtrim(object_name))) AS objects
FROM {_S} GROUP BY server_name, lower(rtrim(username)), lower(rtrim(database_name))
"""

TIMEOUTS_BY_CLIENT_HOST_SQL = f"""
SELECT client_hostname, count(*) AS n_timeouts, count(DISTINCT server_name) AS servers,
  min(event_utc) AS first_seen, max(event_utc) AS last_seen FROM {_S} GROUP BY client_hostname
"""

DAILY_TIMEOUT_TREND_SQL = f"""
WITH d AS (SELECT server_name, event_date, count(*) AS n_timeouts,
             count(*) FILTER (WHERE query_type = 'rpc') AS n_rpc,
             count(*) FILTER (WHERE query_type = 'batch') AS n_batch,
             CAST(sum(cpu_time) AS BIGINT) AS sum_cpu FROM {_S} GROUP BY ALL)
SELECT a.*, (SELECT CAST(sum(b.n_timeouts) AS DOUBLE) / 7 FROM d b WHERE b.server_name = a.server_name
             AND b.event_date BETWEEN a.event_date - 6 AND a.event_date) AS avg7
FROM d a
"""

WEEKDAY_HOUR_HEATMAP_SQL = f"""
SELECT server_name, CAST(isodow(event_time) AS INTEGER) AS weekday, CAST(hour(event_time) AS INTEGER) AS hour,
  count(*) AS n_timeouts, CAST(sum(duration) AS BIGINT) AS sum_duration FROM {_S} GROUP BY ALL
"""

WEEK_OVER_WEEK_CHANGE_SQL = f"""
WITH w AS (SELECT server_name, lower(rtrim(object_name)) AS k, CAST(date_trunc('week', event_time) AS DATE) AS week_start,
             min(object_name) AS object_name, count(*) AS n_timeouts FROM {_S} GROUP BY 1, 2, 3)
SELECT a.server_name, a.object_name, a.week_start, a.n_timeouts, coalesce(b.n_timeouts, 0) AS prev_n,
  a.n_timeouts - coalesce(b.n_timeouts, 0) AS change
FROM w a LEFT JOIN w b ON a.server_name = b.server_name AND a.k IS NOT DISTINCT FROM b.k
  AND b.week_start = a.week_start - 7
"""

NEW_OFFENDERS_SQL = f"""
SELECT server_name, min(object_name) AS object_name, count(*) AS n_timeouts, min(event_time) AS first_seen
FROM {_S} s WHERE object_name IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM timeouts_history h WHERE h.server_name = s.server_name
    AND lower(rtrim(h.object_name)) = lower(rtrim(s.object_name)))
GROUP BY server_name, lower(rtrim(object_name))
"""

RESOLVED_OFFENDERS_SQL = f"""
SELECT server_name, min(object_name) AS object_name, count(*) AS stored_timeouts, max(event_time) AS last_seen
FROM timeouts_history h WHERE object_name IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM {_S} s WHERE h.server_name = s.server_name
    AND lower(rtrim(h.object_name)) = lower(rtrim(s.object_name)))
GROUP BY server_name, lower(rtrim(object_name))
"""

TRANSACTION_REPEAT_TIMEOUTS_SQL = f"""
SELECT server_name, transaction_id, count(*) AS n_timeouts, count(DISTINCT lower(rtrim(object_name))) AS objects,
  min(event_utc) AS first_utc, max(event_utc) AS last_utc
FROM {_S} WHERE transaction_id IS NOT NULL AND transaction_id <> 0 GROUP BY ALL HAVING count(*) >= 2
"""

CPU_SHARE_BY_OBJECT_SQL = f"""
WITH g AS (SELECT server_name, min(object_name) AS object_name, CAST(coalesce(sum(cpu_time), 0) AS BIGINT) AS sum_cpu
           FROM {_S} GROUP BY server_name, lower(rtrim(object_name)))
SELECT server_name, object_name, sum_cpu,
  CASE WHEN sum(sum_cpu) OVER (PARTITION BY server_name) <> 0
       THEN sum_cpu / sum(sum_cpu) OVER (PARTITION BY server_name) END AS share,
  CAST(row_number() OVER (PARTITION BY server_name ORDER BY sum_cpu DESC, object_name ASC NULLS LAST) AS INTEGER) AS rank
FROM g
"""

CROSS_SERVER_OBJECTS_SQL = f"""
WITH p AS (SELECT lower(rtrim(object_name)) AS k, server_name, min(object_name) AS nm, count(*) AS n
           FROM {_S} WHERE object_name IS NOT NULL GROUP BY 1, 2)
SELECT min(nm) AS object_name, count(*) AS servers, CAST(sum(n) AS BIGINT) AS n_timeouts,
  arg_min(server_name, (-n, server_name)) AS top_server
FROM p GROUP BY k HAVING count(*) >= {MIN_SERVERS}
"""

DURATION_PERCENTILES_SQL = f"""
SELECT min(object_name) AS object_name, count(duration) AS n,
  quantile_disc(duration, 0.5) AS p50, quantile_disc(duration, 0.95) AS p95,
  quantile_disc(duration, 0.99) AS p99, max(duration) AS max_duration
FROM {_S} GROUP BY lower(rtrim(object_name)) HAVING count(duration) > 0
"""

TRUNCATED_NAME_COLLISIONS_SQL = f"""
SELECT server_name, object_name, count(DISTINCT sql_text) AS distinct_texts, count(*) AS n_timeouts
FROM {_S} WHERE query_type = 'batch' AND sql_text IS NOT NULL GROUP BY ALL HAVING count(DISTINCT sql_text) >= 2
"""

STATEMENT_FINGERPRINTS_SQL = f"""
SELECT lower(trim(regexp_replace(regexp_replace(regexp_replace(sql_text, 'N?''(?:[^'']|'''')*''', '?', 'g'),
         '(^|[^\\pL0-9_@])[0-9]+', '\\1?', 'g'), '[ \\t\\r\\n]+', ' ', 'g'), ' ')) AS fingerprint,
  count(*) AS n_timeouts, count(DISTINCT server_name) AS servers, CAST(sum(duration) AS BIGINT) AS sum_duration
FROM {_S} WHERE sql_text IS NOT NULL GROUP BY 1
"""

EXECUTESQL_INNER_STATEMENTS_SQL = f"""
SELECT server_name,
  CASE WHEN regexp_matches(sql_text, 'N''((?:[^'']|'''')*)''')
       THEN replace(regexp_extract(sql_text, 'N''((?:[^'']|'''')*)''', 1), '''''', '''') END AS inner,
  count(*) AS n_timeouts, CAST(sum(cpu_time) AS BIGINT) AS sum_cpu
FROM {_S} WHERE query_type = 'rpc' AND lower(rtrim(object_name)) = 'sp_executesql' GROUP BY ALL
"""

TOP_TIMEOUTS_PER_DATABASE_SQL = f"""
SELECT server_name, database_name, pos, object_name, n_timeouts FROM (
  SELECT server_name, min(database_name) AS database_name, min(object_name) AS object_name,
    count(object_name) AS n_timeouts,
    CAST(row_number() OVER (PARTITION BY server_name, lower(rtrim(database_name))
         ORDER BY count(object_name) DESC, min(object_name) ASC NULLS LAST) AS INTEGER) AS pos
  FROM {_S} GROUP BY server_name, lower(rtrim(database_name)), lower(rtrim(object_name)))
WHERE pos <= {TOP_N_PER_DATABASE}
"""

TIMEOUT_DURATION_BANDS_SQL = f"""
SELECT server_name, CASE WHEN duration IS NULL THEN 'unknown' WHEN duration < 1000000 THEN '<1s'
  WHEN duration < 15000000 THEN '1-15s' WHEN duration < 30000000 THEN '15-30s'
  WHEN duration < 60000000 THEN '30-60s' WHEN duration < 120000000 THEN '60-120s' ELSE '>=120s' END AS band,
  count(*) AS n_timeouts FROM {_S} GROUP BY ALL
"""

BLOCKED_TIME_SQL = f"""
WITH s AS (SELECT server_name, duration, file_name, file_offset, event_utc AS b, event_utc - to_microseconds(duration) AS a
           FROM ({SUPPRESS_EXCEPTIONS_SQL}) WHERE duration > 0),
i AS (SELECT *, max(b) OVER (PARTITION BY server_name ORDER BY a, b, file_name, file_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until FROM s),
n AS (SELECT x.server_name, x.a, count(*) AS running FROM (SELECT DISTINCT server_name, a FROM s) x
      JOIN s ON s.server_name = x.server_name AND s.a <= x.a AND s.b > x.a GROUP BY 1, 2),
p AS (SELECT server_name, max(running) AS peak FROM n GROUP BY 1)
SELECT i.server_name, count(*) AS n_requests,
  CAST(sum(greatest(0, epoch_us(b) - epoch_us(greatest(a, coalesce(busy_until, a))))) AS BIGINT) AS blocked_us,
  CAST(sum(duration) AS BIGINT) AS sum_duration, any_value(p.peak) AS peak,
  (SELECT min(n.a) FROM n WHERE n.server_name = i.server_name AND n.running = any_value(p.peak)) AS peak_start
FROM i JOIN p ON p.server_name = i.server_name GROUP BY i.server_name
"""

_ACTION = lambda name: f"regexp_extract(r.event_data, '<action name=\"{name}\".*?<value>([^<]*)</value>', 1)"

UNSTABLE_PLANS_SQL = f"""
WITH r AS (SELECT DISTINCT file_name, file_offset, event_data FROM xe_records),
e AS (SELECT s.server_name, s.event_utc, {_ACTION("query_hash")} AS query_hash, {_ACTION("plan_handle")} AS plan_handle
      FROM ({SUPPRESS_EXCEPTIONS_SQL}) s JOIN r ON r.file_name = s.file_name AND r.file_offset = s.file_offset),
p AS (SELECT server_name, query_hash, plan_handle, count(*) AS n, min(event_utc) AS since FROM e
      WHERE query_hash <> '' AND plan_handle <> '' GROUP BY ALL),
k AS (SELECT *, row_number() OVER q AS newest, count(*) OVER (PARTITION BY server_name, query_hash) AS plans,
        sum(n) OVER (PARTITION BY server_name, query_hash) AS total
      FROM p WINDOW q AS (PARTITION BY server_name, query_hash ORDER BY since DESC, plan_handle))
SELECT server_name, query_hash, plans, CAST(total AS BIGINT) AS n_timeouts, plan_handle AS latest_plan, since AS latest_since,
  n AS latest_timeouts FROM k WHERE newest = 1 AND plans > 1
"""

CPU_TO_DURATION_RATIO_SQL = f"""
SELECT server_name, min(object_name) AS object_name, count(*) AS n, CAST(sum(cpu_time) AS BIGINT) AS sum_cpu,
  CAST(sum(duration) AS BIGINT) AS sum_duration,
  CASE WHEN sum(duration) <> 0 THEN CAST(sum(cpu_time) AS DOUBLE) / sum(duration) END AS ratio
FROM {_S} WHERE cpu_time IS NOT NULL AND duration IS NOT NULL GROUP BY server_name, lower(rtrim(object_name))
"""

RESULT_CODE_MIX_SQL = f"""
SELECT server_name, event_name, result_code, count(*) AS n_events,
  event_name IN ('rpc_completed', 'sql_batch_completed') AND coalesce(result_code = 2, false) AS is_timeout
FROM ({PARSE_EVENTS_SQL}) GROUP BY ALL
"""

TIMEOUT_SPIKES_SQL = f"""
WITH h AS (SELECT server_name, date_trunc('hour', event_utc) AS hour_start, count(*) AS n FROM {_S} GROUP BY ALL),
c AS (SELECT h.server_name, h.hour_start, h.n, k, coalesce(p.n, 0) AS pn
      FROM h CROSS JOIN range(1, 5) t(k) LEFT JOIN h p ON p.server_name = h.server_name
       AND p.hour_start = h.hour_start - to_hours(CAST(168 * k AS BIGINT)) WHERE h.n >= 5)
SELECT server_name, hour_start, n AS n_timeouts, avg(pn) AS baseline_mean FROM c
GROUP BY server_name, hour_start, n HAVING n > avg(pn) + 3 * stddev_pop(pn)
"""


def approx_distinct_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server: rows and a sketch estimate of distinct statement texts."""
    return approx.approx_distinct_statements(_surviving(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per object: approximate duration median and tail."""
    return approx.approx_duration_quantiles(_surviving(spark, tables_dir))


def approx_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects making up at least 1% of surviving timeouts, found with bounded memory."""
    return approx.approx_heavy_hitters(_surviving(spark, tables_dir))


def co_timeout_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server: groups of objects timing out together in the same transactions."""
    return graphs.co_timeout_components(_surviving(spark, tables_dir))


def near_duplicate_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of timed-out batch texts that are near copies of each other."""
    return similarity.near_duplicate_batches(_surviving(spark, tables_dir))


def statement_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements clustered by CPU, reads, writes and duration."""
    return clustering.statement_clusters(_surviving(spark, tables_dir))


def timeout_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server: forecast daily timeouts for the week after the run.

    Input is stored history plus the surviving new timeouts not yet stored
    (by natural key), so loads that overlap history are not counted twice.
    """
    t = Tables(spark, tables_dir)
    h = t.timeouts_history.select(*HISTORY_COLUMNS)
    stored = h.select(*NATURAL_KEY).dropna().distinct()
    new = _surviving(spark, tables_dir).select(*HISTORY_COLUMNS).join(stored, NATURAL_KEY, "left_anti")
    return forecast.timeout_forecast(h.unionByName(new), NOW_UTC[:10])


APPROX_DISTINCT_STATEMENTS_SQL = f"""
SELECT server_name, count(*) AS rows, count(DISTINCT sql_text) AS distinct_statements FROM {_S} GROUP BY 1
"""

"""Jobs that look for what makes statements time out: each other, a change on some day, or a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwatch.jobs.capture import SUPPRESS_EXCEPTIONS_SQL
from stallwatch.jobs.params import SHIFT_FIRST_DAY, SHIFT_LAST_DAY
from stallwatch.operators import contention, shifts, table_use
from stallwatch.plans.capture import surviving_timeouts
from stallwatch.sources.tables import Tables


def _surviving(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return surviving_timeouts(t.xe_records, t.monitored_servers, t.timeout_exceptions)


def contending_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server: pairs of statements whose doomed requests ran at the same time."""
    return contention.contending_statements(_surviving(spark, tables_dir))


def level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per statement: the day since which it has timed out more or less often."""
    return shifts.level_shifts(_surviving(spark, tables_dir), SHIFT_FIRST_DAY, SHIFT_LAST_DAY)


def tables_behind_timeouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server and database: the tables that timed-out statements read or write."""
    return table_use.tables_behind_timeouts(_surviving(spark, tables_dir))


# Every pair of requests that ran at the same time, one by one.
CONTENDING_STATEMENTS_SQL = f"""
WITH e AS (SELECT *, lower(rtrim(object_name)) AS k, epoch_us(event_utc) AS b, epoch_us(event_utc) - duration AS a
           FROM ({SUPPRESS_EXCEPTIONS_SQL}) WHERE object_name IS NOT NULL AND duration > 0),
s AS (SELECT server_name, a, b, min(object_name) OVER (PARTITION BY server_name, k) AS name,
        row_number() OVER (ORDER BY file_name, file_offset) AS i FROM e)
SELECT x.server_name, least(x.name, y.name) AS object_a, greatest(x.name, y.name) AS object_b, count(*) AS meetings,
  CAST(sum(least(x.b, y.b) - greatest(x.a, y.a)) AS BIGINT) AS shared_us
FROM s x JOIN s y ON x.server_name = y.server_name AND x.i < y.i AND x.a < y.b AND y.a < x.b GROUP BY 1, 2, 3
"""

# Every cut of the period, each compared with all others of its statement.
LEVEL_SHIFTS_SQL = f"""
WITH e AS (SELECT lower(rtrim(object_name)) AS k, object_name, event_date FROM ({SUPPRESS_EXCEPTIONS_SQL})
           WHERE object_name IS NOT NULL AND event_date BETWEEN DATE '{SHIFT_FIRST_DAY}' AND DATE '{SHIFT_LAST_DAY}'),
d AS (SELECT CAST(unnest(range(DATE '{SHIFT_FIRST_DAY}', DATE '{SHIFT_LAST_DAY}' + 1, INTERVAL 1 DAY)) AS DATE) AS day),
n AS (SELECT k, event_date AS day, count(*) AS n FROM e GROUP BY ALL),
g AS (SELECT g.k, g.day, coalesce(n.n, 0) AS n FROM (SELECT * FROM (SELECT DISTINCT k FROM e) CROSS JOIN d) g
      LEFT JOIN n ON n.k = g.k AND n.day = g.day),
c AS (SELECT k, day, row_number() OVER w - 1 AS c, count(*) OVER (PARTITION BY k) AS d,
        CAST(sum(n) OVER w - n AS HUGEINT) AS s, CAST(sum(n) OVER (PARTITION BY k) AS HUGEINT) AS t,
        CAST(sum(n * n) OVER (PARTITION BY k) AS HUGEINT) AS q FROM g WINDOW w AS (PARTITION BY k ORDER BY day)),
f AS (SELECT *, (d * s - c * t) * (d * s - c * t) AS gain, CAST(c * (d - c) AS HUGEINT) AS parts FROM c WHERE c > 0)
SELECT (SELECT min(object_name) FROM e WHERE e.k = f.k) AS object_name, CAST(t AS BIGINT) AS n_timeouts, day AS shift_date,
  s / c AS mean_before, (t - s) / (d - c) AS mean_after, gain / (parts * (d * q - t * t)) AS explained
FROM f WHERE gain > 0 AND NOT EXISTS (SELECT 1 FROM f o WHERE o.k = f.k
  AND (o.gain * f.parts > f.gain * o.parts OR (o.gain * f.parts = f.gain * o.parts AND o.c < f.c)))
"""

"""Report building blocks over stored history: window, summary, ranking, timeline, alert.

Every operator takes ``by``, the key columns that identify one report (by
default the server).  With several keys (server and report period, say) one
distributed job produces many reports at once.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, functions as F

from stallwatch.functions.keys import display_name, name_key
from stallwatch.functions.times import ntz
from stallwatch.operators.common import top_n_within

DEFAULT_BY = ("server_name",)
SUMMARY_METRICS = ["sum_cpu", "avg_duration", "sum_physical_reads", "sum_logical_reads",
                   "sum_writes", "avg_row_count", "n_timeouts"]
HOURS = 24


def window_predicate(start, end, col: str = "event_time") -> F.Column:
    """``start < col <= end``; NULL times never qualify."""
    return (F.col(col) > ntz(start)) & (F.col(col) <= ntz(end))


def filter_window(df: DataFrame, start=None, end=None, now=None, col: str = "event_time",
                  prune_dates: bool = False) -> DataFrame:
    """Keep rows in the half-open window (start, end].

    A missing ``end`` means ``now`` and a missing ``start`` means ``now`` minus
    one day (each defaults on its own); ``now`` must be given when either is
    missing, so results never depend on the wall clock.

    The time bounds reach the Parquet scan, where min/max statistics skip row
    groups.  With ``prune_dates`` the matching ``event_date`` bounds are added
    too, so a table partitioned by ``event_date`` skips whole partitions; use
    it only for tables whose ``event_date`` is derived from ``event_time`` (as
    this library writes them), since stored rows from elsewhere may disagree.
    """
    if start is None or end is None:
        if now is None:
            raise ValueError("filter_window needs `now` when start or end is missing")
    end_c = ntz(end) if end is not None else ntz(now)
    start_c = ntz(start) if start is not None else F.timestamp_add("DAY", F.lit(-1), ntz(now))
    cond = (F.col(col) > start_c) & (F.col(col) <= end_c)
    if prune_dates:
        cond = cond & (F.col("event_date") >= F.to_date(start_c)) & (F.col("event_date") <= F.to_date(end_c))
    return df.filter(cond)


def summarize_timeouts(events: DataFrame, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """Per report, object key, query type and result: resource totals and count.

    The object key ignores case and trailing spaces; the group shows its
    smallest spelling.  Averages are integer (truncated); ``n_timeouts`` counts
    rows with a name, so the NULL-name group has 0 but real sums.  Partial
    aggregation before the shuffle absorbs hot statements.
    """
    # Heavy pass: hash aggregation per group and original spelling (fixed-width
    # buffers, map-side combine).  Light pass: re-aggregate the few spellings
    # of each group; only there the smallest string needs sort-based aggregation.
    return merge_totals(spelled_totals(events, by), by)


def spelled_totals(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Resource totals per ``by``, statement in its original spelling, query type and result."""
    return (events.withColumn("_okey", name_key("object_name"))
               .groupBy(*by, "_okey", "query_type", "result", "object_name")
               .agg(F.sum("cpu_time").alias("sum_cpu"),
                    F.sum("duration").alias("_sum_duration"),
                    F.count("duration").alias("_n_duration"),
                    F.sum("physical_reads").alias("sum_physical_reads"),
                    F.sum("logical_reads").alias("sum_logical_reads"),
                    F.sum("writes").alias("sum_writes"),
                    F.sum("row_count").alias("_sum_rows"),
                    F.count("row_count").alias("_n_rows"),
                    F.count("object_name").alias("n_timeouts")))


def merge_totals(spelled: DataFrame, by: Sequence[str]) -> DataFrame:
    """The summary of each report from :func:`spelled_totals` of its parts."""
    by = list(by)
    summed = ["sum_cpu", "_sum_duration", "_n_duration", "sum_physical_reads", "sum_logical_reads",
              "sum_writes", "_sum_rows", "_n_rows", "n_timeouts"]
    return (spelled.groupBy(*by, "_okey", "query_type", "result")
            .agg(display_name("object_name").alias("object_name"), *[F.sum(c).alias(c) for c in summed])
            .withColumn("avg_duration", _truncated_div("_sum_duration", "_n_duration"))
            .withColumn("avg_row_count", _truncated_div("_sum_rows", "_n_rows"))
            .select(*by, "object_name", "query_type", "result", *SUMMARY_METRICS))


def _truncated_div(total: str, count: str) -> F.Column:
    # Integer division truncating toward zero; NULL when there is nothing to average.
    return F.when(F.col(count) > 0, F.expr(f"`{total}` div `{count}`"))


def _summary_order() -> list:
    return [F.col("n_timeouts").desc(), F.col("object_name").asc_nulls_last(),
            F.col("query_type").asc_nulls_last(), F.col("result").asc_nulls_last()]


def rank_by_count(groups: DataFrame, by: Sequence[str] = DEFAULT_BY, name: str = "pos") -> DataFrame:
    """Number summary groups from 1 by descending count; ties by name, type, result (NULLs last)."""
    from stallwatch.operators.common import rank_within

    return rank_within(groups, list(by), _summary_order(), name)


def top_timeouts(events: DataFrame, n: int = 10, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """The ``n`` statement groups with most timeouts per report, with position ``pos``."""
    return top_groups(summarize_timeouts(events, by), n, by)


def top_groups(summary: DataFrame, n: int = 10, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """The ``n`` groups of a summary with most timeouts per report, with position ``pos``."""
    by = list(by)
    ranked = top_n_within(summary, by, _summary_order(), n)
    return ranked.select(*by, "object_name", "query_type", "result", *SUMMARY_METRICS, "pos")


def object_counts(events: DataFrame, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """Per report and object key (types and results together): count of named rows."""
    by = list(by)
    spelled = (events.withColumn("_okey", name_key("object_name"))
               .groupBy(*by, "_okey", "object_name").agg(F.count("object_name").alias("_n")))
    return (spelled.groupBy(*by, "_okey")
            .agg(display_name("object_name").alias("object_name"), F.sum("_n").alias("n_timeouts")))


def top_objects(events: DataFrame, n: int = 10, by: Sequence[str] = DEFAULT_BY,
                keep_key: bool = False) -> DataFrame:
    """The ``n`` object names with most timeouts per report: the timeline legend."""
    by = list(by)
    ranked = top_n_within(object_counts(events, by), by,
                          [F.col("n_timeouts").desc(), F.col("object_name").asc_nulls_last()], n)
    cols = [*by, "pos", "object_name", "n_timeouts"] + (["_okey"] if keep_key else [])
    return ranked.select(*cols)


def count_timeouts(events: DataFrame, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """All rows per report, NULL names and groups outside the top ten included."""
    return events.groupBy(*by).agg(F.count(F.lit(1)).alias("total_timeouts"))


def hour_spine(df: DataFrame, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """The 24 hours ``'00'`` to ``'23'`` for each report key present in ``df``.

    Generated per key with ``explode(sequence(0, 23))``: no join and no shuffle
    beyond the distinct keys.
    """
    return (df.select(*by).distinct()
            .select(*by, F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))).alias("_h"))
            .select(*by, F.format_string("%02d", F.col("_h")).alias("hour")))


def tag_top_objects(events: DataFrame, top: DataFrame, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """Events of the top objects, each with its legend position ``pos``.

    ``top`` holds at most ``n`` rows per report; adaptive execution broadcasts
    it once its measured size is known.  NULL names never match.
    """
    by = list(by)
    t = top.filter(F.col("object_name").isNotNull()).select(*by, "_okey", "pos")
    return events.withColumn("_okey", name_key("object_name")).join(t, [*by, "_okey"], "inner")


def hourly_counts(tagged: DataFrame, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """Rows per report, legend position and two-digit hour of day (all days fold together)."""
    by = list(by)
    return (tagged.withColumn("hour", F.date_format("event_time", "HH"))
            .groupBy(*by, "pos", "hour").agg(F.count(F.lit(1)).alias("n")))


def pivot_positions(hourly: DataFrame, n: int = 10, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """One row per report and hour with ``pos1``..``posn`` counts (NULL when zero or unused).

    Conditional aggregation over the fixed positions: every column exists
    even when unused, and no pivot-value discovery job runs.
    """
    by = list(by)
    cells = hourly.groupBy(*by, "hour").agg(
        *[F.sum(F.when(F.col("pos") == i, F.col("n"))).alias(f"pos{i}") for i in range(1, n + 1)])
    return cells.select(*by, "hour", *[F.when(F.col(f"pos{i}") > 0, F.col(f"pos{i}")).alias(f"pos{i}")
                                       for i in range(1, n + 1)])


def fill_hours(matrix: DataFrame, reports: DataFrame, n: int = 10, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """All 24 hours for every report key in ``reports``; hours without counts stay NULL."""
    by = list(by)
    filled = hour_spine(reports, by).join(matrix, [*by, "hour"], "left")
    return filled.select(*by, "hour", *[f"pos{i}" for i in range(1, n + 1)])


def hourly_timeline(events: DataFrame, n: int = 10, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """Hour-of-day by legend position matrix: 24 rows per report, NULL for no timeouts."""
    by = list(by)
    top = top_objects(events, n, by, keep_key=True)
    matrix = pivot_positions(hourly_counts(tag_top_objects(events, top, by), by), n, by)
    return fill_hours(matrix, events, n, by)


def evaluate_alert(totals: DataFrame, thresholds: DataFrame | None = None,
                   threshold: int = 0, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """Alert when a report has rows and its total is strictly above the threshold.

    ``totals`` has ``total_timeouts`` per report (0 for empty ones).  Thresholds
    come from the ``threshold`` column of ``thresholds`` joined on ``by``
    (NULL meaning 0), else the single ``threshold`` value.
    """
    by = list(by)
    t = totals
    if thresholds is not None:
        t = t.join(thresholds.select(*by, "threshold"), by, "left")
        th = F.coalesce(F.col("threshold"), F.lit(0)).cast("int")
    else:
        th = F.lit(threshold).cast("int")
    total = F.coalesce(F.col("total_timeouts"), F.lit(0)).cast("bigint")
    return t.select(*by, total.alias("total_timeouts"), th.alias("threshold"),
                    ((total > 0) & (total > th)).alias("alert"))

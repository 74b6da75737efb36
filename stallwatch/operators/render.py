"""Report display text, HTML bodies and outbox messages.

Rows are formatted with column functions and folded into one HTML table per
report by an ordered array aggregation over at most 10 (summary) or 24
(timeline) rows per report, so no report is ever gathered on the driver.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from stallwatch.functions.formatting import grouped, grouped_or_blank, html_escape, seconds_text
from stallwatch.operators.reports import DEFAULT_BY

NAME_DISPLAY_LENGTH = 255
SUMMARY_HEADERS = ["#", "Object", "Type", "Result", "CPU (ms)", "Avg duration (s)",
                   "Physical reads", "Logical reads", "Writes", "Avg rows", "Timeouts"]
SUMMARY_TEXT_COLUMNS = ["object_name", "query_type", "result", "cpu", "duration_s",
                        "physical_reads", "logical_reads", "writes", "row_count", "n_timeouts"]


def format_summary(top: DataFrame, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """Display text of ranked summary rows (every column a string except keys and ``pos``).

    CPU is shown in milliseconds (sum integer-divided by 1000), duration in
    seconds with two decimals; counters are digit-grouped with spaces, zero is
    blank and NULL is '0'; missing names and labels show 'n/a'.
    """
    by = list(by)
    na = F.lit("n/a")
    return top.select(
        *by, "pos",
        F.coalesce(F.substring("object_name", 1, NAME_DISPLAY_LENGTH), na).alias("object_name"),
        F.coalesce(F.col("query_type"), na).alias("query_type"),
        F.coalesce(F.col("result"), na).alias("result"),
        grouped_or_blank(F.expr("sum_cpu div 1000")).alias("cpu"),
        seconds_text(F.col("avg_duration")).alias("duration_s"),
        grouped_or_blank(F.col("sum_physical_reads")).alias("physical_reads"),
        grouped_or_blank(F.col("sum_logical_reads")).alias("logical_reads"),
        grouped_or_blank(F.col("sum_writes")).alias("writes"),
        grouped_or_blank(F.col("avg_row_count")).alias("row_count"),
        grouped_or_blank(F.col("n_timeouts")).alias("n_timeouts"))


def format_timeline(matrix: DataFrame, n: int = 10, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """Hour matrix as text: grouped digits, empty string for empty cells."""
    by = list(by)
    return matrix.select(*by, "hour", *[F.coalesce(grouped(F.col(f"pos{i}")), F.lit("")).alias(f"c{i}")
                                        for i in range(1, n + 1)])


def _row_html(cells: list[Column]) -> Column:
    parts = [F.lit("<tr>")]
    for c in cells:
        parts += [F.lit("<td>"), html_escape(F.coalesce(c.cast("string"), F.lit(""))), F.lit("</td>")]
    parts.append(F.lit("</tr>"))
    return F.concat(*parts)


def _header_html(headers: list[str]) -> str:
    esc = [h.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;") for h in headers]
    return "<tr>" + "".join(f"<th>{h}</th>" for h in esc) + "</tr>"


def render_rows(rows: DataFrame, order_col: str, cells: list[str],
                by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """Fold ordered rows into the escaped HTML rows of one table per report (``_body``)."""
    by = list(by)
    body = rows.select(*by, F.struct(F.col(order_col).alias("k"),
                                     _row_html([F.col(c) for c in cells]).alias("h")).alias("_r"))
    folded = body.groupBy(*by).agg(F.array_sort(F.collect_list("_r")).alias("_rows"))
    return folded.select(*by, F.array_join(F.transform("_rows", lambda r: r["h"]), "").alias("_body"))


def render_table(rows: DataFrame, order_col: str, cells: list[str], caption: Column, headers: list[str],
                 by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """One complete escaped HTML table (column ``html``) per report key, rows in ``order_col`` order."""
    by = list(by)
    body = render_rows(rows, order_col, cells, by)
    return body.select(*by, F.concat(F.lit('<table border="1"><caption>'), html_escape(caption),
                                     F.lit("</caption>"), F.lit(_header_html(headers)), F.col("_body"),
                                     F.lit("</table>")).alias("html"))


def render_report_html(summary_text: DataFrame, timeline_text: DataFrame, alerts: DataFrame,
                       start: Column, end: Column, n: int = 10,
                       by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """One HTML body per report in ``alerts`` (keys, total_timeouts, threshold, alert).

    The body names the report keys and window, then the ranked summary table,
    the hour-of-day timeline of the top objects, the total and the threshold.
    Reports without rows still get a body with empty tables.
    """
    by = list(by)
    summ = render_rows(summary_text, "pos", ["pos", *SUMMARY_TEXT_COLUMNS], by
                       ).withColumnRenamed("_body", "_summary")
    tl = render_rows(timeline_text, "hour", ["hour", *[f"c{i}" for i in range(1, n + 1)]], by
                     ).withColumnRenamed("_body", "_timeline")
    r = alerts.join(summ, by, "left").join(tl, by, "left")
    title = F.concat_ws(" / ", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in by])
    window_text = F.concat(F.date_format(start, "yyyy-MM-dd HH:mm:ss"), F.lit(" to "),
                           F.date_format(end, "yyyy-MM-dd HH:mm:ss"))
    body = F.concat(
        F.lit("<html><body><h3>Timeouts: "), html_escape(title), F.lit("</h3>"),
        F.lit("<table border=\"1\"><caption>Top timeouts "), html_escape(window_text),
        F.lit("</caption>"), F.lit(_header_html(SUMMARY_HEADERS)),
        F.coalesce(F.col("_summary"), F.lit("")), F.lit("</table>"),
        F.lit("<table border=\"1\"><caption>Timeouts by hour of day (top objects)</caption>"),
        F.lit(_header_html(["Hour", *[str(i) for i in range(1, n + 1)]])),
        F.coalesce(F.col("_timeline"), F.lit("")), F.lit("</table>"),
        F.lit("<p>Total timeouts: "), F.col("total_timeouts").cast("string"),
        F.lit(". Notification threshold: "), F.col("threshold").cast("string"),
        F.lit(".</p></body></html>"))
    extra = [c for c in alerts.columns if c not in (*by, "total_timeouts", "threshold", "alert")]
    return r.select(*by, "total_timeouts", "threshold", "alert", body.alias("body"), *extra)


def compose_report(summary_text: DataFrame, timeline_text: DataFrame, alerts: DataFrame,
                   start: Column, end: Column, n: int = 10, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """Both tables with the total and threshold in one body per report (see render_report_html)."""
    return render_report_html(summary_text, timeline_text, alerts, start, end, n, by)


def build_outbox(reports: DataFrame, settings: DataFrame, run_date: Column,
                 by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """One message per alerting report whose recipients are set (instead of sending mail).

    ``settings`` supplies ``mail_profile`` and ``recipients`` per report key.
    The subject starts with the bracketed report key and ends with the run date.
    """
    by = list(by)
    r = reports.filter(F.col("alert")).join(settings.select(*by, "mail_profile", "recipients"), by)
    key_text = F.concat_ws(" / ", *[F.col(k).cast("string") for k in by])
    return (r.filter(F.col("recipients").isNotNull())
            .select(*by, F.col("mail_profile").alias("profile"), "recipients",
                    F.concat(F.lit("["), key_text, F.lit("] Timeouts report "),
                             F.date_format(run_date, "yyyy-MM-dd")).alias("subject"),
                    F.col("body"), F.lit("HTML").alias("body_format")))

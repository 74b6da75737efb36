"""Report runs: per-server reports for a window, with tables, HTML and outbox rows.

Reports are keyed by ``by`` (the server by default, or server and report
time for a backfill), so one job builds every report.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from stallwatch.operators import render as ren
from stallwatch.operators.common import materialize
from stallwatch.operators import reports as rep


@dataclass
class ReportSet:
    """All tables of one report run."""

    summary: DataFrame
    timeline: DataFrame
    alerts: DataFrame
    html: DataFrame
    outbox: DataFrame

    def write(self, folder: str) -> None:
        """Write every table under ``folder`` (one subfolder per table)."""
        for name in ("summary", "timeline", "alerts", "html", "outbox"):
            getattr(self, name).write.mode("errorifexists").parquet(f"{folder}/{name}")


def build_reports(window_rows: DataFrame, report_keys: DataFrame, settings: DataFrame,
                  start: Column, end: Column, run_date: Column, n: int = 10,
                  by: Sequence[str] = rep.DEFAULT_BY) -> ReportSet:
    """Summary, timeline, alert, HTML and outbox tables for the reports in ``report_keys``.

    ``window_rows`` are the history rows of each report's window (with ``by``
    columns); ``report_keys`` lists every report (``by`` plus ``threshold``),
    so empty reports still get a zero total; ``settings`` gives mail profile
    and recipients per report key.
    """
    by = list(by)
    # Each table feeds several outputs; they hold at most 10 or 24 rows per
    # report, so storing them once is cheap and avoids recomputing the window.
    top = materialize(rep.top_timeouts(window_rows, n, by))
    timeline = materialize(rep.hourly_timeline(window_rows, n, by))
    totals = report_keys.select(*by).join(rep.count_timeouts(window_rows, by), by, "left")
    alerts = materialize(rep.evaluate_alert(totals, report_keys.select(*by, "threshold"), by=by))
    # Window bounds may be columns of ``report_keys`` (one window per report).
    framed = alerts.join(report_keys.drop("threshold"), by, "left")
    html = ren.render_report_html(ren.format_summary(top, by), ren.format_timeline(timeline, n, by),
                                  framed, start, end, n, by)
    outbox = ren.build_outbox(html, settings, run_date, by)
    return ReportSet(top, timeline, alerts, html, outbox)


def report_overview(reports: ReportSet, by: Sequence[str] = rep.DEFAULT_BY) -> DataFrame:
    """Per report: total, number of summary rows, position-1 object and count, alert."""
    by = list(by)
    top1 = reports.summary.filter(F.col("pos") == 1).select(
        *by, F.col("object_name").alias("top_object"), F.col("n_timeouts").alias("top_count"))
    rows = reports.summary.groupBy(*by).agg(F.count(F.lit(1)).cast("int").alias("summary_rows"))
    return (reports.alerts.join(rows, by, "left").join(top1, by, "left")
            .select(*by, "total_timeouts", F.coalesce("summary_rows", F.lit(0)).alias("summary_rows"),
                    "top_object", "top_count", "alert"))

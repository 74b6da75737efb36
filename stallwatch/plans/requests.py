"""Messages for many report requests at once, whose windows overlap.

The bounds of all windows cut each server's time into pieces.  History is
aggregated once per piece, and a request combines the totals of its pieces, so no
history row is copied for a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stallwatch.operators import render as ren
from stallwatch.operators import reports as rep
from stallwatch.operators.common import materialize, top_n_within

BY = ["request_id"]


def window_bounds(requests: DataFrame) -> DataFrame:
    """``(server_name, bound, rank)``: the distinct starts and ends of each server's windows, numbered from 1."""
    bounds = requests.select("server_name", F.explode(F.array("window_start", "window_end")).alias("bound")).distinct()
    return bounds.withColumn("rank", F.row_number().over(Window.partitionBy("server_name").orderBy("bound")))


def with_pieces(history: DataFrame, bounds: DataFrame) -> DataFrame:
    """History rows within any window, each with its ``piece``: how many bounds of its server come before it."""
    daily = bounds.groupBy("server_name", F.to_date("bound").alias("day")).agg(
        F.sort_array(F.collect_list("bound")).alias("bounds"), F.max("rank").alias("last"))
    next_day = F.lead("day").over(Window.partitionBy("server_name").orderBy("day"))
    # Days without a bound belong to the piece that the last bound before them began.
    spans = daily.withColumn("until", F.coalesce(F.date_sub(next_day, 1), F.col("day")))
    days = spans.select("server_name", "bounds", "last", F.explode(F.sequence("day", "until")).alias("_day"))
    rows = history.withColumn("_day", F.to_date("event_time")).join(days, ["server_name", "_day"])
    later = F.size(F.filter("bounds", lambda b: b >= F.col("event_time")))
    return rows.withColumn("piece", F.col("last") - later).drop("_day", "bounds", "last")


def request_messages(requests: DataFrame, history: DataFrame, n: int = 10) -> DataFrame:
    """One message per request that alerts and has recipients.

    ``requests`` has the resolved window, ``total_timeouts``, ``threshold``, ``alert``,
    ``recipients``, ``mail_profile`` and ``run_date`` of each.  The body shows the
    window, the ``n`` statements with most timeouts, the hours of the ``n`` top
    objects, the total and the threshold.
    """
    due = materialize(requests.filter(F.col("alert") & F.col("recipients").isNotNull()))
    bounds = materialize(window_bounds(due))
    first = bounds.select("server_name", F.col("bound").alias("window_start"), F.col("rank").alias("first"))
    last = bounds.select("server_name", F.col("bound").alias("window_end"), (F.col("rank") - 1).alias("last"))
    pieces = (due.join(first, ["server_name", "window_start"]).join(last, ["server_name", "window_end"])
              .select("request_id", "server_name", F.explode(F.sequence("first", "last")).alias("piece")))
    hourly = with_pieces(history, bounds).withColumn("hour", F.date_format("event_time", "HH"))
    totals = materialize(rep.spelled_totals(hourly, ["server_name", "piece", "hour"]))
    parts = totals.join(pieces, ["server_name", "piece"])

    top = materialize(rep.top_groups(rep.merge_totals(parts, BY), n, BY))
    objects = parts.groupBy("request_id", "_okey").agg(F.min("object_name").alias("object_name"), F.sum("n_timeouts").alias("n"))
    legend = top_n_within(objects, BY, [F.col("n").desc(), F.col("object_name").asc_nulls_last()], n).select("request_id", "_okey", "pos")
    counts = parts.join(legend, ["request_id", "_okey"]).groupBy("request_id", "pos", "hour").agg(F.sum("n_timeouts").alias("n"))
    timeline = rep.fill_hours(rep.pivot_positions(counts, n, BY), due, n, BY)
    bodies = ren.render_report_html(ren.format_summary(top, BY), ren.format_timeline(timeline, n, BY), due.select(
        "request_id", "total_timeouts", "threshold", "alert", "window_start", "window_end"),
        F.col("window_start"), F.col("window_end"), n, BY)
    subject = F.concat(F.lit("["), F.col("server_name"), F.lit("] Timeouts report "), F.date_format("run_date", "yyyy-MM-dd"))
    return due.join(bodies.select("request_id", "body"), "request_id").select(
        "request_id", "server_name", F.col("mail_profile").alias("profile"), "recipients", subject.alias("subject"), "body",
        F.lit("HTML").alias("body_format"))

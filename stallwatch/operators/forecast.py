"""Daily timeout forecast per server: weekday means plus a linear trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stallwatch.functions.calendar import iso_weekday
from stallwatch.operators.common import materialize

LOOKBACK_DAYS = 28
HORIZON_DAYS = 7


def daily_counts(rows: DataFrame, run_date: str) -> DataFrame:
    """Per server and day up to ``run_date``, rows, with missing days counted as 0.

    Events stamped later than the run (wrong clocks) don't count.  The day grid
    is a sequence per server from its first day on, without a calendar table.
    """
    last = F.lit(run_date).cast("date")
    daily = rows.filter(F.col("event_date") <= last).groupBy("server_name", "event_date") \
        .agg(F.count(F.lit(1)).alias("n"))
    first = daily.groupBy("server_name").agg(F.min("event_date").alias("_first"))
    grid = first.select("server_name", F.explode(F.sequence(F.col("_first"), last)).alias("event_date"))
    return grid.join(daily, ["server_name", "event_date"], "left").fillna(0, ["n"])


def timeout_forecast(rows: DataFrame, run_date: str, lookback: int = LOOKBACK_DAYS, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Next ``horizon`` days per server from the day after ``run_date`` on.

    Each forecast day is its weekday's mean over the last ``lookback`` days plus
    the trend since then (least squares with built-in regression aggregates).
    Forecasts are never negative.
    """
    d = materialize(daily_counts(rows, run_date).withColumn("_x", F.unix_date("event_date").cast("double")))
    last = d.groupBy("server_name").agg(F.max("event_date").alias("_last"))
    recent = d.join(last, "server_name").filter(F.col("event_date") > F.date_sub("_last", lookback))
    # The trend is taken within weekdays, so that busy weekdays don't tilt it.
    recent = recent.withColumn("_wd", iso_weekday(F.col("event_date")))
    wd = recent.groupBy("server_name", "_wd").agg(F.avg("n").alias("_wd_mean"), F.avg("_x").alias("_wd_x"))
    fit = (recent.join(wd, ["server_name", "_wd"]).groupBy("server_name")
           .agg(F.regr_slope(F.col("n") - F.col("_wd_mean"), F.col("_x") - F.col("_wd_x")).alias("_b"),
                F.avg("n").alias("_mean"), F.avg("_x").alias("_mean_x"), F.count(F.lit(1)).alias("history_days"),
                F.max("event_date").alias("_last")))
    days = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h")) \
        .withColumn("forecast_date", F.date_add("_last", F.col("_h"))) \
        .withColumn("_wd", iso_weekday(F.col("forecast_date")))
    j = days.join(wd, ["server_name", "_wd"], "left")
    ahead = F.unix_date("forecast_date").cast("double") - F.coalesce("_wd_x", "_mean_x")
    expected = F.coalesce("_wd_mean", "_mean") + F.coalesce("_b", F.lit(0.0)) * ahead
    return j.select("server_name", "forecast_date",
                    F.greatest(expected, F.lit(0.0)).cast("double").alias("predicted_timeouts"),
                    F.coalesce(F.col("_b"), F.lit(0.0)).cast("double").alias("trend_per_day"),
                    F.col("_mean").cast("double").alias("recent_daily_mean"),
                    F.col("history_days").cast("int"))

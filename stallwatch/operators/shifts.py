"""Days since which a statement has timed out more or less often for good."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from stallwatch.functions.keys import name_key
from stallwatch.operators.common import aggregate_named


def level_shifts(events: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Per statement over all servers, the cut between two days that best divides its daily counts into two levels.

    The best cut leaves the smallest sum of squared differences from the mean of
    each part; of equal ones the earliest counts.  ``explained`` is the part of the
    whole period's sum that the cut takes away.  Days without timeouts count 0.
    Statements with the same count every day are left out.

    Between two days with timeouts the best cut is next to one of them, so days
    without any are never made into rows.  With ``s`` timeouts in the first ``c`` of
    ``d`` days and ``t`` in all, a cut takes away (d*s - c*t)^2 / (d * c * (d-c)).
    """
    days = (dt.date.fromisoformat(last_day) - dt.date.fromisoformat(first_day)).days + 1
    inside = F.col("event_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    counts = aggregate_named(events.filter(F.col("object_name").isNotNull() & inside).withColumn("_key", name_key("object_name")),
                             ["_key", "event_date"], {"object_name": "object_name"}, [F.count("object_name").alias("n")], {"n": "sum"})
    # At most one row per day and statement from here on.
    statement = Window.partitionBy("_key")
    n = F.col("n").cast("decimal(19,0)")
    known = counts.select(
        "_key", F.datediff("event_date", F.lit(first_day).cast("date")).alias("day"), n.alias("n"),
        F.min("object_name").over(statement).alias("object_name"), F.sum("n").over(statement).alias("total"),
        F.sum((n * n).cast("decimal(38,0)")).over(statement).alias("squares"),
        F.sum("n").over(statement.orderBy("event_date")).alias("until"))
    cuts = known.select("_key", "object_name", "total", "squares", F.explode(F.array(
        F.struct(F.col("day").alias("cut"), (F.col("until") - F.col("n")).cast("bigint").alias("before")),
        F.struct((F.col("day") + 1).alias("cut"), F.col("until").alias("before")))).alias("at")).select(
        "_key", "object_name", "total", "squares", "at.*").filter((F.col("cut") > 0) & (F.col("cut") < days))
    whole = lambda column: column.cast("decimal(38,0)")
    apart = whole(F.lit(days) * F.col("before") - F.col("cut") * F.col("total"))
    cuts = cuts.withColumns({"gain": whole(apart * apart), "parts": (F.col("cut") * (days - F.col("cut"))).cast("bigint")})
    # gain / parts as a whole number and a fraction fine enough to tell any two such fractions apart.
    rest = F.col("gain") % F.col("parts")
    fine = F.floor(whole(rest * F.lit(days ** 4 // 16 + 1)) / F.col("parts"))
    order = F.struct(whole((F.col("gain") - rest) / F.col("parts")).alias("whole"), fine.alias("fine"), (-F.col("cut")).alias("early"))
    best = cuts.groupBy("_key").agg(F.max_by(F.struct("object_name", "total", "squares", "cut", "before", "gain", "parts"), order).alias("b"))
    best = best.select("b.*").filter("gain > 0")
    spread = whole(days * F.col("squares")) - whole(whole(F.col("total")) * F.col("total"))
    return best.select(
        "object_name", F.col("total").alias("n_timeouts"), F.date_add(F.lit(first_day).cast("date"), F.col("cut")).alias("shift_date"),
        (F.col("before") / F.col("cut")).alias("mean_before"),
        ((F.col("total") - F.col("before")) / (days - F.col("cut"))).alias("mean_after"),
        (F.col("gain").cast("double") / whole(spread * F.col("parts")).cast("double")).alias("explained"))

"""Approximate answers with bounded memory: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

import sys
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F, types as T

from stallwatch.functions.keys import display_name, name_key

# Functions of this module run inside Python workers; shipping them by value
# means executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Theta sketches with 2^14 nominal entries: exact below 16,384 distinct values
# and about 0.8% relative standard error above.
THETA_LG_NOM_ENTRIES = 14
# percentile_approx accuracy: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 1000
# Counters per task for the heavy-hitter summary: underestimate <= rows / (k + 1).
HEAVY_HITTER_COUNTERS = 2000


def approx_distinct_statements(events: DataFrame) -> DataFrame:
    """Per server: exact rows and a sketch estimate of distinct non-NULL statement texts.

    Each task builds a theta sketch per server and the shuffle merges
    sketches, so memory per server is bounded whatever its size.
    """
    return (events.groupBy("server_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.theta_sketch_agg("sql_text", THETA_LG_NOM_ENTRIES).alias("_sk"))
            .select("server_name", "rows",
                    F.round(F.theta_sketch_estimate("_sk")).cast("bigint").alias("distinct_statements")))


def approx_duration_quantiles(events: DataFrame) -> DataFrame:
    """Per object key: exact count of durations and approximate p50, p95, p99 (actual values)."""
    e = events.withColumn("_okey", name_key("object_name")).filter(F.col("duration").isNotNull())
    q = F.percentile_approx("duration", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (e.groupBy("_okey")
            .agg(display_name("object_name").alias("object_name"), F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("object_name", "n", *[F.col("_q")[i].cast("bigint").alias(c)
                                          for i, c in enumerate(("p50", "p95", "p99"))]))


_SUMMARY_SCHEMA = T.StructType([
    T.StructField("_key", T.StringType()),
    T.StructField("_name", T.StringType()),
    T.StructField("_count", T.LongType()),
    T.StructField("_rows", T.LongType()),
])


def _misra_gries(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """One task's Misra-Gries summary of ``_key`` with at most ``k`` counters.

    Each Arrow batch is counted with pandas, merged into the summary, and the
    summary is cut back to ``k`` counters by subtracting the (k+1)-th count.
    The task emits its counters plus one row (key NULL) with its row count.
    """
    counts = pd.Series(dtype="int64")
    names = pd.Series(dtype=object)
    rows = 0
    for pdf in batches:
        rows += len(pdf)
        counts = counts.add(pdf["_key"].value_counts(), fill_value=0).astype("int64")
        smallest = pdf.dropna(subset=["_name"]).groupby("_key")["_name"].min()
        names = pd.concat([names, smallest]).groupby(level=0).min()
        if len(counts) > k:
            cut = counts.nlargest(k + 1).iloc[-1]
            counts = counts - cut
            counts = counts[counts > 0]
        names = names[names.index.isin(counts.index)]
    out = pd.DataFrame({"_key": counts.index.astype(object), "_count": counts.values.astype("int64")})
    out["_name"] = out["_key"].map(names)
    out["_rows"] = 0
    total = pd.DataFrame({"_key": [None], "_name": [None], "_count": [0], "_rows": [rows]})
    yield pd.concat([out, total], ignore_index=True)[["_key", "_name", "_count", "_rows"]]


def approx_heavy_hitters(events: DataFrame, min_share: float = 0.01, k: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Object keys holding at least ``min_share`` of all rows, with estimated counts.

    Every task keeps a Misra-Gries summary of at most ``k`` counters, so only
    ``k`` rows per task cross the shuffle and memory does not grow with the
    number of distinct keys.  Summed summaries underestimate a key by at most
    ``rows / (k + 1)``; keys are reported when the estimate reaches
    ``min_share - 1 / (k + 1)`` of all rows, which keeps every key at or above
    ``min_share`` and, with the default k, none below 0.9%.
    """
    keyed = events.select(
        F.when(F.col("object_name").isNull(), F.lit("n")).otherwise(F.concat(F.lit("k:"), name_key("object_name")))
        .alias("_key"), F.col("object_name").alias("_name"))
    summaries = keyed.mapInPandas(lambda it: _misra_gries(it, k), _SUMMARY_SCHEMA)
    merged = (summaries.groupBy("_key")
              .agg(F.sum("_count").alias("est_count"), F.min("_name").alias("object_name"),
                   F.sum("_rows").alias("_rows")))
    total = merged.filter(F.col("_key").isNull()).agg(F.sum("_rows")).scalar()
    cut = min_share - 1.0 / (k + 1)
    return (merged.filter(F.col("_key").isNotNull())
            .filter(F.col("est_count") >= total * F.lit(cut))
            .select("object_name", F.col("est_count").cast("bigint")))

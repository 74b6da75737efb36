"""Statements whose doomed requests keep running at the same time on one server."""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, functions as F

from stallwatch.functions.keys import name_key
from stallwatch.functions.times import micros_between, ntz
from stallwatch.session import checkpoint_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TURN = ["slice", "server_name", "at", "starts", "object_key", "n"]
MET = "server_name string, key_a string, key_b string, meetings bigint, shared_us decimal(38,0)"
MAX_PAIRS_HELD = 200_000


def meetings_of_slices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sweep slices of server time; rows are :data:`TURN`, in order, and a slice begins with what runs already.

    A request that starts meets all that run.  The time that two statements share is
    the sum of their meetings' ends minus the sum of their starts.
    """
    running: Counter[str] = Counter()
    met: dict[tuple, list[int]] = defaultdict(lambda: [0, 0])
    place = None

    def found() -> pd.DataFrame:
        from decimal import Decimal

        rows = [(*pair, n, Decimal(shared)) for pair, (n, shared) in met.items()]
        met.clear()
        return pd.DataFrame(rows, columns=["server_name", "key_a", "key_b", "meetings", "shared_us"])

    for frame in frames:
        for slice_, server, at, starts, key, n in zip(*(frame[c].tolist() for c in TURN)):
            if place != (slice_, server):
                place = slice_, server
                running.clear()
            if not starts:
                running[key] -= n
                if not running[key]:
                    del running[key]
            if at >= 0:  # else it runs since an earlier slice
                for other, m in running.items():
                    pair = met[(server, key, other) if key <= other else (server, other, key)]
                    pair[0] += n * m if starts else 0
                    pair[1] += -at * n * m if starts else at * n * m
                if n > 1:
                    pair = met[server, key, key]
                    among = n * (n - 1) // 2
                    pair[0] += among if starts else 0
                    pair[1] += -at * among if starts else at * among
            if starts:
                running[key] += n
        if len(met) > MAX_PAIRS_HELD:
            yield found()
    yield found()


def contending_statements(events: DataFrame) -> DataFrame:
    """Pairs of statements whose requests ran at the same time: how often, and for how long together.

    A request ran from ``duration`` microseconds before ``event_utc`` until then, the end
    excluded; rows without a name or a positive duration are left out.  A statement
    can meet itself in another request.

    Starts and ends are cut into slices of equally many, so a busy server is swept
    by many tasks.  What runs when a slice begins follows from the sums of earlier
    slices; no request is copied.  The work grows with the starts and ends times
    the different statements that run then, not with the pairs of requests.
    """
    checkpoint_root(events.sparkSession)
    spans = events.filter(F.col("object_name").isNotNull() & (F.col("duration") > 0)).select(
        "server_name", "object_name", name_key("object_name").alias("object_key"), "duration",
        micros_between(ntz("0001-01-01 00:00:00"), F.col("event_utc")).alias("end"))
    turns = F.explode(F.array(F.struct((F.col("end") - F.col("duration")).alias("at"), F.lit(True).alias("starts")),
                              F.struct(F.col("end").alias("at"), F.lit(False).alias("starts"))))
    counted = spans.select("server_name", "object_name", "object_key", turns.alias("turn")).groupBy(
        "server_name", "object_name", "object_key", "turn.at", "turn.starts").agg(F.count(F.lit(1)).alias("n"))
    sliced = (counted.repartitionByRange("server_name", "at").withColumn("slice", F.spark_partition_id())
              .checkpoint(eager=True))
    names = sliced.groupBy("server_name", "object_key", "object_name").count().groupBy("server_name", "object_key").agg(
        F.min("object_name").alias("name"))

    change = F.sum(F.when(F.col("starts"), F.col("n")).otherwise(-F.col("n")))
    of_statement = Window.partitionBy("server_name", "object_key").orderBy("slice")
    left = (sliced.groupBy("server_name", "object_key", "slice").agg(change.alias("change"))
            .select("server_name", "object_key", "slice", F.sum("change").over(of_statement).alias("n"),
                    F.lead("slice").over(of_statement).alias("next")).filter("n > 0"))
    carried = left.select(F.explode(F.sequence(F.col("slice") + 1, F.col("next"))).alias("slice"), "server_name",
                          F.lit(-1).cast("bigint").alias("at"), F.lit(True).alias("starts"), "object_key", "n")
    rows = (sliced.groupBy("slice", "server_name", "at", "starts", "object_key").agg(F.sum("n").alias("n")).select(TURN)
            .union(carried.select(TURN)).repartition("slice").sortWithinPartitions("slice", "server_name", "at", "starts"))
    met = rows.mapInPandas(meetings_of_slices, MET).groupBy("server_name", "key_a", "key_b").agg(
        F.sum("meetings").alias("meetings"), F.sum("shared_us").cast("bigint").alias("shared_us")).filter("meetings > 0")
    a, b = (names.select("server_name", F.col("object_key").alias(f"key_{x}"), F.col("name").alias(f"name_{x}")) for x in "ab")
    return met.join(a, ["server_name", "key_a"]).join(b, ["server_name", "key_b"]).select(
        "server_name", F.least("name_a", "name_b").alias("object_a"), F.greatest("name_a", "name_b").alias("object_b"),
        "meetings", "shared_us")

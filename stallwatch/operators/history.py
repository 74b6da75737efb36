"""History maintenance: ingest cursor, identifiers, incremental batches, merge, replay.

History is append-only.  Each scheduled ingest run appends the surviving
timeouts newer than the server's cursor (its newest stored event time), up to
the run time; rows at or before the cursor are lost, which is why late files
matter.  Identifiers increase with load order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from stallwatch.functions.calendar import DEFAULT_TIMES, DEFAULT_WEEKDAYS, next_report_time
from stallwatch.functions.times import FLOOR_TIME, add_minutes, ntz, utc_wall
from stallwatch.operators.common import broadcast_if_small, global_row_number, materialize, top_n_within
from stallwatch.operators.suppression import hidden_only_by
from stallwatch.schemas import HISTORY_COLUMNS

LOAD_ORDER = ["event_utc", "server_name", "file_name", "file_offset"]
NATURAL_KEY = ["server_name", "event_utc", "session_id", "transaction_id", "sql_text"]


def high_watermark(history: DataFrame, servers: DataFrame) -> DataFrame:
    """Per inventory server: newest stored ``event_time`` (2001-01-01 when none) and row count."""
    stored = history.groupBy("server_name").agg(F.max("event_time").alias("_max"),
                                                F.count(F.lit(1)).alias("stored_rows"))
    return (servers.select("server_name").join(stored, "server_name", "left")
            .select("server_name", F.coalesce(F.col("_max"), ntz(FLOOR_TIME)).alias("watermark"),
                    F.coalesce(F.col("stored_rows"), F.lit(0)).cast("bigint").alias("stored_rows")))


def last_id(history: DataFrame) -> DataFrame:
    """One row, ``last_id``: the largest stored identifier (0 for an empty history)."""
    return history.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("last_id"))


def assign_ids(batch: DataFrame, first_id_col: F.Column | int = 1,
               order: list[str] | None = None) -> DataFrame:
    """Consecutive identifiers from ``first_id`` in ``order`` (default: load order).

    Numbers come from the distributed row numbering, so no single task sees
    the whole batch.  ``first_id_col`` is an int or a column of ``batch``.
    """
    cols = order or LOAD_ORDER
    numbered = global_row_number(batch, [F.col(c).asc_nulls_last() for c in cols], (), "_rn")
    start = first_id_col if isinstance(first_id_col, F.Column) else F.lit(first_id_col)
    return numbered.withColumn("id", (start + F.col("_rn") - 1).cast("bigint")).drop("_rn")


def cursors(history: DataFrame, servers: DataFrame, now_utc) -> DataFrame:
    """Per inventory server: its cursor and the run time in its local clock (``now_local``)."""
    wm = high_watermark(history, servers).select("server_name", F.col("watermark").alias("cursor"))
    inv = servers.select("server_name", F.coalesce("utc_offset_minutes", F.lit(0)).alias("_offset"))
    return (wm.join(inv, "server_name")
            .select("server_name", "cursor", add_minutes(ntz(now_utc), F.col("_offset")).alias("now_local")))


def landed_by(rows: DataFrame, files: DataFrame | None, now_utc) -> DataFrame:
    """Rows whose record's file has landed at or before ``now_utc`` (files without a row excluded).

    Without ``files`` every file counts as landed.
    """
    if files is None:
        return rows
    landed = files.select("file_name", utc_wall("landed_utc").alias("_landed")).filter(
        F.col("_landed") <= ntz(now_utc))
    return rows.join(landed, "file_name", "left_semi")


def with_load_bounds(rows: DataFrame, history: DataFrame, servers: DataFrame, now_utc) -> DataFrame:
    """``rows`` with what a run at ``now_utc`` may load of their server: ``_cursor < event_time <= _now_local``."""
    stored = history.groupBy("server_name").agg(F.max("event_time").alias("_stored_max"))
    inv = broadcast_if_small(servers.select("server_name", F.col("utc_offset_minutes").alias("_offset")))
    return rows.join(stored, "server_name", "left").join(inv, "server_name", "left").select(
        *rows.columns, F.coalesce(F.col("_stored_max"), ntz(FLOOR_TIME)).alias("_cursor"),
        add_minutes(ntz(now_utc), F.coalesce(F.col("_offset"), F.lit(0))).alias("_now_local"))


def incremental_batch(surviving: DataFrame, files: DataFrame | None, history: DataFrame, servers: DataFrame,
                      now_utc) -> DataFrame:
    """The rows one ingest run appends, with identifiers continuing the history.

    Rows must come from files landed by ``now_utc`` and have ``cursor <
    event_time <= now_local``.  A server's cursor is its newest stored time
    (2001-01-01 when it has none) and ``now_local`` uses its offset (0 when
    unknown); both are per-server values joined by server name.  Callers fix this batch (checkpoint or write) before
    appending, so the cursor is not recomputed over the new rows.
    """
    rows = with_load_bounds(landed_by(surviving, files, now_utc), history, servers, now_utc)
    rows = rows.filter("event_time > _cursor and event_time <= _now_local")
    return with_continued_ids(rows.select(*surviving.columns), history)


def with_continued_ids(rows: DataFrame, history: DataFrame, order: list[str] | None = None) -> DataFrame:
    """``rows`` with ids continuing after the largest stored id, in ``order``."""
    numbered = global_row_number(rows.drop("id"), [F.col(c).asc_nulls_last() for c in (order or LOAD_ORDER)],
                                 (), "_rn")
    # The largest stored id enters as a scalar subquery (one value), not a join.
    return numbered.withColumn("id", (last_id(history).scalar() + F.col("_rn")).cast("bigint")).drop("_rn")


def merge_history(history: DataFrame, source: DataFrame) -> DataFrame:
    """The history after upserting ``source`` by natural key (existing rows unchanged).

    A source row whose key (all parts non-NULL) equals a stored row's key adds
    nothing; other source keys are inserted once, with identifiers after the
    largest stored one in load order.  Merging the same source twice gives the
    same table.
    """
    has_key = F.lit(True)
    for c in NATURAL_KEY:
        has_key = has_key & F.col(c).isNotNull()
    stored_keys = history.filter(has_key).select(*NATURAL_KEY).distinct()
    new = source.join(stored_keys, NATURAL_KEY, "left_anti")
    keyed = new.filter(has_key)
    w = Window.partitionBy(*NATURAL_KEY).orderBy(*[F.col(c) for c in LOAD_ORDER])
    one_per_key = keyed.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") == 1).drop("_k")
    inserted = one_per_key.unionByName(new.filter(~has_key))
    numbered = with_continued_ids(inserted, history)
    return history.select(*HISTORY_COLUMNS).unionByName(numbered.select(*HISTORY_COLUMNS))


def hidden_timeouts(history: DataFrame, timeouts: DataFrame, rules: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """The timeouts that history lacks only because of the rules in ``withdrawn`` (their ``id``), with new ids.

    Rows newer than their server's newest stored event are left to the next load,
    so no cursor moves.  A row equal to a stored one in :data:`NATURAL_KEY`, nulls
    included, is there already; of several equal ones the first by file and
    offset stays.
    """
    newest = history.groupBy("server_name").agg(F.max("event_time").alias("_newest"))
    rows = hidden_only_by(timeouts, rules, withdrawn).join(newest, "server_name").filter("event_time <= _newest").drop("_newest")
    stored = history.select(*[F.col(c).alias(f"_{c}") for c in NATURAL_KEY])
    rows = rows.join(stored, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in NATURAL_KEY]), "left_anti")
    first = top_n_within(rows, NATURAL_KEY, [F.col("file_name"), F.col("file_offset")], 1, "_place").drop("_place")
    return with_continued_ids(first, history).select(*HISTORY_COLUMNS)


def assign_report_period(history: DataFrame, weekdays=DEFAULT_WEEKDAYS, times=DEFAULT_TIMES) -> DataFrame:
    """Each stored row with a time, labelled with the first scheduled report at or after it."""
    return (history.filter(F.col("event_time").isNotNull())
            .select("id", "server_name", next_report_time("event_time", weekdays, times).alias("report_time")))


def replay_scheduled_ingest(surviving: DataFrame, files: DataFrame, history: DataFrame,
                            servers: DataFrame, first_day: str, last_day: str,
                            weekdays=DEFAULT_WEEKDAYS, times=DEFAULT_TIMES) -> DataFrame:
    """Rows appended by each scheduled run from ``first_day`` to ``last_day`` (server-local).

    A row is first eligible at the earliest run time T at or after both its
    event time and its file's landing (in server-local time).  At that run it
    is appended when its time is after the cursor, else it is lost for good.
    The cursor before run T is the largest of the stored maximum and the
    newest eligible time of every earlier run, so the cursors of all runs
    follow from one running maximum per server: no run-by-run loop.
    """
    inv = broadcast_if_small(servers.select("server_name",
                                            F.coalesce("utc_offset_minutes", F.lit(0)).alias("_offset")))
    landed = files.select("file_name", utc_wall("landed_utc").alias("_landed_utc"))
    rows = (surviving.join(landed, "file_name").join(inv, "server_name", "left")
            .withColumn("_offset", F.coalesce("_offset", F.lit(0))))
    ready = F.greatest(F.col("event_time"), add_minutes(F.col("_landed_utc"), F.col("_offset")))
    after_last_day = F.date_add(F.to_date(F.lit(last_day)), 1).cast("timestamp_ntz")
    first_run_floor = F.to_date(F.lit(first_day)).cast("timestamp_ntz")
    rows = rows.withColumn("run_time", next_report_time(F.greatest(ready, first_run_floor), weekdays, times))
    rows = materialize(rows.filter(F.col("run_time") < after_last_day))
    per_run = rows.groupBy("server_name", "run_time").agg(F.max("event_time").alias("_run_max"))
    stored = history.groupBy("server_name").agg(F.max("event_time").alias("_stored_max"))
    w = Window.partitionBy("server_name").orderBy("run_time").rowsBetween(Window.unboundedPreceding, -1)
    run_cursor = (per_run.withColumn("_prev_max", F.max("_run_max").over(w))
                  .join(stored, "server_name", "left")
                  .select("server_name", "run_time",
                          F.greatest(F.coalesce("_stored_max", ntz(FLOOR_TIME)),
                                     F.coalesce("_prev_max", ntz(FLOOR_TIME))).alias("_cursor")))
    appended = (rows.join(run_cursor, ["server_name", "run_time"])
                .filter(F.col("event_time") > F.col("_cursor"))
                .select(*surviving.columns, "run_time"))
    return with_continued_ids(appended, history, ["run_time", *LOAD_ORDER])


def reconcile_history(history: DataFrame, surviving: DataFrame, timeouts: DataFrame, start, end) -> DataFrame:
    """Every event with ``start <= event_utc < end`` in a rebuilt load or in history, and how the two differ.

    ``surviving`` is the rebuilt load and ``timeouts`` the same before the exception
    rules.  Events are the same if :data:`NATURAL_KEY` is, nulls included.  Both sides
    go into one aggregation, which compares their sets of values column by
    column, so repeated storage alone is no difference.

    ``status`` is ``missing`` in history, ``suppressed`` (stored, but a rule drops it
    now), ``extra`` (stored, but not among the timeouts), ``changed`` or ``equal``.
    """
    others = sorted(c for c in HISTORY_COLUMNS if c != "id" and c not in NATURAL_KEY)
    inside = (F.col("event_utc") >= ntz(start)) & (F.col("event_utc") < ntz(end))
    sides = [rows.filter(inside).select(*NATURAL_KEY, *others, F.lit(side).alias("side"))
             for side, rows in (("loaded", surviving), ("stored", history))]
    # Of the timeouts before the rules only their presence counts.
    known = timeouts.filter(inside).select(*NATURAL_KEY, F.lit("known").alias("side"))
    rows = sides[0].unionByName(sides[1]).unionByName(known, allowMissingColumns=True)
    held = lambda c, side: F.sort_array(F.collect_set(F.when(F.col("side") == side, F.struct(c))))
    count = lambda side: F.count_if(F.col("side") == side)
    events = rows.groupBy(*NATURAL_KEY).agg(
        count("loaded").alias("n_loaded"), count("stored").alias("n_stored"), count("known").alias("_known"),
        F.array_compact(F.array(*[F.when(held(c, "loaded") != held(c, "stored"), F.lit(c)) for c in others])).alias("_changed"))
    both = (F.col("n_loaded") > 0) & (F.col("n_stored") > 0)
    status = (F.when(F.col("n_stored") == 0, "missing").when((F.col("n_loaded") == 0) & (F.col("_known") > 0), "suppressed")
              .when(F.col("n_loaded") == 0, "extra").when(F.size("_changed") > 0, "changed").otherwise("equal"))
    return events.filter("n_loaded + n_stored > 0").select(
        *NATURAL_KEY, "n_loaded", "n_stored", status.alias("status"),
        F.when(both, F.col("_changed")).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def known_zones(spark: SparkSession) -> list[str]:
    """Names of all time zones that Spark can convert to."""
    return sorted(spark._jvm.java.time.ZoneId.getAvailableZoneIds())


def correct_history_times(history: DataFrame, servers: DataFrame) -> DataFrame:
    """History with missing UTC times filled in, and local times by the rules of each server's zone.

    A missing ``event_utc`` is the local time minus the server's fixed offset.  Local
    times then follow from ``event_utc``, daylight saving included.  Without a known
    offset or zone, or with a zone name that doesn't exist, times stay as
    stored.  Correcting the result again changes nothing.
    """
    inv = broadcast_if_small(servers.select("server_name", F.col("utc_offset_minutes").alias("_offset"), F.when(
        F.col("time_zone").isin(known_zones(history.sparkSession)), F.col("time_zone")).alias("_zone")))
    utc = F.coalesce("event_utc", add_minutes("event_time", -F.col("_offset")))
    rows = history.join(inv, "server_name", "left").withColumn("event_utc", utc)
    local = F.when(F.col("_zone").isNotNull(), F.convert_timezone(F.lit("UTC"), F.coalesce("_zone", F.lit("UTC")), F.col("event_utc")))
    rows = rows.withColumn("event_time", F.coalesce(local, "event_time"))
    return rows.withColumn("event_date", F.to_date("event_time")).select(*HISTORY_COLUMNS)

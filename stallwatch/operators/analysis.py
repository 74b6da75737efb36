"""Analyses over surviving timeouts (and stored history).

Inputs are DataFrames with history columns (``server_name``, ``event_time``,
``event_utc``, ``event_date``, names and counters).  Names group by their key
(case and trailing spaces ignored) and show the group's smallest spelling.
All aggregations are hash aggregations with map-side combining, so a hot
server or statement is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stallwatch.functions.calendar import iso_weekday
from stallwatch.functions.keys import display_name, name_key
from stallwatch.functions.times import EPOCH_NTZ, HOUR_MICROS, micros_between, ntz, truncate_ntz
from stallwatch.operators.common import (aggregate_named, global_row_number, materialize,
                                        nearest_rank_percentiles, scan_extreme, top_n_within)


def _okey(df: DataFrame) -> DataFrame:
    return df.withColumn("_okey", name_key("object_name"))


def timeouts_by_user_database(events: DataFrame) -> DataFrame:
    """Per server, user and database: timeouts, waited time and distinct objects."""
    e = (_okey(events).withColumn("_ukey", name_key("username"))
         .withColumn("_dkey", name_key("database_name")))
    return (e.groupBy("server_name", "_ukey", "_dkey")
            .agg(display_name("username").alias("username"),
                 display_name("database_name").alias("database_name"),
                 F.count(F.lit(1)).alias("n_timeouts"),
                 F.sum("duration").alias("sum_duration"),
                 F.count_distinct("_okey").alias("objects"))
            .select("server_name", "username", "database_name", "n_timeouts", "sum_duration", "objects"))


def timeouts_by_client_host(events: DataFrame) -> DataFrame:
    """Per client host (exact name): timeouts, servers, first and last UTC time."""
    return (events.groupBy("client_hostname")
            .agg(F.count(F.lit(1)).alias("n_timeouts"),
                 F.count_distinct("server_name").alias("servers"),
                 F.min("event_utc").alias("first_seen"),
                 F.max("event_utc").alias("last_seen")))


def daily_timeout_trend(events: DataFrame) -> DataFrame:
    """Per server and local day: counts, CPU and the trailing seven-day average.

    The window runs over the per-day rows of one server (one row per day), a
    small input whatever the number of events.
    """
    daily = (events.groupBy("server_name", "event_date")
             .agg(F.count(F.lit(1)).alias("n_timeouts"),
                  F.count(F.when(F.col("query_type") == "rpc", 1)).alias("n_rpc"),
                  F.count(F.when(F.col("query_type") == "batch", 1)).alias("n_batch"),
                  F.sum("cpu_time").alias("sum_cpu")))
    w = (Window.partitionBy("server_name").orderBy(F.unix_date("event_date")).rangeBetween(-6, 0))
    return daily.withColumn("avg7", (F.sum("n_timeouts").over(w) / F.lit(7.0)).cast("double"))


def weekday_hour_heatmap(events: DataFrame) -> DataFrame:
    """Per server, ISO weekday (1 = Monday) and hour of local time: count and waited time."""
    return (events.groupBy("server_name",
                           iso_weekday(F.col("event_time")).cast("int").alias("weekday"),
                           F.hour("event_time").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_timeouts"), F.sum("duration").alias("sum_duration")))


def week_over_week_change(events: DataFrame) -> DataFrame:
    """Per server, object key and week (from Monday): count, previous week's count, change."""
    weekly = aggregate_named(
        _okey(events).withColumn("week_start", F.date_sub(F.to_date("event_time"),
                                                          iso_weekday(F.to_date("event_time")) - 1)),
        ["server_name", "_okey", "week_start"], {"object_name": "object_name"},
        [F.count(F.lit(1)).alias("n_timeouts")], {"n_timeouts": "sum"})
    prev = weekly.select(F.col("server_name").alias("_p_server"), F.col("_okey").alias("_p_okey"),
                         F.date_add("week_start", 7).alias("_p_week"), F.col("n_timeouts").alias("prev_n"))
    joined = weekly.join(prev, [F.col("server_name") == F.col("_p_server"),
                                F.col("_okey").eqNullSafe(F.col("_p_okey")),
                                F.col("week_start") == F.col("_p_week")], "left")
    prev_n = F.coalesce(F.col("prev_n"), F.lit(0))
    return joined.select("server_name", "object_name", "week_start", "n_timeouts",
                         prev_n.alias("prev_n"), (F.col("n_timeouts") - prev_n).alias("change"))


def new_offenders(events: DataFrame, history: DataFrame) -> DataFrame:
    """Object keys timing out in new data that the server's history never stored."""
    new = aggregate_named(_okey(events).filter(F.col("_okey").isNotNull()), ["server_name", "_okey"],
                          {"object_name": "object_name"},
                          [F.count(F.lit(1)).alias("n_timeouts"), F.min("event_time").alias("first_seen")],
                          {"n_timeouts": "sum", "first_seen": "min"})
    known = _okey(history).filter(F.col("_okey").isNotNull()).select("server_name", "_okey").distinct()
    return (new.join(known, ["server_name", "_okey"], "left_anti")
            .select("server_name", "object_name", "n_timeouts", "first_seen"))


def resolved_offenders(events: DataFrame, history: DataFrame) -> DataFrame:
    """Object keys in a server's history that no longer appear in its new data."""
    stored = aggregate_named(_okey(history).filter(F.col("_okey").isNotNull()), ["server_name", "_okey"],
                             {"object_name": "object_name"},
                             [F.count(F.lit(1)).alias("stored_timeouts"), F.max("event_time").alias("last_seen")],
                             {"stored_timeouts": "sum", "last_seen": "max"})
    seen = _okey(events).filter(F.col("_okey").isNotNull()).select("server_name", "_okey").distinct()
    return (stored.join(seen, ["server_name", "_okey"], "left_anti")
            .select("server_name", "object_name", "stored_timeouts", "last_seen"))


def transaction_repeat_timeouts(events: DataFrame) -> DataFrame:
    """Transactions (server, non-zero id) with two or more timeouts."""
    t = _okey(events).filter(F.col("transaction_id").isNotNull() & (F.col("transaction_id") != 0))
    return (t.groupBy("server_name", "transaction_id")
            .agg(F.count(F.lit(1)).alias("n_timeouts"), F.count_distinct("_okey").alias("objects"),
                 F.min("event_utc").alias("first_utc"), F.max("event_utc").alias("last_utc"))
            .filter(F.col("n_timeouts") >= 2))


def cpu_share_by_object(events: DataFrame) -> DataFrame:
    """Per server and object key: CPU total, share of the server's CPU and rank.

    The rank uses the distributed row numbering, so a server with very many
    objects is not sorted by a single task.
    """
    per_obj = aggregate_named(_okey(events), ["server_name", "_okey"], {"object_name": "object_name"},
                              [F.sum("cpu_time").alias("sum_cpu")], {"sum_cpu": "sum"}) \
        .withColumn("sum_cpu", F.coalesce(F.col("sum_cpu"), F.lit(0)))
    ranked = global_row_number(per_obj, [F.col("sum_cpu").desc(), F.col("object_name").asc_nulls_last()],
                               ["server_name"], "rank")
    totals = ranked.groupBy(F.col("server_name").alias("_t_server")).agg(F.sum("sum_cpu").alias("_total"))
    return (ranked.join(totals, F.col("server_name") == F.col("_t_server"))
            .select("server_name", "object_name", "sum_cpu",
                    F.when(F.col("_total") != 0, F.col("sum_cpu") / F.col("_total")).cast("double").alias("share"),
                    F.col("rank").cast("int").alias("rank")))


def cross_server_objects(events: DataFrame, min_servers: int = 5) -> DataFrame:
    """Object keys timing out on at least ``min_servers`` servers, with the busiest server."""
    per = aggregate_named(_okey(events).filter(F.col("_okey").isNotNull()), ["_okey", "server_name"],
                          {"_name": "object_name"}, [F.count(F.lit(1)).alias("_n")], {"_n": "sum"})
    return (per.groupBy("_okey")
            .agg(F.min("_name").alias("object_name"), F.count(F.lit(1)).alias("servers"),
                 F.sum("_n").alias("n_timeouts"),
                 F.min_by("server_name", F.struct(-F.col("_n"), F.col("server_name"))).alias("top_server"))
            .filter(F.col("servers") >= min_servers)
            .select("object_name", "servers", "n_timeouts", "top_server"))


def duration_percentiles(events: DataFrame) -> DataFrame:
    """Exact nearest-rank p50, p95 and p99 of duration per object key across the fleet."""
    e = materialize(_okey(events).select("_okey", "object_name", "duration"))
    names = e.groupBy(F.col("_okey").alias("_n_okey")).agg(display_name("object_name").alias("object_name"))
    pct = nearest_rank_percentiles(e, ["_okey"], "duration", {"p50": 50, "p95": 95, "p99": 99})
    return (pct.join(names, F.col("_okey").eqNullSafe(F.col("_n_okey")))
            .select("object_name", "n", "p50", "p95", "p99", F.col("max_value").alias("max_duration")))


def truncated_name_collisions(events: DataFrame) -> DataFrame:
    """Batch names (127 characters, exact) that stand for two or more distinct texts."""
    b = events.filter((F.col("query_type") == "batch") & F.col("sql_text").isNotNull())
    return (b.groupBy("server_name", "object_name")
            .agg(F.count_distinct("sql_text").alias("distinct_texts"), F.count(F.lit(1)).alias("n_timeouts"))
            .filter(F.col("distinct_texts") >= 2))


# A quoted string with doubled quotes inside.  Possessive repeats need no stack, however long the string.
QUOTED = r"'([^']*+(?:''[^']*+)*+)'"
# In a string that never ends, the last doubled quote counts as its end.
UNENDED = r"'([^']*+(?:''[^']*+(?=''))*+)'"


def fingerprint(sql_text: F.Column) -> F.Column:
    """Statement shape: literals replaced by ``?``, white space collapsed, lower case.

    Quoted strings (``'..'`` or ``N'..'`` with doubled quotes inside) become
    ``?``; digit runs not preceded by a letter, digit, ``_`` or ``@`` become
    ``?``; runs of spaces, tabs, CR and LF become one space; the ends are
    trimmed and letters lower-cased.
    """
    s = F.regexp_replace(sql_text, f"N?{QUOTED}|N?{UNENDED}", "?")
    s = F.regexp_replace(s, r"(^|[^\p{L}0-9_@])[0-9]+", "$1?")
    s = F.regexp_replace(s, r"[ \t\r\n]+", " ")
    return F.lower(F.trim(s))


def statement_fingerprints(events: DataFrame) -> DataFrame:
    """Per statement shape: timeouts, servers and waited time."""
    f = events.filter(F.col("sql_text").isNotNull()).withColumn("fingerprint", fingerprint(F.col("sql_text")))
    return (f.groupBy("fingerprint")
            .agg(F.count(F.lit(1)).alias("n_timeouts"), F.count_distinct("server_name").alias("servers"),
                 F.sum("duration").alias("sum_duration")))


def inner_statement(sql_text: F.Column) -> F.Column:
    """Content of the first ``N'..'`` literal with doubled quotes undone; NULL when none."""
    pattern = f"N{QUOTED}|N{UNENDED}"
    inner = F.concat(F.regexp_extract(sql_text, pattern, 1), F.regexp_extract(sql_text, pattern, 2))
    return F.when(sql_text.rlike(pattern), F.replace(inner, F.lit("''"), F.lit("'")))


def executesql_inner_statements(events: DataFrame) -> DataFrame:
    """Per server and inner statement of dynamic-SQL RPCs: timeouts and CPU."""
    e = events.filter((F.col("query_type") == "rpc") & (name_key("object_name") == "sp_executesql"))
    return (e.withColumn("inner", inner_statement(F.col("sql_text")))
            .groupBy("server_name", "inner")
            .agg(F.count(F.lit(1)).alias("n_timeouts"), F.sum("cpu_time").alias("sum_cpu")))


def top_timeouts_per_database(events: DataFrame, n: int = 5) -> DataFrame:
    """Per server and database key, the ``n`` object keys with most named timeouts."""
    e = _okey(events).withColumn("_dkey", name_key("database_name"))
    g = aggregate_named(e, ["server_name", "_dkey", "_okey"],
                        {"database_name": "database_name", "object_name": "object_name"},
                        [F.count("object_name").alias("n_timeouts")], {"n_timeouts": "sum"})
    ranked = top_n_within(g, ["server_name", "_dkey"],
                          [F.col("n_timeouts").desc(), F.col("object_name").asc_nulls_last()], n)
    return ranked.select("server_name", "database_name", "pos", "object_name", "n_timeouts")


DURATION_BANDS = [("<1s", 1_000_000), ("1-15s", 15_000_000), ("15-30s", 30_000_000),
                  ("30-60s", 60_000_000), ("60-120s", 120_000_000)]


def duration_band(duration: F.Column) -> F.Column:
    """Band label of a duration in microseconds ('unknown' for NULL)."""
    expr = F.when(duration.isNull(), F.lit("unknown"))
    for label, upper in DURATION_BANDS:
        expr = expr.when(duration < upper, F.lit(label))
    return expr.otherwise(F.lit(">=120s"))


def timeout_duration_bands(events: DataFrame) -> DataFrame:
    """Per server and duration band: timeouts."""
    return (events.groupBy("server_name", duration_band(F.col("duration")).alias("band"))
            .agg(F.count(F.lit(1)).alias("n_timeouts")))


def cpu_to_duration_ratio(events: DataFrame) -> DataFrame:
    """Per server and object key: CPU share of the time spent in timed-out requests."""
    e = _okey(events).filter(F.col("cpu_time").isNotNull() & F.col("duration").isNotNull())
    g = aggregate_named(e, ["server_name", "_okey"], {"object_name": "object_name"},
                        [F.count(F.lit(1)).alias("n"), F.sum("cpu_time").alias("sum_cpu"),
                         F.sum("duration").alias("sum_duration")],
                        {"n": "sum", "sum_cpu": "sum", "sum_duration": "sum"})
    return g.select("server_name", "object_name", "n", "sum_cpu", "sum_duration",
                    F.when(F.col("sum_duration") != 0, F.col("sum_cpu") / F.col("sum_duration"))
                    .cast("double").alias("ratio"))


def result_code_mix(parsed: DataFrame) -> DataFrame:
    """Per server, event kind and result code (NULL included): events and timeout flag."""
    return (parsed.groupBy("server_name", "event_name", "result_code")
            .agg(F.count(F.lit(1)).alias("n_events"))
            .withColumn("is_timeout", F.col("event_name").isin("rpc_completed", "sql_batch_completed")
                        & F.coalesce(F.col("result_code") == 2, F.lit(False))))


def timeout_spikes(events: DataFrame, min_count: int = 5, weeks: int = 4, sigmas: float = 3.0) -> DataFrame:
    """UTC hours whose count exceeds mean + 3 population deviations of the same hour 1-4 weeks earlier.

    Only hours with at least ``min_count`` rows can be flagged, and a missing
    hour counts 0, so each candidate looks up its four earlier hours in the
    sparse hourly counts; no dense hour grid is built.
    """
    hourly = (events.groupBy("server_name", truncate_ntz("event_utc", HOUR_MICROS).alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("n_timeouts")))
    cand = (hourly.filter(F.col("n_timeouts") >= min_count)
            .select("server_name", "hour_start", "n_timeouts",
                    F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("_k")))
    cand = cand.withColumn("_past", F.timestamp_add("HOUR", -168 * F.col("_k"), F.col("hour_start")))
    past = hourly.select("server_name", F.col("hour_start").alias("_past"), F.col("n_timeouts").alias("_pn"))
    looked = cand.join(past, ["server_name", "_past"], "left")
    stats = (looked.groupBy("server_name", "hour_start", "n_timeouts")
             .agg(F.avg(F.coalesce("_pn", F.lit(0))).alias("baseline_mean"),
                  F.stddev_pop(F.coalesce("_pn", F.lit(0))).alias("_sd")))
    return (stats.filter(F.col("n_timeouts") > F.col("baseline_mean") + sigmas * F.col("_sd"))
            .select("server_name", "hour_start", "n_timeouts", F.col("baseline_mean").cast("double")))


def timeout_bursts(rows: DataFrame, gap_minutes: int = 5, min_rows: int = 5) -> DataFrame:
    """Bursts: maximal runs of one object's timeouts on a server, each within ``gap_minutes`` of the last.

    Exactly ``gap_minutes`` apart still belongs together.  A row opens a burst if the
    one before it is further away; both the row before and the latest opening come
    from scans over all tasks, so a busy statement is never sorted by one.  Computed
    over the whole stored table, a late file that bridges two bursts yields one
    merged burst, never both.
    """
    e = rows.filter(F.col("object_name").isNotNull() & F.col("event_utc").isNotNull()).withColumn("_okey", name_key("object_name"))
    key = ["server_name", "_okey"]
    times = aggregate_named(e, [*key, "event_utc"], {"object_name": "object_name"}, [F.count(F.lit(1)).alias("n")], {"n": "sum"})
    times = scan_extreme(times, key, ["event_utc"], F.col("event_utc"), "_previous")
    apart = F.col("_previous").isNull() | (F.timestamp_add("MINUTE", F.lit(gap_minutes), F.col("_previous")) < F.col("event_utc"))
    times = times.withColumn("_opens", F.when(apart, F.col("event_utc")))
    times = scan_extreme(times, key, ["event_utc"], F.col("_opens"), "_opened")
    # The name is the smallest over all of a statement's rows, bursts or not.
    bursts = times.groupBy(*key, F.coalesce("_opens", "_opened").alias("burst_start")).agg(
        F.min("object_name").alias("object_name"), F.max("event_utc").alias("burst_end"), F.sum("n").alias("n_timeouts"))
    names = bursts.groupBy(*key).agg(F.min("object_name").alias("object_name"))
    return (bursts.drop("object_name").filter(F.col("n_timeouts") >= min_rows).join(names, key)
            .select("server_name", "object_name", "burst_start", "burst_end", "n_timeouts"))


def blocked_time(events: DataFrame) -> DataFrame:
    """Per server, how long at least one doomed request was running, and how many ran at once at most.

    A request ran from ``duration`` microseconds before ``event_utc`` until then, the
    end excluded; rows without a positive duration are left out.  Starts and ends
    are summed per instant, and a running sum over all tasks tells how many
    requests run after each, so no server is swept by one task.
    """
    spans = events.filter(F.col("duration") > 0).select(
        "server_name", "duration", micros_between(ntz(EPOCH_NTZ), F.col("event_utc")).alias("end"))
    turns = F.explode(F.array(F.struct((F.col("end") - F.col("duration")).alias("at"), F.lit(1).alias("change")),
                              F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))
    instants = spans.select("server_name", "duration", turns.alias("turn")).groupBy("server_name", "turn.at").agg(
        F.sum("turn.change").alias("change"), F.count_if(F.col("turn.change") > 0).alias("starts"),
        F.sum(F.when(F.col("turn.change") > 0, F.col("duration"))).alias("waited"))
    swept = scan_extreme(instants, ["server_name"], ["at"], F.col("change"), "before", kind="sum")
    before = F.coalesce("before", F.lit(0))
    swept = swept.withColumns({"idle_before": before == 0, "running": before + F.col("change")})
    # Busy time is the sum of its ends minus the sum of its starts.
    edge = F.when(F.col("idle_before") & (F.col("running") > 0), -F.col("at")).when(
        ~F.col("idle_before") & (F.col("running") == 0), F.col("at"))
    top = F.max(F.struct("running", (-F.col("at")).alias("at")))
    return swept.groupBy("server_name").agg(
        F.sum("starts").alias("n_requests"), F.sum(edge.cast("decimal(38,0)")).cast("bigint").alias("blocked_us"),
        F.sum("waited").alias("sum_duration"), top["running"].alias("peak"),
        F.timestamp_add("MICROSECOND", -top["at"], ntz(EPOCH_NTZ)).alias("peak_start"))


def unstable_plans(events: DataFrame) -> DataFrame:
    """Queries that timed out under two execution plans or more, and the plan that appeared last.

    ``events`` has ``query_hash`` and ``plan_handle`` as delivered; rows without one
    of them are left out.  Of plans that appeared at the same time the smallest
    handle counts as the last.
    """
    known = events.filter("query_hash != '' and plan_handle != ''")
    plans = known.groupBy("server_name", "query_hash", "plan_handle").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_utc").alias("since"))
    age = micros_between(F.col("since"), ntz(EPOCH_NTZ))
    latest = F.min(F.struct(age.alias("age"), "plan_handle", "since", "n"))
    return plans.groupBy("server_name", "query_hash").agg(
        F.count("n").alias("plans"), F.sum("n").alias("n_timeouts"), latest["plan_handle"].alias("latest_plan"),
        latest["since"].alias("latest_since"), latest["n"].alias("latest_timeouts")).filter("plans > 1")

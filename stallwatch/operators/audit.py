"""Audits of the capture chain: exported files, landing, clocks, requests, names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stallwatch.functions.calendar import next_report_time
from stallwatch.functions.keys import display_name, name_key
from stallwatch.functions.times import add_minutes, utc_wall
from stallwatch.operators.common import broadcast_if_small, nearest_rank_percentiles, scan_extreme

SENTINELS = ("1900-01-01 00:00:00", "1901-01-01 00:00:00")


def file_completeness(files: DataFrame, records: DataFrame) -> DataFrame:
    """Every file of the export list or the records: declared against found records, with a status."""
    found = (records.select("file_name", "file_offset", "server_name").distinct()
             .groupBy("file_name").agg(F.count(F.lit(1)).alias("found"),
                                       F.min("server_name").alias("_rec_server")))
    f = files.select("file_name", F.col("server_name").alias("_file_server"),
                     F.col("declared_events").alias("declared"), F.lit(True).alias("_listed"))
    j = f.join(found, "file_name", "full_outer")
    found_c = F.coalesce(F.col("found"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("_listed").isNull(), F.lit("orphan"))
              .when(found_c == 0, F.lit("absent"))
              .when(found_c < F.col("declared"), F.lit("short"))
              .when(found_c > F.col("declared"), F.lit("extra"))
              .otherwise(F.lit("complete")))
    return j.select("file_name", F.coalesce("_file_server", "_rec_server").alias("server_name"),
                    "declared", found_c.alias("found"), status.alias("status"))


def late_files(files: DataFrame) -> DataFrame:
    """Files that landed after a newer file (opened later) of the same server.

    A newer file g overtakes f when ``f.opened < g.opened`` and ``g.landed <
    f.landed``.  Lateness and the delay come from one distributed scan: the
    smallest landing time among files opened later (per server and opening
    time, so equal opening times never count).  Only late files are then
    matched against the files opened during their transit (equi-join on the
    server and the day the other file opened) to count the overtaking files,
    so the work follows the late files, not all pairs of a server's files.
    """
    f = files.select("file_name", "server_name", "opened_utc", "landed_utc",
                     utc_wall("opened_utc").alias("_o"), utc_wall("landed_utc").alias("_l"))
    per_open = f.groupBy("server_name", "_o").agg(F.min("_l").alias("_first_l"))
    later = scan_extreme(per_open, ["server_name"], ["_o"], F.col("_first_l"), "_later_l",
                         kind="min", following=True).select("server_name", "_o", "_later_l")
    late = (f.join(later, ["server_name", "_o"])
            .filter(F.col("_later_l") < F.col("_l")))
    spans = late.select("file_name", "server_name", "_o", "_l",
                        F.explode(F.sequence(F.to_date("_o"), F.to_date("_l"))).alias("_day"))
    other = f.select(F.col("server_name").alias("_g_server"), F.col("_o").alias("_g_o"),
                     F.col("_l").alias("_g_l"), F.to_date("_o").alias("_g_day"))
    counts = (spans.join(other, (F.col("server_name") == F.col("_g_server")) & (F.col("_day") == F.col("_g_day")))
              .filter((F.col("_g_o") > F.col("_o")) & (F.col("_g_l") < F.col("_l")))
              .groupBy("file_name").agg(F.count(F.lit(1)).alias("overtaken_by")))
    return (late.join(counts, "file_name")
            .select("file_name", "server_name", "opened_utc", "landed_utc", "overtaken_by",
                    (F.timestamp_diff("MICROSECOND", F.col("_later_l"), F.col("_l")) / 1_000_000)
                    .cast("bigint").alias("delay_s")))


def clock_skew_events(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Records whose event time lies outside their file's write span (plus an hour each side)."""
    f = files.select("file_name", utc_wall("opened_utc").alias("_o"), utc_wall("closed_utc").alias("_c"),
                     utc_wall("landed_utc").alias("_l"))
    lo = F.timestamp_add("HOUR", F.lit(-1), F.col("_o"))
    hi = F.timestamp_add("HOUR", F.lit(1), F.coalesce(F.col("_c"), F.col("_l")))
    j = parsed.select("file_name", "file_offset", "server_name", "event_utc").join(f, "file_name")
    skew_us = (F.when(F.col("event_utc") > hi, F.timestamp_diff("MICROSECOND", hi, F.col("event_utc")))
               .otherwise(-F.timestamp_diff("MICROSECOND", F.col("event_utc"), lo)))
    return (j.filter((F.col("event_utc") < lo) | (F.col("event_utc") > hi))
            .select("file_name", "file_offset", "server_name", "event_utc",
                    (skew_us / 1_000_000).cast("bigint").alias("skew_s")))


def invalid_report_requests(requests: DataFrame, servers: DataFrame) -> DataFrame:
    """Requests with problems: unknown or mismatched server, reversed window, re-submission."""
    exact = broadcast_if_small(servers.select(F.col("server_name").alias("_exact")))
    loose = broadcast_if_small(servers.select(F.lower(F.trim("server_name")).alias("_loose")).distinct())
    r = (requests.join(exact, requests["server_name"] == F.col("_exact"), "left")
         .join(loose, F.lower(F.trim(requests["server_name"])) == F.col("_loose"), "left"))
    others = [c for c in requests.columns if c != "request_id"]
    w = Window.partitionBy(*others).orderBy("request_id")
    r = r.withColumn("_nth", F.row_number().over(w))

    def sentinel(c: str):
        return F.col(c).isin(*[F.lit(s).cast("timestamp_ntz") for s in SENTINELS])

    reversed_window = (F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                       & ~sentinel("start_date") & ~sentinel("end_date")
                       & (F.col("end_date") <= F.col("start_date")))
    problems = F.array(
        F.when(F.col("_loose").isNull(), F.lit("unknown_server")),
        F.when(F.col("_exact").isNull() & F.col("_loose").isNotNull(), F.lit("name_mismatch")),
        F.when(reversed_window, F.lit("reversed_window")),
        F.when(F.col("_nth") > 1, F.lit("resubmitted")))
    out = r.select("request_id", requests["server_name"], F.array_sort(F.array_compact(problems)).alias("problems"))
    return out.filter(F.size("problems") > 0)


def unknown_servers(sources: dict[str, DataFrame], servers: DataFrame) -> DataFrame:
    """Per source table, server names (NULL included) the inventory does not know exactly."""
    known = broadcast_if_small(servers.select("server_name").distinct())
    parts = []
    for source, df in sources.items():
        counts = df.groupBy("server_name").agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(counts.join(known, "server_name", "left_anti")
                     .select(F.lit(source).alias("source"), "server_name", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def capture_gaps(files: DataFrame, min_gap_hours: float = 24) -> DataFrame:
    """Gaps of more than ``min_gap_hours`` between consecutive files of a server.

    Files are ordered by opening time (then name); the previous file's end
    (close time, or opening time while open) comes from a distributed scan,
    so a server with very many files is not ordered by a single task.
    """
    end = F.coalesce(F.col("closed_utc"), F.col("opened_utc"))
    f = files.select("server_name", "file_name", "opened_utc", "closed_utc")
    prev = scan_extreme(f, ["server_name"], ["opened_utc", "file_name"],
                        F.struct(F.col("opened_utc"), F.col("file_name"), end.alias("end")), "_prev")
    g = prev.select("server_name", "opened_utc", F.col("_prev.end").alias("gap_start"))
    hours = F.timestamp_diff("MICROSECOND", utc_wall("gap_start"), utc_wall("opened_utc")) / 3.6e9
    return (g.filter(F.col("gap_start").isNotNull())
            .select("server_name", "gap_start", F.col("opened_utc").alias("gap_end"),
                    hours.cast("double").alias("gap_hours"))
            .filter(F.col("gap_hours") > min_gap_hours))


def landing_latency(files: DataFrame) -> DataFrame:
    """Per server: closed files, nearest-rank p50 and p95 and the maximum landing latency (s)."""
    lat = (files.filter(F.col("closed_utc").isNotNull())
           .select("server_name", (F.timestamp_diff("MICROSECOND", utc_wall("closed_utc"), utc_wall("landed_utc"))
                                   / 1_000_000).cast("bigint").alias("latency")))
    p = nearest_rank_percentiles(lat, ["server_name"], "latency", {"p50_s": 50, "p95_s": 95})
    return p.select("server_name", F.col("n").alias("files"), "p50_s", "p95_s", F.col("max_value").alias("max_s"))


def fleet_overview(servers: DataFrame, files: DataFrame, records: DataFrame, quarantined: DataFrame,
                   timeouts: DataFrame, surviving: DataFrame) -> DataFrame:
    """One health row per inventory server; counts are 0 when nothing matches."""
    def count_by(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("server_name").agg(F.count(F.lit(1)).alias(name))

    distinct_recs = records.select("server_name", "file_name", "file_offset").distinct()
    top = (surviving.filter(F.col("object_name").isNotNull())
           .groupBy("server_name", name_key("object_name").alias("_okey"))
           .agg(display_name("object_name").alias("_name"), F.count(F.lit(1)).alias("_n"))
           .groupBy("server_name")
           .agg(F.min_by("_name", F.struct(-F.col("_n"), F.col("_name"))).alias("top_object")))
    out = servers.select("server_name", "environment", "active")
    for part in (count_by(files, "files"), count_by(distinct_recs, "records"),
                 count_by(quarantined, "quarantined"), count_by(timeouts, "timeouts"),
                 count_by(surviving, "surviving"), top):
        out = out.join(part, "server_name", "left")
    return out.select("server_name", "environment", "active",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("files", "records", "quarantined", "timeouts", "surviving")],
                      "top_object")


def offset_zone_mismatch(zone_times: DataFrame) -> DataFrame:
    """Per server: timeouts whose fixed-offset local time differs from the zone-rule local time.

    Input is the output of ``to_local_time_zone``.  A server with mismatches
    either has a wrong configured offset or crosses daylight-saving changes;
    both shift its hour-of-day reports and scheduled report periods.
    """
    diff = F.timestamp_diff("MINUTE", F.col("offset_time"), F.col("zone_time"))
    return (zone_times.groupBy("server_name")
            .agg(F.count(F.lit(1)).alias("n_timeouts"),
                 F.count(F.when(diff != 0, 1)).alias("mismatched"),
                 F.min(diff).alias("min_shift_minutes"), F.max(diff).alias("max_shift_minutes")))


def exporter_quality(files: DataFrame, completeness: DataFrame, late: DataFrame,
                     quarantined: DataFrame) -> DataFrame:
    """Per exporter version: files, short/extra/absent transfers, late files and rejected records."""
    f = files.select("file_name", "exporter_version")
    status = completeness.select("file_name", "status")
    per_file = (f.join(status, "file_name", "left")
                .join(late.select("file_name", F.lit(True).alias("_late")), "file_name", "left"))
    rejected = (quarantined.join(f, "file_name").groupBy(F.col("exporter_version").alias("_q_version"))
                .agg(F.count(F.lit(1)).alias("quarantined_records")))
    return (per_file.groupBy("exporter_version")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count(F.when(F.col("status") == "short", 1)).alias("short_files"),
                 F.count(F.when(F.col("status") == "extra", 1)).alias("extra_files"),
                 F.count(F.when(F.col("status") == "absent", 1)).alias("absent_files"),
                 F.count(F.col("_late")).alias("late_files"))
            # NULL is a version group of its own, so the match is null-safe.
            .join(rejected, F.col("exporter_version").eqNullSafe(F.col("_q_version")), "left")
            .select("exporter_version", "files", "short_files", "extra_files", "absent_files", "late_files",
                    F.coalesce("quarantined_records", F.lit(0)).cast("bigint").alias("quarantined_records")))


def rollover_losses(files: DataFrame, timeouts: DataFrame, servers: DataFrame, ring_files: int = 10) -> DataFrame:
    """Per server, event files that were overwritten before the scheduled ingest could read them.

    A server keeps its ``ring_files`` newest files.  A closed file is read by the
    first scheduled run after it; the files opened since, up to that run, are its
    backlog.  Files and runs are put in one order per server, and the files
    counted up to each, so a backlog is the difference of two ranks and no pairs
    of files are formed.
    """
    inv = broadcast_if_small(servers.select("server_name", F.col("utc_offset_minutes").alias("_offset")))
    local = lambda name: add_minutes(utc_wall(name), F.coalesce("_offset", F.lit(0)))
    placed = files.join(inv, "server_name", "left").select(
        "server_name", "file_name", local("opened_utc").alias("opened"), next_report_time(local("closed_utc")).alias("run"))
    # At the same time a file comes before a run.
    points = F.explode(F.array(F.struct(F.col("opened").alias("at"), F.lit(0).alias("is_run")),
                               F.struct(F.col("run").alias("at"), F.lit(1).alias("is_run"))))
    order = placed.select("server_name", "file_name", points.alias("point")).select("server_name", "file_name", "point.*").filter("at is not null")
    ranked = scan_extreme(order, ["server_name"], ["at", "is_run", "file_name"], 1 - F.col("is_run"), "earlier", kind="sum")
    rank = lambda is_run: F.max(F.when(F.col("is_run") == is_run, F.coalesce("earlier", F.lit(0))))
    # A file doesn't count itself; a run has counted it.
    backlog = ranked.groupBy("server_name", "file_name").agg((rank(1) - rank(0) - 1).alias("backlog")).filter("backlog is not null")
    lost = timeouts.groupBy("file_name").agg(F.count(F.lit(1)).alias("timeouts"))
    over = F.col("backlog") >= ring_files
    return backlog.join(lost, "file_name", "left").groupBy("server_name").agg(
        F.count("backlog").alias("files"), F.greatest(F.max("backlog"), F.lit(0)).cast("bigint").alias("worst_backlog"),
        F.count_if(over).alias("overwritten_files"),
        F.coalesce(F.sum(F.when(over, F.col("timeouts"))), F.lit(0)).alias("overwritten_timeouts"))

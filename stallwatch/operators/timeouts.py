"""Timeouts among parsed events, normalised as history stores them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stallwatch.functions.times import add_minutes
from stallwatch.operators.common import broadcast_if_small

TIMEOUT_EVENTS = ("rpc_completed", "sql_batch_completed")
TIMEOUT_CODE = 2
# A batch is named by its first characters (code points).
BATCH_NAME_LENGTH = 127

TIMEOUT_COLUMNS = [
    "id", "server_name", "event_time", "cpu_time", "duration", "physical_reads",
    "logical_reads", "writes", "row_count", "result", "username", "transaction_id",
    "sql_text", "session_id", "database_name", "client_hostname", "query_type",
    "object_name", "event_utc", "event_date", "file_name", "file_offset",
]


def timeout_kinds_filter() -> F.Column:
    """Predicate on the raw record's kind; it reaches the Parquet scan."""
    return F.col("event_name").isin(*TIMEOUT_EVENTS)


def timeout_filter() -> F.Column:
    """Predicate on parsed events: completed RPCs and batches whose result code is 2 (aborted)."""
    return timeout_kinds_filter() & (F.col("result_code") == TIMEOUT_CODE)


def filter_timeouts(events: DataFrame) -> DataFrame:
    """Keep completed RPCs and batches whose result code is 2 (aborted)."""
    return events.filter(timeout_filter())


def normalize_statements(events: DataFrame) -> DataFrame:
    """Derive ``sql_text``, ``query_type`` and ``object_name`` from the event kind.

    RPC: the statement and the object_name entry.  Batch: the batch text and
    its first 127 characters.  Other kinds get NULL in all three.
    """
    is_rpc = F.col("event_name") == "rpc_completed"
    is_batch = F.col("event_name") == "sql_batch_completed"
    return (events
            .withColumn("query_type", F.when(is_rpc, F.lit("rpc")).when(is_batch, F.lit("batch")))
            .withColumn("sql_text", F.when(is_rpc, F.col("statement"))
                        .when(is_batch, F.col("batch_text")))
            .withColumn("object_name", F.when(is_rpc, F.col("object_name"))
                        .when(is_batch, F.substring("batch_text", 1, BATCH_NAME_LENGTH))))


def with_server_offsets(events: DataFrame, servers: DataFrame) -> DataFrame:
    """Attach ``utc_offset_minutes`` and ``time_zone`` of each event's server.

    The inventory is a small table; it is broadcast after a size check.
    """
    inv = servers.select("server_name", "utc_offset_minutes", "time_zone")
    return events.join(broadcast_if_small(inv), "server_name", "left")


def to_local_time(events: DataFrame, offset_minutes=None, tz=None) -> DataFrame:
    """``event_time`` = ``event_utc`` moved to local time, and its date.

    With ``tz`` (a zone name or a column of zone names) the zone's rules at
    each instant apply, daylight saving included.  Otherwise a fixed offset in
    minutes: ``offset_minutes`` as an int or a column, by default the
    ``utc_offset_minutes`` column, with NULL meaning 0.
    """
    if tz is not None:
        zone = F.lit(tz) if isinstance(tz, str) else tz
        local = F.convert_timezone(F.lit("UTC"), zone, F.col("event_utc"))
        return events.withColumn("event_time", local).withColumn("event_date", F.to_date("event_time"))
    if offset_minutes is None:
        offset = F.coalesce(F.col("utc_offset_minutes"), F.lit(0))
    elif isinstance(offset_minutes, int):
        offset = F.lit(offset_minutes)
    else:
        offset = F.coalesce(offset_minutes, F.lit(0))
    return (events.withColumn("event_time", add_minutes("event_utc", offset))
            .withColumn("event_date", F.to_date("event_time")))


def timeout_events(parsed: DataFrame, servers: DataFrame, carry: tuple = ()) -> DataFrame:
    """Timeouts of parsed events with history columns plus the record key; id is NULL.

    Columns named in ``carry`` are passed through after the standard ones.
    """
    t = normalize_statements(filter_timeouts(parsed))
    t = to_local_time(with_server_offsets(t, servers))
    return t.withColumn("id", F.lit(None).cast("bigint")).select(*TIMEOUT_COLUMNS, *carry)


def to_local_time_zone(timeouts: DataFrame, servers: DataFrame) -> DataFrame:
    """Fixed-offset local time next to the time-zone-rule local time.

    ``zone_time`` follows the daylight-saving rules in force at each instant;
    with no known zone it equals the fixed-offset time.  Two instants an hour
    apart may map to the same ``zone_time`` in autumn; both rows stay.
    """
    inv = servers.select("server_name", "time_zone")
    t = timeouts.join(broadcast_if_small(inv), "server_name", "left")
    zone_time = F.when(F.col("time_zone").isNotNull(),
                       F.convert_timezone(F.lit("UTC"), F.col("time_zone"), F.col("event_utc")))
    return t.select("server_name", "file_name", "file_offset", "event_utc",
                    F.col("event_time").alias("offset_time"),
                    F.coalesce(zone_time, F.col("event_time")).alias("zone_time"))

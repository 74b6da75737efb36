"""From landed event records to surviving timeouts, in the cheapest order.

Order of work, chosen for large inputs:

1. the record kind filter runs on the raw table and reaches the Parquet scan,
   so other event kinds are never parsed;
2. parsing is per row (one ``from_xml`` per record);
3. the server offsets and the rules are broadcast (checked small tables), so
   normalising and suppressing are narrow steps;
4. the only shuffle removes repeated deliveries, after all the row-level
   filtering has shrunk the data.

Filtering and suppression are deterministic per record and copies are
identical, so doing them before deduplication gives the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from stallwatch.operators.common import materialize

from stallwatch.operators.parsing import distinct_records, parse_records
from stallwatch.operators.suppression import suppress_exceptions
from stallwatch.operators.timeouts import timeout_events, timeout_filter, timeout_kinds_filter


def spread_for_parsing(records: DataFrame) -> DataFrame:
    """Spread records over all cores before the CPU-heavy XML parse when needed.

    Large inputs arrive as many file splits and are left as they are.  A small
    input stored as one Parquet row group would otherwise be parsed by a
    single task; then a round-robin repartition to the session's parallelism
    is cheaper than the idle cores.
    """
    target = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() < target:
        return records.repartition(target)
    return records


def good_parsed(records: DataFrame, actions: tuple = ()) -> DataFrame:
    """Well-formed parsed rows, repeated deliveries not yet removed; see :func:`parse_records` for ``actions``."""
    return parse_records(spread_for_parsing(records), actions=actions).filter(F.col("reject_reason").isNull()).drop("reject_reason")


def timeouts_from_records(records: DataFrame, servers: DataFrame) -> DataFrame:
    """Distinct timeout events with history columns plus the record key."""
    parsed = good_parsed(records.filter(timeout_kinds_filter()))
    return distinct_records(timeout_events(parsed, servers))


def surviving_timeouts(records: DataFrame, servers: DataFrame, rules: DataFrame, actions: tuple = ()) -> DataFrame:
    """Distinct timeouts that no exception rule matches, with the action entries named."""
    parsed = good_parsed(records.filter(timeout_kinds_filter()), actions)
    return distinct_records(suppress_exceptions(timeout_events(parsed, servers, actions), rules))


@dataclass
class CaptureOutputs:
    """Everything one load derives from the records, from a single parse.

    ``records`` has the key and ``reject_reason`` of every distinct record.
    """

    records: DataFrame
    quarantine: DataFrame
    timeouts: DataFrame
    surviving: DataFrame


def capture_outputs(records: DataFrame, servers: DataFrame, rules: DataFrame) -> CaptureOutputs:
    """Quarantine, timeouts and surviving timeouts from one materialised parse.

    Loads need both the rejected records and the survivors; parsing once and
    storing the typed rows (raw payload kept only for rejects) is cheaper
    than parsing the XML twice.
    """
    parsed = parse_records(spread_for_parsing(records), keep_payload=True)
    # Long texts are stored only where an output has them.
    texts = {c: F.when(timeout_filter(), F.col(c)) for c in ("statement", "batch_text")}
    parsed = materialize(parsed.withColumns(
        texts | {"event_data": F.when(F.col("reject_reason").isNotNull(), F.col("event_data"))}))
    quarantine = distinct_records(parsed.filter(F.col("reject_reason").isNotNull()).select(
        "server_name", "file_name", "file_offset", "event_name", F.col("reject_reason").alias("reason"),
        "event_data"))
    good = parsed.filter(F.col("reject_reason").isNull() & timeout_kinds_filter()).drop("reject_reason", "event_data")
    timeouts = timeout_events(good, servers)
    surviving = distinct_records(suppress_exceptions(timeouts, rules))
    keys = distinct_records(parsed.select("server_name", "file_name", "file_offset", "reject_reason"))
    return CaptureOutputs(keys, quarantine, distinct_records(timeouts), surviving)

"""Continuous ingest of landed event records with exactly-once file sinks.

Files dropped into a landing folder are read once each by the file source.
Parsing takes most of the time.  So it is done once for all sinks: every
micro-batch is spread over all cores, parsed, and reduced to timeouts and
rejected records, which are stored.  The sinks read those as streams.  Timeouts
are joined to the server inventory and filtered by the exception rules
(stream-static joins).
Repeated deliveries of a record are dropped with state keyed by the record.
That state has no watermark: a file may land at any time and a record may be
delivered again at any time, and a watermark would drop the one or store the
other twice.  It holds the keys of stored and rejected records only; keep it in
the RocksDB state store on a cluster.  All steps write
Parquet file sinks whose commit logs make restarts from the checkpoint
exactly-once; the history sink is partitioned by ``event_date``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from stallwatch.operators.parsing import parse_records
from stallwatch.operators.suppression import suppress_exceptions
from stallwatch.operators.timeouts import TIMEOUT_COLUMNS, timeout_events, timeout_filter
from stallwatch.schemas import HISTORY, XE_RECORDS

QUARANTINE_COLUMNS = ["server_name", "file_name", "file_offset", "event_name", "reason", "event_data"]
# A micro-batch writes at most so many files for each date.
FILES_A_DATE = 8


@dataclass
class IngestPaths:
    """Where one continuous ingest keeps its history sink, quarantine and checkpoints.

    Parsed records are stored beside the checkpoints.
    """

    sink: str
    quarantine: str
    checkpoint: str

    @property
    def parsed(self) -> str:
        return f"{self.checkpoint}/parsed_records"


def read_landing(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of event records from Parquet files landing in ``landing_dir`` (fixed schema)."""
    reader = spark.readStream.schema(XE_RECORDS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def _once_per_record(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["file_name", "file_offset"])


def parsed_records(records: DataFrame) -> DataFrame:
    """Timeouts and rejected records of a record stream, parsed; only the latter keep their payload."""
    # A landed file may be one large row group, which a single task would parse.
    spread = records.repartition(records.sparkSession.sparkContext.defaultParallelism, "file_name", "file_offset")
    parsed = parse_records(spread, keep_payload=True)
    rejected = F.col("reject_reason").isNotNull()
    return (parsed.filter(rejected | timeout_filter())
            .withColumn("event_data", F.when(rejected, F.col("event_data"))))


def store_parsed(spark: SparkSession, landing_dir: str, paths: IngestPaths, available_now: bool = True,
                 files_per_trigger: int | None = None) -> tuple[StreamingQuery, T.StructType]:
    """Start parsing what lands into ``paths.parsed``; the query and the schema of that folder.

    With ``available_now`` it returns once all that has landed is parsed.
    """
    parsed = parsed_records(read_landing(spark, landing_dir, files_per_trigger))
    query = _start_sink(parsed, paths.parsed, f"{paths.checkpoint}/parse", available_now)
    if available_now:
        query.awaitTermination()
    return query, parsed.schema


def surviving_records(parsed: DataFrame, servers: DataFrame, rules: DataFrame) -> DataFrame:
    """Timeouts of a stream of parsed records that survive the rules, one row per record."""
    good = parsed.filter(F.col("reject_reason").isNull()).drop("reject_reason", "event_data")
    return _once_per_record(suppress_exceptions(timeout_events(good, servers), rules))


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Records of a stream of parsed records that cannot be parsed, with the reason, one row per record."""
    bad = parsed.filter(F.col("reject_reason").isNotNull()).withColumnRenamed("reject_reason", "reason")
    return _once_per_record(bad).select(*QUARANTINE_COLUMNS)


def _start_sink(rows: DataFrame, path: str, checkpoint: str, available_now: bool, partition_by: tuple = ()) -> StreamingQuery:
    w = (rows.writeStream.format("parquet").outputMode("append")
         .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def start_ingest(spark: SparkSession, landing_dir: str, servers: DataFrame, rules: DataFrame, paths: IngestPaths, available_now: bool = True,
                 files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the parser of one landing folder, and the history sink and the quarantine sink over its rows."""
    parser, schema = store_parsed(spark, landing_dir, paths, available_now, files_per_trigger)
    parsed = spark.readStream.schema(schema).parquet(paths.parsed)
    good = surviving_records(parsed, servers, rules).select(*TIMEOUT_COLUMNS)
    # Else every task would write a file for every date.
    good = good.repartition("event_date", F.pmod(F.xxhash64("file_name", "file_offset"), F.lit(FILES_A_DATE)))
    return [parser, _start_sink(good, paths.sink, f"{paths.checkpoint}/sink", available_now, ("event_date",)),
            _start_sink(rejected_records(parsed), paths.quarantine, f"{paths.checkpoint}/quarantine", available_now)]


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Committed rows of the history sink (history columns plus the record key)."""
    schema = T.StructType([*HISTORY.fields, T.StructField("file_name", T.StringType()),
                           T.StructField("file_offset", T.LongType())])
    return spark.read.schema(schema).parquet(sink).select(*TIMEOUT_COLUMNS)


def run_ingest(spark: SparkSession, landing_dir: str, servers: DataFrame, rules: DataFrame, paths: IngestPaths, files_per_trigger: int | None = None) -> DataFrame:
    """Process everything landed so far (restartable), then return the sink's rows."""
    for q in start_ingest(spark, landing_dir, servers, rules, paths, True, files_per_trigger):
        q.awaitTermination()
    return read_sink(spark, paths.sink)

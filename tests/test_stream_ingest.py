"""Continuous ingest: one parse over all cores, few files per date, and every record once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stallwatch.schemas import RULES, XE_RECORDS
from stallwatch.streaming.ingest import FILES_A_DATE, IngestPaths, run_ingest


def parquet_files(folder: str) -> list[str]:
    return [name for name in os.listdir(folder) if name.endswith(".parquet")]


def test_large_files_are_parsed_by_many_tasks_into_few_files(spark, tmp_path):
    # Made-up records: timeouts of two days, every tenth cut off, and some of another kind.
    event = F.format_string(
        '<event name="sql_batch_completed" timestamp="2025-11-%02dT10:00:00Z"><data name="result"><value>2</value></data>'
        '<data name="batch_text"><value>select %d</value></data></event>', (3 + F.col("id") % 2).cast("int"), F.col("id"))
    records = spark.range(1000).select(
        F.lit("srv").alias("server_name"), F.lit("srv/a.xel").alias("file_name"), F.col("id").alias("file_offset"),
        F.when(F.col("id") % 7 == 0, "login").otherwise("sql_batch_completed").alias("event_name"),
        F.when(F.col("id") % 10 == 0, F.left(event, F.lit(90))).otherwise(event).alias("event_data"))
    landing = str(tmp_path / "landing")
    servers = spark.createDataFrame([("srv", None, None)], "server_name string, utc_offset_minutes int, time_zone string")
    paths = IngestPaths(*(str(tmp_path / name) for name in ("history", "quarantine", "checkpoint")))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        for _ in range(2):
            # The second delivery repeats every record.
            records.select(XE_RECORDS.names).coalesce(1).write.mode("append").parquet(landing)
            stored = run_ingest(spark, landing, servers, spark.createDataFrame([], RULES), paths)
            assert sorted(r.file_offset for r in stored.collect()) == [i for i in range(1000) if i % 7 and i % 10]
            assert spark.read.parquet(paths.quarantine).count() == 100
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(parquet_files(paths.parsed)) == 2 * spark.sparkContext.defaultParallelism
    for day in ("2025-11-03", "2025-11-04"):
        assert 1 < len(parquet_files(f"{paths.sink}/event_date={day}")) <= FILES_A_DATE

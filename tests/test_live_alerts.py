"""Live alerts: one run of the state step serves the alert log and the outbox."""

from __future__ import annotations

from stallwatch.streaming import live


def test_state_step_runs_once_for_both_outputs(spark, tmp_path, monkeypatch):
    calls = spark.sparkContext.accumulator(0)
    step = live._alert_step

    def counted(key, batches, state):
        calls.add(1)
        return step(key, batches, state)

    monkeypatch.setattr(live, "_alert_step", counted)
    spark.sql("""SELECT 'a' AS server_name, timestamp_ntz'2025-10-01 12:00:00' AS event_time,
                 timestamp_ntz'2025-10-01 12:00:00' AS event_utc, 'a/f' AS file_name, id AS file_offset
                 FROM range(3)""").write.parquet(f"{tmp_path}/rows")
    rows = spark.readStream.schema(spark.read.parquet(f"{tmp_path}/rows").schema).parquet(f"{tmp_path}/rows")
    servers = spark.sql("SELECT 'a' AS server_name, 1 AS threshold")
    live.start_alerts(rows, servers, f"{tmp_path}/alerts", f"{tmp_path}/outbox", f"{tmp_path}/checkpoint").awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/alerts").select("server_name", "n_timeouts").collect() == [("a", 3)]
    assert spark.read.parquet(f"{tmp_path}/outbox").count() == 1
    assert calls.value == 1

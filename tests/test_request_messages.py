"""Messages of overlapping report requests equal reports that are made one by one."""

from __future__ import annotations

from pyspark.sql import functions as F

from stallwatch.jobs.history import _counted_requests, report_requests_outbox
from stallwatch.operators.reports import filter_window
from stallwatch.plans.reporting import build_reports
from stallwatch.sources.tables import Tables


def test_messages_equal_single_reports(spark, data_root):
    tables = f"{data_root}/sf0.01"
    t = Tables(spark, tables)
    requests = {r.request_id: r for r in _counted_requests(t).collect() if r.alert and r.recipients is not None}
    messages = {m.request_id: m for m in report_requests_outbox(spark, tables).collect()}
    assert messages.keys() == requests.keys() and messages
    longest = sorted(requests.values(), key=lambda r: (-r.total_timeouts, r.request_id))
    for r in (longest[0], longest[len(longest) // 2], longest[-1]):
        rows = filter_window(t.timeouts_history.filter(F.col("server_name") == r.server_name), r.window_start, r.window_end)
        one = spark.createDataFrame([(r.request_id, r.threshold, r.window_start, r.window_end)],
                                    "request_id bigint, threshold int, window_start timestamp_ntz, window_end timestamp_ntz")
        settings = one.select("request_id", F.lit("p").alias("mail_profile"), F.lit("r").alias("recipients"))
        want = build_reports(rows.withColumn("request_id", F.lit(r.request_id)), one, settings, F.col("window_start"),
                             F.col("window_end"), F.lit(r.run_date), by=["request_id"]).outbox.first()
        got = messages[r.request_id]
        assert got.body == want.body and got.recipients == r.recipients and got.profile == r.mail_profile
        assert got.subject.startswith(f"[{r.server_name}]") and got.subject.endswith(str(r.run_date))

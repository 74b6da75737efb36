"""Parsing made-up event records: first entry wins, exact numbers, exact text, rejects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stallwatch.operators import parsing
from stallwatch.operators.parsing import dedupe_records, parse_events, parse_records, quarantine_bad_records


def _event(ts='timestamp="2025-10-02T13:37:29.1234567Z"', entries=""):
    return f'<event name="rpc_completed" {ts}>{entries}</event>'


def _data(name, value, text=None):
    t = f"<text>{text}</text>" if text is not None else ""
    return f'<data name="{name}"><type name="uint64" package="package0"/><value>{value}</value>{t}</data>'


def _action(name, value):
    return f'<action name="{name}"><value>{value}</value></action>'


def _records(spark, rows):
    # Made-up records for the test, not captured from a server.
    return spark.createDataFrame(
        [("srv", f"srv/f{i}.xel", off, "rpc_completed", xml) for i, (off, xml) in enumerate(rows)],
        "server_name string, file_name string, file_offset bigint, event_name string, event_data string")


def test_fields_first_entry_missing_and_exact(spark):
    xml = _event(entries=_data("duration", "10") + _data("duration", "20") + _data("cpu_time", "9007199254740993")
                 + _data("result", "2", "Abort") + _data("statement", "  exec p @a=&lt;1&gt; &amp;\r\n\t ")
                 + _action("session_id", "57") + _action("username", "app"))
    row = parse_events(_records(spark, [(1, xml)])).first()
    assert row["duration"] == 10
    assert row["cpu_time"] == 9007199254740993
    assert row["writes"] is None
    assert row["result_code"] == 2 and row["result"] == "Abort"
    assert row["statement"] == "  exec p @a=<1> &\r\n\t "
    assert row["session_id"] == 57 and row["username"] == "app"
    assert row["event_utc"] == dt.datetime(2025, 10, 2, 13, 37, 29, 123456)


def test_rejects_with_first_reason(spark):
    rows = [(1, _event(entries=_data("cpu_time", "1"))[:-9]),                      # truncated
            (2, _event(ts="", entries=_data("cpu_time", "1"))),                     # no timestamp
            (3, _event(ts='timestamp="2025-13-45T00:00:00Z"')),                      # impossible date
            (4, _event(entries=_data("writes", "n/a"))),                             # bad number
            (5, _event(entries=_action("session_id", "99999999999"))),              # out of int range
            (6, _event(ts="", entries=_data("writes", "n/a"))),                      # first reason wins
            (7, _event(entries=_data("writes", "3")))]                               # good
    recs = _records(spark, rows)
    bad = {r["file_offset"]: r["reason"] for r in quarantine_bad_records(recs).collect()}
    assert bad == {1: "malformed", 2: "no_timestamp", 3: "no_timestamp", 4: "bad_number",
                   5: "bad_number", 6: "no_timestamp"}
    good = [r["file_offset"] for r in parse_events(recs).collect()]
    assert good == [7]


def test_repeated_deliveries_count_once(spark):
    xml = _event(entries=_data("cpu_time", "5"))
    recs = spark.createDataFrame([("s", "s/f.xel", 1, "rpc_completed", xml)] * 3
                                 + [("s", "s/f.xel", 2, "rpc_completed", xml)],
                                 "server_name string, file_name string, file_offset bigint, event_name string, "
                                 "event_data string")
    d = {r["file_offset"]: r["n_deliveries"] for r in dedupe_records(recs).collect()}
    assert d == {1: 3, 2: 1}
    assert parse_events(recs).count() == 2
    assert recs.groupBy().agg(F.count("*")).first()[0] == sum(d.values())


def test_markup_within_literal_text_is_no_end(spark):
    # Made-up statement texts that look like the end of a record.
    literal = '<data name="statement"><value><![CDATA[a</event> b <c>]]></value></data>'
    rows = [(1, _event(entries=literal)), (2, _event(entries="<!-- </event> x -->" + _data("writes", "3"))),
            (3, _event(entries=literal) + "text"), (4, _event() + "<!-- end -->"), (5, _event() + "<!-- end --> x")]
    recs = _records(spark, rows)
    assert {r["file_offset"]: r["statement"] for r in parse_events(recs).collect()} == {1: "a</event> b <c>", 2: None, 4: None}
    assert {r["file_offset"] for r in quarantine_bad_records(recs).collect()} == {3, 5}


def test_plain_records_equal_what_the_xml_parser_reads(spark):
    # Made-up statement texts; a comment after a record sends it through the XML parser.
    values = ["", " ", "exec p", "  a &lt;1&gt; &amp;lt; &quot;&apos;\r\n\t", "a > b", "$1 \\2", "data result", "x" * 50_000, "&lt;" * 20_000]
    plain = [_event(entries=_data("duration", "7\n") + _data("statement", v) + _data("result", "2", "Abort") + _data("duration", "x")
                    + _action("username", v)) for v in values]
    other = [_event(entries=_data("statement", v)) for v in ("&#13;", "&other;", "a & b", "a]]>b", "a\x01b", "a\uffffb", "<b/>")]
    other += [_event() + _event(), _event(entries="text"), _event(entries=_data("result", "2") + "\n"), _event()[:-8], "x</event>", "</event>", ""]
    rows = [(i, xml) for i, xml in enumerate(plain + other)]
    flat = F.regexp_replace("event_data", parsing._PLAIN_PART, parsing._FLAT_PART)
    found = _records(spark, rows).filter(parsing._is_plain(F.col("event_data"), flat)).select("file_offset").collect()
    assert {r[0] for r in found} == set(range(len(plain)))
    by_pattern = parse_records(_records(spark, rows)).orderBy("file_offset").collect()
    by_parser = parse_records(_records(spark, [(i, xml + "<!-- -->") for i, xml in rows])).orderBy("file_offset").collect()
    assert by_pattern == by_parser
    assert by_pattern[3]["statement"] == "  a <1> &lt; \"'\r\n\t" and by_pattern[3]["duration"] == 7

"""Event files: round trip of records, damaged records, and the load of a folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from stallwatch.operators.parsing import PARSED_COLUMNS, parse_events
from stallwatch.plans.ingest import OUTCOMES, ingest_folder
from stallwatch.schemas import HISTORY, RULES
from stallwatch.sources.event_files import read_event_files, read_event_records
from stallwatch.sources.history import read_history, write_history
from stallwatch.sources.tables import Tables


def test_xml_files_round_trip(spark, data_root, tmp_path):
    recs = Tables(spark, f"{data_root}/sf0.01").xe_records
    good = parse_events(recs).select("file_name", "file_offset")
    sample = (recs.join(good, ["file_name", "file_offset"], "left_semi").select(*recs.columns)
              .dropDuplicates(["file_name", "file_offset"])
              .orderBy("file_name", "file_offset").limit(300).collect())
    by_file: dict = {}
    for r in sample:
        by_file.setdefault((r["server_name"], r["file_name"]), []).append(r)
    for (server, name), rows in by_file.items():
        folder = tmp_path / "landing" / server
        folder.mkdir(parents=True, exist_ok=True)
        body = "".join(r["event_data"] for r in sorted(rows, key=lambda r: r["file_offset"]))
        (folder / (name.split("/")[-1] + ".xml")).write_text(f"<events>{body}</events>", encoding="utf-8", newline="")
    back = read_event_files(spark, str(tmp_path / "landing"), "*.xml")
    assert back.filter(F.col("reject_reason").isNotNull()).count() == 0
    fields = [c for c in PARSED_COLUMNS if c not in ("file_name", "file_offset")]
    want = sorted(tuple(r[c] for c in fields) for r in parse_events(
        spark.createDataFrame(sample, recs.schema)).collect())
    got = sorted(tuple(r[c] for c in fields) for r in back.collect())
    assert got == want


def event(minute: int, text: str = "select 1", code: int = 2, kind: str = "sql_batch_completed") -> str:
    """A made-up record of a request that ended at some minute of 2025-11-03, 10 o'clock."""
    return (f'<event name="{kind}" timestamp="2025-11-03T10:{minute:02d}:00Z"><data name="result"><value>{code}</value></data>'
            f'<data name="batch_text"><value>{text}</value></data><action name="username"><value>u</value></action>'
            '<action name="database_name"><value>d</value></action></event>')


def test_damage_stays_within_one_record(spark, tmp_path):
    # Made-up damage: records cut off first, in the middle and last, one within its tag.
    good, cut = [event(m) for m in range(3)], event(9)[:-30]
    files = {"first": [cut, *good], "middle": [good[0], cut, good[1], event(8)[:15], good[2]], "last": [*good, cut]}
    (tmp_path / "srv +%").mkdir()
    for name, parts in files.items():
        (tmp_path / "srv +%" / f"{name}.xml").write_text("<?xml version='1.0'?>\n<events>\n" + "\n".join(parts) + "\n</events>\n")
    (tmp_path / "srv +%" / "notes.txt").write_text(event(1))
    (tmp_path / "srv +%" / "empty.xml").write_text("")
    rows = read_event_files(spark, str(tmp_path)).collect()
    for name, parts in files.items():
        own = sorted((r for r in rows if r.file_name == f"srv +%/{name}.xml"), key=lambda r: r.file_offset)
        assert [r.reject_reason for r in own] == [None if p in good else "malformed" for p in parts]
    assert len(rows) == 13 and {r.server_name for r in rows} == {"srv +%"}


def test_every_record_of_a_folder_has_one_outcome(spark, tmp_path):
    parts = [event(1), event(5), event(6, "known noise"), event(7, code=0), event(8, kind="login"), event(9)[:-9], event(50), event(50)]
    (tmp_path / "files" / "srv").mkdir(parents=True)
    (tmp_path / "files" / "srv" / "a.xml").write_text("".join(parts))
    history, rejects = str(tmp_path / "history"), str(tmp_path / "rejects")
    stored = spark.createDataFrame([(7, "srv")], "id bigint, server_name string")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in HISTORY if f.name not in ("id", "server_name")]
    when = F.lit("2025-11-03 10:02:00").cast("timestamp_ntz")
    write_history(stored.select("*", *missing).withColumns({"event_time": when, "event_date": F.to_date(when)}), history)
    servers = spark.createDataFrame([("srv", None, None)], "server_name string, utc_offset_minutes int, time_zone string")
    rules = spark.createDataFrame([(1, "noise", "U ", "d")], RULES)

    def load(now: str) -> list[int]:
        found = ingest_folder(read_event_records(spark, str(tmp_path / "files")), servers, rules, history, rejects, now)
        (row,) = found.collect()
        assert row.records == len(parts) == sum(row[o] for o in OUTCOMES)
        return [row[o] for o in OUTCOMES]

    assert load("2025-11-03 10:30:00") == [1, 2, 1, 2, 1, 1]
    assert load("2025-11-03 10:30:00") == [1, 2, 2, 2, 1, 0]
    assert load("2025-11-03 11:00:00") == [1, 2, 2, 0, 1, 2]
    assert sorted(r.id for r in read_history(spark, history).collect()) == [7, 8, 9, 10]
    assert spark.read.parquet(rejects).count() == 1

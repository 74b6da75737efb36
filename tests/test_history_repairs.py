"""Reconciliation of a load with history, corrected times and masked copies, on made-up rows."""

from __future__ import annotations

import datetime as dt
import hmac

import pytest
from pyspark.sql import functions as F

from stallwatch.operators.history import correct_history_times, reconcile_history
from stallwatch.operators.masking import keyed_digest, mask_history
from stallwatch.schemas import HISTORY, HISTORY_COLUMNS, SERVERS

T = dt.datetime


def history_rows(spark, rows: list[dict]):
    """Rows of history, null where nothing is given."""
    return spark.createDataFrame([tuple(r.get(c) for c in HISTORY.names) for r in rows], HISTORY).select(*HISTORY_COLUMNS)


def test_every_state_of_an_event(spark):
    row = lambda session, **values: {"server_name": "s", "event_utc": T(2025, 10, 1), "session_id": session, **values}
    loaded = [row(1, duration=5), row(None, writes=1, result="a"), row(4), row(4), row(6, writes=None)]
    stored = [row(1, duration=5), row(1, duration=5), row(None, writes=2, result=None), row(2), row(3), row(6, writes=0),
              row(7) | {"event_utc": T(2025, 10, 3)}, row(8) | {"event_utc": None}]
    surviving = history_rows(spark, loaded)
    timeouts = surviving.union(history_rows(spark, [row(2), row(9)]))
    got = reconcile_history(history_rows(spark, stored), surviving, timeouts, "2025-10-01", "2025-10-03").collect()
    assert {g.session_id: (g.status, g.n_loaded, g.n_stored, g.changed_columns) for g in got} == {
        1: ("equal", 1, 2, []), None: ("changed", 1, 1, ["result", "writes"]), 2: ("suppressed", 0, 1, []), 3: ("extra", 0, 1, []),
        4: ("missing", 2, 0, []), 6: ("changed", 1, 1, ["writes"])}


def test_times_across_both_clock_changes(spark):
    zones = {"waw": ("Europe/Warsaw", 60), "odd": ("Mars/Base", 60), "none": (None, None)}
    servers = spark.createDataFrame([tuple({"server_name": s, "time_zone": z, "utc_offset_minutes": o}.get(c) for c in SERVERS.names)
                                     for s, (z, o) in zones.items()], SERVERS)
    # Clocks go forward on 30 March and back on 26 October 2025, both at 01:00 UTC.
    utc = [T(2025, 3, 30, 0, 59), T(2025, 3, 30, 1), T(2025, 10, 26, 0, 30), T(2025, 10, 26, 1, 30)]
    rows = [{"id": i, "server_name": "waw", "event_time": u + dt.timedelta(hours=1), "event_utc": u if i % 2 else None}
            for i, u in enumerate(utc)]
    rows += [{"id": 10 + i, "server_name": s, "event_time": T(2025, 7, 1, 12)} for i, s in enumerate(["odd", "none", "unknown", None])]
    rows.append({"id": 20, "server_name": "waw"})
    once = correct_history_times(history_rows(spark, rows), servers)
    got = {r.id: (r.event_utc, r.event_time) for r in once.collect()}
    local = [T(2025, 3, 30, 1, 59), T(2025, 3, 30, 3), T(2025, 10, 26, 2, 30), T(2025, 10, 26, 2, 30)]
    assert [got[i] for i in range(4)] == list(zip(utc, local))
    noon = T(2025, 7, 1, 12)
    assert [got[i] for i in (10, 11, 12, 13, 20)] == [(T(2025, 7, 1, 11), noon), (None, noon), (None, noon), (None, noon), (None, None)]
    assert once.filter(~F.col("event_date").eqNullSafe(F.to_date("event_time"))).isEmpty()
    assert sorted(correct_history_times(once, servers).collect(), key=lambda r: r.id) == sorted(once.collect(), key=lambda r: r.id)


@pytest.mark.parametrize("secret", [b"k", b"long" * 40])
def test_keyed_digests_are_standard(spark, secret):
    texts = ["", "svc_orders", "zażółć", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(keyed_digest(secret, F.col("t")).alias("d")).collect()
    assert [r.d for r in got] == [t if t is None else hmac.new(secret, t.encode(), "sha256").hexdigest() for t in texts]


def test_masked_history_names_nobody(spark):
    text = "select 'it''s' , N'x', a1, @p2 from T where i=42 and s='open"
    rows = [{"id": 1, "username": "Bob", "client_hostname": "PC1", "sql_text": text, "query_type": "batch", "object_name": text[:20]},
            {"id": 2, "username": "BOB  ", "client_hostname": "pc1", "sql_text": "exec p 7", "query_type": "rpc", "object_name": "p7"},
            {"id": 3, "username": "bo", "object_name": "secret 5"}]
    history = history_rows(spark, rows)
    got = {r.id: r for r in mask_history(history, b"one").collect()}
    assert got[1].sql_text == got[1].object_name == "select ? , ?, a1, @p2 from T where i=? and s=?"
    assert (got[2].sql_text, got[2].object_name, got[3].sql_text, got[3].object_name) == ("exec p ?", "p7", None, None)
    assert got[1].username == got[2].username != got[3].username and got[1].client_hostname != got[2].client_hostname
    assert got[3].client_hostname is None
    again, other = ({r.id: r.username for r in mask_history(history, s).collect()} for s in (b"one", b"two"))
    assert again == {i: r.username for i, r in got.items()} and not set(again.values()) & set(other.values())
    with pytest.raises(ValueError):
        mask_history(history, b"")

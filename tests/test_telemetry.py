"""Telemetry messages: acceptance rules and flattening, on made-up broker
records covering the malformed shapes."""

import datetime as dt
import json

import pytest

from rivulet.operators.telemetry import (
    account_flow_rows,
    classify,
    daily_log_view,
    port_stats_rows,
    session_status_rows,
)

PORT = "nf-port-stats"
ACCOUNT = "nf-account-flows"
SESSION = "nf-session-status"
COUNTERS5 = ["recv_pkt", "recv_byte", "recv_drop_pkt", "recv_err_pkt", "recv_pps", "recv_bps",
             "send_pkt", "send_byte", "send_drop_pkt", "send_err_pkt", "send_pps", "send_bps"]


def port_elem(**over):
    e = {"port": "ge-0/0/1", "port_speed": "10G", "fix_speed": "auto"}
    e.update({c: i for i, c in enumerate(COUNTERS5)})
    e.update(over)
    return {k: v for k, v in e.items() if v is not Ellipsis}


def msg(topic, **fields):
    base = {"msg_type": {PORT: "5", ACCOUNT: "6", SESSION: "1"}[topic], "nfid": "N1", "type": "t",
            "timetick": 1700000000123}
    base.update(fields)
    return json.dumps({k: v for k, v in base.items() if v is not Ellipsis})


def records(spark, items):
    rows = [(t, 0, i, b"N1", None if v is None else v.encode("utf-8"), dt.datetime(2026, 3, 2))
            for i, (t, v) in enumerate(items)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, "
                                       "ts timestamp")


# made-up broker records, one per acceptance rule
CASES = [
    (PORT, msg(PORT, data=[port_elem(), port_elem(port="x")]), "ok", 2),
    (PORT, msg(PORT, data=[]), "empty_data", 0),
    (PORT, "", "no_value", None),
    (PORT, "null", "no_value", None),
    (PORT, None, "no_value", None),
    (PORT, '{"msg_type":"5","data":[{"port":', "bad_json", None),
    (PORT, "[1,2]", "bad_json", None),
    (PORT, msg(PORT, data=Ellipsis), "missing_data", None),
    (PORT, msg(PORT, data=None), "missing_data", None),
    (PORT, msg(PORT, data=[port_elem(recv_pkt=Ellipsis)]), "bad_counter", 1),
    (PORT, msg(PORT, data=[port_elem(recv_pkt=None)]), "bad_counter", 1),
    (PORT, msg(PORT, data=[port_elem(recv_pkt="12")]), "ok", 1),
    (PORT, msg(PORT, data=[port_elem(recv_pkt="1x")]), "bad_counter", 1),
    (PORT, msg(PORT, data=[port_elem(recv_pkt="1,2", send_bps=Ellipsis)]), "bad_counter", 1),
    (PORT, msg(PORT, data=[port_elem(recv_pkt="")]), "bad_counter", 1),
    (PORT, msg(PORT, data=[port_elem(recv_pkt="99999999999999999999")]), "bad_counter", 1),
    (PORT, msg(PORT, timetick="", data=[port_elem()]), "ok", 1),
    (PORT, msg(PORT, timetick=" 1700000000123 ", data=[port_elem()]), "bad_timetick", 1),
    (PORT, msg(PORT, timetick="17:29", data=[port_elem()]), "bad_timetick", 1),
    (ACCOUNT, msg(ACCOUNT, account={"vni": 7, "pvlan": "8", "cvlan": 9},
                  data=[{"mac": "AA:bb", "recv_bps": "5"}]), "ok", 1),
    (ACCOUNT, msg(ACCOUNT, data=[{"mac": "m"}]), "missing_account", 1),
    (ACCOUNT, msg(ACCOUNT, account=None, data=[{"mac": "m"}]), "missing_account", 1),
    (ACCOUNT, msg(ACCOUNT, timetick=" 1700000000123 ", account={"vni": 1}, data=[{"mac": "m"}]), "ok", 1),
    (SESSION, msg(SESSION, data={"account": "sub-1", "pppoe_first_err": -1, "pppoe_first_err_time": 1772407768,
                                 "up_bytes": "12", "ipv6_wan_ip": ""}), "ok", None),
    (SESSION, msg(SESSION, data=[]), "empty_data", 0),
    (SESSION, msg(SESSION, data=None), "missing_data", None),
    (PORT, msg(PORT, data={"port": "x"}), "missing_data", None),
    (PORT, msg(PORT, data="x"), "missing_data", None),
    (PORT, msg(PORT, data=[1]), "bad_counter", 1),
    (ACCOUNT, msg(ACCOUNT, account="x", data=[{"mac": "m"}]), "missing_account", 1),
    (SESSION, msg(SESSION, data=[1]), "missing_data", 1),
    (SESSION, "  " + msg(SESSION, data={"account": "sub-2"}), "ok", None),
]


def test_statuses(spark):
    got = classify(records(spark, [(t, v) for t, v, _, _ in CASES])).orderBy("offset").collect()
    assert [(r["status"], r["elements"]) for r in got] == [(s, n) for _, _, s, n in CASES]


def test_port_rows(spark):
    rows = port_stats_rows(records(spark, [(t, v) for t, v, _, _ in CASES])).collect()
    assert len(rows) == 2 + 1 + 1
    first = rows[0].asDict()
    assert first["send_pps"] == COUNTERS5.index("send_pps") and first["send_bps"] == COUNTERS5.index("send_bps")
    assert first["send_drop_pkt"] == COUNTERS5.index("send_drop_pkt")
    assert first["time"] == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert any(r["recv_pkt"] == 12 for r in rows)
    assert any(r["time"] == dt.datetime(1979, 1, 1) for r in rows)


def test_account_rows(spark):
    rows = account_flow_rows(records(spark, [(t, v) for t, v, _, _ in CASES])).collect()
    assert len(rows) == 2
    r = rows[0]
    assert (r["vni"], r["pvlan"], r["cvlan"], r["mac"]) == ("7", "8", "9", "AA:bb")
    assert r["recv_bps"] == 5 and r["send_bps"] == 0 and r["recv_pkt"] == 0
    assert rows[1]["time"] == dt.datetime(2023, 11, 14, 22, 13, 20)


def test_session_rows(spark):
    rows = session_status_rows(records(spark, [(t, v) for t, v, _, _ in CASES])).orderBy("account").collect()
    assert [r["account"] for r in rows] == ["sub-1", "sub-2"]
    r = rows[0]
    assert r["pppoe_first_err"] == -1 and r["up_bytes"] == 12 and r["ipv6_wan_ip"] == ""
    assert r["pppoe_first_err_time"] == dt.datetime(2026, 3, 1, 23, 29, 28)
    assert r["dn_bytes"] is None


@pytest.mark.parametrize("text,want", [
    ('{"timestamp":"2026-03-02 00:25:18","level":"02","message":"ärger"}\n\n'
     '{"timestamp":"2026-03-03 10:00:00","level":"INFO","message":"x"}',
     [(dt.date(2026, 3, 2), "02", "ärger"), (dt.date(2026, 3, 3), "INFO", "x")]),
    ('{"timestamp":"2026-03-02 00:25:18","level":"1","mess', []),
    ('{"timestamp":"2026-03-02","level":"1","message":"m"}', []),
])
def test_log_rows(spark, text, want):
    got = daily_log_view(records(spark, [("app-log", text)])).collect()
    assert [(r["day"], r["level"], r["message"]) for r in got] == want

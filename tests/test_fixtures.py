"""Operator cases with hand-worked results: windows, alerts, row-count
windows, running aggregates, collection snapshots and changing rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rivulet.operators.alerts import jumps, window_jumps
from rivulet.operators.parsing import guard, route, tokenize
from rivulet.operators.rules import check_running_threshold, match_current_rule
from rivulet.operators.running import id_block, prefix_scan, running_count, running_max, running_max_by, running_mean
from rivulet.operators.snapshots import member_versions, snapshot
from rivulet.operators.windows import (
    count_windows,
    flag_late,
    session_counts,
    sliding_count_windows,
    sliding_counts,
    window_counts,
)

CLICKS = [(1, 1, 710, "north", "a", 100), (2, 1, 710, "north", "a", 100), (3, 2, 820, "south", "b", 101),
          (4, 3, 710820, "north", "c", 102), (5, 4, 930, "north", "a", 110), (6, 5, 930, "north", "a", 101)]


@pytest.fixture
def clicks(spark):
    df = spark.createDataFrame(CLICKS, "seq long, user_id long, ad_id long, province string, city string, t long")
    return df.withColumn("ts", F.timestamp_seconds("t"))


def _secs(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp())


def test_tumbling_counts(clicks):
    got = {(r["province"], _secs(r["window_start"]), r["count"]) for r in
           window_counts(clicks, ["province"], "ts", "2 seconds").collect()}
    assert got == {("north", 100, 3), ("north", 102, 1), ("north", 110, 1), ("south", 100, 1)}


def test_sliding_counts(clicks):
    got = {(_secs(r["window_start"]), r["count"]) for r in
           sliding_counts(clicks.where("province = 'north'"), ["province"], "ts", "2 seconds", "1 second").collect()}
    assert got == {(99, 2), (100, 3), (101, 2), (102, 1), (109, 1), (110, 1)}


def test_sessions(clicks):
    got = {(_secs(r["session_start"]), r["session_end"], r["count"]) for r in
           session_counts(clicks.where("province = 'north'"), ["province"], "ts", "1 second").collect()}
    assert {(s, _secs(e), c) for s, e, c in got} == {(100, 103, 4), (110, 111, 1)}


def test_late_rows(clicks):
    got = flag_late(clicks, F.col("ts"), ["seq"], id_block("seq", 2), "2 seconds", "1 second").collect()
    assert sorted(r["seq"] for r in got if r["late"]) == [6]


def test_route_is_non_exclusive(clicks):
    ad = F.col("ad_id").cast("string")
    user = F.col("user_id")
    rows = route(clicks, {"main": (None, ad), "x": (ad.contains("710"), user), "y": (ad.contains("820"), user)},
                 keep=["seq"]).collect()
    by = {}
    for r in rows:
        by.setdefault(r["channel"], []).append(r["payload"])
    assert sorted(by["x"]) == ["1", "1", "3"]
    assert sorted(by["y"]) == ["2", "3"]
    assert len(by["main"]) == 6


READINGS = [(1, "u", 0, 100), (2, "u", 10, 700), (3, "u", 20, 1301), (4, "u", 30, 0), (5, "u", 25, 1301),
            (6, "v", 5, 9000)]


@pytest.fixture
def readings(spark):
    return spark.createDataFrame(READINGS, "seq long, user string, time long, value long")


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_jumps_in_arrival_order(readings, width):
    got = jumps(readings, ["user"], "value", ["seq"], id_block("seq", width), 600).collect()
    assert sorted(r["seq"] for r in got) == [3, 4, 5]


def test_jumps_in_event_time_windows(readings):
    got = window_jumps(readings, ["user"], "value", "time", ["time", "seq"], 30, 500)
    assert sorted(r["seq"] for r in got.collect()) == [2, 3]


def test_count_windows(readings):
    got = count_windows(readings, ["user"], ["seq"], id_block("seq", 2), 4, "value", "seq").collect()
    assert [(r["user"], r["sum_value"]) for r in got] == [("u", 2101)]
    got = sliding_count_windows(readings, ["user"], ["seq"], id_block("seq", 2), 4, 2, "value", "seq").collect()
    assert sorted((r["seq"], r["n"], r["sum_value"]) for r in got) == [(2, 2, 800), (4, 4, 2101)]


def test_running_max_and_max_by(readings):
    u = readings.where("user = 'u'")
    got = running_max(u, ["user"], "value", ["seq"], id_block("seq", 2)).orderBy("seq").collect()
    assert [r["max_value"] for r in got] == [100, 700, 1301, 1301, 1301]
    got = running_max_by(u, ["user"], "value", "seq", F.col("seq"), ["seq"], id_block("seq", 2)).orderBy("seq")
    assert [r["best"] for r in got.collect()] == [1, 2, 3, 3, 3]


def test_running_word_counts(spark):
    lines = spark.createDataFrame([(1, "a b a"), (2, "b a")], "line_id long, line string")
    t = tokenize(lines, "line", " ", keep=["line_id"])
    got = running_count(t, ["word"], ["line_id", "pos"], id_block("line_id", 1)).orderBy("line_id", "pos")
    assert [(r["word"], r["count"]) for r in got.collect()] == [("a", 1), ("b", 1), ("a", 2), ("b", 2), ("a", 3)]


def test_guard_fails_on_forbidden_token(spark):
    lines = spark.createDataFrame([(1, "x aaa y")], "line_id long, line string")
    with pytest.raises(Exception):
        guard(lines, F.array_contains(F.split("line", " "), "aaa"), on_error="fail").collect()


STAFF = [(1, "ops", "ann", 10), (2, "ops", "bo", 20), (3, "ops", "ann", 30), (4, "ops", "cy", 40)]


@pytest.fixture
def staff(spark):
    return spark.createDataFrame(STAFF, "line_id long, department string, name string, salary long")


def test_running_mean(staff):
    got = running_mean(staff, ["department"], F.col("salary").cast("decimal(20,2)"), ["line_id"],
                       id_block("line_id", 2)).orderBy("line_id")
    assert [r["mean"] for r in got.collect()] == [10, 15, 20, 25]


@pytest.mark.parametrize("block", [1, 2, 512])
def test_recent_names_snapshot(staff, block):
    versions = member_versions(staff, ["department"], "name", "line_id")
    snap = snapshot(staff, versions, ["department"], "line_id",
                    F.struct((-F.col("line_id")).alias("k"), F.col("name").alias("n")), out="m", block=block)
    got = {r["line_id"]: [e["n"] for e in r["m"]] for r in snap.collect()}
    assert got == {1: ["ann"], 2: ["bo", "ann"], 3: ["ann", "bo"], 4: ["cy", "ann", "bo"]}


def test_name_totals_snapshot(staff):
    s = prefix_scan(staff, ["department", "name"], ["line_id"], id_block("line_id", 1), F.col("salary"), "sum",
                    "total")
    versions = member_versions(s, ["department"], "name", "line_id")
    snap = snapshot(s, versions, ["department"], "line_id",
                    F.struct(F.col("name").alias("key"), F.col("total").alias("value")), out="e", block=2)
    got = {r["line_id"]: dict((e["key"], e["value"]) for e in r["e"]) for r in snap.collect()}
    assert got[3] == {"ann": 40, "bo": 20}


def test_running_threshold_with_rule_changes(spark):
    t0 = dt.datetime(2026, 3, 2)
    sales = spark.createDataFrame([(1, t0, "d", 40.0), (3, t0.replace(minute=3), "d", 60.0),
                                   (4, t0.replace(minute=4), "d", 1.0), (5, t0.replace(minute=5), "d", 1.0),
                                   (7, t0.replace(minute=7), "d", 8.0)],
                                  "line_id long, at timestamp, dept string, sale double")
    rules = spark.createDataFrame([(2, t0.replace(minute=2), "d", 100.0), (6, t0.replace(minute=6), "d", 200.0)],
                                  "rule_id long, at timestamp, dept string, threshold double")
    sales = prefix_scan(sales, ["dept"], ["at", "line_id"], id_block("line_id", 2), F.col("sale"), "sum", "total")
    got = check_running_threshold(sales, rules, "dept", "total", "at", "line_id", "at", "rule_id", "threshold")
    got = {r["line_id"]: (r["status"], r["shortfall"]) for r in got.collect()}
    assert got == {1: ("no_rule", None), 3: ("short", 0.0), 4: ("reward", None), 5: ("reward", None),
                   7: ("short", 90.0)}


def test_current_keyword(spark):
    t0 = dt.datetime(2026, 3, 2)
    lines = spark.createDataFrame([(1, t0, "red fox"), (3, t0.replace(minute=3), "bored"),
                                   (5, t0.replace(minute=5), "red fox")], "line_id long, at timestamp, line string")
    rules = spark.createDataFrame([(2, t0.replace(minute=2), "red"), (4, t0.replace(minute=4), "f.x")],
                                  "rule_id long, at timestamp, line string")
    got = match_current_rule(lines, rules, "line", "at", "line_id", "line", "at", "rule_id", block_seconds=60)
    got = {r["line_id"]: (r["rule"], r["matched"]) for r in got.collect()}
    assert got == {1: (None, False), 3: ("red", True), 5: ("f.x", False)}

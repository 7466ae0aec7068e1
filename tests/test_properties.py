"""Property tests against brute-force Python folds: the split rules, sliding
window counts (difference formulation) and per-row name snapshots."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.functions.text import java_split
from rivulet.operators.snapshots import member_versions, snapshot
from rivulet.operators.windows import sliding_counts

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def split_like_java(s, sep):
    if s is None:
        return None
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab, \t", max_size=8)), min_size=1, max_size=30))
def test_split_matches_java_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["f"] for r in df.select("i", java_split(F.col("t"), ",").alias("f")).collect()}
    assert got == {i: split_like_java(t, ",") for i, t in enumerate(texts)}


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["p", "q"]), st.integers(0, 400)), min_size=1, max_size=40))
def test_sliding_counts_match_brute_force(spark, rows):
    # 100-second windows every 5 seconds: 20 windows per pane, the difference formulation
    df = spark.createDataFrame([(k, dt.datetime(2026, 3, 2) + dt.timedelta(seconds=t)) for k, t in rows],
                               "k string, ts timestamp")
    got = {(r["k"], int(r["window_start"].replace(tzinfo=dt.timezone.utc).timestamp()), r["count"])
           for r in sliding_counts(df, ["k"], "ts", "100 seconds", "5 seconds").collect()}
    base = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp())
    want = {}
    for k, t in rows:
        abs_t = base + t
        last = abs_t - abs_t % 5
        for s in range(last - 95, last + 1, 5):
            want[(k, s)] = want.get((k, s), 0) + 1
    assert got == {(k, s, c) for (k, s), c in want.items()}


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["d1", "d2"]), st.sampled_from(["a", "b", "c", "d"])),
                min_size=1, max_size=25), st.sampled_from([1, 2, 3, 512]))
def test_recent_names_match_brute_force(spark, rows, block):
    df = spark.createDataFrame([(i + 1, d, n) for i, (d, n) in enumerate(rows)],
                               "line_id long, department string, name string")
    versions = member_versions(df, ["department"], "name", "line_id")
    snap = snapshot(df, versions, ["department"], "line_id",
                    F.struct((-F.col("line_id")).alias("k"), F.col("name").alias("n")), out="m", block=block)
    got = {r["line_id"]: [e["n"] for e in r["m"]] for r in snap.collect()}
    want, seen = {}, {}
    for i, (d, n) in enumerate(rows):
        lst = [x for x in seen.get(d, []) if x != n]
        seen[d] = [n] + lst
        want[i + 1] = list(seen[d])
    assert got == want

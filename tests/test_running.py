"""Block-wise running scans agree with a plain fold, whatever the block
size, including hot keys, null keys, null values and ties."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rivulet.operators.running import id_block, previous_value, prefix_scan, running_count


def _rows(seed, n=300):
    rnd = random.Random(seed)
    keys = ["hot"] * 5 + ["a", "b", None]
    # made-up rows: one key holds most of them, some keys and values are null
    return [(i * 3 + rnd.randint(0, 2), rnd.choice(keys), rnd.choice([None, *range(-50, 50)])) for i in range(n)]


def _expected(rows, agg, inclusive):
    pdf = pd.DataFrame(rows, columns=["id", "k", "v"]).sort_values("id")
    out = {}
    state = {}
    for r in pdf.itertuples():
        key = r.k
        seen = state.setdefault(key, [])
        cur = None if pd.isna(r.v) else int(r.v)
        vals = [x for x in (seen + ([cur] if inclusive else [])) if x is not None]
        if agg == "sum":
            out[r.id] = sum(vals) if vals else None
        else:
            out[r.id] = max(vals) if vals else None
        seen.append(cur)
    return out


@pytest.mark.parametrize("width", [1, 7, 64, 1 << 18])
@pytest.mark.parametrize("agg,inclusive", [("sum", True), ("max", True), ("max", False)])
def test_prefix_scan_matches_fold(spark, width, agg, inclusive):
    rows = _rows(width)
    df = spark.createDataFrame(rows, "id long, k string, v long")
    got = prefix_scan(df, ["k"], ["id"], id_block("id", width), F.col("v"), agg, "r", inclusive)
    got = {r["id"]: r["r"] for r in got.collect()}
    assert got == _expected(rows, agg, inclusive)


@pytest.mark.parametrize("width", [1, 5, 1 << 18])
def test_row_number_and_previous_value(spark, width):
    rows = _rows(100 + width)
    df = spark.createDataFrame(rows, "id long, k string, v long")
    d = running_count(df, ["k"], ["id"], id_block("id", width), out="n")
    d = previous_value(d, ["k"], ["id"], id_block("id", width), F.col("v"), "prev")
    got = {r["id"]: (r["n"], r["prev"]) for r in d.collect()}
    pdf = pd.DataFrame(rows, columns=["id", "k", "v"]).sort_values("id")
    seen = {}
    for r in pdf.itertuples():
        hist = seen.setdefault(r.k, [])
        want_prev = None if not hist else hist[-1]
        assert got[r.id] == (len(hist) + 1, want_prev)
        hist.append(None if pd.isna(r.v) else int(r.v))


def test_global_scan_without_keys(spark):
    rows = [(i, None, (i * 37) % 101) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, k string, v long")
    got = prefix_scan(df, [], ["id"], id_block("id", 9), F.col("v"), "max", "m", inclusive=False)
    got = {r["id"]: r["m"] for r in got.collect()}
    best = None
    for i, _, v in rows:
        assert got[i] == best
        best = v if best is None else max(best, v)


@pytest.mark.parametrize("fanout", [1, 2, 3])
def test_hierarchical_block_prefix(spark, monkeypatch, fanout):
    import rivulet.operators.running as running

    monkeypatch.setattr(running, "SUMMARY_FANOUT", fanout)
    rows = _rows(500 + fanout)
    df = spark.createDataFrame(rows, "id long, k string, v long")
    got = running.prefix_scans(df, ["k"], ["id"], id_block("id", 5), [("r", F.col("v"), "sum", True)], levels=2)
    assert {r["id"]: r["r"] for r in got.collect()} == _expected(rows, "sum", True)
    got = running.prefix_scans(df, [], ["id"], id_block("id", 4), [("m", F.col("v"), "max", False)], levels=3)
    best, want = None, {}
    for i, _, v in sorted(rows):
        want[i] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert {r["id"]: r["m"] for r in got.collect()} == want

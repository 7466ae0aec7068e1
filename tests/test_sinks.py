"""Sinks write what they should: bucket folders, month partitions, bulk
loads with failures kept, idempotent hash and cell writes."""

import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

from rivulet.functions.render import render_pair
from rivulet.sinks import bulk_load, put_cells, upsert_hash, write_bucketed_text, write_monthly_table


def test_bucketed_text_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, "2026-03-02"), ("b", 2, "2026-03-02"), ("a", 3, "2026-03-03")],
                               "word string, count long, day string")
    out = str(tmp_path / "out")
    write_bucketed_text(df, out, render_pair(F.col("word"), F.col("count")), F.col("day"))
    got = {(str(r["bucket"]), r["value"]) for r in spark.read.text(out).collect()}
    assert got == {("2026-03-02", "(a,1)"), ("2026-03-02", "(b,2)"), ("2026-03-03", "(a,3)")}


def test_monthly_table(spark, tmp_path):
    rows = [(i, "it's" if i == 1 else None if i == 2 else f"n{i}", dt.datetime(2026, 1 + i % 3, 1 + i, 12))
            for i in range(11)]
    df = spark.createDataFrame(rows, "id int, name string, time timestamp")
    out = str(tmp_path / "t")
    write_monthly_table(df, out, "time", partitions=4)
    back = spark.read.parquet(out)
    assert sorted(back.select("id", "name", "time").collect()) == sorted(df.collect())
    assert {r["month"] for r in back.select(F.col("month").cast("string").alias("month")).collect()} == {
        "202601", "202602", "202603"}
    assert len(glob.glob(os.path.join(out, "month=*"))) == 3


def test_bulk_load_keeps_failed_buffers(spark, tmp_path):
    sent = str(tmp_path / "sent")
    os.makedirs(sent)

    def factory():
        class Client:
            # a made-up store that refuses any buffer holding the tuple (13)
            def send(self, tuples):
                if "(13)" in tuples:
                    raise OSError("refused")
                with open(os.path.join(sent, f"{os.getpid()}-{id(tuples)}.json"), "w") as f:
                    json.dump(tuples, f)
        return Client()

    df = spark.range(25).select(F.concat(F.lit("("), F.col("id").cast("string"), F.lit(")")).alias("tuple"))
    failed = bulk_load(df.coalesce(1), "tuple", factory, buffer=10, retries=2).collect()
    assert sorted(r["tuple"] for r in failed) == [f"({i})" for i in range(10, 20)]
    assert all("refused" in r["error"] for r in failed)
    loaded = sorted(t for p in glob.glob(os.path.join(sent, "*.json")) for t in json.load(open(p)))
    assert loaded == sorted(f"({i})" for i in list(range(10)) + list(range(20, 25)))


def test_hash_upsert_is_idempotent(spark, tmp_path):
    log = str(tmp_path / "hash")
    os.makedirs(log)

    def factory():
        class Client:
            def hset(self, name, mapping):
                with open(os.path.join(log, f"{os.getpid()}-{id(mapping)}.json"), "a") as f:
                    json.dump([name, mapping], f)
        return Client()

    df = spark.createDataFrame([("a", 1, 1), ("a", 2, 2), ("b", 5, 1)], "field string, value int, seq int")

    def content():
        state = {}
        for p in sorted(glob.glob(os.path.join(log, "*.json"))):
            name, mapping = json.load(open(p))
            state.setdefault(name, {}).update(mapping)
        return state

    upsert_hash(df, "word_counts", "field", "value", ["seq"], factory)
    first = content()
    upsert_hash(df, "word_counts", "field", "value", ["seq"], factory)
    assert first == content() == {"word_counts": {"a": "2", "b": "5"}}


def test_cell_puts_flush_last_batch(spark, tmp_path):
    log = str(tmp_path / "cells")
    os.makedirs(log)

    def factory():
        class Client:
            def put(self, table, cells):
                with open(os.path.join(log, f"{os.getpid()}-{id(cells)}.json"), "w") as f:
                    json.dump([table, cells], f)
        return Client()

    t = dt.datetime(2026, 3, 2)
    df = spark.createDataFrame([(1, "r1", "f", "CUST_NUM", "C1", t), (2, "r1", "f", "CUST_NUM", "C2", t),
                                (3, "r2", "f", "site", None, t), (4, "r3", "m", "model", "", t)],
                               "put_id long, row_key string, family string, qualifier string, value string, "
                               "ts timestamp")
    put_cells(df.coalesce(1), "devices", "row_key", "family", "qualifier", "value", ["ts", "put_id"], factory,
              batch_size=2)
    batches = [json.load(open(p)) for p in glob.glob(os.path.join(log, "*.json"))]
    sizes = sorted(len(cells) for _, cells in batches)
    cells = sorted(tuple(c) for _, b in batches for c in b)
    assert sum(sizes) == 3 and max(sizes) <= 2
    assert cells == [("r1", "f", "CUST_NUM", "C2"), ("r2", "f", "site", None), ("r3", "m", "model", "")]

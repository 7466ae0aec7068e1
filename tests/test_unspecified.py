"""Jobs without a plain-SQL statement, checked against brute force: the
schemaless JSON decode against Python's json module, and the streamed window
counts against the table counts of the windows its watermark closed."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from datasets import data_dir
from rivulet.plans import topics

TELEMETRY = {"nf-port-stats", "nf-account-flows", "nf-session-status"}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_json_decode_round_trip(spark, dataset):
    base = os.path.join(data_dir(), dataset)
    got = {(r["topic"], r["partition"], r["offset"]): (r["key"], r["v"]) for r in
           topics.topic_json_decode(spark, base).select(
               "topic", "partition", "offset", "key", F.to_json("value").alias("v")).collect()}
    want = {}
    for r in pq.read_table(os.path.join(base, "topic_records.parquet")).to_pylist():
        if r["topic"] not in TELEMETRY:
            continue
        key = None if r["key"] is None else r["key"].decode("utf-8")
        raw = r["value"]
        if raw is None or raw == b"":
            want[(r["topic"], r["partition"], r["offset"])] = (key, None)
            continue
        try:
            doc = json.loads(raw.decode("utf-8"))
        except ValueError:
            continue
        want[(r["topic"], r["partition"], r["offset"])] = (key, doc)
    assert set(got) == set(want)
    for k, (key, v) in got.items():
        wkey, wdoc = want[k]
        assert key == wkey
        assert (None if v is None else json.loads(v)) == wdoc

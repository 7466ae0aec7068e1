"""The month table after several batches, a stop, a repeated batch and two
merges."""

import os

import pytest
from pyspark.sql import functions as F

from datasets import data_dir
from rivulet.operators.telemetry import PORT_TOPIC, port_stats_rows, rejected
from rivulet.plans import archive
from rivulet.streaming import monthly


def _months(rows):
    months = {}
    for r in rows:
        assert r["time"].strftime("%Y%m") == r["month"]
        months.setdefault(r["month"], []).append((r["position"], r["time"]))
    for found in months.values():
        found.sort()
        assert [p for p, _ in found] == list(range(1, len(found) + 1))
        assert [t for _, t in found] == sorted(t for _, t in found)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_streamed_table_holds_the_rows_of_one_load(spark, dataset):
    base = os.path.join(data_dir(), dataset)
    got = monthly.stream_port_stats_monthly_layout(spark, base).collect()
    _months(got)
    want = port_stats_rows(archive.all_port_records(spark, base)).select("time", "nfid", "port", "recv_byte", "send_byte").collect()
    assert sorted(repr(tuple(r[2:])) for r in got) == sorted(repr(tuple(r)) for r in want)


def test_repeated_batches_and_merges(spark, tmp_path):
    records = spark.read.parquet(os.path.join(data_dir(), "sf0.001", "topic_records.parquet")).where(F.col("topic") == PORT_TOPIC)
    records = records.withColumn("source", F.lit("live"))
    load, halves = monthly.port_stats_batch(str(tmp_path)), [records.where(f"offset % 2 = {i}") for i in (0, 1)]
    number = [port_stats_rows(h).count() for h in halves]
    for batch, total in ((0, number[0]), (0, number[0]), (1, sum(number))):
        load(halves[batch], batch)
        monthly.merge_runs(spark, str(tmp_path))
        rows = monthly.merged_table(spark, str(tmp_path)).collect()
        _months(rows)
        assert len(rows) == total
    held = spark.read.parquet(str(tmp_path / "rejected")).select("partition", "offset", "reason")
    want = rejected(records, [PORT_TOPIC]).select(held.columns)
    assert held.count() == want.count() and held.exceptAll(want).isEmpty()

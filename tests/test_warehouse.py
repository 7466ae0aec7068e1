"""The warehouse load: the tables and the account are those of one pass over
the records, also after a batch that was written but not committed."""

import os

import pytest
from pyspark.sql import functions as F

from rivulet.operators.telemetry import account_flow_rows, daily_log_view, port_stats_rows, session_status_rows
from rivulet.streaming.warehouse import batch_account, load_account, warehouse_batch

ROWS = {"port_stats": port_stats_rows, "account_flows": account_flow_rows,
        "session_status": session_status_rows, "log_view": daily_log_view}
BASE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _bag(df):
    return df.groupBy(F.xxhash64(*df.columns).alias("h")).count()


def _same(a, b):
    a, b = _bag(a), _bag(b)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_account_of_hard_records(spark):
    # made-up records: one reject, one without content, a log record with one good and one cut-off line
    rows = [("nf-port-stats", 0, 7, b"{oops"), ("nf-port-stats", 0, 8, None), ("app-log", 1, 3, b'{"timestamp":"2026-03-02 00:00:00"}\n{"ti'), ("app-log", 1, 2, None)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    from rivulet.operators.telemetry import classify
    got = batch_account(classify(df.where(F.col("topic") != "app-log")), df.where(F.col("topic") == "app-log"))
    assert sorted(tuple(r) for r in got.collect()) == [("app-log", 1, 2, 3, 1, 1), ("nf-port-stats", 0, 2, 8, 0, 1)]


def test_a_batch_is_read_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # made-up records, one of each topic and one of a topic that is not loaded; no value, good and cut-off log lines
    rows = [("nf-port-stats", 0, 1, b"{oops"), ("nf-account-flows", 0, 1, None), ("nf-session-status", 0, 1, b"[]"), ("words", 0, 1, b"a b"),
            ("app-log", 0, 1, b'{"timestamp":"2026-03-02 00:00:00"}\n{"ti'), ("app-log", 0, 2, None), ("app-log", 0, 2, b"\n")]
    df = spark.createDataFrame([(*r, b"key") for r in rows], "topic string, partition int, offset long, value binary, key binary").withColumn("ts", F.current_timestamp())
    warehouse = str(tmp_path / "warehouse")
    warehouse_batch(warehouse)(df.mapInArrow(counted, df.schema), 0)
    assert read.value == len(rows)
    assert sorted(tuple(r) for r in load_account(spark, warehouse).collect()) == [
        ("app-log", 0, 3, 2, 1, 1), ("nf-account-flows", 0, 1, 1, 0, 0), ("nf-port-stats", 0, 1, 1, 0, 1), ("nf-session-status", 0, 1, 1, 0, 1)]
    assert [r["line"] for r in spark.read.parquet(f"{warehouse}/rejected_lines").collect()] == ['{"ti']

"""Per-batch work of the broker loaders: accepted rows reach the store,
rejected records reach the quarantine, and a replayed batch changes nothing."""

import datetime as dt
import json
import glob
import os

import pytest

from rivulet.streaming import monthly, warehouse
from rivulet.streaming.loaders import log_batch, monthly_table_writer, telemetry_batch
from rivulet.streaming.monthly import port_stats_batch
from rivulet.streaming.warehouse import warehouse_batch


def _records(spark, items):
    rows = [(t, 0, i, b"N1", v.encode("utf-8"), dt.datetime(2026, 3, 2)) for i, (t, v) in enumerate(items)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, "
                                       "ts timestamp")


def _port(tick, elems):
    return json.dumps({"msg_type": "5", "nfid": "N1", "type": "port_flow", "timetick": tick, "data": elems})


ELEM = {"port": "p", "port_speed": "1G", "fix_speed": "auto", **{c: 1 for c in [
    "recv_pkt", "recv_byte", "recv_drop_pkt", "recv_err_pkt", "recv_pps", "recv_bps",
    "send_pkt", "send_byte", "send_drop_pkt", "send_err_pkt", "send_pps", "send_bps"]}}


def test_port_stats_batch_to_monthly_table(spark, tmp_path):
    # made-up records: two good ones in different months, one cut off
    recs = _records(spark, [("nf-port-stats", _port(1772400000000, [ELEM, ELEM])),
                            ("nf-port-stats", _port(1769900000000, [ELEM])),
                            ("nf-port-stats", '{"msg_type":"5","data":[')])
    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")
    run = telemetry_batch("nf-port-stats", monthly_table_writer(table), quarantine)
    run(recs, 0)
    back = spark.read.parquet(table)
    assert back.count() == 3
    assert sorted(str(r["month"]) for r in back.select("month").distinct().collect()) == ["202601", "202603"]
    q = spark.read.parquet(quarantine).collect()
    assert [(r["offset"], r["reason"], r["batch_id"]) for r in q] == [(2, "bad_json", 0)]
    run_again = telemetry_batch("nf-port-stats", lambda rows, b: None, quarantine)
    run_again(recs, 0)
    assert spark.read.parquet(quarantine).count() == 1


def test_log_batch(spark, tmp_path):
    # made-up log records: two rows in one record, one cut-off row
    text = ('{"timestamp":"2026-03-02 00:25:18","level":"02","message":"a"}\n'
            '{"timestamp":"2026-03-02 00:26:00","level":"INFO","mes')
    recs = _records(spark, [("app-log", text)])
    table, quarantine = str(tmp_path / "logs"), str(tmp_path / "bad")
    log_batch(table, quarantine)(recs, 3)
    assert [(r["level"], r["message"]) for r in spark.read.parquet(table).collect()] == [("02", "a")]
    assert spark.read.parquet(quarantine).count() == 1
    assert os.path.isdir(os.path.join(quarantine, "batch_id=3"))


def test_bulk_batch_keeps_failures(spark, tmp_path):
    sent = str(tmp_path / "sent")
    os.makedirs(sent)

    def factory():
        class Client:
            # a made-up store that is down for every buffer
            def send(self, tuples):
                raise OSError("down")
        return Client()

    from rivulet.streaming.loaders import bulk_batch
    recs = _records(spark, [("nf-port-stats", _port(1772400000000, [ELEM, ELEM]))])
    failed, quarantine = str(tmp_path / "failed"), str(tmp_path / "q")
    bulk_batch(factory, failed, quarantine)(recs, 5)
    rows = spark.read.parquet(failed).collect()
    assert len(rows) == 2 and all(r["tuple"].startswith("('N1','port_flow','p'") for r in rows)


def test_word_hash_stream(spark, tmp_path):
    from rivulet.plans.topics import word_counts_to_hash
    from rivulet.streaming.loaders import start_word_hash

    log = str(tmp_path / "hash")
    os.makedirs(log)

    def factory():
        class Client:
            def hset(self, name, mapping):
                with open(os.path.join(log, f"{os.getpid()}-{id(mapping)}-{len(os.listdir(log))}.json"), "w") as f:
                    json.dump(mapping, f)
        return Client()

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    schema = spark.read.parquet(f"{base}/topic_records.parquet").schema
    stream = spark.readStream.schema(schema).option("pathGlobFilter", "topic_records.parquet").parquet(base)
    q = start_word_hash(stream, factory, str(tmp_path / "ck"))
    q.processAllAvailable()
    q.stop()
    state = {}
    for p in sorted(glob.glob(os.path.join(log, "*.json")), key=os.path.getmtime):
        state.update(json.load(open(p)))
    want = {r["field"]: r["value"] for r in word_counts_to_hash(spark, base).collect()}
    assert state == want


@pytest.mark.parametrize("work, module, name", [
    (port_stats_batch, monthly, "port_stats_rows"),
    (warehouse_batch, warehouse, "rejected"),
])
def test_records_of_one_large_file_are_kept_by_many_tasks(spark, tmp_path, monkeypatch, work, module, name):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")  # as in the batches of a stream
    session.conf.set("spark.sql.shuffle.partitions", "4")
    rows = session.range(0, 40, 1, 1).selectExpr(
        "'live' AS source", "'nf-port-stats' AS topic", "0 AS partition", "id AS offset",
        "binary('k') AS key", "binary('{}') AS value", "timestamp_seconds(id) AS ts")
    kept, real = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda parsed: kept.append((parsed.rdd.getNumPartitions(), parsed.columns)) or real(parsed))
    work(str(tmp_path))(rows, 0)
    assert kept[0][0] == 4 and not {"value", "text"} & set(kept[0][1])

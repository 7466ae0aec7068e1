"""Decoders, feed merging, projections, filters, labelled outputs and the
columnar bucket writer."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.parsing import filter_arity, filter_non_blank, label_outputs, pick_fields
from rivulet.sinks import write_bucketed_columnar
from rivulet.sources import BROKER_SCHEMA, decode_json_rows, decode_records, merge_feeds


def _records(spark, rows):
    return spark.createDataFrame([(*r, dt.datetime(2026, 3, 2)) for r in rows], BROKER_SCHEMA)


def test_decode_records_of_two_feeds(spark):
    # made-up records of two topics: null key, null value, empty value, non-ASCII text
    a = _records(spark, [("t1", 0, 0, None, "ärger".encode("utf-8")), ("t1", 0, 1, b"k", None)])
    b = _records(spark, [("t2", 1, 0, b"k2", b"")])
    got = sorted(tuple(r) for r in decode_records(merge_feeds(a, b)).collect())
    assert got == [("t1", 0, 0, None, "ärger"), ("t1", 0, 1, "k", None), ("t2", 1, 0, "k2", "")]


def test_json_rows_per_line(spark):
    # made-up topic values: two rows in one record, a blank line and a missing field
    recs = _records(spark, [("people", 0, 0, None, b'{"id":1,"name":"a","age":3}\n\n{"id":2,"name":"b"}')])
    schema = T.StructType([T.StructField("id", T.ByteType()), T.StructField("name", T.StringType()),
                           T.StructField("age", T.ByteType())])
    got = [tuple(r["row"]) for r in decode_json_rows(recs, schema).collect()]
    assert got == [(1, "a", 3), (2, "b", None)]


def test_positions_arity_and_blanks(spark):
    lines = spark.createDataFrame([("a b c",), ("a  b",), ("x y",), ("",), ("\t",), (None,)], "line string")
    assert [r["line"] for r in filter_arity(lines, "line", " ", 3).collect()] == ["a b c", "a  b"]
    assert sorted(r["line"] for r in filter_non_blank(lines, "line").collect()) == ["a  b", "a b c", "x y"]
    got = pick_fields(lines.where("line = 'a b c'"), "line", " ", {"first": 0, "third": 2}).first()
    assert (got["first"], got["third"]) == ("a", "c")


def test_label_outputs(spark):
    rewards = spark.createDataFrame([("ann", 5)], "name string, total int")
    others = spark.createDataFrame([("bo", 1)], "name string, total int")
    out = label_outputs({"rewards": rewards, "others": others},
                        {"rewards": F.concat(F.col("name"), F.lit("->"), F.col("total"))})
    assert sorted(tuple(r) for r in out.collect()) == [("others", "bo,1"), ("rewards", "ann->5")]


def test_columnar_buckets(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, "2026-03-02"), ("b", 2, "2026-03-03")], "word string, n int, day string")
    write_bucketed_columnar(df, str(tmp_path / "p"), F.col("day"))
    write_bucketed_columnar(df, str(tmp_path / "o"), F.col("day"), fmt="orc")
    for sub, fmt in [("p", "parquet"), ("o", "orc")]:
        back = spark.read.format(fmt).load(str(tmp_path / sub))
        assert sorted((r["word"], r["n"], str(r["bucket"])) for r in back.collect()) == [
            ("a", 1, "2026-03-02"), ("b", 2, "2026-03-03")]

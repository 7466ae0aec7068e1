"""Scalar expressions: Java split rules, blank tests, tick conversion and
SQL tuple rendering."""

import datetime as dt

from pyspark.sql import functions as F

from rivulet.functions.render import values_tuple
from rivulet.functions.text import is_blank, is_decimal_text, is_int_text, java_split
from rivulet.functions.time import format_millis, tick_to_time


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_java_split_cases(spark):
    x = F.col("x")
    assert one(spark, java_split(x, ","), "a,,b,,") == ["a", "", "b"]
    assert one(spark, java_split(x, ","), ",a") == ["", "a"]
    assert one(spark, java_split(x, ","), "") == [""]
    assert one(spark, java_split(x, ","), ",,") == []
    assert one(spark, java_split(x, ","), None) is None
    assert one(spark, java_split(x, " "), "a  b ") == ["a", "", "b"]
    assert one(spark, java_split(x, " "), "   ") == []
    # a tab is not a separator, and a dot is literal
    assert one(spark, java_split(x, " "), "a\tb c") == ["a\tb", "c"]
    assert one(spark, java_split(x, "."), "a.b") == ["a", "b"]


def test_blank_and_number_text(spark):
    x = F.col("x")
    for v, want in [(None, True), ("", True), (" ", True), ("\t", True), ("x", False), (" x ", False)]:
        assert one(spark, is_blank(x), v) is want
    for v, want in [("12", True), ("-3", True), ("+3", False), (" 3", False), ("3.0", False),
                    ("99999999999999999999", False), ("", False), (None, False)]:
        assert one(spark, is_int_text(x), v) is want
    for v, want in [("12", True), ("-3.5", True), (".5", True), ("1e5", False), ("n/a", False), ("12k", False)]:
        assert one(spark, is_decimal_text(x), v) is want


def test_tick_to_time(spark):
    x = F.col("x")
    assert one(spark, tick_to_time(x), "1700000000123") == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert one(spark, tick_to_time(x), "") == dt.datetime(1979, 1, 1)
    assert one(spark, tick_to_time(x), None) == dt.datetime(1979, 1, 1)
    assert one(spark, tick_to_time(x), " 1700000000123 ") is None
    assert one(spark, tick_to_time(x, trim=True), " 1700000000123 ") == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert one(spark, tick_to_time(x), "17:29") is None


def test_format_millis(spark):
    ts = F.timestamp_millis(F.col("x").cast("bigint"))
    assert one(spark, format_millis(ts), "1511658000123") == "2017-11-26 01:00:00 123"


def test_values_tuple_escapes_and_nulls(spark):
    df = spark.createDataFrame([("it's", "a\\b", None, 7, None, dt.datetime(2026, 3, 2, 1, 2, 3))],
                               "s string, b string, n string, c bigint, d bigint, t timestamp")
    r = df.select(values_tuple(df).alias("r")).first()["r"]
    assert r == "('it\\'s','a\\\\b',NULL,7,NULL,'2026-03-02 01:02:03')"

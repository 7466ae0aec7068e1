"""Broker records: reading topics and decoding keys and values.

Decoding is kept apart from transport, so the decoders run on any DataFrame
with the broker record columns (``topic, partition, offset, key, value``),
whether it comes from a live topic, a replay table or a test."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.text import is_one_json

# Columns of a broker record as the jobs receive it; ``ts`` is the broker's
# append time.
BROKER_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("ts", T.TimestampType()),
])


def read_topics(spark: SparkSession, servers: str, topics: Iterable[str], start: str = "earliest") -> DataFrame:
    """Subscribe to several topics as one stream.  Where the query has no
    checkpoint yet it starts at ``start``; afterwards it resumes from its own
    checkpoint, not from consumer-group offsets.  Needs Spark's Kafka
    connector on the class path."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", start)
        .load()
    )
    return raw.select("topic", "partition", "offset", "key", "value", F.col("timestamp").alias("ts"))


def select_topics(records: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Records of the given topics (a pushed-down filter on a table)."""
    return records.where(F.col("topic").isin(*list(topics)))


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Several feeds as one (``UNION ALL`` by column name)."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text; null stays null, empty bytes give
    the empty string."""
    return records.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def decode_json_records(records: DataFrame) -> DataFrame:
    """Values parsed as JSON of any shape into a ``variant`` column, keys as
    text.  Adds ``parsed``: false when a non-empty value is not JSON (such a
    record belongs in quarantine).  A null or empty value gives a null
    variant; the text ``null`` gives a JSON null."""
    text = F.col("value").cast("string")
    empty = text.isNull() | (text == F.lit(""))
    doc = F.when(~empty & is_one_json(text), F.try_parse_json(text))
    return records.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"),
        doc.alias("value"),
        (empty | doc.isNotNull()).alias("parsed"),
    )


def decode_json_rows(records: DataFrame, schema: T.StructType, column: str = "value") -> DataFrame:
    """A topic carrying one JSON object per line: split each record on
    newlines, drop blank lines and parse each line with ``schema``.  A line
    that is not one JSON document gives a null row."""
    lines = records.select(
        "*", F.explode(F.split(F.col(column).cast("string"), "\n", -1)).alias("__line")
    ).where(~F.col("__line").rlike(r"^\s*\z"))
    return lines.select("*", F.when(is_one_json(F.col("__line")), F.from_json("__line", schema)).alias("row")).drop("__line")

"""Broker topics as feeds: decoding, relaying and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.render import render_pair
from rivulet.operators.parsing import fields
from rivulet.operators.running import running_count, time_block
from rivulet.operators.telemetry import TELEMETRY_TOPICS
from rivulet.sources.broker import decode_json_records, decode_records, select_topics
from rivulet.plans.sqltext import jsplit as _jsplit, ts as _ts
from rivulet.sources.tables import read_table

WORDS_TOPIC = "words"


def topic_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "topic_records")


def topic_record_decode(spark: SparkSession, base: str) -> DataFrame:
    """All records of all topics as one feed, keys and values as text."""
    return decode_records(topic_records(spark, base))


def topic_json_decode(spark: SparkSession, base: str) -> DataFrame:
    """Telemetry values as schemaless JSON (``variant``); values that are not
    JSON are left out (see ``json_quarantine``)."""
    d = decode_json_records(select_topics(topic_records(spark, base), TELEMETRY_TOPICS))
    return d.where(F.col("parsed")).select("topic", "partition", "offset", "key", "value")


def json_quarantine(records: DataFrame) -> DataFrame:
    """Records whose value does not parse as JSON."""
    d = decode_json_records(select_topics(records, TELEMETRY_TOPICS))
    return d.where(~F.col("parsed")).select("topic", "partition", "offset")


def topic_relay(spark: SparkSession, base: str) -> DataFrame:
    """The records a relay writes: each ``words`` value as text, no key."""
    r = select_topics(topic_records(spark, base), [WORDS_TOPIC])
    return r.select(F.col("value").cast("string").alias("value"))


def word_tokens(records: DataFrame) -> DataFrame:
    """One row per comma-separated token of the ``words`` topic, with the
    record's arrival position and the token's position ``pos``."""
    r = select_topics(records, [WORDS_TOPIC])
    return r.select("ts", "partition", "offset",
                    F.posexplode(fields(F.col("value").cast("string"), ",")).alias("pos", "word"))


def topic_word_running_counts(records: DataFrame) -> DataFrame:
    """Running count per word in arrival order (``ts``, partition, offset)."""
    t = word_tokens(records)
    return running_count(t, ["word"], ["ts", "partition", "offset", "pos"], time_block("ts", 60), out="count")


def topic_word_counts_to_day_files(spark: SparkSession, base: str) -> DataFrame:
    """The lines the day-folder writer emits: ``(word,count)`` per token,
    bucketed by the record's day."""
    d = topic_word_running_counts(topic_records(spark, base))
    return d.select(F.date_format("ts", "yyyy-MM-dd").alias("bucket"),
                    render_pair(F.col("word"), F.col("count")).alias("line"))


def word_counts_to_hash(spark: SparkSession, base: str) -> DataFrame:
    """Final content of the word-count hash: total count per word as text."""
    t = word_tokens(topic_records(spark, base))
    g = t.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return g.select(F.col("word").alias("field"), F.col("n").cast("string").alias("value"))


# ---- reference SQL (DuckDB) ----

TOPIC_RECORD_DECODE_SQL = """
SELECT topic, partition, "offset", decode(key) AS key, decode(value) AS value FROM topic_records"""

TOPIC_RELAY_SQL = "SELECT decode(value) AS value FROM topic_records WHERE topic = 'words'"

_WORD_TOKENS = f"""
recs AS (SELECT {_ts('ts')} AS t, partition, "offset", {_jsplit('decode(value)', ',')} AS f
         FROM topic_records WHERE topic = 'words'),
tokens AS (SELECT t, partition, "offset", UNNEST(range(len(f))) AS pos, UNNEST(f) AS word FROM recs)"""

TOPIC_WORD_COUNTS_TO_DAY_FILES_SQL = f"""
WITH {_WORD_TOKENS}
SELECT strftime(t, '%Y-%m-%d') AS bucket,
  '(' || word || ',' || count(*) OVER (PARTITION BY word ORDER BY t, partition, "offset", pos
                                       ROWS UNBOUNDED PRECEDING) || ')' AS line
FROM tokens"""

WORD_COUNTS_TO_HASH_SQL = f"""
WITH {_WORD_TOKENS}
SELECT word AS field, CAST(count(*) AS VARCHAR) AS value FROM tokens GROUP BY word"""

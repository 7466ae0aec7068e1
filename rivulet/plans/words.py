"""Word counts and keyword matching over free-text lines.

Tokens come from splitting a line on the single space with Java split rules:
leading and inner empty tokens are kept, trailing ones dropped, a line of
only spaces gives none, the empty line one empty token, a null line none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.parsing import fields, guard, tokenize
from rivulet.operators.rules import match_current_rule
from rivulet.operators.running import id_block, prefix_scan, prefix_scans, running_count, time_block
from rivulet.plans.sqltext import jsplit as _jsplit, ts as _ts
from rivulet.sources.tables import read_table

FORBIDDEN_TOKEN = "aaa"

# The keyword in force is one timeline with no key: one task per block, so
# blocks are short.
GLOBAL_BLOCK_SECONDS = 10


def text_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "text_lines")


def text_line_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Lines as they are: id, source and text, nothing parsed."""
    return text_lines(spark, base).select("line_id", "source", "line")


def running_word_counts(tokens: DataFrame) -> DataFrame:
    """Running count per word in line order, then position."""
    return running_count(tokens, ["word"], ["line_id", "pos"], id_block("line_id"), out="count")


def word_running_counts(spark: SparkSession, base: str) -> DataFrame:
    """The updated count of every token's word as the token arrives."""
    t = tokenize(text_lines(spark, base), "line", " ", keep=["line_id"])
    return running_word_counts(t).select("line_id", "pos", "word", "count")


def word_final_counts(spark: SparkSession, base: str) -> DataFrame:
    """Total count per word."""
    t = tokenize(text_lines(spark, base), "line", " ", keep=["line_id"])
    return t.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def _forbidden(line_col: str = "line"):
    return F.coalesce(F.array_contains(fields(line_col, " "), FORBIDDEN_TOKEN), F.lit(False))


def guarded_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running word counts of lines that pass the gate; a line holding the
    token ``aaa`` is quarantined whole."""
    lines = guard(text_lines(spark, base), _forbidden(), on_error="drop")
    t = tokenize(lines, "line", " ", keep=["line_id"])
    return running_word_counts(t).select("line_id", "pos", "word", "count")


def guard_quarantine(lines: DataFrame) -> DataFrame:
    """Lines stopped by the gate, with id and text."""
    return guard(lines, _forbidden(), on_error="flag").where(F.col("forbidden")).select("line_id", "line")


def word_counts_with_expiry(spark: SparkSession, base: str, expiry_seconds: int = 1) -> DataFrame:
    """Running word counts whose state expires ``expiry_seconds`` after the
    word was last seen: the count starts again at 1 when the previous token
    of the word arrived that long ago or longer.

    Tokens are first counted per word and arrival instant; the restart points
    and the count carried into each instant are found over those instants
    with block-wise scans; the position inside an instant is a row number
    bounded by the instant's tokens."""
    t = tokenize(text_lines(spark, base), "line", " ", keep=["line_id", "arrived_at"])
    inst = t.groupBy("word", "arrived_at").agg(F.count(F.lit(1)).alias("c"))
    block = time_block("arrived_at", 86400)
    packed = F.struct(F.col("arrived_at").alias("t"))
    inst = prefix_scans(inst, ["word"], ["arrived_at"], block, [
        ("__prev", packed, "max", False),
        ("__before", F.col("c"), "sum", False),
    ])
    gap = F.unix_micros("arrived_at") - F.unix_micros(F.col("__prev.t"))
    inst = inst.withColumn("__restart", F.col("__prev").isNull() | (gap >= F.lit(expiry_seconds * 1_000_000)))
    inst = inst.withColumn("__before", F.coalesce(F.col("__before"), F.lit(0)))
    inst = prefix_scan(inst, ["word"], ["arrived_at"], block,
                       F.when(F.col("__restart"), F.col("__before")), "max", "__seg_start")
    inst = inst.select("word", "arrived_at", (F.col("__before") - F.col("__seg_start")).alias("__base"))
    w = Window.partitionBy("word", "arrived_at").orderBy("line_id", "pos")
    d = t.join(inst, ["word", "arrived_at"]).withColumn("count", F.col("__base") + F.row_number().over(w))
    return d.select("line_id", "pos", "word", F.col("count").cast("bigint").alias("count"))


def keyword_rule_matches(spark: SparkSession, base: str) -> DataFrame:
    """Each line against the keyword in force when it arrives."""
    lines = text_lines(spark, base)
    rules = read_table(spark, base, "keyword_rules")
    d = match_current_rule(lines, rules, "line", "arrived_at", "line_id", "line", "arrived_at", "rule_id",
                           block_seconds=GLOBAL_BLOCK_SECONDS)
    return d.select("line_id", "rule", "matched")


# ---- reference SQL (DuckDB) ----

_TOKENS = f"""
lines AS (SELECT line_id, {_ts('arrived_at')} AS arrival, line, {_jsplit('line', ' ')} AS f FROM text_lines),
tokens AS (SELECT line_id, arrival, CAST(UNNEST(range(len(f))) AS INTEGER) AS pos, UNNEST(f) AS word FROM lines)"""

TEXT_LINE_INGEST_SQL = "SELECT line_id, source, line FROM text_lines"

WORD_RUNNING_COUNTS_SQL = f"""
WITH {_TOKENS}
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS count
FROM tokens"""

WORD_FINAL_COUNTS_SQL = f"""
WITH {_TOKENS}
SELECT word, count(*) AS count FROM tokens GROUP BY word"""

GUARDED_WORD_COUNTS_SQL = f"""
WITH {_TOKENS}
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS count
FROM tokens WHERE line_id NOT IN (SELECT line_id FROM lines WHERE coalesce(list_contains(f, 'aaa'), false))"""

WORD_COUNTS_WITH_EXPIRY_SQL = f"""
WITH {_TOKENS},
g AS (SELECT *, CASE WHEN lag(arrival) OVER w IS NULL
                       OR epoch_us(arrival) - epoch_us(lag(arrival) OVER w) >= 1000000 THEN 1 ELSE 0 END AS restart
      FROM tokens WINDOW w AS (PARTITION BY word ORDER BY arrival, line_id, pos)),
s AS (SELECT *, sum(restart) OVER (PARTITION BY word ORDER BY arrival, line_id, pos ROWS UNBOUNDED PRECEDING) AS seg
      FROM g)
SELECT line_id, pos, word, row_number() OVER (PARTITION BY word, seg ORDER BY arrival, line_id, pos) AS count FROM s"""

KEYWORD_RULE_MATCHES_SQL = f"""
WITH l AS (SELECT line_id, {_ts('arrived_at')} AS arrival, line FROM text_lines),
r AS (SELECT rule_id, {_ts('arrived_at')} AS arrival, line AS rule FROM keyword_rules),
j AS (SELECT l.line_id, l.line, r.rule FROM l LEFT JOIN r ON r.arrival <= l.arrival
      QUALIFY row_number() OVER (PARTITION BY l.line_id ORDER BY r.arrival DESC NULLS LAST, r.rule_id DESC NULLS LAST) = 1)
SELECT line_id, rule, coalesce(contains(line, rule), false) AS matched FROM j"""

"""One ledger of the lines that the feed jobs reject or hold back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import is_decimal_text, is_int_text
from rivulet.operators.parsing import field, fields, with_parsed
from rivulet.plans.sqltext import isdec as _isdec, isint as _isint, jsplit as _jsplit
from rivulet.plans.words import FORBIDDEN_TOKEN
from rivulet.sources.tables import read_table


def too_few_or_bad(f: Column, need: int) -> Column:
    """``too_few_fields``, or ``bad_number`` for the last needed field."""
    return F.when(F.size(f) < need, "too_few_fields").when(~is_decimal_text(field(f, need - 1)), "bad_number")


def bad_reading(f: Column) -> Column:
    return F.when((F.size(f) == 3) & ~(is_int_text(field(f, 1)) & is_int_text(field(f, 2))), "bad_number")


#: Feed, table, id column, separator, and the reason to hold a line with the
#: given fields back (null for a line that its job takes).
FEEDS = [
    ("clicks", "ad_click_lines", "line_id", ",", lambda f: F.when(F.size(f) < 2, "too_few_fields")),
    ("readings", "reading_lines", "line_id", " ", bad_reading),
    ("sales", "sale_feed", "line_id", " ", lambda f: too_few_or_bad(f, 4)),
    ("rules", "threshold_rules", "rule_id", " ", lambda f: too_few_or_bad(f, 2)),
    ("text", "text_lines", "line_id", " ", lambda f: F.when(F.array_contains(f, FORBIDDEN_TOKEN), "forbidden_token")),
]


def feed_reject_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Every line that the click, reading, sales, rule or text job rejects or
    holds back, unchanged and with the reason."""
    parts = []
    for feed, table, key, separator, reason in FEEDS:
        d = with_parsed(read_table(spark, base, table).where(F.col("line").isNotNull()), "fields", fields("line", separator))
        parts.append(d.select(F.lit(feed).alias("feed"), F.col(key).alias("line_id"), reason(F.col("fields")).alias("reason"), "line")
                     .where(F.col("reason").isNotNull()))
    return reduce(DataFrame.union, parts)


# ---- reference SQL (DuckDB) ----


def _held(feed: str, table: str, key: str, separator: str, reason: str) -> str:
    return f"""SELECT '{feed}' AS feed, {key} AS line_id, {reason} AS reason, line
  FROM (SELECT *, {_jsplit('line', separator)} AS f FROM {table} WHERE line IS NOT NULL) WHERE reason IS NOT NULL"""


FEED_REJECT_LEDGER_SQL = " UNION ALL ".join([
    _held("clicks", "ad_click_lines", "line_id", ",", "CASE WHEN len(f) < 2 THEN 'too_few_fields' END"),
    _held("readings", "reading_lines", "line_id", " ",
          f"CASE WHEN len(f) = 3 AND NOT ({_isint('f[2]')} AND {_isint('f[3]')}) THEN 'bad_number' END"),
    _held("sales", "sale_feed", "line_id", " ",
          f"CASE WHEN len(f) < 4 THEN 'too_few_fields' WHEN NOT {_isdec('f[4]')} THEN 'bad_number' END"),
    _held("rules", "threshold_rules", "rule_id", " ",
          f"CASE WHEN len(f) < 2 THEN 'too_few_fields' WHEN NOT {_isdec('f[2]')} THEN 'bad_number' END"),
    _held("text", "text_lines", "line_id", " ", "CASE WHEN list_contains(f, 'aaa') THEN 'forbidden_token' END"),
])

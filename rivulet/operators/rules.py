"""Events judged against rules that change over time, and lookups.

A rule stream is an append-only table of versions.  The rule in force for an
event is the version with the greatest ``(time, id)`` not after the event
(a left as-of join).  ``asof_latest`` computes it without a join: rules and
events are put on one timeline, rules before events at equal time, and a
running maximum of the packed rule version is carried along the timeline
with the block-wise prefix scan.  This neither broadcasts the rules nor pairs
events with every version, and a hot key is split over time blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import literal_contains
from rivulet.operators.running import prefix_scan, time_block

_T = "__asof_t"
_KIND = "__asof_kind"
_ID = "__asof_id"
_RULE = "__asof_rule"


def asof_latest(
    events: DataFrame,
    rules: DataFrame,
    keys: Sequence[str],
    event_time: str,
    event_id: str,
    rule_time: str,
    rule_id: str,
    payload: Mapping[str, Column],
    block_seconds: int = 3600,
    out: str = "rule",
) -> DataFrame:
    """Add struct column ``out`` to every event: the payload of the rule with
    the same ``keys`` and the greatest ``(rule_time, rule_id)`` with
    ``rule_time <= event_time`` (a rule at the same instant applies), or null
    before the first rule.  ``out`` also holds ``at`` and ``id`` of the rule."""
    packed = F.struct(F.col(rule_time).alias("at"), F.col(rule_id).alias("id"),
                      *[c.alias(n) for n, c in payload.items()])
    r = rules.select(*keys, F.col(rule_time).alias(_T), F.lit(0).alias(_KIND),
                     F.col(rule_id).cast("bigint").alias(_ID), packed.alias(_RULE))
    e = events.withColumn(_T, F.col(event_time)).withColumn(_KIND, F.lit(1)) \
        .withColumn(_ID, F.col(event_id).cast("bigint"))
    timeline = e.unionByName(r, allowMissingColumns=True)
    scanned = prefix_scan(timeline, keys, [_T, _KIND, _ID], time_block(_T, block_seconds),
                          F.col(_RULE), "max", out)
    return scanned.where(F.col(_KIND) == 1).drop(_T, _KIND, _ID, _RULE)


def match_current_rule(lines: DataFrame, rules: DataFrame, text: str, at: str, line_id: str,
                       rule_text: str, rule_at: str, rule_id: str, block_seconds: int = 3600) -> DataFrame:
    """Each line against the single global keyword in force when it arrives.
    Adds ``rule`` (the keyword, null before the first) and ``matched``
    (literal, case-sensitive containment; false for a null line or rule)."""
    d = asof_latest(lines, rules, [], at, line_id, rule_at, rule_id, {"text": F.col(rule_text)},
                    block_seconds, out="__rule")
    return d.withColumn("rule", F.col("__rule.text")) \
        .withColumn("matched", literal_contains(F.col(text), F.col("rule"))).drop("__rule")


def threshold_status(total: Column, threshold: Column) -> Column:
    """``reward`` for a total above the threshold, else ``short``; ``no_rule``
    without a threshold."""
    return F.when(threshold.isNull(), "no_rule").when(total > threshold, "reward").otherwise("short")


def check_running_threshold(sales: DataFrame, rules: DataFrame, rule_key: str, total: str, at: str,
                            sale_id: str, rule_at: str, rule_id: str, threshold: str,
                            block_seconds: int = 3600) -> DataFrame:
    """Judge a running total against the threshold of ``rule_key`` in force
    when the sale arrives: ``reward`` when the total exceeds it, ``short``
    with ``shortfall = threshold - total`` otherwise, ``no_rule`` without one.
    ``sales`` must already carry the running ``total``."""
    d = asof_latest(sales, rules, [rule_key], at, sale_id, rule_at, rule_id,
                    {"threshold": F.col(threshold)}, block_seconds, out="__rule")
    th = F.col("__rule.threshold")
    return (d.withColumn("threshold", th).withColumn("status", threshold_status(F.col(total), th))
            .withColumn("shortfall", F.when(F.col("status") == "short", th - F.col(total)))
            .drop("__rule"))


def latest_versions(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The latest version of each key: the row with the greatest ``order``
    tuple, as ``(keys, columns)``.  Partial aggregation runs before the
    shuffle, so a hot key costs one row per task."""
    best = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(c) for c in order]))
    g = df.groupBy(*keys).agg(best.alias("__v"))
    return g.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in columns])


def lookup(df: DataFrame, dim: DataFrame, key: str, dim_key: str, column: str, out: str) -> DataFrame:
    """Fetch one column of a keyed dimension for each row; null on a miss or
    a null key.  A left join: adaptive execution broadcasts the dimension
    when it is small and splits skewed keys of the big side otherwise."""
    right = dim.select(F.col(dim_key).alias("__lk"), F.col(column).alias(out))
    return df.join(right, df[key] == right["__lk"], "left").drop("__lk")

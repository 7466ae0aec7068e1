"""Streams judged against rule tables that change over time.

Rules arrive as an append-only table of versions (a folder other jobs add
files to).  Each micro-batch of events re-reads it and applies the same
as-of operator as the table jobs, so a rule update emits nothing by itself
and never re-judges earlier events; an event sees every rule that arrived
before or with it, as long as the rule's file landed before the event's
batch ran.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.rules import check_running_threshold, match_current_rule
from rivulet.plans.sales import MONEY, parse_rules, parse_sales
from rivulet.streaming.stateful import running_total_stream


def sales_with_totals_stream(feed: DataFrame) -> DataFrame:
    """Accepted sale lines (a stream) with each employee name's running total
    as state, in arrival order."""
    sales = parse_sales(feed).where(F.col("accepted")).drop("accepted")
    return running_total_stream(sales, "employee_name", "sale", ["arrived_at", "line_id"])


def judge_sales_batch(spark: SparkSession, rules_path: str, out_path: str) -> Callable[[DataFrame, int], None]:
    """Per batch of sales with totals: read the rule table as it is now,
    judge each sale against the threshold in force at its arrival and append
    the verdicts (the batch's folder is overwritten on a replay)."""

    def run(batch: DataFrame, batch_id: int) -> None:
        rules = parse_rules(spark.read.parquet(rules_path)).where(F.col("accepted")).drop("accepted")
        d = check_running_threshold(batch, rules, "department", "total", "arrived_at", "line_id",
                                    "arrived_at", "rule_id", "threshold", block_seconds=86400)
        d = d.select("line_id", "employee_id", "employee_name", "department", "sale", "total",
                     F.col("threshold").cast(MONEY).alias("threshold"), "status",
                     F.col("shortfall").cast(MONEY).alias("shortfall"))
        d.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return run


def match_keywords_batch(spark: SparkSession, rules_path: str, out_path: str) -> Callable[[DataFrame, int], None]:
    """Per batch of text lines: read the keyword table as it is now and match
    each line against the keyword in force at its arrival."""

    def run(batch: DataFrame, batch_id: int) -> None:
        rules = spark.read.parquet(rules_path)
        d = match_current_rule(batch, rules, "line", "arrived_at", "line_id", "line", "arrived_at", "rule_id",
                               block_seconds=10)
        d.select("line_id", "rule", "matched").write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return run

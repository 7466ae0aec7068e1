"""Sales judged against reward thresholds that change over time.

A sale line is ``employee_id employee_name department sale``; a rule line is
``department threshold``.  Totals run per employee name (namesakes share
one) in order of arrival; the threshold in force is the department's latest
rule not after the sale.  Money is ``decimal(18,2)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import is_decimal_text
from rivulet.operators.parsing import field, fields, with_parsed
from rivulet.operators.rules import check_running_threshold
from rivulet.operators.running import prefix_scan, time_block
from rivulet.plans.sqltext import isdec as _isdec, jsplit as _jsplit, ts as _ts
from rivulet.sources.tables import read_table

MONEY = "decimal(18,2)"


def parse_sales(feed: DataFrame) -> DataFrame:
    """Sale lines with ``accepted`` (four fields or more, decimal sale) and fields."""
    d = with_parsed(feed, "__f", fields("line", " "))
    sale_text = field(F.col("__f"), 3)
    ok = (F.size("__f") >= 4) & is_decimal_text(sale_text) & sale_text.try_cast(MONEY).isNotNull()
    return d.select("line_id", "arrived_at", F.coalesce(ok, F.lit(False)).alias("accepted"),
                    field(F.col("__f"), 0).alias("employee_id"), field(F.col("__f"), 1).alias("employee_name"),
                    field(F.col("__f"), 2).alias("department"), sale_text.try_cast(MONEY).alias("sale"))


def parse_rules(rules: DataFrame) -> DataFrame:
    """Rule lines with ``accepted`` (two fields or more, decimal threshold)."""
    d = with_parsed(rules, "__f", fields("line", " "))
    th = field(F.col("__f"), 1)
    ok = (F.size("__f") >= 2) & is_decimal_text(th) & th.try_cast(MONEY).isNotNull()
    return d.select("rule_id", "arrived_at", F.coalesce(ok, F.lit(False)).alias("accepted"),
                    field(F.col("__f"), 0).alias("department"), th.try_cast(MONEY).alias("threshold"))


def sales_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rejected sale and rule lines."""
    s = parse_sales(read_table(spark, base, "sale_feed")).where(~F.col("accepted"))
    r = parse_rules(read_table(spark, base, "threshold_rules")).where(~F.col("accepted"))
    return s.select(F.lit("sale").alias("input"), F.col("line_id").alias("id")).unionByName(
        r.select(F.lit("rule").alias("input"), F.col("rule_id").alias("id")))


def sales_threshold_rewards(spark: SparkSession, base: str) -> DataFrame:
    """Each accepted sale with the employee's running total, the department
    threshold in force and the verdict (``reward``, ``short`` or ``no_rule``)."""
    sales = parse_sales(read_table(spark, base, "sale_feed")).where(F.col("accepted")).drop("accepted")
    rules = parse_rules(read_table(spark, base, "threshold_rules")).where(F.col("accepted")).drop("accepted")
    order = ["arrived_at", "line_id"]
    sales = prefix_scan(sales, ["employee_name"], order, time_block("arrived_at", 86400),
                        F.col("sale"), "sum", "total")
    sales = sales.withColumn("total", F.col("total").cast(MONEY))
    d = check_running_threshold(sales, rules, "department", "total", "arrived_at", "line_id",
                                "arrived_at", "rule_id", "threshold", block_seconds=86400)
    return d.select("line_id", "employee_id", "employee_name", "department", "sale", "total",
                    F.col("threshold").cast(MONEY).alias("threshold"), "status",
                    F.col("shortfall").cast(MONEY).alias("shortfall"))


# ---- reference SQL (DuckDB) ----

SALES_THRESHOLD_REWARDS_SQL = f"""
WITH s AS (
  SELECT line_id, {_ts('arrived_at')} AS arrival, f[1] AS employee_id, f[2] AS employee_name, f[3] AS department,
    CAST(f[4] AS DECIMAL(18,2)) AS sale
  FROM (SELECT *, {_jsplit('line', ' ')} AS f FROM sale_feed) WHERE len(f) >= 4 AND {_isdec('f[4]')}
),
r AS (
  SELECT rule_id, {_ts('arrived_at')} AS arrival, f[1] AS department, CAST(f[2] AS DECIMAL(18,2)) AS threshold
  FROM (SELECT *, {_jsplit('line', ' ')} AS f FROM threshold_rules) WHERE len(f) >= 2 AND {_isdec('f[2]')}
),
t AS (SELECT *, CAST(sum(sale) OVER (PARTITION BY employee_name ORDER BY arrival, line_id ROWS UNBOUNDED PRECEDING)
        AS DECIMAL(18,2)) AS total FROM s),
j AS (SELECT t.*, r.threshold FROM t LEFT JOIN r ON r.department = t.department AND r.arrival <= t.arrival
      QUALIFY row_number() OVER (PARTITION BY t.line_id ORDER BY r.arrival DESC NULLS LAST, r.rule_id DESC NULLS LAST) = 1)
SELECT line_id, employee_id, employee_name, department, sale, total, threshold,
  CASE WHEN threshold IS NULL THEN 'no_rule' WHEN total > threshold THEN 'reward' ELSE 'short' END AS status,
  CASE WHEN threshold IS NOT NULL AND total <= threshold THEN CAST(threshold - total AS DECIMAL(18,2)) END AS shortfall
FROM j"""


def _sale_line(d: DataFrame) -> DataFrame:
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in
            ["line_id", "employee_name", "status", "total", "threshold", "shortfall"]]
    return d.select(F.when(F.col("status") == "reward", "rewards").otherwise("others").alias("channel"),
                    F.concat_ws(",", *text).alias("line"))


def sales_labelled_outputs(spark: SparkSession, base: str) -> DataFrame:
    """The two outputs of the sales job as labelled text lines: ``rewards``
    for sales above the threshold, ``others`` for the rest; each line is
    ``line_id,employee_name,status,total,threshold,shortfall``."""
    return _sale_line(sales_threshold_rewards(spark, base))


SALES_LABELLED_OUTPUTS_SQL = f"""
WITH v AS ({SALES_THRESHOLD_REWARDS_SQL})
SELECT CASE WHEN status = 'reward' THEN 'rewards' ELSE 'others' END AS channel,
  concat_ws(',', CAST(line_id AS VARCHAR), employee_name, status, CAST(total AS VARCHAR),
            coalesce(CAST(threshold AS VARCHAR), ''), coalesce(CAST(shortfall AS VARCHAR), '')) AS line
FROM v"""

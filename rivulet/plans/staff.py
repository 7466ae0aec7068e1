"""Staff records per department: running mean salary, recent names, name
to salary maps and final totals.

A staff line is ``department name salary``, single-space separated.  Empty
and whitespace-only lines (tabs included) are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import is_blank, is_decimal_text, is_int32_text
from rivulet.operators.parsing import field, fields, with_parsed
from rivulet.operators.running import id_block, prefix_scans
from rivulet.operators.snapshots import member_versions, numbered, snapshot
from rivulet.plans.sqltext import blank as _blank, isdec as _isdec, isint as _isint, jsplit as _jsplit
from rivulet.sources.tables import read_table


def staff_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "staff_lines")


def split_staff(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their fields: ``line_id, n, department, name,
    salary_text``."""
    d = with_parsed(lines.where(~is_blank(F.col("line"))), "__f", fields("line", " "))
    return d.select("line_id", F.size("__f").alias("n"), field(F.col("__f"), 0).alias("department"),
                    field(F.col("__f"), 1).alias("name"), field(F.col("__f"), 2).alias("salary_text"))


def names_seen(lines: DataFrame) -> DataFrame:
    """Lines with at least a department and a name."""
    return split_staff(lines).where(F.col("n") >= 2).select("line_id", "department", "name")


def integer_salaries(lines: DataFrame) -> DataFrame:
    """Lines with a 32-bit integer salary."""
    d = split_staff(lines).where((F.col("n") >= 3) & is_int32_text(F.col("salary_text")))
    return d.select("line_id", "department", "name", F.col("salary_text").cast("int").alias("salary"))


def decimal_salaries(lines: DataFrame) -> DataFrame:
    """Lines with a decimal salary: ``salary`` as an exact decimal where it has
    at most 18 digits before and 10 after the point, else ``wide_salary`` in
    double precision, so that no number is too long to count."""
    d = split_staff(lines).where((F.col("n") >= 3) & is_decimal_text(F.col("salary_text")))
    text = F.col("salary_text")
    fits = text.rlike(r"^[+-]?0*[0-9]{0,18}(\.[0-9]{0,10}0*)?\z")
    return d.select("line_id", "department", "name", F.when(fits, text.try_cast("decimal(38,10)")).alias("salary"),
                    F.when(~fits, text.try_cast("double")).alias("wide_salary"))


def department_running_mean_salary(spark: SparkSession, base: str) -> DataFrame:
    """Mean salary per department over all accepted lines so far."""
    s = decimal_salaries(staff_lines(spark, base))
    d = prefix_scans(s, ["department"], ["line_id"], id_block("line_id"), [
        ("total", F.col("salary"), "sum", True), ("wide_total", F.col("wide_salary"), "sum", True),
        ("n", F.lit(1).cast("bigint"), "sum", True)])
    total = F.coalesce(F.col("total").cast("double"), F.lit(0.0)) + F.coalesce("wide_total", F.lit(0.0))
    return d.select("line_id", "department", (total / F.col("n")).alias("mean_salary"))


def department_name_totals(spark: SparkSession, base: str) -> DataFrame:
    """Final summed salary per department and name."""
    s = integer_salaries(staff_lines(spark, base))
    return s.groupBy("department", "name").agg(F.sum("salary").cast("bigint").alias("total"))


def department_recent_names(spark: SparkSession, base: str) -> DataFrame:
    """For every accepted line, the department's distinct names so far,
    newest appearance first."""
    rows = numbered(names_seen(staff_lines(spark, base)), ["department"], "line_id")
    versions = member_versions(rows, ["department"], "name", "nth")
    snap = snapshot(rows, versions, ["department"], "nth",
                    F.struct((-F.col("nth")).alias("k"), F.col("name").alias("name")), out="m", keep=["line_id"])
    return snap.select("line_id", "department", F.transform("m", lambda e: e["name"]).alias("names"))


def department_distinct_names(spark: SparkSession, base: str) -> DataFrame:
    """Per department, each distinct name once, newest appearance first."""
    rows = names_seen(staff_lines(spark, base))
    latest = rows.groupBy("department", "name").agg(F.max("line_id").alias("last"))
    g = latest.groupBy("department").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("last")).alias("k"), F.col("name")))).alias("m"))
    return g.select("department", F.transform("m", lambda e: e["name"]).alias("names"))


def department_name_salary_maps(spark: SparkSession, base: str) -> DataFrame:
    """For every accepted line: a new name gives a map of only its own salary;
    a known name gives the whole department map of name to running total."""
    s = integer_salaries(staff_lines(spark, base))
    block = id_block("line_id")
    s = prefix_scans(s, ["department", "name"], ["line_id"], block, [
        ("total", F.col("salary").cast("bigint"), "sum", True),
        ("prev_seen", F.col("line_id"), "max", False),
    ])
    s = numbered(s, ["department"], "line_id")
    versions = member_versions(s, ["department"], "name", "nth")
    known = s.where(F.col("prev_seen").isNotNull())
    snap = snapshot(known, versions, ["department"], "nth",
                    F.struct(F.col("name").alias("key"), F.col("total").alias("value")), out="entries", keep=["line_id"])
    full = snap.select("line_id", "department", F.map_from_entries("entries").alias("totals"))
    new = s.where(F.col("prev_seen").isNull()).select(
        "line_id", "department", F.create_map(F.col("name"), F.col("total")).alias("totals"))
    return new.unionByName(full)


# ---- reference SQL (DuckDB) ----

_STAFF = f"""
staff AS (
  SELECT line_id, f, len(f) AS n, f[1] AS department, f[2] AS name, f[3] AS salary_text
  FROM (SELECT line_id, {_jsplit('line', ' ')} AS f FROM staff_lines WHERE NOT {_blank('line')})
),
named AS (SELECT line_id, department, name FROM staff WHERE n >= 2),
paid AS (SELECT line_id, department, name, CAST(salary_text AS INTEGER) AS salary
         FROM staff WHERE n >= 3 AND {_isint('salary_text', 'INTEGER')})"""

DEPARTMENT_RUNNING_MEAN_SALARY_SQL = f"""
WITH {_STAFF},
d AS (SELECT line_id, department, CAST(salary_text AS DECIMAL(38,10)) AS salary
      FROM staff WHERE n >= 3 AND {_isdec('salary_text')})
SELECT line_id, department,
  CAST(avg(salary) OVER (PARTITION BY department ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS mean_salary
FROM d"""

DEPARTMENT_NAME_TOTALS_SQL = f"""
WITH {_STAFF}
SELECT department, name, sum(salary)::BIGINT AS total FROM paid GROUP BY 1, 2"""

DEPARTMENT_RECENT_NAMES_SQL = f"""
WITH {_STAFF},
pairs AS (SELECT r.line_id, r.department, e.name, max(e.line_id) AS last
          FROM named r JOIN named e ON e.department = r.department AND e.line_id <= r.line_id
          GROUP BY 1, 2, 3)
SELECT line_id, department, list(name ORDER BY last DESC) AS names FROM pairs GROUP BY 1, 2"""

DEPARTMENT_DISTINCT_NAMES_SQL = f"""
WITH {_STAFF},
l AS (SELECT department, name, max(line_id) AS last FROM named GROUP BY 1, 2)
SELECT department, list(name ORDER BY last DESC) AS names FROM l GROUP BY 1"""

DEPARTMENT_NAME_SALARY_MAPS_SQL = f"""
WITH {_STAFF},
firsts AS (SELECT department, name, min(line_id) AS first_id FROM paid GROUP BY 1, 2),
known AS (SELECT p.* FROM paid p JOIN firsts f USING (department, name) WHERE p.line_id > f.first_id),
totals AS (SELECT k.line_id, k.department, e.name, sum(e.salary)::BIGINT AS total
           FROM known k JOIN paid e ON e.department = k.department AND e.line_id <= k.line_id
           GROUP BY 1, 2, 3)
SELECT line_id, department, map_from_entries(list({{'k': name, 'v': total}})) AS totals FROM totals GROUP BY 1, 2
UNION ALL
SELECT p.line_id, p.department, map_from_entries([{{'k': p.name, 'v': CAST(p.salary AS BIGINT)}}])
FROM paid p JOIN firsts f USING (department, name) WHERE p.line_id = f.first_id"""

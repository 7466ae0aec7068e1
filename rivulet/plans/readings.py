"""Traffic readings: jump alerts, event-time and row-count windows, running
maxima.

A reading line is ``user time value``, single-space separated (a tab is not a
separator).  A line is accepted with exactly three fields where ``time``
(epoch seconds) and ``value`` are integer text; ``user`` stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import is_int_text
from rivulet.operators.alerts import jumps, window_jumps
from rivulet.operators.parsing import parse_delimited
from rivulet.operators.running import GLOBAL_ID_BLOCK, id_block, prefix_scan, prefix_scans, running_max_by
from rivulet.operators.windows import count_windows, flag_late_seconds, sliding_count_windows, window_sequences
from rivulet.plans.sqltext import isint as _isint, jsplit as _jsplit, secs as _secs
from rivulet.sources.tables import read_table

READING_SCHEMA = [("user", "string"), ("time", "bigint"), ("value", "bigint")]


def reading_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "reading_lines")


def parse_readings(lines: DataFrame) -> DataFrame:
    """Every line with ``status``: ``wrong_arity`` (not exactly three fields),
    ``bad_time`` / ``bad_value`` (not integer text) or ``ok``."""
    return parse_delimited(lines, "line", " ", READING_SCHEMA,
                           checks={"time": is_int_text, "value": is_int_text},
                           exact_fields=3, keep=["line_id"])


def accepted_readings(lines: DataFrame) -> DataFrame:
    return parse_readings(lines).where(F.col("status") == "ok").drop("status")


def reading_quarantine(lines: DataFrame) -> DataFrame:
    """Three-field lines whose time or value is not integer text."""
    return parse_readings(lines).where(F.col("status").startswith("bad_")).select(
        "line_id", F.col("status").alias("reason"))


def _order():
    return ["line_id"], id_block("line_id")


def reading_jump_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Readings more than 600 away from the user's previous reading in
    arrival order."""
    order, block = _order()
    d = jumps(accepted_readings(reading_lines(spark, base)), ["user"], "value", order, block, 600)
    return d.select("line_id", "user", "time", "value", "previous_value")


def reading_running_excess(spark: SparkSession, base: str, allowance: int = 600) -> DataFrame:
    """For every reading, how much traffic above ``allowance`` a reading has
    piled up for its user; quieter readings work it off, down to 0.

    The excess is the running sum of ``value - allowance`` less its lowest
    point so far (0 at most), so two running aggregates give it exactly."""
    order, block = _order()
    r = accepted_readings(reading_lines(spark, base)).select("line_id", "user", "value")
    over = F.col("value").cast("decimal(20,0)") - F.lit(allowance)
    r = prefix_scan(r, ["user"], order, block, over, "sum", "balance")
    r = prefix_scan(r, ["user"], order, block, F.col("balance"), "min", "lowest")
    excess = F.col("balance") - F.least(F.col("lowest"), F.lit(0))
    return r.select("line_id", "user", "value", excess.cast("decimal(38,0)").alias("excess"))


def reading_window_jump_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Readings more than 500 away from their event-time predecessor in the
    same 30-second window."""
    r = accepted_readings(reading_lines(spark, base))
    d = window_jumps(r, ["user"], "value", "time", ["time", "line_id"], 30, 500)
    return d.select("line_id", "user", "window_start", "time", "value", "previous_value")


def reading_window_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Each user's readings per 30-second window, sorted by time then line."""
    r = accepted_readings(reading_lines(spark, base))
    return window_sequences(r, ["user"], "time", 30,
                            ["time", "value", "line_id"], ["time", "line_id"]).withColumnRenamed("rows", "readings")


def late_reading_flags(spark: SparkSession, base: str) -> DataFrame:
    """Readings a 30-second window with 1 second of allowed disorder would
    drop as late, judged in line order over all users."""
    r = accepted_readings(reading_lines(spark, base))
    d = flag_late_seconds(r, "time", ["line_id"], id_block("line_id", GLOBAL_ID_BLOCK), 30, levels=2)
    return d.select("line_id", "user", "time", "window_start", "late")


def reading_running_max(spark: SparkSession, base: str) -> DataFrame:
    """Running maximum value per user; ``time`` stays that of the user's first
    reading."""
    r = accepted_readings(reading_lines(spark, base))
    order, block = _order()
    first = F.struct(F.col("line_id").alias("id"), F.col("time").alias("time"))
    d = prefix_scans(r, ["user"], order, block, [("max_value", F.col("value"), "max", True),
                                                 ("first", first, "min", True)])
    return d.select("line_id", "user", F.col("first.time").alias("time"), "max_value")


def reading_running_max_by(spark: SparkSession, base: str) -> DataFrame:
    """For each reading, the user's reading with the greatest value so far;
    the earliest wins a tie."""
    r = accepted_readings(reading_lines(spark, base))
    order, block = _order()
    payload = F.struct(F.col("line_id").alias("max_line_id"), F.col("time").alias("max_time"),
                       F.col("value").alias("max_value"))
    d = running_max_by(r, ["user"], "value", "line_id", payload, order, block, out="best")
    return d.select("line_id", "user", "best.max_line_id", "best.max_time", "best.max_value")


def reading_count_window_sums(spark: SparkSession, base: str) -> DataFrame:
    """Sums over consecutive groups of four readings per user; an incomplete
    last group gives no row."""
    r = accepted_readings(reading_lines(spark, base))
    order, block = _order()
    d = count_windows(r, ["user"], order, block, 4, "value", "line_id")
    return d.select("user", "window_no", "last_line_id", "sum_value")


def reading_sliding_count_window_sums(spark: SparkSession, base: str) -> DataFrame:
    """At every second reading of a user, the sum of its last four readings
    at most."""
    r = accepted_readings(reading_lines(spark, base))
    order, block = _order()
    d = sliding_count_windows(r, ["user"], order, block, 4, 2, "value", "line_id")
    return d.select("line_id", "user", "n", "sum_value")



# ---- reference SQL (DuckDB) ----

_READINGS = f"""
readings AS (
  SELECT line_id, f[1] AS "user", CAST(f[2] AS BIGINT) AS time, CAST(f[3] AS BIGINT) AS value
  FROM (SELECT line_id, {_jsplit('line', ' ')} AS f FROM reading_lines)
  WHERE len(f) = 3 AND {_isint('f[2]')} AND {_isint('f[3]')}
)"""

READING_JUMP_ALERTS_SQL = f"""
WITH {_READINGS},
l AS (SELECT *, lag(value) OVER (PARTITION BY "user" ORDER BY line_id) AS previous_value FROM readings)
SELECT line_id, "user", time, value, previous_value FROM l WHERE abs(value - previous_value) > 600"""

READING_WINDOW_JUMP_ALERTS_SQL = f"""
WITH {_READINGS},
l AS (SELECT *, CAST(floor(time / 30) * 30 AS BIGINT) AS ws,
        lag(value) OVER (PARTITION BY "user", floor(time / 30) ORDER BY time, line_id) AS previous_value
      FROM readings)
SELECT line_id, "user", {_secs('ws')} AS window_start, time, value, previous_value
FROM l WHERE abs(value - previous_value) > 500"""

READING_WINDOW_SEQUENCES_SQL = f"""
WITH {_READINGS}
SELECT "user", {_secs('floor(time / 30) * 30')} AS window_start, {_secs('floor(time / 30) * 30 + 30')} AS window_end,
  list({{'time': time, 'value': value, 'line_id': line_id}} ORDER BY time, line_id) AS readings
FROM readings GROUP BY "user", floor(time / 30)"""

LATE_READING_FLAGS_SQL = f"""
WITH {_READINGS},
m AS (SELECT *, max(time) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM readings)
SELECT line_id, "user", time, {_secs('floor(time / 30) * 30')} AS window_start,
  coalesce(floor(time / 30) * 30 + 30 <= seen - 1, false) AS late
FROM m"""

READING_RUNNING_MAX_SQL = f"""
WITH {_READINGS}
SELECT line_id, "user",
  first_value(time) OVER (PARTITION BY "user" ORDER BY line_id) AS time,
  max(value) OVER (PARTITION BY "user" ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS max_value
FROM readings"""

READING_RUNNING_MAX_BY_SQL = f"""
WITH {_READINGS},
b AS (SELECT line_id, "user",
        max({{'v': value, 'n': -line_id, 'id': line_id, 't': time}})
          OVER (PARTITION BY "user" ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS best
      FROM readings)
SELECT line_id, "user", best.id AS max_line_id, best.t AS max_time, best.v AS max_value FROM b"""

READING_COUNT_WINDOW_SUMS_SQL = f"""
WITH {_READINGS},
n AS (SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY line_id) AS rn FROM readings)
SELECT "user", CAST((rn - 1) // 4 + 1 AS BIGINT) AS window_no, max(line_id) AS last_line_id,
  sum(value)::BIGINT AS sum_value
FROM n GROUP BY "user", (rn - 1) // 4 HAVING count(*) = 4"""

READING_SLIDING_COUNT_WINDOW_SUMS_SQL = f"""
WITH {_READINGS},
n AS (SELECT *, row_number() OVER w AS rn,
        CAST(count(*) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS INTEGER) AS n,
        sum(value) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)::BIGINT AS sum_value
      FROM readings WINDOW w AS (PARTITION BY "user" ORDER BY line_id))
SELECT line_id, "user", n, sum_value FROM n WHERE rn % 2 = 0"""

READING_RUNNING_EXCESS_SQL = f"""
WITH r AS (
  SELECT line_id, f[1] AS "user", CAST(f[3] AS BIGINT) AS value FROM (SELECT *, {_jsplit('line', ' ')} AS f FROM reading_lines)
  WHERE len(f) = 3 AND {_isint('f[2]')} AND {_isint('f[3]')}
),
b AS (SELECT *, sum(value - 600) OVER (PARTITION BY "user" ORDER BY line_id) AS balance FROM r)
SELECT line_id, "user", value,
  CAST(balance - least(0, min(balance) OVER (PARTITION BY "user" ORDER BY line_id)) AS DECIMAL(38,0)) AS excess
FROM b"""

"""Ad click statistics from click log lines.

A click line is ``user_id,ad_id,province,city,ts[,local_time]`` with ``ts``
in epoch seconds.  Lines are split on the comma with Java split rules; a line
is valid with at least five fields where fields 1, 2 and 5 are integer text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.text import is_int_text
from rivulet.functions.time import epoch_seconds_to_ts, format_millis
from rivulet.operators.parsing import field, fields, parse_delimited, route, with_parsed
from rivulet.operators.running import GLOBAL_ID_BLOCK, id_block, running_count
from rivulet.operators.windows import flag_late, session_counts, sliding_counts, window_counts
from rivulet.plans.sqltext import isint as _isint, jsplit as _jsplit, millis_text as _mt, secs as _secs
from rivulet.sources.tables import read_table

CLICK_SCHEMA = [("user_id", "bigint"), ("ad_id", "bigint"), ("province", "string"), ("city", "string"),
                ("ts", "bigint")]


def _is_time(text: Column) -> Column:
    return is_int_text(text) & epoch_seconds_to_ts(text.try_cast("bigint")).isNotNull()


_CHECKS = {"user_id": is_int_text, "ad_id": is_int_text, "ts": _is_time}


def click_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ad_click_lines")


def parse_clicks(lines: DataFrame) -> DataFrame:
    """Every line with its ``status`` (``too_few_fields``, ``bad_number`` or
    ``ok``) and typed fields for ok lines; ``ts`` becomes a timestamp.  A time
    beyond the year 9999, such as one in microseconds, is a bad number."""
    d = parse_delimited(lines, "line", ",", CLICK_SCHEMA, checks=_CHECKS, min_fields=5, keep=["line_id"])
    status = F.when(F.col("status").startswith("bad_"), "bad_number").otherwise(F.col("status"))
    return d.withColumns({"status": status, "ts": epoch_seconds_to_ts(F.col("ts"))})


def valid_clicks(lines: DataFrame) -> DataFrame:
    return parse_clicks(lines).where(F.col("status") == "ok").drop("status")


def click_quarantine(lines: DataFrame) -> DataFrame:
    """Rejected lines with their id and reason."""
    return parse_clicks(lines).where(F.col("status") != "ok").select("line_id", F.col("status").alias("reason"))


def click_line_validation(spark: SparkSession, base: str) -> DataFrame:
    """Each click line parsed by position, with its validation status."""
    return parse_clicks(click_lines(spark, base)).select(
        "line_id", "status", "user_id", "ad_id", "province", "city", "ts")


def ad_click_province_windows(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per province in 2-second event-time windows, with the window
    bounds rendered as ``yyyy-MM-dd HH:mm:ss SSS``."""
    w = window_counts(valid_clicks(click_lines(spark, base)), ["province"], "ts", "2 seconds")
    return w.select("province", "window_start", "window_end", F.col("count").cast("bigint").alias("count"),
                    format_millis(F.col("window_start")).alias("start_text"),
                    format_millis(F.col("window_end")).alias("end_text"))


def province_sliding_window_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per province in 2-second windows sliding every second."""
    return sliding_counts(valid_clicks(click_lines(spark, base)), ["province"], "ts", "2 seconds", "1 second")


def province_hourly_sliding_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per province in one-hour windows sliding every five seconds
    (each click is in 720 windows; only 5-second pane counts are fanned out)."""
    return sliding_counts(valid_clicks(click_lines(spark, base)), ["province"], "ts", "1 hour", "5 seconds")


def province_click_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per province grouped into event-time sessions with gaps of more
    than 100 ms."""
    return session_counts(valid_clicks(click_lines(spark, base)), ["province"], "ts", "100 milliseconds")


def late_click_flags(spark: SparkSession, base: str) -> DataFrame:
    """Clicks a 2-second window count with 1 second of allowed disorder would
    drop as late, judged in line order over all provinces."""
    v = valid_clicks(click_lines(spark, base))
    d = flag_late(v, F.col("ts"), ["line_id"], id_block("line_id", GLOBAL_ID_BLOCK), "2 seconds", "1 second",
                  levels=2)
    return d.select("line_id", "province", "ts", "window_start", "late")


def ad_click_side_outputs(spark: SparkSession, base: str) -> DataFrame:
    """The click log routed to its channels."""
    return click_channels(click_lines(spark, base))


def click_channels(lines: DataFrame) -> DataFrame:
    """Every accepted line feeds the main channel with its ad id; the user id
    also goes to channel ``error`` when the ad id contains 1766 and to
    ``correct`` when it contains 1756 (both can apply)."""
    ok = with_parsed(lines, "__f", fields("line", ",")).where(F.size("__f") >= 2)
    user, ad = field(F.col("__f"), 0), field(F.col("__f"), 1)
    return route(ok, {
        "main": (None, ad),
        "error": (ad.contains("1766"), user),
        "correct": (ad.contains("1756"), user),
    }, keep=["line_id"])


def province_daily_top_ads(spark: SparkSession, base: str, top: int = 3) -> DataFrame:
    """The most clicked ads of every province and day (UTC), with their clicks
    and distinct users; among equals the smaller ad id ranks first.

    Clicks are first counted per user, so a popular ad is spread over its
    users and the distinct count needs no second pass."""
    c = valid_clicks(click_lines(spark, base)).withColumn("day", F.to_date("ts"))
    per_user = c.groupBy("province", "day", "ad_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    ads = per_user.groupBy("province", "day", "ad_id").agg(
        F.sum("n").alias("clicks"), F.count(F.lit(1)).alias("users"))
    best = Window.partitionBy("province", "day").orderBy(F.desc("clicks"), "ad_id")
    return ads.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "province", "day", "rank", "ad_id", "clicks", "users")


def ad_reach_growth(spark: SparkSession, base: str) -> DataFrame:
    """For every ad and day (UTC) its clicks, the users who clicked it for the
    first time, and all users it has reached by then.

    Clicks are first counted per user and day, so a popular ad is spread over
    its users; only days are added up along time."""
    c = valid_clicks(click_lines(spark, base)).withColumn("day", F.to_date("ts"))
    daily = c.groupBy("ad_id", "user_id", "day").agg(F.count(F.lit(1)).alias("n"))
    first = daily.groupBy("ad_id", "user_id").agg(F.min("day").alias("day"))
    new = first.groupBy("ad_id", "day").agg(F.count(F.lit(1)).alias("new_users"))
    days = daily.groupBy("ad_id", "day").agg(F.sum("n").alias("clicks")).join(new, ["ad_id", "day"], "left").fillna(0, ["new_users"])
    so_far = Window.partitionBy("ad_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("ad_id", "day", "clicks", "new_users", F.sum("new_users").over(so_far).alias("reach"))


def side_output_quarantine(lines: DataFrame) -> DataFrame:
    """Lines with fewer than two fields."""
    return lines.where(F.coalesce(F.size(fields("line", ",")), F.lit(0)) < 2).select("line_id")


def province_click_rows(lines: DataFrame) -> DataFrame:
    """Running click count per province in line order; a line needs three
    fields, nothing else is parsed."""
    d = with_parsed(lines, "__f", fields("line", ","))
    d = d.where(F.size("__f") >= 3).select("line_id", field(F.col("__f"), 2).alias("province"))
    return running_count(d, ["province"], ["line_id"], id_block("line_id"), out="count")


def province_click_totals_to_minute_files(spark: SparkSession, base: str) -> DataFrame:
    """The rows written by the minute-folder text job: running click count
    per province, one per accepted line."""
    return province_click_rows(click_lines(spark, base)).select("line_id", "province", "count")


# ---- reference SQL (DuckDB) ----

_PARSED_CLICKS = f"""
parsed AS (
  SELECT line_id, f,
    CASE WHEN coalesce(len(f), 0) < 5 THEN 'too_few_fields'
         WHEN NOT ({_isint('f[1]')} AND {_isint('f[2]')} AND {_isint('f[5]')}) THEN 'bad_number'
         ELSE 'ok' END AS status
  FROM (SELECT line_id, {_jsplit('line', ',')} AS f FROM ad_click_lines)
),
valid AS (
  SELECT line_id, f[3] AS province, CAST(f[5] AS BIGINT) AS t FROM parsed WHERE status = 'ok'
)"""

CLICK_LINE_VALIDATION_SQL = f"""
WITH {_PARSED_CLICKS}
SELECT line_id, status,
  CASE WHEN status = 'ok' THEN CAST(f[1] AS BIGINT) END AS user_id,
  CASE WHEN status = 'ok' THEN CAST(f[2] AS BIGINT) END AS ad_id,
  CASE WHEN status = 'ok' THEN f[3] END AS province,
  CASE WHEN status = 'ok' THEN f[4] END AS city,
  CASE WHEN status = 'ok' THEN {_secs('f[5]')} END AS ts
FROM parsed"""

AD_CLICK_PROVINCE_WINDOWS_SQL = f"""
WITH {_PARSED_CLICKS},
w AS (SELECT province, {_secs('floor(t / 2) * 2')} AS ws, count(*) AS c FROM valid GROUP BY 1, 2)
SELECT province, ws AS window_start, ws + INTERVAL 2 SECOND AS window_end, c AS count,
  {_mt('ws')} AS start_text, {_mt('ws + INTERVAL 2 SECOND')} AS end_text
FROM w"""

PROVINCE_SLIDING_WINDOW_CLICKS_SQL = f"""
WITH {_PARSED_CLICKS},
s AS (SELECT province, UNNEST([t - 1, t]) AS st FROM valid)
SELECT province, {_secs('st')} AS window_start, {_secs('st + 2')} AS window_end, count(*) AS count
FROM s GROUP BY province, st"""

PROVINCE_HOURLY_SLIDING_CLICKS_SQL = f"""
WITH {_PARSED_CLICKS},
p AS (SELECT province, CAST(floor(t / 5) * 5 AS BIGINT) AS pane, count(*) AS c FROM valid GROUP BY 1, 2),
s AS (SELECT province, UNNEST(range(pane - 3595, pane + 1, 5)) AS st, c FROM p)
SELECT province, {_secs('st')} AS window_start, {_secs('st + 3600')} AS window_end, sum(c)::BIGINT AS count
FROM s GROUP BY province, st"""

PROVINCE_CLICK_SESSIONS_SQL = f"""
WITH {_PARSED_CLICKS},
g AS (SELECT province, t, CASE WHEN lag(t) OVER w IS NULL OR (t - lag(t) OVER w) * 1000 > 100 THEN 1 ELSE 0 END AS brk
      FROM valid WINDOW w AS (PARTITION BY province ORDER BY t, line_id)),
s AS (SELECT province, t, sum(brk) OVER (PARTITION BY province ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT province, {_secs('min(t)')} AS session_start, {_secs('max(t)')} + INTERVAL 100 MILLISECOND AS session_end,
  count(*) AS count
FROM s GROUP BY province, sid"""

LATE_CLICK_FLAGS_SQL = f"""
WITH {_PARSED_CLICKS},
m AS (SELECT line_id, province, t,
        max(t) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM valid)
SELECT line_id, province, {_secs('t')} AS ts, {_secs('floor(t / 2) * 2')} AS window_start,
  coalesce(floor(t / 2) * 2 + 2 <= seen - 1, false) AS late
FROM m"""

AD_CLICK_SIDE_OUTPUTS_SQL = f"""
WITH s AS (SELECT line_id, {_jsplit('line', ',')} AS f FROM ad_click_lines),
ok AS (SELECT line_id, f[1] AS u, f[2] AS ad FROM s WHERE len(f) >= 2)
SELECT line_id, 'main' AS channel, ad AS payload FROM ok
UNION ALL SELECT line_id, 'error', u FROM ok WHERE contains(ad, '1766')
UNION ALL SELECT line_id, 'correct', u FROM ok WHERE contains(ad, '1756')"""

PROVINCE_CLICK_TOTALS_SQL = f"""
WITH s AS (SELECT line_id, {_jsplit('line', ',')} AS f FROM ad_click_lines)
SELECT line_id, f[3] AS province,
  count(*) OVER (PARTITION BY f[3] ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS count
FROM s WHERE len(f) >= 3"""


def click_line_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rejected click lines with their id and reason (``too_few_fields`` or
    ``bad_number``), as the window jobs quarantine them."""
    return click_quarantine(click_lines(spark, base))


CLICK_LINE_QUARANTINE_SQL = f"""
WITH {_PARSED_CLICKS}
SELECT line_id, status AS reason FROM parsed WHERE status <> 'ok'"""

PROVINCE_DAILY_TOP_ADS_SQL = f"""
WITH c AS (
  SELECT f[3] AS province, CAST({_secs('f[5]')} AS DATE) AS day, CAST(f[2] AS BIGINT) AS ad_id, CAST(f[1] AS BIGINT) AS user_id
  FROM (SELECT {_jsplit('line', ',')} AS f FROM ad_click_lines)
  WHERE len(f) >= 5 AND {_isint('f[1]')} AND {_isint('f[2]')} AND {_isint('f[5]')}
),
a AS (SELECT province, day, ad_id, count(*) AS clicks, count(DISTINCT user_id) AS users FROM c GROUP BY ALL)
SELECT province, day, CAST(row_number() OVER (PARTITION BY province, day ORDER BY clicks DESC, ad_id) AS INTEGER) AS rank,
  ad_id, clicks, users
FROM a QUALIFY rank <= 3"""


AD_REACH_GROWTH_SQL = f"""
WITH c AS (
  SELECT CAST({_secs('f[5]')} AS DATE) AS day, CAST(f[2] AS BIGINT) AS ad_id, CAST(f[1] AS BIGINT) AS user_id
  FROM (SELECT {_jsplit('line', ',')} AS f FROM ad_click_lines)
  WHERE len(f) >= 5 AND {_isint('f[1]')} AND {_isint('f[2]')} AND {_isint('f[5]')}
),
d AS (SELECT ad_id, day, count(*) AS clicks FROM c GROUP BY ALL)
SELECT ad_id, day, clicks,
  (SELECT count(*) FROM (SELECT ad_id, user_id, min(day) AS day FROM c GROUP BY ALL) f WHERE f.ad_id = d.ad_id AND f.day = d.day) AS new_users,
  (SELECT count(DISTINCT user_id) FROM c WHERE c.ad_id = d.ad_id AND c.day <= d.day) AS reach
FROM d"""

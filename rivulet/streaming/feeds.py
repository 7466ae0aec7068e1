"""The feed jobs, each started as streams that deliver results and rejects,
and shown on a table that arrives as a feed and is cut off halfway."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.parsing import field, fields, with_parsed
from rivulet.operators.rules import latest_versions, threshold_status
from rivulet.plans.clicks import AD_CLICK_SIDE_OUTPUTS_SQL, click_channels, parse_clicks
from rivulet.plans.readings import READING_JUMP_ALERTS_SQL, parse_readings
from rivulet.plans.rejects import FEED_REJECT_LEDGER_SQL, bad_reading, too_few_or_bad
from rivulet.plans.sales import SALES_THRESHOLD_REWARDS_SQL, parse_rules, parse_sales
from rivulet.plans.sqltext import isdec, isint, jsplit, ts
from rivulet.plans.words import FORBIDDEN_TOKEN, GUARDED_WORD_COUNTS_SQL
from rivulet.session import scratch_path
from rivulet.sinks.kv import put_cells
from rivulet.sources.tables import read_table
from rivulet.streaming import keyed
from rivulet.streaming.delivery import delivered, rejects, start_outputs
from rivulet.streaming.loaders import guarded_word_count_stream
from rivulet.streaming.replay import Feed, in_two_runs

#: Sales and rules may arrive this much out of order.
DISORDER = "1 second"

def reading_jump_outputs(lines: DataFrame, threshold: int = 600) -> dict[str, DataFrame]:
    """Jump alerts of a stream of reading lines, and its rejected lines."""
    accepted = parse_readings(lines).where(F.col("status") == "ok").drop("status")
    split = with_parsed(lines, "fields", fields("line", " "))
    return {"alerts": keyed.jumps(accepted, "user", "value", ["line_id"], threshold), "rejected": rejects(split, bad_reading(F.col("fields")))}


def reading_jump_stream_resume(spark: SparkSession, base: str) -> DataFrame:
    """Alerts on readings more than 600 away from the user's previous one, from
    a stream that was stopped halfway.  ``run`` says whether an alert was found
    before the stop (1) or after it (2)."""
    own, out = keyed.stateful_session(spark), scratch_path(spark, "reading-jumps")
    feed = Feed.of(read_table(spark, base, "reading_lines"), F.col("line_id"))

    def outputs(run: int) -> dict[str, DataFrame]:
        found = reading_jump_outputs(feed.stream(own))
        return found | {"alerts": found["alerts"].withColumn("run", F.lit(run))}

    feed.open()
    schema = outputs(1)["alerts"].schema
    in_two_runs([feed], lambda run: start_outputs(outputs(run), out))
    return delivered(spark, out, "alerts", schema).select("line_id", "user", "time", "value", "previous_value", "run")


def stream_reading_running_excess(spark: SparkSession, base: str, allowance: int = 600) -> DataFrame:
    """For every reading, the traffic above the allowance that its user has
    piled up, from a stream that was stopped halfway."""
    own, out = keyed.stateful_session(spark), scratch_path(spark, "reading-excess")
    feed = Feed.of(read_table(spark, base, "reading_lines"), F.col("line_id"))
    feed.open()
    accepted = parse_readings(feed.stream(own)).where(F.col("status") == "ok").select("line_id", "user", "value")
    excess = keyed.running_excess(accepted, "user", "value", ["line_id"], allowance)
    in_two_runs([feed], lambda run: start_outputs({"excess": excess}, out))
    return delivered(spark, out, "excess", excess.schema)


def click_burst_stream(lines: DataFrame, size: int = 4, slide: int = 2) -> DataFrame:
    """At every second click of a province, how closely its last four lie
    together: ``(line_id, province, clicks, users, first_ts, last_ts)``."""
    clicks = parse_clicks(lines).where(F.col("status") == "ok").select("line_id", "province", "user_id", F.unix_seconds("ts").alias("ts"))
    recent = keyed.recent_rows(clicks, "province", ["user_id", "ts"], ["line_id"], size, slide)
    return recent.select("line_id", "province", F.size("recent_ts").alias("clicks"), F.size(F.array_distinct("recent_user_id")).alias("users"),
                         F.array_min("recent_ts").alias("first_ts"), F.array_max("recent_ts").alias("last_ts"))


def stream_province_click_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Click bursts from a stream of the click log that was stopped halfway."""
    own, out = keyed.stateful_session(spark), scratch_path(spark, "click-bursts")
    feed = Feed.of(read_table(spark, base, "ad_click_lines"), F.col("line_id"))
    feed.open()
    bursts = click_burst_stream(feed.stream(own))
    in_two_runs([feed], lambda run: start_outputs({"bursts": bursts}, out))
    return delivered(spark, out, "bursts", bursts.schema)


def judged_sales(sales: DataFrame, rules: DataFrame) -> DataFrame:
    """Accepted sales of a stream, judged against the thresholds of a second
    one: the columns of the sales job, with ``rule_id`` and ``first``, whether
    the employee earns the reward of this rule for the first time.

    Both are lines as they arrive, with a watermark on ``arrived_at``."""
    accepted, known = (parse(lines).where("accepted").drop("accepted") for parse, lines in ((parse_sales, sales), (parse_rules, rules)))
    found = keyed.rules_in_force(accepted, known, "department", "arrived_at", "line_id", "rule_id")
    found = found.select("arrived_at", "line_id", "employee_id", "employee_name", "department", "sale", "rule.threshold", F.col("rule.rule_id").cast("string").alias("rule_id"))
    found = keyed.earning_totals(found, "employee_name", "sale", "threshold", "rule_id", ["arrived_at", "line_id"])
    return found.withColumns({"rule_id": F.col("rule_id").cast("bigint"), "status": threshold_status(F.col("total"), F.col("threshold"))})


def sales_outputs(sales: DataFrame, rules: DataFrame) -> dict[str, DataFrame]:
    """Judged sales of two streams of lines, and the rejected lines of both."""
    timed = [lines.withWatermark("arrived_at", DISORDER) for lines in (sales, rules)]
    split = [with_parsed(lines, "fields", fields("line", " ")) for lines in (sales, rules)]
    return {"judged": judged_sales(*timed), "rejected": rejects(split[0], too_few_or_bad(F.col("fields"), 4)),
            "rejected_rules": rejects(split[1], too_few_or_bad(F.col("fields"), 2), "rule_id")}


def _sales_feeds(spark: SparkSession, base: str) -> list[Feed]:
    """Sales and rules as feeds.  Each ends with an empty line that arrives
    later than all others, since results wait for both feeds."""
    tables = [read_table(spark, base, name) for name in ("sale_feed", "threshold_rules")]
    latest = max((t for df in tables if (t := df.agg(F.max("arrived_at")).first()[0])), default=datetime(2000, 1, 1))
    feeds = []
    for df in tables:
        empty = spark.createDataFrame([tuple(latest + timedelta(hours=1) if c == "arrived_at" else None for c in df.columns)], T.StructType([T.StructField(f.name, f.dataType) for f in df.schema]))
        feeds.append(Feed.of(df, F.unix_seconds("arrived_at"), empty))
        feeds[-1].open()
    return feeds


def directory_outputs(lines: DataFrame) -> dict[str, DataFrame]:
    """Names and departments of the employees in a stream of sale lines, as
    writes to cells of a wide-column store, and the lines too short for it.

    A line needs three fields; the sale itself is not read.  Only writes newer
    than all earlier ones to their cell are put out, by arrival and line id."""
    split = with_parsed(lines, "fields", fields("line", " "))
    f = F.col("fields")
    cells = F.array(*(F.struct(F.lit(name).alias("qualifier"), field(f, i).alias("value")) for i, name in ((1, "name"), (2, "department"))))
    writes = split.where(F.size(f) >= 3).select(field(f, 0).alias("row_key"), F.lit("cf1").alias("family"), F.inline(cells), F.unix_micros("arrived_at").alias("micros"), "line_id")
    return {"cells": keyed.newest_cells(writes, "row_key", ["family", "qualifier"], ["micros", "line_id"]),
            "rejected": rejects(split, F.when(F.size(f) < 3, "too_few_fields"))}


def start_directory_puts(cells: DataFrame, table: str, checkpoint: str, client_factory: Callable[[], object], batch_size: int = 2) -> StreamingQuery:
    """Put the cells of ``directory_outputs`` into a store through its client,
    ``batch_size`` at a time, the last ones of a task as well."""
    def put(batch: DataFrame, batch_id: int) -> None:
        put_cells(batch, table, "row_key", "family", "qualifier", "value", ["micros", "line_id"], client_factory, batch_size, ts="micros")

    return cells.writeStream.foreachBatch(put).option("checkpointLocation", checkpoint).start()


def newest_content(cells: DataFrame) -> DataFrame:
    """What a table of cell writes says now: the newest value of each cell."""
    latest = latest_versions(cells, ["row_key", "family", "qualifier"], ["micros", "line_id"], ["value", "micros"])
    return latest.select("row_key", "family", "qualifier", "value", F.timestamp_micros("micros").alias("ts"))


def employee_directory_stream_load(spark: SparkSession, base: str) -> DataFrame:
    """The employee directory after streaming the sales feed into it, with a
    stop halfway: one row for each cell ever written."""
    own, out = keyed.stateful_session(spark), scratch_path(spark, "employee-directory")
    feed = Feed.of(read_table(spark, base, "sale_feed"), F.col("line_id"))
    feed.open()
    outputs = directory_outputs(feed.stream(own))
    in_two_runs([feed], lambda run: start_outputs(outputs, out))
    return newest_content(delivered(spark, out, "cells", outputs["cells"].schema))


def click_outputs(lines: DataFrame) -> dict[str, DataFrame]:
    """Click lines of a stream, routed by their ad id, and the rejected ones."""
    split = with_parsed(lines, "fields", fields("line", ","))
    return {"routed": click_channels(lines).withColumnRenamed("channel", "output"), "rejected": rejects(split, F.when(F.size("fields") < 2, "too_few_fields"))}


def text_outputs(lines: DataFrame) -> dict[str, DataFrame]:
    """Running word counts of a stream of text lines, and the lines that the
    gate holds back."""
    split = with_parsed(lines, "fields", fields("line", " "))
    return {"counts": guarded_word_count_stream(lines), "rejected": rejects(split, F.when(F.array_contains("fields", FORBIDDEN_TOKEN), "forbidden_token"))}


#: For each feed, its outputs and the table and folder that hold them.
DELIVERED = {
    "clicks": {"main": ("routed", "main"), "error": ("routed", "error"), "correct": ("routed", "correct"), "rejected": ("rejected", None)},
    "readings": {"main": ("alerts", None), "rejected": ("rejected", None)},
    "sales": {"main": ("judged", "main"), "side": ("judged", "side"), "rejected": ("rejected", None), "rejected_rules": ("rejected_rules", None)},
    "text": {"main": ("counts", None), "rejected": ("rejected", None)},
}


def feed_outputs_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Run the click, reading, sales and text jobs as streams, with a stop
    halfway, and account for the rows of every output they delivered."""
    own, out = keyed.stateful_session(spark), scratch_path(spark, "feed-outputs")
    names = {"clicks": "ad_click_lines", "readings": "reading_lines", "text": "text_lines"}
    feeds = {feed: Feed.of(read_table(spark, base, table), F.col("line_id")) for feed, table in names.items()}
    for feed in feeds.values():
        feed.open()
    sales, rules = _sales_feeds(spark, base)
    jobs = {feed: job(feeds[feed].stream(own)) for feed, job in (("clicks", click_outputs), ("readings", reading_jump_outputs), ("text", text_outputs))}
    jobs["sales"] = sales_outputs(sales.stream(own), rules.stream(own))
    jobs["sales"]["judged"] = jobs["sales"]["judged"].withColumn("output", F.when(F.col("status") == "reward", "main").otherwise("side"))
    tables = {f"{feed}/{name}": output for feed, outputs in jobs.items() for name, output in outputs.items()}
    in_two_runs([*feeds.values(), sales, rules], lambda run: start_outputs(tables, out), lots=2)

    parts = []
    for feed, outputs in DELIVERED.items():
        for name, (table, folder) in outputs.items():
            rows = delivered(spark, out, f"{feed}/{table}", tables[f"{feed}/{table}"].schema)
            rows = rows if folder is None else rows.where(F.col("output") == folder)
            parts.append(rows.agg(F.count("*").alias("rows"), F.max("line_id").alias("last_line_id")).select(F.lit(feed).alias("feed"), F.lit(name).alias("output"), "rows", "last_line_id"))
    return reduce(DataFrame.union, parts)


def stream_first_rewards(spark: SparkSession, base: str) -> DataFrame:
    """The sale with which each employee first earned the reward of each rule,
    from streams of sales and rules that were stopped halfway."""
    own, out = keyed.stateful_session(spark), scratch_path(spark, "first-rewards")
    sales, rules = _sales_feeds(spark, base)
    outputs = sales_outputs(sales.stream(own), rules.stream(own))
    outputs["rewards"] = outputs.pop("judged").where("first").select("employee_name", "rule_id", "department", "threshold", "line_id", "employee_id", "total")
    in_two_runs([sales, rules], lambda run: start_outputs(outputs, out))
    return delivered(spark, out, "rewards", outputs["rewards"].schema)


# ---- reference SQL (DuckDB) ----

STREAM_PROVINCE_CLICK_BURSTS_SQL = f"""
WITH c AS (
  SELECT line_id, f[3] AS province, CAST(f[1] AS BIGINT) AS user_id, CAST(f[5] AS BIGINT) AS ts
  FROM (SELECT line_id, {jsplit('line', ',')} AS f FROM ad_click_lines)
  WHERE len(f) >= 5 AND {isint('f[1]')} AND {isint('f[2]')} AND {isint('f[5]')}
),
n AS (SELECT *, row_number() OVER w AS n, list(user_id) OVER g AS us, min(ts) OVER g AS first_ts, max(ts) OVER g AS last_ts FROM c
      WINDOW w AS (PARTITION BY province ORDER BY line_id), g AS (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW))
SELECT line_id, province, CAST(len(us) AS INTEGER) AS clicks, CAST(len(list_distinct(us)) AS INTEGER) AS users, first_ts, last_ts
FROM n WHERE n % 2 = 0"""

EMPLOYEE_DIRECTORY_SQL = f"""
WITH s AS (SELECT line_id, {ts('arrived_at')} AS ts, f FROM (SELECT *, {jsplit('line', ' ')} AS f FROM sale_feed) WHERE len(f) >= 3),
c AS (SELECT f[1] AS row_key, 'name' AS qualifier, f[2] AS value, ts, line_id FROM s
      UNION ALL SELECT f[1], 'department', f[3], ts, line_id FROM s)
SELECT row_key, 'cf1' AS family, qualifier, value, ts FROM c
QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY ts DESC, line_id DESC) = 1"""

STREAM_FIRST_REWARDS_SQL = f"""
WITH v AS ({SALES_THRESHOLD_REWARDS_SQL}),
s AS (SELECT line_id, {ts('arrived_at')} AS arrival FROM sale_feed),
r AS (SELECT rule_id, {ts('arrived_at')} AS arrival, f[1] AS department
      FROM (SELECT *, {jsplit('line', ' ')} AS f FROM threshold_rules) WHERE len(f) >= 2 AND {isdec('f[2]')}),
j AS (SELECT v.*, s.arrival, r.rule_id FROM v JOIN s USING (line_id) JOIN r ON r.department = v.department AND r.arrival <= s.arrival
      WHERE v.status = 'reward' QUALIFY row_number() OVER (PARTITION BY v.line_id ORDER BY r.arrival DESC, r.rule_id DESC) = 1)
SELECT employee_name, rule_id, department, threshold, line_id, employee_id, total FROM j
QUALIFY row_number() OVER (PARTITION BY employee_name, rule_id ORDER BY arrival, line_id) = 1"""

FEED_OUTPUTS_DELIVERY_SQL = f"""
WITH o AS (
  SELECT 'clicks' AS feed, channel AS output, line_id FROM ({AD_CLICK_SIDE_OUTPUTS_SQL})
  UNION ALL SELECT 'readings', 'main', line_id FROM ({READING_JUMP_ALERTS_SQL})
  UNION ALL SELECT 'sales', CASE WHEN status = 'reward' THEN 'main' ELSE 'side' END, line_id FROM ({SALES_THRESHOLD_REWARDS_SQL})
  UNION ALL SELECT 'text', 'main', line_id FROM ({GUARDED_WORD_COUNTS_SQL})
  UNION ALL SELECT CASE WHEN feed = 'rules' THEN 'sales' ELSE feed END, CASE WHEN feed = 'rules' THEN 'rejected_rules' ELSE 'rejected' END, line_id
  FROM ({FEED_REJECT_LEDGER_SQL})
),
e(feed, output) AS (VALUES ('clicks', 'main'), ('clicks', 'error'), ('clicks', 'correct'), ('clicks', 'rejected'), ('readings', 'main'), ('readings', 'rejected'),
  ('sales', 'main'), ('sales', 'side'), ('sales', 'rejected'), ('sales', 'rejected_rules'), ('text', 'main'), ('text', 'rejected'))
SELECT feed, output, count(line_id) AS rows, max(line_id) AS last_line_id FROM e LEFT JOIN o USING (feed, output) GROUP BY ALL"""

"""Reports over archived broker records, alone or together with the live feed.

Archived records have the full form in which a broker hands them over: next to
key and value, a time with its type (sender's or broker's) and headers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.telemetry import PORT_TOPIC, integer_ticks, port_stats_rows
from rivulet.plans.sqltext import ts as _ts
from rivulet.plans.telemetry import _PORT_ROWS, telemetry_records
from rivulet.session import scratch_path
from rivulet.sinks.files import read_monthly_table, write_monthly_table
from rivulet.sources.tables import read_table

#: ``ts_type`` of a record whose time is that of its arrival at the broker.
APPEND_TIME = 1
#: A measurement that takes longer than this to reach the broker is late.
LATE_MS = 1000

# Rates of one port that differ in these low bits are ranked in one task.
RATE_BLOCK_BITS = 20


def port_archive(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "port_archive")


def all_port_records(spark: SparkSession, base: str) -> DataFrame:
    """Port statistics records of the archive and of the live feed."""
    columns = ["topic", "partition", "offset", "key", "value", "ts"]
    return port_archive(spark, base).select(*columns).union(telemetry_records(spark, base, [PORT_TOPIC]).select(*columns))


def site_ingest_delays(spark: SparkSession, base: str) -> DataFrame:
    """Per site and month, how late measurements reached the broker.  The site
    comes from a record's first ``site`` header; records without one form a
    group of their own."""
    r = integer_ticks(port_archive(spark, base).where(F.col("ts_type") == APPEND_TIME))
    site = F.get(F.filter("headers", lambda h: h["key"] == "site"), 0)["value"].cast("string")
    r = r.select(site.alias("site"), F.date_format("ts", "yyyyMM").alias("month"),
                 (F.unix_millis("ts") - F.col("tick")).alias("delay"))
    return r.groupBy("site", "month").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("delay") > LATE_MS).alias("late_records"),
        F.max("delay").alias("max_delay_ms"))


def port_monthly_p95_rates(spark: SparkSession, base: str) -> DataFrame:
    """95th percentile (nearest rank) and peak of every port's bit rates per
    month of measurement.

    Equal rates are counted before anything is ranked, and a port's rates are
    ranked in blocks, so a busy port does not end up in one task.  Only the
    block that holds a port's percentile is ranked.  Blocks are as many as the
    ports and months allow, so they are joined where they lie."""
    rows = port_stats_rows(all_port_records(spark, base), only_timed=True)
    port = [F.date_format("time", "yyyyMM").alias("month"), F.col("nfid"), F.col("port")]
    rates = rows.select(F.explode(F.array(*[
        F.struct(F.struct(*port, F.lit(rate).alias("rate")).alias("series"), F.col(rate).alias("value"))
        for rate in ("recv_bps", "send_bps")])).alias("r")).select("r.*")
    counts = rates.groupBy("series", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("block", F.shiftright("value", RATE_BLOCK_BITS))
    series = Window.partitionBy("series")
    upto = series.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = counts.groupBy("series", "block").agg(F.sum("n").alias("size"), F.max("value").alias("greatest")).select(
        "series", "block", (F.sum("size").over(upto) - F.col("size")).alias("before"), "size",
        F.sum("size").over(series).alias("samples"), F.max("greatest").over(series).alias("greatest"))
    wanted = F.col("samples") * 95
    blocks = blocks.where((F.col("before") * 100 < wanted) & ((F.col("before") + F.col("size")) * 100 >= wanted))
    ranked = counts.join(blocks.hint("merge"), ["series", "block"])
    place = F.col("before") + F.sum("n").over(Window.partitionBy("series", "block").orderBy("value"))
    ranked = ranked.withColumn("place", place)
    reached = F.col("place") * 100 >= wanted
    is_recv = F.col("series.rate") == "recv_bps"
    return ranked.groupBy("series.month", "series.nfid", "series.port").agg(
        F.max("samples").alias("samples"),
        F.min(F.when(is_recv & reached, F.col("value"))).alias("recv_bps_p95"),
        F.min(F.when(~is_recv & reached, F.col("value"))).alias("send_bps_p95"),
        F.max(F.when(is_recv, F.col("greatest"))).alias("recv_bps_max"),
        F.max(F.when(~is_recv, F.col("greatest"))).alias("send_bps_max"))


def port_stats_monthly_layout(spark: SparkSession, base: str) -> DataFrame:
    """Load archived and live port statistics into one new table of month
    folders and list its rows in their stored order."""
    path = scratch_path(spark, "port-stats")
    write_monthly_table(port_stats_rows(all_port_records(spark, base)), path, "time")
    return read_monthly_table(spark, path).select(
        "month", "position", "time", "nfid", "port", "recv_byte", "send_byte")


# ---- reference SQL (DuckDB) ----

SITE_INGEST_DELAYS_SQL = f"""
WITH r AS (
  SELECT decode(list_filter(headers, lambda h: h.key = 'site')[1].value) AS site, {_ts('ts')} AS t,
    CASE WHEN coalesce(json_valid(decode(value)), false) THEN decode(value) ELSE 'null' END AS v
  FROM port_archive WHERE ts_type = 1
),
k AS (SELECT site, t, json_extract_string(v, '$.timetick') AS tick FROM r WHERE json_type(v) = 'OBJECT'),
d AS (
  SELECT site, strftime(t, '%Y%m') AS month, epoch_ms(t) - TRY_CAST(tick AS BIGINT) AS delay FROM k
  WHERE regexp_full_match(tick, '[0-9]+') AND TRY_CAST(tick AS BIGINT) IS NOT NULL
)
SELECT site, month, count(*) AS records, count(*) FILTER (delay > 1000) AS late_records, max(delay) AS max_delay_ms
FROM d GROUP BY site, month"""

_RECORDS = """FROM (SELECT topic, partition, "offset", value, ts FROM topic_records
    UNION ALL SELECT topic, partition, "offset", value, ts FROM port_archive)"""

ALL_PORT_ROWS_SQL = f"WITH {_PORT_ROWS.replace('FROM topic_records', _RECORDS)} SELECT * FROM port_rows"

PORT_MONTHLY_P95_RATES_SQL = f"""
WITH p AS (SELECT *, strftime(time, '%Y%m') AS month FROM ({ALL_PORT_ROWS_SQL}) WHERE time <> TIMESTAMP '1979-01-01'),
n AS (
  SELECT *, count(*) OVER (PARTITION BY month, nfid, port) AS samples,
    row_number() OVER (PARTITION BY month, nfid, port ORDER BY recv_bps) AS recv_place,
    row_number() OVER (PARTITION BY month, nfid, port ORDER BY send_bps) AS send_place
  FROM p
)
SELECT month, nfid, port, any_value(samples) AS samples,
  min(recv_bps) FILTER (recv_place * 100 >= samples * 95) AS recv_bps_p95,
  min(send_bps) FILTER (send_place * 100 >= samples * 95) AS send_bps_p95,
  max(recv_bps) AS recv_bps_max, max(send_bps) AS send_bps_max
FROM n GROUP BY month, nfid, port"""

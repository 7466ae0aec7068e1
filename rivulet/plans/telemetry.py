"""Network telemetry from broker records: validation, warehouse rows,
window totals, jump alerts and late-arrival flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.render import values_tuple
from rivulet.operators.alerts import jumps
from rivulet.operators.running import time_block
from rivulet.operators.telemetry import (
    ACCOUNT_TOPIC,
    PORT_TOPIC,
    SESSION_FIELDS,
    SESSION_TOPIC,
    TELEMETRY_TOPICS,
    account_flow_rows,
    classify,
    daily_log_view,
    measurement_time,
    port_stats_rows,
    rejected,
    session_status_rows,
)
from rivulet.operators.windows import flag_late
from rivulet.plans.sqltext import ts as _ts
from rivulet.sources.broker import select_topics
from rivulet.sources.tables import read_table

LOG_TOPIC = "app-log"

# A scan with no key runs one task per block: keep blocks short.
GLOBAL_BLOCK_SECONDS = 10


def topic_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "topic_records")


def telemetry_records(spark: SparkSession, base: str, topics=TELEMETRY_TOPICS) -> DataFrame:
    """Records of the given topics."""
    return select_topics(topic_records(spark, base), topics)


def telemetry_record_validation(spark: SparkSession, base: str) -> DataFrame:
    """Every telemetry record with the loaders' verdict and the size of its
    ``data`` array."""
    d = classify(telemetry_records(spark, base))
    return d.select("topic", "partition", "offset", "status", "elements")


def port_stats_jdbc_load(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse rows of port statistics: one per port element of every
    accepted type 5 record."""
    return port_stats_rows(telemetry_records(spark, base, [PORT_TOPIC]))


def account_flows_jdbc_load(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse rows of account flows: one per MAC element of every accepted
    type 6 record."""
    return account_flow_rows(telemetry_records(spark, base, [ACCOUNT_TOPIC]))


def session_status_flatten(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per accepted session status record (type 1)."""
    return session_status_rows(telemetry_records(spark, base, [SESSION_TOPIC]))


def port_stats_bulk_load(spark: SparkSession, base: str) -> DataFrame:
    """Port statistics rendered as SQL ``VALUES`` tuples for bulk loading."""
    rows = port_stats_rows(telemetry_records(spark, base, [PORT_TOPIC]))
    return rows.select(values_tuple(rows).alias("tuple"))


_PORT_SUMS = ["recv_byte", "send_byte", "recv_drop_pkt", "send_drop_pkt", "recv_err_pkt", "send_err_pkt"]


def port_traffic_window_totals(spark: SparkSession, base: str) -> DataFrame:
    """Port traffic per device in 5-minute windows of measurement time."""
    rows = port_stats_rows(telemetry_records(spark, base, [PORT_TOPIC]))
    g = rows.groupBy("nfid", F.window("time", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("elements"), *[F.sum(c).cast("bigint").alias(c) for c in _PORT_SUMS])
    return g.select("nfid", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "elements", *_PORT_SUMS)


_ACCOUNT_SUMS = ["recv_byte", "send_byte", "recv_byte_add", "send_byte_add"]


def account_flow_window_totals(spark: SparkSession, base: str) -> DataFrame:
    """Account traffic per device and VNI in 5-minute windows, with the
    number of distinct MACs.  Rows are first combined per MAC, so the
    distinct count needs no second pass over the elements."""
    rows = account_flow_rows(telemetry_records(spark, base, [ACCOUNT_TOPIC]))
    keys = ["nfid", "vni", F.window("time", "5 minutes").alias("w")]
    per_mac = rows.groupBy(*keys, "mac").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in _ACCOUNT_SUMS])
    g = per_mac.groupBy("nfid", "vni", "w").agg(
        F.count("mac").alias("macs"), F.sum("n").cast("bigint").alias("elements"),
        *[F.sum(c).cast("bigint").alias(c) for c in _ACCOUNT_SUMS])
    return g.select("nfid", "vni", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "macs", "elements", *_ACCOUNT_SUMS)


def account_flow_rate_jumps(spark: SparkSession, base: str) -> DataFrame:
    """MAC elements whose received bit rate is more than 600 away from the
    previous measurement of the same device and MAC, in arrival order."""
    rows = account_flow_rows(telemetry_records(spark, base, [ACCOUNT_TOPIC]), with_source=True)
    order = ["ts", "partition", "offset", "pos"]
    d = jumps(rows, ["nfid", "mac"], "recv_bps", order, time_block("ts", 3600), 600,
              previous="previous_recv_bps")
    return d.select("partition", "offset", "pos", "nfid", "mac", "time", "recv_bps", "previous_recv_bps")


def device_message_rate_windows(spark: SparkSession, base: str) -> DataFrame:
    """Records and value bytes per topic and device key in 1-minute windows
    of broker time (a null key is its own group)."""
    r = topic_records(spark, base)
    g = r.groupBy("topic", F.col("key").cast("string").alias("nfid"), F.window("ts", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("value_bytes"))
    return g.select("topic", "nfid", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "records", "value_bytes")


def app_log_daily_view(spark: SparkSession, base: str) -> DataFrame:
    """Day, level and message of every accepted JSON log row."""
    return daily_log_view(select_topics(topic_records(spark, base), [LOG_TOPIC]))


def log_level_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Log rows per day and level (levels compared as exact text)."""
    v = daily_log_view(select_topics(topic_records(spark, base), [LOG_TOPIC]))
    return v.groupBy("day", "level").agg(F.count(F.lit(1)).alias("count"))


def late_telemetry_records(spark: SparkSession, base: str) -> DataFrame:
    """Telemetry records whose 1-minute measurement-time window had closed,
    with 1 second of allowed disorder, before they arrived."""
    m = measurement_time(telemetry_records(spark, base))
    order = ["ts", "partition", "offset", "topic"]
    d = flag_late(m, F.col("event_time"), order, time_block("ts", GLOBAL_BLOCK_SECONDS), "1 minute", "1 second")
    return d.select("topic", "partition", "offset", "event_time", "window_start", "late")


# ---- reference SQL (DuckDB) ----

_PORT_COUNTERS = ["recv_pkt", "recv_byte", "recv_drop_pkt", "recv_err_pkt", "recv_pps", "recv_bps",
                  "send_pkt", "send_byte", "send_drop_pkt", "send_err_pkt", "send_pps", "send_bps"]
_ACCOUNT_COUNTERS = ["recv_pkt", "recv_byte", "recv_drop_pkt", "recv_bps", "recv_pkt_add", "recv_byte_add",
                     "send_pkt", "send_byte", "send_drop_pkt", "send_bps", "send_pkt_add", "send_byte_add"]


def _int_ok(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '-?[0-9]+') AND TRY_CAST({x} AS BIGINT) IS NOT NULL, false)"


def _elem(name: str) -> str:
    return "json_extract_string(e, '$." + name + "')"


_COUNTER_BAD = " OR ".join("NOT " + _int_ok(_elem(c)) for c in _PORT_COUNTERS)

_TICK_TIME = """CASE WHEN tick IS NULL OR regexp_full_match(tick, '\\s*') THEN TIMESTAMP '1979-01-01 00:00:00'
  ELSE make_timestamp((CAST(trim(tick) AS BIGINT) // 1000) * 1000000) END"""

_CLASSIFIED = f"""
rec AS (
  SELECT topic, partition, "offset", {_ts('ts')} AS t, decode(value) AS v FROM topic_records
  WHERE topic IN ('nf-port-stats', 'nf-account-flows', 'nf-session-status')
),
safe AS (
  SELECT *, CASE WHEN coalesce(json_valid(v), false) THEN v ELSE 'null' END AS vs FROM rec
),
j AS (
  SELECT *, v IS NOT NULL AND v <> '' AND v <> 'null' AS has_value, json_type(vs) = 'OBJECT' AS is_obj FROM safe
),
k AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(vs, '$.data') END AS dtype,
    CASE WHEN is_obj THEN json_type(vs, '$.account') END AS atype,
    CASE WHEN is_obj THEN json_extract_string(vs, '$.timetick') END AS tick,
    CASE WHEN is_obj AND json_type(vs, '$.data') = 'ARRAY' THEN json_extract(vs, '$.data[*]') END AS items
  FROM j
),
classified AS (
  SELECT *,
    CASE WHEN NOT has_value THEN 'no_value'
      WHEN NOT is_obj THEN 'bad_json'
      WHEN dtype IS NULL OR dtype = 'NULL'
        OR (topic <> 'nf-session-status' AND dtype <> 'ARRAY')
        OR (topic = 'nf-session-status' AND dtype NOT IN ('OBJECT', 'ARRAY')) THEN 'missing_data'
      WHEN topic = 'nf-account-flows' AND coalesce(atype, 'NULL') <> 'OBJECT' THEN 'missing_account'
      WHEN NOT (tick IS NULL OR regexp_full_match(tick, '\\s*')
        OR coalesce(regexp_full_match(CASE WHEN topic = 'nf-account-flows' THEN trim(tick) ELSE tick END, '[0-9]+')
                    AND TRY_CAST(trim(tick) AS BIGINT) IS NOT NULL, false)) THEN 'bad_timetick'
      WHEN topic = 'nf-port-stats' AND coalesce(list_bool_or(list_transform(items, lambda e: {_COUNTER_BAD})), false)
        THEN 'bad_counter'
      WHEN dtype = 'ARRAY' AND len(items) = 0 THEN 'empty_data'
      WHEN topic = 'nf-session-status' AND dtype = 'ARRAY' THEN 'missing_data'
      ELSE 'ok' END AS status,
    CASE WHEN dtype = 'ARRAY' THEN CAST(len(items) AS INTEGER) END AS elements
  FROM k
)"""

TELEMETRY_RECORD_VALIDATION_SQL = f"""
WITH {_CLASSIFIED}
SELECT topic, partition, "offset", status, elements FROM classified"""

_PORT_COLS = ", ".join(f"CAST({_elem(c)} AS BIGINT) AS {c}" for c in _PORT_COUNTERS)

_PORT_ROWS = f"""{_CLASSIFIED},
port_items AS (
  SELECT partition, "offset", t, vs AS v, tick, UNNEST(items) AS e FROM classified
  WHERE topic = 'nf-port-stats' AND status = 'ok'
),
port_rows AS (
  SELECT json_extract_string(v, '$.nfid') AS nfid, json_extract_string(v, '$.type') AS type,
    {_elem('port')} AS port, {_elem('port_speed')} AS port_speed, {_elem('fix_speed')} AS fix_speed,
    {_PORT_COLS},
    {_TICK_TIME} AS time
  FROM port_items
)"""

PORT_STATS_JDBC_LOAD_SQL = f"WITH {_PORT_ROWS} SELECT * FROM port_rows"


def _quoted(x: str) -> str:
    return "coalesce('''' || replace(replace(" + x + ", '\\', '\\\\'), '''', '\\''') || '''', 'NULL')"


def _bare(x: str) -> str:
    return "coalesce(CAST(" + x + " AS VARCHAR), 'NULL')"


_TUPLE_PARTS = ", ".join(
    [_quoted(c) for c in ["nfid", "type", "port", "port_speed", "fix_speed"]]
    + [_bare(c) for c in _PORT_COUNTERS]
    + ["coalesce('''' || strftime(time, '%Y-%m-%d %H:%M:%S') || '''', 'NULL')"])

PORT_STATS_BULK_LOAD_SQL = f"""WITH {_PORT_ROWS}
SELECT '(' || concat_ws(',', {_TUPLE_PARTS}) || ')' AS tuple FROM port_rows"""

_FIVE_MIN = 300000000

_PORT_SUM_COLS = ", ".join(f"sum({c})::BIGINT AS {c}" for c in _PORT_SUMS)

PORT_TRAFFIC_WINDOW_TOTALS_SQL = f"""WITH {_PORT_ROWS}
SELECT nfid, make_timestamp((epoch_us(time) // {_FIVE_MIN}) * {_FIVE_MIN}) AS window_start,
  make_timestamp((epoch_us(time) // {_FIVE_MIN}) * {_FIVE_MIN} + {_FIVE_MIN}) AS window_end,
  count(*) AS elements, {_PORT_SUM_COLS}
FROM port_rows GROUP BY nfid, epoch_us(time) // {_FIVE_MIN}"""


def _lenient(c: str) -> str:
    x = "trim(" + _elem(c) + ")"
    return f"coalesce(CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END, 0) AS {c}"


_ACCOUNT_COLS = ", ".join(_lenient(c) for c in _ACCOUNT_COUNTERS)

_ACCOUNT_ROWS = f"""{_CLASSIFIED},
account_items AS (
  SELECT partition, "offset", t, vs AS v, tick, UNNEST(items) AS e, UNNEST(range(len(items))) AS pos FROM classified
  WHERE topic = 'nf-account-flows' AND status = 'ok'
),
account_rows AS (
  SELECT partition, "offset", t, CAST(pos AS INTEGER) AS pos,
    json_extract_string(v, '$.nfid') AS nfid, json_extract_string(v, '$.type') AS type,
    json_extract_string(v, '$.account.vni') AS vni, json_extract_string(v, '$.account.pvlan') AS pvlan,
    json_extract_string(v, '$.account.cvlan') AS cvlan, {_elem('mac')} AS mac,
    {_ACCOUNT_COLS},
    {_TICK_TIME} AS time
  FROM account_items
)"""

ACCOUNT_FLOWS_JDBC_LOAD_SQL = f"""WITH {_ACCOUNT_ROWS}
SELECT nfid, type, vni, pvlan, cvlan, mac, {", ".join(_ACCOUNT_COUNTERS)}, time FROM account_rows"""

_ACCOUNT_SUM_COLS = ", ".join(f"sum({c})::BIGINT AS {c}" for c in _ACCOUNT_SUMS)

ACCOUNT_FLOW_WINDOW_TOTALS_SQL = f"""WITH {_ACCOUNT_ROWS}
SELECT nfid, vni, make_timestamp((epoch_us(time) // {_FIVE_MIN}) * {_FIVE_MIN}) AS window_start,
  make_timestamp((epoch_us(time) // {_FIVE_MIN}) * {_FIVE_MIN} + {_FIVE_MIN}) AS window_end,
  count(DISTINCT mac) AS macs, count(*) AS elements, {_ACCOUNT_SUM_COLS}
FROM account_rows GROUP BY nfid, vni, epoch_us(time) // {_FIVE_MIN}"""

ACCOUNT_FLOW_RATE_JUMPS_SQL = f"""WITH {_ACCOUNT_ROWS},
l AS (SELECT *, lag(recv_bps) OVER (PARTITION BY nfid, mac ORDER BY t, partition, "offset", pos) AS previous_recv_bps
      FROM account_rows)
SELECT partition, "offset", pos, nfid, mac, time, recv_bps, previous_recv_bps FROM l
WHERE abs(recv_bps - previous_recv_bps) > 600"""


def _session_col(name: str, kind: str) -> str:
    x = "json_extract_string(vs, '$.data." + name + "')"
    num = f"CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"
    if kind == "string":
        return f"{x} AS {name}"
    if kind == "bigint":
        return f"{num} AS {name}"
    return f"make_timestamp(({num}) * 1000000) AS {name}"


_SESSION_COLS = ", ".join(_session_col(n, k) for n, k in SESSION_FIELDS)

SESSION_STATUS_FLATTEN_SQL = f"""WITH {_CLASSIFIED}
SELECT json_extract_string(vs, '$.nfid') AS nfid, {_TICK_TIME} AS time, {_SESSION_COLS}
FROM classified WHERE topic = 'nf-session-status' AND status = 'ok'"""

DEVICE_MESSAGE_RATE_WINDOWS_SQL = """
SELECT topic, decode(key) AS nfid, make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS window_start,
  make_timestamp((epoch_us(ts) // 60000000) * 60000000 + 60000000) AS window_end,
  count(*) AS records, coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes
FROM topic_records GROUP BY topic, decode(key), epoch_us(ts) // 60000000"""

_LOG_ROWS = """
lines AS (SELECT UNNEST(string_split(decode(value), chr(10))) AS line FROM topic_records WHERE topic = 'app-log'),
safe AS (
  SELECT CASE WHEN coalesce(json_valid(line), false) THEN line ELSE 'null' END AS line
  FROM lines WHERE NOT regexp_full_match(line, '\\s*')
),
parsed AS (
  SELECT line, CASE WHEN json_type(line) = 'OBJECT' THEN json_extract_string(line, '$.timestamp') END AS stamp
  FROM safe
),
logs AS (
  SELECT CAST(try_strptime(stamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS day,
    json_extract_string(line, '$.level') AS level, json_extract_string(line, '$.message') AS message
  FROM parsed
  WHERE regexp_full_match(stamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(stamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)"""

APP_LOG_DAILY_VIEW_SQL = f"WITH {_LOG_ROWS} SELECT day, level, message FROM logs"

LOG_LEVEL_DAILY_COUNTS_SQL = f"WITH {_LOG_ROWS} SELECT day, level, count(*) AS count FROM logs GROUP BY day, level"

LATE_TELEMETRY_RECORDS_SQL = f"""WITH {_CLASSIFIED},
counted AS (
  SELECT topic, partition, "offset", t, CAST(tick AS BIGINT) AS ms FROM classified
  WHERE is_obj AND coalesce(regexp_full_match(tick, '[0-9]+') AND TRY_CAST(tick AS BIGINT) IS NOT NULL, false)
),
m AS (SELECT *, max(ms) OVER (ORDER BY t, partition, "offset", topic ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS seen FROM counted)
SELECT topic, partition, "offset", make_timestamp(ms * 1000) AS event_time,
  make_timestamp((ms // 60000) * 60000000) AS window_start,
  coalesce((ms // 60000) * 60000 + 60000 <= seen - 1000, false) AS late
FROM m"""


def telemetry_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Telemetry records the loaders reject, with the reason; records without
    a value and empty data arrays are not errors and are not quarantined."""
    return rejected(telemetry_records(spark, base))


TELEMETRY_QUARANTINE_SQL = f"""
WITH {_CLASSIFIED}
SELECT topic, partition, "offset", status AS reason FROM classified
WHERE status NOT IN ('ok', 'no_value', 'empty_data')"""


def telemetry_distinct_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every telemetry message once, at its first delivery, with the number of
    deliveries and the first and last time of them.  Deliveries of a message
    are equal in topic, key and value, however far apart they lie; records
    without a value carry no message."""
    r = telemetry_records(spark, base).where(F.octet_length("value") > 0).where(F.col("value") != F.lit(b"null"))
    m = r.groupBy("topic", "key", "value").agg(
        F.min(F.struct("ts", "partition", "offset")).alias("first"), F.count(F.lit(1)).alias("deliveries"),
        F.max("ts").alias("last_ts"))
    return m.select("topic", "first.partition", "first.offset", F.col("key").cast("string").alias("nfid"),
                    F.col("value").cast("string").alias("value"), "deliveries", F.col("first.ts").alias("first_ts"), "last_ts")


TELEMETRY_DISTINCT_MESSAGES_SQL = f"""
WITH m AS (
  SELECT topic, key, value, count(*) AS deliveries, max({_ts('ts')}) AS last_ts,
    min(struct_pack(t := {_ts('ts')}, p := partition, o := "offset")) AS f
  FROM topic_records
  WHERE topic IN ('nf-port-stats', 'nf-account-flows', 'nf-session-status') AND octet_length(value) > 0 AND decode(value) <> 'null'
  GROUP BY topic, key, value
)
SELECT topic, f.p AS partition, f.o AS "offset", decode(key) AS nfid, decode(value) AS value, deliveries, f.t AS first_ts, last_ts
FROM m"""

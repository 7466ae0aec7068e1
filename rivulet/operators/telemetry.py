"""Nested JSON telemetry from the broker, checked and flattened into
warehouse rows.

Three message types arrive on their own topics:

* port statistics (type 5): ``data`` is an array with one object per port;
* account flows (type 6): an ``account`` object and one ``data`` object per
  MAC address;
* session status (type 1): ``data`` is one object of 27 fields.

Every JSON leaf is read as text first and cast afterwards, so quoted numbers
(``"12"``) are accepted and a malformed leaf can be reported instead of
silently turning into null.  A message is parsed once, with its topic's whole
schema and a corrupt-record column; only messages that do not fit (malformed
JSON, ``data`` that is not an array, ...) are parsed again as an envelope to
find out why.  No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.text import is_one_json, strip
from rivulet.functions.time import LAST_SECOND, epoch_seconds_to_ts, tick_state, tick_to_time
from rivulet.operators.parsing import with_parsed

PORT_TOPIC = "nf-port-stats"
ACCOUNT_TOPIC = "nf-account-flows"
SESSION_TOPIC = "nf-session-status"
TELEMETRY_TOPICS = (PORT_TOPIC, ACCOUNT_TOPIC, SESSION_TOPIC)

# Fields of one port element (type 5), text first, then counters.
PORT_TEXT_FIELDS = ["port", "port_speed", "fix_speed"]
PORT_COUNTERS = [
    "recv_pkt", "recv_byte", "recv_drop_pkt", "recv_err_pkt", "recv_pps", "recv_bps",
    "send_pkt", "send_byte", "send_drop_pkt", "send_err_pkt", "send_pps", "send_bps",
]

# Account fields and the counters of one MAC element (type 6).
ACCOUNT_FIELDS = ["vni", "pvlan", "cvlan"]
ACCOUNT_COUNTERS = [
    "recv_pkt", "recv_byte", "recv_drop_pkt", "recv_bps", "recv_pkt_add", "recv_byte_add",
    "send_pkt", "send_byte", "send_drop_pkt", "send_bps", "send_pkt_add", "send_byte_add",
]

# The 27 fields of a session status object (type 1), with their types.
SESSION_FIELDS = [
    ("account", "string"), ("pppoe_first_err", "bigint"), ("pppoe_first_err_time", "epoch_seconds"),
    ("pppoe_current_err", "bigint"), ("pppoe_session", "bigint"), ("ipv4_wan_ip", "string"),
    ("ipv6_wan_ip", "string"), ("ipv4_wan_status", "string"), ("ipv4_lan_status", "string"),
    ("ipv6_wan_status", "string"), ("ipv6_lan_status", "string"), ("pd_prefix", "string"),
    ("pd_prefix_len", "bigint"), ("pri_dns_v6", "string"), ("second_dns_v6", "string"),
    ("prefer_time", "bigint"), ("valid_time", "bigint"), ("up_bytes", "bigint"), ("dn_bytes", "bigint"),
    ("up_pkts", "bigint"), ("dn_pkts", "bigint"), ("up_bps", "bigint"), ("dn_bps", "bigint"),
    ("up_pkts_add", "bigint"), ("dn_pkts_add", "bigint"), ("up_bytes_add", "bigint"),
    ("dn_bytes_add", "bigint"),
]

_BAD = "_corrupt"


def _text_struct(names: list[str], corrupt: bool = False) -> T.StructType:
    fields = [T.StructField(n, T.StringType()) for n in names]
    if corrupt:
        fields.append(T.StructField(_BAD, T.StringType()))
    return T.StructType(fields)


ENVELOPE_SCHEMA = _text_struct(["msg_type", "nfid", "type", "timetick", "account", "data"], corrupt=True)
PORT_ITEMS_SCHEMA = T.ArrayType(_text_struct(PORT_TEXT_FIELDS + PORT_COUNTERS))
ACCOUNT_ITEMS_SCHEMA = T.ArrayType(_text_struct(["mac"] + ACCOUNT_COUNTERS))
ACCOUNT_SCHEMA = _text_struct(ACCOUNT_FIELDS)
SESSION_DATA_SCHEMA = _text_struct([n for n, _ in SESSION_FIELDS])

_JSON_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BAD,
              "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Record statuses, in the order they are tested.
STATUSES = [
    "no_value", "bad_json", "missing_data", "missing_account",
    "bad_timetick", "bad_counter", "empty_data", "ok",
]


def strict_int(text: Column) -> Column:
    """A bigint from integer text (optional minus, ASCII digits); null for
    anything else, including text with spaces or a fraction."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))


def lenient_counter(text: Column) -> Column:
    """A bigint from integer text with surrounding white space allowed; 0 for
    a missing, null or unreadable counter."""
    t = strip(text)
    return F.coalesce(F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast("bigint")), F.lit(0).cast("bigint"))


def _starts(text: Column, ch: str) -> Column:
    """The text's first non-white-space character is ``ch``."""
    return F.coalesce(text.rlike("^\\s*\\" + ch), F.lit(False))


def parse_envelope(records: DataFrame) -> DataFrame:
    """Decode ``value`` bytes as UTF-8 text and parse the JSON envelope.

    Adds ``text`` (the value as text), ``doc`` (the envelope with every leaf
    as text, nested objects and arrays as JSON text) and ``is_object`` (the
    value parsed as one JSON object)."""
    text = F.col("value").cast("string")
    d = records.withColumn("text", text)
    d = with_parsed(d, "doc", F.from_json("text", ENVELOPE_SCHEMA, _JSON_OPTS))
    is_object = F.col("doc").isNotNull() & F.col(f"doc.{_BAD}").isNull() & _starts(F.col("text"), "{") & is_one_json(F.col("text"))
    return d.withColumn("is_object", F.coalesce(is_object, F.lit(False)))


def _no_value(text: Column) -> Column:
    return text.isNull() | (text == F.lit("")) | (text == F.lit("null"))


_HEAD = ["msg_type", "nfid", "type", "timetick"]


def _typed(extra: list[T.StructField]) -> T.StructType:
    fields = [T.StructField(n, T.StringType()) for n in _HEAD] + extra
    return T.StructType(fields + [T.StructField(_BAD, T.StringType())])


# Whole-message schemas per topic (leaves as text).  A message whose shape
# does not fit (``data`` not an array, ``account`` not an object, ...) is
# flagged in the corrupt-record column and classified from its envelope.
PORT_DOC_SCHEMA = _typed([T.StructField("data", PORT_ITEMS_SCHEMA)])
ACCOUNT_DOC_SCHEMA = _typed([T.StructField("account", ACCOUNT_SCHEMA), T.StructField("data", ACCOUNT_ITEMS_SCHEMA)])
SESSION_DOC_SCHEMA = _typed([T.StructField("data", SESSION_DATA_SCHEMA)])


def classify(records: DataFrame) -> DataFrame:
    """One status per telemetry record: whether the warehouse loaders accept
    it and, if not, the first reason.  Adds ``status``, ``elements`` (size of
    ``data`` when it is an array), ``doc`` (nfid, type, timetick) and the
    parsed ``port_items`` / ``account_items`` / ``account_doc`` /
    ``session_doc`` used by the flatteners.

    Well-formed messages are parsed once, with their topic's whole schema.
    Only messages that do not fit it (malformed JSON, unexpected shapes) are
    parsed again as an envelope, whose ``data`` and ``account`` are then read
    according to what they turn out to be.

    What this function returned before is taken as it is, so one parse can
    serve several outputs."""
    if {"status", "doc", "port_items", "account_items", "session_doc"} <= set(records.columns):
        return records
    topic = F.col("topic")
    text = F.col("text")
    d = records.withColumn("text", F.col("value").cast("string"))
    typed = F.struct(
        F.when(topic == PORT_TOPIC, F.from_json(text, PORT_DOC_SCHEMA, _JSON_OPTS)).alias("p"),
        F.when(topic == ACCOUNT_TOPIC, F.from_json(text, ACCOUNT_DOC_SCHEMA, _JSON_OPTS)).alias("a"),
        F.when(topic == SESSION_TOPIC, F.from_json(text, SESSION_DOC_SCHEMA, _JSON_OPTS)).alias("s"),
    )
    d = with_parsed(d, "__t", typed)
    p, a, s_ = F.col("__t.p"), F.col("__t.a"), F.col("__t.s")
    fits = ((p.isNotNull() | a.isNotNull() | s_.isNotNull())
            & F.coalesce(p[_BAD], a[_BAD], s_[_BAD]).isNull()
            & _starts(text, "{"))
    d = d.withColumn("__fast", F.coalesce(fits, F.lit(False)))

    # envelope path, only for messages that did not fit their schema
    env = F.when(~F.col("__fast"), F.from_json(text, ENVELOPE_SCHEMA, _JSON_OPTS))
    d = with_parsed(d, "__env", env)
    e_data = F.col("__env.data")
    e_array = _starts(e_data, "[")
    slow = F.struct(
        F.when(e_array & (topic == PORT_TOPIC), F.from_json(e_data, PORT_ITEMS_SCHEMA)).alias("port_items"),
        F.when(e_array & (topic == ACCOUNT_TOPIC), F.from_json(e_data, ACCOUNT_ITEMS_SCHEMA)).alias("account_items"),
        F.when((topic == ACCOUNT_TOPIC) & _starts(F.col("__env.account"), "{"),
               F.from_json(F.col("__env.account"), ACCOUNT_SCHEMA)).alias("account_doc"),
        F.when((topic == SESSION_TOPIC) & _starts(e_data, "{"),
               F.from_json(e_data, SESSION_DATA_SCHEMA)).alias("session_doc"),
    )
    d = with_parsed(d, "__slow", F.when(~F.col("__fast"), slow))

    fast = F.col("__fast")
    d = d.withColumn("doc", F.when(fast, F.struct(*[F.coalesce(p[n], a[n], s_[n]).alias(n) for n in _HEAD]))
                     .otherwise(F.struct(*[F.col(f"__env.{n}").alias(n) for n in _HEAD])))
    d = d.withColumn("port_items", F.when(fast, p["data"]).otherwise(F.col("__slow.port_items")))
    d = d.withColumn("account_items", F.when(fast, a["data"]).otherwise(F.col("__slow.account_items")))
    d = d.withColumn("account_doc", F.when(fast, a["account"]).otherwise(F.col("__slow.account_doc")))
    d = d.withColumn("session_doc", F.when(fast, s_["data"]).otherwise(F.col("__slow.session_doc")))

    # what ``data`` is: missing (absent or null), an array, an object, or other
    fast_kind = F.when(p["data"].isNotNull() | a["data"].isNotNull(), "array") \
        .when(s_["data"].isNotNull(), "object").otherwise("missing")
    slow_kind = F.when(e_data.isNull(), "missing").when(e_array, "array") \
        .when(_starts(e_data, "{"), "object").otherwise("other")
    d = d.withColumn("__kind", F.when(fast, fast_kind).otherwise(slow_kind))
    is_array = F.col("__kind") == "array"
    d = d.withColumn(
        "elements",
        F.when(is_array, F.coalesce(F.size("port_items"), F.size("account_items"),
                                    F.json_array_length(e_data))).cast("int"),
    )
    is_object = is_one_json(text) & (fast | F.coalesce(
        F.col("__env").isNotNull() & F.col(f"__env.{_BAD}").isNull() & _starts(text, "{"), F.lit(False)))

    # all 12 counters of an element as one comma-joined text checked by one
    # pattern (a null becomes "x", a comma inside a value changes the count),
    # then the 64-bit range by casting
    joined = "concat_ws(',', " + ", ".join(f"coalesce(e.{c}, 'x')" for c in PORT_COUNTERS) + ")"
    pattern = "^(-?[0-9]+,){%d}-?[0-9]+\\\\z" % (len(PORT_COUNTERS) - 1)
    in_range = " and ".join(f"try_cast(e.{c} as bigint) is not null" for c in PORT_COUNTERS)
    counter_ok = f"{joined} rlike '{pattern}' and {in_range}"
    bad_counter = F.when(
        topic == PORT_TOPIC,
        F.col("port_items").isNull() | F.expr(f"exists(port_items, e -> e is null or not ({counter_ok}))"),
    ).otherwise(F.lit(False))

    usable = F.when(topic == SESSION_TOPIC, F.col("__kind").isin("object", "array")).otherwise(is_array)
    tick = tick_state(F.col("doc.timetick"), trim=False)
    tick6 = tick_state(F.col("doc.timetick"), trim=True)
    bad_tick = F.when(topic == ACCOUNT_TOPIC, tick6 == "bad").otherwise(tick == "bad")

    status = (
        F.when(_no_value(text), "no_value")
        .when(~is_object, "bad_json")
        .when((F.col("__kind") == "missing") | ~usable, "missing_data")
        .when((topic == ACCOUNT_TOPIC) & F.col("account_doc").isNull(), "missing_account")
        .when(bad_tick, "bad_timetick")
        .when(bad_counter, "bad_counter")
        .when(is_array & (F.col("elements") == 0), "empty_data")
        .when((topic == SESSION_TOPIC) & is_array, "missing_data")
        .otherwise("ok")
    )
    d = d.withColumn("status", status).withColumn("is_object", is_object)
    return d.drop("__t", "__fast", "__env", "__slow", "__kind")


def _records_of(records: DataFrame, topic: str) -> DataFrame:
    return classify(records.where(F.col("topic") == topic))


def port_stats_rows(records: DataFrame, with_source: bool = False, only_timed: bool = False) -> DataFrame:
    """Flatten accepted type 5 records: one row per port element, repeating
    ``nfid`` and ``type``.  Counters are bigint; ``time`` is the tick cut to
    seconds, or the sentinel time when the tick is missing or blank;
    ``only_timed`` leaves out records without a tick."""
    d = _records_of(records, PORT_TOPIC).where(F.col("status") == "ok")
    if only_timed:
        d = d.where(tick_state(F.col("doc.timetick")) == "ok")
    d = d.select(
        "topic", "partition", "offset", "ts",
        F.col("doc.nfid").alias("nfid"), F.col("doc.type").alias("type"),
        tick_to_time(F.col("doc.timetick")).alias("time"),
        F.posexplode("port_items").alias("pos", "e"),
    )
    cols = [F.col("nfid"), F.col("type")]
    cols += [F.col(f"e.{c}").alias(c) for c in PORT_TEXT_FIELDS]
    # accepted records passed the counter check, so every counter is integer text
    cols += [F.col(f"e.{c}").try_cast("bigint").alias(c) for c in PORT_COUNTERS]
    cols += [F.col("time")]
    if with_source:
        cols = [F.col("topic"), F.col("partition"), F.col("offset"), F.col("ts"), F.col("pos").cast("int").alias("pos")] + cols
    return d.select(*cols)


def account_flow_rows(records: DataFrame, with_source: bool = False) -> DataFrame:
    """Flatten accepted type 6 records: one row per MAC element, repeating
    ``nfid``, ``type`` and the account ids as text.  A missing or null counter
    is 0."""
    d = _records_of(records, ACCOUNT_TOPIC).where(F.col("status") == "ok")
    d = d.select(
        "topic", "partition", "offset", "ts",
        F.col("doc.nfid").alias("nfid"), F.col("doc.type").alias("type"),
        *[F.col(f"account_doc.{a}").alias(a) for a in ACCOUNT_FIELDS],
        tick_to_time(F.col("doc.timetick"), trim=True).alias("time"),
        F.posexplode("account_items").alias("pos", "e"),
    )
    cols = [F.col("nfid"), F.col("type")] + [F.col(a) for a in ACCOUNT_FIELDS] + [F.col("e.mac").alias("mac")]
    cols += [lenient_counter(F.col(f"e.{c}")).alias(c) for c in ACCOUNT_COUNTERS]
    cols += [F.col("time")]
    if with_source:
        cols = [F.col("topic"), F.col("partition"), F.col("offset"), F.col("ts"), F.col("pos").cast("int").alias("pos")] + cols
    return d.select(*cols)


def session_status_rows(records: DataFrame) -> DataFrame:
    """Flatten accepted type 1 records into one typed row each."""
    d = _records_of(records, SESSION_TOPIC).where(F.col("status") == "ok")
    cols = [F.col("doc.nfid").alias("nfid"), tick_to_time(F.col("doc.timetick")).alias("time")]
    for name, kind in SESSION_FIELDS:
        c = F.col(f"session_doc.{name}")
        if kind == "string":
            cols.append(c.alias(name))
        elif kind == "bigint":
            cols.append(strict_int(c).alias(name))
        else:
            cols.append(epoch_seconds_to_ts(strict_int(c)).alias(name))
    return d.select(*cols)


def is_rejected() -> Column:
    """The status is an error; records without content are none."""
    return ~F.col("status").isin("ok", "no_value", "empty_data")


def rejected(records: DataFrame, topics=TELEMETRY_TOPICS) -> DataFrame:
    """Quarantine rows for records the loaders reject: topic, partition,
    offset and the reason."""
    d = classify(records.where(F.col("topic").isin(*topics)))
    return d.where(is_rejected()).select(
        "topic", "partition", "offset", F.col("status").alias("reason")
    )


TICK_SCHEMA = _text_struct(["timetick"], corrupt=True)


def integer_ticks(records: DataFrame) -> DataFrame:
    """Records whose value is a JSON object with an integer tick (bare or
    quoted digits, within 64 bits), with that tick as ``tick``.  Only the tick
    is read; the rest of the message is skipped by the parser."""
    d = records.withColumn("text", F.col("value").cast("string"))
    d = with_parsed(d, "doc", F.from_json("text", TICK_SCHEMA, _JSON_OPTS))
    ok_object = F.col("doc").isNotNull() & F.col(f"doc.{_BAD}").isNull() & _starts(F.col("text"), "{") & is_one_json(F.col("text"))
    d = d.where(F.coalesce(ok_object, F.lit(False)))
    t = F.col("doc.timetick")
    return d.withColumn("tick", F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))).where(F.col("tick").isNotNull())


def measurement_time(records: DataFrame) -> DataFrame:
    """Records with an integer tick up to the year 9999, as ``event_time`` in
    milliseconds."""
    d = integer_ticks(records).where(F.col("tick") < (LAST_SECOND + 1) * 1000)
    return d.withColumn("event_time", F.timestamp_millis("tick"))


# ---- JSON log rows (one object per line of a record) ----

LOG_SCHEMA = _text_struct(["timestamp", "level", "message"], corrupt=True)


def log_lines(records: DataFrame) -> DataFrame:
    """Split each record's text on newlines, skip blank lines, and parse each
    line as a JSON log object.  Adds ``line_no``, ``line``, ``log`` and
    ``accepted`` (an object with a ``yyyy-MM-dd HH:mm:ss`` timestamp).

    What this function returned before is taken as it is, so one parse can
    serve several outputs."""
    if {"line", "log", "accepted"} <= set(records.columns):
        return records
    d = records.withColumn("text", F.col("value").cast("string"))
    d = d.select("*", F.posexplode(F.split(F.col("text"), "\n", -1)).alias("line_no", "line"))
    d = d.where(~F.col("line").rlike(r"^\s*\z"))
    d = with_parsed(d, "log", F.from_json("line", LOG_SCHEMA, _JSON_OPTS))
    stamp = F.col("log.timestamp")
    parsed = F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss"))
    ok = (
        F.col("log").isNotNull() & F.col(f"log.{_BAD}").isNull() & _starts(F.col("line"), "{") & is_one_json(F.col("line"))
        & stamp.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z") & parsed.isNotNull()
    )
    return d.withColumn("accepted", F.coalesce(ok, F.lit(False))).withColumn("log_time", parsed)


def daily_log_view(records: DataFrame) -> DataFrame:
    """Day, level and message of every accepted log line; no aggregation.
    Takes records, or lines from ``log_lines``."""
    d = log_lines(records).where(F.col("accepted"))
    return d.select(F.to_date("log_time").alias("day"), F.col("log.level").alias("level"),
                    F.col("log.message").alias("message"))

"""Broker-to-store pipelines.

Each pipeline reads broker records as a stream and, per micro-batch,
flattens the accepted records into warehouse rows, hands them to a writer,
and appends the rejected records with their reason to a quarantine folder.
Progress lives in the query checkpoint, so a stopped pipeline resumes with
the next unprocessed batch; a batch that failed half-way is replayed whole
(at least once for external stores, exactly once for the file outputs, where
every batch of a load has its own folder).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.render import render_pair, values_tuple
from rivulet.operators.parsing import field, fields, guard, tokenize, with_parsed
from rivulet.operators.telemetry import (
    ACCOUNT_TOPIC,
    PORT_TOPIC,
    SESSION_TOPIC,
    account_flow_rows,
    classify,
    daily_log_view,
    log_lines,
    port_stats_rows,
    rejected,
    session_status_rows,
)
from rivulet.plans.topics import word_tokens
from rivulet.sinks.bulk import bulk_load
from rivulet.sinks.files import stream_bucketed_text, wall_clock_bucket, write_monthly_table
from rivulet.sinks.kv import upsert_hash
from rivulet.streaming.stateful import running_count_stream

RowWriter = Callable[[DataFrame, int], None]

FLATTENERS = {
    PORT_TOPIC: port_stats_rows,
    ACCOUNT_TOPIC: account_flow_rows,
    SESSION_TOPIC: session_status_rows,
}


def batch_folder(batch: DataFrame, path: str, batch_id: int) -> str:
    """The folder of one batch within table ``path``.  A replayed batch
    replaces what its first attempt left there.  The name holds the id of the
    streaming query, which stays the same across restarts and is new for a new
    checkpoint: a load never replaces the rows of another load."""
    load = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"
    return f"{path}/batch_id={batch_id}/load={load}"


def quarantine(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rejected rows to table ``path``."""
    df.write.mode("overwrite").parquet(batch_folder(df, path, batch_id))


def classified(batch: DataFrame) -> DataFrame:
    """The records of a batch, parsed once and kept for several outputs.  They
    are dealt evenly over Spark's shuffle partitions first, so that no task
    keeps all records of a large file, and are kept without their raw text."""
    return classify(batch.repartition("partition", "offset")).drop("key", "value", "text").persist()


def telemetry_batch(topic: str, write_rows: RowWriter, quarantine_path: str) -> Callable[[DataFrame, int], None]:
    """The per-batch work of a telemetry loader for one topic."""
    flatten = FLATTENERS[topic]

    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = classified(batch.where(F.col("topic") == topic))
        try:
            write_rows(flatten(parsed), batch_id)
            quarantine(rejected(parsed, [topic]), quarantine_path, batch_id)
        finally:
            parsed.unpersist()

    return run


def monthly_table_writer(path: str) -> RowWriter:
    """Add each batch's rows to a table in month folders, ordered by time
    within a batch."""

    def write(rows: DataFrame, batch_id: int) -> None:
        write_monthly_table(rows, batch_folder(rows, path, batch_id), "time", mode="overwrite")

    return write


def start_telemetry_load(records: DataFrame, topic: str, write_rows: RowWriter, quarantine_path: str,
                         checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Load one telemetry topic from a record stream into a store."""
    w = records.where(F.col("topic") == topic).writeStream.foreachBatch(
        telemetry_batch(topic, write_rows, quarantine_path)).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"processingTime": "5 seconds"}))
    return w.start()


def bulk_tuples(rows: DataFrame) -> DataFrame:
    """Port statistics rows as SQL value tuples."""
    return rows.select(values_tuple(rows).alias("tuple"))


def log_batch(table_path: str, quarantine_path: str) -> Callable[[DataFrame, int], None]:
    """Per batch: add the day-level log rows, quarantine unreadable lines
    with their record position and text.  A batch may also be given as its
    ``log_lines``, which are then left to the caller to keep."""

    def run(batch: DataFrame, batch_id: int) -> None:
        lines = log_lines(batch)
        if lines is not batch:
            lines.persist()
        try:
            daily_log_view(lines).write.mode("overwrite").parquet(batch_folder(batch, table_path, batch_id))
            bad = lines.where(~F.col("accepted")).select("topic", "partition", "offset", "line")
            quarantine(bad, quarantine_path, batch_id)
        finally:
            if lines is not batch:
                lines.unpersist()

    return run


def start_log_view(records: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Continuously turn JSON log rows of the ``app-log`` topic into a
    day-level table."""
    w = records.where(F.col("topic") == "app-log").writeStream.foreachBatch(
        log_batch(table_path, quarantine_path)).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


# ---- word counts and click totals delivered to files and hashes ----

def topic_word_count_stream(records: DataFrame) -> DataFrame:
    """Running count per word of the ``words`` topic, one row per token, in
    arrival order (``ts``, partition, offset, position)."""
    return running_count_stream(word_tokens(records), "word", ["ts", "partition", "offset", "pos"])


def start_word_day_files(records: DataFrame, path: str, checkpoint: str, trigger: str = "1 minute") -> StreamingQuery:
    """``(word,count)`` lines into one folder per day of the record time."""
    counts = topic_word_count_stream(records)
    return stream_bucketed_text(counts, path, checkpoint, render_pair(F.col("word"), F.col("count")),
                                F.date_format("ts", "yyyy-MM-dd"), trigger)


def start_word_hash(records: DataFrame, client_factory, checkpoint: str, name: str = "word_counts",
                    trigger: str = "5 seconds") -> StreamingQuery:
    """Keep the total count of every word in hash ``name``: per batch, the
    updated totals are written once per field; replaying a batch writes the
    same totals again, so the hash does not change."""
    totals = word_tokens(records).groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_hash(batch.withColumn("v", F.col("n").cast("string")), name, "word", "v", ["n"], client_factory)

    return (totals.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(processingTime=trigger).start())


def start_province_minute_files(lines: DataFrame, path: str, checkpoint: str,
                                trigger: str = "1 minute") -> StreamingQuery:
    """Running click counts per province as ``(province,count)`` lines in one
    folder per minute of writing time."""
    d = with_parsed(lines, "__f", fields("line", ","))
    d = d.where(F.size("__f") >= 3).select("line_id", field(F.col("__f"), 2).alias("province"))
    counts = running_count_stream(d, "province", ["line_id"])
    return stream_bucketed_text(counts, path, checkpoint, render_pair(F.col("province"), F.col("count")),
                                wall_clock_bucket("yyyy-MM-dd-HH-mm"), trigger)


def guarded_word_count_stream(lines: DataFrame) -> DataFrame:
    """Running word counts of the lines that pass the gate (no token
    ``aaa``); quarantined lines are not counted."""
    ok = guard(lines, F.coalesce(F.array_contains(fields("line", " "), "aaa"), F.lit(False)), on_error="drop")
    return running_count_stream(tokenize(ok, "line", " ", keep=["line_id"]), "word", ["line_id", "pos"])


def bulk_batch(client_factory, failed_path: str, quarantine_path: str, buffer: int = 1000,
               retries: int = 2) -> Callable[[DataFrame, int], None]:
    """Per batch: send port statistics as value tuples in buffers, keep the
    rows that still failed after the retries, and quarantine rejected
    records."""
    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = classified(batch.where(F.col("topic") == PORT_TOPIC))
        try:
            tuples = bulk_tuples(port_stats_rows(parsed))
            failed = bulk_load(tuples, "tuple", client_factory, buffer, retries)
            failed.write.mode("overwrite").parquet(batch_folder(batch, failed_path, batch_id))
            quarantine(rejected(parsed, [PORT_TOPIC]), quarantine_path, batch_id)
        finally:
            parsed.unpersist()

    return run

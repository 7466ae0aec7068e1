"""All telemetry and log topics loaded into their warehouse tables by one
stream, with an account of every record read.

Under the folder of the warehouse lie the tables ``port_stats``,
``account_flows`` and ``session_status`` (by month, ordered by time),
``log_view``, the quarantines ``rejected_records`` and ``rejected_lines``, and
``account``.  Every batch has its own folder in each of them, so stopping,
resuming and replaying neither loses nor doubles rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.telemetry import SESSION_TOPIC, TELEMETRY_TOPICS, is_rejected, log_lines, rejected
from rivulet.streaming.loaders import FLATTENERS, batch_folder, classified, log_batch, monthly_table_writer, quarantine

LOG_TOPIC = "app-log"
TABLES = dict(zip(FLATTENERS, ("port_stats", "account_flows", "session_status"), strict=True))


def _entry(records: int, loaded: Column, rejects: Column) -> list[Column]:
    return [F.col("topic"), F.col("partition"), F.col("offset"), F.lit(records).alias("records"),
            loaded.cast("bigint").alias("loaded_rows"), rejects.cast("bigint").alias("rejects")]


def _totals(entries: DataFrame, last_offset: str) -> DataFrame:
    return entries.groupBy("topic", "partition").agg(
        F.sum("records").alias("records"), F.max(last_offset).alias("last_offset"),
        F.sum("loaded_rows").alias("loaded_rows"), F.sum("rejects").alias("rejects"))


def batch_account(parsed: DataFrame, logs: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Records read, greatest offset, table rows and rejects per topic and
    partition, from classified telemetry records and the records of the log
    topic.  A log record counts once, its rejects are lines.  ``lines`` are the
    ``log_lines`` of these records, if they are at hand."""
    rows = F.when(F.col("status") != "ok", 0).when(F.col("topic") == SESSION_TOPIC, 1).otherwise(F.col("elements"))
    nothing = F.lit(0)
    entries = parsed.select(*_entry(1, rows, is_rejected()))
    entries = entries.union(logs.select(*_entry(1, nothing, nothing)))
    entries = entries.union(log_lines(logs if lines is None else lines).select(*_entry(0, F.col("accepted"), ~F.col("accepted"))))
    return _totals(entries, "offset")


def warehouse_batch(folder: str) -> Callable[[DataFrame, int], None]:
    """The work of one batch of broker records: its rows into the four tables,
    its rejects into the quarantines, its numbers into the account.

    The batch is read once: what is kept of it holds the telemetry parsed and
    the log records as they came."""
    load_logs = log_batch(f"{folder}/log_view", f"{folder}/rejected_lines")

    def run(batch: DataFrame, batch_id: int) -> None:
        is_log = F.col("topic") == LOG_TOPIC
        known = batch.where(F.col("topic").isin(*TELEMETRY_TOPICS, LOG_TOPIC))
        kept = classified(known.withColumns({"log_value": F.when(is_log, F.col("value")), "value": F.when(~is_log, F.col("value"))}))
        parsed = kept.where(~is_log)
        logs = kept.where(is_log).select("topic", "partition", "offset", F.col("log_value").alias("value"))
        lines = log_lines(logs).drop("value", "text").persist()
        try:
            for topic, name in TABLES.items():
                monthly_table_writer(f"{folder}/{name}")(FLATTENERS[topic](parsed), batch_id)
            quarantine(rejected(parsed), f"{folder}/rejected_records", batch_id)
            load_logs(lines, batch_id)
            batch_account(parsed, logs, lines).write.mode("overwrite").parquet(batch_folder(batch, f"{folder}/account", batch_id))
        finally:
            lines.unpersist()
            kept.unpersist()

    return run


def start_warehouse_load(records: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Load a stream of broker records into the warehouse in ``folder``."""
    w = records.writeStream.foreachBatch(warehouse_batch(folder)).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def load_account(spark: SparkSession, folder: str) -> DataFrame:
    """One row per topic and partition that the warehouse in ``folder`` has
    read records of."""
    return _totals(spark.read.parquet(f"{folder}/account"), "last_offset")

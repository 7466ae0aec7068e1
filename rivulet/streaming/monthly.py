"""A table in month folders that a stream keeps loading.

Every batch adds a run of its own, ordered by time.  Merging writes all runs
anew in one order and moves the result into place in one step, so a reader sees
either the old files or the new ones.  Runs and earlier results stay where they
are; rejected records lie beside them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.telemetry import PORT_TOPIC, is_rejected, port_stats_rows
from rivulet.plans.archive import port_archive
from rivulet.plans.telemetry import telemetry_records
from rivulet.session import scratch_path
from rivulet.sinks.files import read_monthly_table, write_monthly_table
from rivulet.streaming.loaders import classified, monthly_table_writer, quarantine
from rivulet.streaming.replay import Feed, in_two_runs


def port_stats_batch(folder: str) -> Callable[[DataFrame, int], None]:
    """The work of one batch of records with a ``source``: accepted ones as
    rows of a new run, rejected ones into the quarantine.  A repeated batch
    replaces its own run."""

    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = classified(batch)
        try:
            monthly_table_writer(f"{folder}/runs")(port_stats_rows(parsed), batch_id)
            rejected = parsed.where(is_rejected()).select("source", "partition", "offset", F.col("status").alias("reason"))
            quarantine(rejected, f"{folder}/rejected", batch_id)
        finally:
            parsed.unpersist()

    return run


def start_port_stats_load(records: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Load a stream of port statistics records into the table in ``folder``."""
    writer = records.writeStream.foreachBatch(port_stats_batch(folder)).option("checkpointLocation", f"{folder}/checkpoint")
    return writer.trigger(**(trigger or {"processingTime": "0 seconds"})).start()


def _merged(spark: SparkSession, folder: str):
    """The file system, the folder of merged tables, and how many it holds."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/merged")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    return files, path, len(files.listStatus(path))


def merge_runs(spark: SparkSession, folder: str) -> None:
    """Put all runs loaded so far into one time order per month."""
    rows = spark.read.parquet(f"{folder}/runs").drop("batch_id", "load", "month")
    aside = scratch_path(spark, "merging-months")
    write_monthly_table(rows, aside, "time")
    files, path, number = _merged(spark, folder)
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if not files.rename(make(aside), make(path, f"{number:08d}")):
        raise OSError(f"could not move {aside}")


def merged_table(spark: SparkSession, folder: str) -> DataFrame:
    """The rows as last merged, with their ``position`` in their month."""
    _, path, number = _merged(spark, folder)
    return read_monthly_table(spark, f"{path}/{number - 1:08d}")


def stream_port_stats_monthly_layout(spark: SparkSession, base: str) -> DataFrame:
    """Archived and live port statistics, streamed into one table of month
    folders over several batches and a stop, in their stored order."""
    columns = ["topic", "partition", "offset", "key", "value", "ts"]
    archived = port_archive(spark, base).select(F.lit("archive").alias("source"), *columns)
    live = telemetry_records(spark, base, [PORT_TOPIC]).select(F.lit("live").alias("source"), *columns)
    feed, folder = Feed.of(archived.union(live), F.unix_seconds("ts")), scratch_path(spark, "port-stats")
    in_two_runs([feed], lambda run: {"load": start_port_stats_load(feed.stream(spark), folder)})
    merge_runs(spark, folder)
    return merged_table(spark, folder).select("month", "position", "time", "nfid", "port", "recv_byte", "send_byte")

"""The warehouse load shown on a table: its broker records land as several
files, and the stream stops between writing and committing a batch."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from rivulet.session import scratch_path, use_utc
from rivulet.streaming.jobs import landed_stream
from rivulet.streaming.warehouse import load_account, start_warehouse_load, warehouse_batch

#: The records land in at least so many files, and in three batches.
FILES = 8
BATCHES = 3


def stopping_after(batch_number: int, work: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``work``, but the stream breaks off when this batch has been written
    and not yet been committed, so the restart gets the batch again."""

    def run(batch: DataFrame, batch_id: int) -> None:
        work(batch, batch_id)
        if batch_id == batch_number:
            raise InterruptedError("stopped on purpose before the commit of the batch")

    return run


def telemetry_warehouse_load(spark: SparkSession, base: str) -> DataFrame:
    """The account of a load that stopped midway, resumed and got a batch
    again."""
    use_utc(spark)
    records = spark.read.parquet(f"{base.rstrip('/')}/topic_records.parquet")
    landed, warehouse = scratch_path(spark, "landed-records"), scratch_path(spark, "warehouse")
    files = max(FILES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    records.repartitionByRange(files, "ts").write.parquet(landed)
    files = len(spark.read.schema(records.schema).parquet(landed).inputFiles())
    stream = landed_stream(spark, landed, records.schema, ceil(files / BATCHES))
    checkpoint = f"{warehouse}-checkpoint"
    first = stream.writeStream.foreachBatch(stopping_after(1, warehouse_batch(warehouse)))
    try:
        first.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    except StreamingQueryException as stop:
        if "stopped on purpose" not in str(stop):
            raise
    start_warehouse_load(stream, warehouse, checkpoint, {"availableNow": True}).awaitTermination()
    return load_account(spark, warehouse)

"""Feed jobs as streams that deliver every output as a table of its own: the
results, what is sent aside, and the rejected lines with reason and text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery



def rejects(lines: DataFrame, reason: Column, key: str = "line_id") -> DataFrame:
    """Lines with a ``reason``, as ``(line_id, reason, line)``.  A null line
    only says how far its feed is."""
    found = lines.select(F.col(key).alias("line_id"), reason.alias("reason"), "line")
    return found.where(F.col("reason").isNotNull() & F.col("line").isNotNull())


def start_outputs(outputs: Mapping[str, DataFrame], folder: str, trigger: dict | None = None) -> dict[str, StreamingQuery]:
    """Start the streams ``outputs``, each into table ``<folder>/<name>`` with
    a checkpoint beside it.  A restart goes on where each of them stopped, and
    a batch that was cut off is written once.  Rows with a column ``output``
    go to a folder for each of its values."""
    started = {}
    for name, output in outputs.items():
        writer = output.writeStream.format("parquet").outputMode("append").option("path", f"{folder}/{name}")
        writer = writer.option("checkpointLocation", f"{folder}-checkpoints/{name}")
        if "output" in output.columns:
            writer = writer.partitionBy("output")
        started[name] = writer.trigger(**(trigger or {"processingTime": "0 seconds"})).start()
    return started


def delivered(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """The table of one output; empty if nothing was delivered."""
    return spark.read.schema(schema).parquet(f"{folder}/{name}")

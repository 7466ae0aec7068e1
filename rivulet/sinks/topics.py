"""Writing records to a broker topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def topic_frame(df: DataFrame, value: str = "value") -> DataFrame:
    """The records to write: the value as text and no key."""
    return df.select(F.col(value).cast("string").alias("value"))


def write_topic(df: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Relay a stream's values to ``topic`` without a key, at least once
    (a batch replayed after a failure is written again).  Needs Spark's Kafka
    connector on the class path."""
    return (topic_frame(df).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())

"""Text files and landing folders, one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files once, one row ``value`` per line."""
    return spark.read.text(path)


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """An unbounded feed of text lines from files landing in ``path``; each
    trigger takes at most ``max_files_per_trigger`` new files, and the stream
    checkpoint remembers which files were read."""
    return spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(path)

"""File sinks: text lines in bucket folders, columnar files, and tables laid
out by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Parts roll at about 1 GiB: with lines of ~100 bytes that is ~10M lines.
DEFAULT_MAX_RECORDS_PER_FILE = 10_000_000


def wall_clock_bucket(pattern: str) -> Column:
    """Bucket name from the time of writing, such as ``yyyy-MM-dd`` or
    ``yyyy-MM-dd-HH-mm``."""
    return F.date_format(F.current_timestamp(), pattern)


def write_bucketed_text(df: DataFrame, path: str, line: Column, bucket: Column,
                        max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE, mode: str = "append") -> None:
    """Write UTF-8 text lines into one folder per bucket (``bucket=<name>``)."""
    out = df.select(bucket.alias("bucket"), line.cast("string").alias("value"))
    out.write.mode(mode).option("maxRecordsPerFile", max_records_per_file).partitionBy("bucket").text(path)


def stream_bucketed_text(df: DataFrame, path: str, checkpoint: str, line: Column, bucket: Column,
                         trigger: str = "1 minute",
                         max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE) -> StreamingQuery:
    """Stream text lines into bucket folders; each trigger commits new parts
    (parts roll by trigger and by record count), exactly once per batch."""
    out = df.select(bucket.alias("bucket"), line.cast("string").alias("value"))
    return (out.writeStream.format("text").outputMode("append").partitionBy("bucket")
            .option("path", path).option("checkpointLocation", checkpoint)
            .option("maxRecordsPerFile", max_records_per_file)
            .trigger(processingTime=trigger).start())


def write_bucketed_columnar(df: DataFrame, path: str, bucket: Column, fmt: str = "parquet",
                            mode: str = "append") -> None:
    """Write rows as Parquet (or ORC, or another named format) into bucket
    folders."""
    df.withColumn("bucket", bucket).write.mode(mode).partitionBy("bucket").format(fmt).save(path)


def write_monthly_table(df: DataFrame, path: str, time_col: str, partitions: int | None = None,
                        mode: str = "append") -> None:
    """Lay a table out by month (``month=yyyyMM``), each file ordered by time.
    Rows are range-partitioned on (month, time), so a busy month is written by
    many tasks, each a sorted slice of it.  A hash of the row comes last in the
    range, so rows of one instant can be split as well.  Within a month, files
    in the order of their names hold ascending times.  Without ``partitions``,
    Spark's shuffle settings decide how many there are."""
    d = df.withColumn("month", F.date_format(F.col(time_col), "yyyyMM"))
    number = [partitions] if partitions else []
    d = d.repartitionByRange(*number, "month", time_col, F.xxhash64(*df.columns)).sortWithinPartitions("month", time_col)
    d.write.mode(mode).partitionBy("month").parquet(path)


def read_monthly_table(spark: SparkSession, path: str) -> DataFrame:
    """A table written by ``write_monthly_table``, with each row's ``position``
    (from 1) in its month's stored order.  Positions follow from file names,
    row numbers within files and the number of rows in each file; no row is
    sorted or moved."""
    stored = spark.read.parquet(path).withColumn("month", F.col("month").cast("string"))
    rows = stored.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    earlier = Window.partitionBy("month").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("month", "_file").agg(F.count(F.lit(1)).alias("_n"))
    files = files.select("month", "_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return rows.join(files, ["month", "_file"]).select(*stored.columns, (F.col("_before") + F.col("_row") + 1).alias("position"))

"""Table loader for the Parquet inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.session import use_utc


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``.  The session
    zone is pinned to UTC, since every job defines its times in UTC."""
    use_utc(spark)
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")

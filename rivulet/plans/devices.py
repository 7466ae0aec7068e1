"""Device directory in a wide-column store: cell loads and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.rules import latest_versions, lookup
from rivulet.operators.telemetry import TELEMETRY_TOPICS
from rivulet.sources.broker import select_topics
from rivulet.sources.tables import read_table

CELL_KEY = ["row_key", "family", "qualifier"]


def latest_cells(puts: DataFrame) -> DataFrame:
    """The store's content after all puts: per cell, the value of the write
    with the greatest ``ts``, then greatest ``put_id``."""
    return latest_versions(puts, CELL_KEY, ["ts", "put_id"], ["value", "ts"])


def cell_put_load(spark: SparkSession, base: str) -> DataFrame:
    """Final content of the device directory."""
    return latest_cells(read_table(spark, base, "cell_puts"))


def device_cell_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each telemetry record with its device's customer number (family ``f``,
    qualifier ``CUST_NUM``); null on a miss."""
    cells = latest_cells(
        read_table(spark, base, "cell_puts").where((F.col("family") == "f") & (F.col("qualifier") == "CUST_NUM")))
    recs = select_topics(read_table(spark, base, "topic_records"), TELEMETRY_TOPICS).select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("nfid"))
    d = lookup(recs, cells, "nfid", "row_key", "value", "cust_num")
    return d.select("topic", "partition", "offset", "nfid", "cust_num")


# ---- reference SQL (DuckDB) ----

CELL_PUT_LOAD_SQL = """
SELECT row_key, family, qualifier, value, make_timestamp(epoch_us(ts)) AS ts FROM cell_puts
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, put_id DESC) = 1"""

DEVICE_CELL_LOOKUP_SQL = """
WITH c AS (
  SELECT row_key, value FROM cell_puts WHERE family = 'f' AND qualifier = 'CUST_NUM'
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY ts DESC, put_id DESC) = 1
)
SELECT topic, partition, "offset", decode(key) AS nfid, c.value AS cust_num
FROM topic_records LEFT JOIN c ON c.row_key = decode(key)
WHERE topic IN ('nf-port-stats', 'nf-account-flows', 'nf-session-status')"""

"""Writers: bucketed text and columnar files, month-partitioned tables,
JDBC and HTTP bulk loads, key-value hashes, wide-column cells and topics."""

from rivulet.sinks.files import (
    stream_bucketed_text,
    wall_clock_bucket,
    write_bucketed_columnar,
    write_bucketed_text,
    write_monthly_table,
)
from rivulet.sinks.jdbc import jdbc_batch_writer, write_jdbc
from rivulet.sinks.bulk import HttpSqlClient, bulk_load
from rivulet.sinks.kv import put_cells, upsert_hash
from rivulet.sinks.topics import write_topic

__all__ = [
    "stream_bucketed_text",
    "wall_clock_bucket",
    "write_bucketed_columnar",
    "write_bucketed_text",
    "write_monthly_table",
    "jdbc_batch_writer",
    "write_jdbc",
    "HttpSqlClient",
    "bulk_load",
    "put_cells",
    "upsert_hash",
    "write_topic",
]

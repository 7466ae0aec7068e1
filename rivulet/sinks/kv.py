"""Key-value and wide-column stores: idempotent writes of the latest value
per key or cell."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.rules import latest_versions


def upsert_hash(df: DataFrame, name: str, field: str, value: str, order: Sequence[str],
                client_factory: Callable[[], object], chunk: int = 500) -> None:
    """Set ``field -> value`` in hash ``name``: one write per field, the value
    of its latest row in ``order``.  Writing the same input again leaves the
    hash unchanged.  Each task pipelines its writes in chunks through its own
    client (``client.hset(name, mapping)``)."""
    latest = latest_versions(df, [field], list(order), [value]).select(
        F.col(field).cast("string").alias("f"), F.col(value).cast("string").alias("v"))

    def write_partition(rows):
        client = client_factory()
        batch = {}
        for r in rows:
            batch[r["f"]] = r["v"]
            if len(batch) >= chunk:
                client.hset(name, batch)
                batch = {}
        if batch:
            client.hset(name, batch)

    latest.foreachPartition(write_partition)


def put_cells(df: DataFrame, table: str, row_key: str, family: str, qualifier: str, value: str,
              order: Sequence[str], client_factory: Callable[[], object], batch_size: int = 2,
              ts: str | None = None) -> None:
    """Put one cell per ``(row_key, family, qualifier)`` holding the value of
    its latest write, in batches of ``batch_size`` (the last partial batch is
    flushed too).  Replays put the same cells again, so the store's content
    does not change.  The client takes ``client.put(table, cells)`` with cells
    as ``(row_key, family, qualifier, value)`` tuples.  With ``ts``, the time
    of the write comes last, so the store keeps the newest write of a cell
    whatever order batches arrive in."""
    latest = latest_versions(df, [row_key, family, qualifier], list(order), [value, *([ts] if ts else [])])

    def write_partition(rows):
        client = client_factory()
        buf = []
        for r in rows:
            buf.append((r[row_key], r[family], r[qualifier], r[value], *([r[ts]] if ts else [])))
            if len(buf) >= batch_size:
                client.put(table, buf)
                buf = []
        if buf:
            client.put(table, buf)

    latest.foreachPartition(write_partition)

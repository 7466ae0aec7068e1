"""Warehouse loads over JDBC."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, columns: Sequence[str] | None = None, batch_size: int = 10,
               properties: dict | None = None, mode: str = "append") -> None:
    """Insert rows into ``table`` in batches of ``batch_size``.  Columns are
    bound by name: the frame is projected onto the target's column list."""
    out = df.select(*columns) if columns else df
    out.write.mode(mode).option("batchsize", batch_size).jdbc(url, table, properties=properties or {})


def jdbc_batch_writer(url: str, table: str, columns: Sequence[str] | None = None, batch_size: int = 10,
                      properties: dict | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends each micro-batch over JDBC
    (at least once: a batch replayed after a failure is inserted again)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_jdbc(batch, url, table, columns, batch_size, properties)

    return write

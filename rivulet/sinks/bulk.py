"""Bulk loads of SQL value tuples over HTTP, with retries and a folder for
the rows that could not be loaded."""

from __future__ import annotations

import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class HttpSqlClient:
    """Posts ``INSERT INTO <table> VALUES ...`` statements to an HTTP SQL
    endpoint (a warehouse's HTTP interface)."""

    def __init__(self, url: str, table: str, timeout_s: float = 1.0):
        self.url, self.table, self.timeout_s = url, table, timeout_s

    def send(self, tuples: list[str]) -> None:
        body = f"INSERT INTO {self.table} VALUES {','.join(tuples)}".encode("utf-8")
        req = urllib.request.Request(self.url, data=body, method="POST")
        with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
            if resp.status >= 300:
                raise OSError(f"load failed with HTTP {resp.status}")


def _sender(client_factory: Callable[[], object], column: str, buffer: int, retries: int):
    def send_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        pending: list[str] = []

        def flush(rows: list[str]) -> pd.DataFrame | None:
            error = None
            for _ in range(retries + 1):
                try:
                    client.send(rows)
                    return None
                except Exception as e:  # any failure of the store counts; the rows are kept
                    error = f"{type(e).__name__}: {e}"
            return pd.DataFrame({column: rows, "error": [error] * len(rows)})

        for pdf in batches:
            pending.extend(pdf[column].tolist())
            while len(pending) >= buffer:
                chunk, pending = pending[:buffer], pending[buffer:]
                failed = flush(chunk)
                if failed is not None:
                    yield failed
        if pending:
            failed = flush(pending)
            if failed is not None:
                yield failed

    return send_partition


def bulk_load(df: DataFrame, column: str, client_factory: Callable[[], object], buffer: int = 1000,
              retries: int = 2) -> DataFrame:
    """Send the text tuples of ``column`` in buffers of ``buffer`` rows, each
    tried up to ``1 + retries`` times.  Returns the rows whose buffer still
    failed, with the error; writing that frame (one action) both loads the
    data and records the failures.  Tasks send in parallel, one client per
    task; a retried task may send a buffer again (at least once)."""
    out_schema = f"{column} string, error string"
    return df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _sender(client_factory, column, buffer, retries), out_schema)

"""Run reference SQL on DuckDB over the same Parquet tables and compare the
result with a Spark DataFrame as a multiset of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duckdb_over(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, as_map=False):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (decimal.Decimal, float)):
        return float(f"{float(v):.14g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, (list, tuple)) and not hasattr(v, "__fields__"):
        return tuple(_norm(x, as_map) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        if as_map:
            return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def duck_rows(con, sql):
    rel = con.sql(sql)
    types = [str(t) for t in rel.types]
    cols = list(rel.columns)
    rows = [tuple(_norm(v, t.startswith("MAP")) for v, t in zip(r, types)) for r in rel.fetchall()]
    return cols, sorted(rows, key=_key)


def spark_rows(df):
    cols = df.columns
    rows = [tuple(_norm(v, isinstance(v, dict)) for v in r) for r in df.collect()]
    return cols, sorted(rows, key=_key)


def _diff_in_duckdb(df, con, sql, folder):
    """Large results: Spark writes Parquet and DuckDB compares both ways with
    EXCEPT ALL (timestamps compared as UTC instants)."""
    df.write.mode("overwrite").parquet(folder)
    got = f"(SELECT * FROM read_parquet('{folder}/*.parquet'))"
    want = f"({sql})"
    dc = list(con.sql(sql).columns)
    problems = [] if df.columns == dc else [f"columns differ: spark={df.columns} sql={dc}"]
    extra = con.sql(f"SELECT count(*) FROM ({got} EXCEPT ALL {want})").fetchall()[0][0]
    missing = con.sql(f"SELECT count(*) FROM ({want} EXCEPT ALL {got})").fetchall()[0][0]
    if extra or missing:
        problems.append(f"rows differ: {extra} only in spark, {missing} only in sql")
    return problems


def diff(df, con, sql, limit=5, large=200_000, scratch=None):
    """Differences between the Spark result and the SQL result; empty when
    they agree (same columns and the same multiset of rows)."""
    if scratch is not None and df.count() > large:
        return _diff_in_duckdb(df, con, sql, scratch)
    sc, sr = spark_rows(df)
    dc, dr = duck_rows(con, sql)
    problems = []
    if sc != dc:
        problems.append(f"columns differ: spark={sc} sql={dc}")
    if sr != dr:
        from collections import Counter
        a, b = Counter(sr), Counter(dr)
        only_s = list((a - b).elements())[:limit]
        only_d = list((b - a).elements())[:limit]
        problems.append(f"rows differ: spark={len(sr)} sql={len(dr)}; only spark: {only_s}; only sql: {only_d}")
    return problems

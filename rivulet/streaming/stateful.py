"""Per-key running state on streams with ``applyInPandasWithState``.

Spark's analytic windows (``lag``, running frames) are not available on
streams, and update-mode aggregation emits one row per key and batch rather
than one per input row.  These operators keep a small state per key (a
count, the previous value, a count and a sum, a count and a last time) and
emit one row per input row: each micro-batch's rows of a key are sorted by
their arrival order and folded into the state with vectorised pandas
operations.
"""

from __future__ import annotations

import decimal
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout


def _with(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    return T.StructType(list(schema.fields) + list(fields))


def _sorted_batch(pdfs, order: Sequence[str]) -> pd.DataFrame:
    pdf = pd.concat(list(pdfs), ignore_index=True)
    return pdf.sort_values(list(order), kind="stable").reset_index(drop=True)


def running_count_stream(df: DataFrame, key: str, order: Sequence[str], out: str = "count") -> DataFrame:
    """One row per input row with the running count of its key."""
    cols = df.columns

    def fold(k, pdfs, state):
        n = state.get[0] if state.exists else 0
        pdf = _sorted_batch(pdfs, order)
        pdf[out] = n + np.arange(1, len(pdf) + 1, dtype="int64")
        state.update((int(n + len(pdf)),))
        yield pdf[cols + [out]]

    schema = _with(df.schema, T.StructField(out, T.LongType()))
    return df.groupBy(key).applyInPandasWithState(fold, schema, "n long", "append", GroupStateTimeout.NoTimeout)


def jump_stream(df: DataFrame, key: str, value: str, order: Sequence[str], threshold: int,
                previous: str = "previous_value") -> DataFrame:
    """Rows whose value differs from the key's previous value by more than
    ``threshold``; the previous value is the key's state."""
    cols = df.columns

    def fold(k, pdfs, state):
        prev = state.get[0] if state.exists else None
        pdf = _sorted_batch(pdfs, order)
        values = pdf[value].to_numpy("int64")
        if not len(values):
            return
        before = np.concatenate([[values[0] if prev is None else prev], values[:-1]])
        # Two 64-bit integers lie up to 64 unsigned bits apart.
        apart = np.maximum(values, before).astype("uint64") - np.minimum(values, before).astype("uint64")
        state.update((int(values[-1]),))
        pdf[previous] = before
        yield pdf[apart > threshold][cols + [previous]]

    schema = _with(df.schema, T.StructField(previous, T.LongType()))
    return df.groupBy(key).applyInPandasWithState(fold, schema, "prev long", "append", GroupStateTimeout.NoTimeout)


def running_mean_stream(df: DataFrame, key: str, value: str, order: Sequence[str], out: str = "mean") -> DataFrame:
    """Running mean per key from a count and an exact decimal sum kept as
    state."""
    cols = [c for c in df.columns]

    def fold(k, pdfs, state):
        n, total = (state.get[0], decimal.Decimal(state.get[1])) if state.exists else (0, decimal.Decimal(0))
        pdf = _sorted_batch(pdfs, order)
        vals = [decimal.Decimal(str(v)) for v in pdf[value]]
        sums = np.cumsum(np.array([total] + vals, dtype=object))[1:]
        counts = n + np.arange(1, len(pdf) + 1)
        pdf[out] = [float(s / c) for s, c in zip(sums, counts)]
        if len(pdf):
            state.update((int(counts[-1]), str(sums[-1])))
        yield pdf[cols + [out]]

    schema = _with(df.schema, T.StructField(out, T.DoubleType()))
    return df.groupBy(key).applyInPandasWithState(fold, schema, "n long, s string", "append",
                                                  GroupStateTimeout.NoTimeout)


def expiring_count_stream(df: DataFrame, key: str, time_col: str, order: Sequence[str], expiry_seconds: int,
                          out: str = "count", watermark: str = "1 minute") -> DataFrame:
    """Running count per key that starts again at 1 when the key's previous
    row is ``expiry_seconds`` or more older.  The state (count, last time)
    also times out once the event-time watermark passes the expiry, so idle
    keys do not keep state."""
    cols = df.columns
    expiry_ns = expiry_seconds * 1_000_000_000

    def fold(k, pdfs, state):
        if state.hasTimedOut:
            state.remove()
            return
        n, last = (state.get[0], state.get[1]) if state.exists else (0, None)
        pdf = _sorted_batch(pdfs, order)
        t = pd.to_datetime(pdf[time_col]).astype("int64")
        prev = t.shift(1)
        if len(pdf):
            prev.iloc[0] = np.nan if last is None else pd.Timestamp(last).value
        restart = prev.isna() | ((t - prev) >= expiry_ns)
        seg = restart.cumsum()
        rank = pdf.groupby(seg).cumcount() + 1
        carried = np.where(seg == 0, n, 0)
        pdf[out] = (rank + carried).astype("int64")
        if len(pdf):
            state.update((int(pdf[out].iloc[-1]), pd.Timestamp(int(t.iloc[-1])).to_pydatetime()))
            state.setTimeoutTimestamp(int(t.iloc[-1] // 1_000_000) + expiry_seconds * 1000)
        yield pdf[cols + [out]]

    schema = _with(df.schema, T.StructField(out, T.LongType()))
    return df.withWatermark(time_col, watermark).groupBy(key).applyInPandasWithState(
        fold, schema, "n long, last timestamp", "append", GroupStateTimeout.EventTimeTimeout)


def recent_members_stream(df: DataFrame, key: str, member: str, order: Sequence[str],
                          out: str = "names") -> DataFrame:
    """Per input row, the distinct members of its key seen so far, most
    recent first (a repeat moves to the front).  The list is the key's state."""
    cols = df.columns

    def fold(k, pdfs, state):
        names = list(state.get[0]) if state.exists else []
        pdf = _sorted_batch(pdfs, order)
        outs = []
        for m in pdf[member]:
            names = [m] + [x for x in names if x != m]
            outs.append(list(names))
        pdf[out] = outs
        if len(pdf):
            state.update((names,))
        yield pdf[cols + [out]]

    schema = _with(df.schema, T.StructField(out, T.ArrayType(T.StringType())))
    return df.groupBy(key).applyInPandasWithState(fold, schema, "names array<string>", "append",
                                                  GroupStateTimeout.NoTimeout)


def member_totals_stream(df: DataFrame, key: str, member: str, value: str, order: Sequence[str],
                         out: str = "totals") -> DataFrame:
    """Per input row, a map of member to running total for its key: a new
    member emits only its own entry, a known member the whole map.  The map
    is the key's state."""
    cols = df.columns

    def fold(k, pdfs, state):
        totals = dict(state.get[0]) if state.exists else {}
        pdf = _sorted_batch(pdfs, order)
        outs = []
        for m, v in zip(pdf[member], pdf[value]):
            known = m in totals
            totals[m] = totals.get(m, 0) + int(v)
            outs.append(dict(totals) if known else {m: totals[m]})
        pdf[out] = outs
        if len(pdf):
            state.update((totals,))
        yield pdf[cols + [out]]

    schema = _with(df.schema, T.StructField(out, T.MapType(T.StringType(), T.LongType())))
    return df.groupBy(key).applyInPandasWithState(fold, schema, "totals map<string,bigint>", "append",
                                                  GroupStateTimeout.NoTimeout)


def running_total_stream(df: DataFrame, key: str, value: str, order: Sequence[str], out: str = "total",
                         dtype: T.DataType = T.DecimalType(18, 2)) -> DataFrame:
    """One row per input row with the running sum of ``value`` for its key;
    the sum is kept exactly (decimal text) as the key's state."""
    cols = df.columns

    def fold(k, pdfs, state):
        total = decimal.Decimal(state.get[0]) if state.exists else decimal.Decimal(0)
        pdf = _sorted_batch(pdfs, order)
        sums = []
        for v in pdf[value]:
            total += decimal.Decimal(str(v))
            sums.append(total)
        pdf[out] = sums
        if len(pdf):
            state.update((str(total),))
        yield pdf[cols + [out]]

    schema = _with(df.schema, T.StructField(out, dtype))
    return df.groupBy(key).applyInPandasWithState(fold, schema, "s string", "append", GroupStateTimeout.NoTimeout)

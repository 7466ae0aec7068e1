"""Alerts on readings that jump too far from the previous one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rivulet.functions.time import seconds_window
from rivulet.operators.running import previous_value
from rivulet.operators.windows import window_time


def _difference(df: DataFrame, a: str, b: str) -> Column:
    """Absolute difference; that of two 64-bit integers may need 65 bits."""
    exact = isinstance(df.schema[a].dataType, LongType)
    x, y = (F.col(c).cast("decimal(20,0)") if exact else F.col(c) for c in (a, b))
    return F.abs(x - y)


def jumps(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str | Column], block: Column,
          threshold: int, previous: str = "previous_value") -> DataFrame:
    """Rows whose ``value`` differs from the previous row of the same key (in
    ``order``) by strictly more than ``threshold``.  The first row of a key
    never alerts and every row becomes the next baseline.  The previous row
    is found block-wise, so a hot key does not serialise the job."""
    d = previous_value(df, keys, order, block, F.col(value), previous)
    return d.where(_difference(d, value, previous) > F.lit(threshold))


def window_jumps(df: DataFrame, keys: Sequence[str], value: str, seconds: str, order: Sequence[str | Column],
                 size: int, threshold: int, previous: str = "previous_value") -> DataFrame:
    """The same test between event-time neighbours inside one window of
    ``size`` epoch seconds: rows of a key and window ordered by ``order``;
    pairs across a window edge are never compared.  Adds ``window_start``,
    null where no timestamp holds it.  Each window is its own partition, so
    the work spreads over keys and windows."""
    d = df.withColumn("__window", seconds_window(F.col(seconds), size))
    w = Window.partitionBy(*keys, "__window").orderBy(*order)
    d = d.withColumn(previous, F.lag(value).over(w))
    d = d.where(_difference(d, value, previous) > F.lit(threshold))
    return d.withColumn("window_start", window_time(F.col("__window"), size)).drop("__window")

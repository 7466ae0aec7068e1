"""Event-time and row-count windows on tables.

* ``window_counts``: tumbling windows (``F.window``), partial aggregation
  before the shuffle;
* ``sliding_counts``: sliding windows computed from panes, so a row is not
  copied once per window (one hour sliding by five seconds would copy every
  row 720 times); only the pane counts are fanned out;
* ``session_counts``: event-time sessions, from counts per distinct time;
* ``flag_late``: which rows a streaming window count would drop as late,
  from a global running maximum computed block-wise;
* ``count_windows`` / ``sliding_count_windows``: groups of N rows of a key
  in arrival order, as plain grouped aggregations over row numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.time import FIRST_SECOND, LAST_SECOND, epoch_seconds_to_ts, seconds_window
from rivulet.operators.running import prefix_scan, prefix_scans, running_count

_MICROS = 1_000_000


def _interval_seconds(text: str) -> int:
    n, unit = text.split()
    mult = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600,
            "day": 86400, "days": 86400}[unit]
    return int(n) * mult


def window_start(ts: Column, size: str) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts``."""
    return F.window(ts, size)["start"]


def window_counts(df: DataFrame, keys: Sequence[str], ts: str, size: str, count_col: str = "count") -> DataFrame:
    """Rows per key and tumbling window: ``(keys, window_start, window_end,
    count)``.  Empty windows give no row."""
    g = df.groupBy(*keys, F.window(ts, size).alias("w")).agg(F.count(F.lit(1)).alias(count_col))
    return g.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), count_col)


def sliding_counts(df: DataFrame, keys: Sequence[str], ts: str, size: str, slide: str,
                   count_col: str = "count") -> DataFrame:
    """Rows per key and sliding window (windows start at every multiple of
    ``slide``).  Rows are first counted per pane of length ``slide``; each pane
    count is then added to the ``size / slide`` windows that contain it."""
    size_s, slide_s = _interval_seconds(size), _interval_seconds(slide)
    if size_s % slide_s:
        g = df.groupBy(*keys, F.window(ts, size, slide).alias("w")).agg(F.count(F.lit(1)).alias(count_col))
        return g.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        count_col)
    pane = F.floor(F.unix_micros(F.col(ts)) / F.lit(slide_s * _MICROS)) * F.lit(slide_s)
    panes = df.groupBy(*keys, pane.alias("__pane")).agg(F.count(F.lit(1)).alias("__n"))
    fan = size_s // slide_s
    if fan <= FAN_OUT_LIMIT:
        starts = F.sequence(F.col("__pane") - F.lit((fan - 1) * slide_s), F.col("__pane"), F.lit(slide_s))
        spread = panes.select(*keys, F.explode(starts).alias("__start"), "__n")
        g = spread.groupBy(*keys, "__start").agg(F.sum("__n").cast("bigint").alias(count_col))
    else:
        g = _sliding_by_differences(panes, keys, size_s, slide_s, count_col)
    return g.select(
        *keys,
        F.timestamp_seconds("__start").alias("window_start"),
        F.timestamp_seconds(F.col("__start") + F.lit(size_s)).alias("window_end"),
        count_col,
    )


# Up to this many windows per pane, pane counts are simply fanned out and
# summed; beyond it the difference formulation below is cheaper.
FAN_OUT_LIMIT = 16


def _sliding_by_differences(panes: DataFrame, keys: Sequence[str], size_s: int, slide_s: int,
                            count_col: str) -> DataFrame:
    """Sliding counts generating each output window once.

    A pane's count enters the windows at ``pane - size + slide`` and leaves
    after ``pane``: +n and -n events.  The window starts with at least one
    pane are emitted once each (a pane emits the starts not already covered
    by the previous pane of its key).  A running sum of the events, ordered
    by position with events before starts, gives every window's count."""
    lead_in = size_s - slide_s
    prev = prefix_scan(panes, keys, ["__pane"], F.floor(F.col("__pane") / F.lit(86400)),
                       F.col("__pane"), "max", "__prev", inclusive=False)
    first = F.greatest(F.col("__pane") - F.lit(lead_in),
                       F.coalesce(F.col("__prev") + F.lit(slide_s), F.col("__pane") - F.lit(lead_in)))
    starts = prev.select(*keys, F.explode(F.sequence(first, F.col("__pane"), F.lit(slide_s))).alias("__pos"),
                         F.lit(1).alias("__kind"), F.lit(0).cast("bigint").alias("__delta"))
    events = panes.select(*keys, F.inline(F.array(
        F.struct((F.col("__pane") - F.lit(lead_in)).alias("__pos"), F.lit(0).alias("__kind"),
                 F.col("__n").cast("bigint").alias("__delta")),
        F.struct((F.col("__pane") + F.lit(slide_s)).alias("__pos"), F.lit(0).alias("__kind"),
                 (-F.col("__n")).cast("bigint").alias("__delta")))))
    timeline = starts.unionByName(events)
    block = F.floor(F.col("__pos") / F.lit(max(size_s * 4, 86400)))
    scanned = prefix_scan(timeline, keys, ["__pos", "__kind"], block, F.col("__delta"), "sum", count_col)
    return scanned.where(F.col("__kind") == 1).select(*keys, F.col("__pos").alias("__start"),
                                                      F.col(count_col).cast("bigint").alias(count_col))


def session_counts(df: DataFrame, keys: Sequence[str], ts: str, gap: str, count_col: str = "count") -> DataFrame:
    """Event-time sessions per key: a row joins the session when it is at most
    ``gap`` after the session's latest row.  Rows are first counted per
    distinct time, so a key's session pass sees each instant once.  Returns
    ``(keys, session_start, session_end, count)`` with ``session_end`` the
    last time plus the gap."""
    per_time = df.groupBy(*keys, F.col(ts).alias("__t")).agg(F.count(F.lit(1)).alias("__n"))
    g = per_time.groupBy(*keys, F.session_window("__t", gap).alias("s")).agg(
        F.sum("__n").cast("bigint").alias(count_col)
    )
    return g.select(*keys, F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), count_col)


def flag_late(df: DataFrame, ts: Column, order: Sequence[str | Column], block: Column, size: str,
              delay: str = "1 second", out: str = "late", levels: int = 1) -> DataFrame:
    """Flag rows that a streaming count over tumbling windows of ``size`` with
    ``delay`` of allowed disorder would drop: the row's window end is at or
    before the greatest event time seen strictly earlier in ``order`` (over
    all keys) minus the delay.  Adds ``window_start`` and ``out``.  With
    blocks whose number grows with the input (id ranges), ``levels=2`` keeps
    the final single-task step small (see ``prefix_scans``)."""
    size_s, delay_s = _interval_seconds(size), _interval_seconds(delay)
    d = prefix_scans(df, [], order, block, [("__seen", ts, "max", False)], levels)
    start = F.window(ts, size)["start"]
    late = (start + F.make_dt_interval(secs=F.lit(size_s))) <= (
        F.col("__seen") - F.make_dt_interval(secs=F.lit(delay_s))
    )
    return d.withColumn("window_start", start).withColumn(out, F.coalesce(late, F.lit(False))).drop("__seen")


def flag_late_seconds(df: DataFrame, seconds: str, order: Sequence[str | Column], block: Column, size: int,
                      delay: int = 1, out: str = "late", levels: int = 1) -> DataFrame:
    """``flag_late`` for epoch seconds of any size, also those that no
    timestamp holds; their ``window_start`` is null."""
    d = prefix_scans(df, [], order, block, [("__seen", F.col(seconds), "max", False)], levels)
    window = seconds_window(F.col(seconds), size)
    end = (window.cast("decimal(20,0)") + 1) * size
    late = end <= F.col("__seen").cast("decimal(20,0)") - delay
    return d.withColumn("window_start", window_time(window, size)).withColumn(out, F.coalesce(late, F.lit(False))).drop("__seen")


def window_time(window: Column, size: int) -> Column:
    """Start of the numbered window of ``size`` seconds; null outside the
    years 1 to 9999."""
    held = window.between(FIRST_SECOND // size, LAST_SECOND // size)
    return epoch_seconds_to_ts(F.when(held, window * size))


def sum_64(value: str) -> Column:
    """Exact sum of 64-bit integers; null if it needs more than 64 bits."""
    return F.sum(F.col(value).cast("decimal(20,0)")).try_cast("bigint")


def count_windows(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], block: Column,
                  size: int, value: str, id_col: str) -> DataFrame:
    """Tumbling row-count windows: each key's rows, numbered in ``order``,
    are cut into groups of ``size``; an incomplete last group never fires.
    Returns ``(keys, window_no, last_<id>, sum_<value>)``."""
    d = running_count(df, keys, order, block, out="__rn")
    g = d.groupBy(*keys, F.floor((F.col("__rn") - 1) / size).alias("__g")).agg(
        F.count(F.lit(1)).alias("__n"),
        F.max_by(F.col(id_col), F.col("__rn")).alias(f"last_{id_col}"),
        sum_64(value).alias(f"sum_{value}"),
    )
    return g.where(F.col("__n") == size).select(
        *keys, (F.col("__g") + 1).cast("bigint").alias("window_no"), f"last_{id_col}", f"sum_{value}"
    )


def sliding_count_windows(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], block: Column,
                          size: int, slide: int, value: str, id_col: str) -> DataFrame:
    """Sliding row-count windows: at every ``slide``-th row of a key, the
    last ``size`` rows at most.  Each row is sent to the (at most
    ``ceil(size/slide)``) firings that include it, and firings are grouped
    aggregations, so a hot key spreads over many tasks.  Returns
    ``(keys, <id>, n, sum_<value>)`` for the firing row."""
    d = running_count(df, keys, order, block, out="__rn")
    # firings e with e % slide == 0 and rn <= e <= rn + size - 1
    first = (F.ceil(F.col("__rn") / slide) * slide).cast("bigint")
    targets = F.sequence(first, (F.col("__rn") + F.lit(size - 1)).cast("bigint"), F.lit(slide).cast("bigint"))
    fanned = d.select(*keys, F.col(id_col), F.col(value), "__rn",
                      F.explode(F.when(first <= F.col("__rn") + F.lit(size - 1), targets)
                                .otherwise(F.array().cast("array<bigint>"))).alias("__e"))
    g = fanned.groupBy(*keys, "__e").agg(
        F.max("__rn").alias("__last"),
        F.max_by(F.col(id_col), F.col("__rn")).alias(id_col),
        F.count(F.lit(1)).cast("int").alias("n"),
        sum_64(value).alias(f"sum_{value}"),
    )
    return g.where(F.col("__last") == F.col("__e")).select(*keys, id_col, "n", f"sum_{value}")


def window_sequences(df: DataFrame, keys: Sequence[str], seconds: str, size: int,
                     items: Sequence[str], sort_by: Sequence[str]) -> DataFrame:
    """Each key's rows per window of ``size`` epoch seconds as one list sorted
    by ``sort_by`` (then the remaining items).  Returns ``(keys, window_start,
    window_end, rows)``; bounds that no timestamp holds are null.  The list is
    bounded by the window, not by the key's history."""
    rest = [c for c in items if c not in sort_by]
    packed = F.struct(*[F.col(c) for c in list(sort_by) + rest])
    g = df.groupBy(*keys, seconds_window(F.col(seconds), size).alias("__w")).agg(F.sort_array(F.collect_list(packed)).alias("__l"))
    reorder = F.transform("__l", lambda e: F.struct(*[e[c].alias(c) for c in items]))
    return g.select(*keys, window_time(F.col("__w"), size).alias("window_start"),
                    window_time(F.col("__w") + 1, size).alias("window_end"), reorder.alias("rows"))

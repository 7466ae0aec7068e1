"""Time conversion and formatting expressions (session zone is UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.functions.text import strip

# Stand-in time written for a telemetry record without a measurement time.
SENTINEL_TIME = "1979-01-01 00:00:00"

# The years 1 to 9999 in epoch seconds.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799

# Window bounds are rendered with a space before the milliseconds.
MILLIS_PATTERN = "yyyy-MM-dd HH:mm:ss SSS"


def format_millis(ts: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss SSS``."""
    return F.date_format(ts, MILLIS_PATTERN)


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Epoch seconds (integral) to a timestamp; null outside the years 1 to
    9999, which no timestamp column can carry to every reader."""
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(seconds))


def seconds_window(seconds: Column, size: int) -> Column:
    """Number of the epoch-aligned window of ``size`` seconds that holds these
    epoch seconds; exact for all 64-bit integers."""
    whole = F.call_function("div", seconds, F.lit(size).cast("bigint"))
    return whole - F.when(seconds % size < 0, 1).otherwise(0)


def tick_state(text: Column, trim: bool = False) -> Column:
    """Classify a measurement tick given as text: ``missing`` (null, empty or
    white space), ``ok`` (ASCII digits, optionally surrounded by white space
    when ``trim``, up to the year 9999) or ``bad``."""
    t = strip(text) if trim else text
    return (
        F.when(text.isNull() | text.rlike(r"^\s*\z"), F.lit("missing"))
        .when(t.rlike(r"^[0-9]+\z") & (t.try_cast("bigint") < (LAST_SECOND + 1) * 1000), F.lit("ok"))
        .otherwise(F.lit("bad"))
    )


def tick_to_time(text: Column, trim: bool = False) -> Column:
    """Epoch-millisecond text cut to whole seconds; the sentinel time when the
    tick is missing or blank, null when it is malformed."""
    t = strip(text) if trim else text
    ms = t.try_cast("bigint")
    state = tick_state(text, trim)
    return (
        F.when(state == "missing", F.to_timestamp(F.lit(SENTINEL_TIME)))
        .when(state == "ok", F.timestamp_seconds(F.floor(ms / F.lit(1000))))
    )

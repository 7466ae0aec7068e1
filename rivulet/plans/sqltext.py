"""Snippets for the reference SQL (DuckDB dialect) kept beside each job.

The reference SQL states what a job returns in plain SQL over the same
tables; the test suite runs it on DuckDB and compares.  These helpers spell
the shared parsing rules once."""

from __future__ import annotations


def jsplit(col: str, sep: str) -> str:
    """Java split: trailing empty fields dropped, separators-only gives []."""
    s = f"regexp_replace({col}, '{sep}+$', '')"
    return (f"(CASE WHEN {col} IS NULL THEN NULL WHEN {col} <> '' AND {s} = '' THEN []::VARCHAR[] "
            f"ELSE string_split({s}, '{sep}') END)")


def isint(x: str, typ: str = "BIGINT") -> str:
    return f"coalesce(regexp_full_match({x}, '-?[0-9]+') AND TRY_CAST({x} AS {typ}) IS NOT NULL, false)"


def isdec(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'), false)"


def blank(x: str) -> str:
    return f"({x} IS NULL OR regexp_full_match({x}, '[ \\t\\n\\x0B\\f\\r]*'))"


def ts(x: str) -> str:
    """A timestamp column as a UTC wall-clock TIMESTAMP, whatever its zone."""
    return f"make_timestamp(epoch_us({x}))"


def secs(x: str) -> str:
    """Epoch seconds to TIMESTAMP."""
    return f"make_timestamp(({x})::BIGINT * 1000000)"


def millis_text(x: str) -> str:
    return f"(strftime({x}, '%Y-%m-%d %H:%M:%S') || ' ' || lpad(CAST(millisecond({x}) % 1000 AS VARCHAR), 3, '0'))"

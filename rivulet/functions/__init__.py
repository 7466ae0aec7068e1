"""Column expressions shared by the operators: text splitting and checks,
time conversion and rendering.  All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from rivulet.functions.text import (
    java_split,
    is_blank,
    is_int_text,
    is_int32_text,
    is_decimal_text,
    literal_contains,
)
from rivulet.functions.time import (
    SENTINEL_TIME,
    format_millis,
    epoch_seconds_to_ts,
    tick_to_time,
)
from rivulet.functions.render import values_tuple, render_pair

__all__ = [
    "java_split",
    "is_blank",
    "is_int_text",
    "is_int32_text",
    "is_decimal_text",
    "literal_contains",
    "SENTINEL_TIME",
    "format_millis",
    "epoch_seconds_to_ts",
    "tick_to_time",
    "values_tuple",
    "render_pair",
]

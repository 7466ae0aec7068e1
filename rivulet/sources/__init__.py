"""Readers: tables, text files and landing folders, and broker records."""

from rivulet.sources.tables import read_table
from rivulet.sources.files import read_lines, stream_lines
from rivulet.sources.broker import (
    BROKER_SCHEMA,
    decode_records,
    decode_json_records,
    decode_json_rows,
    merge_feeds,
    read_topics,
    select_topics,
)

__all__ = [
    "read_table",
    "read_lines",
    "stream_lines",
    "BROKER_SCHEMA",
    "decode_records",
    "decode_json_records",
    "decode_json_rows",
    "merge_feeds",
    "read_topics",
    "select_topics",
]

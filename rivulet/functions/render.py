"""Rendering rows as text: SQL value tuples and labelled output lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _sql_literal(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        text = c.cast("string")
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        text = c.cast("string")
    elif isinstance(dtype, T.TimestampType):
        text = F.concat(F.lit("'"), F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.lit("'"))
    elif isinstance(dtype, T.DateType):
        text = F.concat(F.lit("'"), F.date_format(c, "yyyy-MM-dd"), F.lit("'"))
    else:
        escaped = F.replace(F.replace(c.cast("string"), F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'"))
        text = F.concat(F.lit("'"), escaped, F.lit("'"))
    return F.coalesce(text, F.lit("NULL"))


def values_tuple(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One SQL ``VALUES`` tuple per row: text and times in single quotes with
    backslash and quote escaped, numbers bare, nulls as ``NULL``."""
    columns = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [_sql_literal(F.col(c), types[c]) for c in columns]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def render_pair(a: Column, b: Column) -> Column:
    """``(a,b)`` as one text line."""
    return F.concat(F.lit("("), a.cast("string"), F.lit(","), b.cast("string"), F.lit(")"))

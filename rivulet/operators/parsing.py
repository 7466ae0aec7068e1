"""Projections, filters and flattening of text lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import is_blank, java_split


def with_parsed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` = ``expr``, evaluated exactly once per row.

    Filters on values derived from a parse (``status = 'ok'``) are pushed
    down through projections by substituting the parse expression into the
    predicate, once per reference, so a regex split or JSON parse would run
    many times per row.  Producing the value from a one-row generator keeps
    it an attribute: predicates on it stay above the generator."""
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def fields(col: str | Column, sep: str) -> Column:
    """The line split into fields (Java split rules, see ``java_split``)."""
    c = F.col(col) if isinstance(col, str) else col
    return java_split(c, sep)


def field(arr: Column, i: int) -> Column:
    """Field ``i`` (0-based), null when the line is shorter."""
    return F.get(arr, i)


def parse_delimited(
    df: DataFrame,
    col: str,
    sep: str,
    schema: Sequence[tuple[str, str]],
    checks: Mapping[str, Column] | None = None,
    min_fields: int | None = None,
    exact_fields: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Typed rows by position from delimited lines.

    ``schema`` lists ``(name, type)`` per field position; extra fields are
    ignored.  A field is cast with ``try_cast``; ``checks`` maps a field name
    to a validity test on its raw text.  Adds ``status``: ``too_few_fields``
    (or ``wrong_arity`` with ``exact_fields``), ``bad_<name>`` for the first
    failing check, else ``ok``.  Typed fields are null unless ``ok``.
    """
    arr = "__fields"
    d = with_parsed(df, arr, fields(col, sep))
    n = F.coalesce(F.size(arr), F.lit(0))
    need = min_fields if min_fields is not None else len(schema)
    status = F.when(n < need, F.lit("too_few_fields"))
    if exact_fields is not None:
        status = F.when(n != exact_fields, F.lit("wrong_arity"))
    for name, test in (checks or {}).items():
        idx = [s[0] for s in schema].index(name)
        status = status.when(~F.coalesce(test(field(F.col(arr), idx)), F.lit(False)), F.lit(f"bad_{name}"))
    d = with_parsed(d, "status", status.otherwise(F.lit("ok")))
    typed = []
    for i, (name, typ) in enumerate(schema):
        raw = field(F.col(arr), i)
        val = raw if typ == "string" else raw.try_cast(typ)
        typed.append(F.when(F.col("status") == "ok", val).alias(name))
    return d.select(*keep, "status", *typed)


def filter_arity(df: DataFrame, col: str, sep: str, n: int) -> DataFrame:
    """Lines with exactly ``n`` fields."""
    return df.where(F.size(fields(col, sep)) == n)


def filter_non_blank(df: DataFrame, col: str) -> DataFrame:
    """Drop null, empty and whitespace-only lines."""
    return df.where(~is_blank(F.col(col)))


def tokenize(df: DataFrame, col: str, sep: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token with its 0-based position ``pos`` and ``word``;
    case and inner empty tokens are kept, a null line gives no token."""
    return df.select(*keep, F.posexplode(fields(col, sep)).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def pick_fields(df: DataFrame, col: str, sep: str, picks: Mapping[str, int], keep: Sequence[str] = ()) -> DataFrame:
    """Project fields by position: ``{name: index}``."""
    arr = fields(col, sep)
    return df.select(*keep, *[field(arr, i).alias(name) for name, i in picks.items()])


def route(
    df: DataFrame,
    channels: Mapping[str, tuple[Column | None, Column]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Non-exclusive split in one pass: a row goes to every channel whose
    predicate holds (``None`` means always), carrying that channel's payload.
    Returns ``(*keep, channel, payload)``."""
    entries = []
    for name, (pred, payload) in channels.items():
        s = F.struct(F.lit(name).alias("channel"), payload.cast("string").alias("payload"))
        entries.append(s if pred is None else F.when(F.coalesce(pred, F.lit(False)), s))
    return df.select(*keep, F.inline(F.array_compact(F.array(*entries))))


def guard(df: DataFrame, predicate: Column, on_error: str = "fail", message: str = "forbidden input") -> DataFrame:
    """Data-quality gate.  Rows where ``predicate`` holds are forbidden:
    ``fail`` stops the query, ``drop`` removes them, ``flag`` keeps them with a
    boolean ``forbidden`` column (for a quarantine output)."""
    bad = F.coalesce(predicate, F.lit(False))
    if on_error == "fail":
        return df.where(F.when(bad, F.raise_error(F.lit(message))).otherwise(F.lit(True)))
    if on_error == "drop":
        return df.where(~bad)
    return df.withColumn("forbidden", bad)


def label_outputs(outputs: Mapping[str, DataFrame], render: Mapping[str, Column] | None = None) -> DataFrame:
    """Several result streams as one labelled table ``(channel, line)``; each
    frame is rendered by its ``render`` column or as comma-joined values, a
    null as an empty one."""
    parts = []
    for label, frame in outputs.items():
        line = (render or {}).get(label)
        if line is None:
            line = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in frame.columns])
        parts.append(frame.select(F.lit(label).alias("channel"), line.alias("line")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

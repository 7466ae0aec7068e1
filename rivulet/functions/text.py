"""Text splitting and validation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quote(sep: str) -> str:
    # Spark's split takes a Java regex; quote the separator so it is literal.
    return "\\Q" + sep + "\\E"


def java_split(col: Column, sep: str) -> Column:
    """Split like Java's ``String.split``: leading and inner empty fields are
    kept, trailing empty fields dropped.  ``""`` gives ``[""]``, a text made
    only of separators gives ``[]`` and null stays null."""
    q = _quote(sep)
    stripped = F.regexp_replace(col, f"(?:{q})+\\z", "")
    return (
        F.when(col.isNull(), F.lit(None).cast("array<string>"))
        .when((col != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, q, -1))
    )


def is_blank(col: Column) -> Column:
    """True for null, empty and whitespace-only text (tabs included)."""
    return col.isNull() | col.rlike(r"^\s*\z")


def is_int_text(col: Column) -> Column:
    """Integer text: an optional minus and ASCII digits, within 64 bits."""
    return F.coalesce(col.rlike(r"^-?[0-9]+\z") & col.try_cast("bigint").isNotNull(), F.lit(False))


def is_int32_text(col: Column) -> Column:
    """Integer text within 32 bits."""
    return F.coalesce(col.rlike(r"^-?[0-9]+\z") & col.try_cast("int").isNotNull(), F.lit(False))


DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def is_decimal_text(col: Column) -> Column:
    """Plain decimal text such as ``12``, ``-3.5`` or ``.5``; no exponent,
    no spaces, no thousands separators."""
    return F.coalesce(col.rlike(DECIMAL_PATTERN), F.lit(False))


def literal_contains(text: Column, part: Column) -> Column:
    """Literal, case-sensitive substring test; an empty part matches any
    non-null text and a null on either side gives false."""
    return F.coalesce(text.contains(part), F.lit(False))


def strip(text: Column) -> Column:
    """``text`` without white space of any kind at either end."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def is_one_json(text: Column) -> Column:
    """True if the whole text is one JSON document.  Spark's parsers stop at
    the end of the first document; so the text is put into an array, before a
    hash of itself.  Anything behind the document, brackets included, breaks
    the array, ends it early or adds elements."""
    end = F.sha2(text, 256)
    elements = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]')))
    whole = (F.try_variant_get(elements, "$[1]", "string") == end) & F.try_variant_get(elements, "$[2]", "variant").isNull()
    return F.coalesce(whole & ~is_blank(text), F.lit(False))

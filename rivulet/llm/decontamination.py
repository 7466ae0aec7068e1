"""Benchmark questions inside documents, also with other numbers and names.

Texts become templates: numbers, units after a number, and names (capitalised
words inside a sentence) are replaced by a placeholder of their type.  Windows
of five template words are hash-joined between benchmark and documents.  A
document that has at least 80 % of an item's windows contains the item, if the
slots agree: wherever the item repeats a value, the document has to repeat its
own.  Copies whose names are written otherwise, as in lower case, have other
templates, so windows of the plain lower-case words are joined too, and 80 % of
these are enough by themselves.

Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import stored, table

WINDOW = 5
SIMILARITY = 0.8
#: Benchmark windows up to this number (about 40 bytes each) are sent to all
#: executors; a larger benchmark is joined by a shuffle of the documents.
BROADCAST_WINDOWS = 500_000
#: The hashes of up to this many candidate texts (about 20 bytes each) are sent
#: to all executors, so that no other text is shuffled to be compared again.
BROADCAST_TEXTS = 2_000_000

#: Units of measure and currencies that count as such after a number.
UNITS = "mm|cm|m|km|kg|g|mg|t|l|ml|s|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|feet|inch(?:es)?|pounds?|dollars?|euros?|cents?|percent|degrees?"
_UNIT = rf"(?<=\p{{N}} )(?:{UNITS})\b"
# Here and below, the character itself is tested before the one in front of it:
# a look back at every position of a text costs more than the match.
_NAME = r"(?=\p{Lu})(?<=[\p{Ll},;] )\p{Lu}\p{Ll}+"
_NUMBER = r"\p{N}+(?:[.,]\p{N}+)*"
#: Placeholders from the private-use characters, which texts do not contain.
_PLACES = {_UNIT: "\ue000", _NAME: "\ue001", _NUMBER: "\ue002"}
_PLACE = r"[\x{E000}-\x{E002}]"
#: White space other than a single blank, before which names and units count as well.
_WIDE_SPACE = r"[\s\p{Z}&&[^ ]][\s\p{Z}]*+| [\s\p{Z}]++"
_SEPARATOR = r"[^\p{L}\p{M}\x{E000}-\x{E002}]+"
#: The same cuts in a text that still has its numbers.
_PLAIN_SEPARATOR = r"(?:[^\p{L}\p{M}\p{N}\x{E000}-\x{E002}.,]|[.,](?:(?<!\p{N}[.,])|(?!\p{N})))++"
_BESIDE_NUMBER = r"[\p{L}\p{M}]+(?=\p{N})|(?<=\p{N})[\p{L}\p{M}]+"


def template_words(text: Column) -> Column:
    """The lower-case words of a text, with placeholders for typed values."""
    text = F.regexp_replace(text, _WIDE_SPACE, " ")
    for pattern, place in _PLACES.items():
        text = F.regexp_replace(text, pattern, place)
    return F.array_remove(F.split(F.lower(text), _SEPARATOR), "")


def plain_words(text: Column) -> Column:
    """The lower-case words and numbers of a text, each at the position of its
    template word."""
    return F.array_remove(F.split(F.lower(text), _PLAIN_SEPARATOR), "")


def slots_agree(item: Column, text: Column, shift: Column) -> Column:
    """Whether equal values of the item are equal values in the text, whose
    words are ``shift`` positions further on.  Positions with different
    template words are not compared."""

    def values(words: Column) -> Column:
        return F.transform(words, lambda w: F.regexp_replace(w, _BESIDE_NUMBER, ""))

    def part(words: Column, shift: Column) -> Column:
        return F.slice(words, F.greatest(shift, F.lit(0)) + 1, F.size(template_words(item)))

    zipped = F.arrays_zip(
        part(template_words(item), -shift).alias("item_word"), part(template_words(text), shift).alias("word"),
        part(values(plain_words(item)), -shift).alias("item_value"), part(values(plain_words(text)), shift).alias("value"),
    )
    met = F.filter(zipped, lambda z: (z["item_word"] == z["word"]) & z["word"].rlike(_PLACE))
    pairs = F.array_distinct(F.transform(met, lambda z: F.struct(z["item_value"].alias("item_value"), z["value"].alias("value"))))
    return F.size(pairs) == F.size(F.array_distinct(F.transform(pairs, lambda z: z["item_value"])))


def word_windows(rows: DataFrame, text: str, *keep: str) -> DataFrame:
    """``(<keep>, at, template, plain)`` for each window of words, hashed as
    template words and as plain words; a shorter text is one window, one
    without words has none."""
    words = rows.select(*keep, template_words(F.col(text)).alias("_template"), plain_words(F.col(text)).alias("_plain")).where(F.size("_template") > 0)
    # Both forms have the same size.  A column used only inside the transform
    # would be computed anew for each window.
    starts = F.sequence(F.lit(1), F.greatest(F.size("_template") - (WINDOW - 1), F.size("_plain") - (WINDOW - 1), F.lit(1)))

    def window(words: str, start: Column) -> Column:
        # Words past the end are null, which the hash leaves out.
        return F.xxhash64(*(F.get(F.col(words), start + F.lit(k - 1)) for k in range(WINDOW)))

    hashes = F.transform(starts, lambda i: F.struct(*(window(f"_{form}", i).alias(form) for form in ("template", "plain"))))
    return words.select(*keep, F.posexplode(hashes).alias("at", "_hashes")).select(*keep, "at", "_hashes.*")


def contained_items(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(doc_id, text_hash, item_id, similarity)``, one row for each item in
    each document that contains it.

    ``similarity`` is the share of the item's windows that the document has;
    ``text_hash`` tells apart documents that share an id.  Null texts and
    texts without words contain nothing, and equal rows give one result.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("item_text")).dropna().distinct()
    items = items.withColumn("item", F.xxhash64("item_id", "item_text"))
    forms = F.create_map(F.lit(False), F.col("template"), F.lit(True), F.col("plain"))
    known = stored(word_windows(items, "item_text", "item").select("item", F.col("at").alias("item_at"), F.explode(forms).alias("as_plain", "window")), "benchmark-windows")
    wanted = known.groupBy("item", "as_plain").agg(F.count_distinct("window").alias("wanted"))
    if known.count() <= BROADCAST_WINDOWS:
        known = F.broadcast(known)
    forms = F.when(F.col("template") == F.col("plain"), F.array("plain")).otherwise(F.array("template", "plain"))
    met = word_windows(docs, "text", "doc_id", "text_hash").select("doc_id", "text_hash", "at", F.explode(forms).alias("window")).join(known, "window")
    shared = met.groupBy("doc_id", "text_hash", "item", "as_plain").agg(F.count_distinct("window").alias("shared"), F.mode(F.col("at") - F.col("item_at"), True).alias("shift"))
    found = shared.join(wanted, ["item", "as_plain"]).withColumn("similarity", F.col("shared") / F.col("wanted")).where(F.col("similarity") >= SIMILARITY)
    found = stored(found.join(items, "item"), "benchmark-candidates")

    # Only templates with slots need the text of their candidates again.
    has_slots = ~F.col("as_plain") & F.exists(template_words(F.col("item_text")), lambda w: w.rlike(_PLACE))
    plain, typed = found.where(~has_slots), found.where(has_slots)
    texts = docs.select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), "text")
    candidates = typed.select(F.col("text_hash").alias("_text_hash")).distinct()
    if candidates.count() <= BROADCAST_TEXTS:
        texts = texts.join(F.broadcast(candidates), "_text_hash", "left_semi")
    again = typed.join(texts, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash")))
    agree = slots_agree(F.col("item_text"), F.col("text"), F.col("shift"))
    columns = ["doc_id", "text_hash", "item_id", "similarity"]
    return plain.select(*columns).union(again.where(agree).select(*columns)).groupBy(*columns[:3]).agg(F.max("similarity").alias("similarity"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that contain benchmark items, with the items."""
    return contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("text_hash")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item."""
    found = contained_items(docs, benchmark).select("text_hash").distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_hash"], "left_anti")

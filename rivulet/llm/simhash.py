"""Near-duplicate documents by SimHash fingerprints and pivot distances.

A fingerprint has 64 bits; two documents are linked if theirs differ in few
bits.  Equal fingerprints are merged first.  The others meet in groups that
agree on some blocks of bits: with two blocks more than the permitted number of differing bits,
two whole blocks of any linked pair are equal, so no pair is missed.  Within a
group, the distances to fixed reference fingerprints (pivots) decide: by the
triangle inequality linked fingerprints are almost equally far from every
pivot.  Rows are sorted by the distance to the first pivot, only a narrow
window is compared, pairs with too large a difference in any other coordinate
are discarded, and the survivors are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.common import in_slices, stored, table
from rivulet.llm.components import components, local_links
from rivulet.llm.groups import BOTH, by_whole_groups, tiled

BITS = 64
SEED = 42
#: Reference fingerprints: hashes of the first few numbers.
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i), SEED) for i in range(12)], dtype=np.uint64)
#: A group of more fingerprints is compared tile by tile, in several tasks.
TILE = 2048


def fingerprint(text: str | None, shingle: int) -> int:
    """Bitwise majority of the hashes of all word n-grams of ``text``.

    Letters A-Z are lower-cased and words are separated by ASCII white space.
    A text of fewer words counts as one n-gram; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    n = min(shingle, len(words))
    starts = np.concatenate([[0], ends[: len(words) - n] + 1])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[n - 1 :].tolist(), strict=True)], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle: int, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` without its text, with the fingerprint as a signed integer in
    column ``name`` (which replaces a column of that name)."""
    kept = [f for f in docs.schema.fields if f.name not in (text, name)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            prints = np.array([fingerprint(t, shingle) for t in batch[text].to_pylist()], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), pa.array(prints)], names=[*(f.name for f in kept), name])

    return docs.select(*(f.name for f in kept), text).mapInArrow(run, T.StructType([*kept, T.StructField(name, T.LongType())]))


def _blocks(number: int) -> list[int]:
    """Masks of ``number`` blocks of neighbouring bits, as signed integers."""
    edges = [round(i * BITS / number) for i in range(number + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _pairs(key: np.ndarray, value: np.ndarray, side: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs among the rows of each key."""
    coordinates = np.bitwise_count(value[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    order = np.lexsort((coordinates[:, 0], key))
    key, value, side, coordinates = key[order], value[order], side[order], coordinates[order]
    left, right = [], []
    at = np.arange(len(key) - 1)
    step = 1
    while len(at):
        other = at + step
        near = (key[at] == key[other]) & (coordinates[other, 0] - coordinates[at, 0] <= distance)
        at, other = at[near], other[near]
        good = (side[at] == BOTH) | (side[at] != side[other])
        a, b = at[good], other[good]
        for c in range(1, len(PIVOTS)):
            if not len(a):
                break
            close = np.abs(coordinates[a, c] - coordinates[b, c]) <= distance
            a, b = a[close], b[close]
        close = np.bitwise_count(value[a] ^ value[b]) <= distance
        left.append(value[a[close]])
        right.append(value[b[close]])
        step += 1
        at = at[at + step < len(key)]
    return (np.concatenate(left), np.concatenate(right)) if left else (value[:0], value[:0])


def near_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints of column ``fingerprint``
    (distinct, signed) which differ in at most ``distance`` bits, directly or
    through others."""
    keys = [sum(pair) for pair in combinations(_blocks(distance + 2), 2)]
    grouped = prints.select(
        F.col("fingerprint").alias("value"),
        F.explode(F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(keys)))).alias("key"),
    )
    def links(group: pa.Table) -> pa.RecordBatch:
        key, value, side = (group[c].to_numpy() for c in ("key", "value", "side"))
        a, b = local_links(*_pairs(key, value.view(np.uint64), side, distance))
        return pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    return by_whole_groups(tiled(stored(grouped, "fingerprint-groups"), "value", TILE), links, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the
    smallest id that can be reached over links of at most ``distance``
    differing bits, the row's own id included.  Texts without words (null
    ones too) have fingerprint 0 and are linked like any other.  Repeated
    rows stay repeated; a row without an id gets its group's smallest id.
    """
    prints = stored(with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = stored(components(near_fingerprints(distinct, distance)), "fingerprint-components")
    named = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(first, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most
    four differing bits."""
    return near_duplicates(table(spark, folder, "documents"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the row with the
    smallest id.  Rows that repeat an id count as copies of each other when
    their text is near; one of them stays."""
    marked = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    found = near_duplicates(marked.select("_row", "text"), doc_id="_row")
    return marked.join(found.where("doc_id = component_id").select(F.col("doc_id").alias("_row")), "_row", "left_semi").drop("_row")

"""Ranked search for words over bit-sliced signatures.

The index holds a Bloom signature of each document's terms, in blocks: row
``b`` of a block is a bitmap of the documents whose signature has bit ``b``.
A few rows combined say which documents may hold a term, never missing one.
A term is entered again for each level of repetition that it reaches, so the
bitmaps also bound how often a document may hold it.

Added up with the terms' weights, they bound each document's score.  The
documents with the highest bounds are scored first, from their texts; then so
are all others whose bound reaches the score of the last place.  What remains
is provably not among the best, so the ranking is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import in_slices, stored, table

TOP = 20
#: Documents scored first, for each place to fill: some have high bounds only
#: because of bits that other terms have set.
FIRST = 5
#: Numbers of occurrences at which a term is entered once more.
LEVELS = np.array([1, 2, 3, 4, 5, 6, 8, 10, 13, 17, 22, 29, 38, 50, 70, 100, 200, 500])
#: Bits that an entry sets, and bits of signature for each entry.
HASHES, BITS = 4, 12
#: Widths of signatures are powers of two in these limits.  A text with more
#: entries than the widest one can tell apart gets a looser bound, no less.
NARROWEST, WIDEST = 1 << 8, 1 << 20
#: Documents and bits of one block at most.
BLOCK_DOCUMENTS, BLOCK_BITS = 1024, 1 << 23
#: Characters of query texts that are searched for at once.
QUERY_CHARACTERS = 1 << 20
CACHED_TERMS = 1_000_000

#: Only A-Z are lower-cased; other ASCII characters but digits part terms.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


@dataclass
class _Hashes:
    """Numbers and hashes of the terms that one Python process has seen."""

    number: dict[bytes, int]
    hashes: np.ndarray

    def numbers(self, lists: list[list[bytes]]) -> np.ndarray:
        if len(self.number) > CACHED_TERMS:
            self.number, self.hashes = {}, self.hashes[:0]
        new = list(set().union(*lists).difference(self.number))
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new)), strict=True))
        self.hashes = np.concatenate([self.hashes, hashes(new)])
        return np.fromiter((self.number[t] for words in lists for t in words), dtype=np.int64, count=sum(map(len, lists)))


@lru_cache(maxsize=1)
def _seen() -> _Hashes:
    return _Hashes({}, np.zeros(0, dtype=np.uint64))


def hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def positions(hashes_: np.ndarray, level: np.ndarray | int, width: int) -> np.ndarray:
    """The bits that entries set in a signature, one row for each entry."""
    mixed = (hashes_ ^ (np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, dtype=np.uint64))) * np.uint64(0xD6E8FEB86659FD93)
    first, step = mixed >> np.uint64(32), mixed & np.uint64(0xFFFFFFFF) | np.uint64(1)
    return ((first[:, None] + step[:, None] * np.arange(HASHES, dtype=np.uint64)) & np.uint64(width - 1)).astype(np.int64)


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, bytes]]:
    """Width, documents, their numbers of terms, and bitmaps of each block."""
    words = [terms(t) for t in texts]
    length = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    seen = _seen()
    number = seen.numbers(words)
    size = max(len(seen.number), 1)
    pairs, times = np.unique(np.repeat(np.arange(len(words)), length) * size + number, return_counts=True)
    levels = np.searchsorted(LEVELS, times, side="right")
    entry = np.repeat(np.arange(len(pairs)), levels)
    level = np.arange(len(entry)) - np.repeat(np.cumsum(levels) - levels, levels)
    doc, hash_ = pairs[entry] // size, seen.hashes[pairs[entry] % size]
    entries = np.bincount(doc, minlength=len(words))
    width = np.clip(2 ** np.ceil(np.log2(np.maximum(entries * BITS, 1))).astype(np.int64), NARROWEST, WIDEST)
    start = np.concatenate([[0], np.cumsum(entries)])
    for w in np.unique(width[length > 0]).tolist():
        members = np.flatnonzero((width == w) & (length > 0))
        step = min(BLOCK_DOCUMENTS, BLOCK_BITS // w)
        for part in (members[i : i + step] for i in range(0, len(members), step)):
            rows = np.concatenate([np.arange(start[d], start[d + 1]) for d in part])
            bits = np.zeros((w, len(part)), dtype=bool)
            bits[positions(hash_[rows], level[rows], w), np.repeat(np.arange(len(part)), entries[part])[:, None]] = True
            yield w, part, length[part], np.packbits(bits, axis=1).tobytes()


def signatures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The index of ``docs (doc_id, text)``: blocks ``(width, ids, lengths,
    bitmaps)``.  Texts without a term are in none."""
    id_type = docs.select(doc_id).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            for width, part, length, bitmaps in _blocks(batch[1].to_pylist()):
                ids = batch[0].take(pa.array(part))
                yield pa.RecordBatch.from_arrays([pa.array([width], pa.int32()), pa.ListArray.from_arrays([0, len(ids)], ids), pa.array([length.tolist()], pa.list_(pa.int64())), pa.array([bitmaps], pa.binary())], names=["width", "ids", "lengths", "bitmaps"])

    return docs.select(doc_id, text).mapInArrow(run, f"width int, ids array<{id_type}>, lengths array<bigint>, bitmaps binary")


class Queries:
    """Query texts with the weights of their terms in a corpus."""

    def __init__(self, texts: list[str | None]) -> None:
        lists = [terms(t) for t in texts]
        self.terms = sorted(set().union(*lists))
        self.number = {t: i for i, t in enumerate(self.terms)}
        self.hashes = hashes(self.terms)
        self.length = np.array([len(words) for words in lists], dtype=np.int64)
        self.flat = np.array([self.number[t] for words in lists for t in words], dtype=np.int64)
        self.start = np.cumsum(self.length) - self.length

    def weigh(self, frequencies: dict[int, int], documents: int, total: int) -> None:
        """Set the weights from the number of documents that hold each term,
        that hold any, and the total number of terms."""
        self.documents, self.total = documents, total
        self.weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * frequencies.get(i, 0) + 1))) for i in range(len(self.terms))], dtype=np.int64)

    def gain(self, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What one unit of weight brings for a term with that many
        occurrences in a text of that many terms."""
        long = 75 + 25 * length * self.documents // max(self.total, 1)
        return 1_000_000_000 * times // (1000 * times + 12 * long)

    def bounds(self, width: int, length: np.ndarray, bitmaps: bytes) -> np.ndarray:
        """For each query, the score that each document of a block can reach."""
        rows = np.frombuffer(bitmaps, dtype=np.uint8).reshape(width, -1)
        level = np.zeros((len(self.terms), len(length)), dtype=np.uint8)
        found = np.arange(len(self.terms))
        held = np.full((len(self.terms), rows.shape[1]), 255, dtype=np.uint8)
        for i in range(len(LEVELS)):
            held &= np.bitwise_and.reduce(rows[positions(self.hashes[found], i, width)], axis=1)
            some = held.any(axis=1)
            found, held = found[some], held[some]
            if not len(found):
                break
            level[found] += np.unpackbits(held, axis=1, count=len(length))
        times = np.minimum(np.append(LEVELS - 1, np.iinfo(np.int32).max)[:, None], length)
        reach = self.gain(times, length)[level, np.arange(len(length))] * self.weight[:, None]
        return self.sums(reach)

    def sums(self, reach: np.ndarray) -> np.ndarray:
        """Add up the rows of each query's terms, repeats included."""
        out = np.zeros((len(self.length), reach.shape[1]), dtype=np.int64)
        if len(self.flat):
            out[self.length > 0] = np.add.reduceat(reach[self.flat], self.start[self.length > 0], axis=0)
        return out

    def score(self, text: str | None, which: list[int]) -> list[int]:
        """The exact scores of a text for the queries with these numbers."""
        words = terms(text)
        times = Counter(self.number[t] for t in words if t in self.number)
        reach = np.zeros((len(self.terms), 1), dtype=np.int64)
        at = np.fromiter(times, dtype=np.int64, count=len(times))
        reach[at, 0] = self.gain(np.fromiter(times.values(), dtype=np.int64, count=len(times)), np.int64(len(words))) * self.weight[at]
        return [int(reach[self.flat[self.start[q] : self.start[q] + self.length[q]], 0].sum()) for q in which]


def _frequencies(docs: DataFrame, text: str, queries: Queries) -> dict[int, int]:
    """How many documents hold each term of the queries.  Tasks add up their
    own documents first."""
    wanted = queries.number

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number: Counter[bytes] = Counter()
        for batch in in_slices(batches):
            for t in batch[0].to_pylist():
                number.update(wanted.keys() & set(terms(t)))
        yield pa.RecordBatch.from_pydict({"term": pa.array([wanted[t] for t in number], pa.int32()), "n": pa.array(number.values(), pa.int64())})

    return {r.term: r.n for r in docs.select(text).mapInArrow(run, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()}


def _order(ids: pa.Array) -> np.ndarray:
    """Numbers in the order in which ids rank among equal scores.  Ids that
    are no integers all get the same one, so none of them is left out."""
    if not pa.types.is_integer(ids.type):
        return np.zeros(len(ids), dtype=np.int64)
    return ids.cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()


def _highest(index: DataFrame, queries: Queries, top: int) -> DataFrame:
    """``(query, id)`` of the documents with the highest bounds: ``top`` for
    each query, found by tasks first and then among their finds.  Among equal
    bounds those come first that would rank first."""
    id_type = index.schema["ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, ids = np.zeros((len(queries.length), top), dtype=np.int64), pa.nulls(top * len(queries.length))
        order = np.full(best.shape, np.iinfo(np.int64).max)
        for block, width, length, bitmaps in _rows(batches):
            both = np.concatenate([best, queries.bounds(width, length, bitmaps)], axis=1)
            if (both[:, top:].max(axis=1) < best.min(axis=1)).all():
                continue
            orders = np.concatenate([order, np.broadcast_to(_order(block), (len(best), len(block)))], axis=1)
            at = np.lexsort((orders, -both), axis=1)[:, :top]
            best, order = np.take_along_axis(both, at, axis=1), np.take_along_axis(orders, at, axis=1)
            earlier = at + top * np.arange(len(at))[:, None]
            place = np.where(at < top, earlier, at - top + top * len(at)).ravel()
            ids = pa.concat_arrays([ids.cast(block.type), block]).take(pa.array(place))
        some = np.flatnonzero(best.ravel() > 0)
        yield pa.RecordBatch.from_arrays([pa.array(some // top, pa.int32()), ids.take(pa.array(some)), pa.array(best.ravel()[some])], names=["query", "id", "bound"])

    found = index.mapInArrow(run, f"query int, id {id_type}, bound bigint")
    first = Window.partitionBy("query").orderBy(F.desc("bound"), "id")
    return found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= top).select("query", "id")


def _reaching(index: DataFrame, queries: Queries, least: np.ndarray, last: np.ndarray) -> DataFrame:
    """``(query, id)`` of all documents whose bound exceeds ``least``, or
    equals it while their id does not rank after ``last``."""
    id_type = index.schema["ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, width, length, bitmaps in _rows(batches):
            bounds = queries.bounds(width, length, bitmaps)
            query, doc = np.nonzero((bounds > least[:, None]) | (bounds == least[:, None]) & (_order(block) <= last[:, None]))
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), block.take(pa.array(doc))], names=["query", "id"])

    return index.mapInArrow(run, f"query int, id {id_type}")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, int, np.ndarray, bytes]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch["ids"][i].values, batch["width"][i].as_py(), batch["lengths"][i].values.to_numpy(), batch["bitmaps"][i].as_py()


def _best(docs: DataFrame, doc_id: str, text: str, pairs: DataFrame, queries: Queries, top: int) -> DataFrame:
    """Score the documents of ``pairs (query, id)`` from their texts, and keep
    the ``top`` best of each query as ``(query, doc_id, score, rank)``."""
    wanted = stored(pairs.groupBy("id").agg(F.collect_set("query").alias("which")), "search-candidates")
    rows = docs.select(doc_id, text).join(wanted, docs[doc_id].eqNullSafe(wanted["id"])).select(doc_id, text, "which")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            which = batch[2].to_pylist()
            scores = [s for t, w in zip(batch[1].to_pylist(), which, strict=True) for s in queries.score(t, w)]
            at = np.repeat(np.arange(len(which)), [len(w) for w in which])
            yield pa.RecordBatch.from_arrays([pa.array([q for w in which for q in w], pa.int32()), batch[0].take(pa.array(at)), pa.array(scores, pa.int64())], names=["query", "doc_id", "score"])

    scored = rows.mapInArrow(run, f"query int, doc_id {docs.schema[doc_id].dataType.simpleString()}, score bigint").where("score > 0")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, top: int = TOP, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` documents for each item, as ``(item_id, rank, doc_id,
    score)``; fewer if fewer share a term with it.

    Equal scores rank by ascending id, a null id first.  Repeated documents
    take a place each.  Repeated items count once; items of one id with
    different texts are ranked each on their own.  Items are searched for in
    groups of bounded size; only those and their terms' numbers are collected.
    """
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    index = stored(signatures(docs, doc_id, text), "signatures")
    documents, total = index.agg(F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()
    found, groups = [], -(-size // QUERY_CHARACTERS) or 1
    for group in range(groups):
        asked = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        queries = Queries([r.text for r in asked])
        if not documents or not queries.terms:
            continue
        queries.weigh(_frequencies(docs, text, queries), documents, total)
        least, last = np.zeros(len(asked), dtype=np.int64), np.full(len(asked), np.iinfo(np.int64).min)
        for r in _best(docs, doc_id, text, _highest(index, queries, FIRST * top), queries, top).where(F.col("rank") == top).collect():
            least[r.query], last[r.query] = r.score, _order(pa.array([r.doc_id], pa.int64() if isinstance(r.doc_id, int | None) else None))[0]
        best = stored(_best(docs, doc_id, text, _reaching(index, queries, least, last), queries, top), "search-results")
        names = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(asked)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(best.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    ids = f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id {docs.schema[doc_id].dataType.simpleString()}, score bigint"
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], ids)


def benchmark_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))

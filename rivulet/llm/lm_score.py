"""Language-model scores of documents, by stupid backoff over word pairs.

The model is gathered from all the documents and keeps every word and every
pair, however rare.

A word scores ``count(before, word) / count(before)``.  After a word that it
never follows in the counted documents, it scores ``BACKOFF * count(word) /
words`` instead.

Documents that are scored by their own counts hold no unknown pair.  Their
score is a sum over single counts, so each word and pair is sent just once, as
one 64-bit hash, to where it is counted.  The most frequent ones are counted
beforehand and are not sent at all.  For other documents, tables of word and
pair counts are joined to their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import in_slices, stored, table

BACKOFF = 0.4
#: Stands for the edge of a document among the hashes of words.
EDGE = 0
#: So many words and pairs, frequent ones, are counted before scoring, and
#: about so many documents tell which ones these are.  Neither number changes
#: a score.
FREQUENT = 1 << 19
SAMPLE = 10_000
#: Words of documents whose rarer words and pairs are counted in one task.
WORDS_PER_TASK = 1 << 21


def hashed_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of words of each text, the hash of each distinct word, and
    the place of every word of the texts among these hashes."""
    words = [t.lower().split() if t else [] for t in texts]
    length = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    place, distinct = pd.factorize(np.fromiter(chain.from_iterable(words), dtype=object, count=int(length.sum())))
    return length, pd.util.hash_array(distinct, categorize=False).view(np.int64), place


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, count)``: how often each word occurs.  Each document also
    counts one edge."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            length, hashes, place = hashed_words(batch[0].to_pylist())
            n = np.bincount(place, minlength=len(hashes))
            yield pa.record_batch({"word": pa.array(np.append(hashes, EDGE)), "n": pa.array(np.append(n, len(length)))})

    return docs.select(text).mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("count"))


def word_pairs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(row, doc_id, before, word, n)``: how often each pair of neighbouring
    words occurs in each document, whose edges count as words."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1000):
            length, hashes, place = hashed_words(batch["text"].to_pylist())
            hashes, length = np.append(EDGE, hashes), length + 2
            flat = np.zeros(int(length.sum()), dtype=np.uint64)
            edge = np.zeros(len(flat), dtype=bool)
            ends = np.cumsum(length)
            edge[ends - 1] = edge[ends - length] = True
            flat[~edge] = place + 1
            doc = np.repeat(np.arange(len(length), dtype=np.uint64), length)
            inside = doc[1:] == doc[:-1]
            # Document, first and second word share one integer: 1000 documents
            # take 10 bits and the place of each word 27.
            packed, n = np.unique((doc[1:] << 54 | flat[:-1] << 27 | flat[1:])[inside], return_counts=True)
            rows, low = pa.array((packed >> 54).astype(np.int64)), (1 << 27) - 1
            yield pa.RecordBatch.from_arrays(
                [batch["row"].take(rows), batch["doc_id"].take(rows), pa.array(hashes[packed >> 27 & low]), pa.array(hashes[packed & low]), pa.array(n.astype(np.int32))],
                names=["row", "doc_id", "before", "word", "n"],
            )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"row bigint, doc_id {kind}, before bigint, word bigint, n int")


def words_and_pairs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of words of each text and, for each word and the end of each
    text, the hash of the word before and that of the pair."""
    length, hashes, place = hashed_words(texts)
    ends = np.cumsum(length + 1) - 1
    word = np.full(int(length.sum()) + len(length), EDGE, dtype=np.int64)
    inside = np.ones(len(word), dtype=bool)
    inside[ends] = False
    word[inside] = hashes[place]
    before = np.append(EDGE, word)[:-1]
    return length, before, (before + 0x632BE59BD9B4E019) * -0x61C8864680B583EB + word


def _places(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash stands among the sorted ``known`` ones, and if it does."""
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return place, known[place] == hashes


def frequent_counts(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes, in ascending order, and exact counts of words and pairs that are
    frequent in ``docs``, and the number of words and ends of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            _, before, pair = words_and_pairs(batch[0].to_pylist())
            hashes, n = np.unique(np.concatenate([before, pair]), return_counts=True)
            yield pa.record_batch({"hash": pa.array(hashes), "n": pa.array(n)})

    texts = docs.select(text)
    few = texts.sample(min(1.0, SAMPLE / max(docs.count(), 1)), seed=1).mapInArrow(count, "hash bigint, n bigint")
    few = few.groupBy("hash").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "hash").limit(FREQUENT)
    known = np.unique(np.append(few.select("hash").toArrow()["hash"].to_numpy(), EDGE)).astype(np.int64)
    sent = docs.sparkSession.sparkContext.broadcast(known)

    def count_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        n = np.zeros(len(known) + 1, dtype=np.int64)
        for batch in in_slices(batches):
            _, before, pair = words_and_pairs(batch[0].to_pylist())
            for hashes in (before, pair):
                place, found = _places(known, hashes)
                n[:-1] += np.bincount(place[found], minlength=len(known))
            n[-1] += len(before)
        place = np.flatnonzero(n)
        yield pa.record_batch({"place": pa.array(place), "n": pa.array(n[place])})

    counts = texts.mapInArrow(count_known, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(len(known) + 1, dtype=np.int64)
    n[counts["place"].to_numpy()] = counts["n"].to_numpy()
    return known, n[:-1], int(n[-1])


def score_by_own_counts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n, log_score)``: words and ends of each row and the sum of
    their logarithms, where ``docs`` themselves are counted."""
    known, counts, words = frequent_counts(docs, text)
    sent = docs.sparkSession.sparkContext.broadcast((known, np.log(np.maximum(counts, 1))))
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = sent.value
        for batch in in_slices(batches, 1000):
            length, before, pair = words_and_pairs(batch["text"].to_pylist())
            doc = np.repeat(np.arange(len(length)), length + 1)
            score, rare = np.zeros(len(length)), []
            for sign, hashes in ((1, pair), (-1, before)):
                place, found = _places(known, hashes)
                score += sign * np.bincount(doc[found], weights=logs[place[found]], minlength=len(length))
                code, distinct = pd.factorize(hashes[~found])
                packed, n = np.unique(doc[~found] << 40 | code, return_counts=True)
                rare.append((packed >> 40, distinct[packed & (1 << 40) - 1], sign * n))
            # One line for each document, which counts nothing, and its rare words and pairs.
            row, none = batch["row"], np.zeros(len(length), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([row, row, pa.array(none), batch["doc_id"], pa.array(length + 1), pa.array(score)], names=names)
            at, hashes, n = (np.concatenate(x) for x in zip(*rare, strict=True))
            empty = [pa.nulls(len(at), kind) for kind in (batch["doc_id"].type, pa.int64(), pa.float64())]
            yield pa.RecordBatch.from_arrays([row.take(pa.array(at)), pa.array(hashes), pa.array(n), *empty], names=names)

    names = ["row", "hash", "n", "doc_id", "words", "score"]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    parts = rows.mapInArrow(run, f"row bigint, hash bigint, n bigint, doc_id {kind}, words bigint, score double")
    parts = parts.repartition(words // WORDS_PER_TASK + 1, "hash").withColumn("count", F.sum(F.abs("n")).over(Window.partitionBy("hash")))
    # What occurs once has the logarithm 0.
    parts = parts.where((F.col("n") == 0) | (F.col("count") > 1))
    part = F.when(F.col("n") == 0, F.col("score")).otherwise(F.col("n") * F.log("count"))
    return parts.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("words").alias("n"), F.sum(part).alias("log_score")).drop("row")


def score_by_counts_of(counted: DataFrame, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The same under the counts of other documents, with backoff."""
    words = stored(word_counts(counted, text), "word-counts")
    total = words.agg(F.sum("count")).first()[0] or 1
    seen = word_pairs(counted, doc_id, text).groupBy("before", "word").agg(F.sum("n").alias("seen"))
    # The count that a score needs is that of the word before, or when backing
    # off that of the word itself.
    found = word_pairs(docs, doc_id, text).join(seen, ["before", "word"], "left")
    found = found.select("row", "doc_id", "n", "seen", F.when(F.col("seen").isNull(), F.col("word")).otherwise(F.col("before")).alias("word"))
    score = F.coalesce(F.log(F.col("seen") / F.col("count")), F.log(BACKOFF * F.coalesce("count", F.lit(1)) / total))
    return found.join(words, "word", "left").groupBy("row", "doc_id").agg(F.sum("n").alias("n"), F.sum(F.col("n") * score).alias("log_score")).drop("row")


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", counted: DataFrame | None = None) -> DataFrame:
    """``(doc_id, n_words, log_score, mean_log_score)`` for every row.

    ``log_score`` is the sum of natural logarithms over all words and the end
    of the document, ``mean_log_score`` that sum per word and end.  Null and
    empty texts have no words, just their end.  Repeated rows score each for
    itself and count each in the model.

    The model counts the documents ``counted``, or ``docs`` themselves, where
    every pair is known.  A word that is not among them scores as if it
    occurred there once.
    """
    summed = score_by_own_counts(docs, doc_id, text) if counted is None else score_by_counts_of(counted, docs, doc_id, text)
    return summed.select("doc_id", (F.col("n") - 1).alias("n_words"), "log_score", (F.col("log_score") / F.col("n")).alias("mean_log_score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents under the model of all documents."""
    return score_documents(table(spark, folder, "documents"))

"""Language identification with one character language model per language.

Every language gets an interpolated Kneser-Ney model over the characters of
its words (each word is framed by boundary marks, so no context crosses a
word).  The models live in sorted arrays of packed character n-grams with one
column per language; a text goes to the language with the lowest
cross-entropy per character.

Models are fitted on a bounded sample of labelled rows
(``rows_per_language``); every text is read whole when it is classified.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.common import held_out, in_slices, table

ORDER = 4
DISCOUNT = 0.75
UNDETERMINED = "und"
#: Characters of evidence behind a score: longer texts are no surer than this.
EVIDENCE = 60
#: A text is in none of the known languages if its cross-entropy is so many
#: standard errors above the middle between texts of the chosen language and
#: texts of another one.
REJECT_AT = 4.0
#: Words whose scores a task keeps for the texts to come.
CACHED_WORDS = 400_000

#: Signs such as ² and ½, which count as word characters but are no letters.
_NUMBER_SIGNS = "".join(c for c in map(chr, range(0x30000)) if c.isnumeric() and not c.isalpha())
_WORD = re.compile(r"[^\W\d_]+")
_LETTERS = re.compile(f"[^{_NUMBER_SIGNS}]+")


def letter_runs(text: str) -> list[str]:
    """The stretches of letters of a text."""
    words = _WORD.findall(text)
    if all(map(str.isalpha, words)):
        return words
    return [run for word in words for run in ([word] if word.isalpha() else _LETTERS.findall(word))]


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of all words, each framed by ``ORDER - 1`` start marks and
    one end mark, with a mask of the characters to be predicted."""
    framed = "\x01\x01\x01" + "\x02\x01\x01\x01".join(words) + "\x02"
    codes = np.frombuffer(framed.encode("utf-32-le"), dtype="<u4").astype(np.uint64) & np.uint64(0xFFFF)
    return codes, codes != 1


def _grams(codes: np.ndarray, mask: np.ndarray, n: int) -> np.ndarray:
    """For every predicted character the packed n-gram that ends with it."""
    ends = np.flatnonzero(mask)
    packed = np.zeros(len(ends), dtype=np.uint64)
    for back in range(n - 1, -1, -1):
        packed = (packed << np.uint64(16)) | codes[ends - back]
    return packed


@dataclass
class _Table:
    """Sorted keys with one value per language."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, wanted: np.ndarray, missing: float) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted)[:, None], self.values[at], np.float32(missing))


def _by_language(parts: list[tuple[np.ndarray, np.ndarray]], missing: float) -> _Table:
    keys = np.unique(np.concatenate([k for k, _ in parts]))
    values = np.full((len(keys), len(parts)), missing, dtype=np.float32)
    for j, (k, v) in enumerate(parts):
        values[np.searchsorted(keys, k), j] = v
    return _Table(keys, values)


@dataclass
class LanguageModel:
    """Kneser-Ney models of several languages.

    ``kept[n]`` holds the discounted probability of each seen n-gram,
    ``weight[n]`` the share that its history leaves to the shorter n-grams.
    ``usual`` has for each language the mean cross-entropy of its own texts,
    in its own model and in the best of the other models.
    """

    languages: list[str]
    kept: dict[int, _Table]
    weight: dict[int, _Table]
    usual: np.ndarray

    def word_costs(self, words: list[str]) -> np.ndarray:
        """Summed negative log2 probability of each word in each language."""
        codes, mask = _codes(words)
        p = np.full((int(mask.sum()), len(self.languages)), 1 / 4096, dtype=np.float32)
        for n in range(1, ORDER + 1):
            grams = _grams(codes, mask, n)
            history = grams >> np.uint64(16)
            p = self.kept[n].get(grams, 0.0) + self.weight[n].get(history, 1.0) * p
        starts = np.concatenate([[0], np.flatnonzero(codes[mask] == 2)[:-1] + 1])
        return np.add.reduceat(-np.log2(p), starts, axis=0)


def _fit_counts(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
    """Models from the ``ORDER``-gram counts of each language."""
    kept: dict[int, list] = {n: [] for n in range(1, ORDER + 1)}
    weight: dict[int, list] = {n: [] for n in range(1, ORDER + 1)}
    for grams, number in counts.values():
        for n in range(ORDER, 0, -1):
            history, of = np.unique(grams >> np.uint64(16), return_inverse=True)
            total = np.bincount(of, number)
            kinds = np.bincount(of)
            kept[n].append((grams, np.maximum(number - DISCOUNT, 0) / total[of]))
            weight[n].append((history, np.minimum(DISCOUNT * kinds, total) / total))
            # Shorter n-grams count the different characters seen before them.
            below = np.uint64((1 << (16 * (n - 1))) - 1)
            grams, number = np.unique(grams & below, return_counts=True)
    return LanguageModel(list(counts), {n: _by_language(v, 0.0) for n, v in kept.items()}, {n: _by_language(v, 1.0) for n, v in weight.items()}, np.full((len(counts), 2), 16.0))


class _Scorer:
    """Sums word costs per text, keeping the costs of words seen before."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.costs = np.zeros((0, len(self.model.languages)), dtype=np.float32)

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character and language, and letters, per text."""
        found = [letter_runs(t.lower()) if t else [] for t in texts]
        if len(self.index) > CACHED_WORDS:
            self._forget()
        new = list(set().union(*found).difference(self.index))
        if new:
            self.costs = np.concatenate([self.costs, *(self.model.word_costs(new[i : i + 20_000]) for i in range(0, len(new), 20_000))])
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new)), strict=True))
        entropy = np.zeros((len(texts), len(self.model.languages)))
        letters = np.zeros(len(texts), dtype=np.int64)
        for i, words in enumerate(found):
            if words:
                letters[i] = sum(map(len, words))
                at = np.fromiter(map(self.index.__getitem__, words), dtype=np.int64, count=len(words))
                entropy[i] = self.costs[at].sum(axis=0, dtype=np.float64) / (letters[i] + len(words))
        return entropy, letters


def train(rows: DataFrame, text: str = "text", lang: str = "lang", rows_per_language: int = 2000) -> LanguageModel | None:
    """Fit models on about ``rows_per_language`` labelled rows per language.

    Rows without text, letters or language are not used; without any usable
    row there is no model (``None``).
    """
    rows = rows.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    rows = rows.sampleBy("lang", {k: min(1.0, rows_per_language / n) for k, n in sizes.items()}, seed=7)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 200):
            langs, texts = np.array(batch["lang"].to_pylist(), dtype=object), batch["text"].to_pylist()
            for one in sorted(set(langs)):
                words = [w for i in np.flatnonzero(langs == one) for w in letter_runs(texts[i].lower())]
                if words:
                    grams, number = np.unique(_grams(*_codes(words), ORDER), return_counts=True)
                    yield pa.record_batch({"lang": pa.array([one] * len(grams), pa.string()), "gram": grams.view(np.int64), "n": number.astype(np.int64)})

    counted = rows.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if counted.empty:
        return None
    counts = {}
    for one, part in counted.groupby("lang", sort=True):
        grams, number = part["gram"].to_numpy().view(np.uint64), part["n"].to_numpy()
        order = np.argsort(grams)
        counts[one] = (grams[order], number[order].astype(float))
    model = _fit_counts(counts)

    def calibrate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score, place = _Scorer(model), {k: i for i, k in enumerate(model.languages)}
        for batch in in_slices(batches, 500):
            entropy, letters = score(batch["text"].to_pylist())
            own = np.array([place.get(k, 0) for k in batch["lang"].to_pylist()])
            one = np.arange(len(own))
            others = entropy.copy()
            others[one, own] = np.inf
            foreign = others.min(axis=1) if len(place) > 1 else 2 * entropy[one, own]
            yield pa.record_batch({"own": own, "entropy": entropy[one, own], "other": foreign, "letters": letters})

    seen = rows.mapInArrow(calibrate, "own bigint, entropy double, other double, letters bigint").where("letters > 0")
    for r in seen.groupBy("own").agg(F.avg("entropy").alias("mean"), F.avg("other").alias("other")).collect():
        model.usual[r["own"]] = r["mean"], max(r["other"], r["mean"])
    return model


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text", prefix: str = "") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``rejected``, each
    name after ``prefix``.

    A null text, or one without a letter, is ``und`` with score 0 and
    rejected, and so is every text where there is no model.  A text whose
    cross-entropy is far above what the chosen language's own texts have
    keeps its language but is rejected too.  Ties go to the language that
    sorts first.  The three result columns replace columns of these names.
    """
    made = [f"{prefix}{c}" for c in ("lang_pred", "score", "rejected")]
    names = [c for c in docs.columns if c.lower() not in made]
    docs = docs.select(*(docs[c] for c in names))
    if model is None:
        return docs.withColumns(dict(zip(made, (F.lit(UNDETERMINED), F.lit(0.0), F.lit(True)), strict=True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _Scorer(model)
        for batch in in_slices(batches, 1000):
            entropy, letters = score(batch.column(names.index(text)).to_pylist())
            best = entropy.argmin(axis=1)
            least = entropy[np.arange(len(best)), best]
            evidence = np.minimum(letters, EVIDENCE)[:, None]
            share = 1 / np.exp2(-(entropy - least[:, None]) * evidence).sum(axis=1)
            own, other = model.usual[best].T
            # A character's cost varies by about as many bits as it has on
            # average, so short texts get a wider margin.
            far = least > (own + other) / 2 + REJECT_AT * own / np.sqrt(np.maximum(letters, 1))
            none = letters == 0
            chosen = np.where(none, UNDETERMINED, np.array(model.languages, dtype=object)[best])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(chosen.tolist(), pa.string()), pa.array(np.where(none, 0.0, share)), pa.array(none | far)],
                names=[*batch.schema.names, *made],
            )

    kinds = (T.StringType(), T.DoubleType(), T.BooleanType())
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *map(T.StructField, made, kinds)]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from models of the labelled documents
    outside the held-out quarter."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", held_out().alias("held_out"))
    model = train(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose text is in one of the languages that their own
    labels name; the others are dropped.  Columns stay as they are.  Without
    any labelled text there is nothing to judge by, and all rows stay."""
    model = train(docs.select("text", "lang"))
    if model is None:
        return docs
    return identify(docs, model, prefix="_language_").where("not _language_rejected").select(*docs.columns)

"""Quality scores of documents from a sparse ensemble of rules.

Statistics of each text (length, kinds of characters, repetition, ...) feed a
few boosted shallow trees.  Every path in them is a rule, a conjunction of
thresholds.  A logistic model with a lasso penalty weighs the rules and drops
most of them.  What remains becomes one Spark column expression.

The model is fitted on at most about ``TRAINING_ROWS`` labelled rows; every
text is read whole, and every one is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.common import held_out, in_slices, stored, table

TRAINING_ROWS = 20_000
TREES = 40
DEPTH = 3
PENALTY = 0.002
#: Scores from which on a text counts as good.
GOOD = 0.7

STATISTICS = ["words", "word_length", "different_words", "doubled_words", "lines", "line_length", "repeated_lines", "letters", "upper", "digits", "spaces", "stops", "marks", "other_ascii", "symbol_kinds", "word_end_marks"]

#: Groups of bytes whose shares are statistics.
_KINDS = {"letters": "abcdefghijklmnopqrstuvwxyz", "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": "0123456789", "spaces": " \t\n\r", "stops": ".,;:", "marks": "!?'\"()-", "other_ascii": "#$%&*+/<=>@[\\]^_`{|}~"}
_MEMBERS = np.array([[chr(b) in chars for chars in _KINDS.values()] for b in range(256)], dtype=float)
_SYMBOLS = np.array([ord(c) for c in _KINDS["other_ascii"]])


def statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS`` for one text; all 0 for an empty one."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    bytes_ = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    lines = data.split(b"\n")
    different = set(words)
    doubled = sum(map(eq, words, words[1:]))
    ends = sum(w[-1] in b"!#$%&*|" for w in words)
    return [
        len(words), (len(data) - len(words) + 1) / len(words), len(different) / len(words), doubled / len(words),
        len(lines), len(data) / len(lines), 1 - len(set(lines)) / len(lines),
        *(bytes_ @ _MEMBERS / len(data)), np.count_nonzero(bytes_[_SYMBOLS]), ends / len(words),
    ]


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its text replaced by the columns of ``STATISTICS``."""
    kept = [f for f in docs.schema.fields if f.name != text and f.name not in STATISTICS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            values = np.array([statistics(t) for t in batch[text].to_pylist()], dtype=float).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), *map(pa.array, values.T.copy())], names=[*(f.name for f in kept), *STATISTICS])

    return docs.select(*(f.name for f in kept), text).mapInArrow(run, T.StructType([*kept, *(T.StructField(s, T.DoubleType()) for s in STATISTICS)]))


#: One condition: number of the statistic, threshold, and whether the value
#: has to be above it.
Condition = tuple[int, float, bool]


@dataclass
class RuleModel:
    """Weighted conjunctions over statistics."""

    base: float
    rules: list[tuple[tuple[Condition, ...], float]]

    def score(self) -> Column:
        """The probability of a good text, as a Spark column expression."""
        total = F.lit(float(self.base))
        for conditions, weight in self.rules:
            holds = F.lit(True)
            for which, threshold, above in conditions:
                value = F.col(STATISTICS[which])
                holds = holds & ((value > threshold) if above else (value <= threshold))
            total = total + F.when(holds, F.lit(float(weight))).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _paths(x: np.ndarray, target: np.ndarray, weight: np.ndarray, cuts: list[np.ndarray], depth: int, rows: np.ndarray, path: tuple[Condition, ...], step: np.ndarray) -> Iterator[tuple[Condition, ...]]:
    """Grow one tree on ``rows``; yields the path to each node, and sets
    ``step`` to the tree's output."""
    step[rows] = target[rows].sum() / (weight[rows].sum() + 1.0)
    if path:
        yield path
    if depth == 0 or len(rows) < 20:
        return
    best = (1e-9, -1, 0.0)
    total, mass = target[rows].sum(), weight[rows].sum()
    for j, cut in enumerate(cuts):
        if not len(cut):
            continue
        bin_ = np.searchsorted(cut, x[rows, j], side="left")
        t = np.bincount(bin_, target[rows], len(cut) + 1).cumsum()[:-1]
        w = np.bincount(bin_, weight[rows], len(cut) + 1).cumsum()[:-1]
        gain = t**2 / (w + 1) + (total - t) ** 2 / (mass - w + 1) - total**2 / (mass + 1)
        at = int(gain.argmax())
        best = max(best, (float(gain[at]), j, float(cut[at])))
    _, j, cut_at = best
    if j < 0:
        return
    above = x[rows, j] > cut_at
    for side in (False, True):
        if (above == side).any():
            yield from _paths(x, target, weight, cuts, depth - 1, rows[above == side], (*path, (j, cut_at, side)), step)


def fit(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY) -> RuleModel:
    """Rules and their weights for statistics ``x`` and labels ``y`` (0, 1)."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0.01, 0.99, 49))) for j in range(x.shape[1])]
    found: dict[tuple[Condition, ...], None] = {}
    output = np.full(len(y), base)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-output))
        step = np.zeros(len(y))
        found |= dict.fromkeys(_paths(x, y - p, p * (1 - p), cuts, depth, np.arange(len(y)), (), step))
        output += 0.3 * step
    rules = list(found)
    holds = np.ones((len(y), len(rules)), dtype=np.float32)
    for r, conditions in enumerate(rules):
        for j, threshold, above in conditions:
            holds[:, r] *= (x[:, j] > threshold) == above
    # Lasso by proximal gradient steps with momentum; the intercept is free.
    holds = np.concatenate([np.ones((len(y), 1), dtype=np.float32), holds], axis=1)
    size = 4 * len(y) / max(np.linalg.norm(holds, 2) ** 2, 1e-9)
    w = np.zeros(holds.shape[1])
    w[0] = base
    ahead, pace = w.copy(), 1.0
    for _ in range(400):
        p = 1 / (1 + np.exp(-(holds @ ahead)))
        new = ahead + size * (holds.T @ (y - p)) / len(y)
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - size * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, w, pace = new + (pace - 1) / faster * (new - w), new, faster
    return RuleModel(float(w[0]), [(rules[i], float(v)) for i, v in enumerate(w[1:]) if v])


def train(labelled: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> RuleModel:
    """Fit on rows with ``STATISTICS`` and a label of 0 or 1.  Other labels do
    not count; without any usable row every text scores one half."""
    labelled = labelled.where(F.col(label).isin(0, 1)).select(*STATISTICS, label)
    number = labelled.count()
    if number > rows:
        labelled = labelled.sample(rows / number, seed=7)
    data = labelled.toPandas().to_numpy(dtype=float)
    return fit(data[:, :-1], data[:, -1]) if len(data) else RuleModel(0.0, [])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from a model of the labelled documents
    outside the held-out quarter.  Empty and null texts are scored, too."""
    docs = table(spark, folder, "documents").select("doc_id", "text", held_out().alias("held_out"))
    docs = stored(with_statistics(docs), "text-statistics")
    labels = table(spark, folder, "labels").select("doc_id", "quality").dropna().distinct()
    model = train(docs.where(~F.col("held_out")).join(labels, "doc_id"))
    return docs.select("doc_id", "held_out", model.score().alias("score")).withColumn("predicted", (F.col("score") >= GOOD).cast("int"))

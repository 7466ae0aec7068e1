"""Quality rules with a ledger: every rule is judged once per document, and
what follows from it is a question of bits.

The ledger holds the measurements of each text and ``failed``, a number whose
bit ``i`` says that the text breaks rule ``i``.  A policy is a named, versioned
set of rules: it keeps the documents that break none of them.  Policies can be
compared, and rules left out, without reading a text again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.common import in_slices, stored, table

#: Characters that hardly occur in prose.
SYMBOLS = "#*$%&|<>"
WINDOW = 3

MEASUREMENTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letter_words"]


@dataclass(frozen=True)
class Rule:
    """A condition over measurements under which a text fails."""

    name: str
    fails: str


#: A rule's place in this list is its bit.  Rules are only ever added at the
#: end; one whose condition changes gets a new name and a new place.
RULES = [
    Rule("too_short", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "n_dup_lines > 2 and 10 * n_dup_lines > 3 * n_lines"),
    Rule("short_words", "word_chars < 3 * n_words"),
    Rule("long_words", "word_chars > 12 * n_words"),
    Rule("few_letters", "10 * n_letter_words < 8 * n_words"),
]


@dataclass(frozen=True)
class Policy:
    """A version of the choice of rules that a document must not break."""

    version: str
    rules: tuple[str, ...]

    def mask(self, rules: Sequence[Rule] = RULES) -> int:
        bits = {r.name: 1 << i for i, r in enumerate(rules)}
        return sum(bits[name] for name in set(self.rules))

    def without(self, name: str) -> Policy:
        return Policy(f"{self.version} without {name}", tuple(r for r in self.rules if r != name))


BASE_POLICY = Policy("base-1", ("too_short", "repeated_words"))
PROSE_POLICY = Policy("prose-1", tuple(r.name for r in RULES))


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """Number of words inside windows of ``size`` words that occur twice or
    more, with the first occurrence counted, too."""
    windows = list(zip(*(words[i:] for i in range(size)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    number = Counter(windows)
    starts = np.fromiter((number[w] > 1 for w in windows), dtype=bool, count=len(windows))
    covered = np.zeros(len(words), dtype=bool)
    for i in range(size):
        covered[i : i + len(windows)] |= starts
    return int(covered.sum())


def measure(text: str | None) -> list[int]:
    """The values of ``MEASUREMENTS`` for one text; all 0 for a null one.
    Words are cut at ASCII white space, lines at line feeds; lines without a
    word do not count as lines.  ``n_letter_words`` are the words with an ASCII
    letter or any character beyond ASCII."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
    chars = len(text) - sum(map(text.count, " \t\n\r\x0b\x0c"))
    letters = sum(w.lower() != w.upper() or not w.isascii() for w in words)
    return [len(words), chars, sum(map(text.count, SYMBOLS)), len(lines), len(lines) - len(set(lines)), repeated_words(words), letters]


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its text replaced by the columns of ``MEASUREMENTS``.
    Input columns that bear one of these names are replaced."""
    kept = [f for f in docs.schema.fields if f.name != text and f.name not in MEASUREMENTS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            values = np.array([measure(t) for t in batch[text].to_pylist()], dtype=np.int64).reshape(-1, len(MEASUREMENTS))
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), *map(pa.array, values.T.copy())], names=[*(f.name for f in kept), *MEASUREMENTS])

    schema = T.StructType([*kept, *(T.StructField(m, T.LongType()) for m in MEASUREMENTS)])
    return docs.select(*(F.col(f"`{f.name}`") for f in kept), text).mapInArrow(run, schema)


def with_failures(measurements: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``failed``, the bits of the rules that a row breaks.  It needs the
    measurements only, so rules added later are judged without the texts."""
    failed = F.lit(0).cast("bigint")
    for i, rule in enumerate(rules):
        failed = failed.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint"))
    return measurements.withColumn("failed", failed)


def breaks(policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """True for rows of a ledger that break a rule of ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask(rules)).cast("bigint")) != 0


def ablations(ledger: DataFrame, policy: Policy, rules: Sequence[Rule] = RULES) -> DataFrame:
    """What each rule of ``policy`` does: ``(rule, failed, only, kept_without)``
    are the documents that break it, those that break no other rule of the
    policy, and those that the policy would keep without it.

    Documents are first counted by their bits, so the comparison sees one row
    per combination of broken rules."""
    mask = F.lit(policy.mask(rules)).cast("bigint")
    kinds = ledger.groupBy(F.col("failed").bitwiseAND(mask).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    chosen = F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("bigint").alias("bit")) for i, r in enumerate(rules) if r.name in policy.rules))
    each = kinds.select("bits", "n", F.inline(chosen))
    breaks_it, others = F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("bits").bitwiseAND(F.bitwise_not("bit"))
    total = lambda held: F.coalesce(F.sum(F.when(held, F.col("n"))), F.lit(0)).alias
    return each.groupBy("rule").agg(total(breaks_it)("failed"), total(breaks_it & (others == 0))("only"), total(others == 0)("kept_without"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdicts of every document: ``base_failed`` after the
    base policy, ``kept`` after the base and the prose policy.  Null and empty
    texts have no words and fail.  The ledger is written before the policies
    are applied, so both read the same judgement."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    ledger = stored(with_failures(measured(docs)), "rule-ledger")
    base = breaks(BASE_POLICY)
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"), (~base & ~breaks(PROSE_POLICY)).alias("kept"), "failed")

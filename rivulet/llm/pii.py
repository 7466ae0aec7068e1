"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find the regular forms.  A conditional random field over word shapes
adds what they miss, such as phone numbers without a country code and spelled
out e-mail addresses.  It looks at words with a digit or an at sign; all other
words are outside by definition, so each run of such words is a sequence of
its own, with the neighbouring words as features.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rivulet.llm.common import in_slices, table
from rivulet.llm.crf import Crf

KINDS = ("email", "ip", "card", "phone")
#: Kind, first character and the one after the last.
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number starts where no digit precedes: a later start could not match either.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CUE = re.compile(r"[0-9@]|[(\[]at[)\]]")

#: Made-up sentences that teach the random field; personal data are in braces.
EXAMPLES = """
Call me on {phone:(212) 555-0148} tomorrow
My number is {phone:212-555-0173} , ask for Ann
phone {phone:(415) 555-0111}
tel. {phone:030 5550 1234} or write
Tel {phone:01 55 50 12 34} until noon
reach us at {phone:415.555.0199} today
fax {phone:(0)30 555-0100} is off
Mobile: {phone:0171 5550123}
ring {phone:(646) 555-0102} after six
write to {email:jane.doe(at)mail.example.org} please
mail {email:bob[at]example.net} for details
or {email:info(at)example.com} instead
contact {email:team7[at]example.org}
In 1998 there were 12 of them
The price rose from 120 to 145 dollars
Version 2.10.4 came out on 12.05.2021
at 10:30 on 2021-05-12 we met
Page 12 of 300
order 9876543210123456 was sent
invoice 2021-00417 of 13 May
item 4516744854574821 is new
He ran 10 km in 42 minutes
Chapter 3.2 covers 1914-1918 in full
pi is 3.14159 or so
room 101 , floor 3
token = "3f9a0c77b1d24e6f8a90" in the file
id 7f3b2a9c1d
won 3-2 and 21-19 there
1,200 people and 3,400 cars
born 12/05/1984 in town
90210 is a code
the 2nd of 10
@home is a word
see @ann7 there
mp3 and h264 files
ISBN 978-3-16-148410-0 is here
scored 100 200 300 400 points
between 555 and 600
+ 5 and - 7
200 000 000 stars
"""


def pattern_spans(text: str) -> list[Span]:
    """Personal data in their regular forms, by kind and position."""
    found: list[Span] = []
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    if not re.search("[0-9]", text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = [int(c) for c in m[0] if c.isdigit()] if m.end() - m.start() < 40 else []
        if 13 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])) % 10 == 0:
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def cue_runs(text: str) -> list[list[tuple[int, int]]]:
    """Words with a digit or an at sign, as runs of neighbours."""
    runs: list[list[tuple[int, int]]] = []
    end = -1
    for cue in _CUE.finditer(text):
        if cue.start() < end:
            continue
        start, last = cue.start(), end
        while start > 0 and not text[start - 1].isspace():
            start -= 1
        end = cue.end()
        while end < len(text) and not text[end].isspace():
            end += 1
        if runs and start == last + 1 and text[last] == " ":
            runs[-1].append((start, end))
        else:
            runs.append([(start, end)])
    return runs


def _shape(word: str) -> str:
    """Digits as 0, letters as a; runs of more than four are cut to four."""
    word = re.sub(r"[^\W\d_]", "a", re.sub(r"\d", "0", word[:64]))
    return re.sub(r"(.)\1{4,}", r"\1\1\1\1+", word)


def _features(text: str, run: list[tuple[int, int]]) -> list[list[str]]:
    """Shapes of each word and its neighbours, and the plain words around the run."""
    words = [text[a:b].strip(".,;:!?\"'") for a, b in run]
    shapes = ["<", *map(_shape, words), ">"]
    before = text[max(0, run[0][0] - 20) : run[0][0]].split()[-1:]
    digits = sum(c.isdigit() for w in words for c in w)
    common = [f"before={w.lower().strip('.:,')}" for w in before] + [f"digits={min(digits, 16)}"]
    found = []
    for i, word in enumerate(words, 1):
        own = shapes[i]
        found.append([f"shape={own}", f"shape={own}|{shapes[i + 1]}", f"shape={shapes[i - 1]}|{own}", f"marks={''.join(sorted({c for c in own if not c.isalnum()}))}", f"length={min(len(word), 12)}", f"at={'(at)' in word or '[at]' in word}", *common])
    return found


@lru_cache(maxsize=1)
def trained(examples: str = EXAMPLES) -> Crf:
    """The random field learned from marked sentences."""
    model, sequences = Crf(["outside", *KINDS]), []
    for line in examples.strip().splitlines():
        text, marked = "", []
        for kind, inside, plain in re.findall(r"\{(\w+):([^}]*)\}|([^{]+)", line):
            if kind:
                marked.append((kind, len(text), len(text) + len(inside)))
            text += inside or plain
        for run in cue_runs(text):
            sequences.append((_features(text, run), [next((k for k, a, b in marked if a <= s and e <= b), "outside") for s, e in run]))
    model.train(sequences)
    return model


def _disjoint(spans: list[Span]) -> list[Span]:
    """The spans in order of position, overlapping ones joined."""
    joined: list[Span] = []
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if joined and start < joined[-1][2]:
            joined[-1] = (*joined[-1][:2], max(end, joined[-1][2]))
        else:
            joined.append((kind, start, end))
    return joined


def uncovered(run: list[tuple[int, int]], spans: list[Span]) -> list[list[tuple[int, int]]]:
    """The stretches of a run between the words that ``spans`` touch.  Both are
    in order of position, and no two spans overlap."""
    parts, i = [[]], bisect_right(spans, run[0][0], key=lambda s: s[2])
    for start, end in run:
        while i < len(spans) and spans[i][2] <= start:
            i += 1
        if i == len(spans) or spans[i][1] >= end:
            parts[-1].append((start, end))
        elif parts[-1]:
            parts.append([])
    return [part for part in parts if part]


def more_spans(texts: list[str], known: list[list[Span]], model: Crf) -> list[list[Span]]:
    """What the random field finds beside the ``known`` spans of each text."""
    where, sequences = [], []
    for i, text in enumerate(texts):
        spans = _disjoint(known[i])
        for whole in cue_runs(text):
            for run in uncovered(whole, spans):
                where.append((i, run))
                sequences.append(_features(text, run))
    found: list[list[Span]] = [[] for _ in texts]
    for (i, run), labels in zip(where, model.decode(sequences), strict=True):
        last = 0
        for (start, end), label in zip(run, labels.tolist(), strict=True):
            while end > start and texts[i][end - 1] in ".,;:!?\"'":
                end -= 1
            if label and label == last:
                found[i][-1] = (*found[i][-1][:2], end)
            elif label:
                found[i].append((model.labels[label], start, end))
            last = label
    return found


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans)``.

    The counts and the hash are those of the pattern matches, ``spans`` lists
    these and what the random field adds, as ``kind:start:end`` in code
    points.  Null and empty texts hold nothing; repeated rows stay repeated.
    """
    model = trained()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = [t or "" for t in batch[1].to_pylist()]
            base = [pattern_spans(t) for t in texts]
            added = more_spans(texts, base, model)
            counts = [pa.array([sum(s[0] == kind for s in spans) for spans in base], pa.int64()) for kind in KINDS]
            hashes = pa.array([sha256(_listed(spans).encode()).hexdigest() for spans in base], pa.string())
            yield pa.RecordBatch.from_arrays([batch[0], *counts, hashes, pa.array([_listed(a + b) for a, b in zip(base, added, strict=True)], pa.string())], names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"n_{k} bigint" for k in KINDS) + ", base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(table(spark, folder, "documents"))


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in angle brackets.  Of
    overlapping spans, the parts not yet replaced go with the first one."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with all personal data in column ``text`` masked.  Null texts
    stay null, and all other columns stay as they are."""
    model, at = trained(), docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = batch[at].to_pylist()
            plain = [t or "" for t in texts]
            base = [pattern_spans(t) for t in plain]
            added = more_spans(plain, base, model)
            masked = [None if t is None else mask(t, a + b) for t, a, b in zip(texts, base, added, strict=True)]
            yield batch.set_column(at, text, pa.array(masked, pa.string()))

    return docs.mapInArrow(run, T.StructType([T.StructField(f.name, f.dataType) for f in docs.schema.fields]))

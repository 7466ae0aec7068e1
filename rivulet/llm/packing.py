"""Packing of tokenised documents into sequences of a fixed size.

Only lengths matter to a packing, and there are no more different lengths than
a sequence has tokens.  So the plan is made from the count of each length: it
says which lengths share a sequence, and how many times.  Documents are then
numbered within their length, in parallel, and each looks up its place.

The plan comes from bin completion: a best-fit packing is the first incumbent.
If it uses more sequences than the total of tokens demands, a branch-and-bound
search fills one sequence after the other around the largest length that is
left, tries undominated fillings only, and gives up a branch as soon as its
waste rules out a better packing.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import in_slices, stored, table
from rivulet.llm.tokens import encoder, tokenizer_file

SEQUENCE = 4096
END = 1
#: Steps that the search for a better plan may take, each of which puts one
#: piece into a filling.  Every plan holds all documents; more effort can only
#: save sequences.
EFFORT = 20_000

#: How many pieces of which length share a sequence, and how many sequences
#: are filled like this.
Plan = list[tuple[dict[int, int], int]]


def best_fit(counts: dict[int, int], size: int) -> Plan:
    """Best-fit decreasing over counted lengths, many equal sequences at a time."""
    room: list[tuple[int, int]] = []  # free tokens and number of an open group of sequences
    groups: list[tuple[dict[int, int], int]] = []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(room, (length, -1))
            if at < len(room):
                free, which = room.pop(at)
                filling, times = groups[which]
            else:
                free, filling, times = size, {}, -(-left // (size // length))
                which = len(groups)
                groups.append((filling, times))
            each = min(free // length, left)
            full = min(times, left // each)
            if full < times:  # the others stay as they were
                groups.append((dict(filling), times - full))
                insort(room, (free, len(groups) - 1))
            groups[which] = (filling | {length: each}, full)
            if free > each * length:
                insort(room, (free - each * length, which))
            left -= each * full
    return [(f, n) for f, n in groups if f]


def least_sequences(counts: dict[int, int], size: int) -> int:
    """A number of sequences that no packing can stay below."""
    total = -(-sum(k * n for k, n in counts.items()) // size)
    return max(total, sum(n for k, n in counts.items() if 2 * k > size))


def fillings(counts: dict[int, int], room: int, waste: int, steps: Iterator[int] | None = None) -> Iterator[tuple[int, dict[int, int]]]:
    """Undominated ways to fill ``room`` with the counted lengths, wasting at
    most ``waste`` tokens, as ``(wasted, filling)``.

    A filling is dominated, and left out, if another piece would still fit or
    if one of its pieces could be exchanged for a longer one.  They end early
    when ``steps`` do.
    """
    steps = count() if steps is None else steps
    if counts.get(room):
        yield 0, {room: 1}
        return
    lengths = sorted(k for k, n in counts.items() if n and k <= room)

    def grow(free: int, top: int, chosen: dict[int, int]) -> Iterator[tuple[int, dict[int, int]]]:
        if next(steps, None) is None:
            return
        spare = [k for k in lengths[: bisect_right(lengths, free)] if counts[k] > chosen.get(k, 0)]
        if not spare:
            longer = (lengths[bisect_right(lengths, k) : bisect_right(lengths, k + free)] for k in chosen)
            if free <= waste and not any(counts[k] > chosen.get(k, 0) for ks in longer for k in ks):
                yield free, dict(chosen)
            return
        for k in reversed(spare):
            if k <= top:
                yield from grow(free - k, k, chosen | {k: chosen.get(k, 0) + 1})

    yield from grow(room, room, {})


def plan_sequences(counts: dict[int, int], size: int, effort: int = EFFORT) -> Plan:
    """A packing of ``counts[length]`` pieces of each length (1 to ``size``)
    into as few sequences as the search finds.

    The search goes down one branch at a time.  It keeps one table of what is
    left, takes a filling's pieces from it and puts them back on its return."""
    left = {k: n for k, n in counts.items() if n}
    best = best_fit(left, size)
    used, least = sum(n for _, n in best), least_sequences(left, size)
    tokens = sum(k * n for k, n in left.items())
    so_far: Plan = []
    number = wasted = 0
    steps = iter(range(effort))

    def put(filling: dict[int, int], times: int) -> None:
        for k, n in filling.items():
            left[k] = left.get(k, 0) + n * times
            if not left[k]:
                del left[k]

    def choices(seen: int) -> tuple[list[tuple[int, dict[int, int]]], int]:
        """Fillings around the largest piece left, least waste last, but for
        the first ``seen``; and how many of them are seen now, 0 for all."""
        largest, slack = max(left), (used - 1) * size - tokens - wasted
        put({largest: 1}, -1)
        found, more = [], 0
        for waste, filling in islice(fillings(left, size - largest, slack, steps), seen, None):
            found.append((waste, filling))
            if waste == 0:
                more = seen + len(found)  # the others come after this one
                break
        if not found and not seen and size - largest <= slack and not any(k <= size - largest for k in left):
            found = [(size - largest, {})]
        put({largest: 1}, 1)
        found.sort(key=lambda f: f[0], reverse=True)
        return [(waste, f | {largest: f.get(largest, 0) + 1}) for waste, f in found], more

    # For each open sequence: fillings to try, how many were seen before, and
    # what was taken last, with its waste.
    open_: list[list] = []
    down = True
    while used > least and next(steps, None) is not None:
        if down and (number + least_sequences(left, size) < used) and (used - 1) * size >= tokens + wasted:
            if left:
                open_.append([[], None, []])
            else:
                best, used = list(so_far), number
        if not open_:
            break
        ways, seen, taken = open_[-1]
        if taken and len(so_far) == len(open_):  # back from below
            filling, times = so_far.pop()
            put(filling, times)
            number, wasted = number - times, wasted - times * taken[-1]
        if not ways and seen != 0:
            found, open_[-1][1] = choices(seen or 0)
            for waste, filling in found:
                most = min(left[k] // n for k, n in filling.items())
                ways += [(waste, filling, times) for times in sorted({1, most})]
        down = bool(ways)
        if not down:
            if open_[-1][1] == 0:
                open_.pop()
            continue
        waste, filling, times = ways.pop()
        put(filling, -times)
        so_far.append((filling, times))
        number, wasted = number + times, wasted + times * waste
        taken[:] = [waste]
    return best


def token_pieces(docs: DataFrame, path: str, size: int = SEQUENCE, end: int = END, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ids with the end id, cut into pieces of ``size``.

    Columns: ``doc_id, piece, start, length, ids_crc32`` and the place of the
    piece among those of its length in its task (``part``, ``nth``).
    """
    kind = docs.schema[doc_id].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(path, keeps_space=False).encode, TaskContext.get().partitionId(), np.zeros(size + 1, dtype=np.int64)
        for batch in in_slices(batches, 500):
            ids, number = encode(batch[1], end)
            pieces = -(-number // size)
            row = np.repeat(np.arange(len(number)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * size
            length = np.minimum(number[row] - start, size)
            first = (np.cumsum(number) - number)[row] + start
            ids = ids.astype("<u4", copy=False)
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(first.tolist(), (first + length).tolist(), strict=True)]
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            nth = np.empty(len(row), dtype=np.int64)
            nth[order] = np.arange(len(row)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(length, minlength=size + 1)
            yield pa.RecordBatch.from_arrays(
                [batch[0].take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc, pa.int64()), pa.array(np.full(len(row), part, dtype=np.int32)), pa.array(nth)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"],
            )

    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint")


def pack(pieces: DataFrame, size: int = SEQUENCE, effort: int = EFFORT) -> DataFrame:
    """``pieces`` (as ``token_pieces`` returns them, stored) with the number
    of the sequence each goes into and its offset there."""
    tasks = pieces.groupBy("length", "part").count()
    counts = {r["length"]: r["n"] for r in tasks.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most `size` rows
    # For each length and filling: the first of the pieces that go there, by
    # number within the length; how many share a sequence; where they begin.
    taken: dict[int, int] = dict.fromkeys(counts, 0)
    rows, sequence = [], 0
    for filling, times in plan_sequences(counts, size, effort):
        offset = 0
        for length, each in filling.items():
            rows.append((length, taken[length], each, sequence, offset))
            taken[length] += each * times
            offset += length * each
        sequence += times
    places = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    keys = (places[:, 0] << 48) + places[:, 1]

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = tasks.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    numbered = pieces.join(first, ["length", "part"]).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("nth")).alias("nth"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = batch["length"].to_numpy(), batch["nth"].to_numpy()
            _, begin, each, sequence, offset = places[np.searchsorted(keys, (length << 48) + nth, side="right") - 1].T
            nth = nth - begin
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence + nth // each), pa.array(offset + nth % each * length)], names=[*batch.schema.names[:5], "sequence_id", "offset"])

    kind = pieces.schema["doc_id"].dataType.simpleString()
    return numbered.mapInArrow(run, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"))


def pack_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """The pieces of ``docs`` and their places in sequences of 4096 tokens.

    Null and empty texts are a single end id.  Repeated rows are packed each
    for itself; no documents give no rows.  Only documents longer than a
    sequence are cut.
    """
    return pack(stored(token_pieces(docs, path or tokenizer_file("word_bpe_49k.json")), "token-pieces"))

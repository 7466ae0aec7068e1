"""Token ids of whole texts, from the files of the ``tokenizers`` library.

A text is cut where the tokenizer's own split never joins two pieces, and each
distinct piece is encoded once while it is remembered.  Texts for which that
might not hold (special tokens, rare control characters, rows of different
white space) go through the library whole.
"""

from __future__ import annotations

import os
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: White space outside ASCII is no place to cut; beside other white space it
#: would be part of the same piece.
_WIDE_SPACE = "[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_UNUSUAL = f"[\x1c-\x1f]|<\\||[\t-\r ]{_WIDE_SPACE}|{_WIDE_SPACE}[\t-\r ]"
#: A word of letters below U+0130, with the spaces before it.
_PLAIN = "^ *[A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u012f]+$"
#: What a byte of UTF-8 is: ASCII white space, a letter, a mark, or else 0.
_SPACE, _LETTER, _MARK = 1, 2, 3
_KIND = np.array([_SPACE if b in b"\t\n\v\f\r " else _LETTER if chr(b).isalpha() else _MARK if 32 < b < 127 and not chr(b).isdigit() else 0 for b in range(128)] + [0] * 128, dtype=np.uint8)
#: Pieces remembered at most; one takes about 70 bytes.
CACHED_PIECES = 1_000_000
#: Longer pieces, in bytes of UTF-8, are encoded anew in each batch.
LONGEST = 23
#: Words that go through the merges of a byte-level vocabulary together.
_TOGETHER = 100

# Spark runs a task on each core; the library's own threads would compete.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


def _byte_names() -> str:
    """The characters by which byte-level vocabularies write the 256 bytes: a
    byte itself if it is visible in Latin-1, else the next from U+0100 on."""
    visible, hidden = {*range(33, 127), *range(161, 173), *range(174, 256)}, count(256)
    return "".join(chr(b if b in visible else next(hidden)) for b in range(256))


def _in_a_row(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and how many each list has."""
    length = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
    return np.fromiter(chain.from_iterable(ids), dtype=np.uint32, count=int(length.sum())), length


def tokenizer_file(name: str) -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _starts(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each byte of the texts in ``data``, whether a piece starts there;
    ``first`` has the places at which texts that are not empty start.

    A piece is a word with the space before it, the marks after a word, or
    white space that no word takes.
    """
    kind = _KIND[data]
    space = kind == _SPACE
    before, after = np.zeros_like(space), np.ones_like(space)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[first], after[first[1:] - 1] = False, True
    starts = (space & ~(before & after)) | (before & ~space & (np.roll(data, 1) != ord(" ")))
    # The letters from U+00C0 to U+00FF are the byte C3 and one more.
    latin = np.flatnonzero(data[:-1] == 0xC3) + 1
    kind[latin[(data[latin] != 0x97) & (data[latin] != 0xB7)]] = _LETTER
    starts[1:] |= (kind[1:] == _MARK) & (kind[:-1] == _LETTER)
    starts[first] = True
    return starts


def _grown(rows: np.ndarray, number: int) -> np.ndarray:
    """``rows`` with room for ``number`` of them."""
    return rows if len(rows) >= number else np.concatenate([rows, np.zeros((max(number, len(rows)), *rows.shape[1:]), dtype=rows.dtype)])


class _Pieces:
    """Numbers short pieces from 0 in the order in which they are added.

    A piece is three integers: its bytes, zeros, and its length.  ``table``
    has each number at the first free place from the piece's hash on.
    """

    def __init__(self) -> None:
        self.rows, self.number = np.zeros((1024, 3), dtype=np.uint64), 0
        self.table = np.full(1 << 12, -1, dtype=np.int32)

    def __len__(self) -> int:
        return self.number

    def __iter__(self) -> Iterator[str]:
        for row in self.rows[: self.number].view(np.uint8):
            yield row[: row[LONGEST]].tobytes().decode()

    @staticmethod
    def rows_of(data: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The integers of pieces that follow one another in ``data``."""
        cells = np.zeros((len(length), LONGEST + 1), dtype=np.uint8)
        cells[np.arange(LONGEST + 1) < length[:, None]] = data
        cells[:, LONGEST] = length
        return cells.view(np.uint64)

    def _places(self, rows: np.ndarray) -> np.ndarray:
        mixed = (rows * np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return (mixed >> np.uint64(32)).astype(np.int64) & (len(self.table) - 1)

    def find(self, rows: np.ndarray) -> np.ndarray:
        """The number of each piece, or -1."""
        found, left, at = np.full(len(rows), -1, dtype=np.int64), np.arange(len(rows)), self._places(rows)
        while len(left):
            number = self.table[at]
            same = (self.rows[number] == rows[left]).all(axis=1) & (number >= 0)
            found[left[same]] = number[same]
            more = (number >= 0) & ~same
            left, at = left[more], (at[more] + 1) & (len(self.table) - 1)
        return found

    def add(self, rows: np.ndarray) -> None:
        """Number pieces that differ and are not known yet."""
        first, self.number = self.number, self.number + len(rows)
        self.rows = _grown(self.rows, self.number)
        self.rows[first : self.number] = rows
        if 2 * self.number > len(self.table):
            self.table = np.full(1 << (4 * self.number).bit_length(), -1, dtype=np.int32)
            first = 0
        left = np.arange(first, self.number, dtype=np.int32)
        at = self._places(self.rows[first : self.number])
        while len(left):
            free = self.table[at] < 0
            self.table[at[free]] = left[free]  # of several pieces, one gets the place
            more = self.table[at] != left
            left, at = left[more], (at[more] + 1) & (len(self.table) - 1)


class Encoder:
    """Encodes batches of texts with a vocabulary file.

    ``keeps_space``: whether white space has ids of its own (byte-level
    vocabularies) or is dropped (vocabularies with word ends).
    """

    def __init__(self, path: str, keeps_space: bool) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.keeps_space, self.byte_names = keeps_space, _byte_names()
        #: The vocabulary's merges alone, for words that need no more cutting.
        self.merges = Tokenizer(self.tokenizer.model)
        #: The remembered pieces, and by their number where their ids start,
        #: how many there are, and how many batches had the piece.
        self.index = _Pieces()
        self.ids, self.used = np.zeros(1024, dtype=np.uint32), 0
        self.start, self.length, self.batches = np.zeros((3, 1024), dtype=np.int32)

    def _forget(self) -> None:
        """Keep only pieces that several batches had, and none if those are
        most of the memory."""
        number = len(self.index)
        kept = self.batches[:number] > 1
        if kept.sum() > CACHED_PIECES // 2:
            kept[:] = False
        rows, length = self.index.rows[:number][kept], self.length[:number]
        self.ids = self.ids[: self.used][np.repeat(kept, length)]
        self.length, self.used = length[kept], len(self.ids)
        self.start = (np.cumsum(self.length) - self.length).astype(np.int32)
        self.batches = np.zeros_like(self.length)
        self.index = _Pieces()
        self.index.add(rows)

    def _merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain words in a row and the number of ids of each, by the
        vocabulary's merges."""
        space = self.byte_names[ord("\n")]
        text = "\n".join(words if self.keeps_space else [w.lstrip(" ").lower() for w in words])
        named = charmap_decode(text.encode(), "strict", self.byte_names)[0].split(space)
        if not self.keeps_space:  # a word's end counts, so each one goes alone
            return _in_a_row([[t.id for t in self.tokenizer.model.tokenize(w)] for w in named])
        # No merge joins a letter and a line end, which so parts the words.
        groups = [space.join([*named[i : i + _TOGETHER], ""]) for i in range(0, len(named), _TOGETHER)]
        ids, _ = _in_a_row([e.ids for e in self.merges.encode_batch_fast(groups, add_special_tokens=False)])
        ends = np.flatnonzero(ids == self.tokenizer.token_to_id(space))
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for any texts, by the library's whole chain."""
        return _in_a_row([e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def _learn(self, pieces: pa.Array, first: int) -> np.ndarray:
        """Give the pieces numbers from ``first`` on, and keep their ids there.
        Plain words of European languages take the shorter way."""
        plain = pc.match_substring_regex(pieces, _PLAIN).to_numpy(zero_copy_only=False)
        number = np.empty(len(pieces), dtype=np.int64)
        for places, ids_of in ((np.flatnonzero(plain), self._merged), (np.flatnonzero(~plain), self._whole)):
            for at in range(0, len(places), 50_000):
                some = places[at : at + 50_000]
                ids, length = ids_of(pieces.take(pa.array(some)).to_numpy(zero_copy_only=False).tolist())
                last = first + len(some)
                self.start, self.length, self.batches = (_grown(a, last) for a in (self.start, self.length, self.batches))
                self.start[first:last], self.length[first:last], self.batches[first:last] = self.used + np.cumsum(length) - length, length, 0
                self.ids = _grown(self.ids, self.used + len(ids))
                self.ids[self.used : self.used + len(ids)] = ids
                number[some] = np.arange(first, last)
                first, self.used = last, self.used + len(ids)
        return number

    def _numbers(self, pieces: pa.LargeStringArray) -> np.ndarray:
        """The numbers of pieces that differ; new ones are learned."""
        _, places, held = pieces.buffers()
        edges = np.frombuffer(places, dtype=np.int64)[: len(pieces) + 1]
        length = np.diff(edges)
        short = length <= LONGEST
        data = np.frombuffer(held, dtype=np.uint8)[: edges[-1]]
        rows = _Pieces.rows_of(data if short.all() else data[np.repeat(short, length)], length[short])
        number = np.full(len(pieces), -1, dtype=np.int64)
        number[short] = self.index.find(rows)
        new = number[short] < 0
        places = np.flatnonzero(short)[new]
        number[places] = learned = self._learn(pieces.take(pa.array(places)), len(self.index))
        self.index.add(rows[new][np.argsort(learned)])
        return number

    def encode(self, texts: pa.Array | list[str | None], end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, ``end`` after each one, and the
        number of ids of each text with its end.  A null text is empty."""
        texts = (texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())).cast(pa.large_string()).fill_null("")
        _, places, held = texts.buffers()
        edges = np.frombuffer(places, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, dtype=np.int64)
        if edges[0] == edges[-1]:
            return np.full(len(texts), end, dtype=np.uint32), np.ones(len(texts), dtype=np.int64)
        data, edges = np.frombuffer(held, dtype=np.uint8)[edges[0] : edges[-1]], edges - edges[0]
        first = edges[:-1][np.diff(edges) > 0]
        starts = _starts(data, first)
        for i in np.flatnonzero(pc.match_substring_regex(texts, _UNUSUAL).to_numpy(zero_copy_only=False)):
            starts[edges[i] + 1 : edges[i + 1]] = False
        cuts = np.append(np.flatnonzero(starts), len(data))
        pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()

        if len(self.index) > CACHED_PIECES:
            self._forget()
        known = self._numbers(pieces.dictionary)
        self.batches[known[known >= 0]] += 1
        used, long = self.used, np.flatnonzero(known < 0)
        known[long] = self._learn(pieces.dictionary.take(pa.array(long)), len(self.index))
        self.used = used  # the ids of long pieces serve this batch only
        at = known[pieces.indices.to_numpy()]
        length = self.length[at]
        before = np.concatenate([[0], np.cumsum(length)])
        last = before[np.searchsorted(cuts, edges[1:])]
        # A text's end is one more id after those of its last piece.
        number = np.diff(last, prepend=0) + 1
        ends = np.cumsum(number) - 1
        ids = np.empty(before[-1] + len(texts), dtype=np.uint32)
        own = np.ones(len(ids), dtype=bool)
        own[ends], ids[ends] = False, end
        ids[own] = self.ids[np.repeat(self.start[at] - before[:-1], length) + np.arange(before[-1])]
        return ids, number


@lru_cache(maxsize=2)
def encoder(path: str, keeps_space: bool) -> Encoder:
    """An encoder that the tasks of one Python process share."""
    return Encoder(path, keeps_space)

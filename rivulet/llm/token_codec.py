"""Range coder for token ids, with predictions from one and two ids of context.

A segment of ids is cut into blocks of equal size.  Each block starts with an
empty memory, so it can be decoded by itself, and has a checksum.  While a
block is coded, it remembers which id last followed each pair of ids (order 2)
and each single id (order 1), with a confidence that grows with every hit and
shrinks with every miss.  The two predictions get shares of the code range by
their confidence; the rest goes to all ids by how often they occur in the
segment (order 0).  The mixture drives one arithmetic coding step per id.

All blocks of a segment are coded side by side: step k handles the k-th id of
every block in a few array operations.  The encoder knows all ids beforehand, so
it finds what the memories predict by sorting the ids by their contexts.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 4096
_MAGIC = b"RVTOK1\0\0"
_HEAD = struct.Struct("<8sQIIII")

#: Slots of a block's memory for either context.
_SLOTS = 4096
#: The code range has 64 shares.  Shares of the order-2 prediction by its
#: confidence (0: nothing remembered), and 64ths of what is left for order 1.
_ORDER_2 = np.array([0, 3, 28, 48, 54, 55, 57, 61])
_ORDER_1 = np.array([0, 3, 14, 25, 29, 31, 35, 46])
_SHARE_2 = np.repeat(_ORDER_2, 8).astype(np.uint64)
_SHARE_1 = np.ceil((63 - np.repeat(_ORDER_2, 8)) * np.tile(_ORDER_1, 8) / 64).astype(np.uint64)
_BOTH = _SHARE_2 + _SHARE_1
_ONE = np.uint32(1 << 24)  # an entry is an id of 24 bits below its confidence
_ID = np.uint32((1 << 24) - 1)
_MIX_1, _MIX_2 = np.uint32(2654435761), np.uint32(2246822519)
_SEVEN, _EIGHT, _TWENTY, _SURE = np.array([7, 8, 20, 24], dtype=np.uint32)
_UP = np.array([1, 1, 1, 1, 1, 1, 1, 0], dtype=np.uint32) << np.uint32(24)
_SLOT = np.uint32((1 << 32) - (1 << 20))  # the bits of a context's hash that choose its slot
#: Twice the confidence after a use, by twice that before and 1 more for a hit.
_TWICE = np.array([2, 2, 2, 4, 2, 6, 4, 8, 6, 10, 8, 12, 10, 14, 12, 14], dtype=np.uint8)
#: Blocks whose predictions the encoder finds together, and unused places after
#: each block's ids, without which the k-th ids would share few cache lines.
_GROUP, _APART = 256, 64
#: Steps for which the encoder looks up the ranges together.
_AHEAD = 16
_WORD = np.uint64(32)
_LOW = np.uint64((1 << 32) - 1)


class ChecksumError(ValueError):
    """A block's bytes are not those that were written."""


class _Memory:
    """What each of ``lanes`` blocks remembers: entries of order 2 in the first
    row of all arrays, of order 1 in the second."""

    def __init__(self, lanes: int) -> None:
        self.entries = np.zeros(2 * lanes * _SLOTS, dtype=np.uint32)
        self.base = np.arange(2 * lanes).reshape(2, lanes) * _SLOTS
        self.hashed = np.zeros((2, lanes), dtype=np.uint32)
        self.last = np.zeros(lanes, dtype=np.uint32)
        self.mixed = np.zeros(lanes, dtype=np.uint32)

    def predict(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Predicted ids of the first ``n`` blocks, and the confidence in both
        as one number below 64."""
        hashed, mixed = self.hashed[:, :n], self.mixed[:n]
        spread = np.multiply(self.last[:n], _MIX_1, out=hashed[1])
        np.multiply(spread ^ mixed, _MIX_2, out=hashed[0])
        np.right_shift(spread, _SEVEN, out=mixed)
        self.at = self.base[:, :n] + (hashed >> _TWENTY)
        self.held = self.entries.take(self.at)
        self.sure = self.held >> _SURE
        return self.held & _ID, self.sure[0] * _EIGHT + self.sure[1]

    def learn(self, n: int, ids: np.ndarray, hit: np.ndarray) -> None:
        self.entries[self.at] = np.where(hit, self.held + _UP.take(self.sure), np.where(self.sure > 1, self.held - _ONE, ids | _ONE))
        self.last[:n] = ids


def _remembered(hashed: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """What the memories of one order hold when each id is coded, for blocks in
    rows: twice the confidence, and 1 more if the id was predicted."""
    lanes, block = ids.shape
    keys = (hashed & _SLOT) | np.arange(block, dtype=np.uint32)
    keys.sort(axis=1)
    at = ((keys & ~_SLOT) + np.arange(lanes)[:, None] * block).ravel()
    now = ids.ravel().take(at)
    # Ids that meet in one slot are neighbours now, in the order of the block.
    first = np.ones((lanes, block), dtype=bool)
    np.not_equal(keys[:, 1:] & _SLOT, keys[:, :-1] & _SLOT, out=first[:, 1:])
    start = np.flatnonzero(first)
    uses = np.diff(start, append=len(now))
    start, uses = start[uses > 1], uses[uses > 1]
    start = start[np.argsort(-uses.astype(np.int32))]
    more = len(uses) - np.cumsum(np.bincount(uses, minlength=1))  # slots with more than so many uses
    held, twice = now.take(start), np.full(len(start), 2, dtype=np.uint8)
    found = np.zeros(len(now), dtype=np.uint8)
    for n in more[1:-1].tolist():
        start = start[:n] + 1
        held, new = held[:n], now.take(start)
        state = twice[:n] + (held == new)
        found[start] = state
        held = np.where(state == 2, new, held)
        twice = _TWICE.take(state)
    result = np.empty_like(found)
    result[at] = found
    return result.reshape(lanes, block)


def _cases(ids: np.ndarray) -> np.ndarray:
    """For each id of the blocks in rows, its case in ``_Ranges``."""
    spread, mixed = np.zeros_like(ids), np.zeros_like(ids)
    np.multiply(ids[:, :-1], _MIX_1, out=spread[:, 1:])
    np.right_shift(spread[:, :-1], _SEVEN, out=mixed[:, 1:])
    two = _remembered((spread ^ mixed) * _MIX_2, ids)
    one = _remembered(spread, ids)
    return ((two >> 1) << 5) + ((one >> 1) << 2) + (two & 1) + ((one & 1) << 1)


class _Ranges:
    """The part of the code range that stands for an id."""

    def __init__(self, width: np.ndarray, bits: int) -> None:
        """``width``: frequencies of all ids, with a sum of ``2**bits``."""
        self.width = width.astype(np.uint64)
        self.begin = np.cumsum(self.width) - self.width
        # By confidence and by which orders predicted the id: none, 2, 1, both.
        none, shift = np.zeros_like(_BOTH), np.uint64(bits)
        self.start = (np.stack([_BOTH, none, _SHARE_2, none], axis=1) << shift).ravel()
        self.size = (np.stack([none, _SHARE_2, _SHARE_1, _BOTH], axis=1) << shift).ravel()
        self.rest = np.stack([np.uint64(64) - _BOTH, none, none, none], axis=1).ravel()

    def of(self, ids: np.ndarray, case: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size."""
        rest = self.rest.take(case)
        return self.start.take(case) + self.begin.take(ids) * rest, self.size.take(case) + self.width.take(ids) * rest


def _frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The ids that occur, their frequencies scaled to a power of two, and its
    exponent."""
    count = np.bincount(ids)
    known = np.flatnonzero(count)
    count = count[known]
    bits = max(16, int(len(known)).bit_length() + 1)
    spare = (1 << bits) - len(known)
    scaled = count * spare // count.sum() + 1
    scaled[np.argmax(scaled)] += (1 << bits) - scaled.sum()
    return known.astype("<u4"), scaled.astype("<u4"), bits


def encode(ids: np.ndarray, block: int = BLOCK) -> bytes:
    """One segment with all ``ids`` (each below 2**24)."""
    if len(ids) and int(ids.max()) > _ID:
        raise ValueError("token ids must be below 2**24")
    if block > ~_SLOT:
        raise ValueError("blocks must have less than 2**20 ids")
    lanes = -(-len(ids) // block)
    if not lanes:
        return _HEAD.pack(_MAGIC, 0, block, 0, 0, 0)
    known, scaled, bits = _frequencies(ids)
    place = np.zeros(int(known[-1]) + 1, dtype=np.uint32)
    place[known] = np.arange(len(known))
    last = len(ids) - (lanes - 1) * block
    steps = np.zeros((lanes, block + _APART), dtype=np.uint32)
    steps[:-1, :block] = place.take(ids[: len(ids) - last]).reshape(lanes - 1, block)
    steps[-1, :last] = place.take(ids[len(ids) - last :])
    cases = np.zeros((lanes, block + _APART), dtype=np.uint8)
    for i in range(0, lanes, _GROUP):
        cases[i : i + _GROUP, :block] = _cases(np.ascontiguousarray(steps[i : i + _GROUP, :block]))

    ranges, shift = _Ranges(scaled, bits), np.uint64(bits + 6)
    low, span = np.zeros(lanes, dtype=np.uint64), np.full(lanes, (1 << 64) - 1, dtype=np.uint64)
    # Row i has word i of every block; a step fills one word at most.
    words = np.zeros((block + 2) * lanes, dtype=np.uint32)
    free = np.arange(lanes)  # each block's next place in them
    for k in range(block if lanes > 1 else last):
        if k % _AHEAD == 0:
            starts, sizes = ranges.of(*(np.ascontiguousarray(a[:, k : k + _AHEAD].T) for a in (steps, cases)))
        n = lanes if k < last else lanes - 1
        start, size = starts[k % _AHEAD, :n], sizes[k % _AHEAD, :n]
        unit = span[:n] >> shift
        start *= unit
        start += low[:n]
        carry = np.flatnonzero(start < low[:n])
        at = free[carry] - lanes
        while len(at):
            words[at] += np.uint32(1)
            at = at[words[at] == 0] - lanes
        unit *= size
        low[:n], span[:n] = start, unit
        full = np.flatnonzero(unit <= _LOW)
        at, moved = free[full], start[full]
        words[at] = moved >> _WORD
        free[full] = at + lanes
        low[full] = moved << _WORD
        span[full] = unit[full] << _WORD
    for _ in range(2):
        words[free] = low >> _WORD
        low <<= _WORD
        free += lanes

    used = free // lanes
    words = np.ascontiguousarray(words.reshape(-1, lanes)[: used.max()].T, dtype="<u4")
    payloads = [words[i, :n].tobytes() for i, n in enumerate(used.tolist())]
    sums = np.array([zlib.crc32(p) for p in payloads], dtype="<u4")
    table = zlib.compress(np.diff(known, prepend=np.uint32(0)).astype("<u4").tobytes() + scaled.tobytes(), 6)
    return b"".join([_HEAD.pack(_MAGIC, len(ids), block, bits, len(known), len(table)), table, used.astype("<u4").tobytes(), sums.tobytes(), *payloads])


def decode(data: bytes) -> np.ndarray:
    """The ids of a segment; raises ``ChecksumError`` if a block is damaged."""
    magic, number, block, bits, kinds, packed = _HEAD.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError("these bytes are not a segment of token ids")
    if not number:
        return np.zeros(0, dtype=np.uint32)
    at = _HEAD.size
    known, scaled = np.frombuffer(zlib.decompress(data[at : at + packed]), dtype="<u4").reshape(2, kinds)
    known = np.cumsum(known, dtype=np.uint32)
    lanes = -(-number // block)
    at += packed
    used, sums = np.frombuffer(data, dtype="<u4", count=2 * lanes, offset=at).reshape(2, lanes)
    at += 8 * lanes
    words = np.zeros((lanes, int(used.max()) + 2), dtype=np.uint32)
    for i, (n, crc) in enumerate(zip(used.tolist(), sums.tolist(), strict=True)):
        payload = data[at : at + 4 * n]
        if zlib.crc32(payload) != crc:
            raise ChecksumError(f"block {i} is damaged")
        words[i, :n] = np.frombuffer(payload, dtype="<u4")
        at += 4 * n
    words = np.ascontiguousarray(words.T).ravel()  # row i has word i of every block
    owner = np.repeat(np.arange(kinds, dtype=np.uint32), scaled)
    last = number - (lanes - 1) * block

    memory, ranges, shift = _Memory(lanes), _Ranges(scaled, bits), np.uint64(bits + 6)
    code = (words[:lanes].astype(np.uint64) << _WORD) | words[lanes : 2 * lanes]
    span = np.full(lanes, (1 << 64) - 1, dtype=np.uint64)
    read = np.arange(lanes) + 2 * lanes  # each block's next place in the words
    steps = np.zeros((block, lanes), dtype=np.uint32)
    top = np.uint64((1 << (bits + 6)) - 1)
    share_2, both = _SHARE_2 << np.uint64(bits), _BOTH << np.uint64(bits)
    for k in range(block if lanes > 1 else last):
        n = lanes if k < last else lanes - 1
        predicted, state = memory.predict(n)
        unit = span[:n] >> shift
        value = np.minimum(code[:n] // unit, top)
        now = np.where(value < share_2.take(state), predicted[0], predicted[1])
        edge = both.take(state)
        free = np.flatnonzero(value >= edge)
        now[free] = owner.take((value[free] - edge[free]) // ranges.rest.take(state[free] * np.uint32(4)))
        # An id that was predicted is always coded by its prediction.
        hit = (predicted == now) & (memory.sure > 0)
        two, one = hit.view(np.uint8)
        start, size = ranges.of(now, state * np.uint32(4) + (two + one + one))
        memory.learn(n, now, hit)
        steps[k, :n] = now
        start *= unit
        left = code[:n] - start
        unit *= size
        code[:n], span[:n] = left, unit
        full = np.flatnonzero(unit <= _LOW)
        at = read[full]
        code[full] = (left[full] << _WORD) | words[at]
        span[full] = unit[full] << _WORD
        read[full] = at + lanes
    return known[steps.T.reshape(-1)[:number]]

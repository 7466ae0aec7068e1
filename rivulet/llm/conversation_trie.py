"""What conversations share: a trie of their turns.

A node of depth ``d`` stands for one sequence of ``d`` turns; its members are
the conversations that start with it.  Training on the trie instead of on each
conversation saves every shared turn but one.

Conversations are range-partitioned by their turns, so that each part of a
partition holds one stretch of the trie, which it builds as a ternary search
tree.  Only nodes on the paths of its first and last conversation can go on in
other stretches.  These few are merged at the end, by their paths' hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import stored

#: Turns that one search tree takes in before its stretch ends.
STRETCH = 400_000
ROOT = b""

_NODES = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
          "ends_sha256 string, node binary, parent binary, chars bigint, first_end bigint, ends binary")
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def conversations(turns: DataFrame) -> DataFrame:
    """``turns (conv_id, turn, role, text)`` as one row per conversation:
    ``(conv_id, keys, chars)``, a hash of role and text and the text's length
    for each turn.

    Turns are in order of their number, null first; equal numbers in order of
    role and text.  A null role or text is empty.  Turns without a conv_id
    belong to no conversation.  Only hashes are gathered, never texts."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy("turn", role, text)
    turns = turns.where(F.col("conv_id").isNotNull()).withColumn("place", F.row_number().over(order))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("place", key.alias("key"), F.length(text).cast("bigint").alias("chars"))
    found = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return found.select("conv_id", F.col("t.key").alias("keys"), F.col("t.chars").alias("chars"))


@dataclass
class SearchTree:
    """A ternary search tree over sequences of numbers.  Node 0 is the root,
    and every node comes after its parent."""

    code: list[int] = field(default_factory=lambda: [-1])
    parent: list[int] = field(default_factory=lambda: [-1])
    lower: list[int] = field(default_factory=lambda: [0])
    higher: list[int] = field(default_factory=lambda: [0])
    first: list[int] = field(default_factory=lambda: [0])

    def _add(self, code: int, parent: int) -> int:
        self.code.append(code)
        self.parent.append(parent)
        for links in (self.lower, self.higher, self.first):
            links.append(0)
        return len(self.code) - 1

    def insert(self, path: Sequence[int]) -> list[int]:
        """Add a sequence; returns its nodes, the root included."""
        at, nodes = 0, [0]
        for code in path:
            links, place = self.first, at
            while child := links[place]:
                if code == self.code[child]:
                    break
                links, place = (self.lower if code < self.code[child] else self.higher), child
            else:
                child = links[place] = self._add(code, at)
            at = child
            nodes.append(at)
        return nodes


def by_medians(number: int) -> Iterator[int]:
    """0 to ``number - 1``, the middle of each stretch before its halves."""
    stretches = [(0, number)]
    while stretches:
        low, high = stretches.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            stretches += [(low, middle), (middle + 1, high)]


def _path_hashes(keys: Sequence[bytes]) -> list[bytes]:
    """A name for each start of a path, the same in every task."""
    so_far, names = hashlib.md5(usedforsecurity=False), [ROOT]
    for key in keys:
        so_far.update(key)
        names.append(so_far.digest())
    return names


def _ids(ids: list[int]) -> bytes:
    return ",".join(map(str, ids)).encode()


def stretch_nodes(ids: list[int], keys: pa.Array, chars: pa.Array) -> pa.RecordBatch:
    """The nodes of conversations that are neighbours in path order, those of
    equal paths by id.

    Nodes on the first and last path have a ``node`` name; their leaves,
    children and savings leave out what lies beyond other such nodes.  All
    others are complete, but for ``parent_conv_id`` below a named ``parent``."""
    coded = keys.flatten().dictionary_encode()
    codes, names, sizes = coded.indices.to_pylist(), coded.dictionary.to_pylist(), keys.value_lengths().to_pylist()
    long = dict(zip(codes, chars.flatten().to_pylist(), strict=True))
    ends: dict[tuple[int, ...], list[int]] = {}
    at, path = 0, ()
    first = last = None
    for conv, size in zip(ids, sizes, strict=True):
        path, at = tuple(codes[at : at + size]), at + size
        ends.setdefault(path, []).append(conv)
        first, last = path if first is None else first, path

    tree, paths = SearchTree(), sorted(ends)
    ending: dict[int, list[int]] = {}
    for i in by_medians(len(paths)):
        ending[tree.insert(paths[i])[-1]] = ends[paths[i]]
    named = {}
    for path in (first, last):
        named |= dict(zip(tree.insert(path), _path_hashes([names[c] for c in path]), strict=True))

    size = len(tree.code)
    members, least, depth = [0] * size, [None] * size, [0] * size
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node, convs in ending.items():
        members[node], least[node] = len(convs), convs[0]
    for node in range(1, size):
        depth[node] = depth[tree.parent[node]] + 1
    for node in range(size - 1, 0, -1):
        parent = tree.parent[node]
        members[parent] += members[node]
        if least[parent] is None or least[node] < least[parent]:
            least[parent] = least[node]
        if node not in named:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * long[tree.code[node]]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]

    nothing = hashlib.sha256().hexdigest()
    node_names = [named.get(i) for i in range(size)]
    parent_names = [named.get(p) for p in tree.parent]
    hashes = [None if i in named else hashlib.sha256(_ids(ending[i])).hexdigest() if i in ending else nothing for i in range(size)]
    above = [None if p < 0 or p in named else least[p] for p in tree.parent]
    here = [ending.get(i) if i in named else None for i in range(size)]
    data = [least, depth, above, members, children, leaves, saved, hashes, node_names, parent_names,
            [long.get(c, 0) for c in tree.code], [e and e[0] for e in here], [e and _ids(e) for e in here]]
    types = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(d, t) for d, t in zip(data, types, strict=True)], names=[c.split()[0] for c in _NODES.split(", ")])


def _stretches(batches: Iterator[pa.RecordBatch], turns: int) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    size = 0

    def nodes() -> pa.RecordBatch:
        whole = pa.Table.from_batches(held).combine_chunks()
        return stretch_nodes(whole["conv_id"].to_pylist(), *(whole[c].chunk(0) for c in ("keys", "chars")))

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += len(batch["keys"].flatten())
        if size > turns:
            yield nodes()
            held, size = [], 0
    if held:
        yield nodes()


def _hash_ends(rows: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: the hash of all ids that end at a node, whose
    ``ends`` come in pieces.  The pieces stream by in order; none is kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, so_far = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [so_far.hexdigest()]})

        for batch in batches:
            for name, ids in zip(batch["node"], batch["ends"], strict=True):
                if name.as_py() == node:
                    so_far.update(b"," + ids.as_py())
                    continue
                if so_far:
                    yield done()
                node, so_far = name.as_py(), hashlib.sha256(ids.as_py())
        if so_far:
            yield done()

    pieces = rows.where("ends is not null").select("node", "first_end", "ends")
    return pieces.repartition("node").sortWithinPartitions("node", "first_end").select("node", "ends").mapInArrow(run, "node binary, ends_sha256 string")


def _merged(rows: DataFrame) -> DataFrame:
    """One row for each named node, with the sums over its whole subtree.

    ``n_leaves`` and ``saved_tokens`` are passed up in steps of doubling
    length, so the number of rounds is the logarithm of the greatest depth."""
    total = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = rows.groupBy("node").agg(F.min("conv_id").alias("conv_id"), *(F.max(c).alias(c) for c in ("depth", "parent", "chars")), *total)
    nodes = stored(nodes.join(_hash_ends(rows), "node", "left"), "trie-border")
    more = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("more"))
    nodes = nodes.join(more, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    own_leaf = F.when(F.col("n_children") == 0, 1).otherwise(0)
    nodes = stored(nodes.withColumns({"n_leaves": F.col("n_leaves") + own_leaf, "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("chars")}), "trie-border")
    sums = nodes.select("node", F.col("parent").alias("above"), "n_leaves", "saved_tokens")
    for _ in range((nodes.agg(F.max("depth")).first()[0] or 0).bit_length()):
        below = sums.where("above is not null").groupBy(F.col("above").alias("node")).agg(F.sum("n_leaves").alias("l"), F.sum("saved_tokens").alias("s"))
        further = sums.select(F.col("node").alias("above"), F.col("above").alias("further"))
        sums = sums.join(below, "node", "left").join(further, "above", "left")
        sums = stored(sums.select("node", F.col("further").alias("above"), (F.col("n_leaves") + F.coalesce("l", F.lit(0))).alias("n_leaves"), (F.col("saved_tokens") + F.coalesce("s", F.lit(0))).alias("saved_tokens")), "trie-border")
    return nodes.drop("n_leaves", "saved_tokens").join(sums.drop("above"), "node")


def trie(convs: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """The nodes of all ``convs (conv_id, keys, chars)``, one row each.

    ``conv_id`` is the smallest member and ``parent_conv_id`` that of the
    parent (null for the root); ``n_convs`` are the members, ``n_children`` the
    nodes one turn deeper, ``n_leaves`` the childless nodes of the subtree.
    ``saved_tokens`` adds up, over the subtree, the length of each node's last
    text times its members but one.  ``ends_sha256`` is the SHA-256 of the ids
    that end at the node, ascending and joined by commas.

    Conversations without turns end at the root.  ``conv_id`` has to be
    unique.  Without conversations there are no nodes."""
    convs = stored(convs.select("conv_id", "keys", "chars"), "conversations")
    ordered = convs.repartitionByRange("keys", "conv_id").sortWithinPartitions("keys", "conv_id")
    rows = stored(ordered.mapInArrow(lambda batches: _stretches(batches, stretch), _NODES), "trie-nodes")
    border = stored(_merged(rows.where("node is not null")), "trie-border")
    above = border.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    nothing = F.lit(hashlib.sha256().hexdigest())
    columns = [*(c for c in COLUMNS if c not in ("parent_conv_id", "ends_sha256")), "parent"]
    loose = border.select(*columns, F.coalesce("ends_sha256", nothing).alias("ends_sha256")).union(rows.where("node is null and parent is not null").select(*columns, "ends_sha256"))
    loose = loose.join(above, "parent", "left").withColumnRenamed("above", "parent_conv_id")
    return rows.where("node is null and parent is null").select(*COLUMNS).union(loose.select(*COLUMNS))

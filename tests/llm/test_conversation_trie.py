"""The trie against one built with plain dictionaries.  All turns are made up
for the test."""

import hashlib
import random

import pytest

from rivulet.llm.conversation_trie import COLUMNS, SearchTree, by_medians, conversations, trie


def brute_force(turns):
    convs = {}
    for conv, turn, role, text in turns:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    return nodes_of({c: [t[2:] for t in sorted(ts)] for c, ts in convs.items()})


def nodes_of(convs):
    nodes = {}
    for conv, path in convs.items():
        for d in range(len(path) + 1):
            nodes.setdefault(tuple(path[:d]), []).append(conv)
    out = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        childless = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(members) if len(convs[c]) == len(path))
        out.append((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
                    sum(len(p) == len(path) + 1 for p in below), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def sample(number, seed=4):
    pick = random.Random(seed)
    turns = []
    for conv in range(number):
        # A third of the conversations is the same one; many start alike.
        words = ["hi", "hi", "é?"] if conv % 3 == 0 else [pick.choice(["hi", "yo", "", None, "so…"]) for _ in range(pick.randint(1, 5))]
        turns += [(conv * 7 - 50, i, pick.choice(["user", None]) if conv % 3 else "user", w) for i, w in enumerate(words)]
    turns += [(1000_000, i % 3 or None, "user", f"t{i}") for i in range(12)]  # equal and null numbers
    turns += [(1000_001, i, "user", "long") for i in range(70)] + [(1000_002, i, "user", "long") for i in range(69)]
    return [*turns, (None, 1, "user", "no conversation"), turns[0]]


@pytest.mark.parametrize("stretch,partitions", [(1, 7), (40, 3), (400_000, 2)])
def test_trie_equals_brute_force(spark, stretch, partitions):
    turns = sample(90)
    # `node` and `place` clash with names of the operator.
    frame = spark.createDataFrame([(*t, 1, 2) for t in turns], "conv_id long, turn long, role string, text string, node int, place int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        got = trie(conversations(frame), stretch)
        assert got.columns == COLUMNS
        assert sorted((tuple(r) for r in got.collect()), key=repr) == brute_force(turns)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_conversations_without_turns_and_without_rows(spark):
    empty = spark.createDataFrame([(5, [], []), (3, [], [])], "conv_id long, keys array<binary>, chars array<long>")
    assert [tuple(r) for r in trie(empty).collect()] == nodes_of({5: [], 3: []})
    assert trie(empty.limit(0)).count() == 0


def test_search_tree_is_balanced():
    tree = SearchTree()
    for i in by_medians(1000):
        tree.insert([i])
    assert sorted(by_medians(1000)) == list(range(1000))
    deepest, at = 0, [(tree.first[0], 1)]
    while at:
        node, depth = at.pop()
        if node:
            deepest = max(deepest, depth)
            at += [(tree.lower[node], depth + 1), (tree.higher[node], depth + 1)]
    assert deepest == 10

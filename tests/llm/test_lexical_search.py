"""The ranking against scoring every document for every item.  All texts are
made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from rivulet.llm import lexical_search
from rivulet.llm.lexical_search import Queries, search, signatures, terms

WORDS = [f"w{i}" for i in range(300)] + ["Über", "ÜBER", "École", "x", "THE", "the"]
ODD = [None, "", " \n", "?!", "the", "the the THE", "x" * 30_000, "the " * 5000, "w1_w2-w3", "\x80  é", " ".join(WORDS * 3)]


def plain_terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def brute_force(docs, items, top):
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    total = sum(sum(c.values()) for _, c in counts)
    number = sum(bool(c) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for doc, c in counts:
            n, score = sum(c.values()), 0
            for t in plain_terms(text):
                if c[t]:
                    w = math.floor(1000 * math.log((2 * number + 2) / (2 * held[t] + 1)))
                    score += w * (1000000000 * c[t] // (1000 * c[t] + 12 * (100 - 25 + 25 * n * number // total)))
            if score > 0:
                scores.append((-score, -1 if doc is None else doc, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=repr)


def sample(seed=2, number=600):
    pick = random.Random(seed)
    weights = [1 / (i + 1) for i in range(len(WORDS))]
    docs = [" ".join(pick.choices(WORDS, weights, k=int(pick.paretovariate(0.8) * 10) % 3000 + 1)) for _ in range(number)]
    docs += ODD + docs[:30] + [docs[5]] * 60
    ids = [*range(len(docs) - 3), 7, 7, None]
    items = [(i, " ".join(pick.choices(docs)[0].split()[:30])) for i in range(25)]
    return list(zip(ids, docs, strict=True)), [*items, items[0], (1, "the x"), (None, "w5 w5 W5 w299"), (90, None), (91, ""), (92, "unheard")]


def test_terms():
    for text in ODD:
        assert [t.decode() for t in terms(text)] == plain_terms(text)


@pytest.mark.parametrize("top", [1, 20])
def test_ranking_equals_brute_force(spark, top, monkeypatch):
    docs, items = sample()
    # `query` and `rank` clash with names of the search.
    d = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, query int, rank int").repartition(5)
    q = spark.createDataFrame(items, "item_id long, text string")
    want = brute_force(docs, items, top)
    assert sorted((tuple(r) for r in search(d, q, top).collect()), key=repr) == want
    if top == 1:
        monkeypatch.setattr(lexical_search, "QUERY_CHARACTERS", 900)
        assert sorted((tuple(r) for r in search(d, q, top).collect()), key=repr) == want


def test_bounds_hold_and_exclude_most(spark):
    docs, items = sample(3)
    queries = Queries([t for _, t in items])
    held = Counter(t for _, text in docs for t in set(terms(text)))
    lengths = [len(terms(t)) for _, t in docs]
    queries.weigh({queries.number[t]: n for t, n in held.items() if t in queries.number}, sum(n > 0 for n in lengths), sum(lengths))
    close = total = seen = 0
    frame = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(docs)], "doc_id int, text string")
    for block in signatures(frame).collect():
        bounds = queries.bounds(block.width, np.array(block.lengths), bytes(block.bitmaps))
        for i, doc in enumerate(block.ids):
            exact = np.array(queries.score(docs[doc][1], list(range(len(items)))))
            assert (bounds[:, i] >= exact).all()
            close += (bounds[:, i] <= exact * 1.1 + 1).sum()
            total += len(items)
            seen += 1
    assert seen == sum(n > 0 for n in lengths)
    assert close > 0.8 * total


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string"))
    for d, q in [(docs.limit(0), items), (docs, items.limit(0))]:
        got = search(d, q)
        assert got.columns == ["item_id", "rank", "doc_id", "score"] and got.count() == 0

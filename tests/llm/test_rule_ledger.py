"""Measurements against plain definitions, policies and ablations against
counting documents one by one.  All texts are made up for the test."""

import random
import re

import pytest

from rivulet.llm.rule_ledger import BASE_POLICY, MEASUREMENTS, PROSE_POLICY, RULES, Policy, ablations, breaks, document_rules, measure, measured, with_failures

ODD = [None, "", " ", "\n \n", "a", "a b", "a b c", "x y z " * 2, "a a a a", "é ü ß\x0bq", "#|# <&>", "one\none\n\none \none", "w" * 50_000, "a b c d " * 20_000]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    at = {}
    for i in range(len(words) - 2):
        at.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {i + k for places in at.values() if len(places) > 1 for i in places for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    copies = sum(line in lines[:i] for i, line in enumerate(lines[:2000]))
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": copies, "n_repeat_words": len(repeated), "n_lines": len(lines)}


def texts():
    pick = random.Random(5)
    words = ["a", "bc", "def", "ü", "#1", "|", "12"]
    return [*ODD, *("".join(pick.choice(words) + pick.choice([" ", " ", "\n", "\t", "  "]) for _ in range(pick.randint(1, 90))) for _ in range(200))]


def test_measurements_follow_their_definitions():
    for text in texts():
        got = dict(zip(MEASUREMENTS, measure(text), strict=True))
        want = plain(text)
        assert {k: got[k] for k in want} == want, text and text[:80]


@pytest.fixture(scope="module")
def ledger(spark):
    # `n_words` and `failed` clash with names of the ledger.
    rows = [(i, t, -1, -1) for i, t in enumerate(texts())] + [(None, "no id", -1, -1)]
    return with_failures(measured(spark.createDataFrame(rows, "doc_id long, text string, n_words int, failed int"))).persist()


def test_bits_and_policies(ledger):
    rows = ledger.withColumn("base", breaks(BASE_POLICY)).collect()
    assert len(rows) == len(texts()) + 1
    for r in rows:
        short, repeated = r.n_words < 50, 100 * r.n_repeat_words > 50 * r.n_words
        assert (r.failed & 1, r.failed >> 1 & 1, r.base) == (short, repeated, short or repeated)
    assert Policy("none", ()).mask() == 0
    with pytest.raises(KeyError):
        Policy("unknown", ("no such rule",)).mask()


@pytest.mark.parametrize("policy", [BASE_POLICY, PROSE_POLICY, Policy("one", ("symbols",))])
def test_ablations_equal_counting(ledger, policy):
    failures = [{rule.name for i, rule in enumerate(RULES) if r.failed >> i & 1} & set(policy.rules) for r in ledger.collect()]
    want = {name: (sum(name in f for f in failures), sum(f == {name} for f in failures), sum(not f - {name} for f in failures)) for name in policy.rules}
    assert {r[0]: tuple(r[1:]) for r in ablations(ledger, policy).collect()} == want
    for name in policy.rules:
        assert ledger.where(~breaks(policy.without(name))).count() == want[name][2]


def test_document_job_and_empty_table(spark, tmp_path):
    prose = "the cat sat on a mat and looked at other cats in our house while it was raining all day long".split()
    pick = random.Random(1)
    good = " ".join("".join(pick.sample(w, len(w))) for _ in range(5) for w in prose)
    rows = [(1, good), (2, None), (3, "word " * 80), (4, good + " #" * 40)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.base_failed, r.kept) for r in document_rules(spark, str(tmp_path)).collect()}
    assert got == {1: (False, True), 2: (True, False), 3: (True, False), 4: (False, False)}
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "none/documents.parquet"))
    none = document_rules(spark, str(tmp_path / "none"))
    assert none.count() == 0 and ablations(none, PROSE_POLICY).count() == 0

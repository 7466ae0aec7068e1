"""The corpus operators against brute force, round trips and held-out labels,
on small rows made up for the tests (sentences, addresses and numbers are
invented)."""

import random
import re
import zlib
from collections import Counter
from math import log

import numpy as np
import pytest
from tokenizers import Tokenizer

from rivulet.llm import decontamination, language_id, lm_score, packing, pii, quality, simhash, token_codec, token_files, tokens, url_rules, vectors
from rivulet.llm.components import components
from rivulet.llm.tokens import Encoder, tokenizer_file

ENGLISH = "the cat sat on the mat and looked at the other cats in the house while it was raining".split()
GERMAN = "der hund lief durch den garten und suchte nach dem ball der unter einem busch lag als es regnete".split()
ODD = [None, "", " ", "\n\n", "?!", "7", "a", "x" * 40_000, "é" * 3000, "one two", "one two"]


def sentences(words, n, seed):
    pick = random.Random(seed)
    return [" ".join(pick.choices(words, k=pick.randint(8, 40))) for _ in range(n)]


def documents(spark, texts):
    # `score`, `side` and `key` clash with names that operators use.
    rows = [(i, t, "en", "s", i, i, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score int, side int, key int")


# ---- packing ----

def fewest(lengths, size):
    best = len(lengths)

    def go(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            rest = list(rooms)
            rest[rest.index(room)] -= lengths[i]
            go(i + 1, rest)
        go(i + 1, [*rooms, size - lengths[i]])

    go(0, [])
    return best


def test_plans_are_as_short_as_brute_force():
    pick = random.Random(3)
    for _ in range(150):
        size = pick.choice([20, 50, 100])
        lengths = sorted((pick.randint(1, size) if pick.random() < 0.5 else pick.randint(size // 5, size // 2) for _ in range(pick.randint(1, 8))), reverse=True)
        plan = packing.plan_sequences(dict(Counter(lengths)), size)
        assert all(sum(k * n for k, n in filling.items()) <= size for filling, _ in plan)
        assert sum((Counter({k: n * times for k, n in filling.items()}) for filling, times in plan), Counter()) == Counter(lengths)
        assert sum(times for _, times in plan) == (fewest(lengths, size) if lengths else 0)


def test_plans_look_beyond_the_first_full_sequence():
    plan = packing.plan_sequences(dict.fromkeys([50, 43, 42, 35, 33, 32, 30, 20, 15], 1), 100)
    assert sum(times for _, times in plan) == 3


def test_sequences_are_gapless_and_hold_every_token(spark):
    texts = [*ODD, *sentences(ENGLISH, 60, 1), " ".join(sentences(ENGLISH, 500, 2))]
    rows = packing.pack_documents(documents(spark, texts)).toPandas()
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        own = rows[rows.doc_id == i].sort_values("piece")
        assert own.piece.tolist() == list(range(-(-len(ids) // 4096)))
        for r in own.itertuples():
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        assert own.length.sum() == len(ids)
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 4096


# ---- tokens ----

@pytest.mark.parametrize(("name", "keeps_space"), [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_pieces_encode_as_the_library_encodes_the_text(name, keeps_space):
    pick, tokenizer = random.Random(5), Tokenizer.from_file(tokenizer_file(name))
    parts = [" ", "  ", "\n", "\t", "a", "B", "'s", "1", "!", ".", "é", "É", "ß", "́", "　", "\x85", "\x1c", "<|endoftext|>", "µ", "Σ"]
    texts = [*ODD, *("".join(pick.choices(parts, k=pick.randint(1, 12))) for _ in range(3000))]
    ids, number = Encoder(tokenizer_file(name), keeps_space).encode(texts, 2)
    ends = np.cumsum(number)
    for text, a, b in zip(texts, ends - number, ends, strict=True):
        assert ids[a:b].tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize(("name", "keeps_space"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_encoder_remembers_a_bounded_number_of_pieces(monkeypatch, name, keeps_space):
    monkeypatch.setattr(tokens, "CACHED_PIECES", 300)
    pick, encode = random.Random(8), Encoder(tokenizer_file(name), keeps_space)
    library = Tokenizer.from_file(tokenizer_file(name))
    parts = [" ", "  ", "\n", "\t ", "\xa0", "\u3000", "'s", "'", "#", ",", "é", "×", "ß", "½", "日", "\u0301", "7", "the", "Ring", "\x1c", "<|endoftext|>"]
    for _ in range(60):
        texts = ["".join(pick.choices(parts, k=pick.randrange(12))) for _ in range(40)] + [None, "the end"]
        ids, number = encode.encode(texts, 2)
        assert ids.tolist() == [i for t in texts for i in (*library.encode(t or "", add_special_tokens=False).ids, 2)]
        assert number.sum() == len(ids)
        assert len(encode.index) <= 300 + 42 * 12


def test_encoder_forgets_rare_pieces_first(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_PIECES", 50)
    encode = Encoder(tokenizer_file("byte_bpe_50k.json"), keeps_space=True)
    for batch in range(3):
        encode.encode([f"usual words {batch}{n}" for n in range(20)], 2)
    assert len(encode.index) > 50
    encode.encode(["end"], 2)
    assert set(encode.index) == {"usual", " words", "end"}


def test_encoder_remembers_the_words_of_large_corpora():
    encode = Encoder(tokenizer_file("byte_bpe_50k.json"), keeps_space=True)
    letters = np.array([*"aeioubcdfghklmnprst"])
    words = ["".join(letters[[n // 19**k % 19 for k in range(5)]]) for n in range(250_000)]
    encode.encode([" ".join(words)], 2)
    encode.encode(["end"], 2)
    assert len(encode.index) == 250_001


def test_long_words_and_zero_bytes_are_not_mixed_up():
    encode, library = Encoder(tokenizer_file("byte_bpe_50k.json"), keeps_space=True), Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = ["a", "a\0", "a\0\0", "\0", *("ü" * n + "x" * m for n in range(10, 13) for m in range(4))]
    for _ in range(2):
        ids, _ = encode.encode(texts, 2)
        assert ids.tolist() == [i for t in texts for i in (*library.encode(t, add_special_tokens=False).ids, 2)]


@pytest.mark.parametrize("ids", [[], [5], [0, 0, 0], [1, 2] * 3000, list(range(9000)), [2**24 - 1] * 4097, np.random.default_rng(0).geometric(0.3, 30_000)])
def test_codec_round_trip(ids):
    ids = np.array(ids, dtype=np.uint32)
    assert (token_codec.decode(token_codec.encode(ids)) == ids).all()


def test_damaged_blocks_are_noticed():
    data = bytearray(token_codec.encode(np.arange(5000, dtype=np.uint32)))
    data[-20] ^= 1
    with pytest.raises(token_codec.ChecksumError):
        token_codec.decode(bytes(data))


def test_token_files_hold_documents_in_order(spark, tmp_path):
    texts = [*ODD, *sentences(GERMAN, 30, 1)]
    token_files.write_token_files(documents(spark, texts).repartition(3), str(tmp_path / "t"), tokenizer_file("byte_bpe_50k.json"), segment=500)
    rows = token_files.read_token_files(spark, str(tmp_path / "t")).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), 0
    for text, r in zip(texts, rows, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


# ---- near-duplicates ----

def test_components_reach_the_smallest_node(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, 9), (9, 5), (9, 9), (7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {5: 5, 9: 5, 7: 7} | dict.fromkeys(range(100, 161), 100)


def test_simhash_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)  # cut groups into tiles already here
    texts = [*ODD, *sentences(ENGLISH, 40, 1)]
    long = " ".join(sentences(ENGLISH + GERMAN, 30, 9)).split()
    for i in range(40):
        texts.append(" ".join([*long[:i], "changed", *long[i + 1 :]]))
    rows = simhash.near_duplicates(documents(spark, texts)).toPandas().sort_values("doc_id")
    prints = [int(f, 16) for f in rows.fingerprint]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    assert rows.component_id.tolist() == group
    assert prints[0] == prints[1] == 0
    kept = simhash.keep_one_of_each_group(documents(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


def test_vectors_link_as_brute_force_does(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 16)
    random_ = np.random.default_rng(4)
    x = random_.normal(size=(60, 24))
    x = np.concatenate([x, x[:40] + random_.normal(size=(40, 24)) * 0.1, np.repeat(x[:1], 30, axis=0)])
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf"), *[1.0] * 23], [None, *[1.0] * 23]]
    rows = vectors.near_vectors(spark.createDataFrame(list(enumerate([*x.tolist(), *odd])), "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert [r["n_links"] for r in rows] == [*(near.sum(axis=1) - 1).tolist(), *[0] * len(odd)]
    group = np.arange(len(x))
    for _ in x:
        group = np.where(near, group[None, :], len(x)).min(axis=1)
    assert [r["component_id"] for r in rows] == [*group.tolist(), *range(len(x), len(rows))]


# ---- benchmark items, personal data, URLs ----

def test_items_are_found_with_other_numbers_and_names(spark):
    item = "A train goes 120 km in 2 hours and then, with Anna aboard, another 120 km. How fast is it?"
    other = item.replace("120", "90").replace("2 hours", "3 hours").replace("Anna", "Peter")
    texts = ["Intro 5 of them. " + other + " more", other.replace("another 90", "another 80"), *ODD, other.replace(" Peter", "\n  Peter"), "Short one.", item.lower()]
    benchmark = spark.createDataFrame([(1, item), (2, "short one"), (3, None), (4, "")], "item_id long, text string")
    docs = documents(spark, texts)
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contained_items(docs, benchmark).collect()}
    assert found == {(0, 1), (len(texts) - 3, 1), (len(texts) - 2, 2), (len(texts) - 1, 1)}
    assert decontamination.drop_contaminated(docs, benchmark).count() == len(texts) - 4


def test_repeated_values_are_compared_at_their_own_positions(spark):
    item = "Yesterday Tom bought 5 pens and then Tom bought 7 more."
    other = item.replace("Tom", "Ann").replace("5", "6.5")
    texts = [start + t for t in (item, other) for start in ("", "The mp3 file. ", "The 1st 10km, 3rd.5 with Eve ran 5 Miles. ", "and so ")]
    texts.append("The mp3 file. " + other.replace("then Ann", "then Eve"))
    found = decontamination.contained_items(documents(spark, texts), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r["doc_id"] for r in found.collect()) == list(range(8))


def test_only_candidate_texts_are_shuffled_to_compare_values(spark):
    item = "Yesterday Tom bought 5 pens and then Tom bought 7 more."
    docs = documents(spark, [item.replace("Tom", "Ann"), *(f"Other text {i}" for i in range(50))])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = decontamination.contained_items(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert [r["doc_id"] for r in found.collect()] == [0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Texts without candidates are left out before the join that needs a shuffle.
    assert re.search(r"BroadcastHashJoin \[text_hash#\d+L\], \[_text_hash#\d+L\], LeftSemi", plan), plan


def test_patterns_match_as_plain_expressions_do():
    pick = random.Random(2)
    for _ in range(20_000):
        text = "".join(pick.choices(["a", "@", ".", "-", "1", "25", "0", " ", "+", "(", "é", "4111111111111111", "a@b.c"], k=pick.randint(1, 14)))
        email = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ip = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
        found = pii.pattern_spans(text)
        assert [s[1:] for s in found if s[0] == "email"] == email
        assert [s[1:] for s in found if s[0] == "ip"] == ip


def test_personal_data_are_masked_and_plain_text_stays(spark):
    texts = ["write to ann.b@mail.example.com or (212) 555-0188 now", "in 2019 there were 45 items", *ODD]
    masked = [r["text"] for r in pii.mask_personal_data(documents(spark, texts)).orderBy("doc_id").collect()]
    assert masked == ["write to <email> or <phone> now", *texts[1:]]


def test_neighbours_of_pattern_matches_are_looked_at(spark):
    # Made-up addresses and numbers.
    texts = ["ann@example.com (212) 555-0188", "call (212) 555-0188 ann@example.com (415) 555-0111 now", "10.0.0.1 (212) 555-0188"]
    masked = [r["text"] for r in pii.mask_personal_data(documents(spark, texts)).orderBy("doc_id").collect()]
    assert masked == ["<email> <phone>", "call <phone> <email> <phone> now", "<ip> <phone>"]


def test_url_rules_equal_a_scan_of_all_rules(spark):
    rules = [("com", "/", "block"), ("example.com", "/a/", "allow"), ("b.example.com", "/", "block"), ("net", "/x", "allow"), ("net", "/x", "block")]
    urls = [f"http://{h}{p}" for h in ("com", "a.com", "example.com", "b.example.com", "X.b.Example.com", "badexample.com", "q.net", "") for p in ("", "/", "/a/b?c", "/x#y")]
    urls += [None, "", "no scheme"]
    got = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "id long, url string"), spark.createDataFrame(rules, "host string, path string, verdict string"), "id", range_rows=5)
    for r in got.collect():
        fits = [(len(h + p), v, h + p) for h, p, v in rules if (r["host"] == h or r["host"].endswith("." + h)) and r["path"].startswith(p)]
        assert (r["rule"], r["verdict"]) == ((max(fits)[2], max(fits)[1]) if fits else (None, "allow"))
    assert got.count() == len(urls)


# ---- models ----

def test_languages_of_texts_that_were_not_learned(spark):
    learn = spark.createDataFrame([(t, lang) for lang, words in (("en", ENGLISH), ("de", GERMAN)) for t in sentences(words, 80, 1)] + [(None, "en"), ("x", None)], "text string, lang string")
    model = language_id.train(learn)
    texts = [*sentences(ENGLISH, 20, 2), *sentences(GERMAN, 20, 3), *ODD[:6], "qxzv wqqk jjxz vvkq zzqx " * 20]
    rows = language_id.identify(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows[:46]] == ["en"] * 20 + ["de"] * 20 + ["und"] * 6
    assert [r["rejected"] for r in rows] == [False] * 40 + [True] * 7
    signs = language_id.identify(documents(spark, ["½", "² 3²", "x² ½y"]), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] == "und" for r in signs][:2] == [True, True]
    assert language_id.letter_runs("x²½yz ¼ é3b_c") == ["x", "yz", "é", "b", "c"]


def test_quality_of_texts_that_were_not_learned(spark):
    good = sentences(ENGLISH, 300, 1)
    bad = [t.upper().replace(" ", "!! ") for t in sentences(ENGLISH, 150, 2)] + [" ".join([w] * 30) for w in ENGLISH * 9]
    rows = [(i, t, int(i < len(good))) for i, t in enumerate([*good, *bad])]
    stats = quality.with_statistics(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    model = quality.train(stats.where("doc_id % 4 <> 2"))
    held = stats.where("doc_id % 4 = 2").select("quality", model.score().alias("p")).collect()
    assert sum((r["p"] >= quality.GOOD) == bool(r["quality"]) for r in held) >= 0.97 * len(held)
    odd = quality.with_statistics(documents(spark, ODD)).select(model.score().alias("p")).collect()
    assert len(odd) == len(ODD) and all(0 <= r["p"] <= 1 for r in odd)


def test_backoff_scores_equal_counting_by_hand(spark):
    texts = [*ODD, *sentences(ENGLISH, 30, 1)]
    words = [["<>", *(t or "").lower().split(), "<>"] for t in texts]
    one = Counter(w for ws in words for w in ws[1:])
    two = Counter(p for ws in words for p in zip(ws, ws[1:], strict=False))
    others = ["the cat was unheard of", "house house", *sentences(ENGLISH, 5, 2)]
    for scored in (texts, others):
        edged = [["<>", *(t or "").lower().split(), "<>"] for t in scored]
        want = [sum(log(two[p] / one[p[0]]) if two[p] else log(0.4 * max(one[p[1]], 1) / sum(one.values())) for p in zip(ws, ws[1:], strict=False)) for ws in edged]
        rows = lm_score.score_documents(documents(spark, scored), counted=documents(spark, texts)).orderBy("doc_id").collect()
        assert [r["log_score"] for r in rows] == pytest.approx(want)
    own = lm_score.score_documents(documents(spark, ["one two", "one three"])).collect()
    assert [r["log_score"] for r in own] == pytest.approx([log(1 / 2)] * 2)


@pytest.mark.parametrize("frequent", [1, 20, lm_score.FREQUENT])
def test_own_counts_give_the_scores_of_joined_counts_without_joins(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm_score, "FREQUENT", frequent)
    monkeypatch.setattr(lm_score, "WORDS_PER_TASK", 100)
    docs = documents(spark, [*ODD, *sentences(ENGLISH, 30, 1), *sentences(GERMAN, 3, 1)])
    own = lm_score.score_documents(docs)
    assert "Join" not in own._jdf.queryExecution().toString()
    rows, joined = (x.orderBy("doc_id").collect() for x in (own, lm_score.score_documents(docs, counted=docs)))
    assert [(r["doc_id"], r["n_words"]) for r in rows] == [(r["doc_id"], r["n_words"]) for r in joined]
    assert [r["log_score"] for r in rows] == pytest.approx([r["log_score"] for r in joined])


def test_rare_words_keep_their_own_counts(spark):
    # 300,000 words, of which "rare" and "seldom" make up two each.
    texts = ["common " * 299_996, "rare seldom", "rare seldom"]
    rows = lm_score.score_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["log_score"] for r in rows[1:]] == pytest.approx([log(2 / 3)] * 2)


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, ["x"]).limit(0)
    benchmark = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert language_id.keep_known_languages(docs).count() == 0
    assert simhash.keep_one_of_each_group(docs).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark).count() == 0
    assert pii.mask_personal_data(docs).count() == 0
    assert packing.pack_documents(docs).count() == 0
    assert lm_score.score_documents(docs).count() == 0
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0

"""Corpus operators against brute-force versions, on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sheetseries.llm import (
    components, decontaminate, language, licences, main_text, near_duplicates, neighbours, packing, page_blocks, quality, token_store,
    tokens, url_rules)

DOCS = "doc_id long, text string, lang string, overlap string"
ODD = [None, "", "   ", "\n", "a", "Ünï — 日本 x\x00y", "word " * 3000, "x" * 5000, "don't 12ab, 3.5!  two  spaces\n\nlines "]


def documents(spark, texts, lang="en"):
    return spark.createDataFrame([(k, t, lang, "own") for k, t in enumerate(texts)], DOCS)


def made_texts(n=120, seed=1):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(n)]
    for k in range(0, n, 3):  # copies with a word changed
        copy = texts[rng.randrange(n)].split()
        copy[rng.randrange(len(copy))] = "changed"
        texts[k] = " ".join(copy)
    return texts


def encoded(texts, end):
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], "<u4") for t in texts]


@pytest.mark.parametrize("width", [1, 9, 16, 17, 32])
def test_packed_ids_come_back(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001, np.uint64).astype("<u4")
    packed = token_store.pack(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    assert (token_store.unpack(packed, width, 0, 1001) == ids).all() and (token_store.unpack(packed, width, 13, 700) == ids[13:700]).all()


def test_token_store_round_trip(spark, scratch):
    texts = ODD + made_texts(40)
    token_store.write_token_store(documents(spark, texts).repartition(5), f"{scratch}/s", tokens.default_tokenizer(), 2, block_ids=500)
    want = encoded(texts, 2)
    got = token_store.token_digests(spark, f"{scratch}/s").orderBy("doc_id").collect()
    starts = np.cumsum([0, *map(len, want)])
    assert [tuple(r) for r in got] == [(k, starts[k], len(w), zlib.crc32(w.tobytes())) for k, w in enumerate(want)]
    assert (token_store.read_span(spark, f"{scratch}/s", 100, 4000) == np.concatenate(want)[100:4100]).all()


def test_packing_is_gapless_and_tight(spark):
    texts = ODD + made_texts(100)
    rows = packing.pack_documents(documents(spark, texts).repartition(3), tokens.default_tokenizer(), size=64).toPandas()
    want = encoded(texts, 0)
    for row in rows.itertuples():
        assert row.ids_crc32 == zlib.crc32(want[row.doc_id][row.start : row.start + row.length].tobytes())
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *(sequence.offset + sequence.length)[:-1]] and sequence.length.sum() <= 64
    assert rows.length.sum() == sum(map(len, want)) and rows.sequence_id.nunique() <= -(-rows.length.sum() // 64) * 1.03 + 1


def test_grouped_plan_places_every_piece_once():
    rng = np.random.default_rng(3)
    histogram = {int(k): int(v) for k, v in zip(*np.unique(rng.integers(1, 257, 20_000), return_counts=True))}
    for plan in (packing.plan_sequences(histogram, 256, 12, 0.25), packing.plan_sequences(histogram, 256)):
        placed, filled = dict.fromkeys(histogram, 0), np.zeros(plan.sequences, int)
        for length, first, count, sequence, _ in sorted(plan.slots):
            assert first == placed[length]
            placed[length] += count
            filled[sequence : sequence + count] += length
        assert placed == histogram and filled.max() <= 256


@pytest.mark.parametrize("seed", range(4))
def test_grouped_plan_needs_no_more_sequences_than_best_fit(seed):
    lengths = np.clip(np.random.default_rng(seed).lognormal(6.2, 0.9, 10_000).astype(int), 1, 2048)
    histogram = {int(k): int(v) for k, v in zip(*np.unique(lengths, return_counts=True))}
    plain = packing.Plan(histogram, 2048)
    plain.best_fit()
    assert packing.shortest_plan(histogram, 2048).sequences <= plain.sequences


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://A.NET/x", "http://net/", "http://a.network/x", "https://b.example.net/en/p?q", "http://example.net/de",
            "http://x.com/a.net/b", "http://w.example.com/de/#t", "http://a.org/fr/", "http://a.org/FR/", "http://a.net", "ftp://h?://z.net/"]
    rows = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    for url, row in zip(urls, rows):
        address = url.split("://", 1)[1] if url and "://" in url else ""
        host, path = re.match("([^/?#]*)([^?#]*)", address).groups()
        fits = [(len(s), s, v) for v, s in url_rules.DEFAULT_RULES
                if f".{host.lower()}".endswith("." + s.partition("/")[0]) and path.startswith("/" + s.partition("/")[2])]
        best = max(fits, default=(0, None, "allow"))
        assert (row.host, row.path, row.rule, row.verdict) == (host.lower(), path, best[1], best[2])


def test_globs_cross_word_borders():
    automaton = url_rules.GlobAutomaton(["a?c*" * 20, "*" + "x" * 130, "h*/p*q"])
    assert automaton.last_match([b"abc" * 20, b"y" * 9 + b"x" * 130, b"h.z/p/1/q", b"h/z/p/q", b""]).tolist() == [0, 1, 2, -1, -1]


@pytest.mark.parametrize("slice_chars", [4_000_000, 150])
def test_benchmark_passages(spark, slice_chars):
    texts = made_texts(30)
    items = [("a", texts[1]), ("b", "Two, words"), ("c", None), ("d", "!!"), ("a", texts[1]), (None, texts[4])]
    docs = [*ODD, texts[1] + " tail", "x " + texts[4], "so two WORDS.", *made_texts(20, 9)]
    marked = decontaminate.mark_passages(documents(spark, docs), spark.createDataFrame(items, "item_id string, text string"), slice_chars=slice_chars)
    word = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for row in marked.collect():
        own, hit, found = word.findall((row.text or "").encode().lower()), set(), set()
        for item, text in items:
            other = word.findall((text or "").encode().lower())
            n = min(10, len(other))
            for start in range(len(own) - n + 1 if n else 0):
                if any(own[start : start + n] == other[k : k + n] for k in range(len(other) - n + 1)):
                    hit.update(range(start, start + n))
                    found |= {item} - {None}
        assert (row.overlap.n_words, row.overlap.n_hit, row.overlap.item_ids) == (len(own), len(hit), sorted(found))


def test_near_duplicates(spark):
    texts = ODD + made_texts(150) + [made_texts(150)[5]]
    got = near_duplicates.near_duplicates(documents(spark, texts), words=3, percent=85).collect()
    sets = []
    for text in texts:
        own = (text or "").encode().lower().split()
        sets.append({tuple(own[k : k + 3]) for k in range(max(1, len(own) - 2))} if own else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(k, len(sets[k]), g, k == g) for k, g in enumerate(group)}


def test_repeated_and_missing_ids(spark):
    a, b, c, d = made_texts(8, 5)[1:3] + made_texts(8, 6)[1:3]
    rows = [(1, a), (1, a), (1, a), (2, b), (3, b), (3, c), (None, d), (None, a), (4, ""), (None, None)]
    docs = spark.createDataFrame([(k, t, "en", "own") for k, t in rows], DOCS)
    got = near_duplicates.near_duplicates(docs)
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got.collect()) == [
        (0, 0, True), (0, 0, True), (0, 1, False), (1, 1, False), (1, 1, False), (1, 1, True), (2, 2, True), (3, 2, False), (3, 3, True), (4, 4, True)]
    left = corpus_pipeline.drop_near_duplicates(spark, docs.filter("text <> ''"), "")
    assert left.columns == docs.columns and sorted((r.doc_id or 0, r.text) for r in left.collect()) == sorted([(1, a), (2, b), (3, c), (0, d)])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 60)] + [(100, 99), (100, 100)], "a long, b long")
    assert {tuple(r) for r in components.components(links).collect()} == {(k, 1) for k in range(2, 61)} | {(100, 99)}


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40, 8))[rng.integers(0, 40, 1500)] + rng.normal(0, 0.3, (1500, 8))
    vectors[:60] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(2000, None), (2050, [0.0] * 8), (2100, [float("nan")] * 8), (2150, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for per_part, least in ((4096, 1.0), (150, 0.9)):
        got = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, sample=1024, per_part=per_part).toPandas()
        hits = 0
        for query in range(0, 1500, 50):
            near = np.round(units @ units[query], 12)
            near[query] = -2
            want = np.lexsort((np.arange(1500), -near))[:5]
            hits += len(set(want) & set(got.vec_id[got.query_id == query]))
        assert hits >= least * 150 and got.query_id.max() < 1500
    assert got[got.query_id == 0].sort_values("rank").vec_id.tolist() == [1, 2, 3, 4, 5]


def test_language_on_unseen_texts(spark):
    kinds = {"aa": ["bada", "dabo", "obad", "gabado"], "bb": ["kiti", "titek", "ekit", "pikite"]}
    rng = random.Random(4)
    rows = [(k, " ".join(rng.choices(kinds[lang], k=12)), lang, None) for k in range(200) for lang in [("aa", "bb")[k % 2]]]
    rows += [(900, None, "aa", None), (901, "12 !", "aa", None), (902, "badabobado", None, None), (903, "tikitekiti", None, None)]
    got = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(got[k].lang_pred == lang and 0.5 < got[k].score <= 1 for k, _, lang, _ in rows[:200])
    assert [got[k].lang_pred for k in range(900, 904)] == ["und", "und", "aa", "bb"]
    assert language.identify_languages(documents(spark, ["a"], None)).first().lang_pred == "und"


def direct_model(texts):
    """Log probability of a word after another, by the textbook formula over all counts at once."""
    follows = Counter(p for t in texts if (w := t.split()) for p in zip(["<", *w], [*w, ">"]))
    alone = Counter(w for _, w in follows)

    def discounts(counts):
        one, two, three, four = (max(1, sum(c == k for c in counts.values())) for k in (1, 2, 3, 4))
        y = one / (one + 2 * two)
        return [0, *(min(max(d, 0.1), k - 0.1) for k, d in enumerate((1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three), 1))]

    low, high, kinds = discounts(alone), discounts(follows), sum(alone.values())
    freed = sum(low[min(n, 3)] for n in alone.values()) / kinds

    def chance(before, word):
        n = alone[word]
        result = (n - low[min(n, 3)]) / kinds + freed / (len(alone) + 1)
        seen = {w: n for (b, w), n in follows.items() if b == before}
        if seen:
            share = sum(high[min(n, 3)] for n in seen.values()) / sum(seen.values())
            n = seen.get(word, 0)
            result = (n - high[min(n, 3)]) / sum(seen.values()) + share * result
        return result

    return chance, [*alone, "unknown"]


@pytest.mark.parametrize("common", [0, 40, 1 << 16])
def test_perplexity_is_that_of_the_direct_model(spark, monkeypatch, common):
    monkeypatch.setattr(quality, "COMMON", common)
    good = made_texts(40)
    chance, words = direct_model(good)
    assert all(math.isclose(sum(chance(before, w) for w in words), 1) for before in ["<", *words[:20]])
    asked = [*good[:5], "never seen words", good[6] + " unseen " + good[7], None, "", "..."]
    got = {r.doc_id: r.perplexity for r in quality.perplexity(documents(spark, asked), *quality.train(documents(spark, good))).collect()}
    assert sorted(got) == list(range(7))
    for k, value in got.items():
        pairs = list(zip(["<", *asked[k].split()], [*asked[k].split(), ">"]))
        assert math.isclose(value, math.exp(-sum(math.log(chance(*p)) for p in pairs) / len(pairs)), rel_tol=1e-9)


def test_quality_keeps_good_texts(spark):
    good = made_texts(80)
    docs = documents(spark, [*good, None, "", "qx zj kv " * 30, "#$%&" * 30])
    got = [r.accepted for r in quality.judge_quality(docs, docs.filter("doc_id < 80").select("doc_id")).orderBy("doc_id").collect()]
    assert sum(got[:80]) >= 78 and got[80:] == [False] * 4


def test_quality_sees_case_and_marks(spark):
    good = made_texts(200)
    junk = [t.upper().replace(" ", "!! ") + "!!" for t in good[:20]] + [t.replace(" ", "*** ") + "%%%" for t in good[20:40]]  # made up for the test
    docs = documents(spark, good + junk)
    got = [r.accepted for r in quality.judge_quality(docs, docs.filter("doc_id < 200").select("doc_id")).orderBy("doc_id").collect()]
    assert sum(got[:200]) >= 196 and sum(got[200:]) <= 4


def test_quality_rejects_toxic_texts(spark):
    texts = made_texts(400)
    for k in range(0, 400, 5):  # an insult made up for the test
        texts[k] += " ZOUNDREL!"
    docs = documents(spark, texts)
    labels = docs.filter("doc_id < 300").selectExpr("doc_id", "1 as quality", "if(doc_id % 5 = 0, 1, 0) as toxic")
    got = quality.judge_quality(docs, quality.trusted_documents(labels), labels=labels).orderBy("doc_id").collect()
    assert not any(r.accepted for r in got[::5]) and sum(r.accepted for r in got if r.doc_id % 5) >= 310


def test_licences(spark):
    mit = licences.KNOWN_TEXTS[0][1]
    texts = ["Copyright (c) 2020 Somebody\n" + mit.upper().replace(",", " ,"), "x\nReleased under the MIT Licence\ny", None, "", "MIT"]
    found = licences.find_licences(documents(spark, texts), spark.createDataFrame(list(licences.KNOWN_TEXTS), "licence string, text string"))
    assert {tuple(r) for r in found.collect()} == {(0, "MIT", True, 1), (1, "MIT", False, 1)}


def test_main_text_of_unseen_layouts():
    words = sorted(set(" ".join(made_texts(60)).split()))
    labeller, rng, wrong, total = main_text.train_labeller(words), random.Random(77), 0, 0
    hasher = main_text.WordHasher(main_text.WHITE_SPACE)
    for _ in range(60):
        page = page_blocks.compose_page(rng, words)
        want = [b.text.replace(page_blocks.FIRST_MAIN, "").strip() for b in page_blocks.text_blocks(page) if page_blocks.FIRST_MAIN in b.text]
        plain = page.replace(page_blocks.FIRST_MAIN, "").replace(page_blocks.FIRST_OTHER, "")
        wrong, total = wrong + (main_text.main_texts(labeller, [plain], hasher)[0] != "\n".join(want)), total + 1
    assert wrong <= 0.2 * total
    assert main_text.main_texts(labeller, [None, "", "<p"], hasher)[:2] == ["", ""]


def test_empty_tables(spark, scratch):
    docs = documents(spark, [])
    ids, items = docs.select("doc_id"), spark.createDataFrame([], "item_id long, text string")
    token_store.write_token_store(docs, f"{scratch}/s", tokens.default_tokenizer(), 2)
    results = [
        token_store.token_digests(spark, f"{scratch}/s"), packing.pack_documents(docs, tokens.default_tokenizer()),
        decontaminate.contamination(docs, items), near_duplicates.near_duplicates(docs), language.identify_languages(docs),
        quality.judge_quality(docs, ids), url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string")),
        main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")),
        neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
        licences.find_licences(docs, spark.createDataFrame([], "licence string, text string"))]
    assert [r.count() for r in results] == [0] * len(results)
    some = documents(spark, ["a text"])
    assert decontaminate.contamination(some, items).first().contaminated is False and quality.judge_quality(some, ids).first().accepted

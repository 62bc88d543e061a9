"""Special tokens in texts, quotes in tags, languages that differ in case, clashing column names, and close signatures."""

from __future__ import annotations

import corpus_pipeline
import numpy as np
import pytest
from tokenizers import Tokenizer

from sheetseries.llm import language, near_duplicates, page_blocks, tokens


def test_special_tokens_as_the_tokenizer_has_them():
    path = tokens.default_tokenizer()
    plain, own = Tokenizer.from_file(path), tokens.TextEncoder(tokens.load_vocabulary(path)[0])
    names = [t.content for t in plain.get_added_tokens_decoder().values()]
    assert names
    for text in [f"one {names[0]} two{names[0]}", names[-1], f" {names[0]}", names[0][:-1], "plain text"]:
        assert own.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_quotes_count_only_as_values():
    pages = {"<p title=don't>It's the first text.</p><p>More.</p>": ["It's the first text.", "More."],
             "<p title='a > b' class = \"c>d\">Text</p>": ["Text"], "<p 'odd>Text</p><p>it's</p>": ["Text", "it's"], "<p a=>Text": ["Text"]}
    for page, texts in pages.items():
        assert [b.text for b in page_blocks.text_blocks(page)] == texts


def test_languages_that_differ_in_case(spark):
    rows = [(k, text, lang) for k in range(40) for text, lang in [("the house", "en"), ("das haus", "EN"), ("la maison", "a.b`c")]]
    docs = spark.createDataFrame([(k, *row[1:]) for k, row in enumerate(rows)], "doc_id long, text string, lang string")
    assert {(r.lang, r.lang_pred) for r in language.identify_languages(docs).collect()} == {(x, x) for x in ("en", "EN", "a.b`c")}


def test_packed_places_keep_what_is_equal():
    signs = np.random.default_rng(1).integers(0, 1 << 63, (3, near_duplicates.PLACES), np.uint64)
    signs[1, ::2] = signs[0, ::2]
    got = near_duplicates.unpack_places([near_duplicates.pack_places(s) for s in signs])
    assert (got == (signs & np.uint64(15))).all()


def test_near_duplicate_stage_with_clashing_names(spark):
    text = " ".join(f"word{k}" for k in range(40))
    rows = [(1, text, "en", "x", "y"), (2, text + " end", "en", "x", "y"), (3, "other words", "en", "x", "y"), (3, "other words", "en", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, key string, row_key string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3]


@pytest.mark.parametrize("similarity", [0.8, 0.85])
def test_index_finds_every_pair_of_close_signatures(similarity):
    most, rng = near_duplicates._most_differences(similarity), np.random.default_rng(7)
    missed = 0
    for _ in range(40_000):
        one, other = rng.integers(0, 1 << 63, (2, near_duplicates.PLACES), np.uint64)
        other = np.where(rng.random(near_duplicates.PLACES) < similarity, one, other)
        shared = (near_duplicates.index_keys(one, most) == near_duplicates.index_keys(other, most)).any()
        assert shared or (one != other).sum() > most
        missed += not shared
    assert missed <= 4


def test_evenly_spread_differences_leave_a_chunk():
    one = np.random.default_rng(2).integers(0, 1 << 63, near_duplicates.PLACES, np.uint64)
    for most in (1, 37, 45, 100):
        other = one.copy()
        other[np.arange(most) * near_duplicates.PLACES // (most + 1)] += np.uint64(1)
        assert (near_duplicates.index_keys(one, most) == near_duplicates.index_keys(other, most)).sum() == 1

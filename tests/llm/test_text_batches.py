"""What tasks hold of the texts they judge: few at a time, and in one Python process each."""

from __future__ import annotations

import pyarrow as pa

from sheetseries.llm import quality, toxicity
from sheetseries.session import small_batches

LIMIT = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_each_text_is_scored_once(spark):
    docs = spark.createDataFrame([(0, "one two"), (1, "three"), (2, None)], "doc_id long, text string")
    word = toxicity.WordHasher(toxicity.SEPARATORS).hashes(b"two").view("int64")
    scored = toxicity.score_texts(docs, pa.table({"word": word, "evidence": [7.5]}))
    assert scored.filter("score > 1")._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [tuple(r) for r in scored.collect()] == [(0, 7.5)]


def test_batches_are_small_only_inside_the_block(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    rows, before = spark.range(0, 2500, 1, 1), spark.conf.get(LIMIT)
    counted = lambda: sorted(r.n for r in rows.mapInArrow(sizes, "n long").collect())
    with small_batches(spark):
        assert counted() == [500, 1000, 1000]
        with small_batches(spark, 5000):
            assert counted() == [500, 1000, 1000]
    assert counted() == [2500] and spark.conf.get(LIMIT) == before


def test_texts_are_counted_and_looked_up_in_small_batches(spark, monkeypatch):
    seen = []
    count, look_up = quality.count_pairs, quality._look_up
    monkeypatch.setattr(quality, "count_pairs", lambda *a: seen.append(spark.conf.get(LIMIT)) or count(*a))
    monkeypatch.setattr(quality, "_look_up", lambda *a: seen.append(spark.conf.get(LIMIT)) or look_up(*a))
    docs = spark.createDataFrame([(k, f"one two {k}", "en") for k in range(8)], "doc_id long, text string, lang string")
    assert quality.judge_quality(docs, docs.select("doc_id")).count() == 8
    assert seen == ["1000"] * (quality.SHARDS + quality.PARTS)


def test_table_of_known_keys_grows_with_the_terms(spark):
    keys = [0, 5, -1, 1 << 62, -(1 << 63)]
    known = quality._known_bits(spark.createDataFrame([(k,) for k in keys], "key long")).words
    assert len(known) == 8  # of five terms
    assert all(known[(k % (1 << 64)) >> 61] >> (k & 63) & 1 for k in keys)
    assert len(quality._known_bits(spark.createDataFrame([], "key long")).words) == 2

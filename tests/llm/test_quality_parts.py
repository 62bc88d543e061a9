"""The quality model shuffles few rows at a time, however large the corpus is."""

from __future__ import annotations

from pyspark.sql import functions as F

from sheetseries.llm import corpus, quality
from sheetseries.session import passing_dir, passing_table


def test_terms_are_joined_without_shuffling_them(spark):
    docs = spark.createDataFrame([(0, "one two three two one"), (1, "two three")], "doc_id long, text string")
    with passing_dir(spark, "pairs") as pairs, passing_dir(spark, "model") as model, passing_table(spark, "model") as table:
        quality.write_pairs(docs, pairs)
        quality.write_model(spark, pairs, model, table)
        terms = spark.table(table)
        joined = spark.range(10).withColumnRenamed("id", "key").join(terms.hint("merge"), "key", "left")
        assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
        assert terms.count() == spark.read.parquet(model).count() > 0
    assert not spark.catalog.tableExists(table)


def test_texts_of_all_parts_are_found(spark):
    docs = spark.createDataFrame([(k // 2, f"text {k}") for k in range(80)] + [(None, "no id")], "doc_id long, text string")
    parts = [docs.filter(corpus.in_part(part)).count() for part in range(corpus.PARTS)]
    assert max(parts) < 60 and sum(parts) == 81
    chosen = spark.range(0, 60, 3).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("toxic"))
    with corpus.texts_of(docs, chosen) as texts:
        got = sorted((r.text, r.toxic) for r in texts.collect())
    assert got == sorted((f"text {k}", k // 2 % 2) for k in range(80) if k // 2 % 3 == 0)

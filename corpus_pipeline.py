"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes ``(spark, docs, tables_folder)`` and works on all documents that the one before it
kept.  All but the last return the columns of ``documents``, whatever those are; the last returns the
place of every token piece.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetseries.llm.corpus import read_corpus, row_key
from sheetseries.llm.decontaminate import mark_passages
from sheetseries.llm.language import identify_languages
from sheetseries.llm.near_duplicates import group_rows
from sheetseries.llm.packing import pack_documents
from sheetseries.llm.quality import judge_quality, trusted_documents
from sheetseries.llm.tokens import default_tokenizer
from sheetseries.session import prepare, run_dir, saved


def _carried(docs: DataFrame) -> DataFrame:
    """The columns that operators need, with the whole row beside them, so that no column name can clash."""
    return docs.select("doc_id", "text", "lang", F.struct("*").alias("row"))


def _without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """``docs`` but for the row keys in ``dropped``, which become a table first, so that Spark knows how few they are."""
    path = run_dir(docs.sparkSession, name)
    dropped.select(F.col("row_key").alias("key")).distinct().write.parquet(path)
    keys = docs.sparkSession.read.parquet(path)
    return docs.join(keys, row_key() == keys["key"], "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that a model of good documents predicts badly, toxic and empty ones."""
    labels = read_corpus(spark, tables, "labels")
    # Judged by row key, so that documents without an id, or with that of another, are judged by their own text.
    keyed = docs.select(row_key().alias("doc_id"), "text", "lang")
    labels = docs.select("doc_id", row_key()).join(labels, "doc_id").select(F.col("row_key").alias("doc_id"), "quality", "toxic")
    labels = saved(labels, "labels")  # read several times; making it reads all texts
    judged = judge_quality(keyed, trusted_documents(labels), labels=labels)
    return _without(docs, judged.filter("not accepted").withColumnRenamed("doc_id", "row_key"), "rejected")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without letters, and those where no language explains half of an average word."""
    return identify_languages(_carried(docs)).filter("lang_pred <> 'und' and score >= 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group whose runs of five words agree to 80 %."""
    path = run_dir(spark, "groups")
    group_rows(docs).groupBy("row_key").agg(F.max("kept").alias("kept"), F.count("*").alias("n")).filter("not kept or n > 1").write.parquet(path)
    groups = spark.read.parquet(path)
    once = _without(docs, groups, "copies")
    repeated = groups.filter("kept").select(F.col("row_key").alias("key"))
    if repeated.isEmpty():
        return once
    # Rows that repeat both id and text share their key, so one of them is taken.
    rows = docs.join(repeated, row_key() == repeated["key"], "left_semi").groupBy(row_key()).agg(F.first(F.struct("*")).alias("row"))
    return once.unionByName(rows.select("row.*"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    return mark_passages(_carried(docs), read_corpus(spark, tables, "benchmark")).filter("overlap.n_hit = 0").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Give every token piece its place in sequences of 2048 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs, path = read_corpus(prepare(spark), tables, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs

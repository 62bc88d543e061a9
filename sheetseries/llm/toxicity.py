"""Find toxic documents by words that are far more frequent in documents labelled toxic than in others.

A few such words hardly change how well a model of whole texts predicts a document, so they are
looked for on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir, small_batches
from .corpus import WordHasher, texts_of

#: Words are runs of letters and digits, and of all characters beyond ASCII; A-Z count as a-z.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
#: A typical word is so many times likelier in toxic documents; chance alone makes one in e**EVIDENCE words look so.
TIMES, EVIDENCE = 10, 6


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts (text, toxic) each word is."""
    hasher, held, size = WordHasher(SEPARATORS), ([], []), 0

    def counts() -> pa.RecordBatch:
        words, at = np.unique(np.concatenate([*held[0], *held[1]]), return_inverse=True)
        toxic = sum(map(len, held[1]))
        others = np.bincount(at[: len(at) - toxic], minlength=len(words))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (words.view(np.int64), np.bincount(at, minlength=len(words)) - others, others)],
                                          ["word", "toxic", "others"])

    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            words = np.unique(hasher.hashes((text.as_py() or "").encode("utf-8", "replace")))
            held[toxic].append(words)
            size += len(words)
            if size > 250_000:
                yield counts()
                held, size = ([], []), 0
    if size:
        yield counts()


def typical_words(texts: DataFrame) -> DataFrame:
    """Words of ``texts`` (text, toxic) that are typical of toxic documents, by hash, with the evidence for each: (word, evidence).

    The evidence is the log likelihood ratio of a word's share in toxic documents against that of any word.
    """
    n = texts.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("others")).first()
    if not n.toxic or not n.others:
        return texts.sparkSession.createDataFrame([], "word long, evidence double")
    share = n.toxic / (n.toxic + n.others)
    own = F.col("toxic") / (F.col("toxic") + F.col("others"))
    evidence = F.col("toxic") * F.log(own / share) + F.when(F.col("others") > 0, F.col("others") * F.log((1 - own) / (1 - share))).otherwise(0.0)
    return (texts.select("text", "toxic").mapInArrow(_count_words, "word long, toxic long, others long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("others").alias("others"))
            .filter((F.col("toxic") > 1) & (F.col("toxic") * n.others > TIMES * F.col("others") * n.toxic))
            .select("word", evidence.alias("evidence")).filter(F.col("evidence") > EVIDENCE))


def toxic_documents(docs: DataFrame, labels: DataFrame, quantile: float = 0.998) -> DataFrame:
    """The ids of those ``docs`` (doc_id, text) that hold more typical words of toxic texts than others do: (doc_id).

    ``labels`` (doc_id, toxic: 0 or 1) says which documents are toxic; those without a value are ignored.  The words
    come from three quarters of them.  A document counts as toxic if the evidence of its distinct words adds up to more
    than ``quantile`` of the other quarter's harmless documents reach.  The typical words go to every task: they are
    few, as a language has few words that only toxic texts use.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "toxicity")
    labels = (labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
              .withColumn("shown", F.pmod(F.xxhash64("doc_id"), F.lit(4)) > 0))
    with texts_of(docs, labels.filter("shown").drop("shown")) as texts, small_batches(spark):
        typical = typical_words(texts).orderBy("word").toArrow()
    with small_batches(spark):
        score_texts(docs, typical).groupBy("doc_id").agg(F.max("score").alias("score")).write.parquet(path)
    scores = spark.read.parquet(path)
    harmless = docs.select("doc_id").join(labels.filter("not shown and not toxic"), "doc_id", "left_semi").join(scores, "doc_id", "left")
    limit = harmless.agg(F.percentile_approx(F.coalesce("score", F.lit(0.0)), quantile, 100_000)).first()[0] or 0.0
    return scores.filter(F.col("score") > limit).select("doc_id")


def score_texts(docs: DataFrame, typical: pa.Table) -> DataFrame:
    """The evidence of the distinct ``typical`` words (word, evidence; by word) in those ``docs`` that hold any: (doc_id, score)."""
    words, evidence = typical["word"].to_numpy(), typical["evidence"].to_numpy()

    def score(texts: pa.Array) -> pa.Array:
        hasher, sums = WordHasher(SEPARATORS), np.zeros(len(texts))
        for k, text in enumerate(texts if len(words) else ()):
            own = hasher.hashes((text.as_py() or "").encode("utf-8", "replace")).view(np.int64)
            at = np.minimum(np.searchsorted(words, own), len(words) - 1)
            sums[k] = evidence[np.unique(at[words[at] == own])].sum()
        return pa.array(sums)

    scored = F.arrow_udf(score, "double").asNondeterministic()  # so that the filter does not run it a second time, in more processes
    return docs.select("doc_id", scored("text").alias("score")).filter("score > 0")

"""Judge documents by how well a language model of trusted text predicts them.

The model predicts each word from the one before it: an interpolated Kneser-Ney model with three
discounts, whose counts stay in Spark tables at every step.  The log probability of a text is a sum
with one term for each of its words and word pairs, so the finished model is a table of terms by
hash, and a join with the words and pairs of all documents gives every document's perplexity.

Words and pairs are counted shard by shard, and documents looked up part by part, so that only one
shard's or part's rows fill shuffle files at a time.  The terms lie in buckets by their hash, so no part
shuffles them again.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import passing_dir, passing_table, prepare, run_dir, small_batches
from .corpus import PARTS, WordHasher, in_part, read_corpus, texts_of
from .toxicity import toxic_documents

#: Words are runs of letters and digits, and of all characters beyond ASCII.  Runs of ASCII marks count as words too, and case
#: is kept, as junk may differ from good text in just these.
SEPARATORS = bytes([*range(33), 127])
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_LETTER = re.compile(rb"[0-9A-Za-z\x80-\xff]")
#: The terms of the most common words and pairs, so many at most, go to every task, so that no join meets a hot key.
COMMON = 1 << 20
#: Words and pairs are dealt into so many shards by their hash when they are counted.
SHARDS = 3
START, END = np.uint64(1), np.uint64(2)


def quality_hasher() -> WordHasher:
    return WordHasher(SEPARATORS, MARKS, keep_case=True)


def word_sequence(hasher: WordHasher, text: str | None) -> np.ndarray:
    """Hashes of the words between a start and an end mark; null and texts of nothing but marks have no words."""
    raw = (text or "").encode("utf-8", "replace")
    return np.concatenate([[START], hasher.hashes(raw if _LETTER.search(raw) else b""), [END]])


def pair_keys(words: np.ndarray) -> np.ndarray:
    """A hash for each word and the one after it."""
    return (words[:-1] << np.uint64(23) | words[:-1] >> np.uint64(41)) ^ words[1:]


#: The same hash in SQL.
PAIR_KEY = "(shiftleft(before, 23) | shiftrightunsigned(before, 41)) ^ word"


def count_pairs(docs: DataFrame, shard: int) -> DataFrame:
    """How often each word follows another in all texts: (before, word, n), for the words ``before`` of one shard.

    ``ones``, ``twos`` and ``more`` say how many words follow the first one once, twice and more often, ``all`` how
    often any does.  Each task counts its pairs before they are dealt out by their first word.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = quality_hasher(), [], 0

        def added() -> pa.RecordBatch:
            before, word = np.concatenate([w[:-1] for w in held]), np.concatenate([w[1:] for w in held])
            own = before.view(np.int64) % SHARDS == shard
            before, word = before[own], word[own]
            _, first, n = np.unique(np.concatenate([pair_keys(w) for w in held])[own], return_index=True, return_counts=True)
            columns = [before[first].view(np.int64), word[first].view(np.int64), n]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["before", "word", "n"])

        for batch in batches:
            for text in batch.column(0):
                words = word_sequence(hasher, text.as_py())
                if len(words) > 2:
                    held.append(words)
                    size += len(words)
                if size > 250_000:
                    yield added()
                    held, size = [], 0
        if held:
            yield added()

    counted = (docs.select("text").mapInArrow(count, "before long, word long, n long").repartition("before")
               .groupBy("before", "word").agg(F.sum("n").alias("n")))
    same, n = Window.partitionBy("before"), F.col("n")
    return counted.select("*", F.count_if(n == 1).over(same).alias("ones"), F.count_if(n == 2).over(same).alias("twos"),
                          F.count_if(n > 2).over(same).alias("more"), F.sum("n").over(same).alias("all"))


def _discounts(counts: DataFrame) -> list[float]:
    """What entries seen once, twice and more often give up, from how many there are of each count up to four."""
    one, two, three, four = (max(1, x) for x in counts.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first())
    ratio = one / (one + 2 * two)
    raw = (1 - 2 * ratio * two / one, 2 - 3 * ratio * three / two, 3 - 4 * ratio * four / three)
    return [min(max(d, 0.1), k - 0.1) for k, d in enumerate(raw, 1)]  # so that every chance stays above 0


def _discount(off: list[float]) -> Column:
    return F.when(F.col("n") == 1, off[0]).when(F.col("n") == 2, off[1]).otherwise(off[2])


def train(docs: DataFrame) -> tuple[DataFrame, float]:
    """The model of all texts in ``docs``, kept in a table of its own: its terms, and the log probability of an unknown word.

    A text's log probability is that of as many unknown words as it has, its end counted as one, plus the
    terms (key, term, n) of all its words, pairs and marks that have one.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "word-model")
    with passing_dir(spark, "word-pairs") as pairs, passing_table(spark, "word_model") as table:
        write_pairs(docs, pairs)
        unknown = write_model(spark, pairs, path, table)
    return spark.read.parquet(path), unknown


def write_pairs(docs: DataFrame, path: str) -> None:
    """Write the counts of all word pairs in ``docs`` to ``path``."""
    with small_batches(docs.sparkSession):
        for shard in range(SHARDS):
            count_pairs(docs, shard).write.mode("append").parquet(path)


def write_model(spark: SparkSession, counted: str, path: str, table: str) -> float:
    """Write the terms of the model of the pairs in ``counted`` to ``path``; returns the log probability of an unknown word.

    They lie in as many buckets by key as a shuffle has partitions, so joins by key read ``table`` without a shuffle.
    """
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def add(terms: DataFrame) -> None:
        terms.repartition(buckets, "key").write.mode("append").option("path", path).bucketBy(buckets, "key").saveAsTable(table)

    with passing_dir(spark, "word-counts") as passing:
        pairs = spark.read.parquet(counted)
        # The different words seen before each.
        pairs.groupBy("word").agg(F.count("*").alias("n")).write.parquet(f"{passing}/words")
        words = spark.read.parquet(f"{passing}/words")
        off, less = _discounts(pairs), _discount(_discounts(words))
        freed_before = off[0] * F.col("ones") + off[1] * F.col("twos") + off[2] * F.col("more")
        total, freed, known = words.agg(F.sum("n"), F.sum(less), F.count("*")).first()
        if not known:
            add(spark.createDataFrame([], "key long, term double, n long"))
            return 0.0
        unknown = freed / total / (known + 1)
        alone = words.select("word", ((F.col("n") - less) / total + unknown).alias("alone"))
        contexts = pairs.groupBy("before").agg(F.first("all").alias("n"), F.first(freed_before / F.col("all")).alias("share"))
        # A word has what it adds as itself and, as the one before another, the share left to words not seen after it.
        single = alone.join(contexts, F.col("word") == F.col("before"), "full").select(
            F.coalesce("word", "before").alias("key"),
            (F.coalesce(F.log(F.col("alone") / unknown), F.lit(0.0)) + F.coalesce(F.log("share"), F.lit(0.0))).alias("term"),
            F.coalesce("n", F.lit(0)).alias("n"))
        gain = pairs.select(F.expr(PAIR_KEY).alias("key"), "word", "n", ((F.col("n") - _discount(off)) / freed_before).alias("gain"))
        add(single)
        for shard in range(SHARDS):
            own = F.pmod("word", F.lit(SHARDS)) == shard
            add(gain.filter(own).join(alone.filter(own), "word").select("key", F.log1p(F.col("gain") / F.col("alone")).alias("term"), "n"))
    return math.log(unknown)


class Bits:
    """An array of mostly zero bits, which travels compressed."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words

    def __getstate__(self) -> bytes:
        return zlib.compress(self.words.tobytes(), 1)

    def __setstate__(self, state: bytes) -> None:
        self.words = np.frombuffer(zlib.decompress(state), np.int64)


def _known_bits(terms: DataFrame) -> Bits:
    """A bit for the first and the last 6 bits of each key that has a term: what has no bit has no term.

    As many first bits count, up to 22, as leave most bits zero, so that few terms take little memory in each task.
    """
    first = min(22, max(1, terms.count().bit_length()))
    with passing_dir(terms.sparkSession, "known-bits") as path:  # written first, as only then the shuffle files go at once
        (terms.groupBy(F.shiftrightunsigned("key", 64 - first).cast("int").alias("slot"))
         .agg(F.expr("bit_or(shiftleft(1L, cast(key & 63 as int)))").alias("bits")).write.parquet(path))
        rows = terms.sparkSession.read.parquet(path).toArrow()
    known = np.zeros(1 << first, np.int64)
    known[rows["slot"].to_numpy()] = rows["bits"].to_numpy()
    return Bits(known)


def _most_of_rare(terms: DataFrame) -> int:
    """The smallest count that at most ``COMMON`` terms exceed."""
    above = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    counts = terms.groupBy("n").agg(F.count("*").alias("terms"))  # a row for each different count: few
    return counts.select("n", F.coalesce(F.sum("terms").over(above), F.lit(0)).alias("above")).filter(F.col("above") <= COMMON).agg(F.min("n")).first()[0] or 0


def perplexity(docs: DataFrame, terms: DataFrame, unknown: float) -> DataFrame:
    """The perplexity of every document (doc_id, text) that has words: (doc_id, words, perplexity).

    Each task adds up the common terms itself, and leaves out most words and pairs without a term, as they
    add nothing.  The others are joined with the terms by hash.  Rows with the same doc_id count as one text.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "log-probabilities")
    least = _most_of_rare(terms)
    common = terms.filter(F.col("n") > least).select("key", "term").toArrow().sort_by("key")
    # Broadcast, so that a Python process holds them once for all its tasks.
    shared = spark.sparkContext.broadcast((common["key"].to_numpy(), common["term"].to_numpy(), _known_bits(terms)))
    asked = docs.filter("doc_id is not null").select("doc_id", "text")
    rare = terms.filter(F.col("n") <= least).select("key", "term")
    with small_batches(spark):
        for part in range(PARTS):
            looked = asked.filter(in_part(part)).mapInArrow(_look_up(shared), "doc_id long, key long, n long, words long, sum double")
            (looked.join(rare, "key", "left").filter("words > 0 or sum <> 0 or term is not null").groupBy("doc_id")
             .agg(F.sum("words").alias("words"), F.sum(F.col("sum") + F.col("n") * F.coalesce("term", F.lit(0.0))).alias("sum"))
             .write.mode("append").parquet(path))
    shared.destroy()
    return spark.read.parquet(path).select("doc_id", "words", F.exp(-(F.col("sum") / F.col("words") + unknown)).alias("perplexity"))


def _look_up(shared: Broadcast):
    """For each document its words and pairs that may have a rare term, and the sum of the common ones."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = quality_hasher(), [], 0
        common_keys, common_terms, bits = shared.value
        known = bits.words
        unused = np.uint64(65 - len(known).bit_length())  # all but the first bits, which find the place

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], ["doc_id", "key", "n", "words", "sum"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = word_sequence(hasher, text.as_py())
                if len(words) == 2:
                    continue
                keys = np.concatenate([words, pair_keys(words)]).view(np.int64)
                keys, n = np.unique(keys, return_counts=True)
                at = np.searchsorted(common_keys, keys, "right") - 1  # -1 is the last one, which is larger
                found = common_keys[at] == keys if len(common_keys) else np.zeros(len(keys), np.bool_)
                rest = ~found & (known[keys.view(np.uint64) >> unused] >> (keys & 63) & 1 > 0)
                count = int(rest.sum()) + 1  # the first row has the sum so far, under a key that spreads such rows
                spread = (words[1] ^ words[-2]).view(np.int64) ^ np.int64(doc_id)
                own = np.zeros(count)
                own[0] = (common_terms[at[found]] * n[found]).sum()
                length = np.zeros(count, np.int64)
                length[0] = len(words) - 1
                held.append((np.full(count, doc_id, np.int64), np.append(spread, keys[rest]), np.append(0, n[rest]), length, own))
                size += count
                if size > 100_000:
                    yield rows()
                    held, size = [], 0
        if held:
            yield rows()

    return look_up


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.998, slack: float = 1.1, least: int = 50,
                  labels: DataFrame | None = None) -> DataFrame:
    """Judge ``docs`` (doc_id, text, lang) by a model of those in ``trusted_ids`` (doc_id).

    Gives doc_id, lang, perplexity, threshold and accepted for every row; other columns are ignored.  The
    model learns from three quarters of the trusted documents.  The others show what good text it
    has not seen looks like: a threshold is ``slack`` times the perplexity that ``quantile`` of them stay under.
    Each language has one for texts of 1 to 9 words, of 10 to 99 and so on, as short texts vary more; those with
    fewer than ``least`` documents to go by take the highest of all.  Null is a language of its own.
    Documents up to the threshold are accepted.  Texts without words, and rows without a doc_id, have no
    perplexity and are not accepted.  Without any trusted document all other texts are.  Rows with the
    same doc_id are judged as one text.  The number of languages must be small.

    With ``labels`` (doc_id, toxic), documents that are toxic by their words are not accepted either.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "perplexity")
    trusted = trusted_ids.select("doc_id").distinct().withColumn("shown", F.pmod(F.xxhash64("doc_id"), F.lit(4)) > 0)
    with passing_dir(spark, "word-model") as model, passing_table(spark, "word_model") as table:
        with passing_dir(spark, "word-pairs") as pairs:
            with texts_of(docs, trusted.filter("shown")) as texts:
                write_pairs(texts, pairs)
            unknown = write_model(spark, pairs, model, table)
        perplexity(docs, spark.table(table), unknown).write.parquet(path)
    judged = (docs.select("doc_id", "lang").join(spark.read.parquet(path), "doc_id", "left")
              .withColumn("digits", F.length(F.col("words").cast("string"))))
    limits = (judged.join(trusted.filter("not shown"), "doc_id", "left_semi").filter("perplexity is not null").groupBy("lang", "digits")
              .agg(F.count("*").alias("n"), (slack * F.percentile_approx("perplexity", quantile)).alias("threshold")).collect())
    threshold = F.lit(max((r.threshold for r in limits), default=float("inf")))
    for row in limits:
        if row.n >= least:
            like = F.col("lang").eqNullSafe(F.lit(row.lang)) & (F.col("digits") == row.digits)
            threshold = F.when(like, row.threshold).otherwise(threshold)
    judged = judged.withColumn("threshold", threshold).withColumn(
        "accepted", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False))).drop("words", "digits")
    if labels is None:
        return judged
    toxic = toxic_documents(docs, labels).withColumn("toxic", F.lit(True))
    return judged.join(toxic, "doc_id", "left").withColumn("accepted", F.col("accepted") & F.col("toxic").isNull()).drop("toxic")


def trusted_documents(labels: DataFrame) -> DataFrame:
    """The ids of documents that people found good and not toxic."""
    return labels.filter("quality = 1 and toxic = 0").select("doc_id")


def run_judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by a model of the documents that were labelled good, and by the words of those labelled toxic."""
    docs = read_corpus(prepare(spark), root, "documents").select("doc_id", "lang", "text")
    labels = read_corpus(spark, root, "labels")
    return judge_quality(docs, trusted_documents(labels), labels=labels)

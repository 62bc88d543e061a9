"""Find documents whose word sequences largely agree.

A text becomes the set of its runs of words, and the set a signature: for each of many hash
functions, the low bits of the smallest value in the set.  Two sets differ in about as many places of
the signature as their similarity says.  An index finds all pairs that differ in few places: the
signature is split into one chunk more than places may differ, so at least one chunk agrees in full,
and each chunk is looked up.  Pairs whose signatures are close are then compared on their full sets, where those sets meet, and only links are passed on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import passing_dir, prepare, run_dir
from .components import components
from .corpus import WordHasher, mixed, read_corpus, row_key, shingles

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
PLACES = 128
#: Documents with the same key are compared in blocks of so many.
BLOCK = 1024
_FACTORS = mixed(np.arange(1, PLACES + 1, dtype=np.uint64)) | np.uint64(1)


def _most_differences(similarity: float) -> int:
    """Differing places that a pair of the given similarity stays under but for a few in 100,000 times."""
    return math.ceil(PLACES * (1 - similarity) + 4.2 * math.sqrt(PLACES * similarity * (1 - similarity)))


def signature(values: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash function, scrambled."""
    least = np.full(PLACES, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(values), 512):
        least = np.minimum(least, (_FACTORS[:, None] * values[None, k : k + 512]).min(1))
    return mixed(least)


def pack_places(sign: np.ndarray) -> bytes:
    """Four bits of each place.  Equal places stay equal, and unequal ones look equal once in 16 times."""
    low = (sign & np.uint64(15)).astype(np.uint8)
    return (low[0::2] | low[1::2] << 4).tobytes()


def unpack_places(packed: list[bytes]) -> np.ndarray:
    """A row of places for each signature."""
    both = np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), PLACES // 2)
    return np.stack([both & 15, both >> 4], 2).reshape(len(packed), PLACES)


def index_keys(sign: np.ndarray, most: int) -> np.ndarray:
    """A key for each of ``most`` + 1 chunks: signatures that differ in no more than ``most`` places share one at least."""
    starts = np.arange(most + 1) * PLACES // (most + 1)
    return mixed(np.add.reduceat(sign * _FACTORS, starts) ^ _FACTORS[starts])


def _sign(words: int, most: int):
    """A column function from a text to its set's size, digest, index keys and signature."""
    kind = pa.struct([("n", pa.int64()), ("digest", pa.binary()), ("keys", pa.list_(pa.int64())), ("sign", pa.binary())])

    def sign(texts: pa.Array) -> pa.Array:
        hasher, rows = WordHasher(WHITE_SPACE), []
        for text in texts:
            values = shingles(hasher.hashes(text.as_buffer().to_pybytes() if text.is_valid else b""), words)
            if len(values):
                places = signature(values)
                digest = np.array([np.bitwise_xor.reduce(mixed(values)), np.add.reduce(mixed(values ^ _FACTORS[0]))]).tobytes()
                rows.append((len(values), digest, index_keys(places, most).view(np.int64), pack_places(places)))
            else:
                rows.append((0, None, None, None))
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)] if rows else
                                          [pa.array([], f.type) for f in kind], fields=list(kind))

    return F.arrow_udf(sign, "struct<n: long, digest: binary, keys: array<long>, sign: binary>").asNondeterministic()


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows with the same key, of batches that are sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and last != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            if end > start:
                held.append(batch.slice(start, end - start))
                last = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def _close_pairs(most: int):
    """For documents that share a key: each one's later partners with a close signature.

    Documents may share several keys; a pair counts only at the first that it shares.
    """

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, "cell"):
            n = len(group)
            ids, block, at = group["node"].to_numpy(), group["block"].to_numpy(), group["at"][0].as_py()
            whole = group["whole"][0].as_py()
            sign = unpack_places(group["sign"].to_pylist())
            keys = np.array(group["keys"].to_pylist(), np.int64)
            partners, partnered = [[] for _ in range(n)], np.zeros(n, np.bool_)
            for k in range(n - 1):
                near = k + 1 + np.flatnonzero(np.count_nonzero(sign[k + 1 :] != sign[k], axis=1) <= most)
                if not whole:
                    near = near[block[near] != block[k]]
                near = near[(keys[near] == keys[k]).argmax(1) == at]
                if len(near):
                    partners[k] = ids[near]
                    partnered[near] = partnered[k] = True
            some = np.flatnonzero(partnered)
            if len(some):
                yield pa.RecordBatch.from_arrays(
                    [group["cell"].combine_chunks().take(pa.array(some)), pa.array(ids[some]), pa.array([partners[k] for k in some], pa.list_(pa.int64()))],
                    ["cell", "node", "partners"])

    return close


def _confirm(percent: int):
    """Compare the pairs of each cell on their full sets; give a link to the cell's first member for each that is connected."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, "cell"):
            ids = group["node"].to_pylist()
            number = {doc: k for k, doc in enumerate(ids)}
            sets = [np.frombuffer(v, np.uint64) for v in group["values"].to_pylist()]
            root = list(range(len(ids)))

            def top(k: int) -> int:
                while root[k] != k:
                    root[k] = root[root[k]]
                    k = root[k]
                return k

            for k, partners in enumerate(group["partners"].to_pylist()):
                for other in map(number.__getitem__, partners):
                    a, b = top(k), top(other)
                    small, large = sorted((len(sets[k]), len(sets[other])))
                    if a != b and 100 * small >= percent * large:
                        both = len(np.intersect1d(sets[k], sets[other], assume_unique=True))
                        if 100 * both >= percent * (small + large - both):
                            root[b] = a
            links = [(ids[top(k)], ids[k]) for k in range(len(ids)) if top(k) != k]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["a", "b"])

    return confirm


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text): doc_id, n_shingles, component_id and kept, one row per document.

    Words are runs without white space, A-Z counting as a-z.  A document's set has its distinct runs of
    ``words`` words; a shorter text is one run; null, empty and blank texts have an empty set and are linked
    with nothing.  Two documents are linked if ``percent`` of the union of their sets is common to both.
    ``component_id`` is the smallest doc_id that links lead to, and only one row with it is kept.  Each row is a
    document of its own: of rows that repeat a doc_id and text one is kept at most, and different texts under one
    doc_id are judged apart.  Rows without a doc_id come last.  Other columns are ignored.

    Equal sets are one class from the start.  Documents that share an index key are compared in blocks, so a
    very common key is the work of many tasks, and each task passes on at most one link a document.
    """
    return group_rows(docs, words, percent).drop("row_key")


def group_rows(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """As ``near_duplicates``, with the ``row_key`` of each row's doc_id and text."""
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "near-duplicates")
    most = _most_differences(percent / 100)
    (docs.select("doc_id", row_key(), _sign(words, most)(F.col("text").cast("binary")).alias("s"))
     .select(F.monotonically_increasing_id().alias("row"), "doc_id", "row_key", "s.*").write.parquet(f"{path}/signatures"))
    signed = spark.read.parquet(f"{path}/signatures")
    # One row stands for all with an equal set.  The classes are numbered in the order of these rows' ids.
    (signed.filter("n > 0").groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "row_key")).alias("f"))
     .select("digest", "f.*").orderBy("no_id", "doc_id", "row").withColumn("node", F.monotonically_increasing_id())
     .select("node", "digest", F.col("doc_id").alias("first"), F.col("row").alias("first_row"), F.col("row_key").alias("first_key"))
     .write.parquet(f"{path}/classes"))
    classes = spark.read.parquet(f"{path}/classes")
    distinct = signed.select("row", "keys", "sign").join(classes.select("node", F.col("first_row").alias("row")), "row").drop("row")

    shared = (distinct.select("node", F.posexplode("keys").alias("at", "key"))
              .withColumn("many", F.count("*").over(Window.partitionBy("key"))).filter("many > 1"))
    blocks = F.ceil(F.col("many") / BLOCK).cast("int")
    cells = (shared.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("node", "at", "block", (F.col("block") == F.col("other")).alias("whole"),
                     F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("cell")))
    with passing_dir(spark, "close-pairs") as passing:
        (cells.join(distinct, "node").repartition("cell").sortWithinPartitions("cell")
         .mapInArrow(_close_pairs(most), "cell long, node long, partners array<long>")
         .write.parquet(f"{passing}/close"))
        close = spark.read.parquet(f"{passing}/close")

        # As a table, Spark knows how small it is.
        (classes.join(close.select("node").distinct(), "node", "left_semi").select("node", "first", F.col("first_key").alias("row_key"))
         .write.parquet(f"{passing}/compared"))
        compared = spark.read.parquet(f"{passing}/compared")
        compared.select(F.coalesce("first", "row_key").alias("id")).distinct().write.parquet(f"{passing}/ids")

        def values(texts: pa.Array) -> pa.Array:
            hasher = WordHasher(WHITE_SPACE)
            return pa.array([shingles(hasher.hashes(t.as_buffer().to_pybytes()), words).tobytes() for t in texts], pa.binary())

        # Ids take less room than row keys, so most texts are left out by id.  A repeated row has its text read once.
        texts = (docs.filter("text is not null").select("doc_id", row_key(), "text")
                 .join(spark.read.parquet(f"{passing}/ids"), F.coalesce("doc_id", "row_key") == F.col("id"), "left_semi")
                 .select("row_key", "text").join(compared.select("node", "row_key"), "row_key"))
        if not signed.join(compared, "row_key", "left_semi").groupBy("row_key").count().filter("count > 1").isEmpty():
            texts = texts.groupBy("node").agg(F.first("text").alias("text"))
        sets = texts.select("node", F.arrow_udf(values, "binary")(F.col("text").cast("binary")).alias("values"))
        links = (close.join(sets, "node").repartition("cell").sortWithinPartitions("cell")
                 .mapInArrow(_confirm(percent), "a long, b long"))
        joined = components(links)
    tops = classes.select(F.col("node").alias("component"), F.col("first").alias("top"), F.col("first_row").alias("top_row"))
    joined = joined.join(tops, "component").select("node", "top", "top_row")
    owners = classes.join(joined, "node", "left").select(
        "digest", F.when(F.col("top_row").isNull(), F.col("first")).otherwise(F.col("top")).alias("component_id"),
        F.coalesce("top_row", "first_row").alias("kept_row"))
    return signed.select("row", "doc_id", "row_key", "n", "digest").join(owners, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce(F.col("row") == F.col("kept_row"), F.lit(True)).alias("kept"), "row_key")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose runs of three words agree to 85 %; those that give their group its number are kept."""
    grouped = near_duplicates(read_corpus(prepare(spark), root, "documents"), words=3, percent=85)
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))

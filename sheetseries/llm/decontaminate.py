"""Find benchmark passages in documents.

A passage is a window of words of a benchmark item.  A document that holds it holds its rarest word
too, so only places with such a word are looked at: the word's place in the window says where the
window would start, which must leave room for all of it, and then every word is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare
from .corpus import WordHasher, read_corpus

#: Words are runs of letters, digits and non-ASCII characters.
SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_TABLE_BITS = 22


def _marked(words: np.ndarray) -> np.ndarray:
    """A table that says for a word hash's low bits whether one of ``words`` has them."""
    table = np.zeros(1 << _TABLE_BITS, np.bool_)
    table[words & np.uint64((1 << _TABLE_BITS) - 1)] = True
    return table


def _places(words: np.ndarray, table: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``words`` has one of the sorted ``among``, and which."""
    at = np.flatnonzero(table[words & np.uint64((1 << _TABLE_BITS) - 1)])
    which = np.minimum(np.searchsorted(among, words[at]), len(among) - 1)
    same = among[which] == words[at]
    return at[same], which[same]


class PassageIndex:
    """The distinct windows of some benchmark items, found by their rarest word."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], size: int, known: np.ndarray, counts: np.ndarray) -> None:
        self.size = size
        windows: dict[bytes, tuple[np.ndarray, set[str]]] = {}
        for item_id, words in items:
            for start in range(max(1, len(words) - size + 1) if len(words) else 0):
                window = words[start : start + size]
                owners = windows.setdefault(window.tobytes(), (window, set()))[1]
                if item_id is not None:
                    owners.add(item_id)
        self.owners = [sorted(o) for _, o in windows.values()]
        self.length = np.array([len(w) for w, _ in windows.values()], np.int64)
        self.words = np.zeros((len(windows), size), np.uint64)
        rare, place = np.zeros(len(windows), np.uint64), np.zeros(len(windows), np.int64)
        for k, (window, _) in enumerate(windows.values()):
            self.words[k, : len(window)] = window
            place[k] = np.lexsort((window, counts[np.searchsorted(known, window)]))[0]
            rare[k] = window[place[k]]
        self.by_word = np.argsort(rare, kind="stable")
        self.place = place
        self.rare, self.first, self.many = np.unique(rare[self.by_word], return_index=True, return_counts=True)
        self.table = _marked(self.rare)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and numbers of all windows that occur in ``words``."""
        if not len(self.rare):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, which = _places(words, self.table, self.rare)
        many = self.many[which]
        nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        window = self.by_word[np.repeat(self.first[which], many) + nth]
        start = np.repeat(at, many) - self.place[window]
        fits = (start >= 0) & (start + self.length[window] <= len(words))
        start, window = start[fits], window[fits]
        for k in range(self.size):
            same = (k >= self.length[window]) | (words[np.minimum(start + k, len(words) - 1)] == self.words[window, k])
            start, window = start[same], window[same]
        return start, window


def count_words(docs: DataFrame, known: np.ndarray) -> np.ndarray:
    """How often each of the sorted ``known`` word hashes occurs in all documents."""
    table = _marked(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = WordHasher(SEPARATORS), np.zeros(len(known), np.int64)
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    total += np.bincount(_places(hasher.hashes(text.as_buffer().to_pybytes()), table, known)[1], minlength=len(known))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["word", "n"])

    counts = np.zeros(len(known), np.int64)
    for row in docs.select(F.col("text").cast("binary")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row.word] = row.n
    return counts


def mark_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10, slice_chars: int = 4_000_000) -> DataFrame:
    """Add a column ``overlap`` to ``docs``: n_words, n_hit and the item_ids found.

    A window is ``size`` words of an item in a row, or the whole item if it has fewer words.  A word
    inside any occurrence of a window is hit.  Null and empty texts have no words; an item without words
    has no window; items with null ids count for hits but are not listed; repeated items are listed once.
    ``docs`` keeps its rows and columns; one called ``overlap`` is replaced.  Tasks hold the
    benchmark's windows, so it is taken in slices of about ``slice_chars`` characters, one after the
    other over the same rows: most benchmarks need one.
    """
    length = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    slices = max(1, -(-length // slice_chars))
    found = docs.withColumn("overlap", F.lit(None).cast(_OVERLAP))
    for k in range(slices):
        rows = benchmark.filter(F.pmod(F.xxhash64("text"), F.lit(slices)) == k).select(F.col("item_id").cast("string"), "text").collect()
        hasher = WordHasher(SEPARATORS)
        items = [(r.item_id, hasher.hashes(r.text.encode())) for r in rows if r.text]
        known = np.unique(np.concatenate([np.zeros(0, np.uint64), *(w for _, w in items)]))
        index = PassageIndex(items, size, known, count_words(docs, known))
        found = found.withColumn("overlap", _marker(index)(F.col("text").cast("binary"), "overlap"))
    return found


_OVERLAP = "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, hit: binary>"


def _marker(index: PassageIndex):
    """A column function that adds the hits of one slice of the benchmark to those found before."""

    def mark(texts: pa.Array, before: pa.Array) -> pa.Array:
        hasher, rows = WordHasher(SEPARATORS), []
        for text, old in zip(texts, before.to_pylist()):
            words = hasher.hashes(text.as_buffer().to_pybytes()) if text.is_valid else np.zeros(0, np.uint64)
            start, window = index.find(words)
            edge = np.zeros(len(words) + 1, np.int64)
            np.add.at(edge, start, 1)
            np.add.at(edge, start + index.length[window], -1)
            hit = np.cumsum(edge[:-1]) > 0
            ids = {i for w in np.unique(window) for i in index.owners[w]}
            if old:
                hit |= np.unpackbits(np.frombuffer(old["hit"], np.uint8), count=len(words)).astype(np.bool_)
                ids.update(old["item_ids"])
            rows.append({"n_words": len(words), "n_hit": int(hit.sum()), "item_ids": sorted(ids), "hit": np.packbits(hit).tobytes()})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string())), ("hit", pa.binary())]))

    return F.arrow_udf(mark, _OVERLAP).asNondeterministic()  # so that a later filter does not run it twice


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Per document, how many words lie in benchmark passages, and a digest of the items they come from."""
    o = F.col("overlap")
    return mark_passages(docs.select("doc_id", "text"), benchmark, size).select(
        "doc_id", o.n_words.alias("n_words"), o.n_hit.alias("n_hit"), F.size(o.item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(o.item_ids, ","), 256).alias("items_sha256"), (o.n_hit > 0).alias("contaminated"))


def run_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Look for every benchmark item in every document."""
    prepare(spark)
    return contamination(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))

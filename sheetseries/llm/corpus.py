"""Reading corpus tables, and the word hashing that several operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import passing_dir
from ..sources.tables import table_path

#: Steps that shuffle much for each document take the documents in so many parts, so that shuffle files hold one part at a time.
PARTS = 4

#: Odd multiplier of the positional hash; its powers are invertible modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table; its columns come from the files, as extra columns may occur."""
    return spark.read.parquet(table_path(root, name))


def row_key() -> Column:
    """Tells documents apart by doc_id and text, as ids may be missing or stand for several texts."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def in_part(part: int) -> Column:
    """Whether a document belongs to one of the ``PARTS`` parts, by a hash of its id that no shuffle uses."""
    return F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)) == part


@contextmanager
def texts_of(docs: DataFrame, chosen: DataFrame) -> Iterator[DataFrame]:
    """The texts of those ``docs`` (doc_id, text) that are in ``chosen``, with its other columns; a table until the ``with`` block ends.

    Each doc_id may occur once in ``chosen``.  It is merged at every size: it grows with the corpus, so it is never sent to all tasks.
    """
    spark = docs.sparkSession
    with passing_dir(spark, "texts") as path:
        for part in range(PARTS):
            own = docs.select("doc_id", "text").filter(in_part(part))
            own.join(chosen.filter(in_part(part)).hint("merge"), "doc_id").drop("doc_id").write.mode("append").parquet(path)
        yield spark.read.parquet(path)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can serve as a hash."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class WordHasher:
    """Finds the words of a UTF-8 text and hashes each to 64 bits, all in numpy.

    ``separators`` lists the byte values that end a word.  Runs of the byte values in ``marks`` are
    words of their own.  A-Z count as a-z unless ``keep_case`` is set; other letters keep their case.
    Equal words have equal hashes in every task and run.
    """

    def __init__(self, separators: bytes, marks: bytes = b"", keep_case: bool = False) -> None:
        every = bytes(range(256))
        shown = np.frombuffer(every if keep_case else every.lower(), np.uint8)
        self._value = _BYTE_VALUES[shown]
        kind = np.ones(256, np.int8)
        kind[np.frombuffer(marks, np.uint8)] = 2
        kind[np.frombuffer(separators, np.uint8)] = 0
        self._kind = kind[shown]
        self._powers = np.ones(1, np.uint64)
        self._inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if n > len(self._powers):
            n = max(n, 1 << 16)
            step = np.full(n, _BASE, np.uint64)
            back = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
            step[0] = back[0] = 1
            self._powers, self._inverse = np.cumprod(step), np.cumprod(back)

    def spans(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Byte offsets of every word's start and end."""
        kind = np.zeros(len(text) + 2, np.int8)
        kind[1:-1] = self._kind[np.frombuffer(text, np.uint8)]
        edge = np.flatnonzero(kind[1:] != kind[:-1])
        return edge[kind[edge + 1] > 0], edge[kind[edge] > 0]

    def hashes(self, text: bytes) -> np.ndarray:
        """The hash of every word, in text order."""
        starts, ends = self.spans(text)
        self._grow(len(text) + 1)
        total = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self._value[np.frombuffer(text, np.uint8)] * self._powers[: len(text)], out=total[1:])
        return mixed((total[ends] - total[starts]) * self._inverse[starts])


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``n`` words; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    n = min(n, len(words))
    run = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        run = run * np.uint64(_BASE) + words[k : len(words) - n + 1 + k]
    return np.unique(mixed(run))

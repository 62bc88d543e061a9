"""Tell a text's language by its words, and by shorter and shorter letter groups where words are unknown."""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare
from .corpus import mixed, read_corpus

#: Letters of the longest group that stands in for an unknown word.
LONGEST = 4
_STEP = np.uint64(0x9E3779B97F4A7C15)


@functools.cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased text's code points, and where its runs of letters start and end."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    edge = np.zeros(len(points) + 2, np.int8)
    edge[1:-1] = _letters()[points]
    edge = np.flatnonzero(np.diff(edge))
    return points, edge[::2], edge[1::2]


def _groups(points: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For 1, 2, ... letters: a hash of the group that starts at each place."""
    value, group = mixed(points.astype(np.uint64) + _STEP), np.zeros(len(points), np.uint64)
    for n in range(longest):
        if n < len(points):
            group = group[: len(points) - n] * _STEP + value[n:]
        else:
            group = group[:0]
        yield mixed(group + np.uint64(n))


def _word_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word from its letters and their places; never that of a letter group."""
    place = np.arange(len(points), dtype=np.uint64)
    first = np.repeat(starts, ends - starts).astype(np.uint64)
    inside = _inside(len(points), starts, ends)
    letters = mixed(points[inside].astype(np.uint64) * _STEP + (place[inside] - first))
    bounds = np.cumsum(ends - starts) - (ends - starts)
    return mixed(np.add.reduceat(letters, bounds) ^ _STEP) if len(starts) else np.zeros(0, np.uint64)


def _inside(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    edge = np.zeros(size + 1, np.int8)
    edge[starts] += 1
    edge[ends] -= 1
    return np.cumsum(edge[:-1], dtype=np.int8).astype(np.bool_)


class LanguageModel(NamedTuple):
    """Log frequencies by language: a row for each known word and letter group, found by hash."""

    languages: list[str]
    known: np.ndarray
    score: np.ndarray

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each hash, or -1."""
        if not len(self.known):
            return np.full(len(hashes), -1)
        row = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[row] == hashes, row, -1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language, and its share of the likelihood that an average word gives."""
        points, starts, ends = _words(text or "")
        if not len(starts) or not self.languages:
            return "und", 0.0
        rows = self._rows(_word_hashes(points, starts, ends))
        total = self.score[rows[rows >= 0]].sum(0, dtype=np.float64)
        new = rows < 0
        if new.any():
            total += self._by_groups(points, starts[new], ends[new])
        mean = total / len(starts)
        share = np.exp(mean - mean.max())
        best = int(mean.argmax())
        return self.languages[best], float(share[best] / share.sum())

    def _by_groups(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Unknown words: each letter counts by the longest known group that starts there and stays in its word."""
        letters = points[_inside(len(points), starts, ends)]
        room = np.repeat(np.cumsum(ends - starts), ends - starts) - np.arange(len(letters))
        weight = np.repeat(1 / (ends - starts), ends - starts)
        total, open_ = np.zeros(len(self.languages)), np.ones(len(letters), np.bool_)
        for n, group in reversed(list(enumerate(_groups(letters, LONGEST), 1))):
            at = np.flatnonzero(open_[: len(group)] & (room[: len(group)] >= n))
            rows = self._rows(group[at])
            at, rows = at[rows >= 0], rows[rows >= 0]
            total += weight[at] @ self.score[rows]
            open_[at] = False
        return total


def train_language_model(labelled: DataFrame, per_language: int = 500, least: int = 3) -> LanguageModel:
    """Count words and letter groups of ``labelled`` (doc_id, text, lang) by language.

    About ``per_language`` documents of each language are taken, chosen by a hash of their id; that
    bounds the model.  Words and groups seen fewer than ``least`` times are unknown.
    """
    sizes = {r.lang: r.n for r in labelled.filter("lang is not null").groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, per_language / n).otherwise(share)
    sample = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, kind), found in held.items():
                seen, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(lang, pa.string()), len(seen)), pa.repeat(pa.scalar(kind, pa.int32()), len(seen)),
                     pa.array(seen.view(np.int64)), pa.array(n)], ["lang", "kind", "hash", "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                points, starts, ends = _words(text.as_py() or "")
                if not len(starts):
                    continue
                letters = points[_inside(len(points), starts, ends)]
                room = np.repeat(np.cumsum(ends - starts), ends - starts) - np.arange(len(letters))
                held[lang, 0].append(_word_hashes(points, starts, ends))
                for n, group in enumerate(_groups(letters, LONGEST), 1):
                    held[lang, n].append(group[room[: len(group)] >= n])
                size += len(letters)
                if size > 4_000_000:
                    yield from counted()
                    held, size = defaultdict(list), 0
        yield from counted()

    counts = (sample.mapInArrow(count, "lang string, kind int, hash long, n long").groupBy("kind", "hash", "lang")
              .agg(F.sum("n").alias("n")).withColumn("number", F.array_position(F.array(*map(F.lit, languages)).cast("array<string>"), F.col("lang")))
              .groupBy("kind", "hash").pivot("number", [*range(1, len(languages) + 1)] or [0]).sum("n").fillna(0))
    table = counts.filter(sum((F.col(f"`{c}`") for c in counts.columns[2:]), F.lit(0)) >= least).toArrow()
    kinds, hashes = table["kind"].to_numpy(), table["hash"].to_numpy().view(np.uint64)
    seen = np.stack([c.to_numpy() for c in table.columns[2:]], 1).astype(float)
    totals = np.stack([seen[kinds == k].sum(0) for k in range(LONGEST + 1)]) + 1
    score = np.log((seen + 0.1) / totals[kinds]).astype(np.float32)
    order = np.argsort(hashes)
    return LanguageModel(languages, hashes[order], score[order])


def language(spark: SparkSession, model: LanguageModel) -> Column:
    """Predict the language of the column ``text``: struct of lang_pred and score.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(tuple(model))

    def predict(texts: pa.Array) -> pa.Array:
        own = LanguageModel(*shared.value)
        names, scores = zip(*(own.predict(t.as_py()) for t in texts)) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return F.arrow_udf(predict, "struct<lang_pred: string, score: double>").asNondeterministic()("text")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by id, is never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def identify_languages(docs: DataFrame) -> DataFrame:
    """Add held_out, lang_pred and score to ``docs`` (doc_id, text, lang), learnt from the rows not held out.

    ``docs`` keeps its rows and columns, but for columns with the three names, which are replaced.
    Without any labelled row every text is ``und``.  Rows without an id are never learnt from.
    """
    model = train_language_model(docs.filter(~is_held_out()).select("doc_id", "text", "lang"))
    return (docs.withColumn("held_out", F.coalesce(is_held_out(), F.lit(False))).withColumn("_language", language(docs.sparkSession, model))
            .withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language"))


def run_identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language."""
    docs = read_corpus(prepare(spark), root, "documents").select("doc_id", "text", "lang")
    return identify_languages(docs).select("doc_id", "held_out", "lang_pred", "score")

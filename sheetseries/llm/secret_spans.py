"""Find secrets in documents: keys of known forms, and strings that look drawn at random.

Every run of one character class goes through a sliding window.  The window's Shannon entropy follows
from counts that change by one character at each step, so a run of any length takes one pass.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare
from .corpus import read_corpus

#: (kind, pattern, group that must be long enough, its least length)
KNOWN_FORMS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("(?<![0-9a-f])[0-9a-f]{16,}"), 0, 16),
)
#: One of these stands in every text with an assignment.
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")


class CharacterClass(NamedTuple):
    """Runs of one alphabet.  A window counts if its entropy reaches ``bits`` and it holds each of ``needs``."""

    kind: str
    runs: re.Pattern[str]
    window: int
    bits: float
    needs: tuple[str, ...]


_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CLASSES = (
    CharacterClass("random-hex", re.compile("(?<![0-9A-Fa-f])[0-9A-Fa-f]{24,}"), 24, 3.0, (_DIGITS, "ABCDEFabcdef")),
    CharacterClass("random-lower", re.compile("(?<![0-9a-z])[0-9a-z]{24,}"), 24, 3.6, (_DIGITS, _LOWER)),
    CharacterClass("random-mixed", re.compile("(?<![0-9A-Za-z+_-])(?!/)[0-9A-Za-z+/_-]{20,}"), 20, 3.7, (_DIGITS, _LOWER, _UPPER)),
)
#: Strings that look random but are no secrets, by what they hold.
HARMLESS = (
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",  # UUIDs
    r"(?i)example|abcdefgh|01234567|12345678",  # placeholders and alphabets
)
#: The same, by what stands right before them.
HARMLESS_AFTER = (
    r"(?i)(sha-?\d*|md5|checksum|digest|etag|commit|integrity)[\"']?[\s:=-]*[\"']?(sha\d+-)?$",  # published digests
    r"(?i)(base64,|://)\S*$",  # embedded files and parts of addresses
)
#: How many characters before a string are looked at for the list above.
_BEFORE = 200
_LONG_WORD = re.compile(r"(?<!\S)\S{16,}")
#: n * log2(n) in fixed point, so that sums which grow and shrink stay exact.
_SCALE = 1 << 40
_TERMS = [0, *(round(n * log2(n) * _SCALE) for n in range(1, 256))]


def random_parts(run: str, window: int, bits: float, needs: Sequence[str]) -> Iterator[tuple[int, int]]:
    """Stretches of ``run`` covered by windows with an entropy of ``bits`` or more and a character of each of ``needs``.

    ``window`` is below 256.  A run shorter than that has no window.
    """
    most = round(window * (log2(window) - bits) * _SCALE)  # entropy = log2(window) - sum(n log2 n) / window
    sets = [frozenset(n) for n in needs]
    counts: dict[str, int] = {}
    total, begin, end = 0, -1, -1
    for at, char in enumerate(run):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += _TERMS[n + 1] - _TERMS[n]
        if at >= window:
            gone = run[at - window]
            n = counts[gone]
            total += _TERMS[n - 1] - _TERMS[n]
            if n == 1:
                del counts[gone]
            else:
                counts[gone] = n - 1
        if at >= window - 1 and total <= most and not any(s.isdisjoint(counts) for s in sets):
            if at - window + 1 > end:
                if end > 0:
                    yield begin, end
                begin = at - window + 1
            end = at + 1
    if end > 0:
        yield begin, end


class SecretFinder:
    """Spans (kind, start, end) of one text's secrets, in characters.

    Every match of a known form stays.  Stretches that look random are added where they overlap
    neither a known form nor a stretch of an earlier class, unless the lists of harmless strings cover them.
    """

    def __init__(self, classes: Sequence[CharacterClass], harmless: Sequence[str], harmless_after: Sequence[str]) -> None:
        self._classes = classes
        self._harmless = [re.compile(p) for p in harmless]
        self._after = [re.compile(p) for p in harmless_after]

    def _allowed(self, text: str, start: int, end: int) -> bool:
        before = text[max(0, start - _BEFORE) : start]
        return any(p.search(text, start, end) for p in self._harmless) or any(p.search(before) for p in self._after)

    def find(self, text: str) -> list[tuple[str, int, int]]:
        folded = text.lower()
        long_words = [m.span() for m in _LONG_WORD.finditer(text)]
        found = []
        for kind, pattern, group, least in KNOWN_FORMS:
            if kind == "assign":
                spans = [(0, len(text))] if any(name in folded for name in _NAMES) else []
            else:
                spans = long_words
            for span in spans:
                found += [(kind, *m.span()) for m in pattern.finditer(text, *span) if len(m[group]) >= least]
        order = {kind: k for k, (kind, *_) in enumerate(KNOWN_FORMS)}
        for number, (kind, runs, window, bits, needs) in enumerate(self._classes, len(order)):
            order[kind] = number
            taken = _merged((start, end) for _, start, end in found)
            for run in (m.span() for word in long_words for m in runs.finditer(text, *word)):
                for begin, stop in random_parts(text[slice(*run)], window, bits, needs):
                    start, end = run[0] + begin, run[0] + stop
                    if not _overlaps(taken, start, end) and not self._allowed(text, *run):
                        found.append((kind, start, end))
        return sorted(found, key=lambda s: (s[1], order[s[0]]))


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same characters as stretches that don't touch, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _overlaps(merged: list[tuple[int, int]], start: int, end: int) -> bool:
    last = bisect_left(merged, (end, 0)) - 1  # the last stretch that begins before ``end``
    return last >= 0 and merged[last][1] > start


def find_secrets(
    docs: DataFrame, classes: Sequence[CharacterClass] = CLASSES, harmless: Sequence[str] = HARMLESS,
    harmless_after: Sequence[str] = HARMLESS_AFTER,
) -> DataFrame:
    """Add a column ``secrets`` to ``docs``: the kind, start and end of each secret in ``text``, by start.

    Positions count characters; the end is exclusive.  Null and empty texts have none.  ``docs`` keeps its
    rows, repeated ones too, and its columns; one called ``secrets`` is replaced.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def secrets(texts: pa.Array) -> pa.Array:
        finder = SecretFinder(classes, harmless, harmless_after)
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in finder.find(t.as_py() or "")] for t in texts], spans)

    return docs.withColumn("secrets", secrets.asNondeterministic()("text"))  # so that it never runs twice


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")


def summarize_secrets(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets of each known form, a digest of their places, and all spans as text."""
    known = F.filter("secrets", lambda s: s.kind.isin([kind for kind, *_ in KNOWN_FORMS]))
    counts = [_count(kind).alias(f"n_{kind}") for kind, *_ in KNOWN_FORMS]
    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def run_find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Look for secrets in every document."""
    return summarize_secrets(read_corpus(prepare(spark), root, "documents"))

"""Judge URLs by glob rules, all rules at once.

The rules become one bit-parallel automaton: each rule owns a run of bits, one for every character
it has matched so far, packed into 64-bit words.  One shift and two masks per character advance all
rules over a whole column of URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare
from .corpus import read_corpus

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (verdict, site): the site's host with all its subdomains, under the given start of the path.
DEFAULT_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


class GlobAutomaton:
    """Finds, for each text, the last of the given globs that matches it whole.

    In a glob, ``?`` is any one byte and ``*`` any run of bytes; before the first ``/`` neither
    reaches over a ``/``.
    """

    def __init__(self, globs: Sequence[str]) -> None:
        steps: list[np.ndarray] = []  # for each bit: the bytes that set it, from the bit before
        loops: list[np.ndarray] = []  # for each bit: the bytes that keep it
        start, self._accept = [], []
        for glob in globs:
            in_host = np.ones(256, np.bool_)
            in_host[ord("/")] = False
            every = in_host
            start.append(len(steps))
            steps.append(np.zeros(256, np.bool_))
            loops.append(np.zeros(256, np.bool_))
            for byte in glob.encode():
                if byte == ord("*"):
                    loops[-1] = every
                    continue
                one = np.zeros(256, np.bool_)
                one[byte] = True
                steps.append(every if byte == ord("?") else one)
                loops.append(np.zeros(256, np.bool_))
                if byte == ord("/"):
                    every = np.ones(256, np.bool_)
            self._accept.append(len(steps) - 1)
        self._words = max(1, -(-len(steps) // 64))
        self._step, self._loop = self._masks(steps), self._masks(loops)
        self._start = np.zeros(self._words, np.uint64)
        for bit in start:
            self._start[bit // 64] |= np.uint64(1 << bit % 64)

    def _masks(self, bits: list[np.ndarray]) -> np.ndarray:
        """Rows by byte value; bit ``i`` of a row says whether that byte is in ``bits[i]``."""
        table = np.zeros((256, self._words * 64), np.uint8)
        if bits:
            table[:, : len(bits)] = np.stack(bits, 1)
        return np.packbits(table, axis=1, bitorder="little").view("<u8")

    def last_match(self, texts: Sequence[bytes]) -> np.ndarray:
        """For each text the number of the last matching glob, or -1."""
        sizes = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-sizes, kind="stable")
        sizes, offsets = sizes[order], (np.cumsum(sizes) - sizes)[order]
        data = np.frombuffer(b"".join(texts), np.uint8)
        state = np.tile(self._start, (len(texts), 1))
        active = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), "right")
        for at, n in enumerate(active):  # texts that are longer than `at` are the first n
            byte, now = data[offsets[:n] + at], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self._step[byte]) | (now & self._loop[byte])
        found = np.full(len(texts), -1)
        for rule, bit in enumerate(self._accept):
            found[order[state[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1) == 1]] = rule
        return found


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES, otherwise: str = "allow") -> DataFrame:
    """Give every page (page_id, url) its host, path, deciding rule and verdict.

    The host follows the first ``://`` and loses its upper case (A-Z only); the path keeps it.  A URL
    that is null or has no ``://`` has an empty host and path.  A rule's path is matched from the start
    of the URL's path; ``*`` and ``?`` may stand in rules.  The longest rule that fits decides, and of
    equally long ones the later; without one, ``rule`` is null and the verdict is ``otherwise``.
    Repeated rows are judged each on its own; other columns are ignored.
    """
    ordered = sorted(rules, key=lambda r: len(r[1]))
    sites, verdicts = pa.array([s for _, s in ordered], pa.string()), {s: v for v, s in ordered}
    globs = [f"*.{site}*" for _, site in ordered]

    @F.arrow_udf("string")
    def deciding(address: pa.Array) -> pa.Array:
        found = GlobAutomaton(globs).last_match(address.cast(pa.binary()).to_pylist())
        return sites.take(pa.array(found, mask=found < 0))

    begin = F.instr("url", "://")
    address = F.when(begin > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    parts = pages.select(
        "page_id",
        F.translate(F.regexp_extract(address, "^[^/?#]*", 0), _UPPER, _LOWER).alias("host"),
        F.regexp_extract(address, "^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    judged = parts.withColumn("rule", deciding(F.concat(F.lit("."), "host", "path")))
    verdict = F.lit(otherwise)
    for site, said in verdicts.items():
        verdict = F.when(F.col("rule") == site, said).otherwise(verdict)
    return judged.withColumn("verdict", verdict)


def run_judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Judge every page's URL by the default rules."""
    return judge_urls(read_corpus(prepare(spark), root, "pages"))

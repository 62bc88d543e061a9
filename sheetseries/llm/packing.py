"""Pack documents into as few token sequences of one length as possible.

Only the number of pieces of each length matters for a good packing, and there are at most as
many lengths as tokens in a sequence.  So Spark counts the lengths and numbers the pieces of each
length, the driver plans on that small histogram, and each piece finds its place in the plan.  The
plan's size depends on the sequence length, not on the number of documents.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import prepare, run_dir
from .corpus import read_corpus
from .tokens import default_tokenizer, load_vocabulary, shared_encoder

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


class Plan:
    """Where the pieces of each length go.

    A slot is (length, first, count, sequence, offset): the pieces of that length numbered from
    ``first`` go into ``count`` sequences in a row from ``sequence``, each at ``offset``.
    """

    def __init__(self, histogram: dict[int, int], size: int) -> None:
        self.size, self.sequences, self.slots = size, 0, []
        self._left, self._next = Counter({k: v for k, v in histogram.items() if v}), Counter()
        self._open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> runs of sequences

    def put(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.slots.append((length, self._next[length], count, sequence, offset))
        self._next[length] += count
        self._left[length] -= count

    def new(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def fill_pattern(self, groups: list[list[int]], count: int) -> None:
        """Put real pieces of the given groups, longest first, into ``count`` new sequences."""
        at, end = self.new(count), self.sequences
        while at < end:
            lengths, taken = [], Counter()
            for group in groups:
                length = next((x for x in group if self._left[x] > taken[x]), None)
                if length:
                    lengths.append(length)
                    taken[length] += 1
            run = min([end - at, *(self._left[x] // n for x, n in taken.items())])
            offset = 0
            for length in lengths:
                self.put(length, run, at, offset)
                offset += length
            self._open[self.size - offset].append((at, run))
            at += run

    def best_fit(self) -> None:
        """Put what is left, longest first, each into the fullest sequence with room for it."""
        for length in sorted(self._left, reverse=True):
            while n := self._left[length]:
                free = min((r for r, runs in self._open.items() if r >= length and runs), default=None)
                if free is None:
                    each = self.size // length
                    free, count = self.size, -(-n // each)
                    self._open[free].append((self.new(count), count))
                at, run = self._open[free].pop()
                each = min(free // length, n)
                use = min(run, n // each)
                for k in range(each):
                    self.put(length, use, at, self.size - free + k * length)
                self._open[free - each * length].append((at, use))
                if use < run:
                    self._open[free].append((at + use, run - use))


def few_size_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """How often to use which combination of a few sizes, so that few sequences hold the demand.

    Column generation for the cutting-stock linear programme, rounded down: the prices of the
    current combinations say which further combination would save most, until none does.
    """
    n = len(sizes)
    patterns = np.diag(capacity // sizes).astype(float)
    for _ in range(40 * n):
        prices = np.linalg.solve(patterns.T, np.ones(n))
        worth, pick = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            gain = np.where(sizes <= room, worth[np.maximum(room - sizes, 0)] + prices, -1)
            best = int(gain.argmax())
            worth[room], pick[room] = max((gain[best], best), (worth[room - 1], -1))
        if worth[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(n), capacity
        while room >= sizes.min():
            if pick[room] < 0:
                room -= 1
            else:
                column[pick[room]] += 1
                room -= int(sizes[pick[room]])
        use, change = np.linalg.solve(patterns, demand), np.linalg.solve(patterns, column)
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        patterns[:, int(ratio.argmin())] = column
    use = np.floor(np.linalg.solve(patterns, demand) + 1e-6).astype(int)
    return [(patterns[:, k].round().astype(int), int(use[k])) for k in range(n) if use[k] > 0]


def plan_sequences(histogram: dict[int, int], size: int, groups: int = 200, large: float = 0.4) -> Plan:
    """Plan by few sizes for ``histogram`` (pieces by length): round large lengths up, combine the sizes, substitute real pieces, best-fit the rest.

    Lengths over ``large`` of a sequence are cut, in order, into ``groups`` groups with about equally
    many pieces, and count as their group's longest while the best combinations are sought.
    """
    plan = Plan(histogram, size)
    lengths = np.array(sorted((x for x, n in histogram.items() if n and large * size < x < size), reverse=True), int)
    if len(lengths):
        counts = np.array([histogram[x] for x in lengths])
        group = (np.cumsum(counts) - counts) * groups // counts.sum()
        members = [lengths[group == g].tolist() for g in np.unique(group)]
        sizes = np.array([max(m) for m in members])
        demand = np.array([sum(histogram[x] for x in m) for m in members])
        for pattern, count in few_size_patterns(sizes, demand, size):
            plan.fill_pattern([members[g] for g in np.flatnonzero(pattern) for _ in range(pattern[g])], count)
    plan.best_fit()
    return plan


def shortest_plan(histogram: dict[int, int], size: int) -> Plan:
    """The plan with the fewest sequences among those that count lengths from 0.4, 0.48 or 0.5 of a sequence on as large."""
    return min((plan_sequences(histogram, size, large=large) for large in (0.4, 0.48, 0.5)), key=lambda plan: plan.sequences)


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """Encode each document once, cut it, and number the pieces of each length within the task."""
    vocabulary, _ = load_vocabulary(tokenizer)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(vocabulary), np.array([end_id], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % size + 1, n + 1, size)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), part, seen[b - a]))
                    seen[b - a] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]) if rows else pa.RecordBatch.from_pylist([], _PIECES)

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECE_SCHEMA)


_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids_crc32", pa.int64()), ("part", pa.int32()), ("nth", pa.int64())])


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Give every piece of every document its sequence and its place there.

    A document is its token ids and ``end_id``; a null text counts as empty.  Only documents longer
    than ``size`` are cut, into full pieces after a first one that may be shorter.  The pieces of a
    sequence leave no gap from offset 0.  Rows that repeat a doc_id are packed as documents of their
    own; other columns are ignored; an empty table gives no rows.  The encoded pieces' lengths and
    checksums are kept in the shared folder, so no text is encoded twice.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "pieces")
    cut_pieces(docs, tokenizer, end_id, size).write.parquet(path)
    pieces = spark.read.schema(PIECE_SCHEMA).parquet(path)
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = shortest_plan(histogram, size)
    slots = np.array(sorted(plan.slots), np.int64).reshape(-1, 5)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        big = np.int64(1 << 44)  # one ascending key from length and number
        keys = slots[:, 0] * big + slots[:, 1]
        for batch in batches:
            number = batch["number"].to_numpy()
            slot = slots[np.searchsorted(keys, batch["length"].to_numpy() * big + number, "right") - 1] \
                if len(number) else slots[:0]
            kept = [batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(slot[:, 3] + number - slot[:, 1]), pa.array(slot[:, 4])],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return (pieces.join(earlier, ["part", "length"]).withColumn("number", F.col("before") + F.col("nth"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "number")
            .mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))


def run_pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return pack_documents(read_corpus(prepare(spark), root, "documents"), default_tokenizer())

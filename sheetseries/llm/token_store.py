"""Token ids packed at a fixed bit width, in blocks that can be read at random.

A store is a folder of Parquet files.  Each row is one block: the ids of some whole documents in
a row, every id in just the bits that the vocabulary needs, lowest bit first, with the ids' place
in the shard and each document's end in the block.  Readers of the index columns never load ids,
and any run of ids is found by its bit offset.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare, run_dir
from .corpus import read_corpus
from .tokens import default_tokenizer, load_vocabulary, shared_encoder

BLOCK_SCHEMA = "shard int, first long, n_ids long, width int, doc_ids array<long>, ends array<long>, packed binary"


def pack(ids: np.ndarray, width: int) -> bytes:
    """Each id's lowest ``width`` bits, one after the other."""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int, end: int) -> np.ndarray:
    """The ids from position ``start`` up to ``end``; only their own bytes are read."""
    skip, at = start * width % 8, start * width // 8
    part = np.frombuffer(packed, np.uint8, (end * width + 7) // 8 - at, at)
    bits = np.zeros((end - start, 32), np.uint8)
    bits[:, :width] = np.unpackbits(part, bitorder="little")[skip : skip + (end - start) * width].reshape(-1, width)
    return np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int, block_ids: int = 1 << 16) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in ascending doc_id order.

    Every document's ids are followed by ``end_id``; a null text counts as empty.  Rows that
    repeat a doc_id are all kept, side by side in order of their texts.  Null doc_ids come first.
    A block closes once it holds ``block_ids`` ids.  Other columns are ignored.  An empty table
    gives an empty store.
    """
    vocabulary, size = load_vocabulary(tokenizer)
    width = max(size - 1, end_id).bit_length()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(vocabulary), np.array([end_id], "<u4").tobytes()
        shard, first = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        ends: list[int] = []
        held: list[bytes] = []

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            row = [shard], [first], [len(ids)], [width], [doc_ids], [ends], [pack(ids, width)]
            types = pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)],
                                              ["shard", "first", "n_ids", "width", "doc_ids", "ends", "packed"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                held.append(encoder.encode(text.as_py() or "") + end)
                doc_ids.append(doc_id.as_py())
                ends.append((ends[-1] if ends else 0) + len(held[-1]) // 4)
                if ends[-1] >= block_ids:
                    yield block()
                    first += ends[-1]
                    doc_ids, ends, held = [], [], []
        if ends:
            yield block()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path))


def _shard_starts(blocks: DataFrame) -> dict[int, int]:
    """The number of ids before each shard, from one number a shard."""
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids")).orderBy("shard").collect()
    return dict(zip((r.shard for r in sizes), accumulate((r.ids for r in sizes), initial=0)))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read every block back: each document's place in the store, its length, and its ids' CRC-32."""

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    starts_of = _shard_starts(blocks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["packed"], row["width"], 0, row["n_ids"])
                starts = [0, *row["ends"][:-1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array([starts_of[row["shard"]] + row["first"] + s for s in starts], pa.int64()),
                    pa.array([e - s for s, e in zip(starts, row["ends"])], pa.int64()),
                    pa.array([zlib.crc32(ids[s:e].tobytes()) for s, e in zip(starts, row["ends"])], pa.int64()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_span(spark: SparkSession, path: str, start: int, length: int) -> np.ndarray:
    """The ids at positions ``start`` to ``start + length`` of the whole store: only the blocks that hold them are read."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    parts = []
    for shard, base in _shard_starts(blocks).items():
        at = start - base
        rows = blocks.filter((F.col("shard") == shard) & (F.col("first") < at + length) & (F.col("first") + F.col("n_ids") > at))
        if at + length > 0:
            parts += [unpack(r.packed, r.width, max(0, at - r.first), min(r.n_ids, at + length - r.first))
                      for r in rows.orderBy("first").collect()]
    return np.concatenate(parts) if parts else np.zeros(0, "<u4")


def run_token_store(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents with id 2 after each, and read their places and checksums back from the files."""
    path = run_dir(prepare(spark), "token-store")
    write_token_store(read_corpus(spark, root, "documents"), path, default_tokenizer(), end_id=2)
    return token_digests(spark, path)

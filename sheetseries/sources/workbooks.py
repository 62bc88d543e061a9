"""Spreadsheet files to cells, decoded in parallel inside Spark tasks.

The input is any DataFrame of files with ``file_id``, ``name`` and ``content``
(attachment bytes, an archive listing, or ``binaryFile`` rows renamed).  Every
file is decoded by one task with ``mapInArrow``; the output is the ``cells``
table: one row per non-blank cell, an empty-sheet marker row, or one error row
for a file that cannot be decoded.  Everything after decoding is plain Spark.
"""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import session
from ..functions import spreadsheet
from ..functions.spreadsheet import decode_file
from ..schemas import CELLS

# Ship the decoder to Python workers by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(spreadsheet)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spreadsheet names that are decoded (any case); other attachments are ignored.
SPREADSHEET_NAME = r"(?i)\.(xlsx|xlsm|xls|xlsb|csv)$"

_ARROW_CELLS = pa.schema(
    [
        ("file_id", pa.int64()),
        ("sheet_idx", pa.int32()),
        ("sheet_name", pa.string()),
        ("row_idx", pa.int32()),
        ("col_idx", pa.int32()),
        ("text", pa.string()),
        ("kind", pa.string()),
        ("error", pa.string()),
    ]
)


# Cells held at a time.  A file with more is read to its end first, then once more to send its cells.
_OUTPUT_ROWS = 100_000
# Cells that one task reshapes, but for a larger file.
_TASK_CELLS = 100_000


def _batch(file_id: int, cells: Iterable[tuple], error: str | None = None) -> pa.RecordBatch:
    columns = list(zip(*((file_id, *cell, error) for cell in cells)))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW_CELLS)], schema=_ARROW_CELLS)


def _file_batches(file_id: int, name: str | None, content: bytes | None) -> Iterator[pa.RecordBatch]:
    """A file's cells in batches, or one error row if any part of it is unreadable."""
    try:
        cells = decode_file(name, content)
        held = list(islice(cells, _OUTPUT_ROWS))
        more = next(cells, None) is not None
        if more:
            deque(cells, maxlen=0)  # so that a broken end shows before any cell is sent
    except Exception as fault:  # any unreadable file becomes an error row
        yield _batch(file_id, [(None,) * 6], f"{type(fault).__name__}: {fault}")
        return
    if not more:
        if held:
            yield _batch(file_id, held)
        return
    del held
    cells = decode_file(name, content)
    while part := list(islice(cells, _OUTPUT_ROWS)):
        yield _batch(file_id, part)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[pa.RecordBatch] = []  # small files are sent together
    for batch in batches:
        for file_id, name, content in zip(batch.column("file_id").to_pylist(), batch.column("name").to_pylist(), batch.column("content")):
            for part in _file_batches(file_id, name, content.as_py()):
                waiting.append(part)
                if sum(map(len, waiting)) >= _OUTPUT_ROWS:
                    yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                    waiting = []
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def spreadsheet_files(files: DataFrame) -> DataFrame:
    """Files whose name marks them as spreadsheets (xlsx, xlsm, xls, xlsb, csv in any case)."""
    return files.where(F.regexp_like(F.col("name"), F.lit(SPREADSHEET_NAME)))


def decode_cells(files: DataFrame) -> DataFrame:
    """Decode every file of ``files`` (file_id, name, content) into the cells table.

    Decoding is CPU-bound Python, so the files are first dealt over all cores: a table of attachments may
    well lie in a few large splits.
    """
    src = files.select(F.col("file_id").cast("long"), F.col("name"), F.col("content"))
    return src.repartition("file_id").mapInArrow(_decode_batches, CELLS)


def dealt_by_file(cells: DataFrame) -> DataFrame:
    """Cells hash-partitioned by file, with as many partitions as their number needs.

    Sorting takes about a kilobyte of memory a cell, though cells are small where they are written, so the size of
    the shuffled data is no measure.  The cells become a table first, which is counted and read without decoding again.
    """
    cells = session.saved(cells, "cells")
    return cells.repartition(cells.count() // _TASK_CELLS + 1, "file_id")


def by_file(cells: DataFrame) -> DataFrame:
    """Cells hash-partitioned by file.

    Every later window or grouping keyed by (file, sheet, ...) is satisfied by
    this one shuffle, and every branch that starts here reuses it, so the
    Python decoding runs once however many ways the cells are read.
    """
    return cells.repartition("file_id")

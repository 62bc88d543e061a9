"""Large files are decoded in parts, and a file with a broken end gives one error row and no cells."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from sheetseries.functions import spreadsheet
from sheetseries.sources import workbooks

from .workbook import make_xlsx

FILES = pa.schema([("file_id", pa.int64()), ("name", pa.string()), ("content", pa.binary())])


def decoded(files):
    batches = [pa.RecordBatch.from_pylist([dict(zip(FILES.names, f)) for f in files], FILES)]
    return workbooks._decode_batches(iter(batches))


def csv(rows):
    return "\n".join(f"r{k},{k}" for k in range(rows)).encode()


def test_large_files_come_in_parts(monkeypatch):
    monkeypatch.setattr(workbooks, "_OUTPUT_ROWS", 10)
    files = [(1, "a.csv", csv(3)), (2, "b.csv", csv(5)), (3, "c.csv", csv(40)), (4, "d.csv", b""), (5, "e.xlsx", b"PK"), (6, "f.csv", csv(2))]
    parts = list(decoded(files))
    assert max(map(len, parts)) < 20
    rows = [r for part in parts for r in part.to_pylist()]
    for file_id, name, content in files[:3]:
        texts = [r["text"] for r in rows if r["file_id"] == file_id]
        assert texts == content.decode().replace("\n", ",").split(",")
    assert [r["error"] is not None for r in rows if r["file_id"] in (4, 5)] == [False, True]


def test_broken_end_takes_all_cells_back(monkeypatch):
    monkeypatch.setattr(workbooks, "_OUTPUT_ROWS", 10)

    def breaking(name, content):
        for k in range(35):
            yield 0, "CSV", k, 0, "x", "text"
        raise ValueError("broken end")

    monkeypatch.setattr(workbooks, "decode_file", breaking)
    rows = [r for part in decoded([(1, "a.csv", b"")]) for r in part.to_pylist()]
    assert [(r["file_id"], r["text"], r["error"]) for r in rows] == [(1, None, "ValueError: broken end")]


def test_memory_does_not_grow_with_the_cells():
    def peak(cells):
        def many(name, content):
            return ((0, "CSV", k, 0, str(k), "text") for k in range(cells))

        original, workbooks.decode_file = workbooks.decode_file, many
        tracemalloc.start()
        try:
            assert sum(map(len, decoded([(1, "a.csv", b"")]))) == cells
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
            workbooks.decode_file = original

    assert peak(1_000_000) < 1.5 * peak(200_000)


def test_small_and_large_sheets_give_the_same_cells(monkeypatch):
    content = make_xlsx([("first", [["p", "03/01-0930"], [None, 2.5], [], ["x", True]]), ("empty", []), ("last", [["y"]])], shared=True)
    small = list(spreadsheet.decode_file("a.xlsx", content))
    monkeypatch.setattr(spreadsheet, "_SMALL_PART", 0)
    assert small == list(spreadsheet.decode_file("a.xlsx", content)) and len(small) == 7

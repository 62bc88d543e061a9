"""Decoding spreadsheets and reshaping the golden wide report into readings and statistics."""

from __future__ import annotations

import datetime as dt

from sheetseries.operators import files as file_ops
from sheetseries.sources.workbooks import decode_cells

from .workbook import make_xlsx

RECEIVED = dt.datetime(2025, 8, 22, 18, 0)


def _files(spark, items):
    return spark.createDataFrame(items, "file_id long, name string, content binary")


def test_decode_cells_kinds_and_empty_sheets(spark):
    book = make_xlsx([("Data", [["a", 1.5, True]]), ("Empty", [])], shared=True)
    cells = decode_cells(_files(spark, [(7, "x.XLSX", bytearray(book))])).collect()
    got = {(c.sheet_idx, c.sheet_name, c.row_idx, c.col_idx, c.text, c.kind) for c in cells}
    assert got == {
        (0, "Data", 0, 0, "a", "text"), (0, "Data", 0, 1, "1.5", "number"), (0, "Data", 0, 2, "TRUE", "bool"),
        (1, "Empty", None, None, None, None),
    }


def test_undecodable_files_are_error_rows(spark):
    # Made-up bytes for the test: a truncated zip and a legacy binary workbook.
    items = [(1, "bad.xlsx", bytearray(b"PK\x03\x04broken")), (2, "old.xls", bytearray(b"\xd0\xcf\x11\xe0"))]
    rows = decode_cells(_files(spark, items)).collect()
    assert sorted(r.file_id for r in rows) == [1, 2]
    assert all(r.error and r.sheet_idx is None and r.text is None for r in rows)


def test_csv_cells_keep_text_untrimmed(spark):
    csv = b'Metric,3/2 130,"3/2, odd"\n cpu ,55.59,\n'
    rows = decode_cells(_files(spark, [(3, "r.csv", bytearray(csv))])).collect()
    got = {(r.sheet_name, r.row_idx, r.col_idx, r.text) for r in rows}
    assert got == {("CSV", 0, 0, "Metric"), ("CSV", 0, 1, "3/2 130"), ("CSV", 0, 2, "3/2, odd"),
                   ("CSV", 1, 0, " cpu "), ("CSV", 1, 1, "55.59")}


def test_sheet_grid_fills_missing_rows(spark):
    book = make_xlsx([("G", [["h1", None, "h3"], ["a", None, None], None, ["b", "c", None]])])
    cells = decode_cells(_files(spark, [(9, "g.xlsx", bytearray(book))]))
    grid = sorted(file_ops.sheet_grid(cells).collect(), key=lambda r: r.row_idx)
    assert [(r.row_idx, r.headers, r.cells) for r in grid] == [
        (1, ["h1", None, "h3"], ["a", None, None]),
        (2, ["h1", None, "h3"], [None, None, None]),
        (3, ["h1", None, "h3"], ["b", "c", None]),
    ]


def test_latest_archive_files_without_csv(spark):
    rows = [("reports/C/R/2026/01/a.csv", dt.datetime(2026, 1, 2), 1, bytearray(b"")),
            ("reports/C/R/2026/01/b.xlsx", dt.datetime(2026, 1, 1), 1, bytearray(b""))]
    archive = spark.createDataFrame(rows, "path string, modified timestamp, length long, content binary")
    assert file_ops.latest_archive_files(archive).first().path.endswith("a.csv")
    assert file_ops.latest_archive_files(archive, include_csv=False).first().path.endswith("b.xlsx")

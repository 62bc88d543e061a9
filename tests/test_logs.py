"""Row-log workbooks: sheet choice, time normalization, last-row-wins, merge and melt."""

from __future__ import annotations

import datetime as dt

from sheetseries.operators import logs
from sheetseries.sources.workbooks import decode_cells

from .workbook import make_xlsx

T = dt.datetime


def _cells(spark, sheets, file_id=1):
    content = bytearray(make_xlsx(sheets))
    df = spark.createDataFrame([(file_id, "x_log_1.xlsx", content)], "file_id long, name string, content binary")
    return decode_cells(df)


GOLDEN_LOG = [
    ("A", [["Timestamp", "cpu"], ["2025-08-21 01:30:00", 1], ["2025-08-21T09:30:00Z", 2],
           ["2025-08-21 09:30:00.4", 3], ["junk", 9]]),
    ("B", [["time", "mem"], ["2025-08-21 09:30", 10], ["2025-08-21 19:30+02:00", "high"]]),
]


def test_merge_and_melt_golden_log(spark):
    cells = _cells(spark, GOLDEN_LOG)
    sheets = logs.select_log_sheets(cells, ["A", "B"])
    merged = {r.ts_utc: r["values"] for r in logs.merge_log_sheets(cells, sheets).collect()}
    assert merged == {
        T(2025, 8, 21, 1, 30): {"A_cpu": "1"},
        T(2025, 8, 21, 9, 30): {"A_cpu": "3", "B_mem": "10"},
        T(2025, 8, 21, 17, 30): {"B_mem": "high"},
    }
    melted = sorted(
        (r.ts_utc.hour, r.sheet, r.parameter, r.value)
        for r in logs.unpivot_merged_log(logs.merge_log_sheets(cells, sheets)).collect()
    )
    assert melted == [(1, "A", "cpu", 1.0), (9, "A", "cpu", 3.0), (9, "B", "mem", 10.0), (17, "B", "mem", None)]
    long = sorted((r.sheet_name, r.parameter, r.ts_utc.hour, r.value) for r in logs.log_readings(cells, sheets).collect())
    assert long == [("A", "cpu", 1, 1.0), ("A", "cpu", 9, 3.0), ("B", "mem", 9, 10.0), ("B", "mem", 17, None)]


def test_sheet_choice_and_fallback(spark):
    cells = _cells(spark, [("Notes", [["x"], ["1"]]), ("logA", [["ts"]]), ("xB", [["time", "v"]])])
    got = sorted((r.hint or "", r.sheet_idx) for r in logs.select_log_sheets(cells).collect())
    assert got == [("", 0)]
    cells = _cells(spark, [("logA", [["ts", "v"], ["2025-01-01 00:00", 1]]), ("Summary", [["x"]])])
    got = sorted((r.hint, r.sheet_name) for r in logs.select_log_sheets(cells).collect())
    assert got == [("A", "logA")]


def test_time_cells(spark):
    rows = [["Time", "v"], ["45000", 1], ["45000.5", 2], ["09:30", 3], ["2025-08-21", 4], ["2025-08-21 07:05:09.9", 5]]
    cells = _cells(spark, [("A", rows)])
    times = {r.row_idx: r.ts_utc for r in logs.normalize_log_times(cells, logs.select_log_sheets(cells)).collect()}
    assert times == {1: T(2023, 3, 15), 2: T(2023, 3, 15, 12), 5: T(2025, 8, 21, 7, 5, 9)}


def test_instant_without_values_still_merges(spark):
    cells = _cells(spark, [("A", [["ts", "v"], ["2025-01-01 00:00", None], ["2025-01-01 01:00", 2]])])
    merged = {r.ts_utc.hour: r["values"] for r in logs.merge_log_sheets(cells, logs.select_log_sheets(cells)).collect()}
    assert merged == {0: {}, 1: {"A_v": "2"}}

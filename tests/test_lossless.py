"""Inputs that must not be lost: long fields, dated numbers, strict workbooks, failed reads, tables in many files."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from sheetseries.functions.spreadsheet import decode_csv, decode_xlsx
from sheetseries.plans.ingest_jobs import touched_daily_stats
from sheetseries.schemas import READINGS


def test_long_csv_field_is_decoded():
    assert [c[4] for c in decode_csv(b"a," + b"x" * 200_000)] == ["a", "x" * 200_000]


@pytest.mark.parametrize("base", ["http://schemas.openxmlformats.org/spreadsheetml/2006/main", "http://purl.oclc.org/ooxml/spreadsheetml/main"])
def test_dated_number_keeps_its_literal_in_both_kinds_of_workbook(base):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{base}"><sheets><sheet name="S"/></sheets></workbook>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{base}"><cellXfs><xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{base}"><sheetData><row r="1"><c r="A1" s="0"><v>46000</v></c></row></sheetData></worksheet>')
    assert list(decode_xlsx(data.getvalue())) == [(0, "S", 0, 0, "46000", "number")]


def test_blank_and_missing_regions_are_one_series(spark):
    at = dt.datetime(2026, 3, 1, 9, 30)
    rows = [("c", region, "W", "p", at, value, "m", at, "s") for region, value in (("", 1.0), (None, 3.0))]
    readings = spark.createDataFrame(rows, READINGS)
    stats = touched_daily_stats(readings, readings.limit(1)).collect()
    assert len(stats) == 1 and 2.0 in stats[0].asDict().values()

"""Values worked out by hand: counts per file, attachments, archive places, repeated log times, workspace sheets, the board."""

from __future__ import annotations

import datetime as dt

from sheetseries.operators import catalogs, files, logs, mail_ops
from sheetseries.schemas import CELLS, READINGS, TABLES

NOON = dt.datetime(2026, 8, 31, 12, 5, 9, tzinfo=dt.timezone.utc)


def test_spreadsheets_by_the_end_of_their_name(spark):
    names = ["a.xlsx", "B.XLS", "c.xlsm.pdf", "d.csv ", None, "e.XlsB", ".csv", "xlsx", "f.tar.xlsm"]
    mail = [("m", [(k, name, 100 + k) for k, name in enumerate(names, 1)]), ("empty", [])]
    schema = f"entry_id string, attachments {TABLES['mail_items']['attachments'].dataType.simpleString()}"
    mails = spark.createDataFrame(mail, schema)
    assert {(r.position, r.file_id, r.extension) for r in mail_ops.spreadsheet_attachments(mails).collect()} == {
        (1, 101, ".xlsx"), (2, 102, ".xls"), (6, 106, ".xlsb"), (7, 107, ".csv"), (9, 109, ".xlsm")}
    assert [tuple(r)[1:] for r in mail_ops.first_spreadsheet(mails).collect()] == [(1, "a.xlsx", 101)]


def test_last_row_of_a_second_stays(spark):
    at, later = NOON.replace(tzinfo=None), NOON.replace(tzinfo=None) + dt.timedelta(seconds=1)
    times = spark.createDataFrame([(1, 0, "A", 5, at), (1, 0, "A", 3, at), (1, 0, "A", 4, later), (1, 1, "B", 1, at), (2, 0, "A", 2, at)],
                                  "file_id long, sheet_idx int, sheet_name string, row_idx int, ts_utc timestamp")
    assert {(r.file_id, r.sheet_idx, r.ts_utc, r.row_idx) for r in logs.dedupe_log_timestamps(times).collect()} == {
        (1, 0, at, 5), (1, 0, later, 4), (1, 1, at, 1), (2, 0, at, 2)}


def test_workspace_sheet_or_the_first(spark):
    sheets = [(1, 0, "Summary"), (1, 1, " live "), (1, 2, "LIVE"), (2, 0, "Other"), (2, 1, "alive")]
    cells = spark.createDataFrame([(f, s, name, 0, 0, name, "text", None) for f, s, name in sheets], CELLS)
    assert {tuple(r) for r in files.workspace_sheets(cells, " Live").collect()} == {(1, 1), (2, 0)}


def test_board_shows_the_latest_reading_beside_the_two_day_mean(spark):
    def row(client, parameter, day, hour, value):
        return (client, None, "LIVE", parameter, dt.datetime(2026, 1, day, hour, 30), value, "<m>", None, "Live")

    rows = [row("A", "cpu", 1, 9, 100.0), row("A", "cpu", 3, 9, 1.0), row("A", "cpu", 3, 17, 2.0), row("A", "cpu", 7, 9, 5.0),
            row("A", "mem", 3, 17, 8.0), row("A", "old", 1, 9, 8.0), row(" ", "cpu", 7, 9, 1.0)]
    board = catalogs.auto_cycle_board(spark.createDataFrame(rows, READINGS)).collect()
    # Days with data are 3 and 7 January: (1.5 + 5) / 2.  Only cpu has a reading at the newest instant.
    assert [(r.client, r.parameter, r.latest_ts, r.value, r.days_mean) for r in board] == [("A", "cpu", dt.datetime(2026, 1, 7, 9, 30), 5.0, 3.25)]

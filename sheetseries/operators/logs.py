"""Row logs: workbooks with one row per instant and one column per parameter.

Per file, sheets are chosen by name hints, each chosen sheet's time column is
found and converted to UTC seconds, repeated seconds keep the last row, and
the remaining columns become long readings with sheet and parameter kept
apart.  A merged wide form (one row per file and instant) and its melt are
offered for consumers that want the two-step route.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import parse_number
from ..functions.text import is_blank, strip_ws
from ..sources.workbooks import by_file
from .files import decoded

# Names of a log's time column (trimmed, any case); the leftmost such column wins.
TIME_COLUMN_NAMES = ("timestamp", "time", "datetime", "ts", "date_time")
# Default sheet hints of a row-log workbook.
DEFAULT_HINTS = ("A", "B", "C")
# Sheet name given to a merged column whose name has no underscore.
NO_SHEET = "SHEET"

_ISO = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})"
    r"(?::([0-9]{2})(?:[.,][0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
# Days between the spreadsheet serial-date epoch (1899-12-30) and 1970-01-01.
_SERIAL_EPOCH_DAYS = 25569
# Serial days of the years 1 to 9999; other numbers are no times.
_SERIAL_DAYS = (-693593, 2958465)


def is_log_file(name: Column) -> Column:
    """Row-log workbooks: the lower-cased name contains ``_log_`` and ends with ``.xlsx``."""
    low = F.lower(name)
    return F.contains(low, F.lit("_log_")) & F.endswith(low, F.lit(".xlsx"))


def select_log_sheets(cells: DataFrame, hints: Sequence[str] = DEFAULT_HINTS) -> DataFrame:
    """Per file and hint, the first sheet whose name contains the hint (any case).

    When none of a file's chosen sheets has a row below its header, the file
    gives one row for its first sheet with a NULL hint instead.
    """
    ok = decoded(cells)
    sheets = ok.select("file_id", "sheet_idx", "sheet_name").distinct()
    hint_list = F.array(*[F.lit(h) for h in hints])
    matched = sheets.select(
        "file_id", "sheet_idx", "sheet_name",
        F.explode(F.filter(hint_list, lambda h: F.contains(F.lower("sheet_name"), F.lower(h)))).alias("hint"),
    )
    chosen = matched.groupBy("file_id", "hint").agg(F.min("sheet_idx").alias("sheet_idx"))
    chosen = chosen.join(sheets, ["file_id", "sheet_idx"])
    with_rows = ok.where(F.col("row_idx") >= 1).select("file_id", "sheet_idx").distinct()
    usable = chosen.join(with_rows, ["file_id", "sheet_idx"], "left_semi").select("file_id").distinct()
    fallback = (
        sheets.where(F.col("sheet_idx") == 0)
        .join(usable, "file_id", "left_anti")
        .select("file_id", F.lit(None).cast("string").alias("hint"), "sheet_idx", "sheet_name")
    )
    kept = chosen.join(usable, "file_id", "left_semi").select("file_id", "hint", "sheet_idx", "sheet_name")
    return kept.unionByName(fallback)


def _iso_instant(t: Column) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(t, _ISO, i)

    seconds = F.when(part(6) == "", F.lit(0)).otherwise(part(6).try_cast("int"))
    zone = F.when(part(7).isin("", "Z"), F.lit("+00:00")).otherwise(part(7))
    ts = F.try_make_timestamp(
        part(1).try_cast("int"), part(2).try_cast("int"), part(3).try_cast("int"),
        part(4).try_cast("int"), part(5).try_cast("int"), seconds, zone,
    )
    return F.when(F.regexp_like(t, F.lit(_ISO)), ts)


def _serial_instant(t: Column) -> Column:
    number = parse_number(t)
    days = F.when(number.between(*_SERIAL_DAYS), number)
    secs = F.floor(F.round((days - F.lit(_SERIAL_EPOCH_DAYS)) * F.lit(86400), 6))
    return F.when(days.isNotNull(), F.timestamp_seconds(secs))


def log_instant(text: Column) -> Column:
    """A log time cell as a UTC instant truncated to the second, or NULL.

    ISO 8601 date and time (``T`` or space, optional seconds and fraction,
    optional ``Z`` or offset, none meaning UTC) or a spreadsheet serial day
    number.  A bare time or date, and other text, give NULL.
    """
    t = strip_ws(text)
    return F.date_trunc("second", F.coalesce(_iso_instant(t), _serial_instant(t)))


def _chosen_cells(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Cells of the chosen sheets with, per row, its instant and whether it is the row kept for that second.

    All values come from windows over the cells of one sheet, so after one
    shuffle by file nothing is joined back: the time column (leftmost named
    like a time, else column 0), each column's trimmed header, each row's
    instant, and the last row written for each (sheet, second).
    """
    chosen = sheets.select("file_id", "sheet_idx").distinct()
    c = by_file(decoded(cells)).where(F.col("row_idx").isNotNull()).join(
        chosen, ["file_id", "sheet_idx"], "left_semi"
    )
    sheet = Window.partitionBy("file_id", "sheet_idx")
    column = Window.partitionBy("file_id", "sheet_idx", "col_idx")
    row = Window.partitionBy("file_id", "sheet_idx", "row_idx")
    named = (F.col("row_idx") == 0) & F.lower(strip_ws("text")).isin(*TIME_COLUMN_NAMES)
    c = (
        c.withColumn("time_col", F.coalesce(F.min(F.when(named, F.col("col_idx"))).over(sheet), F.lit(0)))
        .withColumn("parameter", F.max(F.when(F.col("row_idx") == 0, strip_ws("text"))).over(column))
        .withColumn(
            "ts_utc",
            F.max(
                F.when((F.col("row_idx") >= 1) & (F.col("col_idx") == F.col("time_col")), log_instant(F.col("text")))
            ).over(row),
        )
    )
    second = Window.partitionBy("file_id", "sheet_idx", "ts_utc")
    return c.where(F.col("ts_utc").isNotNull()).withColumn(
        "is_last", F.col("row_idx") == F.max("row_idx").over(second)
    )


def normalize_log_times(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Every data row of the chosen sheets whose time cell converts, with its UTC instant."""
    c = _chosen_cells(cells, sheets)
    return c.where(F.col("col_idx") == F.col("time_col")).select(
        "file_id", "sheet_idx", "sheet_name", "row_idx", "ts_utc"
    )


def dedupe_log_timestamps(times: DataFrame) -> DataFrame:
    """One row per file, sheet and second: the one written last (largest row_idx)."""
    return times.groupBy("file_id", "sheet_idx", "sheet_name", "ts_utc").agg(F.max("row_idx").alias("row_idx"))


def log_values(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Non-blank cells of the kept time rows, outside the time column, with their trimmed header.

    Output: file_id, sheet_idx, sheet_name, ts_utc, col_idx, parameter, text.
    """
    c = _chosen_cells(cells, sheets)
    kept = c.where(F.col("is_last") & (F.col("col_idx") != F.col("time_col")) & ~is_blank("text"))
    return kept.select(
        "file_id", "sheet_idx", "sheet_name", "ts_utc", "col_idx",
        F.coalesce(F.col("parameter"), F.lit("")).alias("parameter"), "text",
    )


def log_readings(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Long readings of row logs: sheet and parameter apart; text cells stay with a NULL value."""
    v = log_values(cells, sheets)
    return v.select("file_id", "sheet_name", "parameter", "ts_utc", parse_number(F.col("text")).alias("value"))


def _rank_in(order: Sequence[str], name: Column) -> Column:
    """The place of ``name`` in ``order``; names that are not in it come after all of them."""
    rank = F.lit(len(order))
    for place, wanted in reversed(list(enumerate(order))):
        rank = F.when(name == wanted, place).otherwise(rank)
    return rank.alias("rank")


def merge_log_sheets(cells: DataFrame, sheets: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Per file and instant, a map ``{sheet}_{header}`` -> cell text over all chosen sheets.

    Every instant kept in any chosen sheet appears, with an empty map when its
    row has no other non-blank cell.  The full outer merge on time is one
    grouping by (file, instant), so any number of sheets merges in one shuffle.
    Columns stand in workbook order, but those of the sheets named in ``order`` come first, in that order.
    """
    c = _chosen_cells(cells, sheets).where(F.col("is_last"))
    filled = (F.col("col_idx") != F.col("time_col")) & ~is_blank("text")
    entry = F.when(
        filled,
        F.struct(
            _rank_in(order, F.col("sheet_name")), F.col("sheet_idx"), F.col("col_idx"),
            F.concat_ws("_", F.col("sheet_name"), F.coalesce(F.col("parameter"), F.lit(""))).alias("k"),
            F.col("text").alias("v"),
        ),
    )
    grouped = c.groupBy("file_id", "ts_utc").agg(F.array_sort(F.collect_list(entry)).alias("__e"))
    return grouped.select(
        "file_id", "ts_utc",
        F.map_from_entries(F.transform("__e", lambda e: F.struct(e["k"], e["v"]))).alias("values"),
    )


def unpivot_merged_log(merged: DataFrame, sheet_name_map: dict[str, str] | None = None) -> DataFrame:
    """Melt a merged log: split each key at its first ``_`` into sheet and parameter.

    ``sheet_name_map`` optionally renames the sheet part (names not in it are kept).
    """
    e = merged.select("file_id", "ts_utc", F.explode("values").alias("key", "text"))
    has_sep = F.instr("key", "_") > 0
    sheet = F.when(has_sep, F.substring_index("key", "_", 1)).otherwise(F.lit(NO_SHEET))
    if sheet_name_map:
        lookup = F.create_map(*[F.lit(x) for kv in sheet_name_map.items() for x in kv])
        sheet = F.coalesce(F.try_element_at(lookup, sheet), sheet)
    return e.select(
        "file_id", "ts_utc",
        sheet.alias("sheet"),
        F.when(has_sep, F.expr("substr(key, instr(key, '_') + 1)")).otherwise(F.col("key")).alias("parameter"),
        parse_number(F.col("text")).alias("value"),
        "text",
    )

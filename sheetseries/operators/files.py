"""Operators on decoded cells and on the report archive: sheets, grids, headers, latest files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from ..sources.workbooks import by_file

# A report time header: month/day, an optional - _ or space, hour and a two-digit minute.
# Day and hour take two digits whenever the rest can still match (greedy with backtracking).
TIME_HEADER = r"^([0-9]{1,2})/([0-9]{1,2})[-_ ]?([0-9]{1,2})([0-9]{2})$"
# Year used for headers when the owning mail has no received time.
DEFAULT_HEADER_YEAR = 2026


def decoded(cells: DataFrame) -> DataFrame:
    """Cells of files that decoded (error rows removed)."""
    return cells.where(F.col("error").isNull())


def list_sheets(cells: DataFrame) -> DataFrame:
    """One row per decoded file and sheet, empty sheets included, in workbook order."""
    return decoded(cells).select("file_id", "sheet_idx", "sheet_name").distinct()


def header_instant(text: Column, year: Column) -> Column:
    """The UTC instant a report header denotes in ``year``, or NULL when it is not a valid time header."""
    t = strip_ws(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, TIME_HEADER, i).try_cast("int")

    matched = F.regexp_like(t, F.lit(TIME_HEADER))
    ts = F.try_make_timestamp(year, part(1), part(2), part(3), part(4), F.lit(0))
    return F.when(matched, ts)


def parse_time_headers(cells: DataFrame, file_years: DataFrame) -> DataFrame:
    """Every header cell (row 0) with the instant it denotes; ``file_years`` gives (file_id, year)."""
    heads = decoded(cells).where(F.col("row_idx") == 0)
    with_year = heads.join(file_years, "file_id", "left")
    year = F.coalesce(F.col("year"), F.lit(DEFAULT_HEADER_YEAR))
    return with_year.select(
        "file_id", "sheet_idx", "col_idx", F.col("text").alias("header"),
        header_instant(F.col("text"), year).alias("ts_utc"),
    )


def grid(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Raw grid of chosen sheets: header texts and every row from 1 to the last, NULL for blanks.

    ``sheets`` selects (file_id, sheet_idx) plus any columns to carry along.
    Each row is assembled from at most one sheet width of cells; the sheet's
    width, header and extent are window values over its rows, and rows
    without cells are generated in the gaps between rows that have them.
    """
    chosen = by_file(decoded(cells)).join(
        sheets.select("file_id", "sheet_idx"), ["file_id", "sheet_idx"], "left_semi"
    ).where(F.col("row_idx").isNotNull())
    rows = chosen.groupBy("file_id", "sheet_idx", "sheet_name", "row_idx").agg(
        F.map_from_entries(F.collect_list(F.struct("col_idx", "text"))).alias("__m"),
        F.max("col_idx").alias("__mc"),
    )
    whole = Window.partitionBy("file_id", "sheet_idx")
    ordered = Window.partitionBy("file_id", "sheet_idx").orderBy("row_idx")
    rows = (
        rows.withColumn("__last_col", F.max("__mc").over(whole))
        .withColumn("__head", F.first(F.when(F.col("row_idx") == 0, F.col("__m")), ignorenulls=True).over(whole))
        .withColumn("__next", F.lead("row_idx").over(ordered))
        .withColumn("__first", F.row_number().over(ordered) == 1)
    )
    start = F.when(F.col("__first") & (F.col("row_idx") > 1), F.lit(1)).otherwise(F.col("row_idx"))
    end = F.coalesce(F.col("__next") - 1, F.col("row_idx"))
    filled = rows.select("*", F.explode(F.sequence(start, F.greatest(start, end))).alias("__r")).where(
        F.col("__r") >= 1
    )
    width = F.sequence(F.lit(0), F.col("__last_col"))
    filled = filled.withColumn("__own", F.when(F.col("__r") == F.col("row_idx"), F.col("__m")))
    out = filled.select(
        "file_id", "sheet_idx", "sheet_name", F.col("__r").alias("row_idx"),
        F.transform(width, lambda i: F.try_element_at(F.col("__head"), i)).alias("headers"),
        F.transform(width, lambda i: F.try_element_at(F.col("__own"), i)).alias("cells"),
    )
    extra = [c for c in sheets.columns if c not in ("file_id", "sheet_idx")]
    if extra:
        out = out.join(sheets, ["file_id", "sheet_idx"])
    return out


def sheet_grid(cells: DataFrame) -> DataFrame:
    """Grid of the first sheet of every decoded file."""
    firsts = decoded(cells).where(F.col("sheet_idx") == 0).select("file_id", "sheet_idx").distinct()
    return grid(cells, firsts).select("file_id", "sheet_name", "row_idx", "headers", "cells")


# Archive paths of spreadsheets: .xls followed by any characters but slash or dot, or .csv (any case).
ARCHIVE_SPREADSHEET = r"(?i)(\.xls[^/.]*|\.csv)$"
# Folder name that stands for a region-less pair in the archive.
NO_REGION_DIR = "__no_region__"


def archive_pairs(archive: DataFrame) -> DataFrame:
    """Archive listing with the pair read from the path: client is segment 2, region segment 3."""
    seg = F.split(F.col("path"), "/")
    region = F.try_element_at(seg, F.lit(3))
    return archive.withColumn("client", F.try_element_at(seg, F.lit(2))).withColumn(
        "region", F.when(region != NO_REGION_DIR, region)
    )


def latest_archive_files(archive: DataFrame, include_csv: bool = True) -> DataFrame:
    """Each pair's most recently modified spreadsheet file (ties: smaller path).

    Only path, modified and length are read, so file bytes never leave the scan.
    With ``include_csv=False`` only workbooks count.
    """
    pattern = ARCHIVE_SPREADSHEET if include_csv else r"(?i)\.xls[^/.]*$"
    listing = archive_pairs(archive.select("path", "modified", "length")).where(
        F.regexp_like(F.col("path"), F.lit(pattern))
    )
    order = F.struct(
        F.coalesce(-F.unix_micros("modified"), F.lit(2**62).cast("bigint")).alias("k0"),
        F.col("path").alias("k1"),
    )
    best = listing.groupBy("client", "region").agg(
        F.min(F.struct(order.alias("o"), "path", "modified", "length")).alias("b")
    )
    return best.select("client", "region", "b.path", "b.modified", "b.length")


def workspace_sheets(cells: DataFrame, workspace: str) -> DataFrame:
    """Per decoded file, the first sheet named like ``workspace`` (trimmed, any case), else sheet 0."""
    want = workspace.strip().upper()
    sheets = list_sheets(cells)
    named = sheets.where(F.upper(strip_ws("sheet_name")) == F.lit(want))
    first_named = named.groupBy("file_id").agg(F.min("sheet_idx").alias("named_idx"))
    files = sheets.select("file_id").distinct().join(first_named, "file_id", "left")
    return files.select("file_id", F.coalesce(F.col("named_idx"), F.lit(0)).alias("sheet_idx"))


# The same results stated in DuckDB SQL over the input tables (views named after them), for the tests.
LATEST_ARCHIVE_FILES_SQL = r"""
WITH f AS (
  SELECT split_part(path, '/', 2) AS client,
         CASE WHEN split_part(path, '/', 3) = '__no_region__' THEN NULL ELSE split_part(path, '/', 3) END AS region,
         path, timezone('UTC', modified) AS modified, length
  FROM report_archive WHERE regexp_matches(path, '(?i)(\.xls[^/.]*|\.csv)$')
)
SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY client, region ORDER BY modified DESC, path) = 1"""

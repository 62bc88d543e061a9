"""Jobs over spreadsheet files: decoding, sheet listings, grids, headers and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import files as file_ops
from ..sources.mailbox import latest_export
from ..sources.tables import read_table
from ..sources.workbooks import decode_cells, spreadsheet_files


def attachment_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Cells of every spreadsheet attachment."""
    session.prepare(spark)
    files = read_table(spark, tables, "attachment_files").select("file_id", "name", "content")
    return decode_cells(spreadsheet_files(files))


def attachment_years(spark: SparkSession, tables: str) -> DataFrame:
    """(file_id, year): the UTC year of each attachment's mail, from its latest export row."""
    mails = latest_export(read_table(spark, tables, "mail_items").select("entry_id", "exported_at", "received"))
    files = read_table(spark, tables, "attachment_files").select("file_id", "entry_id")
    return files.join(mails.select("entry_id", F.year("received").alias("year")), "entry_id", "left").select(
        "file_id", "year"
    )


def run_decode_attachment_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Every spreadsheet attachment as cells, with error rows for undecodable files."""
    return attachment_cells(spark, tables)


def run_list_sheets(spark: SparkSession, tables: str) -> DataFrame:
    """Sheet names of every decodable spreadsheet attachment."""
    return file_ops.list_sheets(attachment_cells(spark, tables))


def run_sheet_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Raw grid of every decoded attachment's first sheet."""
    # The cells feed two branches (sheet choice and grid); decode them once.
    return file_ops.sheet_grid(session.cut(attachment_cells(spark, tables)))


def run_parse_time_headers(spark: SparkSession, tables: str) -> DataFrame:
    """Every header cell with the instant it denotes."""
    return file_ops.parse_time_headers(attachment_cells(spark, tables), attachment_years(spark, tables))


def run_latest_archive_files(spark: SparkSession, tables: str) -> DataFrame:
    """Each pair's newest spreadsheet in the report archive."""
    session.prepare(spark)
    return file_ops.latest_archive_files(read_table(spark, tables, "report_archive"))


def run_workspace_sheet(spark: SparkSession, tables: str, workspace: str = "LIVE") -> DataFrame:
    """Grid of the workspace's sheet (else the first) in each pair's newest archived workbook."""
    session.prepare(spark)
    archive = read_table(spark, tables, "report_archive")
    latest = file_ops.latest_archive_files(archive).withColumn("file_id", F.xxhash64("path"))
    listing = archive.select("path", "content").join(latest.select("path", "file_id"), "path")
    name = F.regexp_extract("path", r"[^/]*$", 0)
    cells = session.cut(decode_cells(listing.select("file_id", name.alias("name"), "content")))
    chosen = file_ops.workspace_sheets(cells, workspace).join(
        latest.select("file_id", "client", "region", "path"), "file_id"
    )
    return file_ops.grid(cells, chosen).select(
        "client", "region", "path", "sheet_name", "row_idx", "headers", "cells"
    )

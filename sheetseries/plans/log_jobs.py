"""Jobs over row-log workbooks attached to report mail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import logs
from ..sources.tables import read_table
from ..sources.workbooks import decode_cells


def log_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Cells of every row-log workbook attachment."""
    session.prepare(spark)
    files = read_table(spark, tables, "attachment_files").select("file_id", "name", "content")
    return decode_cells(files.where(logs.is_log_file(F.col("name"))))


def _chosen(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    # Sheet choice and the per-sheet steps all read the cells; decode them once.
    cells = session.cut(log_cells(spark, tables))
    return cells, logs.select_log_sheets(cells)


def run_select_log_sheets(spark: SparkSession, tables: str) -> DataFrame:
    """The sheet each hint chooses in every row-log workbook."""
    return _chosen(spark, tables)[1]


def run_normalize_log_times(spark: SparkSession, tables: str) -> DataFrame:
    """Data rows of chosen log sheets with their UTC instant."""
    cells, sheets = _chosen(spark, tables)
    return logs.normalize_log_times(cells, sheets).select("file_id", "sheet_name", "row_idx", "ts_utc")


def run_dedupe_log_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    """One row per sheet and second, the last written."""
    cells, sheets = _chosen(spark, tables)
    return logs.dedupe_log_timestamps(logs.normalize_log_times(cells, sheets)).select(
        "file_id", "sheet_name", "ts_utc", "row_idx"
    )


def run_merge_log_sheets(spark: SparkSession, tables: str) -> DataFrame:
    """Each row-log workbook merged on time into one map of columns per instant."""
    cells, sheets = _chosen(spark, tables)
    return logs.merge_log_sheets(cells, sheets)


def run_unpivot_merged_log(spark: SparkSession, tables: str) -> DataFrame:
    """The merged row logs melted back to long rows."""
    cells, sheets = _chosen(spark, tables)
    return logs.unpivot_merged_log(logs.merge_log_sheets(cells, sheets))


def run_ingest_row_logs(spark: SparkSession, tables: str) -> DataFrame:
    """Row-log workbooks as long readings with sheet and parameter kept apart."""
    cells, sheets = _chosen(spark, tables)
    return logs.log_readings(cells, sheets)


def log_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Row-log files that could not be decoded, with the reason."""
    return log_cells(spark, tables).where(F.col("error").isNotNull()).select("file_id", "error")

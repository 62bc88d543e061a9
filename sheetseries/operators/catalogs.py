"""Dashboard catalogs: scopes and workspaces with data, and the auto-cycling board."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank, strip_ws
from ..schemas import SERIES
from .joins import join_null_safe
from .readings import latest_aligned
from .stats import compute_stats_days


def scope_catalog(readings: DataFrame, workspace: str | None = None) -> DataFrame:
    """Sorted distinct scopes with data; a NULL region shows as ''; blank clients and workspaces are left out."""
    rows = readings.where(~is_blank("client") & ~is_blank("workspace"))
    if workspace is not None:
        rows = rows.where(F.upper(strip_ws("workspace")) == F.lit(workspace.strip().upper()))
    return (
        rows.select("client", F.coalesce(F.col("region"), F.lit("")).alias("region"), "workspace")
        .distinct()
        .orderBy("client", "region", "workspace")
    )


def workspace_catalog(readings: DataFrame) -> DataFrame:
    """Per pair (NULL regions equal), the sorted distinct non-blank workspaces and their count."""
    ws = F.when(~is_blank("workspace"), F.col("workspace"))
    return (
        readings.groupBy("client", "region")
        .agg(F.array_sort(F.collect_set(ws)).alias("workspaces"))
        .withColumn("n_workspaces", F.size("workspaces").cast("int"))
    )


def auto_cycle_board(readings: DataFrame) -> DataFrame:
    """Each latest aligned reading of every catalogued scope with its series' two-day rolling mean."""
    listed = readings.where(~is_blank("client") & ~is_blank("workspace"))
    latest = latest_aligned(listed, ordered=False)
    means = compute_stats_days(listed, 2).select(*SERIES, F.col("summary_mean").alias("days_mean")).distinct()
    board = join_null_safe(latest, means, SERIES, "left")
    return board.select(*SERIES, "sheet_name", "latest_ts", "value", "days_mean").orderBy(
        "client", "region", "workspace", "parameter", "sheet_name"
    )


# The same results stated in DuckDB SQL over the input tables (views named after them), for the tests.
SCOPE_CATALOG_SQL = r"""
SELECT DISTINCT client, coalesce(region, '') AS region, workspace FROM stored_readings
WHERE NOT regexp_matches(coalesce(client, ''), '^\s*$') AND NOT regexp_matches(coalesce(workspace, ''), '^\s*$')
ORDER BY client, region, workspace"""

WORKSPACE_CATALOG_SQL = r"""
SELECT client, region,
       list_sort(list_distinct(list(workspace) FILTER (WHERE NOT regexp_matches(workspace, '^\s*$')))) AS workspaces,
       CAST(len(list_distinct(list(workspace) FILTER (WHERE NOT regexp_matches(workspace, '^\s*$')))) AS INTEGER)
         AS n_workspaces
FROM stored_readings GROUP BY client, region"""

"""Jobs over the stored readings table: statistics, snapshots, catalogs, checks, retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from .. import session
from ..operators import catalogs, corrections, readings, slots, stats, store, unusual
from ..sources.tables import read_table

UTC = dt.timezone.utc
MID_YEAR = dt.datetime(2026, 7, 1, tzinfo=UTC)


def _readings(spark: SparkSession, tables: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, tables, "stored_readings")


def run_daily_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Daily mean, peak and trough of every series over its whole history."""
    return stats.daily_stats(_readings(spark, tables))


def run_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rolling summary of every series' daily statistics over the whole history."""
    return stats.daily_summary(stats.daily_stats(_readings(spark, tables)))


def run_monthly_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly mean of every series."""
    return stats.monthly_stats(_readings(spark, tables))


def run_monthly_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rolling summary of every series' monthly means."""
    return stats.monthly_summary(stats.monthly_stats(_readings(spark, tables)).drop("n"))


def run_period_range(spark: SparkSession, tables: str) -> DataFrame:
    """First and last instant of every scope."""
    return stats.period_range(_readings(spark, tables))


def run_last_n_days(spark: SparkSession, tables: str, n: int = 6) -> DataFrame:
    """Each scope's readings on its last six days with data."""
    return readings.last_n_days(_readings(spark, tables), n)


def run_last_n_months(spark: SparkSession, tables: str, n: int = 6) -> DataFrame:
    """Each scope's readings in its last six months with data."""
    return readings.last_n_months(_readings(spark, tables), n)


def run_compute_stats_days(spark: SparkSession, tables: str, n: int = 2) -> DataFrame:
    """Dashboard statistics: last two days with data per scope, with summaries and range."""
    return stats.compute_stats_days(_readings(spark, tables), n)


def run_compute_stats_months(spark: SparkSession, tables: str, n: int = 2) -> DataFrame:
    """Dashboard statistics: last two months with data per scope, with summaries and range."""
    return stats.compute_stats_months(_readings(spark, tables), n)


def run_latest_aligned(spark: SparkSession, tables: str) -> DataFrame:
    """Every scope's readings at its newest instant."""
    return readings.latest_aligned(_readings(spark, tables))


def run_latest_per_parameter(spark: SparkSession, tables: str) -> DataFrame:
    """Every series' readings at its own newest instant."""
    return readings.latest_per_parameter(_readings(spark, tables))


def run_snapshot_at_slot(
    spark: SparkSession, tables: str, date: str = "2026-03-16", slot: str = "09:30", sheet: str | None = None
) -> DataFrame:
    """All readings at one report slot of one date."""
    return readings.snapshot_at_slot(_readings(spark, tables), date, slot, sheet)


def run_scope_catalog(spark: SparkSession, tables: str, workspace: str | None = None) -> DataFrame:
    """Sorted distinct scopes with data, for the auto-cycling dashboard."""
    return catalogs.scope_catalog(_readings(spark, tables), workspace)


def run_workspace_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Per pair, its sorted workspaces with data."""
    return catalogs.workspace_catalog(_readings(spark, tables))


def run_head_readings(
    spark: SparkSession,
    tables: str,
    client: str = "Harrowgate Mutual",
    region: str | None = "APAC",
    workspace: str | None = None,
    limit: int = 20,
) -> DataFrame:
    """The newest raw rows of one pair."""
    return readings.head_readings(_readings(spark, tables), client, region, workspace, limit)


def run_scope_readings(
    spark: SparkSession,
    tables: str,
    client: str = "Harrowgate Mutual",
    region: str | None = " EMEA ",
    workspace: str = "live",
) -> DataFrame:
    """One scope's readings with the dashboard's matching rules."""
    return readings.scope_readings(_readings(spark, tables), client, region, workspace)


def run_auto_cycle_board(spark: SparkSession, tables: str) -> DataFrame:
    """Dashboard board: every scope's latest aligned readings with their two-day rolling mean."""
    return catalogs.auto_cycle_board(_readings(spark, tables))


def run_validate_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of the stored table that break its rules, with the reasons."""
    return readings.validate_readings(_readings(spark, tables))


def run_expire_readings(
    spark: SparkSession,
    tables: str,
    now: dt.datetime = dt.datetime(2026, 8, 31, 12, 0, tzinfo=UTC),
    months: int = 6,
) -> DataFrame:
    """Readings that survive retention of ``months`` before ``now``."""
    return readings.expire_readings(_readings(spark, tables), now, months)


def run_stale_scopes(spark: SparkSession, tables: str, now: dt.datetime = MID_YEAR, missed: int = 1) -> DataFrame:
    """Scopes that have been silent for at least ``missed`` report slots."""
    return slots.stale_scopes(_readings(spark, tables), now, missed)


def run_reading_gaps(spark: SparkSession, tables: str, now: dt.datetime = MID_YEAR) -> DataFrame:
    """Every run of report slots that a series missed."""
    return slots.reading_gaps(_readings(spark, tables), now)


def run_stats_over_fetch_window(
    spark: SparkSession, tables: str, now: dt.datetime = MID_YEAR, hours: int = 240
) -> DataFrame:
    """Daily statistics of the readings received within the lookback."""
    return stats.stats_of_received(_readings(spark, tables), now, hours)


def run_unusual_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Readings far from their series' values on its last seven days with data."""
    return unusual.unusual_readings(_readings(spark, tables))


def run_repair_readings(spark: SparkSession, tables: str) -> DataFrame:
    """The stored readings repaired in a fresh table, with the numbers of dropped and moved rows in a table beside it."""
    stored, path = _readings(spark, tables), f"{session.run_dir(spark, 'repair')}/readings"
    store.write_readings(stored, path)
    counts = corrections.repair_table(spark, path)
    spark.createDataFrame([tuple(counts.values())], ", ".join(f"{name} long" for name in counts)).write.parquet(f"{path}_repairs")
    return store.read_readings(spark, path)

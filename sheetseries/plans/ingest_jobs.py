"""Ingest jobs: report mail and archived files to readings, merged into the readings table.

Each job builds ``stamps`` (one row per file and pair to ingest, with its
provenance and its place in the apply order), decodes only those files,
reshapes them and merges the offered readings by key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions.text import blank_to_null, stripped_or_null
from ..operators import mail_ops, registry_ops, store
from ..operators.corrections import reading_revisions
from ..operators.files import archive_pairs
from ..operators.joins import join_null_safe, sorted_if_many
from ..operators.reshape import ingest_counts, report_readings, stamp_provenance
from ..operators.stats import daily_stats
from ..schemas import READING_COLUMNS, SERIES
from ..sources.tables import read_table
from ..sources.workbooks import decode_cells
from .mail_jobs import DEFAULT_NOW, subscriptions_with_senders

UNKNOWN_MESSAGE = "<unknown>"
# Which of several readings of one key was written last.
ORDER = ["file_order", "col_idx", "row_idx"]
# Archived files that can be read as reports.
INGESTIBLE = r"(?i)\.(xlsx|xlsm|csv)$"


def _stamps(matches: DataFrame, order: list[str]) -> DataFrame:
    """Matched mails with their first spreadsheet, as ingest stamps ordered by ``order``."""
    return matches.where(F.col("first_sheet").isNotNull()).select(
        F.col("first_sheet.file_id").alias("file_id"),
        F.col("client"),
        blank_to_null("region").alias("region"),
        F.coalesce(blank_to_null("best_key"), F.lit(UNKNOWN_MESSAGE)).alias("message_id"),
        F.col("received").alias("received_utc"),
        F.struct(*[F.col(c) for c in order]).alias("file_order"),
    )


def stamp_years(stamps: DataFrame) -> DataFrame:
    """(file_id, year): headers of a mailed file take the UTC year of its mail's received time."""
    return stamps.groupBy("file_id").agg(F.max(F.year("received_utc")).alias("year"))


def _offered(spark: SparkSession, tables: str, stamps: DataFrame, one_plan: bool = False) -> tuple[DataFrame, DataFrame]:
    """Decode the stamped attachments; return (saved stamps, offered readings with provenance and order)."""
    stamps = session.saved(stamps, "stamps")
    files = read_table(spark, tables, "attachment_files").select("file_id", "name", "content")
    files = files.join(stamps.select("file_id").distinct(), "file_id", "left_semi")
    readings = report_readings(decode_cells(files), stamp_years(stamps), one_plan=one_plan)
    return stamps, stamp_provenance(readings, stamps)


def _mailbox(spark: SparkSession, tables: str) -> DataFrame:
    return mail_ops.scanned_identified(read_table(spark, tables, "mail_items"), None, None)


def cycle_stamps(spark: SparkSession, tables: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Stamps of one fetch cycle: each subscription's newest report spreadsheet."""
    mails = _mailbox(spark, tables)
    subs = subscriptions_with_senders(spark, tables)
    matches = mail_ops.match_reports(mails, subs, now).where(F.col("first_sheet").isNotNull())
    chosen = mail_ops.newest_per_subscription(
        matches.select(
            "client", "region", "entry_id", "best_key", "received",
            "first_sheet.position", "first_sheet.name", "first_sheet.file_id",
        )
    )
    return chosen.select(
        "file_id",
        "client",
        blank_to_null("region").alias("region"),
        F.coalesce(blank_to_null("best_key"), F.lit(UNKNOWN_MESSAGE)).alias("message_id"),
        F.col("received").alias("received_utc"),
        F.struct("received", "best_key", "client", "region").alias("file_order"),
        "entry_id", "name",
        F.col("region").alias("sub_region"),
    )


def all_match_stamps(spark: SparkSession, tables: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Stamps of every matching report mail, ordered by first export, received, best key, pair."""
    mails = _mailbox(spark, tables)
    subs = subscriptions_with_senders(spark, tables).withColumn("hours", F.lit(None).cast("int"))
    matches = mail_ops.match_reports(mails, subs, now)
    return _stamps(matches, ["first_exported_at", "received", "best_key", "client", "region"])


def run_unpivot_reports(spark: SparkSession, tables: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Long readings of every matched report attachment, before de-duplication."""
    session.prepare(spark)
    mails = _mailbox(spark, tables)
    subs = subscriptions_with_senders(spark, tables)
    stamps = _stamps(mail_ops.match_reports(mails, subs, now), ["received"])
    _, offered = _offered(spark, tables, stamps, one_plan=True)
    return offered.select(*READING_COLUMNS, "file_id", "sheet_idx", "row_idx", "col_idx")


def run_ingest_counts(spark: SparkSession, tables: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Readings offered and distinct parameters per matched (pair, file)."""
    session.prepare(spark)
    mails = _mailbox(spark, tables)
    subs = subscriptions_with_senders(spark, tables)
    stamps = _stamps(mail_ops.match_reports(mails, subs, now), ["received"])
    return ingest_counts(*_offered(spark, tables, stamps))


def _merge(spark: SparkSession, tables: str, offered: DataFrame) -> DataFrame:
    stored = read_table(spark, tables, "stored_readings")
    return store.merge_readings(stored, offered, ORDER)


def run_ingest_mailbox_cycle(spark: SparkSession, tables: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Readings table after one fetch cycle over every subscription."""
    session.prepare(spark)
    _, offered = _offered(spark, tables, cycle_stamps(spark, tables, now))
    return _merge(spark, tables, offered)


def run_backfill_mailbox_all(spark: SparkSession, tables: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Readings table rebuilt from every matching report mail, applied in arrival order."""
    session.prepare(spark)
    _, offered = _offered(spark, tables, all_match_stamps(spark, tables, now))
    return _merge(spark, tables, offered)


def run_reading_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Every change of a reading's value across the stored table and all report mails, with the mail that made it."""
    session.prepare(spark)
    _, offered = _offered(spark, tables, all_match_stamps(spark, tables))
    return reading_revisions(read_table(spark, tables, "stored_readings"), offered)


def request_subscriptions(spark: SparkSession, tables: str) -> DataFrame:
    """Valid on-demand requests as subscriptions, each with its own clock (requested_at)."""
    entries = read_table(spark, tables, "registry_entries")
    requests = read_table(spark, tables, "fetch_requests")
    status = registry_ops.validate_requests(requests, entries)
    ok = requests.join(status.where(F.col("status") == "ok"), "request_id", "left_semi")
    subs = ok.select(
        "request_id",
        "requested_at",
        stripped_or_null("client").alias("client"),
        stripped_or_null("region").alias("region"),
        F.when(F.col("subject_hint").isNull(), F.lit(registry_ops.DEFAULT_HINT))
        .otherwise(F.col("subject_hint"))
        .alias("subject_hint"),
        F.greatest(F.coalesce(F.col("hours"), F.lit(registry_ops.DEFAULT_HOURS)), F.lit(1)).alias("hours"),
    )
    senders = registry_ops.resolve_senders(subs.select("client", "region"), entries)
    return join_null_safe(subs, senders, ["client", "region"], "left")


def requested_stamps(spark: SparkSession, tables: str) -> DataFrame:
    """Stamps of on-demand ingest: each valid request's newest matching report, in request order."""
    mails = _mailbox(spark, tables)
    subs = request_subscriptions(spark, tables)
    subs = subs.withColumn("now", F.col("requested_at"))
    matches = mail_ops.match_reports(mails, subs, None, carry=("request_id", "requested_at"))
    chosen = mail_ops.newest_per_subscription(
        matches.where(F.col("first_sheet").isNotNull()).select(
            "request_id", "requested_at", "client", "region", "entry_id", "best_key", "received",
            "first_sheet.file_id",
        ),
        keys=("request_id",),
    )
    stamps = chosen.select(
        "file_id",
        "client",
        "region",
        F.coalesce(blank_to_null("best_key"), F.lit(UNKNOWN_MESSAGE)).alias("message_id"),
        F.col("received").alias("received_utc"),
        F.struct("requested_at", "request_id").alias("file_order"),
    )
    return stamps


def run_ingest_requested_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Readings table after ingesting each valid request's newest matching report."""
    session.prepare(spark)
    _, offered = _offered(spark, tables, requested_stamps(spark, tables))
    return _merge(spark, tables, offered)


def archive_stamps(archive: DataFrame) -> DataFrame:
    """Archived report files to ingest (.xlsx, .xlsm, .csv), with pair, provenance and order."""
    files = archive_pairs(archive.select("path", "modified")).where(
        F.regexp_like(F.col("path"), F.lit(INGESTIBLE))
    )
    return files.select(
        F.xxhash64("path").alias("file_id"),
        "path",
        "client",
        "region",
        F.lit(UNKNOWN_MESSAGE).alias("message_id"),
        F.col("modified").alias("received_utc"),
        F.struct("modified", "path").alias("file_order"),
    )


def archive_offered(spark: SparkSession, archive: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(stamps, cells, offered readings) for every ingestible archived file."""
    stamps = archive_stamps(archive)
    files = archive.where(F.regexp_like(F.col("path"), F.lit(INGESTIBLE))).select(
        F.xxhash64("path").alias("file_id"), F.regexp_extract("path", r"[^/]*$", 0).alias("name"), "content"
    )
    cells = decode_cells(files)
    years = stamps.select("file_id", F.year("received_utc").alias("year"))
    offered = stamp_provenance(report_readings(cells, years), stamps.drop("path"))
    return stamps, cells, offered


def run_ingest_report_files(spark: SparkSession, tables: str) -> DataFrame:
    """Readings table after ingesting every archived spreadsheet, upserting by key."""
    session.prepare(spark)
    _, _, offered = archive_offered(spark, read_table(spark, tables, "report_archive"))
    return _merge(spark, tables, offered)


def run_refresh_touched_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Daily statistics recomputed only for the series and dates an archive ingest touched."""
    session.prepare(spark)
    _, _, offered = archive_offered(spark, read_table(spark, tables, "report_archive"))
    offered = session.saved(offered.select(*READING_COLUMNS, *ORDER), "offered")
    touched = touched_series(offered)
    # Of the stored table, only the touched series and dates are merged.
    stored = of_series(read_table(spark, tables, "stored_readings"), touched)
    return touched_daily_stats(store.merge_readings(stored, offered, ORDER), offered)


def touched_series(offered: DataFrame) -> DataFrame:
    """The distinct (series, date) pairs of the readings; a blank region is none, as in the statistics."""
    region = blank_to_null("region")
    return offered.withColumn("region", region).select(*SERIES, F.to_date("ts_utc").alias("date")).distinct()


def of_series(readings: DataFrame, touched: DataFrame) -> DataFrame:
    """The readings of the given series and dates, unchanged; ``touched`` may leave out columns of the series."""
    rows = readings.withColumnRenamed("region", "own_region").withColumn("region", blank_to_null("own_region"))
    rows = join_null_safe(rows.withColumn("date", F.to_date("ts_utc")), touched, touched.columns, "left_semi")
    return rows.drop("region", "date").withColumnRenamed("own_region", "region").select(*readings.columns)


def touched_daily_stats(readings: DataFrame, offered: DataFrame) -> DataFrame:
    """Daily statistics of ``readings`` restricted to the (series, date) pairs ``offered`` touched."""
    return daily_stats(of_series(readings, touched_series(offered)))


def ingest_archive_files(spark: SparkSession, archive: DataFrame, table_path: str) -> tuple[list[str], DataFrame, DataFrame]:
    """Ingest archived report files into the table at ``table_path``.

    Returns the rewritten months, the undecodable files with their error
    (skipped, not fatal) and the offered rows and parameters per file.
    Re-ingesting the same files rewrites nothing.
    """
    session.prepare(spark)
    stamps, cells, offered = archive_offered(spark, archive)
    offered = session.cut(offered)
    months = store.upsert_readings(spark, table_path, offered, ORDER)
    errors = cells.where(F.col("error").isNotNull()).select("file_id", "error").join(
        stamps.select("file_id", "path"), "file_id"
    )
    counts = ingest_counts(stamps, offered).join(stamps.select("file_id", "path"), "file_id")
    return months, errors, counts


def backfill(spark: SparkSession, tables: str, table_path: str, now: dt.datetime = DEFAULT_NOW) -> list[str]:
    """Apply every matching report mail, in arrival order, to the table at ``table_path``."""
    session.prepare(spark)
    _, offered = _offered(spark, tables, all_match_stamps(spark, tables, now))
    return store.upsert_readings(spark, table_path, offered, ORDER)


def ingest_requests(spark: SparkSession, tables: str, table_path: str) -> tuple[DataFrame, list[str]]:
    """Validate every on-demand request and ingest the valid ones into ``table_path``.

    Returns every request's status (invalid ones ingest nothing) and the rewritten months.
    """
    session.prepare(spark)
    status = registry_ops.validate_requests(
        read_table(spark, tables, "fetch_requests"), read_table(spark, tables, "registry_entries")
    )
    _, offered = _offered(spark, tables, requested_stamps(spark, tables))
    months = store.upsert_readings(spark, table_path, offered, ORDER)
    return status, months


def refresh_daily_stats_table(spark: SparkSession, stats_path: str, readings: DataFrame, offered: DataFrame) -> DataFrame:
    """Recompute daily statistics only for the series and dates ``offered`` touched, and store them.

    The stored statistics table at ``stats_path`` is partitioned by month of
    the date; only the touched months are read and rewritten, and within them
    only the touched (series, date) rows are replaced.  Returns the fresh rows.
    """
    fresh = touched_daily_stats(readings, offered).withColumn("stats_month", F.date_format("date", "yyyy-MM"))
    fresh = session.cut(fresh)
    touched = offered.select(*SERIES, F.to_date("ts_utc").alias("date")).distinct()
    touched = touched.withColumn("stats_month", F.date_format("date", "yyyy-MM"))
    store.replace_rows(spark, stats_path, fresh, SERIES + ["date"], "stats_month", touched)
    return fresh.drop("stats_month")


def write_daily_stats(readings: DataFrame, stats_path: str) -> None:
    """Create a stored table of daily statistics, by month."""
    stats = daily_stats(readings).withColumn("stats_month", F.date_format("date", "yyyy-MM"))
    stats.write.partitionBy("stats_month").parquet(stats_path)


def read_daily_stats(spark: SparkSession, stats_path: str) -> DataFrame:
    """The stored daily statistics; dates that lost all their readings are left out."""
    return spark.read.parquet(stats_path).where("max IS NOT NULL").drop("stats_month")


def refresh_stats_of_keys(spark: SparkSession, table_path: str, stats_path: str, keys: DataFrame) -> None:
    """Bring stored daily statistics up to date after the readings of ``keys`` changed or went.

    Only the touched months are read, and only the touched series and dates computed.  A date without
    readings keeps a row without values, so that its month is written even if nothing else is left in it.
    """
    date = F.to_date("ts_utc").alias("date")
    touched = keys.select("client", blank_to_null("region").alias("region"), "parameter", date).distinct()
    touched = sorted_if_many(session.saved(touched, "touched"))
    touched = touched.withColumn("stats_month", F.date_format("date", "yyyy-MM"))
    months = [r[0] for r in touched.select("stats_month").distinct().collect()]
    if not months:
        return
    by = ["client", "region", "parameter", "date"]
    rows = of_series(store.read_readings(spark, table_path, months), touched.select(*by))
    fresh = daily_stats(rows).withColumn("stats_month", F.date_format("date", "yyyy-MM"))
    fresh = sorted_if_many(session.saved(fresh, "fresh-stats"))
    old = join_null_safe(spark.read.parquet(stats_path).where(F.col("stats_month").isin(months)), touched, by, "left_semi")
    gone = join_null_safe(old, fresh, SERIES + ["date"], "left_anti").select(*SERIES, "date", "stats_month")
    store.replace_rows(spark, stats_path, fresh.unionByName(gone, allowMissingColumns=True), by, "stats_month", touched)

"""Jobs over the exported mailbox: scans, identities, matching and listings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import mail_ops, registry_ops, senders
from ..operators.joins import join_null_safe
from ..sources.mailbox import scan_mailbox
from ..sources.registry import scan_registry
from ..sources.tables import read_table

UTC = dt.timezone.utc
# The fetch time the mailbox jobs use unless told otherwise.
DEFAULT_NOW = dt.datetime(2026, 9, 1, 0, 0, tzinfo=UTC)


def _mail(spark: SparkSession, tables: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, tables, "mail_items")


def subscriptions_with_senders(spark: SparkSession, tables: str) -> DataFrame:
    """Planned subscriptions with their strictly resolved senders."""
    entries = read_table(spark, tables, "registry_entries")
    subs = registry_ops.plan_subscriptions(entries)
    senders = registry_ops.resolve_senders(subs.select("client", "region"), entries)
    return join_null_safe(subs, senders, ["client", "region"], "left")


def run_scan_mailbox(spark: SparkSession, tables: str, now: dt.datetime = DEFAULT_NOW, hours: int = 240) -> DataFrame:
    """Mail items of the lookback window, one row per mail."""
    return scan_mailbox(_mail(spark, tables), now, hours)


def run_identify_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Sender and identifiers of every mail."""
    return mail_ops.identify_messages(_mail(spark, tables))


def run_spreadsheet_attachments(spark: SparkSession, tables: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Spreadsheet attachments of the listed mails."""
    return mail_ops.spreadsheet_attachments(scan_mailbox(_mail(spark, tables), now, 240))


def run_filter_allowed_senders(
    spark: SparkSession, tables: str, client: str | None = None, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Listed mails from allowed senders, globally or for one client."""
    mails = mail_ops.scanned_identified(_mail(spark, tables), now, 240)
    flat = scan_registry(read_table(spark, tables, "registry_entries"))
    if client is None:
        allowed = registry_ops.allowed_senders(flat)
    else:
        allowed = registry_ops.allowed_senders_per_client(flat).where(F.col("client") == client)
    return mail_ops.filter_allowed(mails, allowed).select("entry_id", "sender", "received", "subject")


def run_match_reports(spark: SparkSession, tables: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Every subscription's matching report mails."""
    mails = mail_ops.scanned_senders(_mail(spark, tables), None, None)
    subs = subscriptions_with_senders(spark, tables)
    return mail_ops.match_reports(mails, subs, now).select(
        "client", "region", "entry_id", "received", "subject", "sender"
    )


def chosen_reports(spark: SparkSession, tables: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Per subscription, the newest matching mail with a spreadsheet, and that spreadsheet."""
    mails = mail_ops.scanned_identified(_mail(spark, tables), None, None)
    subs = subscriptions_with_senders(spark, tables)
    matches = mail_ops.match_reports(mails, subs, now).where(F.col("first_sheet").isNotNull())
    candidates = matches.select(
        "client", "region", "entry_id", "best_key", "received",
        "first_sheet.position", "first_sheet.name", "first_sheet.file_id",
    )
    return mail_ops.newest_per_subscription(candidates)


def run_latest_report_per_subscription(
    spark: SparkSession, tables: str, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Per subscription, its newest report mail carrying a spreadsheet."""
    return chosen_reports(spark, tables, now).select(
        "client", "region", "entry_id", "best_key", "received", "position", "name", "file_id"
    )


def run_recent_mail(
    spark: SparkSession, tables: str, now: dt.datetime = DEFAULT_NOW, hours: int = 240, limit: int = 20
) -> DataFrame:
    """The newest allowed mails of the lookback window."""
    hours = max(1, min(720, int(hours)))
    mails = mail_ops.scanned_identified(_mail(spark, tables), now, hours)
    allowed = registry_ops.allowed_senders(scan_registry(read_table(spark, tables, "registry_entries")))
    return mail_ops.recent_mail(mails, allowed, limit)


def run_recent_mail_per_client(
    spark: SparkSession, tables: str, now: dt.datetime = DEFAULT_NOW, hours: int = 240, limit: int = 20
) -> DataFrame:
    """Every registry client's newest allowed mails."""
    hours = max(1, min(720, int(hours)))
    mails = mail_ops.scanned_identified(_mail(spark, tables), now, hours)
    per_client = registry_ops.allowed_senders_per_client(
        scan_registry(read_table(spark, tables, "registry_entries"))
    )
    return mail_ops.recent_mail_per_client(mails, per_client, limit)


def run_recent_mail_per_sender(
    spark: SparkSession, tables: str, now: dt.datetime = DEFAULT_NOW, hours: int = 240, limit: int = 20
) -> DataFrame:
    """Every sender's newest mails, known to the registry or not."""
    mails = mail_ops.scanned_identified(_mail(spark, tables), now, max(1, min(720, int(hours))))
    return mail_ops.recent_mail_per_sender(mails, limit)


def run_sender_counts(spark: SparkSession, tables: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Mails of the lookback window per lower-cased sender."""
    return mail_ops.sender_counts(mail_ops.scanned_senders(_mail(spark, tables), now, 240))


def run_sender_mismatch_mail(spark: SparkSession, tables: str) -> DataFrame:
    """Report-like mails whose sender is not the one that the registry has for the pair they name."""
    needed = ["entry_id", "exported_at", "item_class", "received", "subject", "smtp_address", "sender_type",
              "exchange_address", "sender_address", "attachments"]
    mails = mail_ops.with_first_spreadsheet(scan_mailbox(_mail(spark, tables).select(*needed), None, None))
    sender = mail_ops.sender_address(*[F.col(c) for c in ("smtp_address", "sender_type", "exchange_address", "sender_address")])
    mails = mails.where(F.col("first_sheet").isNotNull()).select("entry_id", "received", "subject", sender.alias("sender"))
    return senders.sender_mismatches(mails, subscriptions_with_senders(spark, tables))

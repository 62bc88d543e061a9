"""The exported mailbox: one row per mail per export run, collapsed to one row per mail."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Item class of an ordinary mail in the export; other classes are meeting items, reports, etc.
MAIL_ITEM_CLASS = 43

MAIL_COLUMNS = [
    "entry_id", "item_class", "received", "subject", "sender_name", "smtp_address", "sender_type",
    "exchange_address", "sender_address", "internet_message_id", "headers", "search_key",
    "conversation_id", "attachments",
]


def latest_export(mail: DataFrame) -> DataFrame:
    """One row per ``entry_id``: its latest export row, plus ``first_exported_at``.

    A mail appears in one to three overlapping export runs and sometimes twice
    in one run; rows equal in (entry_id, exported_at) are copies.  The collapse
    is an aggregate, so copies are merged map-side before the shuffle and a
    mail with very many copies never lands whole in one task.
    """
    others = [c for c in mail.columns if c not in ("entry_id", "exported_at")]
    latest = F.max(F.struct("exported_at", *others)).alias("__latest")
    collapsed = mail.groupBy("entry_id").agg(latest, F.min("exported_at").alias("first_exported_at"))
    return collapsed.select(
        "entry_id", *[F.col(f"__latest.{c}").alias(c) for c in ["exported_at", *others]], "first_exported_at"
    )


def scan_mailbox(mail: DataFrame, now: dt.datetime | None, hours: int | None = 240) -> DataFrame:
    """Mail items received at or after ``now - hours`` (at least one hour), one row per mail.

    A NULL received time passes and there is no upper bound.  With ``now`` or
    ``hours`` set to None the time filter is skipped.  Columns that ``mail`` lacks are left out.
    """
    latest = latest_export(mail)
    keep = F.col("item_class") == MAIL_ITEM_CLASS
    if now is not None and hours is not None:
        since = now - dt.timedelta(hours=max(1, int(hours)))
        keep = keep & (F.col("received").isNull() | (F.col("received") >= F.lit(since)))
    return latest.where(keep).select("entry_id", "first_exported_at", *[c for c in MAIL_COLUMNS[1:] if c in mail.columns])

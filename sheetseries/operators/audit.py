"""Outcome of every subscription in a fetch cycle, and the append-only ingest log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import session
from .joins import join_null_safe
from .store import read_if_present

# Outcomes in the order they are checked.
OUTCOMES = ("no_sender", "no_mail", "file_missing", "ingest_failed", "success")


def ingest_audit(
    subscriptions: DataFrame, chosen: DataFrame, files: DataFrame, cells: DataFrame, offered: DataFrame
) -> DataFrame:
    """One outcome per subscription, with the readings its file offered and the cycle's success count.

    ``subscriptions`` has client, region and sender; ``chosen`` the picked file
    per subscription; ``files`` the available attachment ids; ``cells`` the
    decoded cells of the chosen files; ``offered`` their stamped readings.
    """
    pick = chosen.select("client", "region", "file_id")
    out = join_null_safe(subscriptions.select("client", "region", "sender"), pick, ["client", "region"], "left")
    present = files.select("file_id").distinct().withColumn("__present", F.lit(True))
    failed = cells.where(F.col("error").isNotNull()).select("file_id").distinct().withColumn("__failed", F.lit(True))
    # Offered readings carry the pair as typed in the subscription when it is known.
    pair_region = F.col("sub_region") if "sub_region" in offered.columns else F.col("region")
    counts = offered.groupBy("client", pair_region.alias("region"), "file_id").agg(
        F.count(F.lit(1)).alias("__rows")
    )
    out = out.join(present, "file_id", "left").join(failed, "file_id", "left")
    out = join_null_safe(out, counts, ["client", "region", "file_id"], "left")
    outcome = (
        F.when(F.col("sender").isNull(), "no_sender")
        .when(F.col("file_id").isNull(), "no_mail")
        .when(F.col("__present").isNull(), "file_missing")
        .when(F.col("__failed").isNotNull(), "ingest_failed")
        .otherwise("success")
    )
    rows = F.when(F.col("outcome") == "success", F.coalesce("__rows", F.lit(0))).otherwise(0).cast("bigint")
    out = out.withColumn("outcome", outcome).withColumn("rows", rows)
    out = session.saved(out.select("client", "region", "outcome", "rows"), "outcomes")
    successes, total = out.agg(F.count_if(F.col("outcome") == "success"), F.count("*")).first()
    return out.withColumn("successes", F.lit(successes).cast("long")).withColumn("total", F.lit(total).cast("long"))


def append_ingest_log(outcomes: DataFrame, chosen: DataFrame, path: str, created_at: dt.datetime) -> None:
    """Append one ingest-log row per subscription outcome (provider, pair, sender, mail, status).

    A cycle is known by ``created_at``: run again, it logs only subscriptions that it hasn't logged yet.
    """
    details = chosen.select("client", "region", "best_key", "received")
    rows = join_null_safe(outcomes, details, ["client", "region"], "left")
    rows = rows.select(
        F.lit("mailbox").alias("provider"),
        "client",
        "region",
        F.col("best_key").alias("message_id"),
        F.col("received").alias("received_at"),
        F.col("outcome").alias("status"),
        F.when(F.col("outcome") != "success", F.col("outcome")).alias("error_text"),
        F.col("rows"),
        F.lit(created_at).alias("created_at"),
    )
    log = read_if_present(rows.sparkSession, path)
    if log is not None:
        rows = join_null_safe(rows, log.where(F.col("created_at") == F.lit(created_at)), ["client", "region"], "left_anti")
    rows.write.mode("append").parquet(path)

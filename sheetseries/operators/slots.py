"""Report slots: which scopes fell silent, and which reports a series lacks.

Reports are due three times a day, at 01:30, 09:30 and 17:30 UTC.  Slots are numbered from 1970 on, so
the slots between two instants are a difference of numbers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import SCOPE, SERIES
from .readings import by_scope

#: Seconds from one slot to the next, and from midnight to the first.
EVERY, FIRST = 8 * 3600, 90 * 60


def slot_number(instant: Column) -> Column:
    """The number of the last slot at or before ``instant``."""
    return F.floor((F.unix_seconds(instant) - FIRST) / EVERY)


def slot_instant(number: Column) -> Column:
    return F.timestamp_seconds(number * EVERY + FIRST)


def _until(readings: DataFrame, now: dt.datetime) -> DataFrame:
    """Readings up to ``now``: headers without a year can land in the future and would hide a gap."""
    return by_scope(readings).where(F.col("ts_utc") <= F.lit(now))


def stale_scopes(readings: DataFrame, now: dt.datetime, slots: int = 1) -> DataFrame:
    """Scopes without any reading for at least ``slots`` slots up to ``now``, with their newest instant."""
    latest = _until(readings, now).groupBy(*SCOPE).agg(F.max("ts_utc").alias("latest_ts"))
    missed = slot_number(F.lit(now)) - slot_number(F.col("latest_ts"))
    return latest.withColumn("missed_slots", missed).where(F.col("missed_slots") >= max(1, slots))


def reading_gaps(readings: DataFrame, now: dt.datetime) -> DataFrame:
    """Every unbroken run of slots that a series missed between its first reading and ``now``.

    Readings at other times of day fill no slot.  The windows see one row per series and slot.
    """
    at = F.col("ts_utc")
    filled = _until(readings, now).groupBy(*SERIES, slot_number(at).alias("slot")).agg(
        F.bool_or(at == slot_instant(slot_number(at))).alias("on_time"))
    series = Window.partitionBy(*SERIES)
    # The slot before a series' first reading is not missed, whether or not it is filled.
    known = filled.withColumn("first", F.min("slot").over(series)).where(F.col("on_time") | (F.col("slot") == F.col("first")))
    following = F.coalesce(F.lead("slot").over(series.orderBy("slot")), slot_number(F.lit(now)) + 1)
    return known.withColumn("missed_slots", following - F.col("slot") - 1).where("missed_slots > 0").select(
        *SERIES, slot_instant(F.col("slot") + 1).alias("gap_start"),
        slot_instant(F.col("slot") + F.col("missed_slots")).alias("gap_end"), "missed_slots")

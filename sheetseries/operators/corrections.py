"""Corrections of stored readings: their history, and the repair of rows that should never have been stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session
from ..schemas import KEY, READING_COLUMNS
from . import store
from .joins import are_few, join_null_safe

#: A label cell that was empty once became this parameter.
EMPTY_LABEL = "nan"
#: A reading can't be this long after its report arrived, so its year was guessed wrong.
DAYS_AHEAD = 183
#: Values, stored or written, that one task puts in order.
_TASK_STEPS = 100_000


def reading_revisions(stored: DataFrame, offered: DataFrame) -> DataFrame:
    """Every change of a reading's value: from the stored table through all files in their order.

    ``offered`` has file_id, file_order, col_idx and row_idx.  Within a file the rightmost column, then the
    bottom row, gives a key's value.  A file that repeats the current value makes no revision, and stored
    readings that no file changes have none.  Only the files that offer one key meet in one place.
    """
    cell = F.struct("col_idx", "row_idx", "value", "message_id", "received_utc")
    writes = offered.groupBy("file_order", "file_id", *KEY).agg(F.max(cell).alias("w")).select(
        *KEY, "file_order", "file_id", "w.value", "w.message_id", "w.received_utc")
    writes = session.saved(writes, "writes")
    first = stored.select(*KEY, "value")
    few = are_few(writes)
    if few:  # looking up the keys of many writes would cost as much as taking all stored values along
        first = join_null_safe(first, writes.select(*KEY).distinct(), KEY, "left_semi")
    steps = writes.withColumn("is_file", F.lit(True)).unionByName(first.withColumn("is_file", F.lit(False)), allowMissingColumns=True)
    # Readings of one report sheet and instant travel together, so what they share of their mail packs well.  As packed
    # rows hide what sorting them takes, their number gives the number of tasks.
    most = writes.count() + (writes if few else stored).count()
    steps = steps.repartition(most // _TASK_STEPS + 1, "client", "region", "sheet_name", "ts_utc")
    by_key = Window.partitionBy(*KEY).orderBy("is_file", "file_order", "file_id")
    steps = steps.withColumn("old_value", F.lag("value").over(by_key))
    changes = steps.where(F.col("is_file") & ~F.col("value").eqNullSafe(F.col("old_value")))
    return changes.select(
        *KEY, F.row_number().over(by_key).cast("long").alias("revision"), "old_value", F.col("value").alias("new_value"),
        "message_id", "received_utc")


def _in_year(ts: Column, year: Column) -> Column:
    """The same month, day and time in another year; NULL where that has no such day."""
    return F.try_make_timestamp(year, F.month(ts), F.day(ts), F.hour(ts), F.minute(ts), F.date_part(F.lit("SECOND"), ts))


def _latest_fitting(ts: Column, received: Column) -> Column:
    """``ts`` in the latest year in which it exists and isn't too long after ``received``."""
    limit = received + F.make_dt_interval(F.lit(DAYS_AHEAD))
    # 29 February may be missing for seven years in a row.
    years = F.sequence(F.year(limit) - 8, F.year(limit))
    return F.array_max(F.filter(F.transform(years, lambda y: _in_year(ts, y)), lambda t: t <= limit))


def planned_repairs(readings: DataFrame) -> DataFrame:
    """The readings with ``action``: drop, move or keep, and in ``new_ts`` the instant that each should have.

    Dropped: an empty label stored as text, and values that are infinite or not a number.  Moved: instants
    more than half a year after their report arrived, whose year was guessed wrong as headers have none.
    """
    value, ahead = F.col("value"), F.col("received_utc") + F.make_dt_interval(F.lit(DAYS_AHEAD))
    broken = (F.col("parameter") == EMPTY_LABEL) | F.isnan(value) | (F.abs(value) == float("inf"))
    moved = F.coalesce(F.col("ts_utc") > ahead, F.lit(False))
    return readings.withColumn("action", F.when(broken, "drop").when(moved, "move").otherwise("keep")).withColumn(
        "new_ts", F.when(moved, _latest_fitting(F.col("ts_utc"), F.col("received_utc"))).otherwise(F.col("ts_utc")))


def repair_readings(readings: DataFrame) -> DataFrame:
    """The repaired table; see ``planned_repairs``.

    Where a moved reading meets another one under its new key, the one received last stays, and of equal
    ones the one that was stored under the earlier instant.  Repairing the result changes nothing.  Only the
    keys that readings move to are looked at for such meetings.
    """
    planned = planned_repairs(readings).where("action <> 'drop'").withColumnRenamed("ts_utc", "old_ts").withColumnRenamed("new_ts", "ts_utc")
    targets = session.saved(planned.where("action = 'move'").select(*KEY).distinct(), "moved-keys")
    met = join_null_safe(planned, targets, KEY, "left_semi")
    payload = [c for c in READING_COLUMNS if c not in KEY]
    order = F.struct(F.coalesce(F.unix_micros("received_utc"), F.lit(-(2**62))), -F.unix_micros("old_ts"))
    settled = met.groupBy(*KEY).agg(F.max_by(F.struct(*payload), order).alias("b")).select(*KEY, "b.*")
    return join_null_safe(planned, targets, KEY, "left_anti").select(*READING_COLUMNS).unionByName(settled.select(*READING_COLUMNS))


def repair_table(spark: SparkSession, path: str) -> dict[str, int]:
    """Repair the readings table at ``path``, changing only what is wrong, and count the rows by what befell them.

    ``dropped`` and ``moved`` are rows that broke a rule; ``replaced`` are those that made way for another one.
    """
    before = store.read_readings(spark, path)
    after = session.saved(repair_readings(before), "repaired")
    counts = {r.action: r["count"] for r in planned_repairs(before).groupBy("action").count().collect()}
    gone = join_null_safe(before.select(*KEY), after, KEY, "left_anti")
    new = join_null_safe(after, before.select(*READING_COLUMNS), READING_COLUMNS, "left_anti")
    store.upsert_readings(spark, path, new.withColumn("one", F.lit(1)), ["one"], session.saved(gone, "gone"))
    return {"dropped": counts.get("drop", 0), "moved": counts.get("move", 0),
            "replaced": counts.get("keep", 0) + counts.get("move", 0) - after.count()}

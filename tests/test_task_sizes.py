"""What one task or one join takes on stays the same however many readings there are."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sheetseries.operators import corrections, joins
from sheetseries.schemas import  READINGS

AT = dt.datetime(2026, 3, 1, 9, 30)


@pytest.fixture()
def readings(spark):
    rows = [("c", None, "W", "p", AT + dt.timedelta(hours=h), float(h), "m", AT, "s") for h in range(4)]
    return spark.createDataFrame(rows, READINGS)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_revisions_send_no_large_table_to_all_executors(readings, monkeypatch):
    cell = {c: F.lit(1) for c in ("file_id", "file_order", "col_idx", "row_idx")}
    offered = readings.where("value > 1").withColumn("value", F.col("value") + 1).withColumns(cell)
    assert "BroadcastHashJoin" in _plan(corrections.reading_revisions(readings, offered))
    monkeypatch.setattr(joins, "_MOST_SENT", 1)
    changes = corrections.reading_revisions(readings, offered)
    assert "BroadcastHashJoin" not in _plan(changes)
    assert sorted((r.old_value, r.new_value) for r in changes.collect()) == [(2.0, 3.0), (3.0, 4.0)]


def test_many_revisions_are_found_in_one_shuffle(spark, monkeypatch):
    stored = [("c", None, "W", p, AT, v, "m", AT, "s") for p, v in (("p", 1.0), ("p", 1.0), ("q", 5.0), ("unchanged", 7.0))]
    later = [("c", None, "W", p, AT, v, f"m{f}", None, "s", f, f, 1, 1) for p, v, f in (
        ("p", 1.0, 1), ("p", 2.0, 2), ("p", 2.0, 3), ("p", 1.0, 4), ("q", None, 1), ("new", 3.0, 1))]
    stored = spark.createDataFrame(stored, READINGS)
    order = "file_id long, file_order long, col_idx int, row_idx int"
    offered = spark.createDataFrame(later, T.StructType(READINGS.fields + T.StructType.fromDDL(order).fields))
    found = []
    for most in (joins._MOST_SENT, 1):
        monkeypatch.setattr(joins, "_MOST_SENT", most)
        changes = corrections.reading_revisions(stored, offered)
        assert most > 1 or _plan(changes).count("Exchange") == 1
        found.append(sorted((r.parameter, r.revision, str(r.old_value), str(r.new_value), r.message_id) for r in changes.collect()))
    assert found[0] == found[1] == [
        ("new", 1, "None", "3.0", "m1"), ("p", 1, "1.0", "2.0", "m2"), ("p", 2, "2.0", "1.0", "m4"), ("q", 1, "5.0", "None", "m1")]


def test_values_to_revise_are_ordered_in_more_tasks_if_many(readings, monkeypatch):
    monkeypatch.setattr(corrections, "_TASK_STEPS", 2)
    cell = {c: F.lit(1) for c in ("file_id", "file_order", "col_idx", "row_idx")}
    changes = corrections.reading_revisions(readings, readings.withColumn("value", F.col("value") + 1).withColumns(cell))
    assert "hashpartitioning(client" in _plan(changes) and changes.rdd.getNumPartitions() == 5

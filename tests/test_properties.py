"""Properties: unique keys, subsets, partition independence, round trips and plan shape."""

from __future__ import annotations

import collections
from hypothesis import strategies as st
from sheetseries.plans import ingest_jobs, mail_jobs, readings_jobs
from sheetseries.schemas import KEY


def _bag(df):
    return collections.Counter(map(tuple, df.collect()))


def test_merged_table_has_unique_keys(spark, tiny):
    merged = ingest_jobs.run_backfill_mailbox_all(spark, tiny)
    assert merged.groupBy(*KEY).count().where("count > 1").count() == 0


def test_aligned_rows_are_a_subset_of_per_parameter_rows(spark, small):
    cols = ["client", "region", "workspace", "parameter", "ts_utc", "value", "sheet_name"]
    aligned = _bag(readings_jobs.run_latest_aligned(spark, small).select(*cols))
    per_param = _bag(readings_jobs.run_latest_per_parameter(spark, small).select(*cols))
    assert not aligned - per_param


def test_results_do_not_depend_on_partitioning(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _bag(readings_jobs.run_compute_stats_days(spark, small))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = _bag(readings_jobs.run_compute_stats_days(spark, small))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


_cell = st.one_of(st.none(), st.integers(-999, 999).map(lambda c: c / 10), st.sampled_from(["n/a", "x", " "]))


def test_plan_shape(spark, small):
    snap = readings_jobs.run_snapshot_at_slot(spark, small)
    plan = snap._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts_utc), EqualTo(ts_utc," in plan
    daily = readings_jobs.run_daily_stats(spark, small)
    plan = daily._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<client:string,region:string,workspace:string,parameter:string,ts_utc:timestamp,value:double>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    # Picks of a value with its time aggregate map-side before the shuffle, so hot series are safe.
    assert "partial_min(CASE WHEN isnotnull(value" in plan and "partial_try_sum" in plan
    chosen = mail_jobs.run_latest_report_per_subscription(spark, small)
    assert "partial_min(struct(" in chosen._jdf.queryExecution().executedPlan().toString()
    unpivot = ingest_jobs.run_unpivot_reports(spark, small)
    plan = unpivot._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "BatchEvalPython" not in plan
    matches = mail_jobs.run_match_reports(spark, small)
    matches.write.format("noop").mode("overwrite").save()
    final = matches._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final

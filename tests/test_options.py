"""Less common inputs and options: folded headers, odd times, a missing registry, chosen orders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sheetseries.operators import logs, mail_ops, registry_ops
from sheetseries.plans import registry_jobs
from sheetseries.schemas import CELLS
from sheetseries.sources.registry import scan_registry


@pytest.mark.parametrize(("headers", "found"), [
    ("From: a\r\nMessage-ID:\r\n <abc@h>\r\nTo: b", "<abc@h>"), ("message-id: \n\t<a@h> x\n", "<a@h>"), ("MESSAGE-ID : plain \r\n", "plain"),
    ("Message-ID:\r\nTo: <b@h>", None), ("Subject: x\r\n message-id: <no@h>\r\nTo: b", None), (None, None), ("Message-ID: <a\r\n b@h>", "<a b@h>")])
def test_message_id_header(spark, headers, found):
    row = spark.createDataFrame([(headers,)], "headers string").select(mail_ops.header_message_id(F.col("headers"))).first()
    assert row[0] == found


def test_impossible_times_are_none(spark):
    texts = ["99999999999999", "-99999999999999", "1e300", "2958465.5", "46023.5", "2958466"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(logs.log_instant(F.col("t")).cast("string")).collect()
    assert [r[0] is None for r in got] == [True, True, True, True, False, True] and got[4][0] == "2026-01-01 12:00:00"


def test_missing_registry_is_empty(spark, scratch):
    assert registry_jobs.run_scan_registry(spark, scratch).collect() == []
    assert registry_jobs.run_plan_subscriptions(spark, scratch).collect() == []


def test_registry_options(spark):
    # Made-up addresses.
    entries = spark.createDataFrame([("A", '{"sender": "abc@x", "regions": {"EU": ""}}')], "client string, entry string")
    flat = scan_registry(entries)
    assert "sender" not in registry_ops.mask_registry(flat).columns
    shown = registry_ops.mask_registry(flat, include_senders=True).where("region IS NULL").first()
    assert (shown.sender, shown.sender_masked) == ("abc@x", "a*c@x")
    pairs = spark.createDataFrame([("A", "EU"), ("A", None), ("B", None)], "client string, region string")
    legacy = spark.createDataFrame([("A", "EU", " old@x "), ("A", None, "no@x"), ("B", None, None)], "client string, region string, sender string")
    got = {(r.client, r.region): r.sender for r in registry_ops.resolve_senders(pairs, entries, legacy=legacy).collect()}
    assert got == {("A", "EU"): "old@x", ("A", None): "abc@x", ("B", None): None}


def test_merged_log_order(spark):
    rows = [(1, k, name, r, c, text, "text", None) for k, name in enumerate(["A1", "B1", "C1"])
            for r, line in enumerate([["time", "v"], ["2026-01-01 01:00", f"{k}"]]) for c, text in enumerate(line)]
    cells = spark.createDataFrame(rows, CELLS)
    sheets = logs.select_log_sheets(cells)
    assert logs.merge_log_sheets(cells, sheets).select(F.map_keys("values")).first()[0] == ["A1_v", "B1_v", "C1_v"]
    assert logs.merge_log_sheets(cells, sheets, ["C1", "A1"]).select(F.map_keys("values")).first()[0] == ["C1_v", "A1_v", "B1_v"]

"""The month-partitioned readings table: upsert by month, retention, and replay-safe streams."""

from __future__ import annotations

import collections
import datetime as dt
import os

UTC = dt.timezone.utc


def _bag(df):
    return collections.Counter(map(tuple, df.collect()))


def _months(path):
    return sorted(d for d in os.listdir(path) if d.startswith("ts_month="))


def _mtimes(path):
    return {d: max(os.path.getmtime(os.path.join(path, d, f)) for f in os.listdir(os.path.join(path, d)))
            for d in _months(path)}


def test_registry_documents_round_trip(spark):
    import json

    from sheetseries.sources.registry import registry_documents, scan_registry

    # Made-up registry entries for the test.
    rows = [("A", json.dumps({"sender": "a@x", "regions": {"EU": "eu@x"}})), ("B", json.dumps(["R1", "R2"])),
            ("C", "{}"), ("D", json.dumps({"regions": ["L1"]}))]
    flat = scan_registry(spark.createDataFrame(rows, "client string, entry string"))
    again = scan_registry(registry_documents(flat))
    assert _bag(again) == _bag(flat)

"""Registry shapes, allow lists, subscriptions, sender resolution, request checks and edits."""

from __future__ import annotations

import json

from sheetseries.operators import registry_ops as ops
from sheetseries.sources.registry import scan_registry

# Made-up registry for the tests (addresses under .example).
GOLDEN = {
    "Acme": {"regions": {"EMEA": "emea@acme.example", "APAC": "apac@acme.example"}},
    "Solo": {"sender": "Ops@Solo.example", "regions": {}},
    "Dual": {"sender": "hq@dual.example", "regions": {"US": "us@dual.example"}},
    "Blue Sky": {"regions": {"IN": "in@blue.example"}},
    "Old": ["EMEA"],
}


def _entries(spark, extra=()):
    rows = [(k, json.dumps(v)) for k, v in GOLDEN.items()] + list(extra)
    return spark.createDataFrame(rows, "client string, entry string")


def test_scan_registry_shapes(spark):
    odd = [("Empty", "{}"), ("EmptyList", "[]"), ("Null", "null"), ("Sql", None), ("Bad", "{oops"),
           ("Scalar", '"x"'), ("Legacy", '{"sender": 5, "regions": ["A", "A", 3]}')]
    rows = {(r.client, r.region): (r.sender, r.legacy) for r in scan_registry(_entries(spark, odd)).collect()}
    for c in ("Empty", "EmptyList", "Null", "Sql", "Bad"):
        assert rows[(c, None)] == (None, None)
    assert rows[("Scalar", None)] == (None, False)
    assert rows[("Legacy", None)] == (None, False) and rows[("Legacy", "A")] == (None, True)
    assert rows[("Old", None)] == (None, True) and rows[("Old", "EMEA")] == (None, True)
    assert rows[("Solo", None)] == ("Ops@Solo.example", False)
    assert rows[("Acme", "EMEA")] == ("emea@acme.example", False)
    assert len([k for k in rows if k[0] == "Legacy"]) == 2


def test_allowed_senders(spark):
    got = [r.sender for r in ops.allowed_senders(scan_registry(_entries(spark))).collect()]
    assert len(got) == 6 and "ops@solo.example" in got and got == sorted(got)


def test_plan_subscriptions(spark):
    got = sorted((r.client, r.region or "") for r in ops.plan_subscriptions(_entries(spark)).collect())
    assert got == [("Acme", "APAC"), ("Acme", "EMEA"), ("Blue Sky", "IN"), ("Dual", ""), ("Dual", "US"), ("Solo", "")]


def test_resolve_senders_strict_and_fallback(spark):
    pairs = spark.createDataFrame([("Dual", "EU"), ("Dual", None), ("Acme", None), ("Nobody", "X")],
                                  "client string, region string")
    strict = {(r.client, r.region): r.sender for r in ops.resolve_senders(pairs, _entries(spark)).collect()}
    loose = {(r.client, r.region): r.sender for r in ops.resolve_senders(pairs, _entries(spark), True).collect()}
    assert strict[("Dual", "EU")] is None and loose[("Dual", "EU")] == "hq@dual.example"
    assert strict[("Dual", None)] == "hq@dual.example"
    assert strict[("Acme", None)] is None and strict[("Nobody", "X")] is None


def test_validate_requests(spark):
    reqs = [(1, "Nobody", None), (2, "Acme", None), (3, "Dual", " "), (4, "Acme", "US"), (5, "Solo", "EMEA"),
            (6, "Old", "EMEA"), (7, "Old", None), (8, "Solo", None), (9, "Acme", "EMEA")]
    df = spark.createDataFrame(reqs, "request_id long, client string, region string")
    got = {r.request_id: r.status for r in ops.validate_requests(df, _entries(spark)).collect()}
    assert got == {1: "unknown_client", 2: "region_required", 3: "region_required", 4: "unknown_region",
                   5: "region_not_allowed", 6: "region_not_allowed", 7: "no_sender", 8: "ok", 9: "ok"}


def test_registry_catalog_and_masks(spark):
    flat = scan_registry(_entries(spark))
    cat = {r.client: (r.regions, r.configured_regions, r.n_regions) for r in ops.registry_catalog(flat).collect()}
    assert cat["Old"] == (["EMEA"], [], 1)
    assert cat["Acme"] == (["APAC", "EMEA"], ["APAC", "EMEA"], 2)
    masks = {r.sender_masked for r in ops.mask_registry(flat).collect()}
    assert {"e**a@acme.example", "**@dual.example", "O*s@Solo.example"} <= masks


def test_registry_edits_replay(spark):
    edits = [
        (1, "put_client", "Dual", None, "hq2@dual.example", False),   # region-less put clears US
        (2, "put_region", "Old", "US", "us@old.example", None),       # legacy EMEA list is discarded
        (3, "put_region", " New ", " R1 ", " r1@new.example ", None),  # creates a client, trimmed
        (4, "put_region", "Acme", "APAC", " ", None),                  # rejected: blank sender
        (5, "delete_region", "Acme", "EMEA", None, None),
        (6, "put_client", "Blue Sky", None, None, False),              # rejected: no sender
        (7, "delete_client", "Solo", None, None, None),
        (8, "put_client", "Solo", None, None, True),                   # recreated with regions, no sender
        (9, "delete_region", "Old", "EMEA", None, None),               # no-op
    ]
    df = spark.createDataFrame(edits, "seq long, op string, client string, region string, sender string, has_regions boolean")
    out = {(r.client, r.region): (r.sender, r.legacy) for r in ops.apply_registry_edits(_entries(spark), df).collect()}
    assert out[("Dual", None)] == ("hq2@dual.example", False) and ("Dual", "US") not in out
    assert out[("Old", "US")] == ("us@old.example", False) and ("Old", "EMEA") not in out
    assert out[("Old", None)] == (None, False)
    assert out[("New", "R1")] == ("r1@new.example", False) and out[("New", None)] == (None, False)
    assert out[("Acme", "APAC")] == ("apac@acme.example", False) and ("Acme", "EMEA") not in out
    assert ("Blue Sky", "IN") in out
    assert out[("Solo", None)] == (None, False)

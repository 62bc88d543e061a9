"""Mail identities, report matching, choice of the newest report, and listings."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from sheetseries.operators import mail_ops, registry_ops
from sheetseries.operators.joins import join_null_safe
from sheetseries.schemas import TABLES
from sheetseries.sources.registry import scan_registry

from .test_registry import GOLDEN

UTC = dt.timezone.utc
NOW = dt.datetime(2025, 8, 22, 12, 0, tzinfo=UTC)


def _t(day, hour, minute=0):
    return dt.datetime(2025, 8, day, hour, minute, tzinfo=UTC)


def _att(*names):
    return [(i + 1, n, 100 * (i + 1)) for i, n in enumerate(names)]


# Made-up mails for the tests.
MAILS = [
    ("m1", _t(22, 11, 30), "us@dual.example", "hello", []),
    ("m2", _t(22, 11), "x@other.example", "Acme EMEA healthcheck", _att("r.xlsx")),
    ("m3", _t(22, 10), "emea@acme.example", "Acme EMEA healthcheck", _att("notes.pdf")),
    ("m4", _t(22, 9), "EMEA@acme.example", "FW: ACME emea Health Check", _att("logo.png", "r.XLSX", "s.csv")),
    ("m5", _t(22, 8), "in@blue.example", "Blue Sky IN healthcheck", _att("r.xlsx")),
    ("m6", _t(21, 9), "emea@acme.example", "Acme EMEA healthcheck", _att("r.xlsx")),
    ("m7", _t(12, 12), "ops@solo.example", "Solo healthcheck", _att("r.xlsx")),
    ("m8", _t(12, 11, 59), "apac@acme.example", "Acme APAC healthcheck", _att("r.xlsx")),
]


def _mailbox(spark):
    rows = []
    for entry_id, received, sender, subject, atts in MAILS:
        rows.append((entry_id, received, 43, received, subject, "n", sender, "SMTP", None, sender, f"<{entry_id}@x>",
                     None, bytearray(b"k" + entry_id.encode()), bytearray(b"c"), atts))
        rows.append((entry_id, received + dt.timedelta(hours=6), 43, received, subject, "n", sender, "SMTP", None,
                     sender, f"<{entry_id}@x>", None, bytearray(b"k" + entry_id.encode()), bytearray(b"c"), atts))
    return spark.createDataFrame(rows, TABLES["mail_items"])


def _subs(spark):
    entries = spark.createDataFrame([(k, json.dumps(v)) for k, v in GOLDEN.items()], "client string, entry string")
    subs = registry_ops.plan_subscriptions(entries)
    senders = registry_ops.resolve_senders(subs.select("client", "region"), entries)
    return entries, join_null_safe(subs, senders, ["client", "region"], "left")


def test_identity_rules(spark):
    headers = "Received: x\r\nmessage-id:  <abc@h> trailing\r\nSubject: s"
    rows = [("e1", None, "EX", " ex@a ", "/O=X", None, headers, bytearray(b"\x01\xab"), []),
            ("e2", " ", "EX", "", "raw@b", "", "Subject: none", bytearray(b""), []),
            ("e3", None, "SMTP", None, None, None, "Message-ID: plain-id \n", None, [])]
    df = spark.createDataFrame(
        rows, "entry_id string, smtp_address string, sender_type string, exchange_address string, "
              "sender_address string, internet_message_id string, headers string, search_key binary, "
              "attachments array<struct<position:int,name:string,file_id:bigint>>")
    got = {r.entry_id: r for r in mail_ops.with_identity(df).collect()}
    assert (got["e1"].sender, got["e1"].internet_id, got["e1"].search_key_hex, got["e1"].best_key) == (
        " ex@a ", "<abc@h>", "01ab", "<abc@h>")
    assert (got["e2"].sender, got["e2"].internet_id, got["e2"].search_key_hex, got["e2"].best_key) == (
        "raw@b", None, None, "e2")
    assert (got["e3"].sender, got["e3"].internet_id) == (None, "plain-id")


def test_matching_and_choice(spark):
    entries, subs = _subs(spark)
    mails = mail_ops.scanned_identified(_mailbox(spark), None, None)
    matches = mail_ops.match_reports(mails, subs, NOW)
    got = sorted((r.client, r.region or "", r.entry_id) for r in matches.collect())
    assert got == [("Acme", "EMEA", "m3"), ("Acme", "EMEA", "m4"), ("Acme", "EMEA", "m6"),
                   ("Blue Sky", "IN", "m5"), ("Solo", "", "m7")]
    candidates = matches.where(F.col("first_sheet").isNotNull()).select(
        "client", "region", "entry_id", "best_key", "received", "first_sheet.position", "first_sheet.name",
        "first_sheet.file_id")
    chosen = {(r.client, r.region): (r.entry_id, r.name) for r in mail_ops.newest_per_subscription(candidates).collect()}
    assert chosen == {("Acme", "EMEA"): ("m4", "r.XLSX"), ("Blue Sky", "IN"): ("m5", "r.xlsx"),
                      ("Solo", None): ("m7", "r.xlsx")}


def test_recent_mail_limit_runs_before_attachment_filter(spark):
    entries, _ = _subs(spark)
    mails = mail_ops.scanned_identified(_mailbox(spark), NOW, 240)
    allowed = registry_ops.allowed_senders(scan_registry(entries))
    got = [r.entry_id for r in mail_ops.recent_mail(mails, allowed, limit=2).collect()]
    assert got == ["m3"]
    assert mail_ops.filter_allowed(mails, allowed.limit(0)).count() == 0


def test_scan_window_and_collapse(spark):
    mails = mail_ops.scanned_identified(_mailbox(spark), NOW, 240).collect()
    ids = sorted(r.entry_id for r in mails)
    assert ids == ["m1", "m2", "m3", "m4", "m5", "m6", "m7"]
    m7 = [r for r in mails if r.entry_id == "m7"][0]
    assert m7.first_exported_at == dt.datetime(2025, 8, 12, 12)

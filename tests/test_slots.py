"""Missed report slots against a count slot by slot, on readings made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from sheetseries.operators import mail_ops, slots

UTC = dt.timezone.utc
NOW = dt.datetime(2026, 3, 9, 9, 30, tzinfo=UTC)
SLOTS = [dt.datetime(2026, 3, 1, 1, 30, tzinfo=UTC) + dt.timedelta(hours=8 * k) for k in range(40)]


def made_readings(spark):
    rng, rows = random.Random(4), []
    for k in range(12):
        for at in rng.sample(SLOTS, rng.randint(1, 20)):
            late = dt.timedelta(minutes=rng.choice([0, 0, 0, 7]))
            region = rng.choice([None, " "]) if k % 2 else "EU"
            rows.append(("c", region, "LIVE", f"p{k}", at + late, 1.0, NOW - dt.timedelta(hours=rng.randint(0, 99)), "s"))
    return rows, spark.createDataFrame(rows, "client string, region string, workspace string, parameter string, ts_utc timestamp, "
                                             "value double, received_utc timestamp, sheet_name string")


def test_gaps_and_stale_scopes(spark):
    rows, readings = made_readings(spark)
    want = set()
    for name in {r[3] for r in rows}:
        seen = {r[4] for r in rows if r[3] == name and r[4] <= NOW}
        run = []
        for at in [*(s for s in SLOTS if seen and min(seen) < s <= NOW), None]:
            if at and at not in seen:
                run.append(at)
            elif run:
                want.add((name, run[0].timestamp(), run[-1].timestamp(), len(run)))
                run = []
    got = slots.reading_gaps(readings, NOW).select("parameter", F.unix_seconds("gap_start"), F.unix_seconds("gap_end"), "missed_slots")
    assert {tuple(r) for r in got.collect()} == want and want

    stale = {(r.region, r.missed_slots) for r in slots.stale_scopes(readings, NOW + dt.timedelta(days=30), 3).collect()}
    newest = {region: max(r[4] for r in rows if (r[1] == "EU") == (region == "EU")) for region in (None, "EU")}
    ahead = [SLOTS[0] + dt.timedelta(hours=8 * k) for k in range(200)]
    assert stale == {(k, sum(v < s <= NOW + dt.timedelta(days=30) for s in ahead)) for k, v in newest.items()}


def test_recent_mail_of_each_sender_is_that_of_a_list_with_it_alone(spark):
    mails = spark.createDataFrame(
        [(f"m{k:02}", NOW - dt.timedelta(hours=k // 2), "s", sender, "k", [(1, name)])
         for k, (sender, name) in enumerate([("A@x", "f.csv"), (" a@X ", " "), ("b@x", "g"), (None, "h"), ("a@x", "i")] * 4)],
        "entry_id string, received timestamp, subject string, sender string, best_key string, "
        "attachments array<struct<position: int, name: string>>")
    got = mail_ops.recent_mail_per_sender(mails, 5)
    for key in ("a@x", "b@x"):
        want = mail_ops.recent_mail(mails, spark.createDataFrame([(key,)], "sender string"), 5)
        assert sorted(got.where(F.col("sender_key") == key).drop("sender_key").collect()) == sorted(want.collect())
    assert {r.sender_key for r in got.collect()} == {"a@x", "b@x"}

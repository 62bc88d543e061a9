"""Repaired conversations against an exhaustive search; all turns here are made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import random
import re

import pytest

from sheetseries.llm import conversations
from sheetseries.llm.turn_repair import EDITS, Part, least_repairs, turn_code

TURNS = "conv_id long, turn long, role string, text string, place string, thread string"
SPACE = " \t\n\v\f\r"


def plain_repair(turns):
    """Findings, cost, audit and text of one conversation's (role, text), by trying every edit."""
    faults, seen = [], set()
    for role, text in turns:
        words = text.strip(SPACE)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))

    @functools.lru_cache(None)
    def best(k, roles, inserted):
        found = [(0, "", ())] if k == len(turns) and roles in ("", "a") else []

        def edit(cost, name, step, after):
            found.append((cost + after[0], name + after[1], (*step, *after[2])))

        other = "assistant" if roles == "u" else "user"
        if inserted < 2:
            edit(5, "I", [f"{other}:"], best(k, other[0], inserted + 1))
        if k < len(turns):
            (role, text), late = turns[k], 5 * (faults[k] == "truncated")
            edit(2, "D", [], best(k + 1, roles, 0))
            if faults[k] not in ("blank", "duplicate"):
                edit(1 + late, "R", [f"{other}:{text}"], best(k + 1, other[0], 0))
                if role[:1] == other[0] or role[:1] == "s" and not roles:
                    edit(late, "K", [f"{role}:{text}"], best(k + 1, role[:1], 0))
        return min(found, default=(10**6, "", ()))

    cost, audit, lines = best(0, "", 0)
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    return (*[faults.count(f) for f in ("blank", "duplicate", "truncated")], sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(n=150, longest=14, seed=3):
    rng = random.Random(seed)
    texts = ["yes.", "no!", "cut", "", " \t", "why? ", "ü 日本.", "ok.\n", "x" * 3000 + "."]
    roles = ["user", "assistant", "system", "tool", None, "", "User"]
    rows = []
    for conv in [None, *range(n)]:
        for turn in range(rng.randint(1, longest)):
            role = rng.choices(roles, [9, 9, 3, 1, 1, 1, 1])[0]
            rows.append((conv, turn if rng.random() < 0.9 else None, role, rng.choice(texts) if rng.random() < 0.7 else f"{turn}.", "own", "own"))
    return rows + rows[:20]


def expected(rows):
    groups = {}
    clean = [(c, t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x, *_ in rows]
    for conv, _, role, text in sorted(clean, key=lambda r: (r[1] is not None, r[1] or 0, r[2].encode(), r[3].encode())):
        groups.setdefault(conv, []).append((role, text))
    return sorted(((conv, *plain_repair(turns)) for conv, turns in groups.items()), key=str)


@pytest.mark.parametrize("chunk_turns", [4096, 5])  # with 5, most conversations reach over several chunks
def test_repairs_equal_an_exhaustive_search(spark, chunk_turns):
    rows = made_up(60)
    repaired = conversations.repair_conversations(spark.createDataFrame(rows, TURNS).repartition(3), chunk_turns)
    assert sorted((tuple(r) for r in conversations.summarize_repairs(repaired).collect()), key=str) == expected(rows)


def test_one_conversation_with_most_turns(spark):
    rows = [(1, k, ("user", "assistant")[k % 7 % 2], f"{k}." if k % 5 else "again.", "own", "own") for k in range(200)] + [(2, 0, "user", "a.", "own", "own")]
    repaired = conversations.repair_conversations(spark.createDataFrame(rows, TURNS), 20)
    assert repaired.filter("conv_id = 1").count() == 10
    assert sorted((tuple(r) for r in conversations.summarize_repairs(repaired).collect()), key=str) == expected(rows)


def test_audits_name_every_turn_once():
    rng = random.Random(9)
    sequences = [[turn_code(rng.choice("suat"), rng.randrange(4)) for _ in range(rng.randint(0, 60))] for _ in range(200)]
    for codes, edits in zip(sequences, least_repairs([Part(c) for c in sequences])):
        assert len(re.sub("I", "", "".join(EDITS[e.kind] for e in edits))) == len(codes)


def test_gaps(spark):
    rows = [(1, 0), (1, 4), (1, 4), (1, None), (2, None), (None, 3)]
    got = conversations.turn_gaps(spark.createDataFrame(rows, "conv_id long, turn long")).collect()
    assert {r.conv_id: r.gaps for r in got} == {1: 3, 2: 0, None: 0}


def test_empty_table(spark):
    assert conversations.summarize_repairs(conversations.repair_conversations(spark.createDataFrame([], TURNS))).collect() == []

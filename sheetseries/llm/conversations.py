"""Repair the order of turns in conversations of any length.

All turns are numbered in order and cut into chunks, and each task repairs the conversations of one chunk.
A conversation that reaches over the end of a chunk needs little from its other chunks: which turns repeat
earlier ones, the costs of what comes after, and the state that the turns before leave.  The last two are
handed from chunk to chunk as one byte a turn, without the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import saved
from .ordering import numbered
from .turn_repair import (
    BLANK, CLOSED, COSTS, DELETE, DUPLICATE, EDITS, END, INSERT, KEEP, LEGAL_PAIRS, NEXT, ROLES, SOUND, START, TRUNCATED,
    TRUNCATED_COST, Part, costs_before, least_repairs, turn_code)

_SPACE = " \t\n\v\f\r"
_COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
_TURNS = "array<struct<role: string, text: string>>"
_ARROW_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def _codes(turns: list[dict[str, Any]], fresh: set[int] | None) -> bytes:
    """Each turn's role and first fault as a byte.  ``fresh`` has the places of turns that repeat no earlier one."""
    seen: set[tuple[str, str]] = set()
    codes = bytearray()
    for turn in turns:
        role, text = turn["role"], turn["text"]
        words = text.strip(_SPACE)
        if not words:
            fault = BLANK
        elif (role, text) in seen if fresh is None else turn["place"] not in fresh:
            fault = DUPLICATE
        else:
            fault = SOUND if words[-1] in ".!?" else TRUNCATED
        seen.add((role, text))
        codes.append(turn_code(role[:1], fault))
    return bytes(codes)


def _along_threads(
    pieces: DataFrame, order: Column, schema: str, start: Callable[[], Any], step: Callable[[dict[str, Any], Any], tuple[dict[str, Any], Any]]
) -> DataFrame:
    """Go through each thread's pieces in ``order``, handing a state from one to the next; none are gathered."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        thread, state = None, None
        for batch in batches:
            rows = []
            for piece in batch.to_pylist():
                if piece["thread"] != thread:
                    thread, state = piece["thread"], start()
                row, state = step(piece, state)
                rows.append(row)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, arrow)

    arrow = pa.schema([("thread", pa.int64()), ("chunk", pa.int64()), ("fresh", pa.list_(pa.int64())), ("codes", pa.binary()),
                       ("after", pa.list_(pa.int64())), ("entry", pa.int64()), ("role_before", pa.int64())])
    return pieces.repartition("thread").sortWithinPartitions("thread", order).mapInArrow(walk, schema)


def _handed_over(rows: DataFrame) -> DataFrame:
    """What each chunk of the long conversations ``rows`` has to know of the others."""
    firsts = rows.groupBy("thread", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"), F.min_by("chunk", "place").alias("chunk"))
    fresh = saved(firsts.groupBy("thread", "chunk").agg(F.collect_list("place").alias("fresh")), "first-turns")

    def encode(turns: pa.Table, fresh: pa.Table) -> pa.Table:
        turns = turns.sort_by("place")
        places = fresh.column("fresh")[0].as_py() if len(fresh) else []
        return pa.table({"thread": turns.column("thread")[:1], "chunk": turns.column("chunk")[:1],
                         "fresh": pa.array([places], pa.list_(pa.int64())), "codes": [_codes(turns.to_pylist(), set(places))]})

    schema = "thread long, chunk long, fresh array<long>, codes binary"
    pieces = rows.groupBy("thread", "chunk").cogroup(fresh.groupBy("thread", "chunk")).applyInArrow(encode, schema)
    schema += ", after array<long>, entry long, role_before long"

    def back(piece: dict[str, Any], after: tuple[int, ...] | None) -> tuple[dict[str, Any], tuple[int, ...]]:
        return {**piece, "after": after}, costs_before(piece["codes"], after or CLOSED)

    def forth(piece: dict[str, Any], before: tuple[int, int | None]) -> tuple[dict[str, Any], tuple[int, int]]:
        entry, role = before
        edits = least_repairs([Part(piece["codes"], entry, piece["after"] and tuple(piece["after"]))])[0]
        return {**piece, "entry": entry, "role_before": role}, (edits[-1].state, piece["codes"][-1] % 4)

    costed = _along_threads(pieces, F.desc("chunk"), schema, lambda: None, back)
    return _along_threads(costed, F.asc("chunk"), schema, lambda: (START, None), forth)


def _repaired(turns: list[dict[str, Any]], codes: bytes, role: int | None, edits: list[Any], first_row: int) -> dict[str, Any]:
    """The findings and the repaired turns of one conversation, or of its part in a chunk."""
    faults = [code // 4 for code in codes]
    roles = [code % 4 for code in codes] if role is None else [role, *(code % 4 for code in codes)]
    kept, cost = [], 0
    for row, state, kind in edits:
        cost += COSTS[kind]
        if kind in (END, DELETE):
            continue
        text = "" if kind == INSERT else turns[row - first_row]["text"]
        kept.append({"role": turns[row - first_row]["role"] if kind == KEEP else ROLES[NEXT[state]], "text": text})
        if kind != INSERT and faults[row - first_row] == TRUNCATED:
            cost += TRUNCATED_COST
    return {"blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
            "illegal": sum(pair not in LEGAL_PAIRS for pair in zip(roles, roles[1:])), "cost": cost,
            "audit": "".join(EDITS[edit.kind] for edit in edits), "turns": kept}


def repair_conversations(turns: DataFrame, chunk_turns: int = 4096) -> DataFrame:
    """Bring the turns (conv_id, turn, role, text) of every conversation into a legal order at the least cost.

    Legal is nothing at all, or pairs of a user and an assistant turn, after at most one system turn; a role
    counts by its first letter.  Turns go by ``turn``, nulls first, then by role and text.  A null role or
    text counts as one space; a null conv_id is a conversation like others.  Blank turns and repeated ones
    (role and text seen earlier) are deleted.  Deleting costs 2, another role 1, an inserted empty turn 5,
    and a turn that stays though it doesn't end in ``.``, ``!`` or ``?`` costs 5.

    Each row holds a conversation's findings, its edits' initials in ``audit`` and its repaired ``turns``.  A
    conversation that reaches over chunks has a row for each ``chunk``, and their common ``thread``; add up
    its counts.  Other columns are ignored; an empty table gives no rows.
    """
    clean = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = numbered(clean, ["conv_id", "turn", "role"], ["conv_id", "turn", "role", "text"]).withColumn(
        "chunk", F.floor(F.col("place") / chunk_turns))
    long = saved(rows.groupBy("conv_id").agg(F.min("place").alias("thread"), F.min("chunk").alias("a"), F.max("chunk").alias("b"))
                 .filter("a < b").select(F.col("conv_id").alias("long_id"), "thread"), "long-conversations")
    rows = rows.join(long, F.col("conv_id").eqNullSafe(F.col("long_id")), "left").drop("long_id", "turn")
    handed = saved(_handed_over(rows.filter("thread is not null")), "handed-over")

    def repair(chunk: pa.Table, handed: pa.Table) -> pa.Table:
        known = {piece["thread"]: piece for piece in handed.to_pylist()}
        chunk = chunk.sort_by("place")
        pieces = [list(piece) for _, piece in groupby(chunk.to_pylist(), lambda turn: turn["conv_id"])]
        codes, parts, first_rows, at = [], [], [], 0
        for piece in pieces:
            across = known.get(piece[0]["thread"])
            codes.append(_codes(piece, across and set(across["fresh"])))
            parts.append(Part(codes[-1], across["entry"], across["after"] and tuple(across["after"])) if across else Part(codes[-1]))
            first_rows.append(at)
            at += len(piece) + 1
        results = []
        for piece, code, edits, first_row in zip(pieces, codes, least_repairs(parts), first_rows):
            across = known.get(piece[0]["thread"])
            results.append({**{c: piece[0][c] for c in ("conv_id", "thread", "chunk")},
                            **_repaired(piece, code, across and across["role_before"], edits, first_row)})
        return pa.Table.from_pylist(results, pa.schema([
            chunk.schema.field("conv_id"), ("thread", pa.int64()), ("chunk", pa.int64()), *[(c, pa.int64()) for c in _COUNTS],
            ("audit", pa.string()), ("turns", _ARROW_TURNS)]))

    counts = ", ".join(f"{c} long" for c in _COUNTS)
    return rows.groupBy("chunk").cogroup(handed.groupBy("chunk")).applyInArrow(
        repair, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, thread long, chunk long, {counts}, audit string, turns {_TURNS}")


def _thread_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each thread's joined turns (thread, chunk, at, role, text), read in order and never gathered."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        thread, state = None, sha256()
        for batch in batches:
            for turn in batch.to_pylist():
                joint = "\n"
                if turn["thread"] != thread:
                    if thread is not None:
                        yield pa.RecordBatch.from_pydict({"ended": [thread], "digest": [state.hexdigest()]})
                    thread, state, joint = turn["thread"], sha256(), ""
                state.update(f"{joint}{turn['role']}:{turn['text']}".encode())
        if thread is not None:
            yield pa.RecordBatch.from_pydict({"ended": [thread], "digest": [state.hexdigest()]})

    return turns.repartition("thread").sortWithinPartitions("thread", "chunk", "at").mapInArrow(digest, "ended long, digest string")


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation: findings, cost, the edits' initials, and a digest of ``role:text`` joined by newlines."""
    digest = F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit(":"), t.text)), "\n"), 256)
    whole = F.col("thread").isNull()
    pieces = saved(repaired.select("conv_id", "thread", "chunk", *_COUNTS, "audit", F.when(whole, digest).alias("repaired_sha256"),
                                   F.when(~whole, F.col("turns")).alias("turns")), "repairs")
    long = pieces.filter(~whole)
    audits = F.transform(F.array_sort(F.collect_list(F.struct("chunk", "audit"))), lambda a: a.audit)
    sums = long.groupBy("conv_id", "thread").agg(*[F.sum(c).alias(c) for c in _COUNTS], F.array_join(audits, "").alias("audit"))
    digests = _thread_digests(long.select("thread", "chunk", F.posexplode("turns").alias("at", "t")).select("thread", "chunk", "at", "t.role", "t.text"))
    joined = sums.join(digests, sums.thread == digests.ended, "left").withColumn(
        "repaired_sha256", F.coalesce("digest", F.sha2(F.lit(""), 256)))
    columns = ["conv_id", *_COUNTS, "audit", "repaired_sha256"]
    return pieces.filter(whole).select(columns).union(joined.select(columns))


def turn_gaps(turns: DataFrame) -> DataFrame:
    """How many turn numbers each conversation lacks between its first and its last; 0 if all are null."""
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    return turns.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"))

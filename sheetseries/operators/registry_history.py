"""Admin edits of the client registry, applied to the JSON documents themselves.

An edit sets or clears single members; all others keep their values, nested and unknown ones included.
Each client's edits must be applied one after the other, so a task walks through its clients in order and
holds one document at a time.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import session
from ..functions.text import strip_ws

# Ship this module to Python workers by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PUTS = ("put_client", "put_region")
_HISTORY = "seq long, client string, outcome string, entry string, document string"
_ARROW_HISTORY = pa.schema([("seq", pa.int64()), *[(c, pa.string()) for c in ("client", "outcome", "entry", "document")]])
_SURROGATE = re.compile("[\ud800-\udfff]")


class _Number(str):
    """A JSON number as it is written."""


class _Missing:
    """Stands for the value of a document that is NULL or not JSON, and of a client without one."""


UNREADABLE, ABSENT = _Missing(), _Missing()


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parse_document(text: str | None) -> Any:
    """The value of a JSON document, or ``UNREADABLE``; of repeated members the last counts."""
    try:
        return json.loads(text or "", parse_int=_Number, parse_float=_Number, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return UNREADABLE


def canonical_text(value: Any) -> str | None:
    """A JSON value without white space, members by their names' UTF-16 units, numbers as they were written."""
    if isinstance(value, _Missing):
        return None
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        members = sorted(value.items(), key=lambda m: m[0].encode("utf-16-be", "surrogatepass"))
        return "{" + ",".join(f"{canonical_text(name)}:{canonical_text(v)}" for name, v in members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(canonical_text, value)) + "]"
    return _SURROGATE.sub(lambda m: f"\\u{ord(m[0]):04x}", json.dumps(value, ensure_ascii=False))


def apply_edit(document: Any, edit: dict[str, Any]) -> tuple[Any, bool]:
    """The document after an edit, and whether the edit is valid.  Names and sender come trimmed for puts."""
    op, client, region, sender = edit["op"], edit["client"], edit["region"], edit["sender"]
    if op == "delete_client":
        return (ABSENT, True) if client is not None else (document, False)
    if op == "delete_region":
        regions = document.get("regions") if isinstance(document, dict) else None
        if isinstance(regions, dict) and region in regions:
            document = {**document, "regions": {name: v for name, v in regions.items() if name != region}}
        return document, client is not None
    kept = document if isinstance(document, dict) else {}
    regions = kept.get("regions") if isinstance(kept.get("regions"), dict) else {}
    if op == "put_region" and client and region and sender:
        return {**kept, "regions": {**regions, region: sender}}, True
    if op == "put_client" and client and edit["has_regions"]:
        return {**kept, "regions": regions, **({"sender": sender} if sender else {})}, True
    if op == "put_client" and client and sender:
        return {**kept, "sender": sender, "regions": {}}, True
    return document, False


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit, and one without a ``seq`` for every client's last document."""
    client, document, text, stored = None, ABSENT, None, None

    def last() -> list[dict[str, Any]]:
        if document is ABSENT:
            return []
        return [{"client": client, "document": stored if text == canonical_text(document) else canonical_text(document)}]

    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if row["client"] != client:
                rows += last()
                client, document, text, stored = row["client"], ABSENT, None, None
            if row["seq"] is None:
                document, stored = parse_document(row["entry"]), row["entry"]
                text = canonical_text(document)
                continue
            before = document
            document, valid = apply_edit(document, row)
            after = canonical_text(document)
            same = after == canonical_text(before) and (document is ABSENT) == (before is ABSENT)
            rows.append({"seq": row["seq"], "client": client, "entry": after,
                         "outcome": "rejected" if not valid else "unchanged" if same else "applied"})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW_HISTORY)
    if last():
        yield pa.RecordBatch.from_pylist(last(), _ARROW_HISTORY)


def edit_history(entries: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``edits`` in order of ``seq`` to the registry ``entries``.

    The first result has every edit's outcome (rejected, unchanged or applied) and its client's document
    after it, in canonical form.  The second is the new registry; documents that have their old value keep
    their exact text.
    """
    put = F.col("op").isin(*PUTS)

    def typed(name: str) -> Column:
        return F.when(put, strip_ws(name)).otherwise(F.col(name)).alias(name)

    steps = edits.select("seq", "op", typed("client"), typed("region"), typed("sender"), F.coalesce("has_regions", F.lit(False)).alias("has_regions"))
    steps = steps.unionByName(entries.select("client", "entry"), allowMissingColumns=True)
    replayed = session.saved(steps.repartition("client").sortWithinPartitions("client", F.asc_nulls_first("seq")).mapInArrow(
        _replay, _HISTORY), "registry-history")
    return (replayed.where("seq IS NOT NULL").select("seq", "client", "outcome", "entry"),
            replayed.where("seq IS NULL").select("client", F.col("document").alias("entry")))

"""Declared schemas of the input tables and of the readings table."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B, TS, BIN = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
    T.BinaryType(),
)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ATTACHMENT = _struct(("position", I), ("name", S), ("file_id", L))

TABLES: dict[str, T.StructType] = {
    "registry_entries": _struct(("client", S), ("entry", S)),
    "registry_edits": _struct(
        ("seq", L), ("op", S), ("client", S), ("region", S), ("sender", S),
        ("has_regions", B), ("edited_at", TS),
    ),
    "mail_items": _struct(
        ("entry_id", S), ("exported_at", TS), ("item_class", I), ("received", TS),
        ("subject", S), ("sender_name", S), ("smtp_address", S), ("sender_type", S),
        ("exchange_address", S), ("sender_address", S), ("internet_message_id", S),
        ("headers", S), ("search_key", BIN), ("conversation_id", BIN),
        ("attachments", T.ArrayType(ATTACHMENT)),
    ),
    "attachment_files": _struct(
        ("file_id", L), ("entry_id", S), ("position", I), ("name", S), ("content", BIN),
    ),
    "report_archive": _struct(("path", S), ("modified", TS), ("length", L), ("content", BIN)),
    "stored_readings": _struct(
        ("client", S), ("region", S), ("workspace", S), ("parameter", S), ("ts_utc", TS),
        ("value", D), ("message_id", S), ("received_utc", TS), ("sheet_name", S),
    ),
    "fetch_requests": _struct(
        ("request_id", L), ("client", S), ("region", S), ("subject_hint", S), ("hours", I),
        ("requested_at", TS),
    ),
}

READINGS = TABLES["stored_readings"]
READING_COLUMNS = [f.name for f in READINGS.fields]

# Names used throughout: a pair is (client, region), a scope adds the workspace,
# a series adds the parameter, and a key identifies one stored reading.
PAIR = ["client", "region"]
SCOPE = ["client", "region", "workspace"]
SERIES = SCOPE + ["parameter"]
KEY = ["client", "region", "sheet_name", "parameter", "ts_utc"]

CELLS = _struct(
    ("file_id", L), ("sheet_idx", I), ("sheet_name", S), ("row_idx", I), ("col_idx", I),
    ("text", S), ("kind", S), ("error", S),
)

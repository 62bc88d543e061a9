"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb

TABLES = (
    "registry_entries", "registry_edits", "mail_items", "attachment_files",
    "report_archive", "stored_readings", "fetch_requests",
)


def duckdb_rows(tables: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, tables: str, sql: str, ordered: bool = False) -> int:
    """Spark rows equal DuckDB rows as multisets (or in order); returns the row count."""
    got = [tuple(r) for r in spark_df.collect()]
    want = duckdb_rows(tables, sql)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in want]
    else:
        g, w = as_bag(got), as_bag(want)
        missing, extra = w - g, g - w
        assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"
    return len(got)

"""Joins where NULL keys are equal: region-less clients must never drop out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Parquet packs readings so tightly that Spark takes even millions of them for a small table.
_MOST_SENT = 200_000


def are_few(rows: DataFrame) -> bool:
    """Whether ``rows`` of a stored table are few enough to be sent whole to every executor."""
    return rows.count() <= _MOST_SENT


def sorted_if_many(rows: DataFrame) -> DataFrame:
    """``rows`` of a stored table for the right side of a join: if there are many, they aren't sent whole to every executor.

    Spark decides that by the size of the files, which is a small part of what the rows take in memory.
    """
    return rows if are_few(rows) else rows.hint("merge")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, keeping one copy of each key column.

    ``<=>`` conditions are planned as ordinary equi-join keys, so the join still
    hashes or broadcasts like an ``=`` join.
    """
    keys = list(keys)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        renamed = right.select(*[F.col(k).alias(f"__k_{k}") for k in keys])
    else:
        renamed = right.select(
            *[F.col(c).alias(f"__k_{c}") if c in keys else F.col(c) for c in right.columns]
        )
    cond = [left[k].eqNullSafe(renamed[f"__k_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"__k_{k}" for k in keys])

"""Read the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table from a folder of Parquet tables, read with its declared schema.

    Declaring the schema skips inference and lets Parquet prune columns and
    push filters for whatever the caller selects afterwards.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))

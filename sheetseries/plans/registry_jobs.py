"""Jobs over the client registry and its change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import session
from ..operators import registry_ops as ops
from ..operators.registry_history import edit_history
from ..sources.registry import read_registry_entries, scan_registry
from ..sources.tables import read_table, table_path


def _entries(spark: SparkSession, tables: str) -> DataFrame:
    """The registry; without one there are no clients, which is no failure."""
    session.prepare(spark)
    return read_registry_entries(spark, table_path(tables, "registry_entries"))


def run_scan_registry(spark: SparkSession, tables: str) -> DataFrame:
    """Every registry entry shape flattened to client and region rows."""
    return scan_registry(_entries(spark, tables))


def run_allowed_senders(spark: SparkSession, tables: str) -> DataFrame:
    """The global sender allow list."""
    return ops.allowed_senders(scan_registry(_entries(spark, tables)))


def run_allowed_senders_per_client(spark: SparkSession, tables: str) -> DataFrame:
    """Each client's own sender allow list."""
    return ops.allowed_senders_per_client(scan_registry(_entries(spark, tables)))


def run_plan_subscriptions(spark: SparkSession, tables: str) -> DataFrame:
    """The fetch subscriptions the registry implies."""
    return ops.plan_subscriptions(_entries(spark, tables))


def _pairs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    entries = _entries(spark, tables)
    requests = read_table(spark, tables, "fetch_requests")
    return entries, ops.subscription_pairs(entries, requests)


def run_resolve_senders(spark: SparkSession, tables: str) -> DataFrame:
    """Expected sender of every planned or requested pair, strictly."""
    entries, pairs = _pairs(spark, tables)
    return ops.resolve_senders(pairs, entries, fallback=False)


def run_resolve_senders_fallback(spark: SparkSession, tables: str) -> DataFrame:
    """Expected sender of every planned or requested pair, falling back to the client's sender."""
    entries, pairs = _pairs(spark, tables)
    return ops.resolve_senders(pairs, entries, fallback=True)


def run_validate_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Status of every on-demand ingest request."""
    entries = _entries(spark, tables)
    return ops.validate_requests(read_table(spark, tables, "fetch_requests"), entries)


def run_registry_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Every client with its sorted regions."""
    return ops.registry_catalog(scan_registry(_entries(spark, tables)))


def run_mask_registry(spark: SparkSession, tables: str) -> DataFrame:
    """Public registry view with masked senders."""
    return ops.mask_registry(scan_registry(_entries(spark, tables)))


def run_apply_registry_edits(spark: SparkSession, tables: str) -> DataFrame:
    """The registry after replaying the admin change log."""
    entries = _entries(spark, tables)
    return ops.apply_registry_edits(entries, read_table(spark, tables, "registry_edits"))


def run_registry_edit_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every admin edit's outcome, and the client's whole document after it."""
    return edit_history(_entries(spark, tables), read_table(spark, tables, "registry_edits"))[0]


def replay_registry_edits(spark: SparkSession, registry_path: str, edits: DataFrame, out_path: str) -> DataFrame:
    """Apply a change log to the registry at ``registry_path`` and write the new registry to ``out_path``.

    Invalid edits are dropped, never fatal.  Documents that no edit changed are written as they were, and
    edited ones keep all members that no edit names.  Returns the history of the edits.
    """
    session.prepare(spark)
    history, documents = edit_history(read_registry_entries(spark, registry_path), edits)
    documents.write.mode("overwrite").parquet(out_path)
    return history

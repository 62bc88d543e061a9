"""Session settings shared by every job."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC: all instants, dates and months are UTC.

    The caller owns the session, so jobs set only what their results or their use of disk depend on.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A registry entry that repeats a key keeps its last value, as JSON readers do.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # A merged row-log column named twice keeps its last cell.
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    # Jobs of several steps write what they read again, so the shuffle files of a step go as soon as it ends.
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and lineage cuts there, never to a
    machine-local temporary folder on a cluster.  Only a local-mode session
    without the setting gets a fresh folder of its own.
    """
    ctx_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if ctx_dir.isDefined():
        return ctx_dir.get()
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir and spark.sparkContext.master.startswith("local"):
        # A local session is one machine, so a fresh local folder is shared by all its executors.
        conf_dir = tempfile.mkdtemp(prefix="sheetseries-checkpoints-")
    if not conf_dir:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(conf_dir)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark).rstrip('/')}/sheetseries/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder as ``run_dir`` gives, removed at the end of the ``with`` block.

    For tables that nothing reads later: a DataFrame that leaves the block must not depend on them.
    """
    path = run_dir(spark, name)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def passing_table(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh table name for the catalog, which forgets it at the end of the ``with`` block; files of its own path stay."""
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Python functions get at most ``rows`` rows at once from what runs in the ``with`` block.

    For whole texts: a batch is held by the JVM and by Python, so its size in bytes is what a task needs of memory.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    if not 0 < int(before) < rows:  # 0 and less stand for no limit
        spark.conf.set(key, rows)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Unlike a checkpoint, a table tells Spark its true size when it plans, so joins with a small
    one are broadcast from the start and the large side is filtered where it is read.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used for small intermediate results read by several branches of one job
    (each branch would otherwise recompute it from the sources).  A reliable
    checkpoint survives the loss of the executors that computed it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)

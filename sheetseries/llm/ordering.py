"""Number the rows of a table in an order, without gathering them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir

#: ``monotonically_increasing_id`` keeps the partition above this bit.
_PARTITION_BIT = 33


def numbered(rows: DataFrame, deal: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``rows`` with their place in the table's order, from 0, in a column ``place``.

    Rows sort by ``order``, nulls first.  ``deal`` is the start of ``order`` that deals them to tasks:
    only rows equal in all of it must share one.  The rows become a table in the shared folder, since
    their places hold only as long as each row stays in its partition.  One number a partition passes
    through the driver.
    """
    path = run_dir(rows.sparkSession, "numbered")
    (rows.repartitionByRange(*deal).sortWithinPartitions(*order)
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(path))
    table = rows.sparkSession.read.parquet(path)
    part = F.shiftright("place", _PARTITION_BIT)
    sizes = table.groupBy(part.alias("part")).count().orderBy("part").collect()
    starts = accumulate((s["count"] for s in sizes), initial=0)
    # What to add to a partition's first place, so that it follows the last place of the one before.
    shifts = rows.sparkSession.createDataFrame(
        [(s.part, start - (s.part << _PARTITION_BIT)) for s, start in zip(sizes, starts)], "part long, shift long")
    moved = table.join(F.broadcast(shifts), part == F.col("part"))
    return moved.withColumn("place", F.col("place") + F.col("shift")).drop("part", "shift")

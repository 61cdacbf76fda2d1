"""Size-checked broadcasting and lineage cuts.

A side is broadcast only after its row count has been measured and found
below a limit; beyond it the join stays a shuffle join, which adaptive
execution may still split when a key is skewed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import work_root

# Rows of a narrow key table (device ids, polygon ids) that may be broadcast.
# About 1M uuid strings is ~50 MB per executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives executor loss, unlike a cached copy kept
    only on the executors.
    """
    work_root(df.sparkSession)
    # Keep the rows while the checkpoint is written so the plan runs once,
    # not once for the count and again for the write.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def broadcast_if_small(df: DataFrame, rows: int | None = None,
                       limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when ``df`` holds at most ``limit`` rows.

    ``rows`` may pass a count already known; otherwise it is counted here,
    which is cheap on a materialized frame.
    """
    if rows is None:
        rows = df.count()
    return F.broadcast(df) if rows <= limit else df


def broadcast_when_small(df: DataFrame, limit: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """``df`` hinted for broadcast when it has at most ``limit`` rows, and whether it was."""
    small = df.count() <= limit
    return (F.broadcast(df) if small else df), small

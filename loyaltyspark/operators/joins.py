"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every executor. Aggregated lookup tables
# (medians per group, per-bucket carries, request keys) are usually far below it.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` marked for broadcast if it has at most ``max_rows`` rows.

    The side is persisted before it is counted, so the count and the later
    join share one computation. Above the bound the plain DataFrame is
    returned and Spark plans a shuffle join (with adaptive skew handling).
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_lookup(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "left",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join a large table to an aggregated lookup table, broadcasting it when small."""
    return big.join(bounded_broadcast(small, max_rows), on, how)

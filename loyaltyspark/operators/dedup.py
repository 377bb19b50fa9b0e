"""First-row-per-key selection, duplicate counting and merging of repeated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the row with the smallest ``order`` value per key.

    Planned as ``row_number() = 1``, which Spark trims per partition before
    the shuffle (a window group limit), so a hot key ships one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def key_counts(df: DataFrame, keys: Sequence[str], order: str | None = None) -> DataFrame:
    """Rows per key (NULL is one key), with the smallest ``order`` value if given."""
    aggs = [F.count(F.lit(1)).alias("copies")]
    if order:
        aggs.append(F.min(order).alias(f"first_{order}"))
    return df.groupBy(*keys).agg(*aggs)


def count_extra_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row with ``extra``: rows beyond the first per key; NULL keys equal each other."""
    return key_counts(df, keys).agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("extra"))


def merge_duplicates(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum rows sharing a key; a measure NULL throughout its group stays NULL.

    Adds ``source_rows``, the number of rows merged. Partial aggregation
    combines a hot key inside each task before anything is shuffled.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("source_rows"), *[F.sum(m).alias(m) for m in measures]
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column, kept once."""
    return df.distinct()

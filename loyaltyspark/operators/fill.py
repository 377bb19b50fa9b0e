"""Forward fill in file order without an unpartitioned window over the whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyaltyspark.operators.joins import bounded_broadcast


def forward_fill(
    df: DataFrame,
    column: str,
    order: str,
    out: str | None = None,
    bucket_span: int = 1 << 20,
) -> DataFrame:
    """Carry the last non-NULL ``column`` down the rows ordered by numeric ``order``.

    Rows are cut into buckets of ``bucket_span`` consecutive order values and
    filled inside each bucket; each bucket's last value is then carried across
    the (small) list of buckets and joined back to fill a bucket's leading
    NULLs. Leading NULLs of the whole table stay NULL.
    """
    out = out or column
    bucketed = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_span)))
    inside = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    bucketed = bucketed.withColumn("_inside", F.last(column, ignorenulls=True).over(inside))

    tails = bucketed.groupBy("_bucket").agg(
        F.max_by(F.col(column), F.when(F.col(column).isNotNull(), F.col(order))).alias("_tail")
    )
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carries = tails.select("_bucket", F.last("_tail", ignorenulls=True).over(earlier).alias("_carry"))

    filled = bucketed.join(bounded_broadcast(carries), "_bucket", "left")
    filled = filled.withColumn(out, F.coalesce(F.col("_inside"), F.col("_carry")))
    return filled.drop("_bucket", "_inside", "_carry")


def last_before(df: DataFrame, key: str, block: str, order: str, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_before`` for each of ``columns``: its last value that is not
    NULL in the rows of the same ``key`` with a smaller ``order``.

    ``block`` cuts the order into ranges. Only rows of one key and block are
    read in sequence; what a block leaves for later ones is one row per key.
    """
    inside = Window.partitionBy(key, block).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    found = df.withColumns({f"{c}_before": F.last(c, ignorenulls=True).over(inside) for c in columns})
    tails = df.groupBy(key, block).agg(*(F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in columns))
    earlier = Window.partitionBy(key).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carried = tails.select(
        F.col(key).alias("_key"), F.col(block).alias("_block"), *(F.last(c, ignorenulls=True).over(earlier).alias(f"_{c}_carried") for c in columns)
    )
    joined = found.join(carried, (found[key] == carried["_key"]) & (found[block] == carried["_block"]))
    return joined.select(*df.columns, *(F.coalesce(f"{c}_before", f"_{c}_carried").alias(f"{c}_before") for c in columns))

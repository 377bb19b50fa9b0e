"""Exact group medians and median imputation without gathering a group in one task.

Spark's built-in ``median`` keeps every distinct value of a group in one
aggregation buffer, so a group holding a third of a huge table lands on a
single task. Here a group is first reduced to (value, count) pairs, shuffled by
value. When the distinct values are few (a checked bound) each group's middle values
come from one partial aggregation; otherwise
approximate equal-frequency bounds (a bounded sketch per group) cut the pairs
into buckets, a small per-bucket histogram locates the bucket of each middle
rank, and only those buckets are ranked exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyaltyspark.operators.graph import settle
from loyaltyspark.operators.joins import bounded_broadcast

_ALL = "_all_rows"


# Values whose magnitude times 10^6 stays below 2^53 convert to double exactly
# as whole millionths, so discrete percentiles over them are exact.
EXACT_DOUBLE_LIMIT = 2 ** 53 // 10 ** 6


def median_strategy(df: DataFrame, value: str, direct_limit: int = 2_000_000) -> str:
    """Pick how to take exact medians of ``value`` with one small job.

    ``discrete`` when the column has at most ``direct_limit`` distinct values
    and every value has at most 6 decimals within the exact-double range (a
    group's (value, count) map then has a proven size bound); ``bucketed``
    otherwise. Filling NULLs with medians adds only a few distinct values.
    """
    row = df.agg(
        F.count_distinct(value).alias("distinct"),
        F.max(F.abs(F.col(value))).alias("widest"),
        F.max(F.length(F.regexp_extract(F.col(value).cast("string"), "[.]([0-9]*)", 1))).alias("places"),
    ).first()
    widest = row["widest"] or 0
    if row["distinct"] <= direct_limit and widest < EXACT_DOUBLE_LIMIT and (row["places"] or 0) <= 6:
        return "discrete"
    return "bucketed"


def exact_medians(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    strategy: str | None = None,
    direct_limit: int = 2_000_000,
    buckets: int = 128,
    accuracy: int = 10_000,
    out: str = "median",
    weight: str | None = None,
) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an
    even count). NULL values are ignored, NULL group keys form no group, and a
    group without values gives no row. ``groups=()`` gives one global row.

    ``discrete`` takes the lower and upper middle values with two discrete
    percentiles over whole millionths, a single partial aggregation; it is
    used only when :func:`median_strategy` has bounded the distinct values.
    ``bucketed`` never ranks more than about 1/``buckets`` of a group in one
    task. The result keeps the input scale plus one place (half of a sum).
    With ``weight``, a row stands for so many equal ones; medians are then
    ``bucketed``.
    """
    strategy = "bucketed" if weight else strategy or median_strategy(df, value, direct_limit)
    keys = list(groups) or [_ALL]
    cols = [F.col(g) for g in groups] or [F.lit(0).alias(_ALL)]
    data = df.select(*cols, F.col(value).alias("_v"), (F.col(weight) if weight else F.lit(1)).alias("_w"))
    for k in keys:
        data = data.where(F.col(k).isNotNull())
    data = data.where(F.col("_v").isNotNull())
    if strategy == "discrete":
        micros = "CAST(_v * 1000000 AS BIGINT)"
        picks = data.groupBy(*keys).agg(
            F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {micros})").alias("_lo"),
            F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {micros} DESC)").alias("_hi"),
        )
        whole = "CAST(CAST(_lo AS BIGINT) + CAST(_hi AS BIGINT) AS DECIMAL(38,0))"
        result = picks.selectExpr(*keys, f"CAST({whole} / 2000000 AS DECIMAL(38,7)) AS {out}")
    else:
        hist = data.groupBy(*keys, "_v").agg(F.sum("_w").alias("_n"))
        result = _bucketed_medians(data, hist, keys, buckets, accuracy, out)
    return result.drop(_ALL) if not groups else result


def _pick(ranked: DataFrame, keys: list[str], out: str) -> DataFrame:
    picks = ranked.groupBy(*keys).agg(
        F.max(F.when(F.col("_lo").between(F.col("_start"), F.col("_end")), F.col("_v"))).alias("_lo_v"),
        F.max(F.when(F.col("_hi").between(F.col("_start"), F.col("_end")), F.col("_v"))).alias("_hi_v"),
    )
    return picks.select(*keys, ((F.col("_lo_v") + F.col("_hi_v")) / F.lit(2)).alias(out))


def _bucketed_medians(
    data: DataFrame, hist: DataFrame, keys: list[str], buckets: int, accuracy: int, out: str
) -> DataFrame:
    qs = [i / buckets for i in range(1, buckets)]
    sizes = data.groupBy(*keys).agg(
        F.sum("_w").alias("_total"),
        F.percentile_approx("_v", qs, accuracy).alias("_bounds"),
    )
    bucket = F.aggregate(
        F.col("_bounds"), F.lit(0), lambda acc, b: acc + F.when(b < F.col("_v"), 1).otherwise(0)
    )
    ranked = hist.join(bounded_broadcast(sizes), keys).withColumn("_b", bucket).drop("_bounds")

    per_bucket = ranked.groupBy(*keys, "_b").agg(F.sum("_n").alias("_bn"), F.first("_total").alias("_total"))
    w_bucket = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = (
        per_bucket.withColumn("_cum", F.sum("_bn").over(w_bucket))
        .withColumn("_before", F.col("_cum") - F.col("_bn"))
        .withColumn("_lo", F.floor((F.col("_total") + 1) / 2))
        .withColumn("_hi", F.floor(F.col("_total") / 2) + 1)
        .where(_holds(F.col("_lo")) | _holds(F.col("_hi")))
        .select(*keys, "_b", "_before", "_lo", "_hi")
    )
    target = ranked.drop("_total").join(per_bucket, keys + ["_b"], "inner")
    w_value = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    target = target.withColumn("_end", F.col("_before") + F.sum("_n").over(w_value)).withColumn(
        "_start", F.col("_end") - F.col("_n") + 1
    )
    return _pick(target, keys, out)


def _holds(rank: Column) -> Column:
    return (F.col("_before") < rank) & (rank <= F.col("_cum"))


def fill_from_group_median(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    median_type: str,
    source_col: str | None = None,
    source_name: str | None = None,
    max_lookup_rows: int = 10_000,
    **median_args,
) -> tuple[DataFrame, DataFrame]:
    """Fill NULL ``value`` with its group's exact median.

    Rows whose group key is NULL are not filled. Returns the filled frame and
    the medians (rounded half to even into ``median_type``). When
    ``source_col`` is given, filled rows record ``source_name`` there.

    The medians are one row per group. When there are at most
    ``max_lookup_rows`` of them for a single column, they are fetched once and
    applied as a literal lookup, so the fill is a narrow projection with no join;
    otherwise they are joined back (broadcast when small enough, else a shuffle
    join). Both ways fill the same values.
    """
    medians = exact_medians(df, by, value, out="_median", **median_args)
    medians = medians.withColumn("_median", F.bround(F.col("_median"), _scale(median_type)).try_cast(median_type))
    rows = medians.limit(max_lookup_rows + 1).collect()
    target = df.schema[value].dataType
    if not by or (len(by) == 1 and len(rows) <= max_lookup_rows):
        if by:
            pairs = [x for r in rows if r["_median"] is not None for x in (F.lit(r[by[0]]), F.lit(r["_median"]))]
            lookup = F.try_element_at(F.create_map(*pairs), F.col(by[0])) if pairs else F.lit(None)
        else:
            lookup = F.lit(rows[0]["_median"]) if rows else F.lit(None)
        spark = df.sparkSession
        medians = spark.createDataFrame(rows, medians.schema) if rows else medians
        filled = df.withColumn("_median", lookup.cast(target))
    else:
        filled = df.join(bounded_broadcast(medians), list(by), "left")
    was_null = F.col(value).isNull() & F.col("_median").isNotNull()
    if source_col:
        filled = filled.withColumn(source_col, F.when(was_null, F.lit(source_name)).otherwise(F.col(source_col)))
    filled = filled.withColumn(value, F.coalesce(F.col(value), F.col("_median").cast(target)))
    return filled.drop("_median"), medians.withColumnRenamed("_median", "median")


def _scale(decimal_type: str) -> int:
    return int(decimal_type.split(",")[1].rstrip(")"))


def greatest_at_ranks(df: DataFrame, value: str, ranks: Sequence[int]) -> list:
    """The values of ``value`` at the given ranks, counted from the greatest as 1;
    None for a rank beyond the values that are not NULL.

    Values are counted, sorted by ranges and stored. The sizes of the ranges,
    few rows, tell which of them holds a rank; only that one is searched.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("_v")).agg(F.count("*").alias("_n"))
    ranges = settle(counts.orderBy(F.desc("_v")).withColumn("_part", F.spark_partition_id()))
    sizes = ranges.groupBy("_part").agg(F.sum("_n").alias("size")).orderBy("_part").collect()
    found = []
    for rank in ranks:
        before = 0
        for part, size in sizes:
            if before < rank <= before + size:
                upto = F.sum("_n").over(Window.partitionBy("_part").orderBy(F.desc("_v")))
                inside = ranges.where(F.col("_part") == part).withColumn("_upto", upto)
                found.append(inside.where(F.col("_upto") >= rank - before).agg(F.max("_v")).first()[0])
                break
            before += size
        else:
            found.append(None)
    return found

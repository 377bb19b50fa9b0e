"""Approximate analyses for very large feeds: bounded-memory sketches that merge
across tasks, instead of exact distinct counts and sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyaltyspark.functions.text import folded
from loyaltyspark.operators.joins import join_lookup

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def label_map(df: DataFrame, column: str) -> DataFrame:
    """(spelling, label): every exact spelling of ``column`` with the smallest
    spelling of its case- and accent-insensitive group. One row per spelling."""
    spellings = df.select(F.col(column).alias("spelling")).distinct()
    labels = spellings.groupBy(folded(F.col("spelling")).alias("_k")).agg(F.min("spelling").alias("label"))
    return spellings.withColumn("_k", folded(F.col("spelling"))).join(labels, "_k").drop("_k")


def with_label(df: DataFrame, column: str, spellings: DataFrame | None = None) -> DataFrame:
    """Replace ``column`` by its folded group label, joining the small spelling
    map (built from ``spellings`` when given, e.g. a dimension table)."""
    mapping = label_map(spellings if spellings is not None else df, column).withColumnRenamed("spelling", column)
    return join_lookup(df, mapping, column, "left").drop(column).withColumnRenamed("label", column)


def approx_monthly_active_members(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct flying members per month (relative
    standard deviation ``rsd``); months with no flying member give 0."""
    flying = F.when(F.col("total_flights") > 0, F.col("loyalty_number"))
    return activity.groupBy(F.col("activity_date").alias("activity_month")).agg(
        F.approx_count_distinct(flying, rsd).cast("double").alias("flying_members_estimate")
    )


def approx_salary_medians(member_lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quantile-sketch median of salary per exact education text (all raw lines,
    negatives nulled); the returned value is one of the group's salaries."""
    data = member_lines.where(F.col("education").isNotNull() & F.col("salary").isNotNull())
    return data.groupBy("education").agg(
        F.count(F.lit(1)).alias("salary_count"),
        F.percentile_approx("salary", 0.5, accuracy).cast("decimal(24,6)").alias("approx_median"),
    )


def approx_distance_quantiles(members: DataFrame, activity: DataFrame, accuracy: int = 10_000) -> DataFrame:
    joined = activity.where(F.col("distance").isNotNull()).select("loyalty_number", "distance").join(
        members.select("loyalty_number", "loyalty_card"), "loyalty_number", "inner"
    )
    labelled = with_label(joined, "loyalty_card")
    sketches = labelled.groupBy("loyalty_card").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("distance", list(QUANTILES), accuracy).alias("_values"),
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return sketches.select(
        "loyalty_card", "rows", F.posexplode(qs).alias("_i", "quantile"), "_values"
    ).select(
        "loyalty_card", "quantile", "rows", F.element_at("_values", F.col("_i") + 1).cast("bigint").alias("value")
    )


def approx_top_distance_members(activity: DataFrame, share: float = 0.001) -> DataFrame:
    """Members holding at least ``share`` of all distance.

    The overall total is fetched first (one number); per-member totals come
    from a partially aggregated sum (a pooled account is combined inside each
    task first), so the reported totals are exact, which is within any error
    bound; only members at or above the threshold return.
    """
    total = activity.agg(F.sum("distance")).first()[0] or 0
    per = activity.groupBy("loyalty_number").agg(F.sum("distance").alias("_d"))
    threshold = F.lit(total).cast("decimal(38,0)") * F.lit(share)
    return per.where(F.col("_d") >= threshold).select(
        "loyalty_number", F.col("_d").cast("double").alias("estimated_distance")
    )

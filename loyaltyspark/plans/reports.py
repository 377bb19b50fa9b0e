"""Exploratory reports over the clean members and activity tables.

Plan shape shared by every report:

* activity is summed per member first (partial aggregation absorbs a pooled
  account holding a large share of rows), so the join to members is one row
  per member on each side;
* labels are aggregated on their exact spelling, then the small result is
  folded into case- and accent-insensitive groups (a collation group-by plans
  as a sort aggregate, so it only ever sees the pre-aggregated rows);
* means and percentages are exact decimal ratios rounded half away from zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyaltyspark.functions.numbers import exact_ratio_sql
from loyaltyspark.functions.text import folded

STATUS_SQL = "CASE WHEN cancellation_date IS NOT NULL THEN 'Churned' ELSE 'Active' END"


def mean_sql(total: str, count: str) -> str:
    return exact_ratio_sql(total, count, 2)


def percent_sql(num: str, den: str) -> str:
    return exact_ratio_sql(num, den, 2, factor=100)


def fold_labels(
    df: DataFrame,
    labels: Sequence[str],
    sums: Sequence[str] = (),
    mins: Sequence[str] = (),
    maxs: Sequence[str] = (),
) -> DataFrame:
    """Merge rows whose labels are equal ignoring case and accents.

    Each label becomes the smallest spelling of its value in code-point order,
    the same in every row; ``sums`` add up, ``mins`` and ``maxs`` combine.
    """
    keys = [folded(F.col(c)).alias(f"_k{i}") for i, c in enumerate(labels)]
    aggs: list[Column] = [F.min(c).alias(c) for c in labels]
    aggs += [F.sum(c).alias(c) for c in sums]
    aggs += [F.min(c).alias(c) for c in mins]
    aggs += [F.max(c).alias(c) for c in maxs]
    out = df.groupBy(*keys).agg(*aggs)
    if len(labels) > 1:
        for i, c in enumerate(labels):
            out = one_spelling(out, c, f"_k{i}")
    return out.drop(*[f"_k{i}" for i in range(len(labels))])


def one_spelling(groups: DataFrame, label: str, key: str) -> DataFrame:
    """Give groups with an equal folded ``key`` the smallest ``label`` among them.

    The groups are a report's rows, already aggregated.
    """
    return groups.withColumn(label, F.min(label).over(Window.partitionBy(key)))


def activity_per_member(activity: DataFrame) -> DataFrame:
    """Per member: sums and non-NULL counts of every measure, and month rows."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in ("total_flights", "distance", "points_accumulated", "points_redeemed", "dollar_cost_points_redeemed"):
        aggs += [F.sum(m).alias(f"{m}_sum"), F.count(m).alias(f"{m}_n")]
    return activity.groupBy("loyalty_number").agg(*aggs)


def with_member(per_member: DataFrame, members: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Attach member attributes to per-member aggregates (one row each side)."""
    return per_member.join(members.select("loyalty_number", *columns), "loyalty_number", "inner")


def tier_value(members: DataFrame) -> DataFrame:
    exact = members.groupBy("loyalty_card").agg(
        F.count(F.lit(1)).alias("total_members"),
        F.sum("clv").alias("clv_sum"), F.count("clv").alias("clv_n"),
        F.sum("salary").alias("salary_sum"), F.count("salary").alias("salary_n"),
        F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary"),
    )
    tiers = fold_labels(
        exact, ["loyalty_card"], sums=["total_members", "clv_sum", "clv_n", "salary_sum", "salary_n"],
        mins=["min_salary"], maxs=["max_salary"],
    )
    out = tiers.selectExpr(
        "loyalty_card",
        "CAST(total_members AS bigint) AS total_members",
        f"CAST({mean_sql('clv_sum', 'clv_n')} AS decimal(14,2)) AS avg_clv",
        f"CAST({mean_sql('salary_sum', 'salary_n')} AS decimal(14,2)) AS avg_salary",
        "CAST(min_salary AS decimal(12,2)) AS min_salary",
        "CAST(max_salary AS decimal(12,2)) AS max_salary",
    )
    return out.orderBy(F.col("avg_clv").desc_nulls_last(), F.col("loyalty_card").asc())


def member_distribution(members: DataFrame) -> DataFrame:
    exact = members.groupBy("province", "gender").agg(
        F.count(F.lit(1)).alias("member_count"), F.sum("clv").alias("clv_sum"), F.count("clv").alias("clv_n")
    )
    groups = fold_labels(exact, ["province", "gender"], sums=["member_count", "clv_sum", "clv_n"])
    out = groups.selectExpr(
        "province", "gender", "CAST(member_count AS bigint) AS member_count",
        f"CAST({mean_sql('clv_sum', 'clv_n')} AS decimal(14,2)) AS avg_clv",
    )
    return out.orderBy(F.col("member_count").desc(), "province", "gender")


def tier_activity(members: DataFrame, activity: DataFrame) -> DataFrame:
    per = with_member(activity_per_member(activity), members, ["loyalty_card"])
    exact = per.groupBy("loyalty_card").agg(
        F.sum("total_flights_sum").alias("flights"), F.sum("distance_sum").alias("distance"),
        F.sum("distance_n").alias("distance_n"),
    )
    tiers = fold_labels(exact, ["loyalty_card"], sums=["flights", "distance", "distance_n"])
    out = tiers.selectExpr(
        "loyalty_card",
        "CAST(flights AS bigint) AS aggregate_flights",
        "CAST(distance AS bigint) AS total_distance_miles",
        f"CAST({mean_sql('distance', 'distance_n')} AS decimal(24,2)) AS avg_distance_per_period",
    )
    return out.orderBy(F.col("total_distance_miles").desc_nulls_last(), "loyalty_card")


def monthly_trend(activity: DataFrame) -> DataFrame:
    out = activity.groupBy(
        F.year("activity_date").alias("activity_year"), F.month("activity_date").alias("activity_month")
    ).agg(
        F.sum("total_flights").cast("bigint").alias("total_flights_booked"),
        F.sum("distance").cast("bigint").alias("total_flight_distance"),
    )
    return out.orderBy("activity_year", "activity_month")


def _redemption(members: DataFrame, activity: DataFrame, label: str) -> DataFrame:
    per = with_member(activity_per_member(activity), members, [label])
    exact = per.groupBy(label).agg(
        F.sum("points_accumulated_sum").alias("earned"),
        F.sum("points_redeemed_sum").alias("redeemed"),
        F.sum("dollar_cost_points_redeemed_sum").alias("cost"),
    )
    groups = fold_labels(exact, [label], sums=["earned", "redeemed", "cost"])
    out = groups.selectExpr(
        label,
        "CAST(earned AS decimal(38,2)) AS total_points_earned",
        "CAST(redeemed AS bigint) AS total_points_redeemed",
        "CAST(round(cost, 2) AS decimal(38,2)) AS total_redemption_cost_usd",
        f"CAST({percent_sql('redeemed', 'earned')} AS decimal(38,2)) AS redemption_rate_pct",
    )
    return out.orderBy(F.col("total_points_earned").desc_nulls_last(), label)


def redemption_by_education(members: DataFrame, activity: DataFrame) -> DataFrame:
    return _redemption(members, activity, "education")


def redemption_by_tier(members: DataFrame, activity: DataFrame) -> DataFrame:
    return _redemption(members, activity, "loyalty_card")


def cohort_churn(members: DataFrame) -> DataFrame:
    out = members.groupBy(F.year("enrollment_date").alias("enrollment_cohort_year")).agg(
        F.count(F.lit(1)).alias("total_enrolled"), F.count("cancellation_date").alias("total_cancelled")
    )
    out = out.selectExpr(
        "enrollment_cohort_year", "total_enrolled", "total_cancelled",
        f"CAST({percent_sql('total_cancelled', 'total_enrolled')} AS decimal(10,2)) AS churn_rate_pct",
    )
    return out.orderBy("enrollment_cohort_year")


def status_behavior(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Members left-joined to per-member activity: members without activity are
    counted but leave the means untouched (their counts are zero)."""
    per = activity_per_member(activity)
    joined = members.select("loyalty_number", F.expr(STATUS_SQL).alias("member_status")).join(
        per, "loyalty_number", "left"
    )
    out = joined.groupBy("member_status").agg(
        F.count(F.lit(1)).alias("member_count"),
        F.sum("total_flights_sum").alias("flights"), F.sum("total_flights_n").alias("flights_n"),
        F.sum("points_accumulated_sum").alias("points"), F.sum("points_accumulated_n").alias("points_n"),
    )
    return out.selectExpr(
        "member_status", "member_count",
        f"CAST({mean_sql('flights', 'flights_n')} AS decimal(24,2)) AS avg_monthly_flights",
        f"CAST({mean_sql('points', 'points_n')} AS decimal(24,2)) AS avg_points_earned",
    )


def top_members(members: DataFrame, activity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` members with most distance; ties go to the lower key.

    Per-member totals are ranked with a top-k (a bounded heap per task), and
    only the ``k`` winners are joined to their member rows.
    """
    totals = activity.groupBy("loyalty_number").agg(
        F.sum("total_flights").cast("bigint").alias("total_flights"),
        F.sum("distance").cast("bigint").alias("total_distance"),
    )
    order = [F.col("total_distance").desc_nulls_last(), F.col("loyalty_number").asc()]
    best = totals.orderBy(*order).limit(k)
    attrs = members.select("loyalty_number", "city", "province", "loyalty_card", "clv")
    out = attrs.join(F.broadcast(best), "loyalty_number", "inner")
    return out.select(
        "loyalty_number", "city", "province", "loyalty_card", "clv", "total_flights", "total_distance"
    ).orderBy(*order)


def tier_monthly_trend(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Flights, distance and flying members per tier and month.

    Activity is one row per member-month, so counting rows with flights counts
    distinct flying members. Folding spellings adds members of different
    spellings, which are different members.
    """
    joined = activity.join(members.select("loyalty_number", "loyalty_card"), "loyalty_number", "inner")
    exact = joined.groupBy("loyalty_card", "activity_date").agg(
        F.sum("total_flights").alias("total_flights"),
        F.sum("distance").alias("total_distance"),
        F.count_if(F.col("total_flights") > 0).alias("flying_members"),
    )
    keys = [folded(F.col("loyalty_card")).alias("_k"), F.col("activity_date")]
    out = exact.groupBy(*keys).agg(
        F.min("loyalty_card").alias("loyalty_card"),
        F.sum("total_flights").cast("bigint").alias("total_flights"),
        F.sum("total_distance").cast("bigint").alias("total_distance"),
        F.sum("flying_members").cast("bigint").alias("flying_members"),
    )
    return one_spelling(out, "loyalty_card", "_k").select(
        "loyalty_card", F.col("activity_date").alias("activity_month"), "total_flights", "total_distance",
        "flying_members",
    ).orderBy("loyalty_card", "activity_month")

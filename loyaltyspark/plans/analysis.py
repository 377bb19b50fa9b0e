"""Further analyses of members and their monthly activity.

Activity is one row per member-month after cleaning, so per-member windows and
joins see at most one row per month for any member, pooled accounts included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyaltyspark.functions.dates import utc_date
from loyaltyspark.functions.numbers import exact_ratio_sql
from loyaltyspark.functions.text import folded
from loyaltyspark.operators.joins import join_lookup
from loyaltyspark.plans import schema
from loyaltyspark.plans.reports import STATUS_SQL, fold_labels, mean_sql, one_spelling, percent_sql


def member_lifetime_summary(members: DataFrame, activity: DataFrame) -> DataFrame:
    flying = F.col("total_flights") > 0
    per = activity.groupBy("loyalty_number").agg(
        F.count(F.lit(1)).alias("months_reported"),
        F.sum("total_flights").alias("total_flights"),
        F.sum("distance").alias("total_distance"),
        F.sum("points_accumulated").alias("total_points_earned"),
        F.sum("points_redeemed").alias("total_points_redeemed"),
        F.min(F.when(flying, F.col("activity_date"))).alias("first_flight_month"),
        F.max(F.when(flying, F.col("activity_date"))).alias("last_flight_month"),
    )
    joined = members.select("loyalty_number", "loyalty_card", F.expr(STATUS_SQL).alias("member_status")).join(
        per, "loyalty_number", "left"
    )
    return joined.select(
        "loyalty_number", "loyalty_card", "member_status",
        F.coalesce("months_reported", F.lit(0)).cast("bigint").alias("months_reported"),
        F.coalesce("total_flights", F.lit(0)).cast("bigint").alias("total_flights"),
        F.coalesce("total_distance", F.lit(0)).cast("bigint").alias("total_distance"),
        F.coalesce("total_points_earned", F.lit(0)).cast("decimal(38,2)").alias("total_points_earned"),
        F.coalesce("total_points_redeemed", F.lit(0)).cast("bigint").alias("total_points_redeemed"),
        "first_flight_month", "last_flight_month",
    )


def members_without_activity(members: DataFrame, activity: DataFrame) -> DataFrame:
    return members.join(activity.select("loyalty_number"), "loyalty_number", "left_anti").select(
        "loyalty_number", "loyalty_card", "enrollment_date", "cancellation_date"
    )


def activity_after_cancellation(members: DataFrame, activity: DataFrame) -> DataFrame:
    cancelled = members.where(F.col("cancellation_date").isNotNull()).select("loyalty_number", "cancellation_date")
    after = activity.join(cancelled, "loyalty_number", "inner").where(
        (F.col("activity_date") > F.col("cancellation_date")) & (F.col("total_flights") > 0)
    )
    return after.groupBy("loyalty_number", "cancellation_date").agg(
        F.count(F.lit(1)).alias("months_after"),
        F.sum("total_flights").cast("bigint").alias("flights_after"),
        F.sum("distance").cast("bigint").alias("distance_after"),
    )


def cohort_activity_retention(members: DataFrame, activity: DataFrame) -> DataFrame:
    cohorts = members.select("loyalty_number", F.year("enrollment_date").alias("cohort_year"))
    sizes = cohorts.groupBy("cohort_year").agg(F.count(F.lit(1)).alias("cohort_size"))
    flying = activity.where(F.col("total_flights") > 0).select("loyalty_number", "activity_date")
    counts = flying.join(cohorts, "loyalty_number", "inner").groupBy("cohort_year", "activity_date").agg(
        F.count(F.lit(1)).alias("flying_members")
    )
    out = join_lookup(counts, sizes, "cohort_year", "inner")
    return out.selectExpr(
        "cohort_year", "activity_date AS activity_month", "cohort_size", "flying_members",
        f"CAST({percent_sql('flying_members', 'cohort_size')} AS decimal(10,2)) AS retention_pct",
    )


def monthly_active_members(activity: DataFrame) -> DataFrame:
    return activity.groupBy(F.col("activity_date").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("reported_members"),
        F.count_if(F.col("total_flights") > 0).alias("flying_members"),
    )


def enrollment_by_month_type(members: DataFrame) -> DataFrame:
    exact = members.groupBy("enrollment_date", "enrollment_type").agg(
        F.count(F.lit(1)).alias("enrolled"), F.count("cancellation_date").alias("cancelled")
    )
    keys = [F.col("enrollment_date"), folded(F.col("enrollment_type")).alias("_k")]
    out = exact.groupBy(*keys).agg(
        F.min("enrollment_type").alias("enrollment_type"),
        F.sum("enrolled").cast("bigint").alias("enrolled"),
        F.sum("cancelled").cast("bigint").alias("cancelled"),
    )
    return one_spelling(out, "enrollment_type", "_k").select(
        F.col("enrollment_date").alias("enrollment_month"), "enrollment_type", "enrolled", "cancelled"
    )


def churn_by_enrollment_type(members: DataFrame) -> DataFrame:
    exact = members.groupBy("enrollment_type", "loyalty_card").agg(
        F.count(F.lit(1)).alias("members"), F.count("cancellation_date").alias("cancelled"),
        F.sum("clv").alias("clv_sum"), F.count("clv").alias("clv_n"),
    )
    groups = fold_labels(exact, ["enrollment_type", "loyalty_card"], sums=["members", "cancelled", "clv_sum", "clv_n"])
    return groups.selectExpr(
        "enrollment_type", "loyalty_card", "CAST(members AS bigint) AS members",
        "CAST(cancelled AS bigint) AS cancelled",
        f"CAST({percent_sql('cancelled', 'members')} AS decimal(10,2)) AS churn_rate_pct",
        f"CAST({mean_sql('clv_sum', 'clv_n')} AS decimal(14,2)) AS avg_clv",
    )


def churn_by_province(members: DataFrame) -> DataFrame:
    exact = members.groupBy("province").agg(
        F.count(F.lit(1)).alias("members"), F.count("cancellation_date").alias("cancelled")
    )
    groups = fold_labels(exact, ["province"], sums=["members", "cancelled"])
    return groups.selectExpr(
        "province", "CAST(members AS bigint) AS members", "CAST(cancelled AS bigint) AS cancelled",
        f"CAST({percent_sql('cancelled', 'members')} AS decimal(10,2)) AS churn_rate_pct",
    )


def province_label_variants(members: DataFrame) -> DataFrame:
    exact = members.groupBy("province").agg(F.count(F.lit(1)).alias("member_count"))
    out = exact.groupBy(folded(F.col("province")).alias("_k")).agg(
        F.min("province").alias("province"),
        F.sort_array(F.collect_list("province")).alias("spellings"),
        F.sum("member_count").cast("bigint").alias("member_count"),
    )
    return out.select("province", "spellings", "member_count")


def points_running_balance(activity: DataFrame) -> DataFrame:
    upto = Window.partitionBy("loyalty_number").orderBy("activity_date").rowsBetween(Window.unboundedPreceding, 0)
    earned = F.sum(F.coalesce("points_accumulated", F.lit(0))).over(upto).cast("decimal(38,2)")
    redeemed = F.sum(F.coalesce("points_redeemed", F.lit(0))).over(upto).cast("bigint")
    out = activity.select(
        "loyalty_number", "activity_date",
        earned.alias("points_earned_to_date"), redeemed.alias("points_redeemed_to_date"),
    )
    return out.withColumn(
        "balance", (F.col("points_earned_to_date") - F.col("points_redeemed_to_date")).cast("decimal(38,2)")
    )


def monthly_trend_change(activity: DataFrame) -> DataFrame:
    """Changes against the previous calendar month and the same month a year
    earlier; the monthly table has one row per month, so self-joins are small."""
    months = activity.groupBy(F.col("activity_date").alias("activity_month")).agg(
        F.sum("total_flights").cast("bigint").alias("total_flights"),
        F.sum("distance").cast("bigint").alias("total_distance"),
    )
    prev = months.select(
        F.add_months("activity_month", 1).alias("activity_month"), F.col("total_flights").alias("prev_flights")
    )
    year_ago = months.select(
        F.add_months("activity_month", 12).alias("activity_month"),
        F.col("total_flights").alias("yoy_flights"), F.col("total_distance").alias("yoy_distance"),
    )
    out = months.join(prev, "activity_month", "left").join(year_ago, "activity_month", "left")
    return out.selectExpr(
        "activity_month", "total_flights", "total_distance",
        "total_flights - prev_flights AS flights_change_prev",
        "total_flights - yoy_flights AS flights_change_yoy",
        f"CAST({percent_sql('total_distance - yoy_distance', 'yoy_distance')} AS decimal(38,2)) "
        "AS distance_change_pct_yoy",
    )


def member_month_gaps(activity: DataFrame) -> DataFrame:
    # Clean activity is keyed by (member, month), so rows per member are distinct months.
    per = activity.groupBy("loyalty_number").agg(
        F.min("activity_date").alias("first_month"), F.max("activity_date").alias("last_month"),
        F.count(F.lit(1)).alias("reported_months"),
    )
    expected = (F.year("last_month") - F.year("first_month")) * 12 + F.month("last_month") - F.month("first_month") + 1
    out = per.withColumn("expected_months", expected.cast("bigint")).withColumn(
        "missing_months", F.col("expected_months") - F.col("reported_months")
    )
    return out.where(F.col("missing_months") > 0).select(
        "loyalty_number", "first_month", "last_month", "expected_months", "reported_months", "missing_months"
    )


def duplicate_member_conflicts(text_lines: DataFrame, keys: DataFrame, first_valid: DataFrame) -> DataFrame:
    """Keys exported on several lines, the fields whose copies disagree (NULL
    counts as a value) and the line kept by cleaning (NULL if none is valid).

    ``text_lines``: cleaned text per line_no; ``keys``: line_no and parsed key;
    ``first_valid``: loyalty_number and the kept line_no.
    """
    lines = text_lines.drop("loyalty_number").join(keys, "line_no").where(F.col("loyalty_number").isNotNull())
    fields = sorted(schema.MEMBER_COMPARED_FIELDS)
    aggs = [F.count(F.lit(1)).alias("copies")]
    for f in fields:
        aggs += [F.count(f).alias(f"{f}__n"), F.min(f).alias(f"{f}__lo"), F.max(f).alias(f"{f}__hi")]
    per = lines.groupBy("loyalty_number").agg(*aggs).where(F.col("copies") > 1)

    def conflict(f: str):
        mixed_nulls = (F.col(f"{f}__n") > 0) & (F.col(f"{f}__n") < F.col("copies"))
        return mixed_nulls | (F.col(f"{f}__lo") != F.col(f"{f}__hi"))

    names = F.array_compact(F.array(*[F.when(conflict(f), F.lit(f)) for f in fields]))
    out = per.select("loyalty_number", "copies", names.alias("conflicting_fields"))
    kept = first_valid.select("loyalty_number", F.col("line_no").alias("kept_line_no"))
    return out.join(kept, "loyalty_number", "left")


def quarterly_activity(activity: DataFrame, calendar: DataFrame) -> DataFrame:
    quarters = calendar.select(F.col("date").alias("activity_date"), F.col("start_of_quarter").alias("quarter_start"))
    joined = join_lookup(activity, quarters, "activity_date", "left")
    return joined.groupBy("quarter_start").agg(
        F.count(F.lit(1)).alias("activity_rows"),
        F.sum("total_flights").cast("bigint").alias("total_flights"),
        F.sum("distance").cast("bigint").alias("total_distance"),
        F.sum("points_accumulated").cast("decimal(38,2)").alias("total_points_earned"),
        F.count_distinct("loyalty_number").alias("members"),
    )


def late_arrivals_by_month(feed: DataFrame, late_after_days: int = 14) -> DataFrame:
    """How many days after the end of its month each feed row landed (UTC).

    Rows without a month are grouped too and their group dropped afterwards,
    by a test on the group's row count that stays above the aggregation (a
    filter on the parsed month would be pushed beneath the parsing).
    """
    dated = feed.select(
        "activity_date", "received_at",
        F.datediff(utc_date(F.col("received_at")), F.add_months("activity_date", 1)).alias("lateness_days"),
    )
    out = dated.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lateness_days") > late_after_days).alias("late_rows"),
        F.max("lateness_days").cast("int").alias("max_lateness_days"),
        F.max("received_at").alias("last_received_at"),
    )
    return out.where(F.when(F.col("rows") > 0, F.col("activity_date").isNotNull()))


def redelivered_feed_rows(raw_feed: DataFrame) -> DataFrame:
    """Files holding rows that occur more than once. Rows with equal file and line
    number are copies, so only those columns are compared."""
    per_row = raw_feed.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("_copies"), F.max("received_at").alias("received_at"))
    per_file = per_row.groupBy("source_file").agg(
        F.sum("_copies").cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("received_at").alias("received_at"),
    )
    return per_file.withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows")).where(
        F.col("repeated_rows") > 0
    ).select("source_file", "total_rows", "distinct_rows", "repeated_rows", "received_at")


def points_liability(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Outstanding points per tier and month and their value in Canadian dollars.

    Per tier (compared ignoring case and accents) and activity month: points
    earned and redeemed that month, the running balance of earned minus
    redeemed up to that month, and that balance valued at the tier's observed
    redemption price (dollar cost per redeemed point over all its months,
    exact, 6 places), rounded half away from zero to cents. Activity is
    summed per exact tier spelling and month before folding, so the running
    window sees one row per tier and month.
    """
    joined = activity.join(members.select("loyalty_number", "loyalty_card"), "loyalty_number", "inner")
    exact = joined.groupBy("loyalty_card", "activity_date").agg(
        F.sum(F.coalesce("points_accumulated", F.lit(0))).alias("earned"),
        F.sum(F.coalesce("points_redeemed", F.lit(0))).alias("redeemed"),
        F.sum(F.coalesce("dollar_cost_points_redeemed", F.lit(0))).alias("cost"),
    )
    monthly = exact.groupBy(folded(F.col("loyalty_card")).alias("_k"), "activity_date").agg(
        F.min("loyalty_card").alias("loyalty_card"),
        F.sum("earned").alias("earned"), F.sum("redeemed").alias("redeemed"), F.sum("cost").alias("cost"),
    )
    label = Window.partitionBy("_k")
    upto = label.orderBy("activity_date").rowsBetween(Window.unboundedPreceding, 0)
    priced = monthly.select(
        F.min("loyalty_card").over(label).alias("loyalty_card"), "activity_date", "earned", "redeemed",
        F.sum(F.col("earned") - F.col("redeemed")).over(upto).alias("outstanding"),
        F.sum("cost").over(label).alias("tier_cost"), F.sum("redeemed").over(label).alias("tier_redeemed"),
    )
    return priced.selectExpr(
        "loyalty_card", "activity_date AS activity_month",
        "CAST(earned AS decimal(38,2)) AS points_earned",
        "CAST(redeemed AS bigint) AS points_redeemed",
        "CAST(outstanding AS decimal(38,2)) AS outstanding_points",
        f"CAST({exact_ratio_sql('tier_cost', 'tier_redeemed', 6)} AS decimal(38,6)) AS value_per_point",
        f"CAST({exact_ratio_sql('outstanding * tier_cost', 'tier_redeemed', 2)} AS decimal(38,2)) "
        "AS outstanding_value_cad",
    )


def member_tenure_value(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Members, mean lifetime value and churn by whole years of tenure and tier.

    Tenure is counted from the enrolment month to the latest month in the
    activity table (the data's own as-of date), in whole years; tiers are
    compared ignoring case and accents.
    """
    as_of = activity.agg(F.max("activity_date")).first()[0]
    years = F.floor(F.months_between(F.lit(as_of).cast("date"), F.col("enrollment_date")) / 12).cast("int")
    tenure = members.select(years.alias("tenure_years"), "loyalty_card", "clv", "cancellation_date")
    exact = tenure.groupBy("tenure_years", "loyalty_card").agg(
        F.count(F.lit(1)).alias("members"), F.count("cancellation_date").alias("cancelled"),
        F.sum("clv").alias("clv_sum"), F.count("clv").alias("clv_n"),
    )
    groups = exact.groupBy("tenure_years", folded(F.col("loyalty_card")).alias("_k")).agg(
        F.min("loyalty_card").alias("loyalty_card"),
        *[F.sum(c).alias(c) for c in ("members", "cancelled", "clv_sum", "clv_n")],
    )
    return groups.selectExpr(
        "tenure_years", "loyalty_card", "CAST(members AS bigint) AS members",
        f"CAST({mean_sql('clv_sum', 'clv_n')} AS decimal(14,2)) AS avg_clv",
        f"CAST({percent_sql('cancelled', 'members')} AS decimal(10,2)) AS churn_rate_pct",
    )

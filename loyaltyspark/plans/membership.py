"""How membership develops: growth, survival, the enrolment campaign, monthly snapshots.

Labels are compared ignoring case and accents, and each shows its smallest
spelling among all clean members. Rows are summed on exact spellings first, so
only small results are folded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyaltyspark.functions.dates import months_between_starts
from loyaltyspark.functions.text import folded
from loyaltyspark.plans.reports import mean_sql, percent_sql

PROMOTION, STANDARD = "2018 Promotion", "Standard"
CAMPAIGN_ATTRIBUTES = ("province", "gender", "education", "marital_status", "loyalty_card")

# The values that the data dictionary documents for the coded member fields.
DOCUMENTED_VALUES = {
    "education": ("High school or lower", "College", "Bachelor", "Master", "Doctor"),
    "marital_status": ("Single", "Married", "Divorced"),
    "loyalty_card": ("Star", "Nova", "Aurora"),
    "enrollment_type": ("Standard", "2018 Promotion"),
}


def with_labels(groups: DataFrame, members: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``groups``, aggregated on exact spellings, with one label for each folded value."""
    for c in columns:
        spellings = members.select(F.col(c).alias("_spelling")).distinct()
        labels = spellings.select("_spelling", F.min("_spelling").over(Window.partitionBy(folded(F.col("_spelling")))).alias("_label"))
        groups = groups.join(labels, groups[c] == labels["_spelling"]).withColumn(c, F.col("_label")).drop("_spelling", "_label")
    return groups


def every_month(first: Column, last: Column) -> Column:
    """One row for each month start from ``first`` to ``last``; none if they are reversed or NULL."""
    return F.explode(F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))


def membership_balance(members: DataFrame) -> DataFrame:
    """Opening members, sign-ups, cancellations and closing members per month and
    enrolment type, for every month in which anyone enrolled or cancelled."""
    joined = members.select("enrollment_type", F.col("enrollment_date").alias("month"), F.lit(1).alias("enrolled"), F.lit(0).alias("cancelled"))
    left = members.where("cancellation_date IS NOT NULL").select("enrollment_type", F.col("cancellation_date").alias("month"), F.lit(0).alias("enrolled"), F.lit(1).alias("cancelled"))
    events = joined.union(left).groupBy("enrollment_type", "month").agg(F.sum("enrolled").alias("enrolled"), F.sum("cancelled").alias("cancelled"))
    events = with_labels(events, members, ["enrollment_type"])
    first, last = events.agg(F.min("month"), F.max("month")).first()
    months = events.select("month").distinct()
    types = events.select("enrollment_type").distinct()
    grid = types.select("enrollment_type", every_month(F.lit(first).cast("date"), F.lit(last).cast("date")).alias("month"))
    grid = grid.join(months, "month", "left_semi").withColumns({"enrolled": F.lit(0), "cancelled": F.lit(0)})
    counts = events.unionByName(grid).groupBy("month", "enrollment_type").agg(
        F.sum("enrolled").cast("bigint").alias("enrolled"), F.sum("cancelled").cast("bigint").alias("cancelled"))
    upto = Window.partitionBy("enrollment_type").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("enrolled") - F.col("cancelled")).over(upto)
    return counts.withColumn("closing_members", closing).selectExpr(
        "month", "enrollment_type", "closing_members - enrolled + cancelled AS opening_members",
        "enrolled", "cancelled", "closing_members",
    )


def membership_survival(members: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share still enrolled, by months of membership
    and tier. Members who have not cancelled count as at risk up to the latest
    enrolment or cancellation in the data."""
    end = members.agg(F.max(F.greatest("enrollment_date", "cancellation_date"))).first()[0]
    months = months_between_starts(F.coalesce("cancellation_date", F.lit(end).cast("date")), F.col("enrollment_date"))
    exact = members.groupBy("loyalty_card", months.alias("membership_months")).agg(
        F.count("*").alias("members"), F.count("cancellation_date").alias("cancelled"))
    counts = with_labels(exact, members, ["loyalty_card"]).groupBy("loyalty_card", "membership_months").agg(
        F.sum("members").alias("members"), F.sum("cancelled").alias("cancelled"))
    tier = Window.partitionBy("loyalty_card")
    at_risk = F.sum("members").over(tier.orderBy(F.desc("membership_months")))
    steps = counts.withColumn("at_risk", at_risk).where("cancelled > 0")
    survival = F.product(1 - F.col("cancelled") / F.col("at_risk")).over(tier.orderBy("membership_months"))
    return steps.select("loyalty_card", "membership_months", "at_risk", "cancelled", survival.alias("survival"))


def campaign_adoption(members: DataFrame) -> DataFrame:
    """For each value of the profile fields, its share of the members whom the
    promotion enrolled and of those who enrolled in the standard way."""
    kind = folded(F.col("enrollment_type"))
    facts = members.select(*CAMPAIGN_ATTRIBUTES, "enrollment_type").unpivot("enrollment_type", list(CAMPAIGN_ATTRIBUTES), "attribute", "value")
    exact = facts.groupBy("attribute", "value", "enrollment_type").agg(F.count("*").alias("n"))
    groups = exact.groupBy("attribute", folded(F.col("value")).alias("_k")).agg(
        F.min("value").alias("value"),
        *[F.sum(F.when(kind == folded(F.lit(t)), F.col("n")).otherwise(0)).alias(name)
          for t, name in ((PROMOTION, "promotion_members"), (STANDARD, "standard_members"))],
    )
    totals = [F.sum(c).over(Window.partitionBy("attribute")).alias(f"_all_{c}") for c in ("promotion_members", "standard_members")]
    return groups.select("*", *totals).selectExpr(
        "attribute", "value", "promotion_members", "standard_members",
        *[f"CAST({percent_sql(f'{c}_members', f'_all_{c}_members')} AS decimal(10,2)) AS {c}_share_pct" for c in ("promotion", "standard")],
    )


def campaign_recruit_activity(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Flights and distance by enrolment type and months since enrolment."""
    joined = activity.join(members.select("loyalty_number", "enrollment_type", "enrollment_date"), "loyalty_number")
    since = months_between_starts(F.col("activity_date"), F.col("enrollment_date")).alias("months_since_enrollment")
    # A member has one row a month, so rows count members.
    exact = joined.groupBy("enrollment_type", since).agg(
        F.count("*").alias("reported_members"), F.count_if(F.col("total_flights") > 0).alias("flying_members"),
        F.sum("total_flights").alias("flights"), F.count("total_flights").alias("flights_n"),
        F.sum("distance").alias("distance"), F.count("distance").alias("distance_n"),
    )
    sums = ("reported_members", "flying_members", "flights", "flights_n", "distance", "distance_n")
    groups = with_labels(exact, members, ["enrollment_type"]).groupBy("enrollment_type", "months_since_enrollment").agg(*[F.sum(c).alias(c) for c in sums])
    return groups.selectExpr(
        "enrollment_type", "months_since_enrollment", "reported_members", "flying_members",
        f"CAST({mean_sql('flights', 'flights_n')} AS decimal(24,2)) AS avg_flights",
        f"CAST({mean_sql('distance', 'distance_n')} AS decimal(24,2)) AS avg_distance",
    )


def campaign_effect(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Mean monthly flights of the promotion's recruits beside those of standard
    recruits who are alike: enrolled in the same month, with the same tier and education.

    Members and flights are summed per group of alike members first. A standard
    group weighs as much as the recruits that it is compared with.
    """
    alike = ["enrollment_date", "card", "education_key"]
    kind = folded(F.col("enrollment_type"))
    kinds = {"promotion": kind == folded(F.lit(PROMOTION)), "standard": kind == folded(F.lit(STANDARD))}
    keys = members.select(
        "loyalty_number", "enrollment_date", folded(F.col("loyalty_card")).alias("card"), folded(F.col("education")).alias("education_key"),
        *[is_kind.alias(name) for name, is_kind in kinds.items()]).where("promotion OR standard")
    groups = keys.groupBy(*alike).agg(*[F.count_if(name).alias(f"{name}_members") for name in kinds]).where("promotion_members > 0 AND standard_members > 0")
    flights = activity.where("total_flights > 0").select("loyalty_number", F.col("activity_date").alias("activity_month"), "total_flights").join(keys, "loyalty_number")
    flights = flights.groupBy(*alike, "activity_month").agg(*[F.sum(F.when(F.col(name), F.col("total_flights"))).alias(f"{name}_flights") for name in kinds])
    latest = F.lit(activity.agg(F.max("activity_date")).first()[0]).cast("date")
    reported = activity.select(F.col("activity_date").alias("activity_month")).distinct()
    months = groups.select("*", every_month(F.add_months("enrollment_date", 1), latest).alias("activity_month")).join(reported, "activity_month", "left_semi")
    rows = months.join(flights, [*alike, "activity_month"], "left").fillna(0, ["promotion_flights", "standard_flights"])
    comparable = F.col("promotion_members") * F.col("standard_flights") / F.col("standard_members")
    recruits = F.sum("promotion_members")
    return rows.groupBy("activity_month").agg(
        recruits.alias("promotion_members"), F.sum("standard_members").alias("standard_members"),
        (F.sum("promotion_flights") / recruits).alias("promotion_flights"), (F.sum(comparable) / recruits).alias("comparable_flights"))


def coded_values(members: DataFrame) -> DataFrame:
    """(loyalty_number, column_name, value, documented) for the coded fields of each member."""
    values = members.unpivot("loyalty_number", list(DOCUMENTED_VALUES), "column_name", "value")
    known = F.lit(False)
    for column, allowed in DOCUMENTED_VALUES.items():
        known = known | ((F.col("column_name") == column) & folded(F.col("value")).isin(*[folded(F.lit(v)) for v in allowed]))
    return values.withColumn("documented", known)


def check_documented_values(members: DataFrame) -> DataFrame:
    """Members per value of the coded fields, documented values without members included."""
    found = members.unpivot("loyalty_number", list(DOCUMENTED_VALUES), "column_name", "value").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    listed = [(column, v) for column, allowed in DOCUMENTED_VALUES.items() for v in allowed]
    listed = members.sparkSession.createDataFrame(listed, "column_name string, value string")
    rows = found.withColumn("listed", F.lit(None).cast("string")).unionByName(listed.select("*", F.lit(0).alias("n"), F.col("value").alias("listed")))
    groups = rows.groupBy("column_name", folded(F.col("value")).alias("_k")).agg(
        F.max("listed").alias("listed"), F.min("value").alias("value"), F.sum("n").alias("member_count"))
    return groups.select("column_name", F.coalesce("listed", "value").alias("value"), F.col("listed").isNotNull().alias("documented"), "member_count")


def dashboard_cube(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Activity for every combination of month, tier and province and all subtotals;
    NULL stands for all.

    Members are counted once over all months, so those subtotals start from one
    row a member and the others from one row a member and month.
    """
    labels = ["loyalty_card", "province"]
    flying = F.col("total_flights") > 0
    sums = ("total_flights", "distance", "points_accumulated", "points_redeemed")
    total = [F.sum(c).alias(c) for c in sums]
    ever = activity.groupBy("loyalty_number").agg(F.max(flying).alias("flew"), *total)
    by_month = activity.select("loyalty_number", "activity_date", flying.alias("flew"), *sums)
    parts = []
    for rows, month in ((by_month, F.col("activity_date")), (ever, F.lit(None).cast("date"))):
        joined = rows.join(members.select("loyalty_number", *labels), "loyalty_number")
        parts.append(joined.groupBy(month.alias("activity_month"), *labels).agg(F.count_if("flew").alias("active_members"), *total))
    exact = with_labels(parts[0].unionByName(parts[1]), members, labels)
    month, card, province = (F.col(c) for c in ("activity_month", *labels))
    cube = exact.groupingSets([[month, card, province], [month, card], [month, province], [month]], month, card, province).agg(
        F.sum("active_members").alias("active_members"), *total)
    return cube.select(
        "activity_month", *labels, "active_members", F.col("total_flights").cast("bigint").alias("total_flights"),
        F.col("distance").cast("bigint").alias("total_distance"), F.col("points_accumulated").cast("decimal(38,2)").alias("points_earned"),
        F.col("points_redeemed").cast("bigint").alias("points_redeemed"),
    )


def churn_snapshots(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Each member at each month of their membership, described by what was known
    then, and whether they cancelled within three months (NULL if too recent to tell)."""
    first, last = activity.agg(F.min("activity_date"), F.max("activity_date")).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    until = F.least(F.add_months("cancellation_date", -1), last)
    enrolled = members.select("loyalty_number", "enrollment_date", "cancellation_date", every_month(F.greatest("enrollment_date", first), until).alias("snapshot_month"))
    reported = activity.select(F.col("activity_date").alias("snapshot_month")).distinct()
    snapshots = enrolled.join(reported, "snapshot_month", "left_semi").withColumn("_snapshot", F.lit(True))
    months = activity.select("loyalty_number", F.col("activity_date").alias("snapshot_month"), "total_flights", "distance")
    rows = snapshots.join(months, ["loyalty_number", "snapshot_month"], "full")
    number = F.year("snapshot_month") * 12 + F.month("snapshot_month")
    member = Window.partitionBy("loyalty_number").orderBy("_month")

    def total(column: str, length: int) -> Column:
        return F.coalesce(F.sum(column).over(member.rangeBetween(1 - length, 0)), F.lit(0)).cast("bigint")

    flown = F.max(F.when(F.col("total_flights") > 0, F.col("_month"))).over(member.rangeBetween(Window.unboundedPreceding, 0))
    known = rows.withColumn("_month", number).select(
        "*", total("total_flights", 3).alias("flights_3m"), total("total_flights", 12).alias("flights_12m"),
        total("distance", 12).alias("distance_12m"), (F.col("_month") - flown).alias("months_since_flight"),
    ).where("_snapshot")
    soon = F.coalesce(F.col("cancellation_date") <= F.add_months("snapshot_month", 3), F.lit(False))
    return known.select(
        "loyalty_number", "snapshot_month", months_between_starts(F.col("snapshot_month"), F.col("enrollment_date")).alias("tenure_months"),
        "flights_3m", "flights_12m", "distance_12m", "months_since_flight",
        F.when(F.add_months("snapshot_month", 3) <= last, soon).alias("cancels_within_3m"),
    )


def seasonal_distance_index(activity: DataFrame) -> DataFrame:
    """Distance per calendar month relative to each member's average of that year."""
    year = Window.partitionBy("loyalty_number", F.year("activity_date"))
    rows = activity.where("distance IS NOT NULL").select("activity_date", "distance", F.avg("distance").over(year).alias("usual")).where("usual > 0")
    return rows.groupBy(F.month("activity_date").alias("calendar_month")).agg(
        F.count("*").alias("member_months"), F.avg(F.col("distance") / F.col("usual")).alias("seasonal_index"))

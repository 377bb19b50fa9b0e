"""What members do over time: when they return after a pause, and when they redeem what they earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyaltyspark.functions.dates import months_between_starts
from loyaltyspark.plans.reports import percent_sql


def return_after_silence(members: DataFrame, activity: DataFrame) -> DataFrame:
    """How many members fly again after so many months without a flight.

    Each month with a flight is followed up to the member's next one or, if
    there is none, to their cancellation or the latest month of all activity.
    It counts as at risk for every length of silence that it could have shown
    by then, and as returned for the one that the next flight ended.
    """
    latest = F.lit(activity.agg(F.max("activity_date")).first()[0]).cast("date")
    flown = activity.where("total_flights > 0").select("loyalty_number", "activity_date").join(
        members.select("loyalty_number", "cancellation_date"), "loyalty_number")
    flown = flown.where("cancellation_date IS NULL OR activity_date <= cancellation_date")
    following = F.lead("activity_date").over(Window.partitionBy("loyalty_number").orderBy("activity_date"))
    until = F.coalesce("following", F.least(latest, "cancellation_date"))
    spans = flown.withColumn("following", following).groupBy(months_between_starts(until, F.col("activity_date")).alias("months")).agg(
        F.count("*").alias("followed"), F.count("following").alias("returned"))
    # From here on there is one row for each number of months.
    steps = spans.where("months > 0").select("followed", "returned", "months", F.explode(F.sequence(F.lit(1), "months")).alias("month"))
    counts = steps.groupBy((F.col("month") - 1).cast("int").alias("silent_months")).agg(
        F.sum("followed").alias("at_risk"), F.sum(F.when(F.col("month") == F.col("months"), F.col("returned")).otherwise(0)).alias("returned"))
    return counts.selectExpr("silent_months", "at_risk", "returned", f"CAST({percent_sql('returned', 'at_risk')} AS decimal(10,2)) AS return_pct")


def points_redemption_lag(activity: DataFrame) -> DataFrame:
    """Points by the month in which they were earned and that in which they were
    redeemed, the oldest first. NULL stands for points not redeemed yet, or
    redeemed without having been earned.

    A member's earned and redeemed points are two lines of the same scale. The
    ends of all months on both divide it into pieces, each of which lies in one
    month of either line: the first that ends at or after the piece.
    """
    upto = Window.partitionBy("loyalty_number").orderBy("activity_date").rowsBetween(Window.unboundedPreceding, 0)

    def line(points: str, month: str) -> DataFrame:
        amount = F.col(points).cast("decimal(38,2)")
        ends = activity.where(F.col(points) > 0).select("loyalty_number", F.sum(amount).over(upto).cast("decimal(38,2)").alias("end"), F.col("activity_date").alias(month))
        return ends

    ends = line("points_accumulated", "earned_month").unionByName(line("points_redeemed", "redeemed_month"), allowMissingColumns=True)
    ends = ends.groupBy("loyalty_number", "end").agg(F.max("earned_month").alias("earned_month"), F.max("redeemed_month").alias("redeemed_month"))
    along = Window.partitionBy("loyalty_number").orderBy("end")
    # Read from the far end, the last month seen is the next one on its line.
    back = Window.partitionBy("loyalty_number").orderBy(F.desc("end")).rowsBetween(Window.unboundedPreceding, 0)
    pieces = ends.select(
        (F.col("end") - F.coalesce(F.lag("end").over(along), F.lit(0).cast("decimal(38,2)"))).alias("points"),
        *[F.last(month, ignorenulls=True).over(back).alias(month) for month in ("earned_month", "redeemed_month")],
    )
    # A member has one piece for each pair of months.
    return pieces.groupBy("earned_month", "redeemed_month").agg(F.sum("points").cast("decimal(38,2)").alias("points"), F.count("*").alias("members"))

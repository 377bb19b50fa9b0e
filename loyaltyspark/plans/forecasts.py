"""Forecast monthly flights from the same month a year earlier and the growth since."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyaltyspark.operators.graph import settle
from loyaltyspark.plans.membership import with_labels

HORIZON = 6
#: The latest so many months, beside those a year earlier, tell the growth.
GROWTH_MONTHS = 3
GROUP = ["loyalty_card", "province"]


def monthly_flights(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Flights per tier, province and month."""
    joined = activity.join(members.select("loyalty_number", *GROUP), "loyalty_number")
    exact = joined.groupBy(*GROUP, F.col("activity_date").alias("month")).agg(F.sum("total_flights").alias("flights"))
    return with_labels(exact, members, GROUP).groupBy(*GROUP, "month").agg(F.coalesce(F.sum("flights"), F.lit(0)).cast("bigint").alias("flights"))


def _growth(origin: Column) -> Column:
    """All flights of the months up to ``origin`` as a multiple of those a year earlier; 1 if there were none."""
    def latest(end: Column) -> Column:
        return F.sum(F.when((F.col("month") > F.add_months(end, -GROWTH_MONTHS)) & (F.col("month") <= end), F.col("flights")))

    earlier = latest(F.add_months(origin, -12))
    return F.coalesce(F.when(earlier > 0, latest(origin) / earlier), F.lit(1.0))


def flight_forecast(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Flights per tier and province for the latest half year, as a test, and the next one.

    Each half year is forecast from the months before it alone: the same month
    a year earlier times the growth of all flights. Where the activity doesn't
    reach back so far, a group's mean month stands in.
    """
    history = settle(monthly_flights(members, activity))
    first, last = (F.lit(x).cast("date") for x in history.agg(F.min("month"), F.max("month")).first())
    origins = {True: F.add_months(last, -HORIZON), False: last}
    growth = history.agg(*[_growth(origin) for origin in origins.values()]).first()
    halves = []
    for (is_test, origin), factor in zip(origins.items(), growth, strict=True):
        known = F.when(F.col("month") <= origin, F.col("flights"))
        months = F.sequence(F.add_months(origin, 1), F.add_months(origin, HORIZON), F.expr("INTERVAL 1 MONTH"))
        groups = history.groupBy(*GROUP).agg((F.sum(known) / F.greatest(F.months_between(origin, first) + 1, F.lit(1))).alias("usual"))
        halves.append(groups.select(*GROUP, "usual", F.lit(factor).alias("growth"), F.lit(is_test).alias("is_test"), F.explode(months).alias("month")))
    rows = halves[0].unionByName(halves[1])
    year_ago = history.select(*GROUP, F.add_months("month", 12).alias("month"), F.col("flights").alias("year_ago"))
    rows = rows.join(history, [*GROUP, "month"], "left").join(year_ago, [*GROUP, "month"], "left")
    seasonal = F.when(F.add_months("month", -12) >= first, F.coalesce("year_ago", F.lit(0)) * F.col("growth"))
    return rows.select(
        *GROUP, "month", "is_test", F.when(F.col("is_test"), F.coalesce("flights", F.lit(0))).alias("actual_flights"),
        F.coalesce(seasonal, "usual", F.lit(0)).cast("double").alias("forecast_flights"))

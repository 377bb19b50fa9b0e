"""Scores of current members by how recently and how often they flew, and by their value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyaltyspark.operators.graph import settle
from loyaltyspark.operators.quantiles import greatest_at_ranks

SCORES = 5


def _score(value: str, bounds: list) -> Column:
    """The best score less one for every bound that is better than the value; NULL is worst."""
    worse = [F.when(F.col(value).isNull() | (F.col(value) < F.lit(bound)), 1).otherwise(0) for bound in bounds if bound is not None]
    return sum(worse, F.lit(0)) * -1 + SCORES


def rfm_scores(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Recency, frequency and value of each member who hasn't cancelled, scored from 1 to 5.

    A score tells in which fifth of these members one stands, counted by those
    who are strictly better; equal values score alike. Recency is in months
    from the last month with a flight to the latest month of all activity, and
    frequency is the flights of the twelve months that end with it.
    """
    latest = activity.agg(F.max("activity_date")).first()[0]
    since = F.months_between(F.lit(latest).cast("date"), "activity_date").cast("int")
    flown = activity.groupBy("loyalty_number").agg(
        F.min(F.when(F.col("total_flights") > 0, since)).alias("months_since_flight"),
        F.sum(F.when(since < 12, F.col("total_flights"))).alias("flights_12m"),
    )
    current = members.where("cancellation_date IS NULL").select("loyalty_number", "clv").join(flown, "loyalty_number", "left")
    current = settle(current.select(
        "loyalty_number", "months_since_flight", F.coalesce("flights_12m", F.lit(0)).cast("bigint").alias("flights_12m"), "clv",
        (-F.col("months_since_flight")).alias("recency"),
    ))
    n = current.count()
    ranks = [-(-k * n // SCORES) for k in range(1, SCORES)]
    measures = {"recency": "recency", "frequency": "flights_12m", "value": "clv"}
    scores = [_score(column, greatest_at_ranks(current, column, ranks)).cast("int").alias(f"{name}_score") for name, column in measures.items()]
    return current.select("loyalty_number", "months_since_flight", "flights_12m", "clv", *scores)

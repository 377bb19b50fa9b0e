"""Member profiles that can be shared: each is held by so many members that it points to none of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyaltyspark.operators.graph import settle
from loyaltyspark.operators.joins import join_lookup
from loyaltyspark.plans.membership import with_labels
from loyaltyspark.plans.reports import mean_sql

#: The fields of a profile, in the order in which they are hidden.
PROFILE = ("province", "enrollment_year", "education", "marital_status", "gender", "loyalty_card")
LEAST_MEMBERS = 10


def profiled_members(members: DataFrame) -> DataFrame:
    """The profile and lifetime value of each member, with one spelling for each value."""
    labels = [c for c in PROFILE if c != "enrollment_year"]
    return with_labels(members.select(*labels, F.year("enrollment_date").alias("enrollment_year"), "clv"), members, labels).select(*PROFILE, "clv")


def hide_fields(profiled: DataFrame, least: int = LEAST_MEMBERS) -> DataFrame:
    """One row per full profile with ``hidden``, how many of its first fields must be
    hidden so that at least ``least`` members share the rest. NULL if hiding all isn't enough.

    Each round looks only at the profiles that the rounds before left.
    """
    levels = profiled.groupBy(*PROFILE).agg(F.count("*").alias("members"), F.sum("clv").alias("clv"), F.count("clv").alias("clv_n"))
    levels = levels.withColumn("hidden", F.lit(None).cast("int"))
    for hidden in range(len(PROFILE)):
        left = F.sum(F.when(F.col("hidden").isNull(), F.col("members"))).over(Window.partitionBy(*PROFILE[hidden:]))
        levels = levels.withColumn("_left", left).withColumn("hidden", F.coalesce("hidden", F.when(F.col("_left") >= least, hidden))).drop("_left")
    levels = settle(levels)
    rest = levels.where("hidden IS NULL").agg(F.sum("members")).first()[0] or 0
    return levels.fillna(len(PROFILE), "hidden") if rest >= least else levels


def _masked() -> list:
    return [F.when(F.col("hidden") <= place, F.col(c)).alias(c) for place, c in enumerate(PROFILE)]


def released_members(profiled: DataFrame, levels: DataFrame) -> DataFrame:
    """One row per released member: the profile, without the hidden fields."""
    found = join_lookup(profiled.select(*PROFILE), levels.where("hidden IS NOT NULL").select(*PROFILE, "hidden"), list(PROFILE), "inner")
    return found.select(*_masked())


def released_profiles(levels: DataFrame) -> DataFrame:
    """Members and mean lifetime value of each released profile; NULL stands for a hidden field."""
    sums = [F.sum(c).alias(c) for c in ("members", "clv", "clv_n")]
    groups = levels.where("hidden IS NOT NULL").select(*_masked(), "members", "clv", "clv_n").groupBy(*PROFILE).agg(*sums)
    return groups.selectExpr(*PROFILE, "members", f"CAST({mean_sql('clv', 'clv_n')} AS decimal(14,2)) AS avg_clv")


def withheld_members(levels: DataFrame) -> DataFrame:
    """How many members no profile was released for."""
    return levels.agg(F.coalesce(F.sum(F.when(F.col("hidden").isNull(), F.col("members"))), F.lit(0)).alias("withheld_members"))

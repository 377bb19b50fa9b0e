"""Why activity has no member: what the lines of the members export lacked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyaltyspark.operators.joins import join_lookup
from loyaltyspark.plans import schema
from loyaltyspark.plans.activity import SUM_TYPE, usable_rows

NOT_EXPORTED = "not_exported"


def missing_fields(lines: DataFrame) -> DataFrame:
    """(loyalty_number, cause): the required fields that the most complete line of a key lacks."""
    fields = sorted(c for c in schema.MEMBER_REQUIRED if c != "loyalty_number")
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in fields]), lambda name: name.isNotNull())
    lacking = lines.where("loyalty_number IS NOT NULL").select("loyalty_number", "line_no", missing.alias("missing"))
    return lacking.groupBy("loyalty_number").agg(F.array_join(F.min_by("missing", F.struct(F.size("missing"), "line_no")), ",").alias("cause"))


def orphans_with_cause(feed: DataFrame, lines: DataFrame, member_keys: DataFrame) -> DataFrame:
    """Feed rows whose key is no clean member, each with its cause.

    Causes are found for distinct keys, which the rows then look up.
    """
    rows = usable_rows(feed).select("source_file", "line_no", *schema.ACTIVITY_KEY, "total_flights", "distance")
    orphans = rows.select("loyalty_number").distinct().join(member_keys, "loyalty_number", "left_anti")
    causes = orphans.join(missing_fields(lines), "loyalty_number", "left").fillna(NOT_EXPORTED, "cause")
    return join_lookup(rows, causes, "loyalty_number", "inner")


def orphan_activity_causes(orphans: DataFrame) -> DataFrame:
    """Keys, feed rows, flights and distance lost to each cause."""
    measures = {"lost_flights": "total_flights", "lost_distance": "distance"}
    keys = orphans.groupBy("cause", "loyalty_number").agg(F.count("*").alias("rows"), *[F.sum(c).cast(SUM_TYPE).alias(c) for c in measures.values()])
    return keys.groupBy("cause").agg(
        F.count("*").alias("orphan_keys"), F.sum("rows").alias("orphan_rows"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(SUM_TYPE).alias(name) for name, c in measures.items()])

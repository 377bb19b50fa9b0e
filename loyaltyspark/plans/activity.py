"""Cleaning the monthly activity feed: one row per member and month.

The feed is parsed row by row, then repeated member-months are summed *before*
the member check: both steps are keyed by the member, so summing first is
equivalent, and the partial aggregation shrinks a pooled account that holds a
large share of all rows to one row per month and task before any shuffle.
The member check is then a semi join of one row per member-month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyaltyspark.functions.dates import month_start_sql
from loyaltyspark.functions.numbers import PARSED_TYPE, parse_number_sql
from loyaltyspark.functions.text import clean_text_sql
from loyaltyspark.operators.joins import bounded_broadcast
from loyaltyspark.plans import schema
from loyaltyspark.sources.tables import spread

SUM_TYPE = "decimal(38,6)"
PUBLISHED_DECIMAL = "decimal(18,2)"

# The fields of a feed row, each followed by a bar, when none needs cleaning: a
# key, a year, a month and measures of at most 6 places, all without a sign.
_PLAIN_MEASURE = "[0-9]{1,17}+(?:[.][0-9]{1,6}+)?+[|]"
PLAIN_ROW = "^[0-9]{1,18}+[|][1-9][0-9]{3}[|](?:0?[1-9]|1[0-2])[|]" + _PLAIN_MEASURE * len(schema.ACTIVITY_MEASURES) + "$"


def typed_feed(raw: DataFrame) -> DataFrame:
    """Every feed row, parsed: key, activity_date and the five measures with
    negatives nulled, plus ``negative_<measure>`` flags read before the repair.

    Keeps source_file, line_no and received_at for lineage.
    """
    return parse_feed(spread(raw))


def parse_feed(raw: DataFrame) -> DataFrame:
    """:func:`typed_feed` without repartitioning; also valid on a stream.

    Most rows hold nothing but plain numbers. One pattern finds these, and their
    values convert as they stand. Only the text of the other rows is cleaned and
    parsed step by step, which gives the same values but takes many times longer.
    """
    lineage, texts = ("source_file", "line_no", "received_at"), schema.ACTIVITY_TEXT_COLUMNS
    fields = F.concat(*[part for c in texts for part in (F.col(c), F.lit("|"))])
    marked = raw.select(*lineage, *texts, F.coalesce(fields.rlike(PLAIN_ROW), F.lit(False)).alias("_plain"))
    parsed = marked.select("*", F.expr(f"CASE WHEN NOT _plain THEN {_cleaned_row_sql(texts)} END").alias("_cleaned")).selectExpr(
        *lineage,
        "CASE WHEN _plain THEN CAST(loyalty_number AS BIGINT) ELSE _cleaned.loyalty_number END AS loyalty_number",
        "CASE WHEN _plain THEN make_date(CAST(year AS INT), CAST(month AS INT), 1) ELSE _cleaned.activity_date END AS activity_date",
        *[f"CASE WHEN _plain THEN CAST({m} AS {PARSED_TYPE}) ELSE _cleaned.{m} END AS _{m}" for m in schema.ACTIVITY_MEASURES],
    )
    return parsed.selectExpr(
        *lineage, "loyalty_number", "activity_date",
        *[f"CASE WHEN _{m} >= 0 THEN _{m} END AS {m}" for m in schema.ACTIVITY_MEASURES],
        *[f"coalesce(_{m} < 0, false) AS negative_{m}" for m in schema.ACTIVITY_MEASURES],
    )


def _cleaned_row_sql(texts: Sequence[str]) -> str:
    """SQL for the key, month and measures of a feed row, each text cleaned and parsed.

    Each step is a lambda function of the values before it, so none is computed twice.
    """
    numbers = f"transform(transform(array({', '.join(texts)}), t -> {clean_text_sql('t')}), t -> {parse_number_sql('t')})"
    n = {c: f"n[{i}]" for i, c in enumerate(texts)}
    key, narrow = n["loyalty_number"], {c: f"try_cast({n[c]} AS {PARSED_TYPE})" for c in texts}
    values = [
        f"CASE WHEN {key} = floor({key}) THEN try_cast({key} AS BIGINT) END AS loyalty_number",
        f"{month_start_sql(narrow['year'], narrow['month'])} AS activity_date",
        *[f"{narrow[m]} AS {m}" for m in schema.ACTIVITY_MEASURES],
    ]
    return f"transform(array({numbers}), n -> struct({', '.join(values)}))[0]"


def usable_rows(typed: DataFrame) -> DataFrame:
    """Feed rows with both a key and an activity month."""
    return typed.where(F.col("loyalty_number").isNotNull() & F.col("activity_date").isNotNull())


def feed_groups(typed: DataFrame) -> DataFrame:
    """Every parsed feed row folded into its (loyalty_number, activity_date)
    group, NULL keys and months included: ``source_rows``, the exact measure
    sums, and ``negative_<measure>`` counts of values that were below zero.

    One pass over the feed that serves the clean table, the audit counters and
    the row-count reconciliation; partial aggregation folds a pooled account
    to one row per month and task before any shuffle.
    """
    return typed.groupBy(*schema.ACTIVITY_KEY).agg(
        F.count(F.lit(1)).alias("source_rows"),
        *[F.sum(m).cast(SUM_TYPE).alias(m) for m in schema.ACTIVITY_MEASURES],
        *[F.count_if(f"negative_{m}").alias(f"negative_{m}") for m in schema.ACTIVITY_MEASURES],
    )


def usable_groups(groups: DataFrame) -> DataFrame:
    """Groups with both a key and a month, as ``merge_member_months`` returns them.

    The test refers to the group's row count, so the optimizer keeps it above
    the aggregate: a plain filter on the parsed key and month would be pushed
    beneath the parsing projections and re-parse every row.
    """
    usable = F.when(
        F.col("source_rows") > 0, F.col("loyalty_number").isNotNull() & F.col("activity_date").isNotNull()
    )
    return groups.where(usable).select(*schema.ACTIVITY_KEY, "source_rows", *schema.ACTIVITY_MEASURES)


def merge_member_months(typed: DataFrame) -> DataFrame:
    """One row per (loyalty_number, activity_date) with ``source_rows`` and the
    exact sums of each measure (NULL when every value is NULL), unrounded."""
    return usable_groups(feed_groups(typed))


def member_keys(members: DataFrame) -> DataFrame:
    return members.select("loyalty_number")


def publish_activity(merged: DataFrame) -> DataFrame:
    """Round whole measures half to even to bigint and money to ``decimal(18,2)``."""
    out = [F.col(k) for k in schema.ACTIVITY_KEY]
    for m in schema.ACTIVITY_MEASURES:
        if m in schema.ACTIVITY_WHOLE_MEASURES:
            out.append(F.bround(F.col(m), 0).try_cast("bigint").alias(m))
        else:
            out.append(F.bround(F.col(m), 2).try_cast(PUBLISHED_DECIMAL).alias(m))
    return merged.select(*out)


def clean_activity(raw: DataFrame, members: DataFrame) -> DataFrame:
    """The clean activity table: merged member-months of clean members, rounded."""
    merged = merge_member_months(typed_feed(raw))
    return publish_activity(merged.join(member_keys(members), "loyalty_number", "left_semi"))


def orphan_rows(raw: DataFrame, members: DataFrame) -> DataFrame:
    """Feed rows with a key and month whose key is not a clean member (each
    occurrence, so a file loaded twice lists its rows twice).

    Only distinct keys are shuffled to find those without a member. The rows
    then look their key up, so rows of members and hot keys stay where they are.
    """
    rows = usable_rows(typed_feed(raw)).select("source_file", "line_no", *schema.ACTIVITY_KEY)
    orphans = rows.select("loyalty_number").distinct().join(member_keys(members), "loyalty_number", "left_anti")
    return rows.join(bounded_broadcast(orphans), "loyalty_number", "left_semi").select("source_file", "line_no", *schema.ACTIVITY_KEY)


def membership_split(merged: DataFrame, members: DataFrame) -> DataFrame:
    """Merged member-months flagged ``is_member``, for counting orphans and repeats."""
    flagged = member_keys(members).withColumn("is_member", F.lit(True))
    return merged.join(flagged, "loyalty_number", "left").withColumn(
        "is_member", F.coalesce(F.col("is_member"), F.lit(False))
    )

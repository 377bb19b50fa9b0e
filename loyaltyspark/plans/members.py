"""Cleaning the members export: one typed, repaired row per loyalty number.

Steps, in the order that decides the result:

1. trim text and null missing-value tokens;
2. parse the key and the numeric fields, build enrolment and cancellation month
   starts;
3. null negative salary and lifetime value, and a cancellation before enrolment;
4. impute salaries over every raw line (education, then tier, then global
   median), before any line is dropped;
5. drop lines missing a required field and keep the first valid line per key;
6. round money half to even into ``decimal(12,2)``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyaltyspark.functions.numbers import round_half_even
from loyaltyspark.operators.cleaning import all_present
from loyaltyspark.operators.dedup import keep_first
from loyaltyspark.operators.joins import join_lookup
from loyaltyspark.operators.parsing import (
    as_decimal,
    as_month_start,
    as_whole,
    clean_text_columns,
    parse_number_columns,
)
from loyaltyspark.operators.quantiles import fill_from_group_median, median_strategy
from loyaltyspark.plans import schema
from loyaltyspark.sources.tables import spread

MEDIAN_TYPE = "decimal(24,6)"
MONEY_TYPE = "decimal(12,2)"
TEXT_FIELDS = (
    "country", "province", "city", "postal_code", "gender", "education",
    "marital_status", "loyalty_card", "enrollment_type",
)
IMPUTE_LEVELS = (("education", "education"), ("loyalty_card", "loyalty_card"), ((), "global"))


def cleaned_text(raw: DataFrame) -> DataFrame:
    """``line_no`` and the 16 text fields, trimmed and with missing tokens nulled."""
    return clean_text_columns(raw.select("line_no", *schema.MEMBER_TEXT_COLUMNS), schema.MEMBER_TEXT_COLUMNS)


def _numbers(text: DataFrame) -> DataFrame:
    """Cleaned text plus ``n_<field>``: the key and six numeric fields parsed."""
    fields = ("loyalty_number",) + schema.MEMBER_NUMERIC_COLUMNS
    return parse_number_columns(text, {f"n_{c}": c for c in fields})


def parsed_fields(text: DataFrame) -> DataFrame:
    """Parse the key (whole 64-bit number) and the six numeric fields (decimal(24,6))."""
    return _numbers(text).selectExpr(
        "line_no",
        f"{as_whole('n_loyalty_number')} AS loyalty_number",
        *[f"{as_decimal('n_' + c)} AS {c}" for c in schema.MEMBER_NUMERIC_COLUMNS],
    )


def month_dates(raw: DataFrame) -> DataFrame:
    """Enrolment and cancellation month starts per line, with no cross-check."""
    return _numbers(cleaned_text(raw)).selectExpr(
        "line_no",
        f"{as_month_start('n_enrollment_year', 'n_enrollment_month')} AS enrollment_date",
        f"{as_month_start('n_cancellation_year', 'n_cancellation_month')} AS cancellation_date",
    )


def typed_lines(raw: DataFrame) -> DataFrame:
    """Every raw line, cleaned and parsed, with the audit flags that must be read
    before values are repaired.

    Columns: line_no, the clean text fields, loyalty_number bigint, salary and
    clv decimal(24,6) with negatives nulled, enrollment_date, cancellation_date
    (NULL when before enrolment), and the flags ``negative_salary``,
    ``negative_clv``, ``invalid_cancellation`` and ``cancellation_before``.
    """
    typed = _numbers(cleaned_text(raw)).selectExpr(
        "line_no",
        f"{as_whole('n_loyalty_number')} AS loyalty_number",
        *TEXT_FIELDS,
        f"{as_decimal('n_salary')} AS _salary",
        f"{as_decimal('n_clv')} AS _clv",
        f"{as_decimal('n_cancellation_year')} IS NOT NULL AS _has_cancel_year",
        f"{as_month_start('n_enrollment_year', 'n_enrollment_month')} AS enrollment_date",
        f"{as_month_start('n_cancellation_year', 'n_cancellation_month')} AS _cancelled",
    )
    return typed.selectExpr(
        "line_no", "loyalty_number", *TEXT_FIELDS, "enrollment_date",
        "CASE WHEN _salary >= 0 THEN _salary END AS salary",
        "CASE WHEN _clv >= 0 THEN _clv END AS clv",
        "CASE WHEN _cancelled < enrollment_date THEN NULL ELSE _cancelled END AS cancellation_date",
        "coalesce(_salary < 0, false) AS negative_salary",
        "coalesce(_clv < 0, false) AS negative_clv",
        "_has_cancel_year AND _cancelled IS NULL AS invalid_cancellation",
        "coalesce(_cancelled < enrollment_date, false) AS cancellation_before",
    )


def impute_salaries(lines: DataFrame, direct_limit: int = 2_000_000, weight: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Fill NULL salaries: education median, then tier median (over the salaries
    after the first fill), then the global median (after both fills).

    Each level sees the values filled by the one before. Adds ``salary_source``
    (original, education, loyalty_card or global). Returns the filled lines and
    the medians as (level, group_value, median_salary). With ``weight``, a row
    stands for so many equal lines.
    """
    filled = lines.withColumn("salary_source", F.when(F.col("salary").isNotNull(), F.lit("original")))
    strategy = "bucketed" if weight else median_strategy(lines, "salary", direct_limit)
    medians = []
    for by, level in IMPUTE_LEVELS:
        group = [by] if isinstance(by, str) else list(by)
        filled, med = fill_from_group_median(
            filled, "salary", group, MEDIAN_TYPE, source_col="salary_source", source_name=level, strategy=strategy, weight=weight
        )
        if group:
            # A group in which nobody has a salary is reported too, without a median.
            med = lines.select(*group).dropna().distinct().join(med, group, "left")
        group_value = F.col(group[0]) if group else F.lit(None).cast("string")
        medians.append(med.select(F.lit(level).alias("level"), group_value.alias("group_value"),
                                  F.col("median").alias("median_salary")))
    out = medians[0].unionByName(medians[1]).unionByName(medians[2])
    return filled, out


def fill_salaries(lines: DataFrame, medians: DataFrame) -> DataFrame:
    """Fill NULL salaries from the medians that :func:`impute_salaries` reports."""
    for by, level in IMPUTE_LEVELS:
        known = medians.where((F.col("level") == level) & F.col("median_salary").isNotNull())
        if by:
            group = known.select(F.col("group_value").alias(by), F.col("median_salary").alias("_median"))
            lines = join_lookup(lines, group, by)
        else:
            overall = known.select("median_salary").first()
            lines = lines.withColumn("_median", F.lit(overall[0] if overall else None).cast(MEDIAN_TYPE))
        lines = lines.withColumn("salary", F.coalesce("salary", "_median")).drop("_median")
    return lines


def valid_first_lines(lines: DataFrame) -> DataFrame:
    """The first line (smallest line_no) per key among lines with every required field."""
    return keep_first(lines.where(all_present(schema.MEMBER_REQUIRED)), ["loyalty_number"], "line_no")


def valid_member_keys(lines: DataFrame) -> DataFrame:
    """Distinct keys that have at least one line with every required field:
    exactly the keys of the clean members table."""
    return lines.where(all_present(schema.MEMBER_REQUIRED)).select("loyalty_number").distinct()


def finish_members(first: DataFrame) -> DataFrame:
    """Project and round the published member columns."""
    return first.select(
        F.col("loyalty_number").cast("bigint"),
        "country", "province", "city", "postal_code", "gender", "education",
        round_half_even(F.col("salary"), 2, MONEY_TYPE).alias("salary"),
        "marital_status", "loyalty_card",
        round_half_even(F.col("clv"), 2, MONEY_TYPE).alias("clv"),
        "enrollment_type", "enrollment_date", "cancellation_date",
    )


def typed_and_kept(raw: DataFrame) -> DataFrame:
    """:func:`typed_lines`, persisted: medians, audit and output all read it."""
    return typed_lines(spread(raw)).persist(StorageLevel.MEMORY_AND_DISK)


def clean_members(raw: DataFrame, direct_limit: int = 2_000_000) -> DataFrame:
    """The clean members table from the raw export."""
    filled, _ = impute_salaries(typed_and_kept(raw), direct_limit)
    return finish_members(valid_first_lines(filled))

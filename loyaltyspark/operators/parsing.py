"""Layered text cleaning and number parsing over whole DataFrames.

Each step is its own projection that refers to the previous step's columns,
so a trimmed value, a cleaned value or a parsed number is computed once per
row. (Written as one nested expression, the conditional branches would keep
Spark from sharing the common parts, and every reference would re-run the
regular expressions and decimal parsing.) Works on batch and streaming frames.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyaltyspark.functions.dates import ISO_DATE_PATTERN, month_start_sql
from loyaltyspark.functions.numbers import NUMBER_PATTERN, PARSED_TYPE, round_number_sql
from loyaltyspark.functions.text import (
    READER_NULL_TOKENS,
    TRIMMED_NULL_TOKENS,
    quote_name,
    sql_list,
    sql_string,
    strip_space_sql,
)


def _q(name: str) -> str:
    return quote_name(name)


def clean_text_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim the given text columns and null missing-value tokens, in place."""
    cols = [c for c in columns]
    order = df.columns
    staged = df.select(
        "*",
        *[F.expr(strip_space_sql(_q(c))).alias(f"__trim_{c}") for c in cols],
    )
    tokens, late = sql_list(READER_NULL_TOKENS), sql_list(TRIMMED_NULL_TOKENS)
    cleaned = {
        c: F.expr(
            f"CASE WHEN {_q(c)} IN ({tokens}) OR `__trim_{c}` IN ({late}) "
            f"THEN CAST(NULL AS STRING) ELSE `__trim_{c}` END"
        ).alias(c)
        for c in cols
    }
    return staged.select(*[cleaned.get(c, F.col(_q(c))) for c in order])


# Text that is already a decimal with at most 17 whole digits and 6 places:
# it converts to decimal(38,6) exactly, with no rounding step.
SHORT_NUMBER_PATTERN = "^[+-]?[0-9]{1,17}([.][0-9]{0,6})?$"


def parse_number_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add ``decimal(38,6)`` columns parsed from text (``{output: source}``):
    plain decimal notation only, kept to 6 places half to even, else NULL.

    Short plain decimals (the common case) are cast directly; only longer
    forms, exponents and excess places go through the wide parse and rounding.
    """
    short, full = sql_string(SHORT_NUMBER_PATTERN), sql_string(NUMBER_PATTERN)
    parsed = [
        F.expr(
            f"CASE WHEN {_q(src)} RLIKE {short} THEN CAST({_q(src)} AS decimal(38,6)) "
            f"WHEN {_q(src)} RLIKE {full} THEN {round_number_sql(_q(src))} END"
        ).alias(out)
        for out, src in columns.items()
    ]
    return df.select("*", *parsed)


def as_whole(column: str) -> str:
    """SQL: a parsed ``decimal(38,6)`` column as a 64-bit integer when whole, else NULL."""
    c = _q(column)
    return f"CASE WHEN {c} = floor({c}) THEN try_cast({c} AS bigint) END"


def as_decimal(column: str) -> str:
    """SQL: a parsed number narrowed to ``decimal(24,6)`` (NULL when out of range)."""
    return f"try_cast({_q(column)} AS {PARSED_TYPE})"


def as_month_start(year: str, month: str) -> str:
    """SQL: month start from two parsed decimal columns (both narrowed first)."""
    return month_start_sql(as_decimal(year), as_decimal(month))


def parse_iso_date_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace text columns by ISO dates (an optional time of day is dropped)."""
    cols = list(columns)
    pattern = sql_string(ISO_DATE_PATTERN)
    parsed = {
        c: F.expr(
            f"CASE WHEN {_q(c)} RLIKE {pattern} THEN try_to_date(substring({_q(c)}, 1, 10), 'yyyy-MM-dd') END"
        ).alias(c)
        for c in cols
    }
    return df.select(*[parsed.get(c, F.col(_q(c))) for c in df.columns])


def parse_date_columns(df: DataFrame, columns: Iterable[str], formats: Iterable[str]) -> DataFrame:
    """Replace text columns by the first of ``formats`` that parses them (Spark
    datetime patterns, strict); text no format accepts becomes NULL."""
    cols, fmts = list(columns), list(formats)
    parsed = {
        c: F.coalesce(*[F.expr(f"try_to_date({_q(c)}, {sql_string(f)})") for f in fmts]).alias(c) for c in cols
    }
    return df.select(*[parsed.get(c, F.col(_q(c))) for c in df.columns])

"""Column expressions that build and parse dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loyaltyspark.functions.text import quote_name, sql_string

# An ISO calendar date, optionally followed by spaces or tabs and a time of day
# (hours 00-23, minutes and seconds 00-59, optional fraction), which is dropped.
ISO_DATE_PATTERN = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    "([ \t]+([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]+)?)?)?$"
)

MICROS_PER_DAY = 86_400_000_000


def month_start_sql(year: str, month: str) -> str:
    """First day of a month from parsed decimal parts.

    Valid when both parts are whole, the year is 1000-9999 and the month 1-12;
    otherwise NULL, including when either part is NULL.
    """
    y = f"CASE WHEN {year} = floor({year}) AND {year} BETWEEN 1000 AND 9999 THEN CAST({year} AS INT) END"
    m = f"CASE WHEN {month} = floor({month}) AND {month} BETWEEN 1 AND 12 THEN CAST({month} AS INT) END"
    return f"make_date({y}, {m}, 1)"


def month_start(year: str, month: str) -> Column:
    return F.expr(month_start_sql(quote_name(year), quote_name(month)))


def parse_iso_date_sql(expr: str) -> str:
    """``yyyy-MM-dd`` (with an optional time of day); impossible dates give NULL."""
    return (
        f"CASE WHEN {expr} RLIKE {sql_string(ISO_DATE_PATTERN)} "
        f"THEN try_to_date(substring({expr}, 1, 10), 'yyyy-MM-dd') END"
    )


def parse_iso_date(name: str) -> Column:
    return F.expr(parse_iso_date_sql(quote_name(name)))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from one month start to another."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))

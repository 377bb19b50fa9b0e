"""Scalar column expressions: text cleaning, number parsing, dates and exact rounding."""

from loyaltyspark.functions.dates import month_start, parse_iso_date, utc_date
from loyaltyspark.functions.numbers import (
    exact_mean,
    exact_ratio,
    null_negative,
    parse_decimal,
    parse_number,
    parse_whole,
    percent,
    round_half_even,
    round_half_up,
)
from loyaltyspark.functions.text import action_name, clean_text, folded, strip_space

__all__ = [
    "action_name",
    "clean_text",
    "exact_mean",
    "exact_ratio",
    "folded",
    "month_start",
    "null_negative",
    "parse_decimal",
    "parse_iso_date",
    "parse_number",
    "parse_whole",
    "percent",
    "round_half_even",
    "round_half_up",
    "strip_space",
    "utc_date",
]

"""Cleaning the calendar and the data dictionary exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyaltyspark.operators.parsing import clean_text_columns, parse_iso_date_columns
from loyaltyspark.operators.dedup import keep_first
from loyaltyspark.operators.fill import forward_fill
from loyaltyspark.plans import schema


def typed_calendar(raw: DataFrame) -> DataFrame:
    """Every calendar line with its four dates parsed (NULL when unparsable)."""
    text = clean_text_columns(raw.select("line_no", *schema.CALENDAR_COLUMNS), schema.CALENDAR_COLUMNS)
    return parse_iso_date_columns(text, schema.CALENDAR_COLUMNS)


def clean_calendar(raw: DataFrame) -> DataFrame:
    """One row per valid date: the lowest line_no wins, whatever its other columns hold."""
    typed = typed_calendar(raw).where(F.col("date").isNotNull())
    return keep_first(typed, ["date"], "line_no").select(*schema.CALENDAR_COLUMNS)


def cleaned_dictionary(raw: DataFrame) -> DataFrame:
    cols = ("table_label", "field", "description")
    return clean_text_columns(raw.select("line_no", *cols), cols)


def table_names(raw: DataFrame) -> DataFrame:
    """Each line's table name, carried down from the nearest labelled line above."""
    filled = forward_fill(cleaned_dictionary(raw), "table_label", "line_no", out="table_name")
    return filled.select("line_no", "table_name", "field", "description")


def clean_dictionary(raw: DataFrame) -> DataFrame:
    """Distinct (table_name, field, description) triples, compared exactly."""
    return table_names(raw).select(*schema.DICTIONARY_COLUMNS).distinct()

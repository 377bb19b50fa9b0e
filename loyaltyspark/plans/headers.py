"""Columns of headed CSV exports: raw and normalised names, and how far each is filled."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltyspark.sources.csv import raw_headers, read_raw_csv


def export_columns(spark: SparkSession, exports: Mapping[str, str], multiline: bool = False) -> DataFrame:
    """(file_name, position, raw_header, column_name, filled_values) for every column.

    ``exports`` maps a name to its CSV file or folder. ``filled_values`` counts
    the rows whose value is neither NULL nor empty; white space is a value.
    Fails when two headers of an export normalise to one name, or one to nothing.
    """
    return reduce(DataFrame.unionAll, [_columns(spark, name, path, multiline) for name, path in exports.items()])


def _columns(spark: SparkSession, name: str, path: str, multiline: bool) -> DataFrame:
    data = read_raw_csv(spark, path, multiline).drop("_row")
    filled = data.agg(*(F.count_if(F.col(c) != "").alias(c) for c in data.columns))
    columns = F.array(*(
        F.struct(F.lit(k).alias("position"), F.lit(raw).alias("raw_header"), F.lit(c).alias("column_name"), F.col(c).alias("filled_values"))
        for k, (raw, c) in enumerate(zip(raw_headers(spark, path, multiline), data.columns, strict=True), 1)
    ))
    return filled.select(F.lit(name).alias("file_name"), F.inline(columns))

"""Row-preserving cleaning operators over DataFrames."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyaltyspark.functions.numbers import null_negative

_NON_ALNUM = re.compile(r"[^0-9A-Za-z]+")


def snake_case(name: str) -> str:
    """Each run of characters other than ASCII letters and digits becomes ``_``;
    edge underscores are removed and the result is lower-cased.
    CamelCase is not split."""
    return _NON_ALNUM.sub("_", str(name)).strip("_").lower()


def normalized_names(names: Sequence[str], keep: Iterable[str] = ()) -> list[str]:
    """Normalise a header list, refusing empty names and collisions."""
    kept = set(keep)
    out = [n if n in kept else snake_case(n) for n in names]
    empty = [names[i] for i, n in enumerate(out) if not n]
    if empty:
        raise ValueError(f"headers normalise to an empty name: {empty!r}")
    seen: dict[str, str] = {}
    for raw, new in zip(names, out):
        if new in seen:
            raise ValueError(f"headers {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
    return out


def normalize_headers(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Rename every column to snake_case; columns in ``keep`` are left unchanged."""
    return df.toDF(*normalized_names(df.columns, keep))


def clean_strings(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim text columns (all string columns by default) and turn missing-value
    tokens into NULL."""
    from loyaltyspark.operators.parsing import clean_text_columns

    cols = list(columns) if columns is not None else [
        f.name for f in df.schema.fields if f.dataType.simpleString() == "string"
    ]
    return clean_text_columns(df, cols)


def null_negatives(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace values below zero with NULL, keeping the row."""
    cols = set(columns)
    return df.select(*[null_negative(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def null_if_before(df: DataFrame, column: str, earliest: str) -> DataFrame:
    """NULL ``column`` where it is strictly before ``earliest``."""
    return df.withColumn(column, F.when(F.col(column) < F.col(earliest), None).otherwise(F.col(column)))


def all_present(columns: Iterable[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``columns``."""
    return df.where(all_present(columns))

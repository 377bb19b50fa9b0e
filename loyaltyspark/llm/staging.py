"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyaltyspark.sources.catalog import new_run_folder


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs its own tasks and never a recomputation of what led here.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def number_rows(documents: DataFrame, id_column: str, number: str) -> DataFrame:
    """Add a column ``number`` that tells every row apart and rises with ``id_column``.

    That is the identifier itself unless rows share one or lack it. Then rows
    are numbered in its order, nulls first, and stored, so that every reader
    finds the same numbers.
    """
    unsound = documents.groupBy(id_column).count().where((F.col("count") > 1) | F.col(id_column).isNull())
    if unsound.isEmpty():
        return documents.withColumn(number, F.col(id_column).cast("bigint"))
    return stage(documents.orderBy(id_column).withColumn(number, F.monotonically_increasing_id()), "numbered-rows")

"""Reading the raw landing tables of the loyalty programme."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loyaltyspark.plans import schema

# The exports compress to a few bytes a row. A split of Spark's default size holds
# more than ten million rows, and the task that sums them per member and month
# keeps nearly as many groups in memory.
MAX_SPLIT_BYTES = 4 * 1024 * 1024
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def limit_splits(spark: SparkSession) -> None:
    """Have the session read files in splits of at most ``MAX_SPLIT_BYTES``, so that
    the memory of a reading task doesn't grow with its files. A lower setting stays."""
    as_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if as_bytes(spark.conf.get(SPLIT_SETTING)) > MAX_SPLIT_BYTES:
        spark.conf.set(SPLIT_SETTING, MAX_SPLIT_BYTES)


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one landing table stored as Parquet under ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))


class LandingTables:
    """The five raw exports found in one landing folder, read in small splits."""

    def __init__(self, spark: SparkSession, source_dir: str):
        limit_splits(spark)
        self.spark = spark
        self.source_dir = source_dir

    def members(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, schema.MEMBERS_RAW)

    def activity(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, schema.ACTIVITY_RAW)

    def calendar(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, schema.CALENDAR_RAW)

    def dictionary(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, schema.DICTIONARY_RAW)

    def requests(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, schema.REQUESTS_RAW)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the session has cores.

    Large inputs already arrive in many splits and pass through unchanged; a
    small file packed into one row group would otherwise run every parsing
    step in a single task. The round-robin shuffle is made deterministic on
    retry by Spark (it sorts each partition first).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df

"""The cleaned tables of one landing folder, built once and shared by every job."""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from loyaltyspark.plans import activity as act
from loyaltyspark.plans import members as mem
from loyaltyspark.plans import reference_tables as ref
from loyaltyspark.sources.catalog import new_run_folder
from loyaltyspark.sources.tables import LandingTables


def _materialized(df: DataFrame) -> DataFrame:
    """Persist and fill the cache now, so that every later job (and every
    branch of one job) reads it instead of computing it again."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder as Parquet and read it from there.

    A table of member-months outgrows the memory of the executors, which their
    aggregations need. Its files hold it in a fraction of the space, and each
    later job reads only the columns that it uses.
    """
    folder = new_run_folder(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class CleanTables:
    """Raw exports of a landing folder and the clean tables derived from them.

    Typed member lines and clean members are persisted, and filled when first
    needed. Jobs that read the feed several times have it stored: folded per
    member-month, with its defect counts, by ``share_feed``, or as the clean
    activity table alone by ``share_activity``. Other jobs leave it unstored, so
    that Spark reads and sums only the columns that they use.
    """

    def __init__(self, spark: SparkSession, source_dir: str, share_feed: bool = False, share_activity: bool = False):
        self.share_feed = share_feed
        self.share_activity = share_activity
        self.spark = spark
        self.raw = LandingTables(spark, source_dir)

    @cached_property
    def member_lines(self) -> DataFrame:
        return mem.typed_and_kept(self.raw.members())

    @cached_property
    def imputed_lines(self) -> DataFrame:
        filled, self._salary_medians = mem.impute_salaries(self.member_lines)
        return filled

    @cached_property
    def salary_medians(self) -> DataFrame:
        self.imputed_lines
        return self._salary_medians

    @cached_property
    def members(self) -> DataFrame:
        members = mem.finish_members(mem.valid_first_lines(self.imputed_lines))
        return _materialized(members)

    @cached_property
    def member_keys(self) -> DataFrame:
        """Keys of the clean members. A key is clean when it has a line with every
        required field; salary is not required, so the key set needs no imputation."""
        return mem.valid_member_keys(self.member_lines)

    @cached_property
    def feed(self) -> DataFrame:
        return act.typed_feed(self.raw.activity())

    @cached_property
    def feed_groups(self) -> DataFrame:
        groups = act.feed_groups(self.feed)
        return _stored(groups, "feed-groups") if self.share_feed else groups

    @cached_property
    def merged_months(self) -> DataFrame:
        return act.usable_groups(self.feed_groups)

    @cached_property
    def member_split(self) -> DataFrame:
        return act.membership_split(self.merged_months, self.member_keys)

    @cached_property
    def activity(self) -> DataFrame:
        members_only = self.merged_months.join(self.member_keys, "loyalty_number", "left_semi")
        activity = act.publish_activity(members_only)
        return _stored(activity, "shared-activity") if self.share_activity else activity

    @cached_property
    def calendar_lines(self) -> DataFrame:
        return ref.typed_calendar(self.raw.calendar())

    @cached_property
    def calendar(self) -> DataFrame:
        return ref.clean_calendar(self.raw.calendar())

    @cached_property
    def dictionary(self) -> DataFrame:
        return ref.clean_dictionary(self.raw.dictionary())

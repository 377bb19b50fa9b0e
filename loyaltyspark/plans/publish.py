"""End-to-end jobs that write: clean exports, typed loads and the report suite."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loyaltyspark.functions.text import folded
from loyaltyspark.plans import audit as aud
from loyaltyspark.plans import reports as rep
from loyaltyspark.plans import schema
from loyaltyspark.plans import validation as val
from loyaltyspark.plans.clean import CleanTables
from loyaltyspark.sources.catalog import current_version, new_run_folder, publish_tables, record_version, replace_all_or_none
from loyaltyspark.sources.csv import land_csv_exports, load_clean_csv, load_marked_csv, read_csv_text, write_clean_csv

LOAD_ORDER = ("members", "calendar", "activity", "dictionary")
CLEANING_RUNS = "cleaning-runs"


class IntegrityError(Exception):
    """Raised before any write when clean activity refers to a missing member."""


def clean_outputs(t: CleanTables) -> dict[str, DataFrame]:
    return {"members": t.members, "activity": t.activity, "calendar": t.calendar, "dictionary": t.dictionary}


def export_clean_csv(t: CleanTables, output_dir: str) -> dict[str, str]:
    """Write the four clean tables as loader-ready CSV folders; returns their paths."""
    paths = {}
    for name, df in clean_outputs(t).items():
        paths[name] = os.path.join(output_dir, name)
        write_clean_csv(df, paths[name])
    return paths


def exported_members_text(spark: SparkSession, members_dir: str) -> DataFrame:
    return read_csv_text(spark, members_dir, schema.MEMBER_COLUMNS)


def published_schema(table: str) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in schema.PUBLISHED_TYPES[table])


def load_clean_tables(
    spark: SparkSession, export_dirs: dict[str, str], database: str, location: str
) -> tuple[DataFrame, DataFrame]:
    """Load the CSV exports into typed tables (full refresh, parents first), members
    and activity bucketed by member so that reports join them unshuffled, and
    validate them. Violating rows go to ``location/violations``. Returns (loaded
    rows per table, validation summary)."""
    typed = {name: load_clean_csv(spark, export_dirs[name], published_schema(name)) for name in LOAD_ORDER}
    by_member = {"members": "loyalty_number", "activity": "loyalty_number"}
    publish_tables(spark, [(name, typed[name]) for name in LOAD_ORDER], database, location, by_member)
    loaded = {name: spark.table(f"`{database}`.`{name}`") for name in LOAD_ORDER}
    counts = [spark.createDataFrame([(name, loaded[name].count())], "table_name string, loaded_rows bigint")
              for name in LOAD_ORDER]
    summary = counts[0]
    for c in counts[1:]:
        summary = summary.unionByName(c)
    return summary, val.validate_published_tables(loaded, os.path.join(location, "violations"))


def replace_tables_safely(spark: SparkSession, deliveries: Sequence[Mapping[str, str]], database: str, location: str) -> DataFrame:
    """Load deliveries of the CSV exports in turn, each replacing all four published tables or none.

    Returns, for each delivery (from 1) and table, whether it was loaded or
    failed, and how many rows a reader then finds. The first bad line of each
    failed table goes to ``location/rejected`` (delivery, table_name, line).
    """
    outcome = []
    for number, folders in enumerate(deliveries, 1):
        tables = {name: load_marked_csv(spark, folders[name], published_schema(name)) for name in LOAD_ORDER}
        bad = replace_all_or_none(spark, tables, database, location)
        if bad:
            rejected = [(number, name, line) for name, line in bad.items()]
            spark.createDataFrame(rejected, "delivery int, table_name string, line string").write.mode("append").parquet(os.path.join(location, "rejected"))
        for name in LOAD_ORDER:
            readable = spark.catalog.tableExists(f"`{database}`.`{name}`")
            visible = spark.table(f"`{database}`.`{name}`").count() if readable else 0
            outcome.append((number, name, "failed" if bad else "loaded", visible))
    return spark.createDataFrame(outcome, "delivery int, table_name string, status string, visible_rows bigint")


def current_cleaning(spark: SparkSession, output_dir: str) -> str:
    """The folder of the newest complete :func:`run_cleaning` under ``output_dir``."""
    return current_version(spark, os.path.join(output_dir, CLEANING_RUNS))[1]


def _column_measures(df: DataFrame) -> list[Column]:
    """Row count, and each column's NULLs, smallest and greatest value as text."""
    measures = [F.count(F.lit(1)).alias("row_count")]
    for c in df.columns:
        measures += [F.count_if(F.col(c).isNull()).alias(f"{c} nulls"), F.min(c).cast("string").alias(f"{c} min"), F.max(c).cast("string").alias(f"{c} max")]
    return measures


def clean_and_profile(t: CleanTables, output_dir: str) -> DataFrame:
    """Clean all four inputs, check integrity, then write the four clean tables
    and the 20-row audit as headed CSV in a new folder under ``output_dir``.

    Once everything is written, that folder replaces the one of an earlier run
    as the current output, which :func:`current_cleaning` finds. Returns one row
    per column written: table_name, column_name, row_count, null_values,
    min_value and max_value. These are measured while the rows are written."""
    outputs = {n: df.persist(StorageLevel.MEMORY_AND_DISK) for n, df in clean_outputs(t).items()}
    orphans = outputs["activity"].join(outputs["members"].select("loyalty_number"), "loyalty_number", "left_anti")
    if orphans.limit(1).count() > 0:
        raise IntegrityError("clean activity refers to members that are not in the clean members table")
    audit = aud.cleaning_audit(
        aud.member_counters(t.member_lines),
        aud.activity_counters(t.feed_groups, t.member_split),
        aud.calendar_counters(t.calendar_lines),
    )
    folder = new_run_folder(t.spark, "cleaning", output_dir)
    profile = []
    for name in schema.CLEAN_TABLES:
        observation = Observation()
        write_clean_csv(outputs[name].observe(observation, *_column_measures(outputs[name])), os.path.join(folder, name))
        seen = observation.get
        profile += [(name, c, seen["row_count"], *(seen[f"{c} {measure}"] for measure in ("nulls", "min", "max"))) for c in outputs[name].columns]
    write_clean_csv(audit, os.path.join(folder, "cleaning_audit"), single_file=True)
    record_version(t.spark, os.path.join(output_dir, CLEANING_RUNS), folder)
    for df in outputs.values():
        df.unpersist()
    return t.spark.createDataFrame(profile, "table_name string, column_name string, row_count bigint, null_values bigint, min_value string, max_value string")


def clean_csv_exports(spark: SparkSession, exports: Mapping[str, str], output_dir: str, multiline: bool = True) -> DataFrame:
    """:func:`clean_and_profile` from delivered CSV files.

    ``exports`` maps the landing tables (``loyalty_history``, ``flight_activity``,
    ``calendar_days``, ``field_dictionary``) to their CSV files or folders.
    Without ``multiline``, large files are split, but fields can't hold line breaks.
    """
    landing = new_run_folder(spark, "landing")
    land_csv_exports(spark, exports, landing, multiline)
    return clean_and_profile(CleanTables(spark, landing, share_feed=True), output_dir)


def run_cleaning(t: CleanTables, output_dir: str) -> DataFrame:
    """:func:`clean_and_profile`, returning (table_name, row_count) of the rows written."""
    return clean_and_profile(t, output_dir).select("table_name", "row_count").distinct()


REPORTS = (
    ("tier_value", lambda m, a: rep.tier_value(m)),
    ("member_distribution", lambda m, a: rep.member_distribution(m)),
    ("tier_activity", rep.tier_activity),
    ("monthly_trend", lambda m, a: rep.monthly_trend(a)),
    ("redemption_by_education", rep.redemption_by_education),
    ("cohort_churn", lambda m, a: rep.cohort_churn(m)),
    ("status_behavior", rep.status_behavior),
    ("top_members", rep.top_members),
)


def exploratory_report_suite(t: CleanTables, output_dir: str) -> DataFrame:
    """Clean once, then write each of the eight reports as its own Parquet table.
    Returns (report_name, row_count) of the rows written."""
    members = t.members.persist(StorageLevel.MEMORY_AND_DISK)
    activity = t.activity.persist(StorageLevel.MEMORY_AND_DISK)
    written = []
    for name, build in REPORTS:
        path = os.path.join(output_dir, name)
        build(members, activity).write.mode("errorifexists").parquet(path)
        written.append((name, t.spark.read.parquet(path).count()))
    return t.spark.createDataFrame(written, "report_name string, row_count bigint").select(
        "report_name", F.col("row_count").cast("bigint")
    )


def publish_caseless_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str, location: str) -> DataFrame:
    """Publish ``tables`` with text columns that compare ignoring case and accents.

    The collation belongs to the published columns, so a user's SQL needs nothing
    added; stored text stays as it is. Returns, for each text column, its distinct
    values compared exactly and as plain SQL on the table counts them.
    """
    texts = {name: [c for c, kind in df.dtypes if kind == "string"] for name, df in tables.items()}
    published = [(name, tables[name].withColumns({c: folded(F.col(c)) for c in texts[name]})) for name in schema.CLEAN_TABLES]
    publish_tables(spark, published, database, location)
    counts = []
    for name in (n for n in schema.CLEAN_TABLES if texts[n]):
        distinct = ", ".join(f"count(DISTINCT {c} COLLATE UTF8_BINARY) AS exact_{c}, count(DISTINCT {c}) AS published_{c}" for c in texts[name])
        rows = ", ".join(f"'{c}', exact_{c}, published_{c}" for c in texts[name])
        counts.append(spark.sql(
            f"SELECT '{name}' AS table_name, row_count, stack({len(texts[name])}, {rows}) AS (column_name, exact_values, published_values) "
            f"FROM (SELECT count(*) AS row_count, {distinct} FROM `{database}`.`{name}`)"))
    return reduce(DataFrame.unionByName, counts).select("table_name", "column_name", "row_count", "exact_values", "published_values")

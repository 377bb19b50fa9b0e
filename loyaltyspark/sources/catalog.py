"""Publishing DataFrames as catalog tables, and the session's shared work folder."""

from __future__ import annotations

import os
import tempfile
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared folder the session checkpoints into (``spark.checkpoint.dir``).

    Jobs write their outputs and intermediate tables below it, so executors on
    any machine can read them. Only a local session without the setting gets a
    fresh folder of its own.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.removeprefix("file:")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="loyaltyspark-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_folder(spark: SparkSession, purpose: str, parent: str | None = None) -> str:
    """A new folder name for one run's outputs, under ``parent`` or the work root.

    Jobs only ever write below such a folder, so a rerun never deletes or
    overwrites an earlier run's files. :func:`record_version` marks the folder
    that holds the current output.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return os.path.join(parent or work_root(spark), f"{purpose}-{stamp}-{uuid.uuid4().hex[:8]}")


def record_version(spark: SparkSession, log: str, folder: str, position: int | None = None) -> None:
    """Make ``folder`` the current version in ``log``, once all of it is written.

    The log only grows by one row a version, so readers see the earlier version
    until then. ``position`` orders the versions; it is the time unless given.
    """
    row = [(position if position is not None else time.time_ns(), folder)]
    spark.createDataFrame(row, "position bigint, folder string").coalesce(1).write.mode("append").parquet(log)


def current_version(spark: SparkSession, log: str) -> tuple[int, str]:
    """Position and folder of the newest version in ``log``."""
    newest = spark.read.schema("position bigint, folder string").parquet(log).agg(F.max(F.struct("position", "folder"))).first()[0]
    return newest["position"], newest["folder"]


def publish_tables(
    spark: SparkSession,
    tables: Sequence[tuple[str, DataFrame]],
    database: str,
    location: str,
    buckets: Mapping[str, str] | None = None,
) -> None:
    """Create ``database`` if missing, then drop and recreate each table in the
    given order (parents before children): a full refresh of the catalog.

    Tables are external, stored as Parquet at ``location/<table>`` (a new
    folder): dropping a table removes its catalog entry, never files, so an
    earlier refresh's data stays readable until its folder is retired. All
    tables are written under interim names before the first is dropped, so a
    failure while writing leaves the earlier tables in place.

    ``buckets`` names tables to store by the hash of a column, in as many
    sorted buckets as the session has shuffle partitions. Tables bucketed by
    the same column join and group on it without a shuffle.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    interim = {name: f"`{database}`.`{name}_{uuid.uuid4().hex[:8]}`" for name, _ in tables}
    for name, df in tables:
        key = (buckets or {}).get(name)
        if key:
            count = int(spark.conf.get("spark.sql.shuffle.partitions"))
            writer = df.repartition(count, key).write.bucketBy(count, key).sortBy(key)
        else:
            writer = df.write
        writer.format("parquet").option("path", os.path.join(location, name)).saveAsTable(interim[name])
    for name, _ in reversed(tables):
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    for name, _ in tables:
        spark.sql(f"ALTER TABLE {interim[name]} RENAME TO `{database}`.`{name}`")


def replace_all_or_none(spark: SparkSession, tables: Mapping[str, DataFrame], database: str, location: str) -> dict[str, str]:
    """Publish ``tables`` together if every line of them is sound; else change nothing.

    A text column ``_bad_line`` marks lines that don't fit their table. Returns
    the first such line of each table that has any; then readers go on seeing
    the last good delivery.

    Each table is a view of the newest version in a log. Rows are written beside
    the published ones first; one row added to the log then switches all tables
    at once, for queries that start after it.
    """
    log, position = os.path.join(location, "versions"), time.time_ns()
    bad = {}
    for name, df in tables.items():
        seen = Observation()
        marked = df.observe(seen, F.min("_bad_line").alias("line"))
        marked.drop("_bad_line").write.parquet(os.path.join(location, name, f"version={position}"))
        if seen.get["line"] is not None:
            bad[name] = seen.get["line"]
    if bad:
        return bad
    record_version(spark, log, location, position)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, df in tables.items():
        columns = ", ".join(f"`{c}`" for c in df.columns if c != "_bad_line")
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS `{database}`.`{name}` AS SELECT {columns} FROM parquet.`{os.path.join(location, name)}` "
            f"WHERE version = (SELECT max(position) FROM parquet.`{log}`)"
        )
    return bad

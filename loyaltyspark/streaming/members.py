"""Continuous loading of the members export with Structured Streaming.

Lines arrive in line order. Each micro-batch inserts the members that it is the
first to bring a valid line for (``members/batch=<id>``); later lines never
replace them. It also adds its lines to a count for every salary and the labels
that decide how missing salaries are filled (``salaries/batch=<id>`` holds the
counts so far). The work of a batch follows its own lines, these counts, and one
look at the keys already present.

Medians move with every line, so they are taken from the counts when the table is read. Once
the whole export has been read, the table equals the batch cleaning result. A
batch replayed after a failure rewrites only its own folders, from the same lines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loyaltyspark.plans import members as mem

SALARIES = "salaries"
TABLE = "members"
FILLED_BY = ("education", "loyalty_card")


def members_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """The members loaded so far, missing salaries filled from every line read."""
    counts = spark.read.parquet(os.path.join(output_dir, SALARIES))
    newest = counts.agg(F.max("batch")).first()[0]
    _, medians = mem.impute_salaries(counts.where(F.col("batch") == newest).drop("batch"), weight="lines")
    members = spark.read.parquet(os.path.join(output_dir, TABLE)).drop("batch")
    return mem.finish_members(mem.fill_salaries(members, medians))


def _load(lines: DataFrame, output_dir: str, batch_id: int, mode: str) -> None:
    table = os.path.join(output_dir, TABLE)
    typed = mem.typed_lines(lines).persist()
    counts, folder = typed.groupBy("salary", *FILLED_BY).agg(F.count("*").alias("lines")), os.path.join(output_dir, SALARIES)
    if batch_id > 0:
        before = lines.sparkSession.read.parquet(folder).where(F.col("batch") == batch_id - 1).drop("batch")
        counts = counts.unionByName(before).groupBy("salary", *FILLED_BY).agg(F.sum("lines").alias("lines"))
    counts.write.mode(mode).parquet(os.path.join(folder, f"batch={batch_id}"))
    new = mem.valid_first_lines(typed)
    if batch_id >= 0:
        present = lines.sparkSession.read.parquet(table).where(F.col("batch") < batch_id).select("loyalty_number")
        new = new.join(present, "loyalty_number", "left_anti")
    new.write.mode(mode).parquet(os.path.join(table, f"batch={batch_id}"))
    typed.unpersist()


def start_member_load(lines: DataFrame, output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Start loading a streaming DataFrame of raw member lines into ``output_dir``
    (consumes what is available, then stops)."""
    # An empty table to begin with; a restart leaves it as it is.
    _load(lines.sparkSession.createDataFrame([], lines.schema), output_dir, -1, "ignore")
    return (
        lines.writeStream.foreachBatch(lambda batch, batch_id: _load(batch, output_dir, batch_id, "overwrite"))
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )

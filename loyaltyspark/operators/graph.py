"""Iterative graph job over key-to-key edges: connected components.

A loop of joins that stops when no edge is left. Each round's result
is checkpointed to the session's checkpoint folder when one is configured
(cutting the lineage so a lost executor recomputes one round, not all of
them); otherwise it is persisted.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once: later rounds start from its stored rows."""
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(key, component) for every key of ``edges``; component is the smallest key
    reachable ignoring edge direction.

    Each round every key joins its first neighbour (or stays, if it comes first
    itself), and the edges are redrawn between the keys that were joined. Keys
    are ordered by value in odd rounds, which gathers stars around their
    smallest key at once, and by a new hash in even rounds, which shortens long
    paths by a constant factor. The loop ends when no edge is left. Nulls are
    ignored.
    """
    links = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    links = settle(links.distinct())
    members = links.select(F.explode(F.array("a", "b")).alias("key")).distinct().withColumn("at", F.col("key"))
    links = links.where("a <> b")
    number = 0
    while not links.isEmpty():
        number += 1

        def place(key: str, number: int = number) -> Column:
            return F.struct((F.lit(0).cast("bigint") if number % 2 else F.xxhash64(key, F.lit(number))).alias("h"), F.col(key).alias("k"))

        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(place("b")).alias("near"))
        joined = settle(nearest.select(F.col("a").alias("old"), F.least("near", place("a"))["k"].alias("new")))
        members = members.join(joined, members["at"] == joined["old"], "left").select("key", F.coalesce("new", "at").alias("at"))
        ends = joined.withColumnsRenamed({"old": "old_b", "new": "new_b"})
        links = links.join(joined, links["a"] == joined["old"]).join(ends, links["b"] == ends["old_b"])
        links = settle(links.select(F.col("new").alias("a"), F.col("new_b").alias("b")).where("a <> b").distinct())
    members = settle(members)
    smallest = members.groupBy("at").agg(F.min("key").alias("component"))
    return members.join(smallest, "at").select("key", "component")

"""Mix the documents of several sources to target weights by systematic sampling.

Each document of a source is expected ``target / source size`` times. The
prefix sum of these expectations over the source's documents, shifted by one
random offset, crosses whole numbers; a document is emitted once for each one
crossed. Documents are lined up by size, so that every size is sampled evenly.
The long documents of a source are sampled first, and the expectation for the
others then makes up for what those took too much or too little, so the words
taken differ from the target by about one short document.

The sum is taken in two steps: counts for each size and slice of a source
first, then places within a slice. No task gets more than a slice, even where
one source, or one size, holds most of the rows.

A null text has size 0. A null source is a source of its own, listed last.
Reruns give the same mix, and so do rows in another order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyaltyspark.llm.staging import number_rows, stage

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: A source gives at most so many times its own size.
MAX_REPEATS = 3
SLICES = 512
#: A document with over this share of its source's target is a long one.
LONG_SHARE = 0.01

WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, weight, target) from rows of (source, size).

    The targets share the total of all sizes by weight. A source whose share
    would be over ``max_repeats`` times its size stops there, and the excess
    goes to the others by weight. With the sources in order of that limit per
    unit of weight, the first that stays under it fixes the share of all that
    follow. There is one row per source here, however many documents it has.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * max_repeats
    ranked = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    shared = (
        sources.withColumn("weight", weight).withColumn("limit", limit)
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("before", F.coalesce(F.sum("limit").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("open", F.sum("weight").over(ranked.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.col("before")) / F.col("open"))
        .withColumn("share", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything))
    )
    target = F.least(F.col("limit").cast("double"), F.coalesce(F.col("share") * F.col("weight"), F.lit(0.0)))
    return shared.select("source", "source_size", "weight", target.alias("target"))


def sample_copies(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``copies`` to rows of (doc_id, source, size): how often each document is taken."""
    rows = join_same(sizes, targets.select("source", "source_size", "target"), ["source"])
    is_long = F.col("size") > LONG_SHARE * F.col("target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    long = stage(cross_boundaries(rows.where(is_long).withColumn("rate", rate), seed), "long-documents")
    taken = long.groupBy("source").agg(F.sum("size").alias("long_size"), F.sum(F.col("copies") * F.col("size")).alias("long_taken"))
    rest = join_same(targets.select("source"), taken, ["source"], "left").select(
        "source", F.coalesce("long_size", F.lit(0)).alias("long_size"), F.coalesce("long_taken", F.lit(0)).alias("long_taken"))
    left = F.col("source_size") - F.col("long_size")
    rate = F.when(left > 0, F.greatest(F.lit(0.0), F.least(F.lit(float(MAX_REPEATS)), (F.col("target") - F.col("long_taken")) / left))).otherwise(0.0)
    short = cross_boundaries(join_same(rows.where(~is_long), rest, ["source"]).withColumn("rate", rate), seed)
    columns = [*sizes.columns, "source_size", "target", "copies"]
    return long.select(*columns).unionByName(short.select(*columns))


def cross_boundaries(rows: DataFrame, seed: int = 0, slices: int = SLICES) -> DataFrame:
    """Systematic sampling of rows (doc_id, source, size, rate), with one rate for each source."""
    line = rows.withColumn("slice", F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed)), F.lit(slices)))
    key = ["source", "size", "slice"]
    counted = line.groupBy(*key).agg(F.count("*").alias("n"))
    # Sizes are few beside documents: what comes before a slice is summed over these counts.
    earlier = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    smaller = counted.groupBy("source", "size").agg(F.sum("n").alias("n")).select("source", "size", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("smaller"))
    within = Window.partitionBy("source", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = join_same(counted.select(*key, F.coalesce(F.sum("n").over(within), F.lit(0)).alias("earlier")), smaller, ["source", "size"])
    ranked = line.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy("doc_id")))
    place = F.col("smaller") + F.col("earlier") + F.col("rank")
    offset = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull(), F.lit(seed)), F.lit(1 << 32)) / (1 << 32)
    crossed = F.floor(place * F.col("rate") + offset) - F.floor((place - 1) * F.col("rate") + offset)
    return join_same(ranked, begins, key).select(*rows.columns, crossed.alias("copies"))


def join_same(left: DataFrame, right: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """Join on equal columns where null equals null; they appear once."""
    right = right.withColumnsRenamed({c: f"_{c}" for c in columns})
    condition = F.lit(True)
    for c in columns:
        condition &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return left.join(right, condition, how).drop(*(f"_{c}" for c in columns))


def mixture_report(documents: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes from it."""
    sizes = stage(documents.select("doc_id", "source", count_words(F.col("text")).alias("size")), "document-sizes")
    found = sample_copies(sizes, source_targets(sizes))
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mixed corpus: every document once for each time it is taken.

    ``copy`` numbers the repeats from 1 and replaces a column of that name. Rows
    that share an identifier are separate documents.
    """
    numbered = number_rows(documents.drop("copy"), "doc_id", "_row")
    sizes = stage(numbered.select(F.col("_row").alias("doc_id"), "source", count_words(F.col("text")).alias("size")), "document-sizes")
    copies = sample_copies(sizes, source_targets(sizes)).where("copies > 0").select(F.col("doc_id").alias("_taken"), F.col("copies").cast("int").alias("_copies"))
    taken = numbered.join(copies.hint("shuffle_hash"), F.col("_row") == F.col("_taken"))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_row", "_taken", "_copies")

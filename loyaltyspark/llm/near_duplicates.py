"""Near-duplicate documents by SetSketch signatures, verified on full shingle sets.

A document's set holds its distinct runs of five words (all words as one run,
if fewer). Two documents are linked when their sets share at least 75 % of
their union, and everything linked, directly or through others, is one group.

1. *Sketch.* Every register holds the smallest exponential variate of a
   document's shingles as a power of ``BASE``, truncated to 16 bits. Registers
   of parts merge by their maximum, and are equal about as often as the sets
   overlap.
2. *Copies.* Documents with equal sets are folded into one, so a text copied
   into a third of the corpus is compared once.
3. *Candidates.* Documents that agree on a band of registers share a bucket.
   Each is tied to its bucket's smallest document, which keeps all of a bucket
   together with one row for each member.
4. *Verification.* What hangs together is brought together, every text once.
   The joint likelihood of two sketches sorts out pairs that are clearly apart;
   the others are linked if their full sets are similar enough. Groups too
   large for a task are dealt out in pieces. The most central documents go to
   every piece. Documents outside a group's largest linked part then meet all
   others of the group, two pieces at a time.

With ``BANDS`` bands of ``ROWS`` registers, a pair at the threshold shares no
bucket in 1 of 100,000 cases; links to others in its group catch most of these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyaltyspark.llm.staging import number_rows, stage
from loyaltyspark.llm.words import FOLDED, find_words, mix, text_blocks, windows
from loyaltyspark.operators.graph import connected_components

SHINGLE = 5
SIMILAR_PERCENT = 75
ROWS, BANDS = 6, 64
REGISTERS = ROWS * BANDS
#: SetSketch parameters: registers are powers of BASE, variates have this rate.
BASE, RATE = 1.001, 20.0
#: Pairs whose most likely similarity is below this can't reach the threshold.
LEAST_LIKELY = 0.55
#: A group with more shingles than this is verified in several pieces.
PIECE_SHINGLES = 2_000_000
HUBS = 8


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle fingerprints of each text; none without words."""
    for _, data, bounds in text_blocks(column):
        found = find_words(data, bounds, FOLDED)
        for a, b in zip(found.offsets, found.offsets[1:], strict=False):
            yield np.unique(windows(found.hashes[a:b], min(SHINGLE, b - a))) if b > a else np.empty(0, dtype=np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of one set of fingerprints."""
    numbers = np.arange(1, REGISTERS + 1, dtype=np.uint64)
    seeds, factors = (mix(numbers * np.uint64(k)).astype(np.uint32)[:, None] for k in (3, 5))
    smallest = np.full(REGISTERS, 0xFFFFFFFF, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 1024):
        variates = (values[None, at : at + 1024] ^ seeds) * (factors | np.uint32(1))
        np.minimum(smallest, variates.min(axis=1), out=smallest)
    exponential = -np.log1p(-(smallest + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 0xFFFF).astype("<u2")


def may_be_similar(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether each of ``others`` is likely enough to overlap with ``one``.

    The joint likelihood of the registers' order has a single peak over the
    similarity, so its slope at ``LEAST_LIKELY`` tells on which side that lies.
    Sets whose sizes alone rule out the threshold are left out too.
    """
    above, below = (one > others).sum(axis=1), (one < others).sum(axis=1)
    equal = others.shape[1] - above - below
    u, v, part = size / (size + sizes), sizes / (size + sizes), (BASE - 1) / BASE
    jaccard = np.minimum(LEAST_LIKELY, 0.999 * np.minimum(u / v, v / u))
    more, less = u - v * jaccard, v - u * jaccard
    p_more, p_less = (-np.log1p(-x * part) / np.log(BASE) for x in (more, less))
    slope_more, slope_less = (-w * part / (1 - x * part) / np.log(BASE) for w, x in ((v, more), (u, less)))
    slope = above * slope_more / p_more + below * slope_less / p_less - equal * (slope_more + slope_less) / (1 - p_more - p_less)
    return (slope >= 0) & (100 * np.minimum(size, sizes) >= SIMILAR_PERCENT * np.maximum(size, sizes))


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two full sets reach the threshold."""
    if len(a) > len(b):
        a, b = b, a
    place = np.searchsorted(b, a)
    shared = int((b[np.minimum(place, len(b) - 1)] == a).sum())
    return 100 * shared >= SIMILAR_PERCENT * (len(a) + len(b) - shared)


def link_group(sets: list[np.ndarray], registers: np.ndarray) -> list[int]:
    """For each set of a group, the first set of its linked part.

    Sets are taken from the most central one outwards, and each is compared
    only with those not reached yet, so a hub and its copies cost one pass.
    """
    sizes, found = np.array([len(x) for x in sets]), np.full(len(sets), -1)
    middle = np.median(registers, axis=0).astype(registers.dtype)
    central = np.argsort(-(registers == middle).sum(axis=1), kind="stable")
    rank = np.empty(len(sets), dtype=np.int64)
    rank[central] = np.arange(len(sets))
    for start in central.tolist():
        if found[start] >= 0:
            continue
        found[start], queue = start, [start]
        while queue:
            one = queue.pop(0)
            open_ = np.flatnonzero(found < 0)
            if not len(open_):
                break
            open_ = open_[may_be_similar(registers[one], sizes[one], registers[open_], sizes[open_])]
            reached = [k for k in open_.tolist() if similar(sets[one], sets[k])]
            found[reached] = start
            queue += sorted(reached, key=rank.__getitem__)
    return found.tolist()


def sketch_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, set_high, set_low, registers) for every document.

    ``set_high`` and ``set_low`` are a 128-bit fingerprint of the whole set.
    """
    texts = documents.select(id_column, text_column)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, high, low, registers = [], [], [], []
            for shingles in shingle_sets(batch.column(1)):
                sizes.append(len(shingles))
                high.append(int(mix(shingles).sum().view(np.int64)))
                low.append(int(mix(shingles ^ np.uint64(0x5555555555555555)).sum().view(np.int64)))
                registers.append(sketch(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, high, low)), pa.array(registers, pa.binary())],
                names=[id_column, "n_shingles", "set_high", "set_low", "registers"])

    return texts.mapInArrow(scan, f"`{id_column}` {texts.schema[0].dataType.simpleString()}, n_shingles bigint, set_high bigint, set_low bigint, registers binary")


def bucket_ties(sketches: DataFrame) -> DataFrame:
    """(id, first, weight): each document with the first ones of its shared buckets.

    ``weight`` counts the members of those buckets: central documents have most.
    """
    width = 2 * ROWS
    band = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(k, F.substring(F.col("registers"), k * width + 1, F.lit(width)))))
    members = sketches.select("id", band.alias("band", "key")).select("id", "key")
    buckets = members.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return members.join(buckets, "key").groupBy("id", "first").agg(F.sum("n").alias("weight"))


def verify(texts: DataFrame, members: DataFrame, apart: bool = False) -> DataFrame:
    """Links (src, dst) among documents that lie in the same piece of a group.

    ``members`` has rows (id, group, piece, registers); ``texts`` has (id, text).
    Pieces are brought together many at a time, since most are small; large
    ones are kept ``apart``, so that only one is in memory.
    """
    piece = F.xxhash64("group", "piece")
    tasks = 4 * int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = texts.join(members.hint("shuffle_hash"), "id").select(
        (piece if apart else F.pmod(piece, F.lit(tasks))).alias("task"), "id", "group", "piece", "registers", "text")

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("piece", "ascending"), ("id", "ascending")]).combine_chunks()
        sources, targets = [], []
        if len(table):
            group, piece = (table[c].to_numpy() for c in ("group", "piece"))
            cuts = np.flatnonzero(np.concatenate([[True], (np.diff(group) != 0) | (np.diff(piece) != 0), [True]]))
            for a, b in zip(cuts, cuts[1:], strict=False):
                part = table.slice(a, b - a)
                registers = np.frombuffer(b"".join(part["registers"].to_pylist()), dtype="<u2").reshape(b - a, REGISTERS)
                ids = part["id"].to_pylist()
                sources += ids
                targets += [ids[k] for k in link_group(list(shingle_sets(part["text"])), registers)]
        return pa.table({"src": pa.array(sources, pa.int64()), "dst": pa.array(targets, pa.int64())})

    return rows.groupBy("task").applyInArrow(link, "src bigint, dst bigint").where("src <> dst")


def pair_pieces(parts: DataFrame) -> DataFrame:
    """(id, group, piece, registers) that bring the rest of each group together with all of it.

    ``parts`` has the documents of large groups with the ``component`` found so
    far. Those outside the largest component, and those in it, are dealt out in
    units of about ``PIECE_SHINGLES``. Each pair of units with one of the rest
    is a piece, so no task gets more than two units, however large the rest is.
    """
    main = parts.groupBy("group", "component").agg(F.count("*").alias("n")).groupBy("group").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    known = parts.join(main, "group").withColumn("rest", F.col("component") != F.col("main"))
    units = known.groupBy("group").agg(*(F.ceil(F.sum(F.when(which, F.col("n_shingles")).otherwise(0)) / PIECE_SHINGLES).alias(name) for name, which in (("rest_units", F.col("rest")), ("main_units", ~F.col("rest")))))
    dealt = known.join(units.where("rest_units > 0"), "group").withColumn("all_units", F.col("rest_units") + F.col("main_units"))
    number = F.xxhash64("id", F.lit("unit"))
    dealt = dealt.withColumn("unit", F.when(F.col("rest"), F.pmod(number, "rest_units")).otherwise(F.col("rest_units") + F.pmod(number, "main_units")))
    others = F.sequence(F.lit(0).cast("bigint"), F.when(F.col("rest"), F.col("all_units")).otherwise(F.col("rest_units")) - 1)
    met = dealt.withColumn("other", F.explode(others)).where("other <> unit")
    return met.select("id", "group", (F.least("unit", "other") * F.col("all_units") + F.greatest("unit", "other")).alias("piece"), "registers")


def link_documents(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """(key, component) for the documents with distinct sets that are linked with another.

    ``sketches`` has one row (id, n_shingles, registers) for each distinct set.
    """
    ties = stage(bucket_ties(sketches), "bucket-ties")
    groups = connected_components(ties.where("id <> first"), "id", "first").select(F.col("key").alias("id"), F.col("component").alias("group"))
    weights = ties.groupBy("id").agg(F.sum("weight").alias("weight"))
    members = groups.join(weights, "id").join(sketches, "id")
    sizes = members.groupBy("group").agg(F.ceil(F.sum("n_shingles") / PIECE_SHINGLES).cast("int").alias("pieces"))
    members = stage(members.join(sizes, "group").withColumn("piece", F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int")), "duplicate-candidates")
    columns = ["id", "group", "piece", "registers"]
    large = members.where("pieces > 1")
    everywhere = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece")
    if large.isEmpty():
        # Every document is linked straight to one of its part: no path to follow.
        parts = stage(verify(texts, members.select(*columns)), "duplicate-links").select(F.explode(F.array("src", "dst")).alias("key"), "dst").distinct()
        return parts.join(parts.groupBy("dst").agg(F.min("key").alias("component")), "dst").select("key", "component")
    central = large.withColumn("place", F.row_number().over(Window.partitionBy("group").orderBy(F.desc("weight"), "id"))).where(F.col("place") <= HUBS)
    hubs = central.select("id", "group", everywhere, "registers")
    links = stage(verify(texts, members.select(*columns).union(hubs).dropDuplicates(["id", "piece"])), "duplicate-links")
    linked = connected_components(links).select(F.col("key").alias("id"), "component")
    parts = large.join(linked, "id", "left").withColumn("component", F.coalesce("component", "id"))
    return connected_components(links.union(verify(texts, pair_pieces(parts), apart=True)))


def duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every document.

    ``component_id`` is the smallest identifier of the document's group, and
    only that document is kept. Documents without words form no group: each is
    kept. Identifiers are whole numbers; rows that repeat one share its group,
    and columns beside the two named ones are ignored.
    """
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    sketches = stage(sketch_documents(texts, "id"), "sketches")
    key = ["set_high", "set_low", "n_shingles"]
    firsts = sketches.where("n_shingles > 0").groupBy(*key).agg(F.min("id").alias("first"))
    one_each = firsts.select(F.col("first").alias("id"), "n_shingles")
    distinct = sketches.join(one_each, ["id", "n_shingles"], "left_semi").dropDuplicates(["id"]).select("id", "n_shingles", "registers")
    linked = link_documents(texts, stage(distinct, "distinct-sets"))
    found = sketches.drop("registers").join(firsts, key, "left").join(linked.withColumnRenamed("key", "first"), "first", "left")
    component = F.coalesce("component", "first", "id")
    return found.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def remove_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The first document of each group, with all columns. Of repeated rows, one stays."""
    numbered = number_rows(documents, id_column, "_row")
    dropped = duplicate_groups(numbered, "_row", text_column).where("NOT kept").select(F.col("_row").alias("_dropped"))
    return numbered.join(dropped.hint("shuffle_hash"), F.col("_row") == F.col("_dropped"), "left_anti").select(*documents.columns)

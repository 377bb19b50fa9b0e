"""Remove lines that several documents share, keeping each in one document.

A line's key is the line without white space at its ends, with A-Z in lower
case. A key of 20 characters or more that stands in three or more documents
goes from all of them but the one with the largest ``doc_id``.

Only 128-bit hashes of the keys travel. They are dealt into ranges of hash
values and sorted there by document and position, so one pass over a range
meets a key's occurrences in order: the first one met stays and the others go.
The most frequent keys, of which one may fill a third of all lines, never form
a group in one task: their documents are counted by partial aggregation and
their few results joined back. What comes out is a compressed keep bitmap for
each document that loses lines, not text; :func:`remove_shared_lines` applies
the bitmaps.

A null or empty text is one empty line. Rows equal in ``doc_id`` and text are
one document and get equal results; rows that share only their ``doc_id`` are
different documents. A null ``doc_id`` counts as the smallest. An empty table
gives an empty result.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyaltyspark.llm.staging import stage

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: So many of the most frequent keys are settled by aggregation instead of sorting.
FREQUENT_KEYS = 1000

#: The report of :func:`remove_shared_lines` for keys of 20 characters in 3 documents, in DuckDB's SQL.
SHARED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(trim(line, concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), marked AS (
    SELECT keyed.*, coalesce(doc_id < keeper, false) AS dropped FROM keyed LEFT JOIN shared USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def _ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z in lower case; the quick way holds for texts that are all ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def _documents(documents: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))


def line_hashes(documents: DataFrame, min_chars: int) -> DataFrame:
    """(doc, position, high, low): each line whose key has at least ``min_chars`` characters."""
    lines = documents.select(F.struct("doc_id", "text_hash").alias("doc"), F.posexplode(F.split("text", "\n")).alias("position", "line"))
    trimmed = lines.select("doc", "position", F.btrim("line", F.lit(WHITE_SPACE)).alias("key")).where(F.char_length("key") >= min_chars)
    keys = trimmed.select("doc", "position", _ascii_lower(F.col("key")).alias("key"))
    return keys.select("doc", "position", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"))


def _dropped_after_first(lines: DataFrame, min_documents: int) -> DataFrame:
    """Sort each range of hashes by document and position; all but a key's first document lose it."""
    key = Window.partitionBy("high", "low")
    met = lines.repartitionByRange("high", "low").withColumn("place", F.dense_rank().over(key.orderBy(F.desc("doc"))))
    met = met.withColumn("places", F.max("place").over(key))
    return met.where((F.col("place") > 1) & (F.col("places") >= min_documents)).select("doc", "position")


def _dropped_of_frequent(lines: DataFrame, min_documents: int) -> DataFrame:
    """The same for few keys with many lines: count their documents first, then look each line up."""
    keepers = lines.groupBy("high", "low").agg(F.count_distinct("doc").alias("places"), F.max("doc").alias("keeper"))
    keepers = keepers.where(F.col("places") >= min_documents)
    return lines.join(F.broadcast(keepers), ["high", "low"]).where("NOT doc <=> keeper").select("doc", "position")


def keep_bitmaps(documents: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """(doc, keep): for each document that loses lines, which lines it keeps.

    ``keep`` is a run-length coded bitmap: how many lines stay, how many go,
    how many stay, and so on; lines after the last run stay.
    """
    lines = stage(line_hashes(_documents(documents), min_chars), "line-hashes")
    top = lines.agg(F.expr(f"approx_top_k(high, {FREQUENT_KEYS}, {10 * FREQUENT_KEYS})").alias("top")).first()["top"]
    frequent = F.col("high").isin([entry["item"] for entry in top or []])
    dropped = _dropped_after_first(lines.where(~frequent), min_documents).union(_dropped_of_frequent(lines.where(frequent), min_documents))
    found = dropped.groupBy("doc").agg(F.sort_array(F.collect_list("position")).alias("gone"))
    first = F.filter("gone", lambda x, i: (i == 0) | (F.get("gone", i - 1) < x - 1))
    after = F.transform(F.filter("gone", lambda x, i: F.coalesce(F.get("gone", i + 1) > x + 1, F.lit(True))), lambda x: x + 1)
    edges = found.select("doc", F.flatten(F.zip_with(first, after, lambda a, b: F.array(a, b))).alias("edges"))
    runs = F.transform("edges", lambda x, i: x - F.when(i == 0, 0).otherwise(F.get("edges", i - 1)))
    return stage(edges.select("doc", runs.alias("keep")), "line-bitmaps")


def remove_shared_lines(documents: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """One row per document: doc_id, n_lines, n_dropped and kept_text, its remaining lines."""
    bitmaps = keep_bitmaps(documents, min_chars, min_documents).select(F.col("doc.doc_id").alias("of_id"), F.col("doc.text_hash").alias("of_hash"), "keep")
    texts = _documents(documents)
    same = texts["doc_id"].eqNullSafe(bitmaps["of_id"]) & (texts["text_hash"] == bitmaps["of_hash"])
    joined = texts.join(bitmaps, same, "left").select("doc_id", "text", "keep", F.split("text", "\n").alias("line"))
    flags = F.flatten(F.transform("keep", lambda n, i: F.array_repeat(i % 2 == 0, n)))
    marked = joined.select("doc_id", "text", "keep", F.size("line").alias("n"), F.when(F.col("keep").isNotNull(), F.arrays_zip("line", flags.alias("stays"))).alias("marked"))
    stays = F.filter("marked", lambda x: F.coalesce(x["stays"], F.lit(True)))
    kept = F.when(F.col("keep").isNull(), F.col("text")).otherwise(F.array_join(F.transform(stays, lambda x: x["line"]), "\n"))
    n_dropped = F.aggregate(F.coalesce("keep", F.array().cast("array<int>")), F.struct(F.lit(0).alias("i"), F.lit(0).alias("n")),
                            lambda s, n: F.struct((s["i"] + 1).alias("i"), (s["n"] + F.when(s["i"] % 2 == 1, n).otherwise(0)).alias("n")), lambda s: s["n"])
    return marked.select("doc_id", F.col("n").cast("bigint").alias("n_lines"), n_dropped.cast("bigint").alias("n_dropped"), kept.alias("kept_text"))


def shared_line_report(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_lines, n_dropped and the SHA-256 of what is left."""
    return remove_shared_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))

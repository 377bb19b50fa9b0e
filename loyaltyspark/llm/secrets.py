"""Find secrets in text and tell live ones from widely copied examples.

Candidates are found by pattern. Each candidate's value is then counted over
the whole corpus: in how many documents (repositories) it stands and under how
many sources (owners). A value that several owners publish is an example or a
placeholder, and so is one that a single owner repeats in very many documents;
one that belongs to few owners and documents looks like a live credential.

Everything is DataFrame functions. Values are counted per owner first, so one
value copied into a large share of all documents costs no task more than its
own rows.

Only hashes and positions of values are written to the work folder.

Positions are code points, the end exclusive. A null text has no candidates,
a null source is an owner of its own, and repeated documents count again.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyaltyspark.llm.staging import stage

#: A value found under more owners than this is a copied example.
MAX_OWNERS = 3
#: So is a value found in more documents than this, whoever owns them.
MAX_DOCUMENTS = 100
MASK = "[secret removed]"

# Kind, pattern, the group that holds the value, and the value's least length.
# Kinds are listed in the order in which spans with the same start are reported.
BASE_KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
# Other credentials with a fixed form; reported only when they look live.
FORMAT_KINDS = (
    ("bearer", r"(?i:bearer)\x20+([A-Za-z0-9._~+/=-]{20,})", 1, 20),
    ("prefixed", r"(?:gh[opsur]_|glpat-|xox[abprs]-|sk_live_|rk_live_|AIza)[A-Za-z0-9_-]{16,}", 0, 16),
    ("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*", 0, 16),
)
KINDS = BASE_KINDS + FORMAT_KINDS


def _spans(text: Column, rank: int, pattern: str, group: int, least: int) -> Column:
    """Array of (start, kind, end, length, value) for one kind of candidate: the
    value's length and hash. It is the last part of the match.

    The texts between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    expression = F.lit(pattern)
    between, whole, value = F.split(text, pattern, -1), F.regexp_extract_all(text, expression, F.lit(0)), F.regexp_extract_all(text, expression, F.lit(group))
    steps = F.zip_with(F.slice(between, 1, F.size(whole)), F.arrays_zip(whole.alias("whole"), value.alias("value")), lambda gap, m: F.struct(
        F.length(gap).alias("gap"), F.length(m["whole"]).alias("size"), F.length(m["value"]).alias("length"), F.sha2(m["value"], 256).alias("value")))
    none = F.filter(F.array(F.struct(F.lit(0).alias("start"), F.lit(rank).alias("kind"), F.lit(0).alias("end"), F.lit(0).alias("length"), F.lit("").alias("value"))),
                    lambda _: F.lit(False))

    def place(acc: Column, m: Column) -> Column:
        start, end = acc["at"] + m["gap"], acc["at"] + m["gap"] + m["size"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("kind"), end.alias("end"), m["length"].alias("length"), m["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(m["length"] >= least, F.concat(acc["found"], F.array(span))).otherwise(acc["found"]).alias("found"))

    placed = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("found")), place, lambda acc: acc["found"])
    return F.when(text.rlike(pattern), placed).otherwise(none)


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end by start, then kind, joined by commas."""
    names = F.array(*(F.lit(kind) for kind, *_ in KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"].cast("string"), x["end"].cast("string"))), ",")


def _count(rank: int) -> Column:
    return F.size(F.filter("candidates", lambda x: x["kind"] == rank)).cast("bigint")


def find_candidates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", owner_column: str = "source") -> DataFrame:
    """Every document with its candidates: (start, kind, end, length, value), by kind.

    ``row`` numbers the rows, so repeated or missing identifiers stay apart, and
    ``text_hash`` tells the texts of equal identifiers apart.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    parts = [_spans(text, rank, *kind[1:]) for rank, kind in enumerate(KINDS)]
    return documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column), F.col(owner_column).alias("owner"), F.xxhash64(text).alias("text_hash"), F.concat(*parts).alias("candidates"))


def value_owners(candidates: DataFrame) -> DataFrame:
    """For each value's hash: its distinct documents and owners in the whole corpus."""
    values = candidates.select("row", "owner", F.explode(F.array_distinct("candidates.value")).alias("value"))
    per_owner = values.groupBy("value", "owner").agg(F.count("*").alias("documents"))
    return per_owner.groupBy("value").agg(F.sum("documents").alias("n_documents"), F.count("*").alias("n_owners"))


def classify_candidates(candidates: DataFrame, max_owners: int = MAX_OWNERS, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """One row per candidate with ``live``: whether few enough owners and documents have its value."""
    rows = candidates.select("row", F.explode("candidates").alias("candidate")).withColumn("value", F.col("candidate.value"))
    live = (F.col("n_owners") <= max_owners) & (F.col("n_documents") <= max_documents)
    return rows.join(value_owners(candidates), "value").select("row", "candidate", "n_documents", "n_owners", live.alias("live"))


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: base candidates by kind, their digest, and all reported spans.

    Base kinds are always reported; the other formats only where they look live.
    """
    found = stage(find_candidates(documents), "secret-candidates")
    reported = classify_candidates(found).groupBy("row").agg(
        F.collect_list(F.when(F.col("live") & (F.col("candidate.kind") >= len(BASE_KINDS)), F.col("candidate"))).alias("more"),
        F.count_if("live").alias("n_live"), F.count_if(~F.col("live")).alias("n_copied"),
    )
    base = F.filter("candidates", lambda x: x["kind"] < len(BASE_KINDS))
    return found.join(reported, "row", "left").select(
        "doc_id", *(_count(rank).alias(f"n_{kind[0]}") for rank, kind in enumerate(BASE_KINDS)),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.concat(base, F.coalesce("more", F.slice("candidates", 1, 0)))).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
    )


def mask_live_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", mask: str = MASK) -> DataFrame:
    """The documents with every live-looking secret replaced by ``mask``.

    Copied examples stay. All columns are kept, and ``n_chars`` follows the
    text where there is such a column.
    """
    found = stage(find_candidates(documents, id_column, text_column), "secret-candidates")
    keys = found.select("row", F.col(id_column).alias("_id"), F.col("text_hash").alias("_text_hash"))
    live = classify_candidates(found).where("live").join(keys, "row")
    places = live.groupBy("_id", "_text_hash").agg(F.collect_set(F.struct((F.col("candidate.end") - F.col("candidate.length")).alias("start"), "candidate.length")).alias("_places"))
    same_text = documents[id_column].eqNullSafe(places["_id"]) & (F.xxhash64(F.coalesce(documents[text_column], F.lit(""))) == places["_text_hash"])
    joined = documents.join(places.hint("shuffle_hash"), same_text, "left")
    values = F.array_distinct(F.transform("_places", lambda x: F.substring(F.col(text_column), x["start"] + 1, x["length"])))
    longest_first = F.array_sort(values, lambda a, b: F.length(b) - F.length(a))
    clean = F.when(F.col("_places").isNull(), F.col(text_column)).otherwise(
        F.aggregate(longest_first, F.col(text_column), lambda text, secret: F.replace(text, secret, F.lit(mask))))
    changed = {text_column: clean} | ({"n_chars": F.length(clean).cast(documents.schema["n_chars"].dataType)} if "n_chars" in documents.columns else {})
    return joined.select(*(changed.get(c, F.col(f"`{c}`")).alias(c) for c in documents.columns))

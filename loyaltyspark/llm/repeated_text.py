"""Remove long passages that also occur earlier in the corpus, byte for byte.

A byte is removed when some string of ``LENGTH`` bytes around it also starts
earlier: in a document with a smaller identifier, or further up in the same
one. Strings never cross from one document into the next.

The operator sorts suffixes, but not one for every byte. In each string of
``LENGTH`` bytes, the ``TOKEN`` bytes with the smallest hash mark an anchor.
Equal strings have their anchor at the same place, so suffixes are only needed
from anchors on: one for about 35 bytes. All strings with one anchor make up a
*run*, a piece of text that is compared as a whole.

1. Sampled splitters deal the suffixes out to buckets by their leading tokens.
   A passage found in many documents is split over several buckets.
2. Each bucket is sorted token by token (multikey quicksort). A run that equals
   an earlier one is repeated text. At a bucket's edge, the earliest run of the
   buckets before it stands in for them.
3. Runs that have their anchor in common but differ around it, as at the ends
   of a repeated passage, are compared string by string: those of one anchor
   within a task, or by aggregation where there are very many.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyaltyspark.llm.staging import number_rows, stage
from loyaltyspark.llm.words import mix, text_blocks

LENGTH = 100
TOKEN = 32
#: Texts are hashed in pieces of at most this many bytes.
PIECE_BYTES = 1 << 22
#: Documents sampled for each bucket to place the splitters.
SAMPLED_DOCUMENTS = 40
#: An anchor with more different runs than this isn't left to one task.
MANY_RUNS = 20_000

_STEP = 0x9E3779B97F4A7C15
_RUN = "key bigint, context bigint, id bigint, start int, strings int"


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 32 and of the 64 bytes from each position on."""
    width, values, step = 1, data.astype(np.uint64) + np.uint64(1), _STEP
    while width < TOKEN:
        values = values[:-width] * np.uint64(step) + values[width:]
        width, step = 2 * width, step * step & 0xFFFFFFFFFFFFFFFF
    return values, values[:-width] * np.uint64(step) + values[width:]


def _runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """(key, context, start, strings) for each run in a block of texts."""
    if len(data) < LENGTH:
        return tuple(np.empty(0, dtype=np.int64) for _ in range(4))
    token, double = _hashes(data)
    # The leftmost smallest hash: its high bits, then the position.
    smallest = (mix(token) & ~np.uint64(0xFFFFFF)) | np.arange(len(token), dtype=np.uint64)
    width, choices = 1, LENGTH - TOKEN + 1
    while 2 * width <= choices:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    smallest = np.minimum(smallest[: len(smallest) - (choices - width)], smallest[choices - width :])
    anchor = (smallest & np.uint64(0xFFFFFF)).astype(np.int64)
    crossing = np.zeros(len(anchor) + 1, dtype=np.int32)
    inner = bounds[1:-1]
    np.add.at(crossing, np.clip(inner - LENGTH + 1, 0, len(anchor)), 1)
    np.add.at(crossing, np.clip(inner, 0, len(anchor)), -1)
    whole = np.cumsum(crossing[:-1]) == 0
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])])
    new[inner[inner < len(new)]] = True
    start = np.flatnonzero(new)
    strings = np.diff(np.append(start, len(anchor)))
    start, strings = start[whole[start]], strings[whole[start]]
    last = strings + LENGTH - 1 - 2 * TOKEN
    context = double[start] + mix(double[start + last // 2] + mix(double[start + last] + strings.astype(np.uint64)))
    return mix(token[anchor[start]] + np.uint64(1)).view(np.int64), mix(context).view(np.int64), start, strings


def _pieces(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, bounds, row of each text, offset in it) in pieces; long texts overlap by a string."""
    for row, data, bounds in text_blocks(column, 1 << 18):
        if len(data) <= PIECE_BYTES:
            yield data, bounds, np.arange(row, row + len(bounds) - 1), np.zeros(len(bounds) - 1, dtype=np.int64)
        else:
            for at in range(0, len(data) - LENGTH + 1, PIECE_BYTES):
                piece = data[at : at + PIECE_BYTES + LENGTH - 1]
                yield piece, np.array([0, len(piece)]), np.array([row]), np.array([at])


def find_runs(texts: DataFrame) -> DataFrame:
    """The runs of all texts (id, text): leading token, whole run, place."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for data, bounds, rows, offsets in _pieces(batch.column(1)):
                key, context, start, strings = _runs(data, bounds)
                text = np.searchsorted(bounds, start, side="right") - 1
                place = start - bounds[text] + offsets[text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(context), pa.array(ids[rows[text]].astype(np.int64)), pa.array(place.astype(np.int32)), pa.array(strings.astype(np.int32))],
                    names=["key", "context", "id", "start", "strings"])

    return texts.mapInArrow(scan, _RUN)


def multikey_order(columns: list[np.ndarray]) -> np.ndarray:
    """The order of rows by several columns: sort by one, then sort only its ties by the next."""
    order = np.argsort(columns[0], kind="stable")
    tied = np.ones(len(order), dtype=bool)
    group = np.zeros(len(order), dtype=np.int64)
    for done, column in zip(columns, columns[1:], strict=False):
        values = done[order]
        group = np.cumsum(np.concatenate([[0], (values[1:] != values[:-1]) | (group[1:] != group[:-1])]))[: len(order)]
        same = group[1:] == group[:-1]
        tied = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        at = np.flatnonzero(tied)
        order[at] = order[at][np.lexsort((column[order[at]], group[at]))]
    return order


class Splitters:
    """Boundaries of the buckets: runs at even distances in a sorted sample."""

    def __init__(self, key: np.ndarray, context: np.ndarray, ids: np.ndarray, buckets: int):
        order = multikey_order([key, context, ids])
        at = order[(np.arange(1, buckets) * len(order)) // buckets] if len(order) else order
        self.key, self.context, self.id = key[at], context[at], ids[at]

    def place(self, key: np.ndarray, context: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each run's bucket, and the last bucket that holds equal runs."""
        bucket = np.searchsorted(self.key, key, side="left")
        last = bucket.copy()
        for k in np.flatnonzero(np.isin(key, self.key)).tolist():
            while last[k] < len(self.key) and (self.key[last[k]], self.context[last[k]]) <= (key[k], context[k]):
                bucket[k] += (self.key[last[k]], self.context[last[k]], self.id[last[k]]) <= (key[k], context[k], ids[k])
                last[k] += 1
        return bucket, last


def compare_runs(runs: DataFrame, splitters: Splitters) -> DataFrame:
    """Runs (key, id, start, strings, whole) that may hold repeated text.

    ``whole`` marks a run that equals an earlier one. The others share their
    anchor with a different run, so single strings of theirs may be repeated.
    """
    shared = runs.sparkSession.sparkContext.broadcast((splitters.key, splitters.context, splitters.id))

    def bounds() -> Splitters:
        found = Splitters.__new__(Splitters)
        found.key, found.context, found.id = shared.value
        return found

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = bounds()
        for batch in batches:
            key, context, ids, start, _ = (c.to_numpy() for c in batch.columns)
            bucket, last = split.place(key, context, ids)
            yield pa.RecordBatch.from_arrays([pa.array(bucket.astype(np.int32)), *batch.columns], names=["bucket", *batch.schema.names])
            # The earliest of equal runs also goes to the later buckets that hold some of them.
            spread = np.flatnonzero(last > bucket)
            if len(spread):
                order = spread[np.lexsort((start[spread], ids[spread], context[spread], key[spread]))]
                first = order[np.concatenate([[True], (np.diff(key[order]) != 0) | (np.diff(context[order]) != 0)])]
                copies = np.repeat(first, (last - bucket)[first])
                to = np.concatenate([np.arange(bucket[k] + 1, last[k] + 1) for k in first.tolist()])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to.astype(np.int32)), *(c.take(pa.array(copies)) for c in batch.columns[:4]), pa.array(np.zeros(len(copies), dtype=np.int32))],
                    names=["bucket", *batch.schema.names])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, parts = bounds(), list(batches)
        if not sum(b.num_rows for b in parts):
            return
        _, key, context, ids, start, strings = (np.concatenate([b.column(k).to_numpy() for b in parts]) for k in range(6))
        # Most runs begin like no other one; only the rest is put in order.
        values, inverse, counts = np.unique(key, return_inverse=True, return_counts=True)
        alike = np.flatnonzero((counts[inverse] > 1) | np.isin(key, split.key))
        key, context, ids, start, strings = (x[alike] for x in (key, context, ids, start, strings))
        order = multikey_order([key, context, ids, start])
        key, context, ids, start, strings = (x[order] for x in (key, context, ids, start, strings))
        same_key = key[1:] == key[:-1]
        same = np.concatenate([[False], same_key & (context[1:] == context[:-1])])[: len(key)]
        groups = np.cumsum(np.concatenate([[0], ~same_key]))[: len(key)]
        different = np.bincount(groups, weights=~same)[groups] if len(key) else np.zeros(0)
        found = (strings > 0) & (same | (different > 1) | np.isin(key, split.key))
        yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (key, ids, start, strings, same)], names=["key", "id", "start", "strings", "whole"])

    buckets = len(splitters.key) + 1
    dealt = runs.mapInArrow(deal, f"bucket int, {_RUN}").repartitionById(buckets, F.col("bucket"))
    return dealt.mapInArrow(compare, "key bigint, id bigint, start int, strings int, whole boolean")


def run_texts(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """The runs (key, id, start) with their text, ``context``."""
    places = runs.groupBy("id").agg(F.collect_list(F.struct("key", "start", "strings")).alias("runs"))
    rows = texts.join(places.hint("shuffle_hash"), "id").select("id", "text", "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for identifier, text, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                data = text.as_py().encode()
                out += [(r["key"], identifier, r["start"], data[r["start"] : r["start"] + r["strings"] + LENGTH - 1]) for r in found]
            columns = zip(*out, strict=True) if out else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary()), strict=True)], names=["key", "id", "start", "context"])

    return rows.mapInArrow(cut, "key bigint, id bigint, start int, context binary")


def _all_strings(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """(hash, hash, id, start) of every string in rows of (key, id, start, context)."""
    context = batch.column(3).cast(pa.large_binary())
    _, offsets, data = context.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[context.offset : context.offset + len(context) + 1]
    token, double = _hashes(np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]])
    counts = np.diff(bounds) - LENGTH + 1
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at, end = np.repeat(bounds[:-1] - bounds[0], counts) + within, LENGTH - TOKEN
    one = mix(double[at] + mix(double[at + end - TOKEN]))
    two = mix(mix(mix(token[at] ^ np.uint64(_STEP)) + token[at + end // 2]) + token[at + end])
    ids, start = (np.repeat(batch.column(k).to_numpy(), counts) for k in (1, 2))
    return one.view(np.int64), two.view(np.int64), ids, (start + within).astype(np.int32)


def _join_strings(ids: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Single strings as runs (id, start, strings) of neighbouring ones."""
    order = multikey_order([ids, start])
    ids, start = ids[order], start[order]
    new = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (start[1:] != start[:-1] + 1)])[: len(ids)])
    strings = np.diff(np.append(new, len(ids))).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[new], start[new], strings)], names=["id", "start", "strings"])


def compare_strings(contexts: DataFrame) -> DataFrame:
    """Runs (id, start, strings) that equal earlier text, found with all runs of an anchor in one task."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_all_strings(batch) for batch in batches if batch.num_rows]
        if parts:
            columns = [np.concatenate(x) for x in zip(*parts, strict=True)]
            order = multikey_order(columns)
            one, two, ids, start = (x[order] for x in columns)
            again = np.concatenate([[False], (one[1:] == one[:-1]) & (two[1:] == two[:-1])])
            yield _join_strings(ids[again], start[again])

    tasks = 4 * int(contexts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return contexts.repartition(tasks, "key").mapInArrow(compare, "id bigint, start int, strings int")


def compare_many_strings(contexts: DataFrame) -> DataFrame:
    """Like ``compare_strings``, by aggregation: no task holds all runs of an anchor."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _all_strings(batch)], names=["one", "two", "id", "start"])

    strings = contexts.mapInArrow(split, "one bigint, two bigint, id bigint, start int")
    firsts = strings.groupBy("one", "two").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return strings.join(firsts, ["one", "two"]).where(F.struct("id", "start") != F.col("first")).select("id", "start", F.lit(1).alias("strings"))


def find_repeats(texts: DataFrame) -> DataFrame:
    """(id, spans): the byte spans of texts (id, text) that also occur earlier; they may overlap."""
    spark = texts.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, SAMPLED_DOCUMENTS * buckets / max(1, texts.count()))
    sample = find_runs(texts.sample(share, seed=1)).select("key", "context", "id").toArrow()
    splitters = Splitters(*(sample[c].to_numpy() for c in ("key", "context", "id")), buckets)
    found = stage(compare_runs(find_runs(texts), splitters), "repeated-runs")
    apart = found.where("NOT whole")
    crowded = apart.groupBy("key").count().where(F.col("count") > MANY_RUNS).select("key")
    if crowded.isEmpty():
        single = compare_strings(run_texts(texts, apart))
    else:
        single = compare_strings(run_texts(texts, apart.join(crowded, "key", "left_anti")))
        single = single.union(compare_many_strings(run_texts(texts, apart.join(crowded, "key", "left_semi"))))
    repeats = found.where("whole").select("id", "start", "strings").union(single)
    span = F.struct("start", (F.col("start") + F.col("strings") + LENGTH - 1).alias("end"))
    return repeats.groupBy("id").agg(F.collect_list(span).alias("spans"))


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", with_text: bool = False) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256) per document, and the text left if asked for.

    A null text counts as an empty one. Rows that share an identifier, or lack
    one, are separate documents, those without one the earliest. Where a cut falls inside a character, its remaining bytes count, and
    the text left shows a replacement mark.
    """
    # The same rows are read for all steps, so that Spark shuffles the texts by identifier only once.
    texts = number_rows(documents.select(F.col(id_column).cast("bigint").alias("own"), F.col(text_column).alias("text")), "own", "id")
    usable = texts.where("text IS NOT NULL")
    joined = usable.join(find_repeats(usable.select("id", "text")).hint("shuffle_hash"), "id", "left").select("own", "text", "spans")
    rows = joined.union(texts.where("text IS NULL").select("own", "text", F.lit(None).cast(joined.schema["spans"].dataType)))
    names = [id_column, "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept_text"] * with_text

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                data, kept, at, removed = (text.as_py() or "").encode(), [], 0, 0
                merged: list[list[int]] = []
                for start, end in sorted((x["start"], x["end"]) for x in found.as_py() or []):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(end, merged[-1][1])
                    else:
                        merged.append([start, end])
                for start, end in merged:
                    kept.append(data[at:start])
                    at, removed = end, removed + end - start
                left = b"".join([*kept, data[at:]])
                out.append((len(data), removed, len(merged), hashlib.sha256(left).hexdigest(), left.decode(errors="replace")))
            columns = zip(*out, strict=True) if out else [()] * 5
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays[: len(names) - 1]], names=names)

    return rows.mapInArrow(cut, f"`{id_column}` bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string" + ", kept_text string" * with_text)

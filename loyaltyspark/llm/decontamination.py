"""Find and remove documents that quote benchmark items word for word.

Each block of documents is one shard with its own suffix array: the positions
from which enough known words follow, sorted by their leading words. Every
suffix of every benchmark item is binary-searched in it, which gives all
verbatim matches, their places and the longest one.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
case. A match is ``window`` consecutive words of one item; an item with fewer
words matches as a whole, and one without words never does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyaltyspark.llm.staging import number_rows
from loyaltyspark.llm.words import ALPHANUMERIC, find_words, text_blocks

WINDOW = 10
#: Benchmark items are broadcast in blocks of at most this many bytes of text.
ITEM_BLOCK_BYTES = 64 << 20

_MATCHES = "{id} {type}, n_words bigint, spans array<struct<start:int,end:int>>, items array<string>, longest int"


@dataclass
class TestSuffixes:
    """The suffixes of the benchmark items of one block, ready to be searched for."""

    vocabulary: np.ndarray  # sorted fingerprints of the items' words
    bits: int  # bits for each word in a search key
    packed: int  # how many leading words a search key holds
    low: np.ndarray  # smallest and largest key that each suffix can match
    high: np.ndarray
    words: np.ndarray  # the items' words as places in the vocabulary, from 1; 0 follows each item
    begins: np.ndarray  # each suffix's first word, and how many words must match
    needed: np.ndarray
    items: np.ndarray  # each suffix's item
    ids: list  # identifiers of the items

    @property
    def shortest(self) -> int:
        return int(self.needed.min(initial=WINDOW))


def _pack(words: np.ndarray, packed: int, bits: int) -> np.ndarray:
    """Leading words of every suffix in one integer, ordered like the suffixes."""
    padded = np.concatenate([words, np.zeros(packed, dtype=np.int64)])
    keys = np.zeros(len(words), dtype=np.int64)
    for k in range(packed):
        keys = (keys << bits) | padded[k : k + len(words)]
    return keys


def index_items(ids: list, texts: list, window: int = WINDOW) -> TestSuffixes:
    """Build the searchable suffixes of benchmark items; nulls and empty texts have none."""
    hashes, starts = [], [0]
    for _, data, bounds in text_blocks(pa.array(texts, pa.large_string())):
        found = find_words(data, bounds, ALPHANUMERIC)
        for a, b in zip(found.offsets, found.offsets[1:], strict=False):
            hashes += [found.hashes[a:b], np.zeros(1, dtype=np.uint64)]
            starts.append(starts[-1] + b - a + 1)
    flat = np.concatenate(hashes) if hashes else np.empty(0, dtype=np.uint64)
    ends = np.zeros(len(flat), dtype=bool)
    ends[np.array(starts[1:], dtype=np.int64) - 1] = True
    vocabulary = np.unique(flat[~ends])
    words = np.where(ends, 0, np.searchsorted(vocabulary, flat) + 1).astype(np.int64)
    begins, needed, owner = [], [], []
    for item, (a, b) in enumerate(zip(starts, starts[1:], strict=False)):
        n = b - a - 1
        if n:
            begins.append(np.arange(a, a + max(1, n - window + 1)))
            needed.append(np.full(len(begins[-1]), min(n, window)))
            owner.append(np.full(len(begins[-1]), item))
    begins, needed, owner = (np.concatenate(x) if x else np.empty(0, dtype=np.int64) for x in (begins, needed, owner))
    bits = max(1, int(len(vocabulary) + 1).bit_length())
    packed = max(1, min(window, 62 // bits))
    free = bits * np.maximum(0, packed - needed)
    low = (_pack(words, packed, bits)[begins] >> free) << free if len(begins) else begins
    return TestSuffixes(vocabulary, bits, packed, low, low | ((1 << free) - 1), words, begins, needed, owner, ids)


def match_shard(hashes: np.ndarray, offsets: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """All matches in a shard of texts: (test suffix, position of its first word)."""
    nothing = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    if not len(hashes) or not len(tests.begins):
        return nothing
    place = np.searchsorted(tests.vocabulary, hashes)
    place[place == len(tests.vocabulary)] = 0
    known = np.where(tests.vocabulary[place] == hashes, place + 1, 0)
    # How many known words follow from each place, up to the end of its text.
    stops = np.union1d(np.flatnonzero(known == 0), offsets[1:])
    at = np.arange(len(known))
    run = np.where(known > 0, stops[np.searchsorted(stops, at, side="right").clip(max=len(stops) - 1)] - at, 0)
    suffixes = np.flatnonzero(run >= tests.shortest)
    if not len(suffixes):
        return nothing
    last = len(known) - 1
    keys = np.zeros(len(suffixes), dtype=np.int64)
    for k in range(tests.packed):
        keys = (keys << tests.bits) | np.where(run[suffixes] > k, known[np.minimum(suffixes + k, last)], 0)
    order = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[order], keys[order]
    left = np.searchsorted(keys, tests.low, side="left")
    right = np.searchsorted(keys, tests.high, side="right")
    counts = right - left
    test = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(test)) - np.repeat(np.cumsum(counts) - counts, counts)
    position = suffixes[np.repeat(left, counts) + within]
    fits = run[position] >= tests.needed[test]
    test, position = test[fits], position[fits]
    for k in range(tests.packed, int(tests.needed.max())):
        same = (k >= tests.needed[test]) | (tests.words[np.minimum(tests.begins[test] + k, len(tests.words) - 1)] == known[np.minimum(position + k, last)])
        test, position = test[same], position[same]
    return test, position


def _matches(column: pa.Array, tests: TestSuffixes) -> Iterator[tuple[int, list, list, list, int]]:
    """For each text: word count, merged spans of matched words, matched items, longest match."""
    for _, data, bounds in text_blocks(column):
        found = find_words(data, bounds, ALPHANUMERIC)
        test, position = match_shard(found.hashes, found.offsets, tests)
        texts = np.searchsorted(found.offsets, position, side="right") - 1
        order = np.lexsort((position, texts))
        test, position, texts = test[order], position[order], texts[order]
        cuts = np.searchsorted(texts, np.arange(len(bounds)))
        for i, n_words in enumerate(np.diff(found.offsets).tolist()):
            a, b = cuts[i], cuts[i + 1]
            if a == b:
                yield n_words, [], [], 0
                continue
            spans: list[list[int]] = []
            for start, length in zip((position[a:b] - found.offsets[i]).tolist(), tests.needed[test[a:b]].tolist(), strict=True):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], start + length)
                else:
                    spans.append([start, start + length])
            # Neighbouring matches on one diagonal of an item are one longer match.
            items, needed = tests.items[test[a:b]], tests.needed[test[a:b]]
            diagonal = position[a:b] - tests.begins[test[a:b]]
            line = np.lexsort((position[a:b], diagonal, items))
            new = (np.diff(items[line]) != 0) | (np.diff(diagonal[line]) != 0) | (np.diff(position[a:b][line]) != 1)
            breaks = np.flatnonzero(np.concatenate([[True], new]))
            longest = int((np.diff(np.append(breaks, b - a)) - 1 + needed[line][breaks]).max())
            yield n_words, spans, sorted({tests.ids[k] for k in items.tolist()} - {None}), longest


def _item_blocks(benchmark: DataFrame, id_column: str, text_column: str, block_bytes: int) -> Iterator[TestSuffixes]:
    """Read the benchmark block by block, so that no more than one block is held at a time."""
    ids, texts, size = [], [], 0
    for item, text in benchmark.select(F.col(id_column).cast("string"), text_column).where(F.col(text_column).isNotNull()).toLocalIterator():
        if texts and size + len(text) > block_bytes:
            yield index_items(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(item)
        texts.append(text)
        size += len(text)
    yield index_items(ids, texts)


def find_benchmark_text(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """One row per document: words, matched word spans, matched items, longest match.

    A null or empty text has no words and no match. Repeated documents are
    each reported. Items without an identifier count as matches but aren't
    listed. Columns beside the named ones are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column), F.col(text_column))
    schema = _MATCHES.format(id=f"`{id_column}`", type=texts.schema[id_column].dataType.simpleString())
    blocks = [spark.sparkContext.broadcast(vars(tests)) for tests in _item_blocks(benchmark, item_column, item_text_column, block_bytes)]
    if len(blocks) > 1:
        # Each row's results are put together again by a number of its own.
        numbered = number_rows(texts, id_column, "_row")
        texts, schema = numbered.select("_row", text_column), _MATCHES.format(id="_row", type="bigint")
    parts = []
    for shared in blocks:

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_words, spans, items, longest = zip(*_matches(batch.column(1), TestSuffixes(**shared.value)), strict=True) if batch.num_rows else ((),) * 4
                pairs = [[{"start": a, "end": b} for a, b in x] for x in spans]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array(n_words, pa.int64()),
                    pa.array(pairs, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    pa.array(items, pa.list_(pa.string())), pa.array(longest, pa.int32()),
                ], names=[batch.schema.names[0], "n_words", "spans", "items", "longest"])

        parts.append(texts.mapInArrow(scan, schema))
    if len(parts) == 1:
        return parts[0]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    merged = together.groupBy("_row").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"), F.max("longest").alias("longest"),
    )
    return numbered.select("_row", id_column).join(merged, "_row").drop("_row")


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: how many words any benchmark item covers, and a digest of the items."""
    found = find_benchmark_text(documents, benchmark)
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("bigint").alias("total"), F.lit(0).alias("reach")),
        lambda acc, x: F.struct(
            (acc["total"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], acc["reach"]))).alias("total"),
            F.greatest(acc["reach"], x["end"]).alias("reach"),
        ), lambda acc: acc["total"],
    )
    names = F.array_join(F.array_sort("items"), ",")
    return found.select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"), "longest",
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents, all columns kept, in which no benchmark item occurs.

    Rows are filtered where they are read; nothing is shuffled or joined.
    """
    spark, names = documents.sparkSession, documents.columns
    at = names.index(text_column)
    for tests in _item_blocks(benchmark, "item_id", "text", ITEM_BLOCK_BYTES):
        shared = spark.sparkContext.broadcast(vars(tests))

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = [not spans for _, spans, _, _ in _matches(batch.column(at), TestSuffixes(**shared.value))]
                yield batch.filter(pa.array(clean, pa.bool_()))

        documents = documents.mapInArrow(keep, documents.schema)
    return documents

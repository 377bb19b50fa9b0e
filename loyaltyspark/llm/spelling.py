"""Group spelling variants: frequent words and the rare words one letter away from them.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. All words are spelled into a trie, and backwards into a second one.
A node's number is computed from its parent's number and its letter, so equal
beginnings get equal numbers in every task. Every gap in a word then has a pair
of integers: the node before it and the backward node after it. Two words that
share the pair around a skipped letter differ in that letter; a word whose pair
between two letters equals another's pair around a skipped letter lacks that
letter. So an equality join of integer pairs finds all near words, and no two
words are compared. The words at one pair differ in a single letter, so there
are never more of them than the alphabet has letters, plus one.

A null or empty text has no words. Words and texts may have any length. Repeated
rows count as often as they occur. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyaltyspark.llm.staging import stage
from loyaltyspark.llm.words import mix

#: A letter, as UTF-8: a-z (texts are lowered first) or U+00C0 to U+00FF.
LETTER = rb"(?:[a-z]|\xc3[\x80-\xbf])"
#: A task passes on its counts when it holds so many different words.
HELD_WORDS = 200_000
FORWARD, BACKWARD = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
#: How a word stands at a pair of nodes: whole, without one letter, or the same
#: again for a letter that repeats the one before it. Skipping either of two
#: equal letters gives the same word, so only the first counts as left out.
WHOLE, SKIPPED, SKIPPED_AGAIN = 0, 1, 2


def _count_runs(min_letters: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    run = re.compile(LETTER + b"{%d,}" % min_letters)

    def packed(counts: Counter) -> pa.RecordBatch:
        words = pa.array(counts.keys(), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(run.findall((text.as_py() or b"").lower()))
                if len(counts) >= HELD_WORDS:
                    yield packed(counts)
                    counts.clear()
        yield packed(counts)

    return count


def word_counts(documents: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): letter runs of the texts, with A-Z in lower case, and how often they occur."""
    runs = documents.select(F.col("text").cast("binary").alias("text")).mapInArrow(_count_runs(min_letters), "word string, n bigint")
    return runs.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _trie_nodes(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, root: np.uint64) -> np.ndarray:
    """Numbers of the nodes that each word passes, its root first, one word after another.

    ``letters`` holds the words' code points; word i has nodes at
    ``starts[i] + i`` to ``starts[i] + i + lengths[i]``.
    """
    nodes = np.empty(len(letters) + len(starts), dtype=np.uint64)
    first = starts + np.arange(len(starts))
    nodes[first] = root
    going = np.argsort(-lengths, kind="stable")
    for depth in range(int(lengths.max(initial=0))):
        going = going[: np.searchsorted(-lengths[going], -depth)]
        parent = nodes[first[going] + depth]
        nodes[first[going] + depth + 1] = mix(parent * np.uint64(3) + letters[starts[going] + depth].astype(np.uint64) + np.uint64(1))
    return nodes


def _node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(before, after, number, kind): the pairs of nodes around every gap and every letter."""
    for batch in batches:
        words = batch.column("word").to_pylist()
        numbers = batch.column("number").to_numpy()
        letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        lengths = np.array([len(word) for word in words], dtype=np.int64)
        starts = np.cumsum(lengths) - lengths
        forward = _trie_nodes(letters, starts, lengths, FORWARD)
        # Reversing all letters at once reverses each word, and the order of the words.
        backward = _trie_nodes(letters[::-1], (len(letters) - starts - lengths)[::-1], lengths[::-1], BACKWARD)[::-1]
        of_letter = np.repeat(np.arange(len(words)), lengths)
        at = np.arange(len(letters)) + of_letter
        again = np.zeros(len(letters), dtype=bool)
        again[1:] = (letters[1:] == letters[:-1]) & (of_letter[1:] == of_letter[:-1])
        of_gap = np.repeat(np.arange(len(words)), lengths + 1)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([forward, forward[at]]).view(np.int64)),
                pa.array(np.concatenate([backward, backward[at + 1]]).view(np.int64)),
                pa.array(numbers[np.concatenate([of_gap, of_letter])]),
                pa.array(np.concatenate([np.full(len(of_gap), WHOLE), np.where(again, SKIPPED_AGAIN, SKIPPED)]).astype(np.int8)),
            ],
            ["before", "after", "number", "kind"],
        )


def near_words(words: DataFrame) -> DataFrame:
    """(number, n_near, nearest) for each word of (number, word) that has near words.

    ``nearest`` is the smallest number among the near words.
    """
    pairs = words.select("number", "word").mapInArrow(_node_pairs, "before bigint, after bigint, number bigint, kind tinyint")
    met = pairs.groupBy("before", "after").agg(F.sort_array(F.collect_list(F.struct("number", "kind"))).alias("met")).where(F.size("met") > 1)
    one = met.select(F.explode("met").alias("one"), "met").where("size(met) > 1")
    kind = F.col("one.kind")
    linked = F.filter(
        "met",
        lambda x: (x["number"] != F.col("one.number")) & ~((F.least(x["kind"], kind) == WHOLE) & (F.greatest(x["kind"], kind) == SKIPPED_AGAIN)),
    )
    found = one.select("one.number", linked.alias("near")).where(F.size("near") > 0)
    found = found.select("number", F.size("near").alias("n"), F.get("near", F.lit(0))["number"].alias("nearest"))
    return found.groupBy("number").agg(F.sum("n").alias("n_near"), F.min("nearest").alias("nearest"))


def _roots(forms: DataFrame) -> DataFrame:
    """(number, root): where each word of (number, form) ends up, following forms to the last.

    Every round doubles the steps taken, so the few rounds are the logarithm of the longest chain.
    """
    at = forms.select("number", F.col("form").alias("root"))
    while True:
        ahead = at.select(F.col("number").alias("root"), F.col("root").alias("further"))
        joined = stage(at.join(ahead, "root", "left").select("number", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        at = joined.select("number", "root")
        if joined.where("moved").isEmpty():
            return at


def spelling_variants(documents: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row per word with at least ``min_letters`` letters and ``min_count`` occurrences.

    ``form`` is the most frequent near word (the first in code-point order among
    equals) if it is at least ``ratio`` times as frequent, else null; ``root`` is
    the last word reached by following forms. Also n, n_near (how many near
    words) and form_n (how frequent the form is).
    """
    counts = stage(word_counts(documents, min_letters, min_count), "word-counts")
    # Numbers follow frequency, so the smallest of several numbers is the form to prefer.
    words = stage(counts.orderBy(F.desc("n"), "word").withColumn("number", F.monotonically_increasing_id()), "words")
    near = words.join(near_words(words), "number", "left")
    forms = words.select(F.col("number").alias("nearest"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = near.join(forms, "nearest", "left").withColumn("has_form", F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False)))
    near = stage(near, "near-words")
    roots = _roots(near.where("has_form").select("number", F.col("nearest").alias("form")))
    names = words.select(F.col("number").alias("root"), F.col("word").alias("root_word"))
    return near.join(roots.join(names, "root").select("number", "root_word"), "number", "left").select(
        "word",
        F.when(F.col("has_form"), F.col("form")).alias("form"),
        F.coalesce("root_word", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(F.col("has_form"), F.col("form_n")).alias("form_n"),
    )

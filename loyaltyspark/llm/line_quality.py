"""Line-first cleaning: drop bad lines, then reject documents that lose too much text.

Each line is judged on its own by the rules of ``LINE_RULES``. What is left is
the clean text; a document is rejected when the dropped lines held more than
``MAX_LOST`` of its characters, when it has fewer than ``MIN_WORDS`` words, or
when more than ``MAX_REPEATED`` percent of its words stand in 5-word windows
that occur more than once in it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyaltyspark.llm.words import PLAIN, find_words, mix, per_text, text_blocks, windows

MIN_WORDS = 10
MAX_REPEATED = 20
MAX_LOST = 0.3
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"
LONG_LINE = 12
#: A stock phrase in a longer line is part of what the text tells.
STOCK_LINE = 15

_BOILERPLATE = re.compile(
    r"all rights reserved|privacy policy|terms of (use|service)|cookie (policy|settings|notice)|(uses?|accept|all|our) cookies|subscribe to|sign (in|up)\b|log ?in\b|"
    r"click here|read more|share (this|on)|powered by|enable javascript|skip to (main )?content|©", re.IGNORECASE
)
_SYMBOL = re.compile(f"[{re.escape(SYMBOLS)}]")
# Marks that end or divide sentences: Latin, Greek, Chinese and Japanese, Arabic, Urdu, Hindi, Armenian, Ethiopic, Burmese, Khmer, Tibetan.
_SENTENCE = re.compile("[.!?…:;·。．｡！？：；؟؛۔।॥։።၊။។།]")
_BLANK = " \t\n\r\v\f"


def is_navigation(line: str, words: list[str]) -> bool:
    """A bar of short entries: at least three dividers, one for every three words or more."""
    dividers = sum(w in ("|", "»", ">", "/", "•", "·", "::") for w in words)
    return dividers >= 3 and 3 * dividers >= len(words) - dividers


def is_boilerplate(line: str, words: list[str]) -> bool:
    """A short line that carries a stock phrase of web pages."""
    return len(words) <= STOCK_LINE and _BOILERPLATE.search(line) is not None


def is_symbols(line: str, words: list[str]) -> bool:
    """A line with more than one symbol for every three words, and at least three."""
    return (n := len(_SYMBOL.findall(line))) >= 3 and 3 * n > len(words)


def is_shouting(line: str, words: list[str]) -> bool:
    """A line of five words or more, most of them in capitals."""
    return len(words) >= 5 and 10 * sum(w.isupper() and len(w) > 1 for w in words) > 6 * len(words)


def lacks_punctuation(line: str, words: list[str]) -> bool:
    """A long line without any sentence mark."""
    return len(words) >= LONG_LINE and _SENTENCE.search(line) is None


def is_repetition(line: str, words: list[str]) -> bool:
    """A long line that says less than three different words out of ten."""
    return len(words) >= LONG_LINE and 10 * len(set(words)) < 3 * len(words)


LINE_RULES = (is_navigation, is_boilerplate, is_symbols, is_shouting, lacks_punctuation, is_repetition)


def clean_lines(text: str) -> tuple[list[str], int, int]:
    """(lines kept, lines dropped, characters dropped) of one text. Blank lines stay."""
    kept, dropped, lost = [], 0, 0
    for line in text.split("\n"):
        words = line.split()
        if words and any(rule(line, words) for rule in LINE_RULES):
            dropped += 1
            lost += len(line)
        else:
            kept.append(line)
    return kept, dropped, lost


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(_BLANK)]
    return len(lines) - len(set(lines))


def repeated_words(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Flags the words that stand in a window found at least twice in their text."""
    covered = np.zeros(len(hashes) + 1, dtype=np.int64)
    keys = windows(hashes, REPEAT_WINDOW)
    inside = np.flatnonzero(texts[: len(keys)] == texts[REPEAT_WINDOW - 1 :]) if len(keys) else keys.astype(np.int64)
    keys = keys[inside] ^ mix(texts[inside].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), dtype=bool)
    found[order[1:][equal]] = found[order[:-1][equal]] = True
    np.add.at(covered, inside[found], 1)
    np.add.at(covered, inside[found] + REPEAT_WINDOW, -1)
    return np.cumsum(covered[:-1]) > 0


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_dropped_lines", "chars_dropped", "n_chars")


def _measure(column: pa.Array) -> Iterator[tuple[list[np.ndarray], list[str]]]:
    """Counts and clean texts for each block of a text column."""
    symbol = np.zeros(256, dtype=bool)
    symbol[[ord(c) for c in SYMBOLS]] = True
    for row, data, bounds in text_blocks(column):
        found = find_words(data, bounds, PLAIN)
        begins_character = (data & 0xC0) != 0x80
        repeats = repeated_words(found.hashes, found.texts)
        texts = [x or "" for x in column.slice(row, len(bounds) - 1).to_pylist()]
        kept, dropped, lost = zip(*map(clean_lines, texts), strict=True)
        yield [
            np.diff(found.offsets), per_text(begins_character & (PLAIN[data] != 0), bounds), per_text(symbol[data], bounds),
            np.array([repeated_lines(x) for x in texts]), per_text(repeats, found.offsets), np.array(dropped), np.array(lost),
            per_text(begins_character, bounds),
        ], ["\n".join(x) for x in kept]


def measure_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", with_text: bool = False) -> DataFrame:
    """One row per document with its counts, and its clean text if asked for.

    A null text counts as an empty one. Repeated documents are each measured;
    columns beside the two named ones are ignored.
    """
    texts = documents.select(id_column, text_column)
    schema = f"`{id_column}` {texts.schema[0].dataType.simpleString()}, " + ", ".join(f"{c} bigint" for c in _COUNTS) + ", clean_text string" * with_text

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for counts, clean in _measure(batch.column(1)):
                columns = [batch.column(0).slice(row, len(clean)), *(pa.array(x, pa.int64()) for x in counts)]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(clean, pa.string())] * with_text, names=[id_column, *_COUNTS] + ["clean_text"] * with_text)
                row += len(clean)

    return texts.mapInArrow(scan, schema)


def judge(measured: DataFrame, min_words: int = MIN_WORDS, max_repeated: int = MAX_REPEATED, max_lost: float = MAX_LOST) -> DataFrame:
    """Add ``base_failed`` (too short or repetitive) and ``kept`` (lost little enough text too)."""
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("chars_dropped") <= max_lost * F.col("n_chars"))
    )


def quality_report(documents: DataFrame) -> DataFrame:
    """Counts and verdict for every document."""
    return judge(measure_documents(documents)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_dropped_lines", "chars_dropped"
    )

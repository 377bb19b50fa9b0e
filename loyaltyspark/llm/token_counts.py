"""Word-piece token counts by a longest-match automaton.

Greedy tokenization takes the longest piece of the vocabulary at the start of
what is left of a word. The automaton finds how many pieces that gives in one
pass over the word: it walks the vocabulary's trie, and where no longer piece
fits, a failure link leads to the state for the rest, with the number of pieces
finished on the way worked out beforehand. No piece is ever built.

The vocabulary is a ``tokenizers`` file whose pieces are byte-level and mark
the end of a word. Texts are normalized and divided into words as such files
do for lower-case vocabularies.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

WORD_END = "</w>"
VOCABULARY_FILE = "word_bpe_49k.json"
#: Words whose counts a task remembers.
KNOWN_WORDS = 300_000

_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_END = 256
_SYMBOLS = 257


def byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


def read_pieces(path: str) -> list[tuple[int, ...]]:
    """The pieces of a vocabulary file as byte values; 256 marks the end of a word."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)
    special = {token["content"] for token in vocabulary.get("added_tokens", ())}
    alphabet = byte_alphabet()
    pieces = []
    for token in vocabulary["model"]["vocab"]:
        if token not in special:
            body = token.removesuffix(WORD_END)
            pieces.append((*(alphabet[c] for c in body), *[_END] * (body != token)))
    return pieces


class Automaton:
    """Counts the pieces of a word in time linear in its length."""

    def __init__(self, pieces: Iterable[tuple[int, ...]]):
        self.step: dict[int, int] = {}
        ends = [False]
        for piece in pieces:
            state = 0
            for symbol in piece:
                key = state * _SYMBOLS + symbol
                if key not in self.step:
                    self.step[key] = len(ends)
                    ends.append(False)
                state = self.step[key]
            ends[state] = state > 0
        self.step.setdefault(_END, len(ends))
        ends += [True] * (self.step[_END] == len(ends))
        self.link, self.popped = [-1] * len(ends), [0] * len(ends)
        children: dict[int, list[tuple[int, int]]] = {}
        for key, state in self.step.items():
            children.setdefault(key // _SYMBOLS, []).append((key % _SYMBOLS, state))
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for symbol, state in children.get(parent, ()):
                queue.append(state)
                if ends[state]:
                    # The mark alone, after a piece that could go on, is no piece.
                    self.link[state], self.popped[state] = 0, int(state != self.step[_END])
                    continue
                rest, count = self.link[parent], self.popped[parent]
                while rest >= 0 and rest * _SYMBOLS + symbol not in self.step:
                    count += self.popped[rest]
                    rest = self.link[rest]
                if rest >= 0:
                    self.link[state], self.popped[state] = self.step[rest * _SYMBOLS + symbol], count

    def count(self, word: str) -> int:
        """How many pieces the word has; 0 if the vocabulary can't spell it."""
        step, link, popped = self.step, self.link, self.popped
        state = count = 0
        for symbol in (*word.encode(errors="replace"), _END):
            while (after := step.get(state * _SYMBOLS + symbol)) is None:
                count += popped[state]
                state = link[state]
                if state < 0:
                    return 0
            state = after
        while state:
            count += popped[state]
            state = link[state]
            if state < 0:
                return 0
        return count


def split_words(text: str) -> list[str]:
    return _WORD.findall(unicodedata.normalize("NFC", text).lower())


def count_tokens(documents: DataFrame, vocabulary: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, n_tokens, n_unknown) for every document, from its whole text.

    ``vocabulary`` is the path of the file, by default the one of that name in
    the folder TOKENIZER_DIR. The driver reads it and sends it to the workers.
    A word that the vocabulary can't spell counts as one unknown token. A null
    text has no words; repeated documents are each counted.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    shared = documents.sparkSession.sparkContext.broadcast(vars(Automaton(read_pieces(path))))
    rows = documents.select(id_column, text_column)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known = Automaton(()), {}
        vars(automaton).update(shared.value)
        for batch in batches:
            counts = []
            for text in batch.column(1):
                words = split_words(text.as_py() or "")
                if len(known) > KNOWN_WORDS:
                    known.clear()
                for word in set(words).difference(known):
                    known[word] = automaton.count(word)
                found = [known[word] for word in words]
                unknown = found.count(0)
                counts.append((len(words), sum(found) + unknown, unknown))
            columns = zip(*counts, strict=True) if counts else [()] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)], names=[id_column, "n_words", "n_tokens", "n_unknown"])

    return rows.mapInArrow(scan, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, n_words bigint, n_tokens bigint, n_unknown bigint")

"""Words of whole text columns as 64-bit fingerprints, computed on UTF-8 bytes with numpy.

A column's texts lie one after another in one Arrow buffer, so a block of
texts is split and hashed in a few vectorised passes, with no Python object
per word. Words never cross from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
_INVERSE = pow(_STEP, -1, 1 << 64)


def byte_table(separators: Iterable[int], fold_case: bool) -> np.ndarray:
    """For each byte, 0 when it separates words, else its (case-folded) value plus one."""
    table = np.arange(1, 257, dtype=np.uint16)
    if fold_case:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


WHITE_SPACE = (0x20, *range(0x09, 0x0E))
#: Runs of anything but white space, as written and with A-Z in lower case.
PLAIN = byte_table(WHITE_SPACE, fold_case=False)
FOLDED = byte_table(WHITE_SPACE, fold_case=True)
#: Runs of letters, digits and non-ASCII characters, with A-Z in lower case.
ALPHANUMERIC = byte_table([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)], fold_case=True)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_MULTIPLIER)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(_STEP)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to n - 1 of ``base``, modulo 2^64."""
    low = np.full(1024, base, dtype=np.uint64)
    low[0] = 1
    low = np.multiply.accumulate(low)
    high = np.full(-(-n // 1024), pow(base, 1024, 1 << 64), dtype=np.uint64)
    high[:1] = 1
    return np.multiply.outer(np.multiply.accumulate(high), low).ravel()[:n]


@dataclass
class Words:
    """All words of a block of texts, in order."""

    hashes: np.ndarray  # fingerprint of each word
    starts: np.ndarray  # first byte of each word in the block
    ends: np.ndarray  # byte after each word
    offsets: np.ndarray  # index of each text's first word, and the total

    @property
    def texts(self) -> np.ndarray:
        """The text (its place in the block) that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def find_words(data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> Words:
    """Split the texts ``data[bounds[i]:bounds[i + 1]]`` into words and hash them."""
    folded = table[data]
    inside = folded != 0
    first, last = inside.copy(), inside.copy()
    if len(data):
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = bounds[(bounds > 0) & (bounds < len(data))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, side="right")))
        size = ends[stop - 1] - base
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(folded[base : base + size] * _powers(_STEP, size), out=sums[1:])
        left, right = starts[at:stop] - base, ends[at:stop] - base
        hashes[at:stop] = (sums[right] - sums[left]) * _powers(_INVERSE, size)[left]
        at = stop
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, bounds))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A fingerprint of each run of ``size`` consecutive words; fewer words give none."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(_STEP) + hashes[k : k + n]
    return mix(out)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of whole texts of about ``block_bytes``.

    Yields the row of the first text, the bytes, and where each text begins
    (and the last one ends). A null is an empty text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + block_bytes, side="right")) - 1)
        yield row, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        row = stop


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of the flags are set within each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])

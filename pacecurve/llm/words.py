"""Words of whole Arrow batches as 64-bit hashes, computed with numpy.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased; everything else separates words.  Texts are read straight from
Arrow's UTF-8 buffer, so no Python object is made per text or word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Maps a UTF-8 byte to itself (A-Z to a-z) inside words and to 0 between them.
WORD_BYTES = np.arange(256, dtype=np.uint8)
WORD_BYTES[0x41:0x5B] += 32
WORD_BYTES[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0

# The same for tokens, which only white space separates; 0xFF, which UTF-8 never uses, stands for a zero byte.
TOKEN_BYTES = np.arange(256, dtype=np.uint8)
TOKEN_BYTES[0x41:0x5B] += 32
TOKEN_BYTES[0] = 0xFF
TOKEN_BYTES[[*range(0x09, 0x0E), 0x20]] = 0

# Odd base of the polynomial word hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[str, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``, grown as longer texts come."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (splitmix64's finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spare_name(taken: Iterable[str], name: str) -> str:
    """``name``, with underscores added until no taken column has it in any letter case."""
    low = {t.lower() for t in taken}
    while name.lower() in low:
        name += "_"
    return name


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each row's offsets; a null has no bytes."""
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if n == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    at = np.frombuffer(offsets, width)[column.offset:column.offset + n + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(batches: Iterable[pa.RecordBatch], column: str | int = "text",
           max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, or one longer row.

    ``column`` is the text's name, or its place where names may repeat.
    """
    for batch in batches:
        _, at = text_buffer(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(at, at[start] + max_bytes, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


@dataclass
class Words:
    """Hashes of all words of a batch; row i has words ``rows[i]`` to ``rows[i + 1]``."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def row_of(self) -> np.ndarray:
        """The row each word stands in."""
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def words_of(column: pa.Array, breaks: int | None = None, alphabet: np.ndarray = WORD_BYTES) -> Words:
    """All words of a string column.

    ``alphabet`` maps each byte to the one it counts as, or to 0 between words.

    ``breaks`` names a byte that also bounds rows (a line feed gives one row
    per line); rows are then the pieces between breaks, in order.
    """
    data, at = text_buffer(column)
    low = alphabet[data]
    if breaks is not None:
        at = np.union1d(at, np.flatnonzero(data == breaks) + 1)
    inside = low != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = at[(at > 0) & (at < len(data))]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(low * _power_table(_BASE, len(data)), out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _power_table(_INVERSE, len(data) + 1)[starts])
    return Words(hashes, np.searchsorted(starts, at), starts, ends, low)


def hash_of(word: str) -> int:
    """The hash :func:`words_of` gives to one word."""
    return int(words_of(pa.array([word])).hashes[0])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside a row, and each row's offsets.

    A row with fewer words, but at least one, has one shingle of all its words.
    """
    h, rows = words.hashes, words.rows
    counts = np.diff(rows)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(n)])
    first = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - rows[:-1], n)
    left = np.repeat(rows[1:], n) - first
    out = np.zeros(len(first), np.uint64)
    padded = np.concatenate([h, np.zeros(size, np.uint64)])
    for j in range(size):
        part = padded[first + j] * np.uint64((_BASE * (2 * j + 3) | 1) % (1 << 64))
        out += np.where(left > j, mix(part), np.uint64(0))
    return mix(out), offsets

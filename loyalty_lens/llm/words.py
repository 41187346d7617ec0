"""Words of Arrow text columns as NumPy arrays, without a Python loop over rows or words.

A chunk is the UTF-8 bytes of some whole texts and the offsets between them.
All functions work on the chunk's bytes at once, so their cost is a few
nanoseconds a byte and their memory follows the chunk, not the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21

#: ASCII white space: space and the controls from tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Everything in ASCII that is neither a letter nor a digit.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


@dataclass
class Chunk:
    """Whole texts of consecutive rows: ``data[offsets[i]:offsets[i + 1]]`` is row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Byte ranges of the words of a chunk, and the row each belongs to."""

    begin: np.ndarray
    end: np.ndarray
    row: np.ndarray

    def per_row(self, rows: int) -> np.ndarray:
        return np.bincount(self.row, minlength=rows)


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into chunks of about ``limit`` bytes; a longer text has a chunk of its own. Null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column), first + 60_000)
        cut = offsets[first : last + 1]
        yield Chunk(first, data[cut[0] : cut[-1]], cut - cut[0])
        first = last


def find_words(chunk: Chunk, separator: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of bytes that are no separators; a text's end ends a word."""
    inside = ~separator[chunk.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(chunk.offsets))
    starts, stops = chunk.offsets[filled], chunk.offsets[filled + 1] - 1
    begins[starts], ends[stops] = inside[starts], inside[stops]
    begin = np.flatnonzero(begins)
    return Words(begin, np.flatnonzero(ends) + 1, np.searchsorted(chunk.offsets, begin, "right") - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(str(base))
    if table is None or len(table) < length:
        steps = np.full(max(length, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[str(base)] = np.cumprod(steps, dtype=np.uint64)
    return table[:length]


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes: equal words get equal hashes wherever they stand."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table(_BASE, n), out=sums[1:])
    shift = _power_table(pow(_BASE, -1, 2**64), n + 1)
    return mix((sums[words.end] - sums[words.begin]) * shift[words.begin])


def join_hashes(hashes: np.ndarray, at: np.ndarray, count: int) -> np.ndarray:
    """Hash of ``count`` consecutive words from each position in ``at``."""
    joined = np.full(len(at), count, np.uint64)
    for k in range(count):
        joined = mix(joined * np.uint64(0xD6E8FEB86659FD93) + hashes[at + k])
    return joined

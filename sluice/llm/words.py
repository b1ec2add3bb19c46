"""Words and their hashes for whole Arrow columns of text, without a loop per word.

The functions work on the UTF-8 bytes of a text column. A word is a longest run of
bytes that a 256-entry table admits; since both tables below decide by ASCII bytes
only, runs of bytes and runs of characters are the same. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text that is worked on at once; the arrays for it take up to a hundred times as much memory.
CHUNK_BYTES = 500_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def stable_hash(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each integer; every seed gives another function."""
    return _mix(values.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64))


#: Separated by ASCII white space.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
#: ASCII letters and digits and everything beyond ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
BYTE_CODES = stable_hash(np.arange(256), 7)
BASE = 0x9E3779B97F4A7C15 | 1


def powers(n: int, base: int = BASE) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """The words of some texts: byte range, hash, and for each text its range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its texts; a null has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    all_bytes = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return all_bytes[at[0]:at[-1]], at - at[0]


def chunks(batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each; a longer text gets its own slice."""
    _, at = utf8(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def split_words(texts: pa.Array, admitted: np.ndarray, lower: bool = True) -> Words:
    """All words of the texts, with A-Z folded to a-z in the hashes unless ``lower`` is off."""
    data, at = utf8(texts)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(0, np.uint64), np.zeros(len(at), np.int64))
    inside = admitted[data]
    edge = np.zeros(n + 1, bool)
    edge[at] = True
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    bounds = np.searchsorted(starts, at)
    if not len(starts):
        return Words(data, starts, ends, np.zeros(0, np.uint64), bounds)
    codes = np.where(admitted, BYTE_CODES[_LOWER] if lower else BYTE_CODES, np.uint64(0))
    gaps = np.diff(np.append(starts, n))
    place = np.arange(starts[0], n) - np.repeat(starts, gaps)
    longest = int((ends - starts).max())
    np.minimum(place, longest, out=place)
    values = codes[data[starts[0]:]] * powers(longest + 1)[place]
    return Words(data, starts, ends, _mix(np.add.reduceat(values, starts - starts[0])), bounds)


def word_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` consecutive words of one text, and its first word's index."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owner = words.owners()
    first = np.flatnonzero(owner[:n] == owner[size - 1:])
    out = np.zeros(len(first), np.uint64)
    for i in range(size):
        out = _mix(out * np.uint64(3) + words.hashes[first + i])
    return out, first


def stems(words: Words, size: int) -> np.ndarray:
    """For each word a hash of its first ``size`` bytes; a word that is no longer has its own hash."""
    out = np.full(len(words.starts), np.uint64(size))
    for i in range(size):
        out = _mix(out * np.uint64(3) + BYTE_CODES[_LOWER[words.data[np.minimum(words.starts + i, len(words.data) - 1)]]])
    return np.where(words.ends - words.starts > size, out, words.hashes)

"""Word hashes of whole texts, computed on Arrow buffers with numpy.

Word rules work on UTF-8 bytes, which is exact for both kinds used here: white
space words are runs of bytes other than ASCII white space, alphanumeric words
are runs of ASCII letters, digits and any non-ASCII character. ``A-Z`` counts
as ``a-z``. A word's hash depends on its bytes only, so hashes agree between
documents, tasks and runs.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text handled at a time; a longer single text is still handled whole.
CHUNK_BYTES = 1 << 18

_ASCII = np.arange(256)
SPACE_WORDS = ~np.isin(_ASCII, [9, 10, 11, 12, 13, 32])
ALNUM_WORDS = (_ASCII >= 128) | np.isin(_ASCII, np.frombuffer(
    b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))

_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_LOWER = np.where((_ASCII >= 65) & (_ASCII <= 90), _ASCII + 32, _ASCII)
_BYTE_VALUES = mix((_LOWER + 1).astype(np.uint64) * np.uint64(_BASE))
_TABLES: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_TABLES.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        _TABLES["up"] = _powers(_BASE, size)
        _TABLES["down"] = _powers(pow(_BASE, -1, 1 << 64), size)
    return _TABLES["up"], _TABLES["down"]


class Words(NamedTuple):
    """Words of a run of texts; ``first[i]:first[i + 1]`` are those of text i."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray

    def prefix_hashes(self, n_bytes: int) -> np.ndarray:
        """Hash of each word's first ``n_bytes`` bytes; 0 for shorter words."""
        stop = self.starts + n_bytes
        fits = stop <= self.ends
        got = self.sums[np.where(fits, stop, self.starts)] - self.sums[self.starts]
        down = _power_tables(len(self.sums))[1]
        return np.where(fits, mix(got * down[self.starts] + np.uint64(n_bytes)), np.uint64(0))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end, and where each begins; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def hash_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Find and hash the words of every text of an Arrow string array."""
    data, offsets = buffers(texts)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(offsets), np.int64), none, none,
                     np.zeros(1, np.uint64))
    inside = word_bytes[data]
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    seams = offsets[(offsets > 0) & (offsets < n)]
    before[seams] = False
    after[seams - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, sums)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position; fewer at the very end."""
    total = np.zeros(len(hashes), np.uint64)
    weights = _powers(_BASE, n + 1)[1:]
    for i in range(min(n, len(hashes))):
        total[:len(hashes) - i] += hashes[i:] * weights[i]
    return mix(total)


def shingle_sets(words: Words, n: int) -> Iterator[np.ndarray]:
    """Per text, its distinct ``n``-word shingles as sorted 63-bit hashes.

    A text of fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    runs = run_hashes(words.hashes, n)
    for lo, hi in zip(words.first[:-1], words.first[1:]):
        if hi - lo >= n:
            yield np.unique(runs[lo:hi - n + 1] >> np.uint64(1)).astype(np.int64)
        else:
            yield (run_hashes(words.hashes[lo:hi], n)[:1] >> np.uint64(1)).astype(np.int64)


def give_back_memory() -> None:
    """Return freed memory to the system: a worker lives on after its task, beside those of other stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a text column holds about ``limit`` bytes.

    Memory that the batches took is given back at the end.
    """
    for batch in batches:
        texts = batch.column(column)
        if not len(batch):
            continue
        _, offsets = buffers(texts)
        lo = 0
        while lo < len(batch):
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
            yield batch.slice(lo, hi - lo)
            lo = hi
    give_back_memory()

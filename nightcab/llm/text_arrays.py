"""Texts of an Arrow batch as flat NumPy arrays, without a Python object for each word.

A batch's texts lie back to back in one array.  Runs in it (words, tokens,
shingles) are pairs of start and end positions, and all runs get their 64-bit
hashes from one pass: the hash of a run is the difference of two prefix sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15
_POWERS = {}
#: Patterned runs beyond some length can share a sum of powers, so runs of this many items or more get a cryptographic hash.
_LONG_RUN = 256

#: True for the ASCII white space that separates words: space, and tab to carriage return.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of text each; a longer text is a part of its own."""
    lengths = np.diff(flat_bytes(batch.column(column))[1])
    start, total = 0, 0
    for i, n in enumerate(lengths):
        if total and total + n > size:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += int(n)
    if start < batch.num_rows:
        yield batch.slice(start)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts (one more entry ends the last). Null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values, cut at text borders, and each text's first run."""
    border = np.zeros(len(inside) + 1, bool)
    border[offsets] = True
    first = inside & border[:-1]
    first[1:] |= inside[1:] & ~inside[:-1]
    last = inside & border[1:]
    last[:-1] |= inside[:-1] & ~inside[1:]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        size = max(n, SLICE_BYTES)
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _POWERS[name] = np.cumprod(table, dtype=np.uint64)
    return _POWERS["up"][:n], _POWERS["down"]


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``codes[start:end]`` for every run; equal runs get equal hashes wherever they lie."""
    up, down = _powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    for at in np.flatnonzero(ends - starts >= _LONG_RUN):
        hashes[at] = int.from_bytes(hashlib.blake2b(codes[starts[at] : ends[at]].tobytes(), digest_size=8).digest(), "little")
    return hashes


def word_hashes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and each text's first word (one more entry ends the last)."""
    data, offsets = flat_bytes(column)
    starts, ends, first = runs(~WHITE[data], offsets)
    codes = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
    return run_hashes(codes[data], starts, ends), first


def ragged(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of every run, back to back."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)

"""Words and 64-bit hashes of whole Arrow text columns, without a Python loop over words.

A word is a run of bytes other than space and 0x09-0x0D. Every hash of a word or of a run of words
is a difference of prefix sums, so texts of any length cost a few array passes over their bytes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 15

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93  # odd, so that it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
BYTE_CODES = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))
#: The codes of bytes with A-Z read as a-z.
CASELESS_CODES = BYTE_CODES.copy()
CASELESS_CODES[65:91] = BYTE_CODES[97:123]
_powers = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash's step and of its inverse, modulo 2**64."""
    have = _powers.get("both")
    if have is None or len(have[0]) < n:
        n = max(n, 1 << 16)
        up, down = np.full(n, _STEP, U64), np.full(n, pow(_STEP, -1, 1 << 64), U64)
        up[0] = down[0] = 1
        have = _powers["both"] = np.cumprod(up), np.cumprod(down)
    return have


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of codes[start:end] for each pair of bounds; equal runs have equal hashes."""
    up, down = powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, U64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``limit`` bytes (one row at least): first row, bytes, row bounds.

    Null texts count as empty.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    _, bounds, data = column.buffers()
    if not len(column):
        return
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        last = min(max(last, first + 1), first + SLICE_ROWS, len(column))
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


class Words:
    """The words of consecutive texts: their byte bounds, hashes and the texts they belong to.

    ``kinds`` (a small number for each byte value) cuts words further, between bytes whose kinds are
    1 and 2.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, codes: np.ndarray = BYTE_CODES,
                 kinds: np.ndarray | None = None):
        inside = ~IS_SPACE[data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        if kinds is not None:
            kind = kinds[data]
            cut = (kind[1:] | kind[:-1]) == 3
            cut &= (kind[1:] != 3) & (kind[:-1] != 3)
            begins[1:] |= cut
            stops[:-1] |= cut
        full = bounds[1:] > bounds[:-1]
        begins[bounds[:-1][full]] = inside[bounds[:-1][full]]
        stops[bounds[1:][full] - 1] = inside[bounds[1:][full] - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        #: Text i has the words first[i]:first[i + 1].
        self.first = np.searchsorted(self.starts, bounds)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(self.counts)), self.counts)
        self._data, self._codes = data, codes

    @functools.cached_property
    def hashes(self) -> np.ndarray:
        return run_hashes(self._codes[self._data], self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words within one text."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, U64)
        at = np.flatnonzero(self.text[:n] == self.text[size - 1:])
        total = np.zeros(n, U64)
        for i, factor in enumerate(mix(np.arange(1, size + 1, dtype=U64)) | U64(1)):
            total += self.hashes[i:i + n] * factor
        return at, mix(total[at])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct shingles: bounds by text, and hashes sorted within each text.

    A text with fewer words than ``size`` has its whole word sequence as its only shingle; one
    without words has none.
    """
    at, hashes = words.windows(size)
    text = words.text[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        whole = run_hashes(words.hashes, words.first[short], words.first[short + 1])
        text, hashes = np.concatenate([text, short]), np.concatenate([hashes, whole])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    keep = np.ones(len(text), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    text, hashes = text[keep], hashes[keep]
    return np.searchsorted(text, np.arange(len(words.counts) + 1)), hashes


def repeated(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Marks every value that occurs twice or more within its group."""
    keys = mix(values ^ mix(groups.astype(U64) + U64(_BASE)))
    ordered = np.sort(keys)
    double = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(double):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(double, keys), len(double) - 1)
    return double[at] == keys

"""Numpy views of Arrow text columns: words, rolling hashes and word windows.

Texts stay UTF-8 bytes; nothing here makes a Python object per word. A batch is
cut into pieces of whole texts of about ``PIECE_BYTES``, so the arrays a task
holds are bounded by that size or by its single longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 17  # arrays over this many positions stay in a core's cache

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256).astype(np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first n powers of the hash base (``up``) or of its inverse (``down``)."""
    if len(_powers[kind]) < n:
        factors = np.full(max(n, PIECE_BYTES + 1), _BASE if kind == "up" else _BASE_INVERSE, np.uint64)
        factors[0] = 1
        _powers[kind] = np.multiply.accumulate(factors)
    return _powers[kind][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Texts:
    """Consecutive texts of a batch: their joined bytes and where each one starts and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(self.first, _LOWER[self.data], self.offsets)

    @cached_property
    def _prefix(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _power("up", len(self.data)), out=sums[1:])
        return sums

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes in each [start, end), equal for equal strings."""
        rolled = (self._prefix[ends] - self._prefix[starts]) * _power("down", len(self.data) + 1)[starts]
        return mix(rolled + (ends - starts).astype(np.uint64))

    def rolled(self, size: int) -> np.ndarray:
        """A hash of the ``size`` bytes from every position on; only its high bits are well mixed."""
        n = len(self.data) - size + 1
        return (self._prefix[size:] - self._prefix[:-size]) * _power("down", n)

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text index of every maximal run of marked bytes within a text."""
        if not len(inside):
            none = np.zeros(0, np.int64)
            return none, none, none
        before, after = np.empty_like(inside), np.empty_like(inside)
        before[0], before[1:] = False, inside[:-1]
        after[-1], after[:-1] = False, inside[1:]
        full = self.offsets[1:] > self.offsets[:-1]
        before[self.offsets[:-1][full]] = False
        after[self.offsets[1:][full] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        return starts, ends, np.searchsorted(self.offsets, starts, side="right") - 1

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text index of every run of non-blank bytes."""
        return self.runs(~_SPACE[self.data])

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Index of each text's first word, and at the end the number of words."""
        return np.searchsorted(self.words[2], np.arange(len(self) + 1))


def texts(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[Texts]:
    """Cut a string column into pieces of whole texts; null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + piece_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield Texts(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def characters(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Lower-cased code points of pieces of whole texts: first row, points, text offsets."""
    for piece in texts(pc.utf8_lower(column.cast(pa.string()))):
        points = np.frombuffer(piece.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        starts = np.concatenate([[0], np.cumsum((piece.data & 0xC0) != 0x80)])
        yield piece.first, points, starts[piece.offsets]


def window_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every window of ``size`` consecutive words; the caller drops windows across texts."""
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    rolled = np.zeros(n, np.uint64)
    for k in range(size):
        rolled = rolled * _BASE + word_hashes[k:k + n]
    return mix(rolled)


def shingle_sets(piece: Texts, size: int) -> Iterator[np.ndarray]:
    """Per text, the distinct hashes of its windows of ``size`` words, sorted.

    A text with fewer words has its whole word sequence as its one window; a
    text without words has none.
    """
    starts, ends, _ = piece.words
    hashes = piece.hashes(starts, ends)
    windows = window_hashes(hashes, size)
    bounds = piece.word_bounds
    for i in range(len(piece)):
        a, b = int(bounds[i]), int(bounds[i + 1])
        if b - a >= size:
            yield np.unique(windows[a:b - size + 1])
        else:
            yield window_hashes(hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)

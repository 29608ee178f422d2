"""Words and word shingles of many texts at once, as 64-bit hashes.

Everything here is a numpy helper that runs inside tasks, over the byte buffers that Arrow
hands to a Python worker. A word is a run of characters other than blank and the control
characters 9 to 13; A-Z are lower-cased first. Those characters are single bytes in UTF-8,
so texts need no decoding. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slabs of about so many bytes, which bounds a worker's memory. A
#: longer text is a slab of its own.
SLAB_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_U = np.uint64
#: An odd multiplier and its inverse modulo 2**64: the polynomial hash of a word follows
#: from running sums over the whole slab.
_STEP = 0x9E3779B97F4A7C17
_STEP_BACK = pow(_STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * _U(0xD1342543DE82EF95))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of the multiplier and of its inverse, grown to the longest slab so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_STEP, n), _powers(_STEP_BACK, n)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def slabs(texts: pa.Array, limit: int = SLAB_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of at most ``limit`` bytes (or one row).

    Yields the first row's index, the bytes of the run and its rows' offsets in them.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, raw_offsets, raw = texts.buffers()
    offsets = np.frombuffer(raw_offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class Words:
    """The words of a slab of texts: where each starts and ends, its hash, and the first
    word of each text (``first`` has one more entry than there are texts)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = True):
        self.data = data = _LOWER[data] if lower else data
        word = ~_SPACE[data]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        before = np.zeros(len(data), dtype=bool)
        before[1:] = word[:-1]
        before[edges] = False
        after = np.zeros(len(data), dtype=bool)
        after[:-1] = word[1:]
        after[edges - 1] = False
        self.start = np.flatnonzero(word & ~before)
        self.end = np.flatnonzero(word & ~after) + 1
        self.first = np.searchsorted(self.start, offsets)
        up, down = _POWERS.upto(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_LETTER[data] * up[:-1], out=sums[1:])
        self.hash = mix((sums[self.end] - sums[self.start]) * down[self.start])

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words inside a text, and where each text's begin.

        A text with fewer words has one: its whole sequence. A text without words has none.
        """
        n = np.diff(self.first)
        last = np.repeat(self.first[1:], n)
        at = np.arange(len(self.hash))
        whole = (at + size <= last) | (at == np.repeat(self.first[:-1], n))
        at, last = at[whole], last[whole]
        out = np.zeros(len(at), dtype=np.uint64)
        padded = np.concatenate([self.hash, np.zeros(size, dtype=np.uint64)])
        for j in range(size):
            out = out * _U(_STEP) + np.where(at + j < last, padded[at + j], _U(0))
        return mix(out), np.searchsorted(at, self.first)


def distinct_sets(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and where each text's begin."""
    sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
    bounds = np.zeros(len(sets) + 1, dtype=np.int64)
    np.cumsum([len(s) for s in sets], out=bounds[1:])
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), bounds

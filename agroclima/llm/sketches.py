"""Fast similarity sketches: rounds of hashed bin placement.

A set is thrown into ``size`` bins, round after round. A bin keeps the smallest value
thrown into it in the first round that reached it, so two sets agree in a bin with a
probability equal to their Jaccard similarity. Every element lands in one bin a round, so a
set of n elements needs about n + size * log(size) throws instead of the n * size of one
hash function per coordinate. After ``size`` rounds each further round throws everything
into one fixed bin, which guarantees that every bin fills, for sets of any size.
"""

from __future__ import annotations

import numpy as np

from agroclima.llm.words import mix

_U = np.uint64
_EMPTY = np.iinfo(np.uint64).max


def sketch(elements: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Sketches (one row per set) of the sets ``elements[first[i]:first[i + 1]]``.

    Elements are 64-bit hashes; an empty set's bins stay at the largest integer.
    """
    n_sets = len(first) - 1
    out = np.full(n_sets * size, _EMPTY, dtype=np.uint64)
    owner = np.repeat(np.arange(n_sets), np.diff(first))
    for turn in range(2 * size):
        if not len(owner):
            break
        thrown = mix(elements + _U((turn + 1) * 0x632BE59BD9B4E019 % (1 << 64)))
        bins = (thrown % _U(size)).astype(np.int64) if turn < size else turn - size
        # The round's number leads, so a later round never replaces an earlier value.
        value = (_U(turn) << _U(48)) | (thrown >> _U(16))
        np.minimum.at(out, owner * size + bins, value)
        open_sets = (out.reshape(n_sets, size) == _EMPTY).any(axis=1)
        stay = open_sets[owner]
        owner, elements = owner[stay], elements[stay]
    return out.reshape(n_sets, size)


def band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` coordinates; equal bands have equal keys."""
    n, size = sketches.shape
    bands = sketches.reshape(n, size // rows, rows)
    out = np.zeros(bands.shape[:2], dtype=np.uint64)
    for j in range(rows):
        out = mix(out * _U(0x9E3779B97F4A7C17) + bands[:, :, j])
    return out

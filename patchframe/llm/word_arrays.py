"""Words of whole text columns as NumPy arrays: where they start and end, and a hash for each."""

from __future__ import annotations

import numpy as np

from patchframe.llm.text_arrays import mix, powers, prefix_hashes

BLANK = np.zeros(256, dtype=bool)
BLANK[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def lower(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z in lower case."""
    return _LOWER[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and each row's first word, plus the number of words.

    ``blank`` marks the byte values that separate words; a row's end does so too.
    """
    inside = np.concatenate((~blank[data], [False]))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of bytes; equal stretches have equal hashes."""
    sums = prefix_hashes(data)
    return mix((sums[ends] - sums[starts]) * powers(len(data) + 1)[1][starts])

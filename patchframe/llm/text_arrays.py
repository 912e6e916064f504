"""Whole columns of text as NumPy arrays: bytes, words and five-word shingles without a loop over characters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
BLOCK_BYTES = 4 << 20
BLOCK_ROWS = 1 << 16

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PLACES = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                    0x589965CC75374CC3], dtype=np.uint64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows as (first row, UTF-8 bytes, offsets), each block of about ``limit`` bytes or one long text, and BLOCK_ROWS rows.

    Null texts count as empty.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, places, content = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, first + BLOCK_ROWS)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    if len(_powers[0]) < length:
        size = max(length, min(2 * length, BLOCK_BYTES + 1))
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:length], _powers[1][:length]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums: bytes i..j hash to (sums[j] - sums[i]) times the inverse power of i."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(len(data))[0], out=sums[1:])
    return sums


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (A-Z lower-cased, split at ASCII white space) and each row's first word, plus the end."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate((inside[1:], [False]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    sums = prefix_hashes(_LOWER[data])
    hashes = mix((sums[ends] - sums[starts]) * powers(len(data))[1][starts])
    return hashes, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of five words in a row, in order, and each row's first shingle, plus the end.

    A row of one to four words has one shingle, its whole word sequence.
    """
    counts = np.diff(rows)
    number = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    firsts = np.concatenate(([0], np.cumsum(number)))
    row = np.repeat(np.arange(len(counts)), number)
    at = np.arange(firsts[-1]) - firsts[row] + rows[row]
    end, total = rows[row + 1], np.zeros(len(at), np.uint64)
    for k in range(SHINGLE_WORDS):
        present = at + k < end
        total[present] += hashes[at[present] + k] * _PLACES[k]
    return mix(total), firsts


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit shingle hashes of every row in ascending order, and each row's first one, plus the end."""
    hashes, firsts = shingles(*words(data, offsets))
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(firsts))
    keys = np.sort((row << np.uint64(48)) | (hashes >> np.uint64(16)))
    if len(keys):
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    rows = np.searchsorted(keys, np.arange(len(offsets), dtype=np.uint64) << np.uint64(48))
    if len(offsets) - 1 == BLOCK_ROWS:
        rows[-1] = len(keys)
    return (keys & np.uint64((1 << 48) - 1)).astype(np.int64), rows

"""Repetitions in texts: stretches of words that repeat with a period, caught as the words arrive.

Whenever a block of 2, 4, 8, ... words is complete, a catcher is set on it. With
every further word it compares its block with the latest words of the text, as long
as these lie two to four block lengths behind the block. Where they agree, a square
(the same words twice in a row) may form around the block; the catch is followed
word by word to both sides, and overlapping squares of one period merge into a run.
A square's half is at least two blocks long, so one whole block always lies in it.
All catchers of one size advance together, as NumPy operations on the word hashes
of many texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchframe.llm.text_arrays import mix, text_blocks
from patchframe.llm.word_arrays import word_bounds, word_hashes

MIN_WORDS = 12
FIRST_BLOCK = 2
RESULT = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def block_hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of the 1, 2, 4, ... words from every place on, up to blocks that fit four times into ``longest`` words."""
    levels = [words]
    while 8 << (len(levels) - 1) <= longest or len(levels) < 2:
        half, width = levels[-1], 1 << (len(levels) - 1)
        levels.append(mix(half[:-width] * _STEP + half[width:]) if len(half) > width else half[:0])
    return levels


def catch_squares(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``width`` words that come again one period later: their places and the periods.

    Catchers stand on every ``width``-th place. Of neighbouring ones with the same
    catch only the first reports it.
    """
    nearest = 1 if width == FIRST_BLOCK else 2 * width
    farthest = 4 * width - 1
    blocks = hashes[::width]
    later = np.concatenate((hashes, np.zeros(farthest + width, np.uint64)))
    arriving = sliding_window_view(later, farthest - nearest + 1)[nearest::width][:len(blocks)]
    caught = arriving == blocks[:, None]
    fresh = caught.copy()
    fresh[1:] &= ~caught[:-1]
    block, step = np.nonzero(fresh)
    return block * width, step + nearest


def follow(levels: list[np.ndarray], place: np.ndarray, period: np.ndarray, forward: bool) -> np.ndarray:
    """How far from ``place`` on the words equal those one period later, forward or backward."""
    place = place.copy()
    for level in range(len(levels) - 1, -1, -1):
        hashes, width = levels[level], 1 << level
        moving = np.arange(len(place))
        while len(moving):
            at = place[moving] if forward else place[moving] - width
            there = at + period[moving]
            inside = (at >= 0) & (there < len(hashes))
            moving, at, there = moving[inside], at[inside], there[inside]
            same = hashes[at] == hashes[there]
            moving = moving[same]
            place[moving] += width if forward else -width
    return place


def find_runs(words: np.ndarray, rows: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Runs (start, end, period) among word hashes of several texts, ordered by start and then period.

    ``rows`` holds each text's first word and the end. A run has its smallest period,
    at least two periods and ``min_words`` words, and cannot be extended.
    """
    if len(words) < min_words:
        return np.zeros((0, 3), np.int64)
    text = np.repeat(np.arange(1, len(rows), dtype=np.uint64), np.diff(rows))
    levels = block_hashes(mix(words ^ text * _STEP), int(np.diff(rows).max()))
    found = [catch_squares(levels[k], 1 << k) for k in range(1, len(levels))]
    place, period = (np.concatenate(part) for part in zip(*found))
    start = follow(levels, place, period, forward=False)
    end = follow(levels, place, period, forward=True) + period
    runs = np.stack((start, end, period), axis=1)[end - start >= np.maximum(2 * period, min_words)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Multiples of a period span the same words: the smallest is the period of the run.
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def join_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of every row's words with one space between them, and the rows' offsets."""
    last = np.zeros(len(starts), bool)
    last[rows[1:][rows[1:] > rows[:-1]] - 1] = True
    sizes = ends - starts + ~last
    stops = np.cumsum(sizes)
    source = np.arange(stops[-1] if len(stops) else 0) + np.repeat(starts - (stops - sizes), sizes)
    joined = np.append(data, np.uint8(32))[source]
    joined[stops[~last] - 1] = 32
    return joined, np.concatenate(([0], stops))[rows]


def _collapse(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                starts, ends, rows = word_bounds(data, offsets)
                runs = find_runs(word_hashes(data, starts, ends), rows, min_words)
                change = np.zeros(len(starts) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 1], -1)
                kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
                text, places = join_words(data, starts[kept], ends[kept], np.searchsorted(kept, rows))
                row = np.searchsorted(rows, runs[:, 0], "right") - 1
                fields = [runs[:, 0] - rows[row], runs[:, 1] - runs[:, 0], runs[:, 2]]
                structs = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])
                counts = np.searchsorted(row, np.arange(len(rows))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(rows) - 1), pa.ListArray.from_arrays(pa.array(counts), structs),
                     pa.Array.from_buffers(pa.string(), len(rows) - 1, [
                         None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(text)])],
                    [batch.schema.names[0], "runs", "collapsed"])
    return run


def collapse_repetitions(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Find the runs of every text and keep only the first period of each.

    Words are separated by ASCII white space and numbered from 0. Returns the key;
    ``runs``, an array of (start, length, period) ordered by start and then period; and
    ``collapsed``, the kept words with one space between them. Null and empty texts have
    no runs and collapse to an empty text; repeated rows are treated alike, and an empty
    table gives no rows. ``min_words`` must be at least 6. Memory grows with the longest
    text, by about 200 bytes a word.
    """
    if min_words < 6:
        raise ValueError("runs of fewer than 6 words cannot be told from chance")
    schema = T.StructType([docs.schema[key], *T.StructType.fromDDL(RESULT)])
    return docs.select(key, text).mapInArrow(_collapse(min_words), schema)


def summarize_repetitions(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per text: number of runs, the longest one, and fingerprints of all runs and of the collapsed text.

    Of equally long runs the one that starts first counts, then the one with the smaller period.
    """
    ranked = F.expr("array_sort(transform(runs, r -> struct(-r.length as size, r.start, r.length, r.period)))")
    lines = F.expr(r"array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    longest = F.get(F.col("ranked"), 0)
    return found.select(key, "runs", "collapsed", ranked.alias("ranked"), lines.alias("lines")).select(
        key, F.size("runs").cast("long").alias("n_runs"),
        *[longest[name].alias(name) for name in ("start", "length", "period")],
        F.expr("1000 * get(ranked, 0).length div get(ranked, 0).period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

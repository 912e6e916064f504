"""Exact pixel value counts of cohorts, from one small histogram per image and band.

A histogram holds an image's distinct 16-bit values and their counts, packed
into a few kilobytes. Only histograms meet the cohort table; each task then adds
up those of its cohorts before value counts are shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchframe.functions.keys import BANDS
from patchframe.operators.images import _rows

VALUES = 1 << 16
# A task adds up at most this many cohort bands (half a megabyte each) before it passes them on.
OPEN_GROUPS = 128


def pack_histogram(pixels: np.ndarray) -> bytes:
    """Distinct values, as steps from one to the next, then their counts."""
    values, counts = np.unique(pixels, return_counts=True)
    return zlib.compress(np.concatenate((np.diff(values, prepend=0), counts)).astype("<u4").tobytes(), 1)


def unpack_histogram(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = np.frombuffer(zlib.decompress(packed), "<u4").astype(np.int64).reshape(2, -1)
    return np.cumsum(steps), counts


def image_histograms(images: DataFrame, bands: list[str] = BANDS) -> DataFrame:
    """(image_prefix, band, histogram) of every image with pixels."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, band, pack_histogram(pixels[place::len(bands)]))
                    for key, pixels in zip(batch.column(0).to_pylist(), _rows(batch)) if pixels is not None
                    for place, band in enumerate(bands)]
            keys, names, packed = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(names, pa.string()),
                                              pa.array(packed, pa.binary())], ["image_prefix", "band", "histogram"])

    return images.select("image_prefix", "pixels").mapInArrow(pack, "image_prefix string, band string, histogram binary")


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[tuple[str, str], np.ndarray] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (cohort, band), total in totals.items():
            values = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([cohort] * len(values), pa.string()), pa.array([band] * len(values), pa.string()),
                 pa.array(values, pa.int32()), pa.array(total[values], pa.int64())], ["cohort", "band", "v", "cnt"])
        totals.clear()

    for batch in batches:
        for cohort, band, packed in zip(*(column.to_pylist() for column in batch.columns)):
            if (cohort, band) not in totals:
                if len(totals) == OPEN_GROUPS:
                    yield from counted()
                totals[cohort, band] = np.zeros(VALUES, np.int64)
            values, counts = unpack_histogram(packed)
            totals[cohort, band][values] += counts
    yield from counted()


def pixel_value_counts(images: DataFrame, membership: DataFrame) -> DataFrame:
    """(cohort, band, v, cnt): how often each pixel value occurs per cohort and band.

    ``membership`` is (image_prefix, cohort); cohorts may overlap, and a patch
    listed twice in one counts once.
    """
    members = membership.select("image_prefix", "cohort").distinct()
    tagged = image_histograms(images).join(members, "image_prefix").select("cohort", "band", "histogram")
    return tagged.mapInArrow(_add_up, "cohort string, band string, v int, cnt long") \
        .groupBy("cohort", "band", "v").agg(F.sum("cnt").alias("cnt"))

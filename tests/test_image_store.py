"""Deliveries of band files merged into the stored image table. All files are made up for the test."""

from __future__ import annotations

import datetime as dt
import struct

import numpy as np

from patchframe.plans import image_jobs
from patchframe.sources.image_store import ImageStore
from patchframe.sources.rasters import stack_images_with_reasons

from conftest import rows_of

FILES = "path string, modified_at timestamp, length bigint, content binary"


def tiff(value: int, side: int = 2) -> bytes:
    """A small uncompressed 16-bit raster with one value."""
    pixels = np.full(side * side, value, "<u2").tobytes()
    tags = [(256, side), (257, side), (258, 16), (259, 1), (262, 1), (273, 8), (277, 1), (278, side), (279, len(pixels))]
    entries = b"".join(struct.pack("<HHII", tag, 4, 1, number) for tag, number in tags)
    return b"II*\0" + struct.pack("<I", 8 + len(pixels)) + pixels + struct.pack("<H", len(tags)) + entries + bytes(4)


def row(patch: str, band: str, day: int, content: bytes) -> tuple:
    return f"archive/{patch}/{patch}_{band}.tif", dt.datetime(2026, 1, day), len(content), content


def test_later_files_complete_correct_and_remove_images(spark, tmp_path):
    first = [row(p, b, 5, tiff(10)) for p in ("same", "fixed", "broken", "late") for b in ("B02", "B03", "B04")]
    first += [row("partial", "B02", 5, tiff(1)), row("partial", "B03", 5, tiff(2))]
    second = [row("partial", "B04", 6, tiff(3)), row("fixed", "B03", 6, tiff(77)), row("broken", "B04", 6, b"II*"),
              row("late", "B02", 1, tiff(99)), row("same", "B02", 5, tiff(10)), row("alone", "B02", 6, tiff(4))]
    store = ImageStore(spark, str(tmp_path / "store"))
    assert store.current().collect() == []
    assert store.merge("one", spark.createDataFrame(first, FILES))
    assert {r["image_prefix"] for r in store.current().collect()} == {"same", "fixed", "broken", "late"}
    for again in (True, False):
        assert store.merge("two", spark.createDataFrame(second, FILES)) is again
        got = {r["image_prefix"]: r for r in store.current().collect()}
        assert {k: r["batch"] for k, r in got.items()} == {"same": 1, "late": 1, "fixed": 2, "partial": 2}
        assert got["partial"]["pixels"] == [1, 2, 3] * 4 and got["fixed"]["pixels"] == [10, 77, 10] * 4
        assert got["late"]["pixels"] == [10] * 12
        assert {r["image_prefix"] for r in store.quarantine().collect()} == {"broken", "alone"}
    whole = stack_images_with_reasons(spark.createDataFrame(first + second, FILES)).where("reason is null")
    assert rows_of(store.current().drop("batch").toPandas()) == rows_of(whole.drop("reason").toPandas())


def test_two_deliveries_equal_the_stacked_images(spark, odd):
    merged = image_jobs.image_table_upsert_job(spark, odd)
    assert merged.where("batch not in (1, 2)").isEmpty()
    assert rows_of(merged.drop("batch").toPandas()) == rows_of(image_jobs.images_of(spark, odd).toPandas())

"""Keyed NPZ bundles: many patch images in one file, each an array named by its patch key."""

from __future__ import annotations

import io
import zipfile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.functions.keys import BANDS
from patchframe.operators.images import _rows, list_column
from patchframe.sources.files import DECODED_SCHEMA, FILE_SCHEMA
from patchframe.sources.writers import _filesystem

READ_BATCH_IMAGES = 64


def image_bundles(images: DataFrame, compressed: bool = True) -> DataFrame:
    """(name, content): one NPZ file per Arrow batch, named by its first image; arrays are (band, row, column)."""
    def run(batches):
        save = np.savez_compressed if compressed else np.savez
        for batch in batches:
            if batch.num_rows == 0:
                continue
            cols = batch.select(["image_prefix", "height", "width"]).to_pydict()
            arrays = {key: px.reshape(h, w, -1).transpose(2, 0, 1).astype(np.uint16)
                      for key, h, w, px in zip(cols["image_prefix"], cols["height"], cols["width"], _rows(batch))}
            out = io.BytesIO()
            save(out, **arrays)
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{cols['image_prefix'][0]}.npz"]), pa.array([out.getvalue()], pa.binary())],
                names=["name", "content"])
    return images.select("image_prefix", "height", "width", "pixels").mapInArrow(run, FILE_SCHEMA)


def _image_row(path: str, key: str, raw) -> tuple:
    """One decoded array as a row of DECODED_SCHEMA, with a reason when it is not a three-band 16-bit image."""
    try:
        array = np.lib.format.read_array(raw, allow_pickle=False)
    except (ValueError, EOFError, zipfile.BadZipFile) as err:
        return path, key, None, None, None, None, f"unreadable array: {err}"
    if array.ndim != 3 or array.shape[0] != len(BANDS) or array.dtype.kind != "u" or array.dtype.itemsize != 2:
        return path, key, None, None, None, None, f"not a three-band 16-bit image: {array.dtype} {array.shape}"
    return path, key, array.shape[1], array.shape[2], list(BANDS), array.transpose(1, 2, 0).reshape(-1), None


def _bundle_rows(path: str):
    filesystem, local = _filesystem(path)
    try:
        with filesystem.open_input_file(local) as file, zipfile.ZipFile(file) as bundle:
            for name in bundle.namelist():
                with bundle.open(name) as raw:
                    yield _image_row(path, name.removesuffix(".npy"), raw)
    except (zipfile.BadZipFile, pa.ArrowInvalid) as err:
        yield path, None, None, None, None, None, f"unreadable bundle: {err}"


def _to_batch(rows: list[tuple]) -> pa.RecordBatch:
    paths, keys, heights, widths, bands, pixels, reasons = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(paths, pa.string()), pa.array(keys, pa.string()), pa.array(heights, pa.int32()),
         pa.array(widths, pa.int32()), pa.array(bands, pa.list_(pa.string())), list_column(list(pixels), pa.int32()),
         pa.array(reasons, pa.string())], names=DECODED_SCHEMA.fieldNames())


def _read_bundles(batches):
    for batch in batches:
        for path in batch.column(0).to_pylist():
            rows = []
            for row in _bundle_rows(path):
                rows.append(row)
                if len(rows) == READ_BATCH_IMAGES:
                    yield _to_batch(rows)
                    rows = []
            if rows:
                yield _to_batch(rows)


def read_image_bundles(spark: SparkSession, root: str) -> DataFrame:
    """Every array of the NPZ files below ``root`` (or of one file) as an image row, or a row with a reason.

    Only the listing is read up front; each file is opened by the task that
    owns it and read array by array, so a large bundle never sits in memory.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.npz").option("recursiveFileLookup", "true")
               .load(root).select("path"))
    return listing.repartitionByRange(max(1, listing.count()), "path").mapInArrow(_read_bundles, DECODED_SCHEMA)

"""Band raster files to band rows and stacked channel-last images.

Raster files arrive as a binary-file listing (path, modified_at, length,
content). Decoding runs in Arrow batches on the executors; stacking brings the
latest *compressed* file of each band of a patch together (one shuffle keyed by
``image_prefix``), so decoded pixels never cross the network.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchframe.functions.keys import BANDS, band_code, is_junk, parent_dir
from patchframe.session import few_images, limit_batches_for_images
from patchframe.sources.codecs import DecodeError, decode_tiff_u16

BAND_ROW_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("image_prefix", T.StringType()),
    T.StructField("band", T.StringType()), T.StructField("ok", T.BooleanType()),
    T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.IntegerType())), T.StructField("reason", T.StringType()),
])

IMAGE_SCHEMA = T.StructType([
    T.StructField("image_prefix", T.StringType()), T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()), T.StructField("bands", T.ArrayType(T.StringType())),
    T.StructField("pixels", T.ArrayType(T.IntegerType())), T.StructField("reason", T.StringType()),
])

IMAGE_COLUMNS = ["image_prefix", "height", "width", "bands", "pixels"]


def band_file_rows(files: DataFrame, bands: list[str] = BANDS) -> DataFrame:
    """Junk-free files of the wanted bands with key and band code; contents untouched."""
    keyed = files.where(~is_junk(F.col("path"))).select(
        "path", "modified_at", "content",
        parent_dir(F.col("path")).alias("image_prefix"), band_code(F.col("path")).alias("band"))
    return keyed.where(F.col("path").endswith(".tif") & F.col("band").isin(bands))


def latest_files(files: DataFrame) -> DataFrame:
    """Latest version of each path (copies share path and modified_at, so ties are harmless).

    A ``max_by`` aggregate rather than a ranking window: the partial aggregate
    keeps one row per path in each input partition, so a path delivered many
    times is reduced before the shuffle instead of landing whole in one task.
    """
    others = [c for c in files.columns if c != "path"]
    latest = files.groupBy("path").agg(F.max_by(F.struct(*others), F.col("modified_at")).alias("_v"))
    return latest.select("path", *[F.col(f"_v.{c}").alias(c) for c in others])


def latest_bands_per_patch(files: DataFrame, bands: list[str] = BANDS) -> DataFrame:
    """One row per patch with the content of its latest file of each band (null where none arrived).

    One ``max_by`` per band inside a single aggregate keyed by patch: the
    partial aggregate keeps only the newest file per band in each input
    partition, so repeated deliveries are reduced before the one shuffle,
    and a patch row carries at most one file per band.
    """
    newest = lambda b: F.max_by(F.when(F.col("band") == b, F.col("content")),
                                F.when(F.col("band") == b, F.struct("modified_at", "path")))
    return files.groupBy("image_prefix").agg(*[newest(b).alias(b) for b in bands])


def _list_array(arrays: list[np.ndarray | None]) -> pa.Array:
    lengths = np.array([0 if a is None else a.size for a in arrays], dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    present = [a for a in arrays if a is not None]
    values = np.concatenate(present).astype(np.int32) if present else np.zeros(0, dtype=np.int32)
    mask = pa.array([a is None for a in arrays], type=pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values), mask=mask)


def _decode_batches(batches):
    for batch in few_images(batches):
        cols = batch.to_pydict()
        oks, heights, widths, pixels, reasons = [], [], [], [], []
        for content in cols["content"]:
            try:
                h, w, px = decode_tiff_u16(content)
                oks.append(True); heights.append(h); widths.append(w); pixels.append(px); reasons.append(None)
            except DecodeError as err:
                oks.append(False); heights.append(None); widths.append(None); pixels.append(None)
                reasons.append(str(err))
        yield pa.RecordBatch.from_arrays(
            [pa.array(cols["path"], pa.string()), pa.array(cols["image_prefix"], pa.string()),
             pa.array(cols["band"], pa.string()), pa.array(oks, pa.bool_()),
             pa.array(heights, pa.int32()), pa.array(widths, pa.int32()), _list_array(pixels),
             pa.array(reasons, pa.string())],
            schema=pa.schema([pa.field(f.name, pa.list_(pa.int32()) if f.name == "pixels" else
                                       {"string": pa.string(), "boolean": pa.bool_(), "int": pa.int32()}[
                                           f.dataType.simpleString()]) for f in BAND_ROW_SCHEMA.fields]))


def decode_band_rasters(files: DataFrame, bands: list[str] = BANDS) -> DataFrame:
    """One row per latest band file: ok, height, width and row-major pixels, or ok false and a reason."""
    latest = latest_files(band_file_rows(files, bands))
    return latest.select("path", "image_prefix", "band", "content").mapInArrow(_decode_batches, BAND_ROW_SCHEMA)


def _stack_one(blobs: list) -> tuple:
    """(height, width, stacked pixels, None) or (None, None, None, reason) for one patch's band files."""
    decoded = []
    for band, blob in zip(BANDS, blobs):
        if blob is None:
            return None, None, None, f"missing band {band}"
        try:
            decoded.append(decode_tiff_u16(blob))
        except DecodeError as err:
            return None, None, None, f"band {band} undecodable: {err}"
    if len({(h, w) for h, w, _ in decoded}) != 1:
        return None, None, None, "bands differ in size"
    h, w = decoded[0][0], decoded[0][1]
    return h, w, np.stack([px for _, _, px in decoded], axis=1).reshape(-1), None


def _stack_batches(batches):
    for batch in few_images(batches):
        cols = batch.to_pydict()
        results = [_stack_one(blobs) for blobs in zip(*[cols[b] for b in BANDS])]
        heights, widths, pixels, reasons = (list(x) for x in zip(*results)) if results else ([], [], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(cols["image_prefix"], pa.string()), pa.array(heights, pa.int32()),
             pa.array(widths, pa.int32()),
             pa.array([list(BANDS) if r is None else None for r in reasons], pa.list_(pa.string())),
             _list_array(pixels), pa.array(reasons, pa.string())],
            names=IMAGE_SCHEMA.fieldNames())


def stack_images_with_reasons(files: DataFrame) -> DataFrame:
    """Stack each patch's B02, B03, B04 files into one channel-last image, or give the reason it can't.

    The value of band c at (y, x) sits at index (y * width + x) * 3 + c. A patch
    whose three bands are not all present, decodable and of one size gets a row
    with null pixels and a ``reason``. The latest file of each band is chosen
    by one aggregate keyed by patch (the only shuffle, moving compressed files);
    decoding and stacking then run narrow, in Arrow batches.
    """
    limit_batches_for_images(files.sparkSession)
    return stack_bands(latest_bands_per_patch(band_file_rows(files)))


def stack_bands(patches: DataFrame) -> DataFrame:
    """Stacking outcome of each patch row (image_prefix and the file content of every band)."""
    return patches.mapInArrow(_stack_batches, IMAGE_SCHEMA)


def stack_patch_images(files: DataFrame) -> DataFrame:
    """The image table: one row per patch with all three bands decoded and stacked."""
    return stack_images_with_reasons(files).where(F.col("reason").isNull()).select(*IMAGE_COLUMNS)


def image_struct(images: DataFrame) -> DataFrame:
    """Images with their layout as one struct column ``image``."""
    return images.select("image_prefix", F.struct("height", "width", "bands", "pixels").alias("image"))


def quarantine_with_deliveries(image_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Patches set aside by stacking, with the reason, the wanted bands that arrived and the file count.

    ``image_rows`` are stacking outcomes (``stack_images_with_reasons``) and
    ``files`` the raw listing. The listing is reduced to one row per patch
    without reading file contents, then joined to the set-aside patches.
    """
    delivered = band_file_rows(files).groupBy("image_prefix").agg(
        F.array_sort(F.collect_set("band")).alias("bands_present"), F.count("*").alias("files"))
    held = image_rows.where(F.col("reason").isNotNull()).select("image_prefix", "reason")
    return held.join(delivered, "image_prefix", "left").select(
        "image_prefix", "reason", "bands_present", F.coalesce(F.col("files"), F.lit(0)).alias("files"))


"""Transforms of image tables (image_prefix, height, width, bands, pixels).

Pixels are channel-last: the value of band c at (y, x) sits at index
(y * width + x) * C + c. At 43,200 values per image, Spark's higher-order
array functions (interpreted per element) are about five times slower than
NumPy on Arrow batches, so per-pixel maps, flips and resampling all run on
NumPy in Arrow batches via ``mapInArrow``; every job is narrow (no shuffle)
and corpus statistics enter as a handful of constants, never as a join.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

C = 3
OUT_BATCH_ROWS = 16


def band_columns(stats: DataFrame, columns: Sequence[str], bands: Sequence[str]) -> tuple[list, ...]:
    """Each statistic as one value per band (None if missing), from one read of the per-band table."""
    got = {r["band"]: r for r in stats.select("band", *columns).collect()}
    return tuple([got[b][c] if b in got else None for b in bands] for c in columns)


def flatten_features(images: DataFrame) -> DataFrame:
    """Pixels as a flat double vector in channel-last order (a plain cast, compiled by Spark)."""
    return images.select("image_prefix", F.col("pixels").cast("array<double>").alias("features"))


# ---------------------------------------------------------------- NumPy in Arrow batches

def _rows(batch: pa.RecordBatch):
    """Per-row NumPy views of the ``pixels`` list column of an Arrow batch (None for a null row)."""
    px = batch.column(batch.schema.get_field_index("pixels"))
    offsets = px.offsets.to_numpy()
    values = px.values.to_numpy(zero_copy_only=False)
    arrays = [None if not px[i].is_valid else values[offsets[i]:offsets[i + 1]] for i in range(len(px))]
    return arrays


def list_column(arrays: list, value_type: pa.DataType) -> pa.Array:
    """Arrow list column from per-row NumPy arrays (None for a null row, NaN for a null value)."""
    lengths = np.array([0 if a is None else a.size for a in arrays], dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    present = [np.asarray(a, dtype=np.float64) for a in arrays if a is not None]
    flat = np.concatenate(present) if present else np.zeros(0)
    nulls = np.isnan(flat)
    if pa.types.is_integer(value_type):
        values = pa.array(np.where(nulls, 0, flat).astype(np.int64), mask=nulls).cast(value_type)
    else:
        values = pa.array(flat, mask=nulls, type=value_type)
    return pa.ListArray.from_arrays(pa.array(offsets), values, mask=pa.array([a is None for a in arrays]))


_CONSTANT_TYPES = {int: (T.IntegerType(), pa.int32()), float: (T.DoubleType(), pa.float64()),
                   str: (T.StringType(), pa.string())}


def map_image_arrays(images: DataFrame, fn: Callable[[np.ndarray], np.ndarray], value_type: str = "int",
                     keep: Sequence[str] = ()) -> DataFrame:
    """Apply ``fn`` to each image as a (height, width, C) array; results may change size.

    ``value_type`` is 'int' or 'double'; NaN in a result becomes a null value
    and a result of None a null pixel array. ``keep`` carries columns of the
    input along, so they need no join back.
    """
    return map_image_variants(images, [({}, fn)], value_type, keep)


def map_image_variants(images: DataFrame, variants: Sequence[tuple[dict, Callable[[np.ndarray], np.ndarray]]],
                       value_type: str = "int", keep: Sequence[str] = ()) -> DataFrame:
    """Several versions of each image in one pass: a row per image and variant.

    A variant is (constant columns that name it, function), with the same columns
    for all; the functions work as in ``map_image_arrays``. Output batches hold at
    most ``OUT_BATCH_ROWS`` images so enlarged images stay small.
    """
    arrow_type = pa.int32() if value_type == "int" else pa.float64()
    spark_type = T.IntegerType() if value_type == "int" else T.DoubleType()
    fields = [T.StructField("image_prefix", T.StringType())]
    fields += [T.StructField(k, _CONSTANT_TYPES[type(v)][0]) for k, v in variants[0][0].items()]
    fields += [T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
               T.StructField("pixels", T.ArrayType(spark_type))]
    fields += [images.schema[k] for k in keep]
    schema = T.StructType(fields)

    def run(batches):
        for batch in batches:
            keys = batch.column(batch.schema.get_field_index("image_prefix")).to_pylist()
            hs = batch.column(batch.schema.get_field_index("height")).to_pylist()
            ws = batch.column(batch.schema.get_field_index("width")).to_pylist()
            arrays = _rows(batch)
            for start, (constants, fn) in itertools.product(range(0, len(keys), OUT_BATCH_ROWS), variants):
                out_h, out_w, out_px = [], [], []
                for i in range(start, min(start + OUT_BATCH_ROWS, len(keys))):
                    res = None if arrays[i] is None else fn(arrays[i].reshape(hs[i], ws[i], -1))
                    if res is None:
                        out_h.append(hs[i]); out_w.append(ws[i]); out_px.append(None)
                        continue
                    res = np.asarray(res)
                    out_h.append(int(res.shape[0])); out_w.append(int(res.shape[1])); out_px.append(res.reshape(-1))
                n = len(out_h)
                cols = [pa.array(keys[start:start + n], pa.string())]
                cols += [pa.array([v] * n, _CONSTANT_TYPES[type(v)][1]) for v in constants.values()]
                cols += [pa.array(out_h, pa.int32()), pa.array(out_w, pa.int32()), list_column(out_px, arrow_type)]
                cols += [batch.column(batch.schema.get_field_index(k)).slice(start, n) for k in keep]
                yield pa.RecordBatch.from_arrays(cols, names=[f.name for f in schema.fields])

    return images.select("image_prefix", "height", "width", "pixels", *keep).mapInArrow(run, schema)


def reflect101(i: np.ndarray, n: int) -> np.ndarray:
    """Mirror indexes into [0, n) without repeating the edge (…2 1 | 0 1 2 … n-1 | n-2 …)."""
    if n == 1:
        return np.zeros_like(i)
    period = 2 * (n - 1)
    j = np.abs(i) % period
    return np.where(j >= n, period - j, j)


def rotate_array(img: np.ndarray, degrees: float, integer: bool = True) -> np.ndarray:
    """Rotate about the centre ((w-1)/2, (h-1)/2), same size, bilinear, mirrored (reflect-101) border."""
    h, w = img.shape[:2]
    theta = np.deg2rad(degrees)
    a, b = np.cos(theta), np.sin(theta)
    cx, cy = (w - 1) / 2.0, (h - 1) / 2.0
    ys, xs = np.mgrid[0:h, 0:w].astype(np.float64)
    sx = a * (xs - cx) - b * (ys - cy) + cx
    sy = b * (xs - cx) + a * (ys - cy) + cy
    x0, y0 = np.floor(sx).astype(np.int64), np.floor(sy).astype(np.int64)
    fx, fy = (sx - x0)[..., None], (sy - y0)[..., None]
    xa, xb = reflect101(x0, w), reflect101(x0 + 1, w)
    ya, yb = reflect101(y0, h), reflect101(y0 + 1, h)
    src = img.astype(np.float64)
    out = ((1 - fy) * ((1 - fx) * src[ya, xa] + fx * src[ya, xb]) + fy * ((1 - fx) * src[yb, xa] + fx * src[yb, xb]))
    if integer:
        return np.clip(np.rint(out), 0, 65535).astype(np.int64)
    return out


def cubic_weights(n_in: int, n_out: int, a: float = -0.75) -> np.ndarray:
    """(n_out, n_in) bicubic resampling matrix with half-pixel centres and edge replication."""
    def kernel(d):
        d = np.abs(d)
        return np.where(d <= 1, (a + 2) * d ** 3 - (a + 3) * d ** 2 + 1,
                        np.where(d < 2, a * d ** 3 - 5 * a * d ** 2 + 8 * a * d - 4 * a, 0.0))
    src = (np.arange(n_out) + 0.5) * (n_in / n_out) - 0.5
    base = np.floor(src).astype(np.int64)
    t = src - base
    weights = np.zeros((n_out, n_in))
    for k in range(-1, 3):
        idx = np.clip(base + k, 0, n_in - 1)
        np.add.at(weights, (np.arange(n_out), idx), kernel(t - k))
    return weights


def resize_array(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bicubic resize (a = -0.75) of each band, rounded and clipped to 0..65535."""
    wy, wx = cubic_weights(img.shape[0], out_h), cubic_weights(img.shape[1], out_w)
    src = img.astype(np.float64)
    rows = np.tensordot(wy, src, axes=(1, 0))              # (out_h, w, C)
    out = np.tensordot(rows, wx, axes=(1, 1)).transpose(0, 2, 1)  # (out_h, out_w, C)
    return np.clip(np.rint(out), 0, 65535).astype(np.int64)


def calibrate_array(img: np.ndarray, means: Sequence[float], stds: Sequence[float]) -> np.ndarray:
    """z-score each band by its own moments, rescale to corpus moments, clip to 0..255 and truncate."""
    src = img.astype(np.float64)
    out = np.empty_like(src)
    for c in range(src.shape[2]):
        band = src[..., c]
        m, s = band.mean(), band.std()
        if s == 0 or means[c] is None or stds[c] is None:
            out[..., c] = np.nan
        else:
            out[..., c] = np.floor(np.clip((band - m) / s * stds[c] + means[c], 0, 255))
    return out


def rotate(images: DataFrame, *angles: int) -> DataFrame:
    """Each image rotated by each angle in degrees, named in ``angle``."""
    return map_image_variants(images, [({"angle": d}, partial(rotate_array, degrees=d)) for d in angles])


def resize(images: DataFrame, *sizes: int) -> DataFrame:
    """Each image resized to each square size, named in ``size``."""
    return map_image_variants(images, [({"size": n}, partial(resize_array, out_h=n, out_w=n)) for n in sizes])


def calibrate(images: DataFrame, means: Sequence[float], stds: Sequence[float]) -> DataFrame:
    return map_image_arrays(images, lambda a: calibrate_array(a, means, stds), "int")


# ---------------------------------------------------------------- per-pixel maps

def _as_float(a: np.ndarray) -> np.ndarray:
    return a.astype(np.float64)


def standardize_array(a: np.ndarray, means: Sequence[float | None], stds: Sequence[float | None]) -> np.ndarray:
    m = np.array([np.nan if v is None else v for v in means], dtype=np.float64)
    s = np.array([np.nan if (v is None or v == 0) else v for v in stds], dtype=np.float64)
    return (_as_float(a) - m) / s


def standardize(images: DataFrame, means: Sequence[float | None], stds: Sequence[float | None]) -> DataFrame:
    """(v - mean_c) / std_c per band as doubles; null where std_c is 0 or missing."""
    return map_image_arrays(images, lambda a: standardize_array(a, means, stds), "double")


def flip_array(a: np.ndarray, axis: str | None) -> np.ndarray:
    if axis == "horizontal":
        return a[:, ::-1, :]
    if axis == "vertical":
        return a[::-1, :, :]
    if axis == "both":
        return a[::-1, ::-1, :]
    return a


def flip(images: DataFrame, *axes: str) -> DataFrame:
    """Each image mirrored along each axis: 'horizontal' ((y, x) -> (y, w-1-x)), 'vertical' or 'both'."""
    return map_image_variants(images, [({"axis": axis}, partial(flip_array, axis=axis)) for axis in axes])


def minmax_array(a: np.ndarray) -> np.ndarray:
    lo, hi = int(a.min()), int(a.max())
    if hi == lo:
        return np.zeros_like(a)
    return np.rint((a.astype(np.int64) - lo) * 255.0 / (hi - lo)).astype(np.int64)


def minmax_rescale(images: DataFrame) -> DataFrame:
    """round((v - lo) * 255 / (hi - lo)), halves to even, with the image's own lo and hi; constant gives 0."""
    return map_image_arrays(images, minmax_array, "int")


def scale_signed_unit(images: DataFrame) -> DataFrame:
    """v / 127.5 - 1 as doubles."""
    return map_image_arrays(images, lambda a: _as_float(a) / 127.5 - 1.0, "double")


def window_array(a: np.ndarray, lo: int, hi: int) -> np.ndarray:
    return (np.clip(a.astype(np.int64), lo, hi) - lo) * 256 // (hi - lo + 1)


def window_to_uint8(images: DataFrame, lo: int, hi: int) -> DataFrame:
    """floor((clip(v, lo, hi) - lo) * 256 / (hi - lo + 1)) in integer arithmetic."""
    return map_image_arrays(images, lambda a: window_array(a, lo, hi), "int")


def stretch_array(a: np.ndarray, lo: int | None = None, hi: int | None = None) -> np.ndarray | None:
    v = a.astype(np.int64)
    lo = int(v.min()) if lo is None else lo
    hi = int(v.max()) if hi is None else hi
    if lo == hi:
        return None
    width = hi - lo - 1
    ramp = np.zeros_like(v) if width == 0 else (v - lo) * 255 // width
    return np.where(v < lo, 0, np.where(v >= hi, 255, ramp))


def stretch_to_uint8(images: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """0 below lo, 255 from hi, else floor((v - lo) * 255 / (hi - lo - 1)); bounds default to the image's range.

    A ramp of width zero gives 0; an image with lo = hi is rejected (null pixels).
    """
    return map_image_arrays(images, lambda a: stretch_array(a, lo, hi), "int")


def sigma_array(a: np.ndarray, means: Sequence[float], stds: Sequence[float], k: float, scale: int) -> np.ndarray:
    d = np.array([m + k * s for m, s in zip(means, stds)], dtype=np.float64)
    return np.clip(np.floor(_as_float(a) / d * scale), 0, 255)


def sigma_stretch(images: DataFrame, means: Sequence[float], stds: Sequence[float],
                  *settings: tuple[float, int]) -> DataFrame:
    """floor(v / (mean_c + k std_c) * scale), clipped to 0..255, for each setting (k, scale)."""
    return map_image_variants(images, [
        ({"k": k, "scale": scale}, partial(sigma_array, means=means, stds=stds, k=k, scale=scale))
        for k, scale in settings])


def optical_array(a: np.ndarray, optical_max: int) -> np.ndarray:
    return np.minimum(a.astype(np.int64) * 255 // optical_max, 255)


def optical_scale(images: DataFrame, *maxima: int) -> DataFrame:
    """min(255, floor(v * 255 / optical_max)) in integer arithmetic, for each optical maximum."""
    return map_image_variants(images, [({"optical_max": m}, partial(optical_array, optical_max=m)) for m in maxima])

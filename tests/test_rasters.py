"""Stacking band files into images: latest delivery wins, and bad patches get a reason."""

import datetime as dt

import numpy as np
import pyarrow as pa

from patchframe.functions.keys import BANDS
from patchframe.session import IMAGES_AT_ONCE
from patchframe.sources.codecs import encode_tiff_u16
from patchframe.sources.files import _decode_bands, _encode_bands
from patchframe.sources.rasters import (_stack_batches, decode_band_rasters, quarantine_with_deliveries,
                                        stack_images_with_reasons)

SCHEMA = "path string, modified_at timestamp, length bigint, content binary"


def _band(seed, h=4, w=5):
    return np.random.default_rng(seed).integers(0, 65536, size=h * w).astype(np.uint16)


def _file(prefix, band, pixels, when, h=4, w=5, **kw):
    blob = encode_tiff_u16(pixels, h, w, **kw)
    return (f"archive/{prefix}/{prefix}_{band}.tif", when, len(blob), bytearray(blob))


def test_stacking_keeps_latest_delivery_and_reports_bad_patches(spark):
    old, new = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    good = {b: _band(i) for i, b in enumerate(("B02", "B03", "B04"))}
    stale = _band(99)
    rows = []
    # patch "hot": delivered 200 times with an old B02, once with the current one
    rows += [_file("hot", "B02", stale, old)] * 200
    rows += [_file("hot", "B02", good["B02"], new, big_endian=True)]
    rows += [_file("hot", "B03", good["B03"], old, deflate=True), _file("hot", "B04", good["B04"], old)]
    rows += [_file("hot", "B04", good["B04"], old)]  # an identical copy listed twice
    rows += [_file("gap", "B02", good["B02"], old), _file("gap", "B04", good["B04"], old)]
    rows += [_file("odd", "B02", good["B02"], old), _file("odd", "B03", good["B03"], old),
             _file("odd", "B04", _band(5, 2, 2), old, h=2, w=2)]
    cut = _file("cut", "B03", good["B03"], old)
    rows += [_file("cut", "B02", good["B02"], old), (cut[0], cut[1], 12, cut[3][:12]),
             _file("cut", "B04", good["B04"], old)]
    rows += [_file("hot", "B09", _band(7), old)]  # a band the image table does not use
    files = spark.createDataFrame(rows, SCHEMA)

    out = {r["image_prefix"]: r for r in stack_images_with_reasons(files).collect()}
    assert set(out) == {"hot", "gap", "odd", "cut"}
    hot = out["hot"]
    assert hot["reason"] is None and (hot["height"], hot["width"]) == (4, 5)
    want = np.stack([good[b] for b in ("B02", "B03", "B04")], axis=1).reshape(-1)
    assert np.array_equal(np.array(hot["pixels"]), want.astype(np.int64))
    assert out["gap"]["reason"] == "missing band B03" and out["gap"]["pixels"] is None
    assert out["odd"]["reason"] == "bands differ in size"
    assert out["cut"]["reason"].startswith("band B03 undecodable")

    decoded = decode_band_rasters(files).where("image_prefix = 'hot'").collect()
    assert sorted(r["band"] for r in decoded) == ["B02", "B03", "B04"]
    b02 = next(r for r in decoded if r["band"] == "B02")
    assert b02["ok"] and np.array_equal(np.array(b02["pixels"]), good["B02"].astype(np.int64))


def test_quarantine_lists_reason_and_delivered_bands(spark):
    when = dt.datetime(2020, 1, 1)
    rows = [_file("gap", "B02", _band(1), when), _file("gap", "B04", _band(2), when),
            _file("gap", "B04", _band(2), when), _file("gap", "B01", _band(3), when)]
    rows += [_file("fine", b, _band(i), when) for i, b in enumerate(("B02", "B03", "B04"))]
    files = spark.createDataFrame(rows, SCHEMA)
    got = quarantine_with_deliveries(stack_images_with_reasons(files), files).collect()
    assert [(r["image_prefix"], r["reason"], r["bands_present"], r["files"]) for r in got] == \
        [("gap", "missing band B03", ["B02", "B04"], 3)]


def test_images_are_converted_a_few_at_a_time():
    blobs = [bytes(_file("p", band, _band(i), None)[3]) for i, band in enumerate(BANDS)]
    patches = pa.RecordBatch.from_arrays(
        [pa.array([f"p{i}" for i in range(40)]), *[pa.array([blob] * 40, pa.binary()) for blob in blobs]],
        names=["image_prefix", *BANDS])
    batches = list(_stack_batches([patches]))
    images = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
    stored = list(_encode_bands([images]))
    back = list(_decode_bands(stored))
    for found in (batches, stored, back):
        assert max(batch.num_rows for batch in found) <= IMAGES_AT_ONCE
    pixels = np.stack([_band(i) for i in range(3)], axis=1).reshape(-1).tolist()
    assert [row for batch in back for row in batch.to_pylist()] == [
        {"image_prefix": f"p{i}", "height": 4, "width": 5, "bands": BANDS, "pixels": pixels} for i in range(40)]

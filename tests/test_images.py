"""Image transforms against their definitions."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patchframe.operators import images as Im
from patchframe.session import limit_batches_for_images


def _one(spark, px, h, w):
    return spark.createDataFrame([("p", h, w, ["B02", "B03", "B04"], [int(v) for v in px])],
                                 "image_prefix string, height int, width int, bands array<string>, pixels array<int>")


def test_flip_fixture_and_double_flip(spark):
    df = _one(spark, [1, 2, 3, 4], 2, 2)
    got = {a: Im.flip(df, a).first()["pixels"] for a in ("horizontal", "vertical", "both")}
    assert got == {"horizontal": [2, 1, 4, 3], "vertical": [3, 4, 1, 2], "both": [4, 3, 2, 1]}
    img = _one(spark, list(range(4 * 5 * 3)), 4, 5)
    for axis in ("horizontal", "vertical", "both"):
        assert Im.flip(Im.flip(img, axis), axis).first()["pixels"] == list(range(60))


def test_display_maps_fixture(spark):
    df = _one(spark, [0, 104, 601, 1096, 1100], 1, 5)
    assert Im.window_to_uint8(df, 100, 1100).first()["pixels"] == [0, 1, 128, 254, 255]
    assert Im.stretch_array(np.array([0, 104, 601, 1096, 1100]), 100, 1100).tolist() == [0, 1, 127, 254, 255]
    assert Im.stretch_to_uint8(_one(spark, [7, 7, 7], 1, 1)).first()["pixels"] is None


def test_minmax_and_scales(spark):
    df = _one(spark, [10, 20, 30, 110, 60, 35], 1, 2)
    px = Im.minmax_rescale(df).first()["pixels"]
    assert min(px) == 0 and max(px) == 255 and px[4] == round(50 * 255 / 100)
    assert Im.minmax_rescale(_one(spark, [5, 5, 5], 1, 1)).first()["pixels"] == [0, 0, 0]
    assert Im.scale_signed_unit(_one(spark, [0, 255, 510], 1, 1)).first()["pixels"] == [-1.0, 1.0, 3.0]
    assert Im.optical_scale(_one(spark, [0, 2000, 4000], 1, 1), 2000).first()["pixels"] == [0, 255, 255]


def test_standardize_nulls_zero_std(spark):
    got = Im.standardize(_one(spark, [10, 20, 30], 1, 1), [10, 10, 10], [2, 0, None]).first()["pixels"]
    assert got == [0.0, None, None]


def test_rotate_right_angle_is_exact():
    img = np.arange(6 * 6 * 3).reshape(6, 6, 3)
    assert (Im.rotate_array(img, 90) == np.rot90(img, 1, axes=(0, 1))).all()
    assert (Im.rotate_array(img, 360) == img).all()


def _bicubic_reference(img, s):
    h, w, c = img.shape
    a = -0.75
    def k(d):
        d = abs(d)
        return (a + 2) * d ** 3 - (a + 3) * d ** 2 + 1 if d <= 1 else (a * d ** 3 - 5 * a * d ** 2 + 8 * a * d - 4 * a if d < 2 else 0)
    out = np.zeros((s, s, c))
    for y in range(s):
        for x in range(s):
            sx, sy = (x + 0.5) * w / s - 0.5, (y + 0.5) * h / s - 0.5
            x0, y0 = int(np.floor(sx)), int(np.floor(sy))
            acc = np.zeros(c)
            for j in range(-1, 3):
                for i in range(-1, 3):
                    yy, xx = min(max(y0 + j, 0), h - 1), min(max(x0 + i, 0), w - 1)
                    acc += k(sy - (y0 + j)) * k(sx - (x0 + i)) * img[yy, xx]
            out[y, x] = acc
    return np.clip(np.rint(out), 0, 65535)


@pytest.mark.parametrize("size", [5, 13])
def test_resize_matches_definition(size):
    img = np.random.default_rng(1).integers(0, 65536, size=(7, 6, 3))
    ref = _bicubic_reference(img, size)
    got = Im.resize_array(img, size, size)
    assert np.abs(got - ref).max() <= 1


def test_map_images_changes_size(spark):
    df = _one(spark, list(range(12)), 2, 2)
    out = Im.map_image_arrays(df, lambda a: a[:1], "int").first()
    assert (out["height"], out["width"], out["pixels"]) == (1, 2, list(range(6)))


def test_all_variants_of_an_image_take_one_pass(spark):
    df = _one(spark, list(range(12)), 2, 2)
    got = {r["axis"]: r["pixels"] for r in Im.flip(df, "horizontal", "vertical").collect()}
    assert got == {"horizontal": [3, 4, 5, 0, 1, 2, 9, 10, 11, 6, 7, 8], "vertical": [6, 7, 8, 9, 10, 11, 0, 1, 2, 3, 4, 5]}
    assert {r["size"]: len(r["pixels"]) for r in Im.resize(df, 1, 3).collect()} == {1: 3, 3: 27}
    stretched = Im.sigma_stretch(df, [10.0] * 3, [4.0] * 3, (0.5, 24), (0.0, 255))
    assert {(r["k"], r["scale"]): r["pixels"][11] for r in stretched.collect()} == {(0.5, 24): 22, (0.0, 255): 255}
    assert stretched._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1


def test_python_gets_few_large_images_at_a_time(spark):
    limit_batches_for_images(spark)
    pixels = F.array_repeat(F.col("id").cast("int"), 120 * 120 * 3).alias("pixels")
    sizes = spark.range(0, 100, 1, 1).select(pixels).mapInArrow(
        lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.num_rows]), pa.array([b.nbytes])], ["rows", "bytes"])
                         for b in batches), "rows long, bytes long").collect()
    assert sum(r["rows"] for r in sizes) == 100 and max(r["bytes"] for r in sizes) < 5 << 20

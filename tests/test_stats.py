"""Exact pixel statistics: known cases, no overflow, and NumPy brute force on real rasters."""

import math

import numpy as np
from pyspark.sql import functions as F

from patchframe.operators import stats as S
from patchframe.plans import image_jobs
from patchframe.plans.image_jobs import images_of
from patchframe.sources.rasters import decode_band_rasters
from patchframe.sources.tables import read_table


def _images(spark, arrays, h, w):
    rows = [(f"p{i}", h, w, ["B02", "B03", "B04"], [int(v) for v in a.reshape(-1)]) for i, a in enumerate(arrays)]
    return spark.createDataFrame(rows, "image_prefix string, height int, width int, bands array<string>, "
                                       "pixels array<int>")


def test_constant_images_full_size(spark):
    img = np.stack([np.full((120, 120), c) for c in (1, 2, 3)], axis=-1)
    stats = {r["band"]: r for r in S.band_stats(_images(spark, [img] * 100, 120, 120)).collect()}
    for band, c in (("B02", 1), ("B03", 2), ("B04", 3)):
        r = stats[band]
        assert r["pixels"] == 100 * 14400 and r["mean"] == c and r["std"] == 0 and r["min"] == c and r["max"] == c


def test_population_std_without_overflow(spark):
    img = np.array([0, 0, 0, 0, 0, 0, 65535, 65535, 65535, 65535, 65535, 65535]).reshape(2, 2, 3)
    r = S.band_stats(_images(spark, [img], 2, 2)).where("band = 'B02'").first()
    assert r["mean"] == 32767.5 and r["std"] == 32767.5


def test_saturated_corpus_sums_stay_exact(spark):
    img = np.full((120, 120, 3), 65535)
    r = S.pixel_totals(spark.createDataFrame(
        [("p", f"p{i}", "B02", True, 120, 120, [65535] * 14400) for i in range(8)],
        "path string, image_prefix string, band string, ok boolean, height int, width int, pixels array<int>")).first()
    assert r["rasters"] == 8 and int(r["pixel_sum"]) == 8 * 14400 * 65535
    assert S.band_stats(_images(spark, [img] * 3, 120, 120)).first()["std"] == 0


def test_band_stats_match_numpy_on_real_rasters(spark, sf001):
    images = images_of(spark, sf001)
    got = {r["band"]: r for r in S.band_stats(images).collect()}
    arr = np.array([r["pixels"] for r in images.collect()], dtype=np.float64).reshape(-1, 3)
    for c, band in enumerate(["B02", "B03", "B04"]):
        assert abs(got[band]["mean"] - arr[:, c].mean()) < 1e-6
        assert abs(got[band]["std"] - arr[:, c].std()) < 1e-6
        assert got[band]["min"] == arr[:, c].min() and got[band]["max"] == arr[:, c].max()
    rasters = {r["band"]: r for r in S.band_stats_from_rasters(
        decode_band_rasters(read_table(spark, sf001, "band_files"))).collect()}
    assert set(rasters) == {"B02", "B03", "B04"}


def test_quartiles_exact_and_approximate(spark, sf001):
    images = images_of(spark, sf001)
    members = images.select("image_prefix", F.lit("all").alias("cohort"))
    exact = {r["band"]: r for r in S.pixel_quartiles(images, members).collect()}
    approx = {r["band"]: r for r in S.approx_pixel_quartiles(images, members).collect()}
    arr = np.array([r["pixels"] for r in images.collect()]).reshape(-1, 3)
    for c, band in enumerate(["B02", "B03", "B04"]):
        v = np.sort(arr[:, c])
        n = v.size
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert abs(exact[band][name] - np.percentile(v, p * 100)) < 1e-9
            a = approx[band][name]
            assert np.sum(v < a) <= (p + 0.01) * n and np.sum(v <= a) >= (p - 0.01) * n


def test_cohorts_overlap_and_count_once(spark):
    imgs = _images(spark, [np.full((2, 2, 3), 10), np.full((2, 2, 3), 20)], 2, 2)
    members = spark.createDataFrame([("p0", "x"), ("p0", "x"), ("p1", "x"), ("p1", "y")], "image_prefix string, cohort string")
    got = {(r["cohort"], r["band"]): r for r in S.cohort_band_stats(imgs, members).collect()}
    assert got[("x", "B02")]["pixels"] == 8 and got[("x", "B02")]["mean"] == 15
    assert got[("y", "B04")]["mean"] == 20


def test_batch_profile_matches_numpy(spark):
    arrays = [np.full((2, 2, 3), v) + np.arange(12).reshape(2, 2, 3) for v in (0, 100, 65000)]
    imgs = _images(spark, arrays, 2, 2)
    batches = spark.createDataFrame([(0, 0, "p0"), (0, 0, "p1"), (0, 1, "p2"), (1, 0, "p2")],
                                    "epoch int, batch_id bigint, image_prefix string")
    got = {(r["epoch"], r["batch_id"]): r for r in S.batch_profile(batches, imgs).collect()}
    both = np.concatenate([arrays[0].reshape(-1), arrays[1].reshape(-1)]).astype(float)
    r = got[(0, 0)]
    assert r["size"] == 2 and abs(r["mean"] - both.mean()) < 1e-9 and abs(r["std"] - both.std()) < 1e-9
    assert (r["min"], r["max"]) == (0, 111) and got[(1, 0)]["size"] == 1 and got[(0, 1)]["min"] == 65000


def test_cohort_image_stats_match_numpy(spark):
    rng = np.random.default_rng(3)
    arrays = [rng.integers(0, 65536, size=(3, 4, 3)) for _ in range(9)]
    arrays.append(np.full((3, 4, 3), 65535))  # a saturated image
    images = _images(spark, arrays, 3, 4)
    member_rows = [(f"p{i}", "cloud" if i % 2 else "no_cloud") for i in range(10)]
    member_rows += [("p0", "snow"), ("p3", "snow"), ("p3", "snow"), ("p8", "flat")]
    members = spark.createDataFrame(member_rows, "image_prefix string, cohort string")
    got = {(r["image_prefix"], r["cohort"]): r for r in S.cohort_image_stats(images, members, 1.0).collect()}
    assert len(got) == 13
    means = {f"p{i}": a.mean() for i, a in enumerate(arrays)}
    for cohort in ("cloud", "no_cloud", "snow", "flat"):
        keys = sorted({k for k, c in member_rows if c == cohort})
        m = np.array([means[k] for k in keys])
        srt = np.sort(m)
        for k in keys:
            r = got[(k, cohort)]
            assert np.isclose(r["mean"], means[k]) and np.isclose(r["std"], arrays[int(k[1:])].std())
            assert r["cohort_images"] == len(keys)
            assert np.isclose(r["cohort_mean"], m.mean()) and np.isclose(r["cohort_std"], m.std())
            for col, p in (("cohort_q1", 0.25), ("cohort_median", 0.5), ("cohort_q3", 0.75)):
                assert np.isclose(r[col], srt[int(np.ceil(p * len(srt))) - 1])
            if m.std() > 0:
                z = (means[k] - m.mean()) / m.std()
                assert np.isclose(r["z"], z) and r["outlier"] == (abs(z) > 1.0)
            else:
                assert r["z"] is None and r["outlier"] is False


def test_training_statistics_cover_the_training_images_only(spark, sf001):
    names = sorted(r[0] for r in images_of(spark, sf001).select("image_prefix").collect())
    listed = [(n, "TRAIN" if i % 2 else "TEST") for i, n in enumerate(names)] * 2  # a made-up manifest with repeats
    manifest = spark.createDataFrame(listed, "image_prefix string, set string")
    images = images_of(spark, sf001).where(F.col("image_prefix").isin(names[1::2])).select("pixels").collect()
    pixels = np.concatenate([np.array(r["pixels"]).reshape(-1, 3) for r in images])
    got = {r["band"]: r for r in image_jobs.training_band_stats(images_of(spark, sf001), manifest).collect()}
    for c, band in enumerate(["B02", "B03", "B04"]):
        assert math.isclose(got[band]["mean"], pixels[:, c].mean()) and math.isclose(got[band]["std"], pixels[:, c].std())
        assert (got[band]["min"], got[band]["max"]) == (pixels[:, c].min(), pixels[:, c].max())


def test_value_counts_add_up_over_images_and_overlapping_cohorts(spark):
    from patchframe.operators import histograms as H
    images = [("a", [0, 65535, 7, 0, 9, 7]), ("b", [0, 1, 1]), ("none", None)]
    members = [("a", "x"), ("a", "x"), ("b", "x"), ("b", "y"), ("none", "y"), ("missing", "x")]
    counts = H.pixel_value_counts(spark.createDataFrame(images, "image_prefix string, pixels array<int>"),
                                  spark.createDataFrame(members, "image_prefix string, cohort string"))
    assert {tuple(r) for r in counts.collect()} == {
        ("x", "B02", 0, 3), ("x", "B03", 65535, 1), ("x", "B03", 9, 1), ("x", "B03", 1, 1), ("x", "B04", 7, 2),
        ("x", "B04", 1, 1), ("y", "B02", 0, 1), ("y", "B03", 1, 1), ("y", "B04", 1, 1)}

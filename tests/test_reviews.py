"""Reports on models and acquisitions, with expected values worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest

from patchframe.functions.labels import MULTI_HOT_ORDER
from patchframe.operators import metrics as Mt
from patchframe.operators.calibration import calibrate_scores, fit_calibration
from patchframe.operators.catalog import acquisition_report
from patchframe.operators.ground import overlapping_ground
from patchframe.sources.metadata import latest_corners, string_labels

SCORES = "model string, set string, image_prefix string, label int, probability double"
CATALOG = "image_prefix string, has_snow int, has_cloud_and_shadow int, binarized_labels array<int>"


def _hot(*names):
    return [int(c in names) for c in MULTI_HOT_ORDER]


def test_threshold_has_the_best_validation_f1(spark):
    rows = [("m", "VALIDATION", "a", 1, 0.9), ("m", "VALIDATION", "b", 0, 0.6), ("m", "VALIDATION", "c", 1, 0.5),
            ("m", "VALIDATION", "d", 0, 0.3), ("m", "VALIDATION", "e", 1, 0.25), ("m", "TEST", "f", 1, 0.7),
            ("m", "TEST", "g", 0, 0.5), ("m", "TEST", "h", 1, 0.1), ("none", "TEST", "a", 1, 0.7)]
    got = {r["model"]: r for r in Mt.choose_threshold(spark.createDataFrame(rows, SCORES)).collect()}
    # F1 is 2/4 at 0.9, 2/5 at 0.6, 4/6 at 0.5 and 4/7 at 0.3; 0.25 is no candidate
    assert got["m"].asDict() == {"model": "m", "threshold": 0.5, "precision_valid": 2 / 3, "recall_valid": 2 / 3,
                                 "precision_test": 0.5, "recall_test": 0.5}
    assert got["none"]["threshold"] is None and got["none"]["precision_test"] is None


def test_leaked_patches_are_those_of_the_same_models_training(spark):
    rows = [("m", "TRAIN", "a", None, None), ("other", "TRAIN", "b", 1, 0.9), ("m", "TEST", "a", 1, 0.9),
            ("m", "TEST", "b", 1, 0.2), ("m", "TEST", "b", 1, 0.2), ("m", "VALIDATION", "a", 0, 0.9)]
    got = Mt.held_out_leakage(Mt.mark_leaked(spark.createDataFrame(rows, SCORES))).orderBy("set").collect()
    assert [tuple(r) for r in got] == [("m", "TEST", 2, 1, 0.5, 0.0), ("m", "VALIDATION", 1, 1, 0.0, None)]


def test_errors_count_once_per_class(spark):
    scores = spark.createDataFrame([("m", "TEST", "a", 0, 0.9), ("m", "TEST", "b", 1, 0.1), ("m", "TEST", "c", 1, 0.9),
                                    ("m", "TEST", "unknown", 1, 0.1)], SCORES)
    catalog = spark.createDataFrame([("a", 0, 0, _hot("Pastures", "Airports")), ("b", 0, 1, _hot("Pastures")),
                                     ("c", 0, 1, _hot())], CATALOG)
    got = Mt.errors_by_land_cover(scores, catalog).orderBy("land_cover").collect()
    assert [tuple(r) for r in got] == [("m", "TEST", "Airports", 1, 1, 0, 1.0), ("m", "TEST", "Pastures", 2, 1, 1, 1.0)]


def test_score_buckets_follow_the_score_order_and_split_confident_scores(spark):
    tail = [i * 1e-6 for i in range(1, 2000)]
    values = sorted([-1.0, 0.0, 1e-40, 0.5, 1.0, 2.0] + tail + [1 - t for t in tail] + [i / 999 for i in range(1000)])
    rows = spark.createDataFrame([(v,) for v in values], "p double")
    buckets = [r[0] for r in rows.orderBy("p").select(Mt.score_bucket(rows.p)).collect()]
    assert buckets == sorted(buckets)
    assert max(buckets.count(b) for b in set(buckets)) < len(values) / 50


def test_acquisitions_count_patches_with_and_without_images(spark):
    key = "S2A_MSIL2A_20170613T101031_"
    catalog = spark.createDataFrame([(key + "1_1", 0, 0, _hot()), (key + "1_2", 1, 1, _hot()),
                                     (key + "1_3", 0, 0, _hot()), ("odd_key", 1, 0, _hot())], CATALOG)
    images = spark.createDataFrame([(key + "1_1",), (key + "9_9",), ("S2A_MSIL2A_20171313T101031_1_1",)],
                                   "image_prefix string")
    got = {r["product"]: r for r in acquisition_report(catalog, images).collect()}
    assert tuple(got[key[:-1]])[1:] == (dt.datetime(2017, 6, 13, 10, 10, 31), 3, 2, 1, 1, 2, 1, 2 / 3)
    assert tuple(got["odd_key"])[1:] == (None, 1, 0, 0, 1, 0, 0, 0.0)
    assert tuple(got["S2A_MSIL2A_20171313T101031"])[1:] == (None, 0, 1, 0, 0, 0, 0, None)


@pytest.mark.parametrize("content, labels", [
    ('{"labels": ["a, \\"b\\"", "c"]}', ['a, "b"', "c"]), ('{"labels": []}', []), ('{"labels": [1, 2]}', None),
    ('{"labels": ["a", null]}', None), ('{"labels": "a"}', None), ('{"labels": ["a"]} xyz', None), ("[]", None)])
def test_labels_must_be_strings(spark, content, labels):
    rows = spark.createDataFrame([(content,)], "content string")
    assert rows.select(string_labels(rows.content)).first()[0] == labels


def test_calibrated_scores_take_the_step_below(spark):
    columns = "model string, image_prefix string, scored_at timestamp, label int, probability double"
    valid = [("m", str(i), None, y, p) for i, (y, p) in enumerate([(0, 0.1), (1, 0.4), (0, 0.6), (1, 0.8)])]
    test = [("m", "a", None, 1, 0.7), ("m", "b", None, 1, 0.05), ("m", "c", None, 0, 1.0), ("new", "d", None, 0, 0.5),
            ("m", "e", None, None, 0.7), ("m", "f", None, 1, float("nan")), ("m", "a", None, 1, 0.7)]
    steps = fit_calibration(spark.createDataFrame(valid + valid[:1], columns))
    got = {r["image_prefix"]: r["calibrated"] for r in calibrate_scores(spark.createDataFrame(test, columns), steps).collect()}
    assert got == {"a": 0.5, "b": 0.0, "c": 1.0, "d": None}


def test_calibration_is_the_closest_rising_function(spark):
    draw = np.random.default_rng(5)
    scores = np.round(draw.random(400), 2)
    labels = (draw.random(400) < scores).astype(int)
    rows = spark.createDataFrame([("m", str(i), int(y), float(p)) for i, (y, p) in enumerate(zip(labels, scores))],
                                 "model string, image_prefix string, label int, probability double")
    steps = sorted((r["start"], r["chance"]) for r in fit_calibration(rows).collect())
    values = np.unique(scores)
    pos, n = (np.array([w[scores == v].sum() for v in values]) for w in (labels, np.ones(400)))
    for i, value in enumerate(values):  # the highest, over all starts, of the lowest mean from there past i
        best = max(min(pos[a:b].sum() / n[a:b].sum() for b in range(i + 1, len(values) + 1)) for a in range(i + 1))
        assert [chance for start, chance in steps if start <= value][-1] == pytest.approx(best)


def test_overlaps_of_small_and_large_patches_equal_all_pairs(spark):
    draw = np.random.default_rng(3)
    def patches(name: str, count: int) -> list[tuple]:
        sides = draw.choice([10, 1200, 1200, 5000, 90000], (count, 2))
        corners = draw.integers(-20, 20, (count, 2)) * 600
        return [(f"{name}{i}", "ab"[i % 2], int(x), int(y), int(x + w), int(y - h))
                for i, ((x, y), (w, h)) in enumerate(zip(corners, sides))]
    held, train = patches("h", 60), patches("t", 90)
    train += [("t_twin", *train[4][1:]), ("t_flat", "a", 0, 0, 0, -10), ("t_null", None, 0, 0, 10, -10)]
    columns = "image_prefix string, projection string, ulx long, uly long, lrx long, lry long"
    expected = {}
    for key, proj, x0, y0, x1, y1 in held:
        shares = [(-max(0, min(x1, b[4]) - max(x0, b[2])) * max(0, min(y0, b[3]) - max(y1, b[5])) / ((x1 - x0) * (y0 - y1)), b[0])
                  for b in train if b[1] == proj and b[2] < b[4] and b[5] < b[3]]
        shares = sorted(s for s in shares if s[0] < 0)
        if shares:
            expected[key] = (len(shares), -shares[0][0], shares[0][1])
    got = overlapping_ground(spark.createDataFrame(held, columns), spark.createDataFrame(train, columns)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected and expected
    assert overlapping_ground(spark.createDataFrame([], columns), spark.createDataFrame([], columns)).isEmpty()


def test_projections_are_compared_by_a_short_digest(spark):
    """Made-up metadata: two patches share a long projection text, one has another, one has none."""
    texts = {"a": "zone 32 " * 100, "b": "zone 32 " * 100, "c": "zone 33 " * 100, "d": None}
    at = {"ulx": 0, "uly": 10, "lrx": 10, "lry": 0}
    rows = [(f"archive/{k}/{k}_labels_metadata.json", json.dumps({"labels": [], "projection": v, "coordinates": at}), dt.datetime(2026, 1, 1))
            for k, v in texts.items()]
    files = spark.createDataFrame(rows, "file_path string, content string, modified_at timestamp")
    found = {r["image_prefix"]: r["projection"] for r in latest_corners(files).collect()}
    assert found["a"] == found["b"] != found["c"] and found["d"] is None and len(found["a"]) == 32

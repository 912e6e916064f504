"""Models fitted together, buckets by patch key, and classifiers on features of a frozen model."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from patchframe.operators.supplied_model import features_from_model
from patchframe.plans.image_jobs import images_of
from patchframe.plans.manifest_jobs import manifest_of
from patchframe.plans.transfer_jobs import train_on_frozen_features
from patchframe.sources.keyed_tables import read_keyed, write_keyed

ROWS = "features array<double>, targets array<int>, training boolean"


@pytest.fixture(scope="module")
def points(spark):
    """300 made-up points; target 0 follows the first feature, target 1 the sum of the others."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 5))
    y = np.stack((x[:, 0] > 0, x[:, 1:].sum(axis=1) > 1), axis=1).astype(int)
    rows = [(a.tolist(), b.tolist(), i % 5 > 0) for i, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, ROWS).repartition(3).persist(), x, y


def log_loss(x, y, weights, intercept):
    odds = x @ weights + intercept
    return np.mean(np.logaddexp(0, odds) - y * odds)


def test_joins_leave_stored_images_in_place(spark, sf001):
    manifest, images = manifest_of(spark, sf001), images_of(spark, sf001)
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for key in keys:
        spark.conf.set(key, "-1")
    try:
        plan = images.join(manifest, "image_prefix")._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in keys:
            spark.conf.unset(key)
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1 and plan.index("Bucketed: true") < plan.index("Exchange hashpartitioning")


def test_keyed_tables_are_found_by_new_sessions(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_keyed(spark, path) is None
    write_keyed(spark.range(50).select(F.col("id").cast("string").alias("k"), F.array("id").alias("v")), path, "k")
    table = read_keyed(spark, path)
    assert table.count() == 50
    name = next(t.name for t in spark.catalog.listTables() if t.name.startswith("keyed_") and spark.table(t.name).columns == ["k", "v"])
    spark.sql(f"DROP TABLE {name}")
    again = read_keyed(spark, path)
    assert again.schema == table.schema and {r["v"][0] for r in again.collect()} == set(range(50))


def test_classifier_on_frozen_features_is_stored_and_reused(spark, sf001, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()

    def load(path):
        import uuid
        (calls / uuid.uuid4().hex).touch()

    brightness = lambda model, images: images.mean(axis=(1, 2))
    first = train_on_frozen_features(spark, sf001, "brightness", "", load, brightness, hidden=(16,)).toPandas()
    loads = len(list(calls.iterdir()))
    again = train_on_frozen_features(spark, sf001, "brightness", "", load, brightness, hidden=(16,)).toPandas()
    assert loads and len(list(calls.iterdir())) == loads
    assert first.sort_values("image_prefix").probability.tolist() == again.sort_values("image_prefix").probability.tolist()
    assert len(first) == manifest_of(spark, sf001).count() and {len(f) for f in first.features} == {3}
    darkest = train_on_frozen_features(spark, sf001, "darkest", "", load, lambda m, x: x.min(axis=(1, 2, 3))[:, None], hidden=(4,))
    assert {len(r["features"]) for r in darkest.collect()} == {1}


def test_images_with_nulls_have_no_features(spark):
    images = spark.createDataFrame([("a", 1, 2, [1.0, 2.0]), ("b", 1, 2, [1.0, None])],
                                   "image_prefix string, height int, width int, pixels array<double>")
    found = features_from_model(images, "", lambda path: 2.0, lambda m, x: m * x.reshape(len(x), -1))
    assert {r["image_prefix"]: r["features"] for r in found.collect()} == {"a": [2.0, 4.0], "b": None}

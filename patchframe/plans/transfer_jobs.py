"""Transfer learning: a cloud classifier on image features from a model trained elsewhere and left unchanged."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.operators import models as Md
from patchframe.operators.images import map_image_arrays
from patchframe.operators.supplied_model import features_from_model
from patchframe.plans.image_jobs import images_of
from patchframe.plans.manifest_jobs import manifest_of
from patchframe.plans.model_jobs import MODEL_INPUTS, model_path
from patchframe.plans.stages import materialized

SCHEMA = "image_prefix string, set string, label int, features array<double>, probability double, prediction int"


def frozen_features(spark: SparkSession, source_dir: str, name: str, weights: str, load: Callable[[str], Any],
                    extract: Callable[[Any, np.ndarray], np.ndarray], means: list, stds: list) -> DataFrame:
    """(image_prefix, features) of the manifest's images, computed once per frozen model ``name`` and input version."""
    def build() -> DataFrame:
        images = images_of(spark, source_dir).join(manifest_of(spark, source_dir), "image_prefix", "left_semi")
        standard = map_image_arrays(images, partial(Md.standardize_or_zero, means=means, stds=stds), "double")
        return features_from_model(standard, weights, load, extract)
    return materialized(spark, source_dir, f"frozen_features/{name}", MODEL_INPUTS, build)


def train_on_frozen_features(spark: SparkSession, source_dir: str, name: str, weights: str, load: Callable[[str], Any],
                             extract: Callable[[Any, np.ndarray], np.ndarray], hidden: Sequence[int] = (2048,),
                             seed: int = 7) -> DataFrame:
    """Fit (or load) a classifier with hidden layers on a frozen model's features and score every manifest patch.

    ``name`` stands for the frozen model and its version: features and classifier are kept
    apart from those of other models. ``weights`` is where its files lie; ``load`` and
    ``extract`` are those of ``features_from_model`` and get images standardized with the
    TRAIN statistics. No rows without TRAIN patches.
    """
    manifest = manifest_of(spark, source_dir).select(
        "image_prefix", "set", (F.col("label") == "has_cloud_and_shadow").cast("int").alias("label"))
    keys = manifest.where(F.col("set") == "TRAIN")
    if keys.isEmpty():
        return spark.createDataFrame([], SCHEMA)
    path = model_path(spark, source_dir, f"frozen-{name}")
    bundle = Md.load_bundle(spark, path)
    means, stds = (bundle.means, bundle.stds) if bundle else Md.training_moments(images_of(spark, source_dir), keys)
    stored = frozen_features(spark, source_dir, name, weights, load, extract, means, stds)
    rows = stored.where("features is not null").join(manifest, "image_prefix").select(
        "image_prefix", "set", "label", F.col("features").alias("values"), array_to_vector("features").alias("features"))
    if bundle is None:
        train = rows.where(F.col("set") == "TRAIN").withColumn("label", F.col("label").cast("double")).persist()
        try:
            width = train.first()["features"].size
            model = Md.fit_mlp(train, width, hidden=hidden, seed=seed, max_iter=20, solver="l-bfgs")
        finally:
            train.unpersist()
        bundle = Md.Bundle(model, means, stds, "neural")
        Md.save_bundle(spark, bundle, path)
    return Md.score(bundle.model, rows).select(
        "image_prefix", "set", "label", F.col("values").alias("features"), "probability", "prediction")

"""Scores and features of images from a model trained elsewhere, through the caller's own functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patchframe.operators.images import _rows

SCORE_SCHEMA = "image_prefix string, probability double, prediction int"
FEATURE_SCHEMA = "image_prefix string, features array<double>"


def _apply(batches: Iterator[pa.RecordBatch], model_path: str, load: Callable[[str], Any],
           call: Callable[[Any, np.ndarray], np.ndarray]) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Each batch with the model's output per image; None for images with a null value, which never reach the model."""
    model = None
    for batch in batches:
        cols = batch.select(["height", "width"]).to_pydict()
        pixels = _rows(batch)
        by_size: dict[tuple[int, int], list[int]] = {}
        for i, px in enumerate(pixels):
            if px is not None and not np.isnan(px).any():
                by_size.setdefault((cols["height"][i], cols["width"][i]), []).append(i)
        found: list = [None] * len(pixels)
        for (height, width), rows in by_size.items():
            model = load(model_path) if model is None else model
            outputs = np.asarray(call(model, np.stack([pixels[i].reshape(height, width, -1) for i in rows])))
            if len(outputs) != len(rows):
                raise ValueError(f"the model returned shape {outputs.shape} for {len(rows)} images")
            for i, output in zip(rows, outputs):
                found[i] = output
        yield batch, found


def score_with_model(images: DataFrame, model_path: str, load: Callable[[str], Any],
                     predict: Callable[[Any, np.ndarray], np.ndarray]) -> DataFrame:
    """``probability`` and ``prediction`` (1 when probability >= 0.5) of every image.

    Each task calls ``load(model_path)`` once, then ``predict(model, batch)``
    with float images of one size (n x height x width x channels), which must
    return n probabilities. ``model_path`` must be readable by all executors.
    An image with a null value does not reach the model and gets nulls.
    """
    def run(batches):
        for batch, found in _apply(batches, model_path, load, predict):
            scores = [None if p is None else float(p) for p in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("image_prefix"), pa.array(scores, pa.float64()),
                 pa.array([None if p is None else int(p >= 0.5) for p in scores], pa.int32())],
                names=["image_prefix", "probability", "prediction"])

    return images.select("image_prefix", "height", "width", "pixels").mapInArrow(run, SCORE_SCHEMA)


def features_from_model(images: DataFrame, model_path: str, load: Callable[[str], Any],
                        extract: Callable[[Any, np.ndarray], np.ndarray]) -> DataFrame:
    """``features`` of every image, as a model trained elsewhere sees it.

    Like ``score_with_model``, but ``extract(model, batch)`` returns one row of
    numbers per image, all equally long. An image with a null value gets null.
    """
    def run(batches):
        for batch, found in _apply(batches, model_path, load, extract):
            rows = [None if row is None else np.asarray(row, np.float64).reshape(-1) for row in found]
            yield pa.RecordBatch.from_arrays([batch.column("image_prefix"), pa.array(rows, pa.list_(pa.float64()))],
                                             names=["image_prefix", "features"])

    return images.select("image_prefix", "height", "width", "pixels").mapInArrow(run, FEATURE_SCHEMA)

"""Scores turned into chances: the best non-decreasing fit of labels to scores, per model."""

from __future__ import annotations

from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchframe.operators.metrics import clean_scores, score_bucket

_STEPS = "model string, start double, pos long, rows long"


def _pool(groups: pd.DataFrame) -> pd.DataFrame:
    """Merge neighbours, in score order, until the share of positives rises from each step to the next."""
    steps: list[list] = []
    for start, pos, rows in groups.sort_values("start")[["start", "pos", "rows"]].itertuples(index=False):
        step = [start, int(pos), int(rows)]
        while steps and steps[-1][1] * step[2] >= step[1] * steps[-1][2]:
            before = steps.pop()
            step = [before[0], before[1] + step[1], before[2] + step[2]]
        steps.append(step)
    return pd.DataFrame(steps, columns=["start", "pos", "rows"])


def fit_calibration(scores: DataFrame) -> DataFrame:
    """(model, start, chance): steps of the non-decreasing function closest to the labels in squared error.

    Scores are counted per distinct value and merged within ranges of scores
    first; merging the few steps that remain gives the same function, so no
    task sees all scores of a model.
    """
    def pool(key: tuple[Any, ...], groups: pd.DataFrame) -> pd.DataFrame:
        return _pool(groups).assign(model=key[0])[["model", "start", "pos", "rows"]]

    counts = clean_scores(scores).groupBy("model", F.col("probability").alias("start")).agg(
        F.sum("label").cast("long").alias("pos"), F.count("*").alias("rows"))
    ranges = counts.groupBy("model", score_bucket(F.col("start")).alias("range")).applyInPandas(pool, _STEPS)
    steps = ranges.groupBy("model").applyInPandas(pool, _STEPS)
    return steps.select("model", "start", (F.col("pos") / F.col("rows")).alias("chance"))


def calibrate_scores(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """Distinct valid scores with their ``calibrated`` chance; null for a model without steps.

    Between two fitted scores the lower one's chance counts, below all of them the first.
    """
    functions = steps.groupBy("model").agg(F.sort_array(F.collect_list(F.struct("start", "chance"))).alias("steps"))
    reached = F.filter("steps", lambda step: step["start"] <= F.col("probability"))
    step = F.coalesce(F.try_element_at(reached, F.lit(-1)), F.try_element_at("steps", F.lit(1)))
    return clean_scores(scores).join(functions, "model", "left").select(
        "model", "image_prefix", "scored_at", "label", "probability", step["chance"].alias("calibrated"))

"""Per-epoch shuffles, batches and augmentation parameters for training feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchframe.functions.seeded import u
from patchframe.operators.sampling import rank_by_hash

FLIP_KINDS = ["vertical", "horizontal", "both"]


def epoch_shuffle(rows: DataFrame, epochs: int = 3, key: str = "image_prefix") -> DataFrame:
    """For each epoch e, ``position`` is the rank of u(key, 'epoch' + e), ties by key.

    Every epoch is a permutation of the input; rows keep their other columns
    (an image stays with its label).
    """
    per_epoch = rows.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    order = u(F.col(key), F.concat(F.lit("epoch"), F.col("epoch").cast("string")))
    ranked = rank_by_hash(per_epoch, order, key, by=["epoch"])
    return ranked.select(F.col("epoch").cast("int"), "position", *[c for c in rows.columns])


def assign_batches(shuffled: DataFrame, batch_size: int = 128) -> DataFrame:
    """batch_id = position div batch_size, index_in_batch = position mod batch_size; the last batch may be short."""
    return shuffled.select(
        "epoch", (F.col("position") / F.lit(batch_size)).cast("bigint").alias("batch_id"),
        (F.col("position") % batch_size).cast("int").alias("index_in_batch"),
        *[c for c in shuffled.columns if c not in ("epoch", "position")])


def random_augment_params(rows: DataFrame, epochs: int = 3, key: str = "image_prefix") -> DataFrame:
    """Per row and epoch: a flip kind with probability 1/2 and an angle 1..360 with probability 1/2.

    With k = key + ':' + epoch: no flip when u(k,'flip') >= 0.5, else
    vertical/horizontal/both by floor(3 u(k,'flip_kind')); no rotation when
    u(k,'rotate') >= 0.5, else 1 + floor(360 u(k,'angle')).
    """
    per_epoch = rows.select(key, F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
    k = F.concat(F.col(key), F.lit(":"), F.col("epoch").cast("string"))
    kinds = F.array(*[F.lit(x) for x in FLIP_KINDS])
    flip = F.when(u(k, "flip") < 0.5, F.element_at(kinds, F.floor(u(k, "flip_kind") * 3).cast("int") + 1))
    angle = F.when(u(k, "rotate") < 0.5, (F.floor(u(k, "angle") * 360) + 1).cast("int"))
    return per_epoch.select(key, F.col("epoch").cast("int"), flip.alias("flip_kind"), angle.alias("angle"))

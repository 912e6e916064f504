"""Patches as rectangles on the ground: which of them show the same place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORNERS = ["ulx", "uly", "lrx", "lry"]
SMALLEST_CELL_BITS = 11  # cells are squares of 2^bits metres, the smallest a little larger than a patch
_PLACE = ["projection", *CORNERS]


def _places(patches: DataFrame) -> DataFrame:
    """Each distinct rectangle once, with its patches counted and the first by name; bad rectangles are left out."""
    good = patches.where("projection is not null and ulx < lrx and lry < uly")
    bits = F.length(F.bin(F.greatest(F.col("lrx") - F.col("ulx"), F.col("uly") - F.col("lry"))))
    return good.groupBy(*_PLACE).agg(F.count("*").alias("patches"), F.min("image_prefix").alias("first_patch")) \
        .withColumn("bits", F.greatest(bits, F.lit(SMALLEST_CELL_BITS)))


def _in_cells(places: DataFrame, bits: Column) -> DataFrame:
    """One row per cell that a rectangle touches, for cells of the given sizes; at most four of each size."""
    def span(low: Column, high: Column) -> Column:
        return F.explode(F.sequence(F.call_function("shiftright", low, F.col("cell_bits")),
                                    F.call_function("shiftright", high, F.col("cell_bits"))))
    sized = places.withColumn("cell_bits", F.explode(bits))
    return sized.withColumn("cell_x", span(F.col("ulx"), F.col("lrx") - 1)) \
        .withColumn("cell_y", span(F.col("lry"), F.col("uly") - 1))


def overlapping_ground(held_out: DataFrame, train: DataFrame) -> DataFrame:
    """Patches of ``held_out`` that share ground with ``train``: how many, the largest shared part, and with which.

    Both have image_prefix, projection and the corners ulx, uly (upper left),
    lrx, lry (lower right). Columns: image_prefix, train_patches, max_share,
    closest_patch. Distinct rectangles are matched, not patches, so a place
    imaged very often costs no more than others. They meet in grid cells of the
    larger one's size, and only in the cell that holds the shared part's lower left corner.
    """
    places = {"held": _places(held_out), "train": _places(train)}
    largest = max(row[0] or 0 for side in places.values() for row in side.agg(F.max("bits")).collect())
    own, larger = F.array("bits"), F.when(F.col("bits") <= largest, F.sequence("bits", F.lit(largest)))
    cell = ["projection", "cell_bits", "cell_x", "cell_y"]

    def meet(home: str, guest: str, condition: str) -> DataFrame:
        rows = _in_cells(places[home], own).alias(home).join(_in_cells(places[guest], larger).alias(guest), cell)
        sides = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in places for c in [*CORNERS, "patches", "first_patch"]]
        return rows.where(condition).select(*cell, *sides)

    pairs = meet("held", "train", "train.bits <= held.bits").unionByName(meet("train", "held", "held.bits < train.bits"))
    left, right = F.greatest("held_ulx", "train_ulx"), F.least("held_lrx", "train_lrx")
    low, high = F.greatest("held_lry", "train_lry"), F.least("held_uly", "train_uly")
    here = (F.call_function("shiftright", left, F.col("cell_bits")) == F.col("cell_x")) \
        & (F.call_function("shiftright", low, F.col("cell_bits")) == F.col("cell_y"))
    own_area = (F.col("held_lrx") - F.col("held_ulx")).cast("double") * (F.col("held_uly") - F.col("held_lry"))
    share = (right - left).cast("double") * (high - low) / own_area
    closest = F.min(F.struct((-share).alias("rest"), F.col("train_first_patch").alias("patch")))
    found = pairs.where((left < right) & (low < high) & here) \
        .groupBy("projection", *[F.col(f"held_{c}").alias(c) for c in CORNERS]) \
        .agg(F.sum("train_patches").alias("train_patches"), closest.alias("closest"))
    return held_out.join(found, _PLACE).select("image_prefix", "train_patches", (-F.col("closest.rest")).alias("max_share"),
                                               F.col("closest.patch").alias("closest_patch"))

"""The patch catalog: cleaned labels, hashes, multi-hot vectors and flags per patch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchframe.functions.labels import (binarize_labels, label_hash_ordered, label_hash_sorted,
                                         normalize_labels)
from patchframe.sources.flags import flags_by_key, flag_lines
from patchframe.sources.metadata import latest_labels, utc_time

CATALOG_COLUMNS = ["image_prefix", "labels", "labels_sha256_hexdigest", "binarized_labels", "has_snow",
                   "has_cloud_and_shadow", "has_snow_target", "has_cloud_and_shadow_target"]

UNREADABLE = "latest version is not a JSON object with a labels array of strings"


@dataclass
class CatalogBuild:
    """Result of building the catalog: the table and what was set aside."""
    catalog: DataFrame
    quarantine: DataFrame  # file_path, image_prefix, modified_at, reason
    flag_report: DataFrame  # list_name, image_prefix, occurrences, matched


def flag_patches(patches: DataFrame, flags: DataFrame) -> DataFrame:
    """Left-join per-key flags; unlisted patches get 0 and ``*_target`` arrays ``[flag]``.

    ``flags`` has one row per key, so a repeated list line never repeats a patch.
    Both sides are keyed by ``image_prefix``; AQE turns the join into a broadcast
    when the flag side measures small at runtime, else it stays a sort-merge join.
    """
    joined = patches.join(flags, "image_prefix", "left")
    return (joined
            .withColumn("has_snow", F.coalesce(F.col("has_snow"), F.lit(0)))
            .withColumn("has_cloud_and_shadow", F.coalesce(F.col("has_cloud_and_shadow"), F.lit(0)))
            .withColumn("has_snow_target", F.array(F.col("has_snow")))
            .withColumn("has_cloud_and_shadow_target", F.array(F.col("has_cloud_and_shadow"))))


def catalog_rows(patches: DataFrame, flag_list_lines: DataFrame) -> DataFrame:
    """``patches`` (image_prefix, labels and any other columns) with clean labels, hash, multi-hot vector and flags."""
    clean = patches.withColumn("labels", normalize_labels(F.col("labels"))) \
        .withColumn("labels_sha256_hexdigest", label_hash_ordered(F.col("labels"))) \
        .withColumn("binarized_labels", binarize_labels(F.col("labels")))
    return flag_patches(clean, flags_by_key(flag_list_lines))


def build_catalog(metadata: DataFrame, flag_list_lines: DataFrame) -> CatalogBuild:
    """Catalog of every patch whose latest metadata version holds a labels array.

    ``metadata`` has the raw files (file_path, content, modified_at) and
    ``flag_list_lines`` the raw key-list lines (list_name, line).
    """
    return build_catalog_from_latest(latest_labels(metadata), flag_list_lines)


def build_catalog_from_latest(latest: DataFrame, flag_list_lines: DataFrame) -> CatalogBuild:
    """The catalog from already selected latest versions (image_prefix, file_path, modified_at, labels)."""
    good = latest.where(F.col("labels").isNotNull())
    catalog = catalog_rows(good.select("image_prefix", "labels"), flag_list_lines).select(*CATALOG_COLUMNS)
    quarantine = latest.where(F.col("labels").isNull()).select(
        "file_path", "image_prefix", "modified_at",
        F.lit(UNREADABLE).alias("reason"))
    listed = (flag_lines(flag_list_lines).groupBy("list_name", "image_prefix")
              .agg(F.count("*").alias("occurrences")))
    report = (listed.join(good.select("image_prefix", F.lit(True).alias("matched")), "image_prefix", "left")
              .select("list_name", "image_prefix", "occurrences",
                      F.coalesce(F.col("matched"), F.lit(False)).alias("matched"))
              .where((F.col("occurrences") > 1) | ~F.col("matched")))
    return CatalogBuild(catalog, quarantine, report)


def check_flag_totals(catalog: DataFrame, flag_list_lines: DataFrame) -> DataFrame:
    """Flag sums against distinct matched list keys, one row per list, in one pass each side."""
    listed = flag_lines(flag_list_lines).select("list_name", "image_prefix").distinct()
    matched = (listed.join(catalog.select("image_prefix"), "image_prefix", "left_semi")
               .groupBy("list_name").agg(F.count("*").alias("expected")))
    sums = catalog.agg(F.sum("has_snow").alias("snow"), F.sum("has_cloud_and_shadow").alias("cloud"))
    actual = sums.select(F.explode(F.array(
        F.struct(F.lit("patches_with_seasonal_snow").alias("list_name"), F.col("snow").alias("actual")),
        F.struct(F.lit("patches_with_cloud_and_shadow").alias("list_name"), F.col("cloud").alias("actual")),
    )).alias("a")).select("a.*")
    return actual.join(matched, "list_name", "left").select(
        "list_name", F.coalesce("expected", F.lit(0)).alias("expected"),
        F.coalesce("actual", F.lit(0)).alias("actual"))


def label_hash_catalog(metadata: DataFrame) -> DataFrame:
    """Raw labels, file name, patch key and a hash of the sorted raw labels, per patch."""
    latest = latest_labels(metadata).where(F.col("labels").isNotNull())
    return latest.select("labels", F.col("file_path").alias("filename"), "image_prefix",
                         label_hash_sorted(F.col("labels")).alias("label_hash"))


def acquisition_report(catalog: DataFrame, images: DataFrame) -> DataFrame:
    """Per satellite acquisition: catalogued, imaged, cloudy, snowy and clear patches.

    The acquisition is the first three '_' fields of the patch key; the third
    holds its time. Only keys and flags are read, and both sides are counted
    in one aggregate after a join on the patch key.
    """
    flags = catalog.select("image_prefix", "has_snow", "has_cloud_and_shadow", F.lit(True).alias("catalogued"))
    rows = flags.join(images.select("image_prefix", F.lit(True).alias("has_image")), "image_prefix", "full")
    clear = F.col("catalogued") & (F.col("has_snow") == 0) & (F.col("has_cloud_and_shadow") == 0)
    counted = rows.groupBy(F.substring_index("image_prefix", "_", 3).alias("product")).agg(
        F.count("catalogued").alias("patches"), F.count("has_image").alias("imaged"),
        F.count_if(F.col("has_cloud_and_shadow") == 1).alias("cloudy"),
        F.count_if(F.col("has_snow") == 1).alias("snowy"), F.count_if(clear).alias("clear"),
        F.count_if(clear & F.col("has_image")).alias("clear_imaged"))
    time = F.split_part("product", F.lit("_"), F.lit(3))
    return counted.select(
        "product", F.when(F.length(time) == 15, utc_time(time, "yyyyMMdd'T'HHmmss")).alias("acquired_at"),
        "patches", "imaged", "cloudy", "snowy", "clear", "clear_imaged",
        F.try_divide("clear", "patches").alias("clear_share"))

"""Image transform and file round-trip jobs over a folder of raw archive tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.functions.keys import BANDS
from patchframe.operators import images as Im
from patchframe.operators.stats import band_stats
from patchframe.plans.image_jobs import images_of, training_band_stats_job
from patchframe.plans.stages import source_signature
from patchframe.session import new_path, work_path
from patchframe.sources import files as Fl
from patchframe.sources.bundles import image_bundles, read_image_bundles
from patchframe.sources.tables import read_table
from patchframe.sources.writers import publish_files, write_files, write_parquet


def _images(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stacked images (a materialized table, so branches of one job share it)."""
    return images_of(spark, source_dir)


def _corpus(images: DataFrame) -> tuple[list, list, list, list]:
    """Mean, std, min and max per band over all images, read in one pass."""
    return Im.band_columns(band_stats(images), ["mean", "std", "min", "max"], BANDS)


def standardize_images_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every image standardized per band with the stored training-set statistics."""
    means, stds = Im.band_columns(training_band_stats_job(spark, source_dir), ["mean", "std"], BANDS)
    return Im.standardize(images_of(spark, source_dir), means, stds)


def flatten_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Im.flatten_features(images_of(spark, source_dir))


def flip_images_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each image mirrored horizontally, vertically and both ways."""
    return Im.flip(_images(spark, source_dir), "horizontal", "vertical", "both")


def rotate_images_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each image rotated by 90 and by 45 degrees (bilinear, mirrored border)."""
    return Im.rotate(_images(spark, source_dir), 90, 45)


def resize_images_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each image resized to 224x224 and 299x299 (bicubic)."""
    return Im.resize(_images(spark, source_dir), 224, 299)


def minmax_rescale_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Im.minmax_rescale(images_of(spark, source_dir))


def scale_signed_unit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Im.scale_signed_unit(images_of(spark, source_dir))


def window_to_uint8_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """8-bit display values through the corpus window [smallest band min, largest band max]."""
    images = _images(spark, source_dir)
    _, _, mins, maxs = _corpus(images)
    if not [m for m in mins if m is not None]:
        return Im.window_to_uint8(images, 0, 65535)
    return Im.window_to_uint8(images, int(min(m for m in mins if m is not None)),
                              int(max(m for m in maxs if m is not None)))


def stretch_to_uint8_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Im.stretch_to_uint8(images_of(spark, source_dir))


def calibrate_images_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display calibration of each image to the corpus band moments."""
    images = _images(spark, source_dir)
    means, stds, _, _ = _corpus(images)
    return Im.calibrate(images, means, stds)


def sigma_stretch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display stretch for the two settings (k, scale) = (0.7, 255) and (0.75, 256)."""
    images = _images(spark, source_dir)
    means, stds, _, _ = _corpus(images)
    if None in means:
        means, stds = [0.0] * 3, [1.0] * 3
    return Im.sigma_stretch(images, means, stds, (0.7, 255), (0.75, 256))


def optical_scale_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """8-bit values for the optical maxima 2000 and 4095."""
    return Im.optical_scale(_images(spark, source_dir), 2000, 4095)


def map_images_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """User functions on every image: scale to [0, 1] (the processor), then a horizontal flip."""
    processor = lambda a: a.astype(np.float64) / 65535.0
    augmentations = [lambda a: a[:, ::-1, :]]
    def pipeline(a):
        out = processor(a)
        for aug in augmentations:
            out = aug(out)
        return out
    return Im.map_image_arrays(images_of(spark, source_dir), pipeline, "double")


def npy_roundtrip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one NPY file per image and read the files back to image rows."""
    root = new_path(spark, source_dir, "npy_files")
    write_parquet(write_files(Fl.npy_files(images_of(spark, source_dir)), f"{root}/files"), f"{root}/report")
    return Fl.read_npy_images(spark, f"{root}/files").where("reason is null").select("image_prefix", "height", "width",
                                                                            "bands", "pixels")


def png16_roundtrip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one 16-bit PNG per image and read the files back to image rows."""
    root = new_path(spark, source_dir, "png_files")
    write_parquet(write_files(Fl.png16_files(images_of(spark, source_dir)), f"{root}/files"), f"{root}/report")
    return Fl.read_png16_images(spark, f"{root}/files").where("reason is null").select("image_prefix", "height", "width",
                                                                              "bands", "pixels")


def read_image_bundles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the images as keyed NPZ bundles, many to a file, and read the bundles back to image rows."""
    root = new_path(spark, source_dir, "image_bundles")
    write_parquet(write_files(image_bundles(images_of(spark, source_dir)), f"{root}/files"), f"{root}/report")
    return read_image_bundles(spark, f"{root}/files").where("reason is null") \
        .select("image_prefix", "height", "width", "bands", "pixels")


def image_table_roundtrip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the images as a zstd table of per-band blobs and read it back."""
    path = new_path(spark, source_dir, "image_blob_table")
    Fl.write_image_table(images_of(spark, source_dir), path)
    return Fl.read_image_table(spark, path).withColumnRenamed("image_name", "image_prefix")


def audit_conversion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Equal and unequal pixels per image between the images and their PNG and NPY round trips."""
    from patchframe.operators.audit import audit_conversion
    before = _images(spark, source_dir)
    png = png16_roundtrip_job(spark, source_dir)
    npy = npy_roundtrip_job(spark, source_dir)
    return audit_conversion(before, png, "png16").unionByName(audit_conversion(before, npy, "npy"))


def publish_patch_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy raw patch files into the published layout and report each file; counts per folder are written."""
    plan = Fl.publish_plan(read_table(spark, source_dir, "band_files"), read_table(spark, source_dir, "patch_metadata"))
    version = source_signature(spark, source_dir, ["band_files", "patch_metadata"])
    name = F.to_json(F.struct("source_path", "content_type"))
    out = work_path(spark, source_dir, f"published_report/{version}")
    root = work_path(spark, source_dir, "published")
    written = publish_files(plan.select(F.col("destination").alias("name"), "content", name.alias("note")), root,
                            new_path(spark, source_dir, "published_files"))
    source = F.from_json("note", "source_path string, content_type string")
    write_parquet(written.select(source["source_path"].alias("source_path"), F.col("name").alias("destination"),
                                 source["content_type"].alias("content_type"), "bytes"), out)
    report = spark.read.parquet(out)
    report.groupBy(F.regexp_extract("destination", "^([^/]*)/", 1).alias("folder")).count() \
        .write.parquet(new_path(spark, source_dir, "published_counts"))
    return report


def list_patch_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The band TIFFs and metadata files a job would read, latest version of each path, without contents."""
    from patchframe.functions.keys import band_code, is_junk, parent_dir
    bands = read_table(spark, source_dir, "band_files").select("path", "modified_at", "length") \
        .where(~is_junk(F.col("path")) & band_code(F.col("path")).isin(*BANDS) & F.col("path").endswith(".tif")) \
        .select("path", F.lit("band").alias("kind"), band_code(F.col("path")).alias("band"), "modified_at", "length")
    meta = read_table(spark, source_dir, "patch_metadata").where(~is_junk(F.col("file_path"))).select(
        F.col("file_path").alias("path"), F.lit("metadata").alias("kind"), F.lit(None).cast("string").alias("band"),
        "modified_at", F.octet_length("content").cast("bigint").alias("length"))
    latest = bands.unionByName(meta).groupBy("path").agg(
        F.max_by(F.struct("kind", "band", "modified_at", "length"), "modified_at").alias("v"))
    return latest.select("path", "v.kind", parent_dir(F.col("path")).alias("image_prefix"), "v.band",
                         "v.modified_at", "v.length")

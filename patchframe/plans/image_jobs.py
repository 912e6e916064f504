"""Image table and pixel statistics jobs over a folder of raw archive tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.functions.keys import band_code, key_from_uri, parent_dir
from patchframe.functions.seeded import u
from patchframe.operators import stats as S
from patchframe.plans.catalog_jobs import catalog_of
from patchframe.plans.stages import materialized, materialized_by_key, source_signature
from patchframe.session import limit_batches_for_images, new_path, work_path
from patchframe.sources.image_store import ImageStore
from patchframe.sources.rasters import (IMAGE_COLUMNS, decode_band_rasters, quarantine_with_deliveries,
                                        stack_images_with_reasons)
from patchframe.sources.stats_store import BandStatsStore
from patchframe.sources.tables import read_table
from patchframe.sources.writers import committed, write_parquet

UPSERT_CUTOFF = "2026-01-30 00:00:00+00:00"
SMALL_MANIFEST = "cloud_dataset_small.csv"


def image_rows_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every patch's stacking outcome (image or reason), stored by patch key once per version of the band files."""
    limit_batches_for_images(spark)
    return materialized_by_key(spark, source_dir, "image_rows_by_key", ["band_files"],
                               lambda: stack_images_with_reasons(read_table(spark, source_dir, "band_files")))


def images_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stacked image table: the patches whose three bands decoded and agree in size."""
    return image_rows_of(spark, source_dir).where(F.col("reason").isNull()).select(*IMAGE_COLUMNS)


def image_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patches left out of the image table, with the reason and what was delivered for them.

    A reason names a missing band, an undecodable file or bands of different
    sizes; with the bands that did arrive and the number of files, a bad
    delivery can be traced and requested again.
    """
    return quarantine_with_deliveries(image_rows_of(spark, source_dir), read_table(spark, source_dir, "band_files"))


def stack_patch_images_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stacked image table (zstd Parquet), stored with its quarantine once per version of the band files."""
    rows = image_rows_of(spark, source_dir)
    materialized(spark, source_dir, "images_quarantine", ["band_files"],
                 lambda: rows.where("reason is not null").select("image_prefix", "reason"))
    return materialized(spark, source_dir, "images", ["band_files"],
                        lambda: rows.where("reason is null").select(*IMAGE_COLUMNS))


def image_table_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The image table after two deliveries: B02 and early files first, then the rest merged by patch key."""
    files = read_table(spark, source_dir, "band_files")
    store = ImageStore(spark, work_path(spark, source_dir,
                                        f"image_store/{source_signature(spark, source_dir, ['band_files'])}"))
    first = (band_code(F.col("path")) == "B02") | (F.col("modified_at") < F.to_timestamp(F.lit(UPSERT_CUTOFF)))
    store.merge("delivery-1", files.where(first))
    store.merge("delivery-2", files.where(~first))
    write_parquet(store.quarantine(), new_path(spark, source_dir, "image_store_quarantine"))
    return store.current()


def decode_band_rasters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every latest B02/B03/B04 file decoded to a band row, or marked not decodable."""
    return decode_band_rasters(read_table(spark, source_dir, "band_files")).drop("reason")


def band_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-band statistics over all pixels of all stacked images."""
    return S.band_stats(images_of(spark, source_dir))


def band_stats_from_rasters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-band statistics straight from the decoded band files."""
    return S.band_stats_from_rasters(decode_band_rasters(read_table(spark, source_dir, "band_files")))


def pixel_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of decodable rasters and their exact pixel sum."""
    return S.pixel_totals(decode_band_rasters(read_table(spark, source_dir, "band_files")))


def image_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-image statistics over all bands, marking images above the 16-bit range."""
    return S.image_stats(images_of(spark, source_dir), bound=65536)


def manifest_keys(spark: SparkSession, source_dir: str, manifest: str = SMALL_MANIFEST) -> DataFrame:
    """(image_prefix, set, label) of the distinct rows of one earlier manifest."""
    rows = read_table(spark, source_dir, "manifest_rows").where(F.col("manifest") == manifest).distinct()
    return rows.select(key_from_uri(F.col("gcs_uri")).alias("image_prefix"), "set", "label", "gcs_uri")


def cohort_membership(spark: SparkSession, source_dir: str) -> DataFrame:
    """(image_prefix, cohort) for the cloud, no_cloud, snow and small-manifest set cohorts.

    Every cohort but 'all' requires a catalog row, so an image without one is only in 'all'.
    """
    catalog = catalog_of(spark, source_dir).select("image_prefix")
    sets = manifest_keys(spark, source_dir).select("image_prefix", F.col("set").alias("cohort")) \
        .join(catalog, "image_prefix", "left_semi")
    return flag_membership(spark, source_dir).unionByName(sets)


def flag_membership(spark: SparkSession, source_dir: str) -> DataFrame:
    """(image_prefix, cohort) of catalog patches: 'cloud' or 'no_cloud', and 'snow' for snowy ones."""
    catalog = catalog_of(spark, source_dir).select("image_prefix", "has_cloud_and_shadow", "has_snow")
    return catalog.select("image_prefix", F.explode(F.array(
        F.when(F.col("has_cloud_and_shadow") == 1, F.lit("cloud")).otherwise(F.lit("no_cloud")),
        F.when(F.col("has_snow") == 1, F.lit("snow")))).alias("cohort")).where("cohort is not null")


def cohort_image_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per image: its mean and std beside the spread of image means in its cloud, clear or snow cohort."""
    return S.cohort_image_stats(images_of(spark, source_dir), flag_membership(spark, source_dir))


def _with_all(images: DataFrame, membership: DataFrame) -> DataFrame:
    partials = S.image_band_partials(images)
    members = membership.select("image_prefix", "cohort").distinct()
    tagged = partials.join(members, "image_prefix").unionByName(partials.withColumn("cohort", F.lit("all")))
    return S.combine_partials(tagged, ["cohort", "band"])


def cohort_band_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics for all images, cloudy, clear and snowy patches, and each set of the small manifest.

    Per-image partials are computed once and shared by the 'all' branch and
    the membership join (the shuffle is reused).
    """
    return _with_all(images_of(spark, source_dir), cohort_membership(spark, source_dir))


def train_cohort_band_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics of all, cloudy and clear catalog patches in the training split (u < 0.8)."""
    catalog = catalog_of(spark, source_dir).where(u(F.col("image_prefix"), "split") < 0.8)
    members = catalog.select("image_prefix", F.explode(F.array(
        F.lit("all"), F.when(F.col("has_cloud_and_shadow") == 1, F.lit("cloud")).otherwise(F.lit("no_cloud"))
    )).alias("cohort"))
    return S.cohort_band_stats(images_of(spark, source_dir), members)


def cohort_stats_pct_diff_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentage difference of cloudy-patch statistics from all-patch statistics."""
    return S.stats_pct_diff(cohort_band_stats_job(spark, source_dir), "cloud", "all")


def band_stats_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort statistics with integer mean and std, numbered by cohort then band."""
    return S.stats_report(cohort_band_stats_job(spark, source_dir))


def band_stats_long_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort statistics in long form (mean, std, min)."""
    return S.unpivot_stats(cohort_band_stats_job(spark, source_dir), "cohort", ["mean", "std", "min"])


def _cloud_membership(spark: SparkSession, source_dir: str) -> DataFrame:
    catalog = catalog_of(spark, source_dir)
    return catalog.select("image_prefix", F.when(F.col("has_cloud_and_shadow") == 1, F.lit("cloud"))
                          .otherwise(F.lit("no_cloud")).alias("cohort"))


def pixel_quartiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact box-plot quartiles per cohort (cloud, no_cloud) and band."""
    return S.pixel_quartiles(images_of(spark, source_dir), _cloud_membership(spark, source_dir))


def approx_pixel_quartiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based quartiles per cohort and band (mergeable KLL sketches per image)."""
    return S.approx_pixel_quartiles(images_of(spark, source_dir), _cloud_membership(spark, source_dir))


def training_band_stats(images: DataFrame, manifest: DataFrame) -> DataFrame:
    """Band statistics of a manifest's TRAIN images (lazy); images are reduced before the join."""
    keys = manifest.where(F.col("set") == "TRAIN").select("image_prefix")
    partials = S.image_band_partials(images).join(keys, "image_prefix", "left_semi")
    return S.combine_partials(partials, ["band"]).select("band", "mean", "std", "min", "max")


def training_band_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training-set band statistics, stored once and reused by later runs."""
    sig = source_signature(spark, source_dir, ["band_files", "manifest_rows"])
    out = work_path(spark, source_dir, f"training_band_stats/{sig}")
    if not committed(spark, out):
        write_parquet(training_band_stats(images_of(spark, source_dir), manifest_keys(spark, source_dir)), out)
    return spark.read.parquet(out)


def band_stats_by_delivery_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training images' band statistics as of the end of each delivery day.

    The store belongs to the folder and its manifests, so a later run reads only the files delivered since.
    """
    keys = manifest_keys(spark, source_dir).where(F.col("set") == "TRAIN").select("image_prefix").distinct()
    files = read_table(spark, source_dir, "band_files")
    training = files.join(keys, parent_dir(F.col("path")) == keys["image_prefix"], "left_semi")
    store = BandStatsStore(spark, work_path(spark, source_dir,
                                            f"band_stats_store/{source_signature(spark, source_dir, ['manifest_rows'])}"))
    store.merge(training)
    return store.history()

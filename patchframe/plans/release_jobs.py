"""Publishing a training set for others to read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patchframe.plans.image_jobs import images_of, training_band_stats
from patchframe.plans.manifest_jobs import manifest_of
from patchframe.session import work_path
from patchframe.sources.releases import ReleaseStore, release_contents


def publish_training_release_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Release the balanced manifest with its images and training statistics; returns what readers find."""
    manifest, images = manifest_of(spark, source_dir), images_of(spark, source_dir)
    store = ReleaseStore(spark, work_path(spark, source_dir, "training_releases"))
    return release_contents(spark, store.publish(manifest, training_band_stats(images, manifest), images))

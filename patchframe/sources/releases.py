"""Releases of a training set: complete folders, of which readers always see the newest.

A release is written to a folder of its own. Only then does the commit log name
it, so readers switch from one whole release to the next. A stopped attempt
leaves a folder that nothing names.
"""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.functions.keys import key_from_uri
from patchframe.operators.images import _rows
from patchframe.sources.commit_log import CommitLog
from patchframe.sources.files import png16_files, read_png16_images
from patchframe.sources.writers import publish_files, write_csv_file

MANIFEST, BAND_STATS, IMAGES = "manifest.csv", "band_stats.csv", "png_image_files"


def _digests(batches):
    for batch in batches:
        hashes = [None if px is None else hashlib.sha256(px.astype("<u2").tobytes()).hexdigest() for px in _rows(batch)]
        yield pa.RecordBatch.from_arrays([batch.column("image_prefix"), pa.array(hashes, pa.string())],
                                         names=["image_prefix", "pixels_sha256"])


class ReleaseStore:
    """Release folders below ``root`` and the log that names them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, root)

    def current(self) -> str | None:
        """The folder of the newest complete release."""
        entries = self.log.entries()
        return f"{self.root}/{entries[-1]['release']}" if entries else None

    def publish(self, manifest: DataFrame, band_stats: DataFrame, images: DataFrame) -> str:
        """Release a manifest (set, gcs_uri, label, image_prefix) with its statistics and a PNG per listed image."""
        name = f"release-{uuid.uuid4().hex}"
        folder = f"{self.root}/{name}"
        listed = images.join(manifest.select("image_prefix"), "image_prefix", "left_semi")
        publish_files(png16_files(listed), f"{folder}/{IMAGES}", f"{self.root}/reports/{name}")
        write_csv_file(manifest.select("set", "gcs_uri", "label"), f"{folder}/{MANIFEST}")
        write_csv_file(band_stats.select("band", "mean", "std", "min", "max"), f"{folder}/{BAND_STATS}")
        self.log.append({"release": name})
        return folder


def release_contents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file of a release: path, image_prefix, set, records, pixels_sha256.

    ``records`` counts a CSV file's data lines; the hash is over an image's
    pixels as unsigned 16-bit little-endian values.
    """
    manifest = spark.read.option("header", "true").schema("set string, gcs_uri string, label string").csv(f"{folder}/{MANIFEST}")
    stats = spark.read.option("header", "true").schema("band string").csv(f"{folder}/{BAND_STATS}")
    tables = [table.agg(F.count("*").alias("records")).select(
        F.lit(name).alias("path"), F.lit(None).cast("string").alias("image_prefix"), F.lit(None).cast("string").alias("set"),
        "records", F.lit(None).cast("string").alias("pixels_sha256")) for name, table in ((MANIFEST, manifest), (BAND_STATS, stats))]
    sets = manifest.select(key_from_uri(F.col("gcs_uri")).alias("image_prefix"), "set")
    images = read_png16_images(spark, f"{folder}/{IMAGES}").select("image_prefix", "pixels") \
        .mapInArrow(_digests, "image_prefix string, pixels_sha256 string").join(sets, "image_prefix", "left")
    return tables[0].unionByName(tables[1]).unionByName(images.select(
        F.concat(F.lit(f"{IMAGES}/"), "image_prefix", F.lit(".png")).alias("path"), "image_prefix", "set",
        F.lit(1).cast("bigint").alias("records"), "pixels_sha256"))

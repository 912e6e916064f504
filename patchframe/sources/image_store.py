"""A stored image table kept current by merging batches of delivered band files.

Each batch adds one segment that holds only the patches it changed: their
latest band files, still compressed, and the image stacked from them or the
reason there is none. Images of other patches are neither decoded nor written
again. Readers take every patch from its latest segment. A segment counts once
it is in the commit log, so a stopped merge leaves no trace in the table and a
repeated one changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchframe.functions.keys import BANDS
from patchframe.session import limit_batches_for_images
from patchframe.sources.commit_log import CommitLog
from patchframe.sources.rasters import IMAGE_COLUMNS, IMAGE_SCHEMA, band_file_rows, stack_bands
from patchframe.sources.writers import write_parquet

# ``age`` is the negated batch number: of two equal versions the one that came first stays.
_FILE = "struct<modified_at:timestamp,path:string,age:int,content:binary>"
_FILES_SCHEMA = "image_prefix string, " + ", ".join(f"{band} {_FILE}" for band in BANDS) + ", batch int"
_IMAGES_SCHEMA = T.StructType([*IMAGE_SCHEMA, T.StructField("batch", T.IntegerType())])


class ImageStore:
    """Segments below ``root``, each with the tables ``files`` and ``images``, and their commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, root)

    def _latest(self, table: str, schema) -> DataFrame:
        """Rows of all segments without those that a later segment replaces.

        Only keys are grouped, and only replaced keys are joined to the wide rows.
        """
        paths = [f"{self.root}/{entry['segment']}/{table}" for entry in self.log.entries()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(*paths)
        if len(paths) == 1:
            return rows
        batches = rows.groupBy("image_prefix").agg(F.array_sort(F.collect_set("batch")).alias("batches"))
        replaced = batches.where(F.size("batches") > 1).select(
            "image_prefix", F.explode(F.expr("slice(batches, 1, size(batches) - 1)")).alias("batch"))
        return rows.join(replaced, ["image_prefix", "batch"], "left_anti").select(*rows.columns)

    def _outcomes(self) -> DataFrame:
        return self._latest("images", _IMAGES_SCHEMA)

    def current(self) -> DataFrame:
        """The image table: patches whose latest band files stack, with the batch that last changed them."""
        return self._outcomes().where("reason is null").select(*IMAGE_COLUMNS, "batch")

    def sources(self) -> DataFrame:
        """(image_prefix, modified_at): when the newest band file behind each image was delivered."""
        files = self._latest("files", _FILES_SCHEMA).select(
            "image_prefix", F.greatest(*[F.col(band)["modified_at"] for band in BANDS]).alias("modified_at"))
        return files.join(self._outcomes().where("reason is null"), "image_prefix", "left_semi")

    def quarantine(self) -> DataFrame:
        """Patches that are incomplete or unreadable as of now, with the reason."""
        return self._outcomes().where("reason is not null").select("image_prefix", "reason", "batch")

    def merge(self, batch_id: str, files: DataFrame) -> bool:
        """Merge one batch of band files by patch key; returns False when it was already committed.

        Per band the file with the latest ``modified_at`` counts, whichever batch
        brought it. Patches for which this batch brings no such file stay as they are.
        """
        entries = self.log.entries()
        if batch_id in {entry["batch"] for entry in entries}:
            return False
        limit_batches_for_images(self.spark)
        batch, segment = len(entries) + 1, f"segment-{uuid.uuid4().hex}"
        file = F.struct("modified_at", "path", F.lit(-batch).alias("age"), "content")
        arrived = band_file_rows(files).groupBy("image_prefix").agg(*[
            F.max_by(F.when(F.col("band") == band, file), F.when(F.col("band") == band, F.struct("modified_at", "path")))
            .alias(f"new_{band}") for band in BANDS])
        merged = arrived.join(self._latest("files", _FILES_SCHEMA).drop("batch"), "image_prefix", "left")
        latest = merged.select("image_prefix", *[F.greatest(band, f"new_{band}").alias(band) for band in BANDS])
        changed = latest.where(F.least(*[F.col(band)["age"] for band in BANDS]) == -batch)
        write_parquet(changed.withColumn("batch", F.lit(batch)), f"{self.root}/{segment}/files")

        stored = self.spark.read.schema(_FILES_SCHEMA).parquet(f"{self.root}/{segment}/files")
        images = stack_bands(stored.select("image_prefix", *[F.col(band)["content"].alias(band) for band in BANDS]))
        write_parquet(images.withColumn("batch", F.lit(batch)), f"{self.root}/{segment}/images")
        self.log.append({"batch": batch_id, "segment": segment})
        return True

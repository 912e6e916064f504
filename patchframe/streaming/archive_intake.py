"""Archives taken in as they arrive: one stream feeds the published files, the catalog and the image table.

Each micro-batch is unpacked once and then merged into one store after the
other under the batch's number. The stream's checkpoint lies beside the stores:
after a stop it repeats the unfinished batch with the same archives, and every
store that already has it skips it. So each archive counts exactly once
everywhere, in whatever order archives come and however often one is sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.functions.times import utc_day
from patchframe.sources.catalog_store import CatalogStore
from patchframe.sources.files import ARCHIVE_SCHEMA, unpack_archives
from patchframe.sources.image_store import ImageStore
from patchframe.sources.patch_folders import FILE_LISTING
from patchframe.sources.published_store import PublishedStore
from patchframe.sources.writers import committed, exists, write_parquet


class ArchiveIntake:
    """The stores that archives feed, all below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.published = PublishedStore(spark, f"{self.root}/published")
        self.catalog = CatalogStore(spark, f"{self.root}/catalog")
        self.images = ImageStore(spark, f"{self.root}/images")

    def take_in(self, source: str, flag_lines: DataFrame) -> None:
        """Take in all archives below ``source`` that the checkpoint has not seen.

        ``flag_lines`` holds the key lists (list_name, line) as they are now.
        """
        archives = (self.spark.readStream.schema(FILE_LISTING).format("binaryFile").option("pathGlobFilter", "*.tar*")
                    .option("recursiveFileLookup", "true").load(source).select("path"))
        query = (archives.writeStream.foreachBatch(lambda batch, number: self._merge(batch, number, flag_lines))
                 .option("checkpointLocation", f"{self.root}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()

    def _merge(self, archives: DataFrame, number: int, flag_lines: DataFrame) -> None:
        unpacked = f"{self.root}/members/batch={number}"
        if not committed(self.spark, unpacked):
            write_parquet(unpack_archives(archives), unpacked)
        files = self.spark.read.schema(ARCHIVE_SCHEMA).parquet(unpacked).where("member is not null")
        bands = files.where(F.col("member").endswith(".tif")).select(F.col("member").alias("path"), "modified_at", "content")
        metadata = files.where(F.col("member").endswith(".json")).select(
            F.col("member").alias("file_path"), F.col("content").cast("string").alias("content"), "modified_at")
        self.published.merge(f"archives-{number}", bands, metadata)
        self.catalog.merge(f"archives-{number}", metadata, flag_lines)
        self.images.merge(f"archives-{number}", bands)

    def _members(self) -> DataFrame:
        path = f"{self.root}/members"
        return self.spark.read.schema(ARCHIVE_SCHEMA).option("recursiveFileLookup", "true").parquet(path) \
            if exists(self.spark, path) else self.spark.createDataFrame([], ARCHIVE_SCHEMA)

    def quarantine(self) -> DataFrame:
        """(name, reason): broken archives, and patches whose metadata or images are unreadable as of now."""
        return (self._members().where("reason is not null").select(F.col("archive").alias("name"), "reason")
                .unionByName(self.catalog.quarantine().withColumnRenamed("image_prefix", "name"))
                .unionByName(self.images.quarantine().select(F.col("image_prefix").alias("name"), "reason"))).distinct()

    def delivery_report(self) -> DataFrame:
        """What the files of each UTC day gave: file versions, and the published files, patches and images made of them."""
        versions = self._members().where("member is not null").select("member", "modified_at").distinct()
        origins = {"members": versions, "published": self.published.current(), "patches": self.catalog.sources(),
                   "images": self.images.sources()}
        rows = None
        for name, table in origins.items():
            days = table.select(utc_day(F.col("modified_at")).alias("archive_date"), F.lit(name).alias("kind"))
            rows = days if rows is None else rows.unionByName(days)
        return rows.groupBy("archive_date").agg(*[F.count_if(F.col("kind") == name).alias(name) for name in origins])

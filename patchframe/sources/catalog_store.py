"""A versioned catalog table kept current by merging batches of delivered metadata files.

Each merge writes a complete new version folder and only then appends an entry
to the commit log. A deleted patch keeps a row without labels, so an older
file that arrives late cannot bring it back. Readers see the newest logged version. A batch whose
id is already logged is skipped; a merge stopped before its log entry leaves
an unlogged folder that the next attempt overwrites. So a repeated or
restarted batch never loses, repeats or resurrects rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.operators.catalog import CATALOG_COLUMNS, UNREADABLE, catalog_rows
from patchframe.sources.commit_log import CommitLog
from patchframe.sources.metadata import latest_labels


class CatalogStore:
    """Catalog versions below ``root``: ``v=<n>`` folders and a ``_log/<n>`` commit entry per merge."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, root)

    def version(self) -> int:
        entries = self.log.entries()
        return entries[-1]["version"] if entries else 0

    def batches(self) -> set[str]:
        return {e["batch"] for e in self.log.entries()}

    def current(self) -> DataFrame:
        """The newest committed catalog (empty before the first merge)."""
        return self._stored().where("labels is not null").select(*CATALOG_COLUMNS)

    def sources(self) -> DataFrame:
        """(image_prefix, modified_at): when the file behind each catalog row was delivered."""
        return self._stored().where("labels is not null").select(
            "image_prefix", F.col("source_modified_at").alias("modified_at"))

    def quarantine(self) -> DataFrame:
        """Patches whose latest metadata file is unreadable as of now, with the reason."""
        return self._stored().where("labels is null").select("image_prefix", F.lit(UNREADABLE).alias("reason"))

    def _stored(self) -> DataFrame:
        """Every patch ever seen with the time of its latest file; deleted ones have no labels."""
        v = self.version()
        return self.spark.read.parquet(f"{self.root}/v={v}") if v else self.spark.createDataFrame([], _STORED_SCHEMA)

    def merge(self, batch_id: str, files: DataFrame, flag_lines: DataFrame) -> bool:
        """Merge one batch of metadata files by patch key; returns False when it was already committed.

        Per patch the newest file version wins, in whatever order versions
        arrive: a valid one updates or inserts the row, an invalid one deletes
        it. ``flag_lines`` holds the key lists as they are now; they set the
        flags of all patches, also of those without a file in this batch.
        """
        if batch_id in self.batches():
            return False
        arrived = latest_labels(files).select(
            "image_prefix", F.struct("labels", F.col("modified_at").alias("source_modified_at")).alias("file"),
            F.lit(0).alias("stored"))
        known = self._stored().select("image_prefix", F.struct("labels", "source_modified_at").alias("file"),
                                      F.lit(1).alias("stored"))
        newest = arrived.unionByName(known).groupBy("image_prefix").agg(
            F.max_by("file", F.struct("file.source_modified_at", "stored")).alias("file"))
        nxt = self.version() + 1
        catalog_rows(newest.select("image_prefix", "file.*"), flag_lines) \
            .select(*CATALOG_COLUMNS, "source_modified_at").write.mode("overwrite").parquet(f"{self.root}/v={nxt}")
        self.log.append({"batch": batch_id, "version": nxt})
        return True


_STORED_SCHEMA = ("image_prefix string, labels array<string>, labels_sha256_hexdigest string, "
                  "binarized_labels array<int>, has_snow int, has_cloud_and_shadow int, has_snow_target array<int>, "
                  "has_cloud_and_shadow_target array<int>, source_modified_at timestamp")

"""Published patch files kept current by merging batches of delivered files.

The files themselves lie below ``root/files``. Each batch adds a segment that
lists the files it published and when they had been delivered, so a file that
arrives late never replaces a newer one. A segment counts once it is in the
commit log; a stopped merge is done again and writes the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.sources.commit_log import CommitLog
from patchframe.sources.files import publish_plan
from patchframe.sources.writers import FILE_REPORT_SCHEMA, publish_files

_NOTE = "source_path string, content_type string, modified_at bigint"


class PublishedStore:
    """The published layout below ``root/files``, its index segments and their commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, root)

    def current(self) -> DataFrame:
        """One row per published file: source_path, destination, content_type, bytes, modified_at."""
        segments = [f"{self.root}/{entry['segment']}" for entry in self.log.entries()]
        rows = self.spark.read.schema(FILE_REPORT_SCHEMA).parquet(*segments) if segments \
            else self.spark.createDataFrame([], FILE_REPORT_SCHEMA)
        rows = rows.select(F.from_json("note", _NOTE).alias("of"), F.col("name").alias("destination"), "bytes")
        rows = rows.select("of.source_path", "destination", "of.content_type", "bytes",
                           F.timestamp_micros("of.modified_at").alias("modified_at"))
        others = F.struct("destination", "content_type", "bytes", "modified_at")
        return rows.groupBy("source_path").agg(F.max_by(others, "modified_at").alias("v")).select("source_path", "v.*")

    def merge(self, batch_id: str, band_files: DataFrame, metadata: DataFrame) -> bool:
        """Publish the files of one batch that are newer than those in place; False if it was already committed."""
        entries = self.log.entries()
        if batch_id in {entry["batch"] for entry in entries}:
            return False
        plan = publish_plan(band_files, metadata)
        known = self.current().select("source_path", F.col("modified_at").alias("known_at"))
        newer = plan.join(known, "source_path", "left").where("known_at is null or modified_at > known_at")
        note = F.to_json(F.struct("source_path", "content_type", F.unix_micros("modified_at").alias("modified_at")))
        segment = f"segment-{uuid.uuid4().hex}"
        publish_files(newer.select(F.col("destination").alias("name"), "content", note.alias("note")),
                      f"{self.root}/files", f"{self.root}/{segment}")
        self.log.append({"batch": batch_id, "segment": segment})
        return True

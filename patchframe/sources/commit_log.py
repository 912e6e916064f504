"""A log of committed batches: one entry per batch, written after the batch's data."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from patchframe.sources.writers import exists


class CommitLog:
    """Entries ``root/_log/1``, ``root/_log/2`` and so on; data without an entry does not count."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def entries(self) -> list[dict]:
        """All entries in the order of their commits, read in one go."""
        if not exists(self.spark, f"{self.root}/_log"):
            return []
        rows = self.spark.read.option("recursiveFileLookup", "true").text(f"{self.root}/_log") \
            .select("_metadata.file_path", "value").collect()
        return [json.loads(r["value"]) for r in sorted(rows, key=lambda r: int(r["file_path"].split("/")[-2]))]

    def append(self, entry: dict) -> None:
        """Commit a batch; an entry that an earlier attempt left unfinished is replaced."""
        self.spark.createDataFrame([(json.dumps(entry),)], "value string").coalesce(1).write.mode("overwrite") \
            .text(f"{self.root}/_log/{len(self.entries()) + 1}")

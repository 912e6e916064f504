"""Materialized intermediate tables shared by many jobs.

Decoding rasters, building the catalog and drawing the manifest are the
expensive, reused stages of the pipeline. Each is written once as a Parquet
table below the shared folder, keyed by a signature of its raw inputs (file
count, total bytes and latest modification time of every input table), and
read back by later jobs. Changed inputs give a new signature and a fresh build;
a half-written table has no commit marker and is rebuilt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from patchframe.session import work_path
from patchframe.sources.keyed_tables import read_keyed, write_keyed
from patchframe.sources.tables import table_path
from patchframe.sources.writers import _hadoop_path, committed, write_parquet


def source_signature(spark: SparkSession, source_dir: str, tables: list[str]) -> str:
    """Short hash over (files, bytes, latest modification) of each input table."""
    parts = []
    for name in tables:
        fs, jpath = _hadoop_path(spark, table_path(source_dir, name))
        files = fs.listFiles(jpath, True)
        count = total = latest = 0
        while files.hasNext():
            status = files.next()
            count += 1
            total += status.getLen()
            latest = max(latest, status.getModificationTime())
        parts.append(f"{name}:{count}:{total}:{latest}")
    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:12]


def materialized(spark: SparkSession, source_dir: str, name: str, tables: list[str],
                 build: Callable[[], DataFrame]) -> DataFrame:
    """Read the committed table ``name`` for these inputs, building and writing it first if needed."""
    path = work_path(spark, source_dir, f"stages/{name}/{source_signature(spark, source_dir, tables)}")
    if not committed(spark, path):
        write_parquet(build(), path)
    return spark.read.parquet(path)


def materialized_by_key(spark: SparkSession, source_dir: str, name: str, tables: list[str],
                        build: Callable[[], DataFrame], key: str = "image_prefix") -> DataFrame:
    """Like ``materialized``, stored in buckets by ``key``: joins on it leave these rows where they are."""
    path = work_path(spark, source_dir, f"stages/{name}/{source_signature(spark, source_dir, tables)}")
    stored = read_keyed(spark, path)
    if stored is None:
        write_keyed(build(), path, key)
        stored = read_keyed(spark, path)
    return stored

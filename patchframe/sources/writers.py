"""Sinks: Parquet tables with commit markers and one-file-per-row file exports.

Files are written by the executors through ``pyarrow.fs``, so the root may be
a local folder shared by all workers or an object store URI. Each file is
written under a temporary name unique to the task attempt and then moved onto
its final name: a retried or repeated task leaves exactly one complete file.
``publish_files`` goes further for folders that others read: nothing appears
there before the whole job has written its files.
"""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchframe.session import limit_batches_for_images

FILE_REPORT_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("destination", T.StringType()),
    T.StructField("bytes", T.LongType()), T.StructField("note", T.StringType()),
])


def _hadoop_path(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    fs, jpath = _hadoop_path(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(jpath))


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None):
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv_file(df: DataFrame, path: str) -> None:
    """Write ``df`` as one headed CSV file; its rows stream through one task."""
    fs, target = _hadoop_path(df.sparkSession, path)
    parts = f"{path}-parts-{uuid.uuid4().hex}"
    df.repartition(1).write.option("header", "true").csv(parts)
    part = fs.globStatus(_hadoop_path(df.sparkSession, f"{parts}/part-*")[1])[0].getPath()
    if not fs.rename(part, target):
        raise FileExistsError(path)
    fs.delete(_hadoop_path(df.sparkSession, parts)[1], True)


def _filesystem(root: str):
    """(pyarrow filesystem, path inside it) for a local path, a 'file:' URI or a store URI."""
    from pyarrow import fs as pafs
    if root.startswith("file:") and not root.startswith("file://"):
        root = "/" + root[len("file:"):].lstrip("/")
    uri = root if "://" in root else "file://" + os.path.abspath(root)
    return pafs.FileSystem.from_uri(uri)


def _write_batches(root: str):
    def run(batches):
        from pyspark import TaskContext
        filesystem, base = _filesystem(root)
        ctx = TaskContext.get()
        attempt = ctx.taskAttemptId() if ctx is not None else 0
        made_dirs = set()
        for batch in batches:
            cols = batch.to_pydict()
            dests, sizes = [], []
            for name, content in zip(cols["name"], cols["content"]):
                dest = f"{base.rstrip('/')}/{name}"
                parent = dest.rsplit("/", 1)[0]
                if parent not in made_dirs:
                    filesystem.create_dir(parent, recursive=True)
                    made_dirs.add(parent)
                tmp = f"{dest}.tmp-{attempt}"
                with filesystem.open_output_stream(tmp) as out:
                    out.write(content)
                filesystem.move(tmp, dest)
                dests.append(dest)
                sizes.append(len(content))
            yield pa.RecordBatch.from_arrays(
                [pa.array(cols["name"], pa.string()), pa.array(dests, pa.string()), pa.array(sizes, pa.int64()),
                 pa.array(cols["note"], pa.string())], names=FILE_REPORT_SCHEMA.fieldNames())
    return run


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Write each (name, content) row as the file ``root/name``; returns a lazy report per file.

    An optional text column ``note`` travels into the report, so facts about a
    file need no second pass over the contents. The report must be consumed
    (for example written or counted) for the files to be written; the caller
    decides when.
    """
    limit_batches_for_images(files.sparkSession)
    note = F.col("note") if "note" in files.columns else F.lit(None).cast("string").alias("note")
    report = files.select("name", "content", note).mapInArrow(_write_batches(root), FILE_REPORT_SCHEMA)
    return report if "note" in files.columns else report.drop("note")


def _stage_batches(staging: str):
    """Write files below a folder of the task attempt; ``destination`` tells where each one waits."""
    def run(batches):
        from pyspark import TaskContext
        yield from _write_batches(f"{staging}/{TaskContext.get().taskAttemptId()}")(batches)
    return run


def _move_batches(root: str):
    """Move staged files to their names below ``root``; one that an earlier attempt moved is in place already."""
    def run(batches):
        filesystem, base = _filesystem(root)
        made_dirs = set()
        for batch in batches:
            cols = batch.to_pydict()
            dests = [f"{base.rstrip('/')}/{name}" for name in cols["name"]]
            for staged, dest in zip(cols["destination"], dests):
                parent = dest.rsplit("/", 1)[0]
                if parent not in made_dirs:
                    filesystem.create_dir(parent, recursive=True)
                    made_dirs.add(parent)
                try:
                    filesystem.move(staged, dest)
                except FileNotFoundError:
                    if not filesystem.get_file_info(dest).is_file:
                        raise
            yield batch.set_column(1, "destination", pa.array(dests, pa.string()))
    return run


def publish_files(files: DataFrame, root: str, report: str) -> DataFrame:
    """Write each (name, content) row as the file ``root/name``, none of them before all are written.

    Files wait in a folder beside ``root``. The tasks that count name theirs in
    a table that Spark commits as a whole, and only files named there move to
    ``root``, so a killed or repeated attempt leaves nothing in it. The report
    of ``write_files`` is stored at ``report`` and returned.
    """
    spark = files.sparkSession
    limit_batches_for_images(spark)
    waiting = f"{root.rstrip('/')}-waiting-{uuid.uuid4().hex}"
    note = F.col("note") if "note" in files.columns else F.lit(None).cast("string").alias("note")
    write_parquet(files.select("name", "content", note).mapInArrow(_stage_batches(f"{waiting}/files"),
                                                                   FILE_REPORT_SCHEMA), f"{waiting}/report")
    staged = spark.read.schema(FILE_REPORT_SCHEMA).parquet(f"{waiting}/report")
    write_parquet(staged.mapInArrow(_move_batches(root), FILE_REPORT_SCHEMA), report)
    fs, jpath = _hadoop_path(spark, waiting)
    fs.delete(jpath, True)
    return spark.read.schema(FILE_REPORT_SCHEMA).parquet(report)

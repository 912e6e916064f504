"""Spark session settings and the shared work folder used by jobs that write.

Jobs that persist results (catalog tables, image tables, models, statistics)
write below the folder the cluster names in ``spark.checkpoint.dir``. That
folder must be reachable by every executor. Only a local-mode session without
the setting gets a fresh private folder, so tests and laptops work unchanged.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the library relies on. Wide image rows need small Parquet
# reader batches; AQE coalesces the small shuffles of aggregates and picks
# broadcast joins only after measuring the build side at runtime.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "patchframe",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.checkpoint.dir`` of the session.

    When the setting is absent and Spark runs in local mode, a private folder is
    created once per application and registered as the checkpoint folder. On a
    cluster without the setting this raises, because a machine-local folder
    would not be visible to the executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get()).rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_DIRS:
        _LOCAL_DIRS[app] = tempfile.mkdtemp(prefix="patchframe-")
        spark.sparkContext.setCheckpointDir(_LOCAL_DIRS[app])
    return _LOCAL_DIRS[app]


def work_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """A stable output folder for ``name`` derived from the input folder.

    The same inputs map to the same folder, so a rerun finds the outputs of an
    earlier run (stored statistics, saved models, committed stages).
    """
    source = source_dir.rstrip("/") if ":" in source_dir else os.path.abspath(source_dir)
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/patchframe/{tag}/{name}"


def new_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """A folder for one run's output of ``name``: results of earlier runs stay readable."""
    return work_path(spark, source_dir, f"{name}/{uuid.uuid4().hex}")


# Image rows are ~170 KB (43,200 ints); default batch sizes of thousands of rows
# would put gigabytes into one Parquet reader or Arrow batch.
IMAGE_BATCH_ROWS = 256
# Every Python worker holds a few Arrow batches at a time, its input and what it makes of it.
IMAGE_BATCH_BYTES = 4 << 20
IMAGE_BATCH_LIMITS = {"spark.sql.parquet.columnarReaderBatchSize": IMAGE_BATCH_ROWS,
                      "spark.sql.execution.arrow.maxRecordsPerBatch": IMAGE_BATCH_ROWS,
                      "spark.sql.execution.arrow.maxBytesPerBatch": IMAGE_BATCH_BYTES}


def limit_batches_for_images(spark: SparkSession) -> None:
    """Lower the Parquet reader's and Arrow's batch sizes for wide image rows (never raises them)."""
    for key, limit in IMAGE_BATCH_LIMITS.items():
        current = spark.conf.get(key, None)
        size = int(current.rstrip("bB")) if current else 0
        if not 0 < size <= limit:
            spark.conf.set(key, str(limit))


# Decoded pixels take several times the room of a batch's files or stored values.
IMAGES_AT_ONCE = 16


def few_images(batches):
    """The same rows in Arrow batches of at most ``IMAGES_AT_ONCE``, for functions that decode or convert images."""
    for batch in batches:
        for start in range(0, batch.num_rows, IMAGES_AT_ONCE):
            yield batch.slice(start, IMAGES_AT_ONCE)

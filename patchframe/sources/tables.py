"""Loading the archive's raw input tables.

Each raw input is one Parquet table in a folder: metadata files
(``patch_metadata``), key-list lines (``patch_flags``), raster files
(``band_files``), earlier manifest rows (``manifest_rows``), experiment records,
stored model scores, scoring request bodies and the serving log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from patchframe.sources.writers import is_folder

RAW_TABLES = ["patch_metadata", "patch_flags", "band_files", "manifest_rows", "experiment_records",
              "model_scores", "score_requests", "serving_log"]


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(source_dir, name))


def stream_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table as a stream of files: a folder that receives files, or one single file."""
    reader = spark.readStream.schema(schema)
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)

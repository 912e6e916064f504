"""Parquet tables stored in buckets by key, which joins on that key read in place.

Wide rows such as images then stay where they are: only the other side of a join
moves. The buckets are as many as the session's shuffle partitions when the table
is written, so an aggregate by the same key writes one file per bucket.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from patchframe.sources.writers import committed


def _name(path: str) -> str:
    return f"keyed_{hashlib.sha1(path.encode('utf-8')).hexdigest()[:16]}"


def write_keyed(df: DataFrame, path: str, key: str) -> None:
    """Write ``df`` below ``path`` in buckets by ``key``; it counts once its layout is written too."""
    spark, buckets = df.sparkSession, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.write.mode("overwrite").format("parquet").option("compression", "zstd").option("path", f"{path}/rows")
     .bucketBy(buckets, key).saveAsTable(_name(path)))
    spark.createDataFrame([(key, buckets, df.schema.toDDL())], "key string, buckets int, columns string") \
        .coalesce(1).write.mode("overwrite").json(f"{path}/layout")


def read_keyed(spark: SparkSession, path: str) -> DataFrame | None:
    """The table below ``path`` with its buckets, or None if none was written completely.

    The session's catalog learns of tables that other sessions wrote.
    """
    if not committed(spark, f"{path}/layout"):
        return None
    if not spark.catalog.tableExists(_name(path)):
        layout = spark.read.json(f"{path}/layout").first()
        spark.sql(f"CREATE TABLE IF NOT EXISTS {_name(path)} ({layout['columns']}) USING parquet OPTIONS (path '{path}/rows') "
                  f"CLUSTERED BY (`{layout['key']}`) INTO {layout['buckets']} BUCKETS")
    return spark.table(_name(path))

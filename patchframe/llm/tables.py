"""Reading corpus tables and keeping intermediate results where every executor can reach them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.session import shared_dir


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, *by: str) -> DataFrame:
    """Write ``df`` below the session's shared folder, in one folder per value of the columns ``by``, and read it back.

    This cuts the lineage: a lost executor costs a read of the stored files, not
    a repeat of the work before them. Each call takes a new folder.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/patchframe/llm/{name}-{uuid.uuid4().hex}"
    (df.write.partitionBy(*by) if by else df.write).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


BROADCAST_ROWS = 1_000_000


def sized(rows: DataFrame) -> DataFrame:
    """Mark stored rows of a few numbers each for broadcast if they are at most BROADCAST_ROWS.

    Beyond that the join shuffles both sides; results are the same.
    """
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def row_id(key: str, text: str) -> Column:
    """Two independent hashes that name a row also where keys are null or repeat; equal rows have equal ids."""
    return F.struct(F.xxhash64(key, text).alias("a"), F.xxhash64(text, key).alias("b"))

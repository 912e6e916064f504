"""Repeatable sampling, ranking and splitting.

Ranks are computed without a window over the whole table: rows are bucketed
(by ``floor(u * B)`` for hash orders, by range partition for key orders), each
bucket is counted, bucket offsets are prefix-summed over the B counts (a small,
bounded table that is broadcast), and rows are numbered inside their bucket.
Each bucket holds about ``ROWS_PER_BUCKET`` rows, so no task sees more than a
bucket however large the table grows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchframe.functions.seeded import u

ROWS_PER_BUCKET = 200_000
MAX_BUCKETS = 1 << 20


def bucket_count(n_rows: int) -> int:
    return int(min(MAX_BUCKETS, max(1, math.ceil(n_rows / ROWS_PER_BUCKET))))


def _bucket_offsets(x: DataFrame, by: list[str]) -> DataFrame:
    counts = x.groupBy(*by, "_b").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))


def rank_by_hash(df: DataFrame, order: Column, tie: str, by: list[str] | None = None,
                 out: str = "position") -> DataFrame:
    """Zero-based rank of each row by ``order`` (a value in [0, 1)), ties by ``tie``, within ``by``."""
    by = list(by or [])
    buckets = bucket_count(df.count())
    x = df.withColumn("_u", order).withColumn("_b", F.floor(F.col("_u") * buckets).cast("int"))
    offsets = _bucket_offsets(x, by).select(*by, "_b", "_off")
    inside = Window.partitionBy(*by, "_b").orderBy("_u", tie)
    return (x.join(F.broadcast(offsets), [*by, "_b"])
            .withColumn(out, (F.col("_off") + F.row_number().over(inside) - 1).cast("bigint"))
            .drop("_u", "_b", "_off"))


def rank_by_key(df: DataFrame, key: str, out: str = "position") -> DataFrame:
    """Zero-based rank of each row in ``key`` order (code point order for strings)."""
    buckets = bucket_count(df.count())
    x = df.repartitionByRange(buckets, key).withColumn("_b", F.spark_partition_id())
    offsets = _bucket_offsets(x, []).select("_b", "_off")
    inside = Window.partitionBy("_b").orderBy(key)
    return (x.join(F.broadcast(offsets), "_b")
            .withColumn(out, (F.col("_off") + F.row_number().over(inside) - 1).cast("bigint"))
            .drop("_b", "_off"))


def smallest_n(df: DataFrame, limit, order: Column, tie: str, by: list[str] | None = None) -> DataFrame:
    """Rows with the ``limit`` smallest ``order`` values (ties by ``tie``) within each ``by`` group.

    ``limit`` is an int or a column constant within a group. Whole buckets
    below the cut are kept by a filter; only the one bucket the cut falls in
    is ranked.
    """
    by = list(by or [])
    lim = limit if isinstance(limit, Column) else F.lit(int(limit))
    buckets = bucket_count(df.count())
    x = df.withColumn("_u", order).withColumn("_b", F.floor(F.col("_u") * buckets).cast("int")) \
        .withColumn("_lim", lim)
    offsets = _bucket_offsets(x, by).select(*by, "_b", "_off", "_n")
    joined = x.join(F.broadcast(offsets), [*by, "_b"])
    whole = joined.where(F.col("_off") + F.col("_n") <= F.col("_lim"))
    inside = Window.partitionBy(*by, "_b").orderBy("_u", tie)
    cut = (joined.where((F.col("_off") < F.col("_lim")) & (F.col("_off") + F.col("_n") > F.col("_lim")))
           .withColumn("_r", F.col("_off") + F.row_number().over(inside))
           .where(F.col("_r") <= F.col("_lim")).drop("_r"))
    return whole.unionByName(cut).drop("_u", "_b", "_lim", "_off", "_n")


def sample_fraction(df: DataFrame, target_rows: int, key: str = "image_prefix", salt: str = "fraction") -> DataFrame:
    """Keep each row when u(key, salt) < target_rows / count: about target_rows rows, independent of partitioning."""
    n = df.count()
    if n == 0 or target_rows >= n:
        return df
    return df.where(u(F.col(key), salt) < F.lit(target_rows / n))


def sample_exact(df: DataFrame, n: int, key: str = "image_prefix", salt: str = "sample") -> DataFrame:
    """Exactly ``n`` rows without replacement (all when fewer): the n smallest u(key, salt)."""
    return smallest_n(df, n, u(F.col(key), salt), key)


def sample_with_replacement(df: DataFrame, n: int, spark, key: str = "image_prefix",
                            salt: str = "draw") -> DataFrame:
    """``n`` independent draws; draw d takes the row at key-order position floor(u(d, salt) * N)."""
    total = df.count()
    if total == 0:
        return df.limit(0).select(F.lit(0).cast("int").alias("draw"), key)
    ranked = rank_by_key(df.select(key), key)
    draws = spark.range(n).select(F.col("id").cast("int").alias("draw")).withColumn(
        "position", F.floor(u(F.col("draw"), salt) * total).cast("bigint"))
    return draws.join(ranked, "position").select("draw", key)


def split_by_u(key: Column, salt: str = "split", train: float = 0.8, validation: float = 0.9) -> Column:
    """'TRAIN' below ``train``, 'VALIDATION' below ``validation``, else 'TEST', from u(key, salt)."""
    x = u(key, salt)
    return F.when(x < train, "TRAIN").when(x < validation, "VALIDATION").otherwise("TEST")


def split_holdout(df: DataFrame, key: str = "image_prefix", salt: str = "holdout") -> DataFrame:
    """Exact-size 60/20/20 split: TEST the first ceil(0.2 N) by u, VALIDATION the next ceil(0.25 rest)."""
    n = df.count()
    test = math.ceil(0.2 * n)
    valid = math.ceil(0.25 * (n - test))
    ranked = rank_by_hash(df.select(key), u(F.col(key), salt), key, out="_rank")
    return ranked.select(key, F.when(F.col("_rank") < test, "TEST")
                         .when(F.col("_rank") < test + valid, "VALIDATION").otherwise("TRAIN").alias("set"))


def head_tail(df: DataFrame, order: str, head: int = 128, tail: int = 128) -> DataFrame:
    """First ``head`` and last ``tail`` rows in ``order``; position 1 is the first (or the last) row."""
    first = (df.orderBy(F.col(order).asc()).limit(head)
             .withColumn("position", F.row_number().over(Window.orderBy(F.col(order).asc())))
             .withColumn("side", F.lit("head")))
    if tail <= 0:
        return first
    last = (df.orderBy(F.col(order).desc()).limit(tail)
            .withColumn("position", F.row_number().over(Window.orderBy(F.col(order).desc())))
            .withColumn("side", F.lit("tail")))
    return first.unionByName(last)

"""Latency analysis of the online classifier's serving log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIMES = ["request_time", "inference_time", "processing_time"]


def latency_shares(log: DataFrame) -> DataFrame:
    """Per request (a line logged twice counts once): inference and processing time as % of request time."""
    one = log.dropDuplicates(["request_id"])
    pct = lambda c: F.try_divide(F.col(c) * 100.0, F.when(F.col("request_time") != 0, F.col("request_time")))
    return one.select("request_id", "success", pct("inference_time").alias("inference_pct"),
                      pct("processing_time").alias("processing_pct"))


def latency_percentiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """n and exact mean, and sketch-based p50, p95, p99 of each time over successful requests.

    ``percentile_approx`` returns values of the data with rank error at most n / accuracy.
    """
    ok = log.distinct().where(F.col("success"))
    long = ok.select(*[F.col(c).cast("double") for c in TIMES]).unpivot([], TIMES, "metric", "value") \
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return long.groupBy("metric").agg(F.count("*").alias("n"), F.avg("value").alias("mean"), q.alias("q")) \
        .select("metric", "n", "mean", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                F.col("q")[2].alias("p99"))

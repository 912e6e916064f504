"""Data audits: repeated rows, nulls and consistency checks, each one aggregate pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchframe.sources.flags import CLOUD_LIST, SNOW_LIST, flag_lines


def audit_duplicates(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct rows (over ``columns``, default all) occurring more than once, with ``occurrences``."""
    cols = columns or df.columns
    return df.groupBy(*cols).agg(F.count("*").alias("occurrences")).where("occurrences > 1")


def audit_nulls(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: null count and NaN count (NaN is not null; 0 for non-float columns), in one pass."""
    cols = columns or df.columns
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    aggs = []
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append((F.count_if(F.isnan(F.col(c))) if c in floats else F.lit(0).cast("bigint")).alias(f"{c}__nan"))
    wide = df.agg(*aggs)
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("null_count"),
                      F.col(f"{c}__nan").cast("bigint").alias("nan_count")) for c in cols]
    return wide.select(F.explode(F.array(*pairs)).alias("r")).select("r.*")


def audit_counts(spark: SparkSession, catalog: DataFrame, lines: DataFrame, manifest: DataFrame,
                 old_small: DataFrame, augmented: DataFrame) -> DataFrame:
    """One row per consistency check: (check_name, expected, actual, ok)."""
    listed = flag_lines(lines).select("list_name", "image_prefix").distinct()
    present = listed.join(catalog.select("image_prefix"), "image_prefix", "left_semi")
    orphans = listed.join(catalog.select("image_prefix"), "image_prefix", "left_anti")
    flag_sums = catalog.agg(F.sum("has_snow").alias("snow"), F.sum("has_cloud_and_shadow").alias("cloud")).first()
    present_n = {r["list_name"]: r["n"] for r in present.groupBy("list_name").agg(F.count("*").alias("n")).collect()}
    orphan_n = {r["list_name"]: r["n"] for r in orphans.groupBy("list_name").agg(F.count("*").alias("n")).collect()}
    m = manifest.agg(F.count("*").alias("rows"),
                     F.count_if(F.col("set").isin("TRAIN", "VALIDATION", "TEST")).alias("in_sets")).first()
    o = old_small.agg(F.count_if(F.col("set").isin("TRAIN", "VALIDATION")).alias("tv"),
                      F.count_if(F.col("set") == "TEST").alias("test")).first()
    rows = [
        ("snow_flags", present_n.get(SNOW_LIST, 0), flag_sums["snow"] or 0),
        ("cloud_flags", present_n.get(CLOUD_LIST, 0), flag_sums["cloud"] or 0),
        ("snow_orphans", 0, orphan_n.get(SNOW_LIST, 0)),
        ("cloud_orphans", 0, orphan_n.get(CLOUD_LIST, 0)),
        ("manifest_splits", m["rows"], m["in_sets"]),
        ("augmented_rows", 4 * o["tv"] + o["test"], augmented.count()),
    ]
    schema = "check_name string, expected bigint, actual bigint"
    return spark.createDataFrame([(n, int(e), int(a)) for n, e, a in rows], schema) \
        .withColumn("ok", F.col("expected") == F.col("actual"))



def audit_conversion(before: DataFrame, after: DataFrame, conversion: str) -> DataFrame:
    """Equal and unequal pixel positions per image between ``before`` and its round trip ``after``.

    Images are compared by digest first (size plus two independent hashes of
    the pixel array), so only images whose digests differ have their pixels
    paired by a join; a lossless conversion never moves pixels across the
    network. ``missing`` is true when the image is absent after the trip.
    """
    def digest(df):
        return df.select("image_prefix", F.size("pixels").alias("n"), F.xxhash64("pixels").alias("h1"),
                         F.hash("pixels").alias("h2"))
    b, a = digest(before), digest(after).withColumnRenamed("n", "an").withColumnRenamed("h1", "a1") \
        .withColumnRenamed("h2", "a2").dropDuplicates(["image_prefix"])
    j = b.join(a, "image_prefix", "left")
    same = (F.col("n") == F.col("an")) & (F.col("h1") == F.col("a1")) & (F.col("h2") == F.col("a2"))
    missing = F.col("an").isNull()
    quick = j.where(missing | same).select(
        "image_prefix", F.when(missing, 0).otherwise(F.col("n")).cast("bigint").alias("equal"),
        F.lit(0).cast("bigint").alias("unequal"), missing.alias("missing"))
    differ = j.where(~missing & ~same).select("image_prefix")
    pb = before.join(differ, "image_prefix", "left_semi").select("image_prefix", F.col("pixels").alias("pb"))
    pa_ = after.join(differ, "image_prefix", "left_semi").dropDuplicates(["image_prefix"]) \
        .select("image_prefix", F.col("pixels").alias("pa"))
    pairs = pb.join(pa_, "image_prefix")
    eq = F.size(F.filter(F.zip_with("pb", "pa", lambda x, y: F.coalesce(x == y, F.lit(False))), lambda t: t))
    slow = pairs.select("image_prefix", eq.cast("bigint").alias("equal"),
                        (F.size("pb") - eq).cast("bigint").alias("unequal"), F.lit(False).alias("missing"))
    return quick.unionByName(slow).select("image_prefix", F.lit(conversion).alias("conversion"), "equal", "unequal",
                                          "missing")


def filter_cohort(df: DataFrame, predicate, columns: list[str] | None = None) -> DataFrame:
    """Rows matching ``predicate`` (a Column or SQL text; equality, IN and range filters push into scans)."""
    out = df.where(predicate)
    return out.select(*columns) if columns else out

"""Headerless key-list files that flag patches with snow or with cloud and shadow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNOW_LIST = "patches_with_seasonal_snow"
CLOUD_LIST = "patches_with_cloud_and_shadow"


def clean_key(line: Column) -> Column:
    """Trim leading and trailing white space, carriage returns and Unicode spaces included."""
    return F.regexp_replace(line, "(?U)^\\s+|\\s+$", "")


def flag_lines(lines: DataFrame) -> DataFrame:
    """Key-list lines as (list_name, image_prefix), empty lines dropped, repeats kept."""
    return (lines.select("list_name", clean_key(F.col("line")).alias("image_prefix"))
            .where(F.col("image_prefix") != ""))


def read_flag_lists(lines: DataFrame) -> DataFrame:
    """One row per list and distinct clean key, with how many lines carried it."""
    return (flag_lines(lines).groupBy("list_name", "image_prefix")
            .agg(F.count("*").cast("int").alias("occurrences")))


def flags_by_key(lines: DataFrame) -> DataFrame:
    """One row per listed key with ``has_snow`` and ``has_cloud_and_shadow`` as 0/1."""
    keyed = flag_lines(lines)
    return keyed.groupBy("image_prefix").agg(
        F.max((F.col("list_name") == SNOW_LIST).cast("int")).alias("has_snow"),
        F.max((F.col("list_name") == CLOUD_LIST).cast("int")).alias("has_cloud_and_shadow"))


def scan_key_list(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """Read headerless one-column CSV key-list files as raw lines of one list."""
    schema = T.StructType([T.StructField("line", T.StringType())])
    raw = spark.read.schema(schema).option("header", "false").option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false").csv(path)
    return raw.where(F.col("line").isNotNull()).select(F.lit(list_name).alias("list_name"), "line")

"""Patch metadata JSON files: declared-schema parsing and latest-version selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchframe.functions.json_text import is_object
from patchframe.functions.keys import is_junk, parent_dir

# Declared schema of a metadata file; unknown fields are ignored, absent ones are null.
METADATA_SCHEMA = T.StructType([
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("coordinates", T.StructType([
        T.StructField("ulx", T.LongType()), T.StructField("uly", T.LongType()),
        T.StructField("lrx", T.LongType()), T.StructField("lry", T.LongType())])),
    T.StructField("projection", T.StringType()),
    T.StructField("tile_source", T.StringType()),
    T.StructField("acquisition_date", T.StringType()),
])

LABELS_TEXT = T.StructType([T.StructField("labels", T.StringType())])
STRING_ARRAY = r'\A\s*\[\s*("[^"\\]*+(\\.[^"\\]*+)*+"\s*(,\s*(?=")|(?=\])))*+\]\s*\z'


def utc_time(text: Column, pattern: str) -> Column:
    """Parse a wall-clock text as UTC, whatever the session time zone is; null when it has another form."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))


def parse_patch_metadata(metadata: DataFrame) -> DataFrame:
    """One row per delivered file (junk '._*' files left out, exact copies once).

    ``valid`` tells whether the content is a JSON object; parsed columns are null
    otherwise. Columns: file_path, modified_at, image_prefix, valid, labels,
    ulx, uly, lrx, lry, projection, tile_source, acquisition_date.
    """
    files = metadata.where(~is_junk(F.col("file_path"))).dropDuplicates(["file_path", "modified_at"])
    valid = is_object(F.col("content"))
    parsed = F.from_json(F.col("content"), METADATA_SCHEMA)
    def keep(c: Column) -> Column:
        return F.when(valid, c)
    return files.select(
        "file_path", "modified_at",
        parent_dir(F.col("file_path")).alias("image_prefix"),
        valid.alias("valid"),
        keep(parsed.labels).alias("labels"),
        keep(parsed.coordinates.ulx).alias("ulx"), keep(parsed.coordinates.uly).alias("uly"),
        keep(parsed.coordinates.lrx).alias("lrx"), keep(parsed.coordinates.lry).alias("lry"),
        keep(parsed.projection).alias("projection"), keep(parsed.tile_source).alias("tile_source"),
        keep(utc_time(parsed.acquisition_date, "yyyy-MM-dd HH:mm:ss")).alias("acquisition_date"),
    )


def string_labels(content: Column) -> Column:
    """The ``labels`` of a JSON object when they are an array of strings only, else null."""
    text = F.from_json(content, LABELS_TEXT).labels
    good = is_object(content) & F.regexp_like(text, F.lit(STRING_ARRAY))
    return F.when(good, F.from_json(text, T.ArrayType(T.StringType())))


def latest_labels(metadata: DataFrame) -> DataFrame:
    """Latest version of each patch's metadata file, reduced to its labels.

    Only the labels are parsed, so the long projection text never leaves the
    scan. One shuffle on ``image_prefix`` (with map-side partial aggregation)
    picks the latest version; the result stays partitioned by ``image_prefix``
    so a following join on the key needs no further exchange of this side.
    Columns: image_prefix, file_path, modified_at, labels (null when the latest
    version is not an object holding a labels array of strings).
    """
    files = metadata.where(~is_junk(F.col("file_path")))
    parsed = files.select(
        parent_dir(F.col("file_path")).alias("image_prefix"),
        "file_path", "modified_at",
        string_labels(F.col("content")).alias("labels"))
    latest = (parsed.groupBy("image_prefix")
              .agg(F.max_by(F.struct("file_path", "modified_at", "labels"), "modified_at").alias("v")))
    return latest.select("image_prefix", "v.file_path", "v.modified_at", "v.labels")


def latest_corners(metadata: DataFrame) -> DataFrame:
    """Projection and corner coordinates from the latest version of each patch's metadata file, null where not given.

    ``projection`` is the SHA-256 of the projection's text, which serves to compare
    projections: the text itself is many times longer than the rest of a row.
    """
    files = metadata.where(~is_junk(F.col("file_path")))
    place = F.when(is_object(F.col("content")), F.from_json("content", METADATA_SCHEMA))
    parsed = files.select(parent_dir(F.col("file_path")).alias("image_prefix"), "modified_at",
                          F.struct(F.unhex(F.sha2(place["projection"], 256)).alias("projection"), place["coordinates"].alias("at")).alias("place"))
    latest = parsed.groupBy("image_prefix").agg(F.max_by("place", "modified_at").alias("place"))
    return latest.select("image_prefix", "place.projection", "place.at.*")

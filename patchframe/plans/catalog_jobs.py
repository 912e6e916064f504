"""Catalog jobs over a folder of raw archive tables.

Each ``*_job(spark, source_dir)`` reads the raw tables below ``source_dir`` and
returns the job's result DataFrame. Jobs that must persist their output write
it below the session's shared folder (``spark.checkpoint.dir``) and return what
they read back, which also cuts the lineage for later use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.functions.keys import is_junk, key_from_metadata_name, key_from_uri, parent_dir
from patchframe.functions.labels import LABEL_ALIASES, MULTI_HOT_ORDER
from patchframe.operators.catalog import (CatalogBuild, build_catalog_from_latest, check_flag_totals,
                                          label_hash_catalog)
from patchframe.plans.stages import materialized
from patchframe.session import new_path
from patchframe.sources.flags import read_flag_lists
from patchframe.sources.metadata import latest_labels, parse_patch_metadata
from patchframe.sources.tables import read_table


CATALOG_INPUTS = ["patch_metadata", "patch_flags"]


def _catalog_build(spark: SparkSession, source_dir: str) -> CatalogBuild:
    """The catalog from the latest metadata versions, which are parsed once and staged for all outputs."""
    latest = materialized(spark, source_dir, "latest_labels", ["patch_metadata"],
                          lambda: latest_labels(read_table(spark, source_dir, "patch_metadata")))
    return build_catalog_from_latest(latest, read_table(spark, source_dir, "patch_flags"))


def catalog_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalog, materialized once per version of the metadata files and key lists."""
    return materialized(spark, source_dir, "catalog", CATALOG_INPUTS,
                        lambda: _catalog_build(spark, source_dir).catalog)


def build_catalog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the catalog and its reports, store them as Parquet and read the catalog back.

    Set-aside files go to ``catalog_quarantine``, repeated and orphan list keys
    to ``catalog_flag_report``; flag totals are checked against the matched
    distinct list keys and written to ``catalog_checks``. All belong to one
    version of the inputs: a rerun reads them, and changed inputs get new ones.
    """
    catalog = catalog_of(spark, source_dir)
    lines = read_table(spark, source_dir, "patch_flags")
    materialized(spark, source_dir, "catalog_flag_report", CATALOG_INPUTS,
                 lambda: _catalog_build(spark, source_dir).flag_report)
    materialized(spark, source_dir, "catalog_checks", CATALOG_INPUTS, lambda: check_flag_totals(catalog, lines))
    catalog_quarantine_job(spark, source_dir)
    return catalog


def catalog_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patches whose latest metadata version the catalog sets aside: file path, time and reason.

    Only the latest version of a patch counts, so a broken file that was later
    corrected is not listed, and a good file overwritten by a broken one is.
    """
    return materialized(spark, source_dir, "catalog_quarantine", CATALOG_INPUTS,
                        lambda: _catalog_build(spark, source_dir).quarantine)


def label_hash_catalog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sorted-label hash table of every valid patch, written as Parquet and read back."""
    return materialized(spark, source_dir, "label_hash_catalog", ["patch_metadata"],
                        lambda: label_hash_catalog(read_table(spark, source_dir, "patch_metadata")))


def parse_patch_metadata_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered metadata file parsed with the declared schema.

    Files that are not JSON objects are also written to a quarantine table with their path.
    """
    parsed = parse_patch_metadata(read_table(spark, source_dir, "patch_metadata"))
    (parsed.where(~F.col("valid")).select("file_path", "modified_at",
                                          F.lit("not a JSON object").alias("reason"))
     .write.parquet(new_path(spark, source_dir, "metadata_quarantine")))
    return parsed


def read_flag_lists_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean keys of each flag list with their line counts."""
    return read_flag_lists(read_table(spark, source_dir, "patch_flags"))


def patch_keys_from_paths_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patch keys derived from metadata file names, band file folders and manifest URIs."""
    meta = (read_table(spark, source_dir, "patch_metadata").select(F.col("file_path").alias("path"))
            .where(~is_junk(F.col("path"))).distinct()
            .select(F.lit("patch_metadata").alias("source"), "path",
                    key_from_metadata_name(F.col("path")).alias("image_prefix")))
    bands = (read_table(spark, source_dir, "band_files").select("path")
             .where(~is_junk(F.col("path"))).distinct()
             .select(F.lit("band_files").alias("source"), "path", parent_dir(F.col("path")).alias("image_prefix")))
    uris = (read_table(spark, source_dir, "manifest_rows").select(F.col("gcs_uri").alias("path")).distinct()
            .select(F.lit("manifest_rows").alias("source"), "path", key_from_uri(F.col("path")).alias("image_prefix")))
    return meta.unionByName(bands).unionByName(uris)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the catalog jobs return, over views named
# after the raw tables; the tests compare each job with its statement.

def _duck_list(values: list[str]) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


_ALIAS_CASE = "CASE x " + " ".join(f"WHEN '{a}' THEN '{n}'" for a, n in LABEL_ALIASES.items()) + " ELSE x END"

CATALOG_SQL = f"""
WITH files AS (
  SELECT file_path, content, modified_at, string_split(file_path, '/')[-2] AS image_prefix
  FROM patch_metadata
  WHERE NOT starts_with(string_split(file_path, '/')[-1], '._')
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY image_prefix ORDER BY modified_at DESC) AS rn FROM files)
  WHERE rn = 1
), parsed AS (
  SELECT image_prefix, file_path, modified_at,
         CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT'
                   AND json_type(json_extract(content, '$.labels')) = 'ARRAY'
              THEN CAST(json_extract(content, '$.labels') AS VARCHAR[]) END AS raw_labels
  FROM latest
), good AS (
  SELECT image_prefix, file_path, raw_labels, list_transform(raw_labels, lambda x: {_ALIAS_CASE}) AS labels
  FROM parsed WHERE raw_labels IS NOT NULL
), flag_lines AS (
  SELECT list_name, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS image_prefix FROM patch_flags
), flags AS (
  SELECT image_prefix,
         max(CASE WHEN list_name = 'patches_with_seasonal_snow' THEN 1 ELSE 0 END) AS has_snow,
         max(CASE WHEN list_name = 'patches_with_cloud_and_shadow' THEN 1 ELSE 0 END) AS has_cloud_and_shadow
  FROM flag_lines WHERE image_prefix <> '' GROUP BY image_prefix
), catalog AS (
  SELECT g.image_prefix, g.labels, sha256(array_to_string(g.labels, '-')) AS labels_sha256_hexdigest,
         list_transform({_duck_list(MULTI_HOT_ORDER)}, lambda c: CAST(list_contains(g.labels, c) AS INTEGER))
           AS binarized_labels,
         coalesce(f.has_snow, 0) AS has_snow, coalesce(f.has_cloud_and_shadow, 0) AS has_cloud_and_shadow,
         [coalesce(f.has_snow, 0)] AS has_snow_target, [coalesce(f.has_cloud_and_shadow, 0)] AS has_cloud_and_shadow_target
  FROM good g LEFT JOIN flags f USING (image_prefix)
)
"""

BUILD_CATALOG_SQL = CATALOG_SQL + "SELECT * FROM catalog"

LABEL_HASH_CATALOG_SQL = CATALOG_SQL + """
SELECT raw_labels AS labels, file_path AS filename, image_prefix,
       sha256(array_to_string(list_sort(raw_labels), '-')) AS label_hash
FROM good
"""

READ_FLAG_LISTS_SQL = """
SELECT list_name, image_prefix, CAST(count(*) AS INTEGER) AS occurrences
FROM (SELECT list_name, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS image_prefix FROM patch_flags)
WHERE image_prefix <> ''
GROUP BY list_name, image_prefix
"""

PATCH_KEYS_FROM_PATHS_SQL = """
SELECT DISTINCT 'patch_metadata' AS source, file_path AS path,
       regexp_replace(string_split(file_path, '/')[-1], '_labels_metadata\\.json$', '') AS image_prefix
FROM patch_metadata WHERE NOT starts_with(string_split(file_path, '/')[-1], '._')
UNION ALL
SELECT DISTINCT 'band_files', path, string_split(path, '/')[-2]
FROM band_files WHERE NOT starts_with(string_split(path, '/')[-1], '._')
UNION ALL
SELECT DISTINCT 'manifest_rows', gcs_uri, regexp_replace(string_split(gcs_uri, '/')[-1], '\\.png$', '')
FROM manifest_rows
"""

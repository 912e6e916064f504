"""Manifest, sampling, splitting and batching jobs over a folder of raw archive tables."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.operators import manifest as M
from patchframe.operators import sampling as Smp
from patchframe.operators.batches import assign_batches, epoch_shuffle, random_augment_params
from patchframe.operators.audit import filter_cohort
from patchframe.plans.catalog_jobs import CATALOG_SQL, catalog_of
from patchframe.plans.image_jobs import SMALL_MANIFEST, images_of
from patchframe.plans.stages import materialized
from patchframe.session import shared_dir, work_path
from patchframe.sources.tables import read_table

BUCKET = "gs://example-patch-bucket"
PNG_ROOT = f"{BUCKET}/png_image_files"
PNG_ROOT_ALL = f"{BUCKET}/png_image_files_all"
PNG_ROOT_AUGMENTED = f"{BUCKET}/png_image_files_augmented"
LARGE_MANIFEST = "cloud_dataset_large_augmented.csv"


def imaged_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys of patches that have a stacked image."""
    return images_of(spark, source_dir).select("image_prefix")


def manifest_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The balanced, split, labelled manifest of imaged catalog patches, materialized per input version."""
    def build():
        candidates = catalog_of(spark, source_dir).join(imaged_keys(spark, source_dir), "image_prefix", "left_semi")
        return M.build_manifest(candidates, PNG_ROOT)
    return materialized(spark, source_dir, "manifest", ["patch_metadata", "patch_flags", "band_files"], build)


def write_manifest_csv(df: DataFrame, path: str) -> None:
    """Headed CSV with columns set, gcs_uri, label."""
    df.select("set", "gcs_uri", "label").write.mode("overwrite").option("header", "true").csv(path)


def _write_checks(spark: SparkSession, source_dir: str, name: str, checks: dict) -> None:
    spark.createDataFrame([(name, json.dumps(checks, sort_keys=True))], "job string, checks string") \
        .write.mode("overwrite").json(work_path(spark, source_dir, f"{name}_checks"))


def build_manifest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced training manifest of imaged catalog patches, written as headed CSV and checked."""
    manifest = manifest_of(spark, source_dir)
    write_manifest_csv(manifest, work_path(spark, source_dir, "manifest_csv"))
    _write_checks(spark, source_dir, "build_manifest", M.manifest_checks(manifest))
    return manifest


def extend_manifest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grow the small manifest with unused imaged patches; orphan rows are dropped and reported."""
    old = M.old_manifest_rows(read_table(spark, source_dir, "manifest_rows"), SMALL_MANIFEST)
    extended, dropped = M.extend_manifest(old, catalog_of(spark, source_dir), imaged_keys(spark, source_dir),
                                          PNG_ROOT_ALL)
    dropped.write.mode("overwrite").parquet(work_path(spark, source_dir, "extend_manifest_dropped"))
    shared_dir(spark)
    extended = extended.checkpoint(eager=True)
    write_manifest_csv(extended, work_path(spark, source_dir, "extended_manifest_csv"))
    _write_checks(spark, source_dir, "extend_manifest", M.manifest_checks(extended))
    return extended


def augment_manifest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four rows per TRAIN and VALIDATION patch of the small manifest, one per TEST patch."""
    old = M.old_manifest_rows(read_table(spark, source_dir, "manifest_rows"), SMALL_MANIFEST)
    shared_dir(spark)
    augmented = M.augment_manifest(old, PNG_ROOT_AUGMENTED).checkpoint(eager=True)
    write_manifest_csv(augmented, work_path(spark, source_dir, "augmented_manifest_csv"))
    counts = old.agg(F.count_if(F.col("set").isin("TRAIN", "VALIDATION")).alias("tv"),
                     F.count_if(~F.col("set").isin("TRAIN", "VALIDATION")).alias("other")).first()
    checks = M.manifest_checks(augmented, expected_rows=4 * counts["tv"] + counts["other"])
    checks["ok"] = checks["rows"] == checks["expected_rows"] and checks["repeated"] == 0
    _write_checks(spark, source_dir, "augment_manifest", checks)
    return augmented


def manifest_originals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the large augmented manifest that are original images, repeats kept."""
    rows = filter_cohort(read_table(spark, source_dir, "manifest_rows"), F.col("manifest") == LARGE_MANIFEST,
                         ["set", "gcs_uri", "label"])
    return M.filter_originals(rows)


def split_class_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of each manifest's distinct rows by set and class, with 'ALL' rollups."""
    return M.split_class_counts(read_table(spark, source_dir, "manifest_rows").distinct())


def union_manifests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The new manifest stacked over every row of the small manifest, by column name."""
    old = read_table(spark, source_dir, "manifest_rows").where(F.col("manifest") == SMALL_MANIFEST) \
        .select("manifest", "set", "gcs_uri", "label")
    return manifest_of(spark, source_dir).unionByName(old, allowMissingColumns=True) \
        .select("set", "gcs_uri", "label", "image_prefix", "manifest")


def unseen_patches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog patches used in no earlier manifest."""
    return M.exclude_seen(catalog_of(spark, source_dir), read_table(spark, source_dir, "manifest_rows")) \
        .select("image_prefix", "has_cloud_and_shadow", "has_snow")


def patches_by_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog rows for each row of the small manifest; missing keys are written with their counts."""
    rows = filter_cohort(read_table(spark, source_dir, "manifest_rows"), F.col("manifest") == SMALL_MANIFEST)
    attached, missing = M.attach_split(rows, catalog_of(spark, source_dir))
    missing.write.mode("overwrite").parquet(work_path(spark, source_dir, "patches_by_split_missing"))
    return attached


def head_tail_subset_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first and last 128 catalog rows in key order."""
    cat = catalog_of(spark, source_dir).select("image_prefix", "has_cloud_and_shadow")
    return Smp.head_tail(cat, "image_prefix", 128, 128).select("side", F.col("position").cast("int"),
                                                               "image_prefix", "has_cloud_and_shadow")


def sample_patches_fraction_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """About 1,000 catalog patches, each kept with probability 1000 / N."""
    cat = catalog_of(spark, source_dir).select("image_prefix", "has_cloud_and_shadow")
    return Smp.sample_fraction(cat, 1000)


def sample_patches_exact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exactly 1,000 catalog patches (all when fewer), without replacement."""
    cat = catalog_of(spark, source_dir).select("image_prefix", "has_cloud_and_shadow")
    return Smp.sample_exact(cat, 1000)


def sample_patches_with_replacement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """1,000 independent draws of catalog patches."""
    cat = catalog_of(spark, source_dir).select("image_prefix")
    return Smp.sample_with_replacement(cat, 1000, spark)


def balance_classes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cloudy catalog patches up to 1,200 and as many clear ones."""
    cat = catalog_of(spark, source_dir).select("image_prefix", "has_cloud_and_shadow")
    return M.balance_classes(cat, cap=1200)


def split_by_class_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every catalog patch in TRAIN, VALIDATION or TEST with 80/10/10 odds."""
    cat = catalog_of(spark, source_dir)
    return cat.select("image_prefix", Smp.split_by_u(F.col("image_prefix")).alias("set"), "has_cloud_and_shadow")


def split_holdout_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact-size 60/20/20 split of the catalog."""
    cat = catalog_of(spark, source_dir).select("image_prefix")
    return Smp.split_holdout(cat)


def epoch_shuffle_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A repeatable order of the TRAIN patches of the manifest for each of 3 epochs."""
    train = manifest_of(spark, source_dir).where(F.col("set") == "TRAIN").select("image_prefix", "label")
    return epoch_shuffle(train, epochs=3)


def assign_batches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each epoch's order cut into batches of 128."""
    return assign_batches(epoch_shuffle_job(spark, source_dir), 128)


def batch_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size and pixel statistics of every training batch of every epoch."""
    from patchframe.operators.stats import batch_profile
    return batch_profile(assign_batches_job(spark, source_dir), images_of(spark, source_dir))


def random_augment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flip and rotation parameters per TRAIN and VALIDATION patch and epoch."""
    rows = manifest_of(spark, source_dir).where(F.col("set").isin("TRAIN", "VALIDATION")).select("image_prefix")
    return random_augment_params(rows, epochs=3)


def audit_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole manifest rows that occur more than once, with their counts (nulls equal nulls)."""
    rows = read_table(spark, source_dir, "manifest_rows")
    return (rows.groupBy("manifest", "set", "gcs_uri", "label").agg(F.count("*").alias("occurrences"))
            .where("occurrences > 1"))


def audit_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consistency checks of catalog flags, flag orphans, manifest splits and augmentation size."""
    from patchframe.operators.audit import audit_counts
    lines = read_table(spark, source_dir, "patch_flags")
    catalog = catalog_of(spark, source_dir)
    manifest = manifest_of(spark, source_dir)
    old = M.old_manifest_rows(read_table(spark, source_dir, "manifest_rows"), SMALL_MANIFEST)
    augmented = M.augment_manifest(old, PNG_ROOT_AUGMENTED)
    return audit_counts(spark, catalog, lines, manifest, old, augmented)



# ---------------------------------------------------------------- reference SQL (DuckDB)

def _u_sql(key: str, salt: str) -> str:
    return f"((('0x' || substr(md5('0:{salt}:' || {key}), 1, 8))::BIGINT) / 4294967296.0)"


_SMALL = f"""small AS (
  SELECT DISTINCT "set", gcs_uri, label, regexp_replace(string_split(gcs_uri, '/')[-1], '\\.png$', '') AS image_prefix
  FROM manifest_rows WHERE manifest = '{SMALL_MANIFEST}'
)"""

SPLIT_BY_CLASS_SQL = CATALOG_SQL + f"""
SELECT image_prefix,
       CASE WHEN {_u_sql('image_prefix', 'split')} < 0.8 THEN 'TRAIN'
            WHEN {_u_sql('image_prefix', 'split')} < 0.9 THEN 'VALIDATION' ELSE 'TEST' END AS "set",
       has_cloud_and_shadow
FROM catalog
"""

SAMPLE_PATCHES_EXACT_SQL = CATALOG_SQL + f"""
SELECT image_prefix, has_cloud_and_shadow FROM catalog
ORDER BY {_u_sql('image_prefix', 'sample')}, image_prefix LIMIT 1000
"""

SAMPLE_PATCHES_FRACTION_SQL = CATALOG_SQL + f"""
SELECT image_prefix, has_cloud_and_shadow FROM catalog
WHERE (SELECT count(*) FROM catalog) <= 1000 OR {_u_sql('image_prefix', 'fraction')} < 1000.0 / (SELECT count(*) FROM catalog)
"""

SPLIT_HOLDOUT_SQL = CATALOG_SQL + f"""
, ranked AS (
  SELECT image_prefix, row_number() OVER (ORDER BY {_u_sql('image_prefix', 'holdout')}, image_prefix) - 1 AS r,
         count(*) OVER () AS n
  FROM catalog
), sizes AS (
  SELECT *, CAST(ceil(0.2 * n) AS BIGINT) AS t FROM ranked
)
SELECT image_prefix, CASE WHEN r < t THEN 'TEST' WHEN r < t + CAST(ceil(0.25 * (n - t)) AS BIGINT) THEN 'VALIDATION'
                          ELSE 'TRAIN' END AS "set"
FROM sizes
"""

HEAD_TAIL_SUBSET_SQL = CATALOG_SQL + """
SELECT * FROM (
  SELECT 'head' AS side, CAST(row_number() OVER (ORDER BY image_prefix) AS INTEGER) AS position, image_prefix,
         has_cloud_and_shadow FROM catalog
) WHERE position <= 128
UNION ALL
SELECT * FROM (
  SELECT 'tail' AS side, CAST(row_number() OVER (ORDER BY image_prefix DESC) AS INTEGER) AS position, image_prefix,
         has_cloud_and_shadow FROM catalog
) WHERE position <= 128
"""

BALANCE_CLASSES_SQL = CATALOG_SQL + f"""
, pos AS (
  SELECT image_prefix, has_cloud_and_shadow,
         row_number() OVER (ORDER BY {_u_sql('image_prefix', 'cap')}, image_prefix) AS r
  FROM catalog WHERE has_cloud_and_shadow = 1
), kept AS (SELECT image_prefix, has_cloud_and_shadow FROM pos WHERE r <= 1200)
, neg AS (
  SELECT image_prefix, has_cloud_and_shadow,
         row_number() OVER (ORDER BY {_u_sql('image_prefix', 'sample')}, image_prefix) AS r
  FROM catalog WHERE has_cloud_and_shadow = 0
)
SELECT * FROM kept
UNION ALL
SELECT image_prefix, has_cloud_and_shadow FROM neg WHERE r <= (SELECT count(*) FROM kept)
"""

SAMPLE_PATCHES_WITH_REPLACEMENT_SQL = CATALOG_SQL + f"""
, ranked AS (SELECT image_prefix, row_number() OVER (ORDER BY image_prefix) - 1 AS position FROM catalog)
, draws AS (
  SELECT CAST(d AS INTEGER) AS draw,
         CAST(floor({_u_sql('CAST(d AS VARCHAR)', 'draw')} * (SELECT count(*) FROM catalog)) AS BIGINT) AS position
  FROM range(1000) t(d)
)
SELECT draw, image_prefix FROM draws JOIN ranked USING (position)
"""

UNSEEN_PATCHES_SQL = CATALOG_SQL + """
, seen AS (
  SELECT regexp_replace(regexp_replace(string_split(gcs_uri, '/')[-1], '\\.png$', ''),
                        '(_flip_and_rotate|_flip|_rotate)$', '') AS image_prefix
  FROM manifest_rows
)
SELECT image_prefix, has_cloud_and_shadow, has_snow FROM catalog
WHERE image_prefix NOT IN (SELECT image_prefix FROM seen)
"""

PATCHES_BY_SPLIT_SQL = CATALOG_SQL + f"""
SELECT m."set", c.image_prefix, c.labels, c.has_cloud_and_shadow, c.has_cloud_and_shadow_target
FROM (SELECT "set", regexp_replace(string_split(gcs_uri, '/')[-1], '\\.png$', '') AS image_prefix
      FROM manifest_rows WHERE manifest = '{SMALL_MANIFEST}') m
JOIN catalog c USING (image_prefix)
"""

SPLIT_CLASS_COUNTS_SQL = """
SELECT manifest, CASE WHEN grouping("set") = 1 THEN 'ALL' ELSE "set" END AS "set",
       CASE WHEN grouping(label) = 1 THEN 'ALL' ELSE label END AS label, count(*) AS n
FROM (SELECT DISTINCT * FROM manifest_rows)
GROUP BY GROUPING SETS ((manifest, "set", label), (manifest, "set"), (manifest, label), (manifest))
"""

AUDIT_DUPLICATES_SQL = """
SELECT manifest, "set", gcs_uri, label, count(*) AS occurrences
FROM manifest_rows GROUP BY manifest, "set", gcs_uri, label HAVING count(*) > 1
"""

MANIFEST_ORIGINALS_SQL = f"""
SELECT "set", gcs_uri, label FROM manifest_rows
WHERE manifest = '{LARGE_MANIFEST}' AND NOT contains(gcs_uri, 'flip') AND NOT contains(gcs_uri, 'rotate')
"""

AUGMENT_MANIFEST_SQL = f"""
WITH {_SMALL}, expanded AS (
  SELECT "set", label, image_prefix,
         unnest(CASE WHEN "set" IN ('TRAIN', 'VALIDATION') THEN ['', '_flip', '_rotate', '_flip_and_rotate']
                     ELSE [''] END) AS suffix
  FROM small
)
SELECT "set", '{PNG_ROOT_AUGMENTED}/' || image_prefix || suffix || '.png' AS gcs_uri, label,
       image_prefix || suffix AS image_prefix
FROM expanded
"""

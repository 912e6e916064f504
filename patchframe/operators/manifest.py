"""Training manifests: balanced, split, labelled lists of PNG URIs, and their audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchframe.functions.keys import AUGMENTATION_SUFFIXES, key_from_uri, original_key_from_uri, png_uri
from patchframe.functions.seeded import u
from patchframe.operators.sampling import smallest_n, split_by_u

CLOUD = "has_cloud_and_shadow"
NO_CLOUD = "no_cloud_and_shadow"
MANIFEST_COLUMNS = ["set", "gcs_uri", "label", "image_prefix"]


def class_label(flag: Column, existing: Column | None = None) -> Column:
    """Class name from the cloud flag; an existing label wins."""
    derived = F.when(flag == 1, F.lit(CLOUD)).when(flag == 0, F.lit(NO_CLOUD))
    return derived if existing is None else F.coalesce(existing, derived)


def balance_classes(patches: DataFrame, cap: int | None = None, flag: str = CLOUD,
                    key: str = "image_prefix") -> DataFrame:
    """Keep the positives (the ``cap`` smallest u(key,'cap') if more) and as many negatives.

    Negatives are those with the smallest u(key,'sample'); all of them when there are fewer.
    """
    pos = patches.where(F.col(flag) == 1)
    neg = patches.where(F.col(flag) == 0)
    n_pos = pos.count()
    if cap is not None and n_pos > cap:
        pos = smallest_n(pos, cap, u(F.col(key), "cap"), key)
        n_pos = cap
    return pos.unionByName(smallest_n(neg, n_pos, u(F.col(key), "sample"), key))


def label_and_split(chosen: DataFrame, root: str, key: str = "image_prefix") -> DataFrame:
    """set from u(key,'split') (80/10/10), label from the flag, URI below ``root``."""
    return chosen.select(split_by_u(F.col(key)).alias("set"), png_uri(F.col(key), root).alias("gcs_uri"),
                         class_label(F.col(CLOUD)).alias("label"), F.col(key).alias("image_prefix"))


def build_manifest(candidates: DataFrame, root: str, cap: int | None = None) -> DataFrame:
    """Balance the candidates, split them and give each a label and PNG URI."""
    return label_and_split(balance_classes(candidates.select("image_prefix", CLOUD), cap), root)


def old_manifest_rows(manifest_rows: DataFrame, manifest: str) -> DataFrame:
    """Distinct rows of one earlier manifest with the key taken from the URI."""
    return (manifest_rows.where(F.col("manifest") == manifest).select("set", "gcs_uri", "label").distinct()
            .withColumn("image_prefix", key_from_uri(F.col("gcs_uri"))))


def extend_manifest(old: DataFrame, catalog: DataFrame, imaged: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Grow an earlier manifest with unused imaged patches, balanced; returns (manifest, dropped orphans).

    Old rows keep their set (one row per key, the smallest set name if a key
    was listed in several); a missing label comes from the catalog flag. New
    patches get all unused positives plus as many unused negatives. Every URI
    is rebuilt below ``root``.
    """
    flags = catalog.select("image_prefix", CLOUD)
    old_one = old.groupBy("image_prefix").agg(F.min(F.struct("set", F.col("label").isNull().alias("unlabelled"), "label")).alias("r")) \
        .select("image_prefix", "r.set", "r.label")
    kept = old_one.join(flags, "image_prefix")
    dropped = old.join(flags, "image_prefix", "left_anti")
    kept_rows = kept.select("set", png_uri(F.col("image_prefix"), root).alias("gcs_uri"),
                            class_label(F.col(CLOUD), F.col("label")).alias("label"), "image_prefix")
    fresh = (flags.join(imaged.select("image_prefix"), "image_prefix", "left_semi")
             .join(old.select("image_prefix"), "image_prefix", "left_anti"))
    new_rows = label_and_split(balance_classes(fresh), root)
    return kept_rows.unionByName(new_rows), dropped


def augment_manifest(old: DataFrame, root: str, sets: tuple[str, ...] = ("TRAIN", "VALIDATION")) -> DataFrame:
    """Rows of ``sets`` get plain, flipped, rotated and flipped-and-rotated copies; others stay single."""
    suffixes = F.when(F.col("set").isin(*sets), F.array(*[F.lit(s) for s in AUGMENTATION_SUFFIXES])) \
        .otherwise(F.array(F.lit("")))
    exploded = old.select("set", "label", "image_prefix", F.explode(suffixes).alias("suffix"))
    key = F.concat(F.col("image_prefix"), F.col("suffix"))
    return exploded.select("set", png_uri(key, root).alias("gcs_uri"), "label", key.alias("image_prefix"))


def filter_originals(manifest: DataFrame) -> DataFrame:
    """Rows whose URI names neither a flipped nor a rotated variant (case-sensitive)."""
    return manifest.where(~F.col("gcs_uri").contains("flip") & ~F.col("gcs_uri").contains("rotate"))


def split_class_counts(rows: DataFrame) -> DataFrame:
    """Row counts per manifest by set and label, by set, by label and overall ('ALL' marks a rollup)."""
    g = rows.cube("manifest", "set", "label").agg(
        F.count("*").alias("n"), F.grouping("manifest").alias("gm"), F.grouping("set").alias("gs"),
        F.grouping("label").alias("gl"))
    return g.where("gm = 0").select(
        "manifest", F.when(F.col("gs") == 1, F.lit("ALL")).otherwise(F.col("set")).alias("set"),
        F.when(F.col("gl") == 1, F.lit("ALL")).otherwise(F.col("label")).alias("label"), "n")


def attach_split(manifest: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Catalog rows per manifest row (repeats kept), and manifest keys missing from the catalog with counts."""
    keyed = manifest.withColumn("image_prefix", key_from_uri(F.col("gcs_uri")))
    cat = catalog.select("image_prefix", "labels", CLOUD, f"{CLOUD}_target")
    rows = keyed.join(cat, "image_prefix").select("set", "image_prefix", "labels", CLOUD, f"{CLOUD}_target")
    missing = keyed.join(cat, "image_prefix", "left_anti").groupBy("image_prefix").agg(F.count("*").alias("rows"))
    return rows, missing


def exclude_seen(catalog: DataFrame, manifest_rows: DataFrame) -> DataFrame:
    """Catalog patches whose key appears in no manifest (augmentation suffixes stripped)."""
    seen = manifest_rows.select(original_key_from_uri(F.col("gcs_uri")).alias("image_prefix"))
    return catalog.join(seen, "image_prefix", "left_anti")


def manifest_checks(manifest: DataFrame, expected_rows: int | None = None) -> dict:
    """Counts for the manifest checks: rows, repeated rows, rows with nulls and the per-set total."""
    agg = manifest.agg(F.count("*").alias("rows"),
                       F.count_if(F.col("set").isNull() | F.col("gcs_uri").isNull() | F.col("label").isNull())
                       .alias("null_rows"),
                       F.count_if(F.col("set").isin("TRAIN", "VALIDATION", "TEST")).alias("in_sets")).first()
    distinct = manifest.select("set", "gcs_uri", "label").distinct().count()
    out = {"rows": agg["rows"], "repeated": agg["rows"] - distinct, "null_rows": agg["null_rows"],
           "in_sets": agg["in_sets"]}
    if expected_rows is not None:
        out["expected_rows"] = expected_rows
    return out

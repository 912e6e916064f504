"""Reports for choosing data and judging models, over a folder of raw archive tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.operators import metrics as Mt
from patchframe.operators.calibration import calibrate_scores, fit_calibration
from patchframe.operators.catalog import acquisition_report
from patchframe.operators.ground import overlapping_ground
from patchframe.operators.sampling import split_by_u
from patchframe.plans.catalog_jobs import CATALOG_INPUTS, CATALOG_SQL, catalog_of
from patchframe.plans.image_jobs import images_of
from patchframe.plans.stages import materialized, source_signature
from patchframe.session import work_path
from patchframe.sources.metadata import latest_corners
from patchframe.sources.tables import read_table
from patchframe.sources.writers import write_parquet


def acquisition_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patch, image, cloud and snow counts per satellite acquisition, to choose data for training."""
    return acquisition_report(catalog_of(spark, source_dir), images_of(spark, source_dir))


def choose_score_threshold_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each model's working threshold from its validation scores, and what it gives on the test set."""
    return Mt.choose_threshold(read_table(spark, source_dir, "model_scores"))


def held_out_leakage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy with and without held-out patches a model also trained on; the leaked patches are written."""
    marked = Mt.mark_leaked(read_table(spark, source_dir, "model_scores"))
    version = source_signature(spark, source_dir, ["model_scores"])
    write_parquet(marked.where("leaked").select("model", "set", "image_prefix").distinct(),
                  work_path(spark, source_dir, f"leaked_patches/{version}"))
    return Mt.held_out_leakage(marked)


def model_errors_by_land_cover_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """False alarms and missed clouds of each model per land-cover class."""
    return Mt.errors_by_land_cover(read_table(spark, source_dir, "model_scores"), catalog_of(spark, source_dir))


def calibrate_model_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each model's test scores as true chances of cloud, learned on its validation scores."""
    scores = read_table(spark, source_dir, "model_scores")
    return calibrate_scores(scores.where(F.col("set") == "TEST"), fit_calibration(scores.where(F.col("set") == "VALIDATION")))


def ground_overlap_leakage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation and test patches that show ground also seen in training patches."""
    sets = catalog_of(spark, source_dir).select("image_prefix", split_by_u(F.col("image_prefix")).alias("set"))
    corners = latest_corners(read_table(spark, source_dir, "patch_metadata"))
    patches = materialized(spark, source_dir, "patch_ground", CATALOG_INPUTS, lambda: sets.join(corners, "image_prefix"))
    held_out = patches.where("set != 'TRAIN'")
    found = overlapping_ground(held_out, patches.where("set = 'TRAIN'"))
    return found.join(held_out.select("image_prefix", "set"), "image_prefix").select(
        "image_prefix", "set", "train_patches", "max_share", "closest_patch")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements over a view of the stored scores; the tests compare each job with its statement.

_CLEAN = """clean AS (
  SELECT *, CASE WHEN probability >= 0.5 THEN 1 ELSE 0 END AS prediction FROM (SELECT DISTINCT * FROM model_scores)
  WHERE label IS NOT NULL AND probability IS NOT NULL AND NOT isnan(probability)
)"""

CHOOSE_SCORE_THRESHOLD_SQL = f"""
WITH {_CLEAN}, candidates AS (
  SELECT DISTINCT model, probability AS t FROM clean WHERE "set" = 'VALIDATION' AND probability > 0.25
), measured AS (
  SELECT c.model, c.t, sum(CASE WHEN s.probability >= c.t THEN s.label ELSE 0 END) AS tp,
         count(*) FILTER (s.probability >= c.t) AS pp, sum(s.label) AS positives
  FROM candidates c JOIN clean s ON s.model = c.model AND s."set" = 'VALIDATION' GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY 2.0 * tp / (pp + positives) DESC, t DESC) AS place
  FROM measured WHERE positives > 0
), chosen AS (SELECT * FROM ranked WHERE place = 1),
tested AS (
  SELECT s.model, count(*) FILTER (s.probability >= t AND s.label = 1) AS tp,
         count(*) FILTER (s.probability >= t) AS pp, count(*) FILTER (s.label = 1) AS positives
  FROM clean s JOIN chosen USING (model) WHERE s."set" = 'TEST' GROUP BY s.model
)
SELECT m.model, c.t AS threshold, c.tp::DOUBLE / c.pp AS precision_valid, c.tp::DOUBLE / c.positives AS recall_valid,
       x.tp::DOUBLE / nullif(x.pp, 0) AS precision_test, x.tp::DOUBLE / nullif(x.positives, 0) AS recall_test
FROM (SELECT DISTINCT model FROM clean) m LEFT JOIN chosen c USING (model) LEFT JOIN tested x USING (model)
"""

HELD_OUT_LEAKAGE_SQL = f"""
WITH {_CLEAN}, marked AS (
  SELECT model, "set", (prediction = label)::INTEGER AS correct,
         (model, image_prefix) IN (SELECT (model, image_prefix) FROM model_scores WHERE "set" = 'TRAIN') AS leaked
  FROM clean WHERE "set" IN ('VALIDATION', 'TEST')
)
SELECT model, "set", count(*) AS n, count(*) FILTER (leaked) AS leaked, avg(correct) AS accuracy,
       avg(correct) FILTER (NOT leaked) AS accuracy_clean
FROM marked GROUP BY model, "set"
"""

GROUND_OVERLAP_SQL = CATALOG_SQL + """
, hashed AS (
  SELECT image_prefix, ('0x' || substr(md5('0:split:' || image_prefix), 1, 8))::BIGINT / 4294967296.0 AS u FROM catalog
), placed AS (
  SELECT h.image_prefix, CASE WHEN u < 0.8 THEN 'TRAIN' WHEN u < 0.9 THEN 'VALIDATION' ELSE 'TEST' END AS "set",
         l.content ->> '$.projection' AS projection, (l.content ->> '$.coordinates.ulx')::BIGINT AS ulx,
         (l.content ->> '$.coordinates.uly')::BIGINT AS uly, (l.content ->> '$.coordinates.lrx')::BIGINT AS lrx,
         (l.content ->> '$.coordinates.lry')::BIGINT AS lry
  FROM hashed h JOIN latest l USING (image_prefix)
), squares AS (SELECT * FROM placed WHERE projection IS NOT NULL AND ulx < lrx AND lry < uly
), pairs AS (
  SELECT h.image_prefix, h."set", t.image_prefix AS other,
         (least(h.lrx, t.lrx) - greatest(h.ulx, t.ulx))::DOUBLE * (least(h.uly, t.uly) - greatest(h.lry, t.lry))
           / ((h.lrx - h.ulx)::DOUBLE * (h.uly - h.lry)) AS share
  FROM squares h JOIN squares t ON h.projection = t.projection AND h.ulx < t.lrx AND t.ulx < h.lrx AND h.lry < t.uly AND t.lry < h.uly
  WHERE h."set" <> 'TRAIN' AND t."set" = 'TRAIN'
)
SELECT image_prefix, "set", count(*) AS train_patches, max(share) AS max_share,
       first(other ORDER BY share DESC, other) AS closest_patch
FROM pairs GROUP BY image_prefix, "set"
"""

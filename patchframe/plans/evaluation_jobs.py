"""Evaluation, serving-log and experiment-record jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.operators import experiments as X
from patchframe.operators import metrics as Mt
from patchframe.operators import serving as Sv
from patchframe.operators.audit import audit_nulls
from patchframe.session import shared_dir, work_path
from patchframe.plans.stages import source_signature
from patchframe.sources.tables import read_table, table_path
from patchframe.sources.writers import is_folder
from patchframe.streaming.health import run_health_stream

SCORE_COLUMNS = ["model", "set", "image_prefix", "label", "probability", "scored_at"]


def _scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "model_scores")


def threshold_predictions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard class per distinct stored score (0 below 0.5, else 1)."""
    return Mt.threshold_predictions(_scores(spark, source_dir)) \
        .select("model", "set", "image_prefix", "label", "probability", "prediction")


def confusion_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Mt.confusion_matrix(_scores(spark, source_dir))


def classification_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Mt.classification_metrics(_scores(spark, source_dir))


def log_loss_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Mt.log_loss(_scores(spark, source_dir))


def pr_curve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Mt.pr_curve(_scores(spark, source_dir))


def pr_curve_long_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Mt.pr_curve_long(Mt.pr_curve(_scores(spark, source_dir)), percent=False)


def average_precision_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Mt.average_precision(_scores(spark, source_dir))


def score_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Mt.score_histogram(_scores(spark, source_dir))


def score_drift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly score distributions per model and their drift from the model's history (late-scored rows)."""
    return Mt.score_drift(_scores(spark, source_dir))


def actual_vs_predicted_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Mt.actual_vs_predicted(Mt.threshold_predictions(_scores(spark, source_dir)))


def compare_models_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Mt.compare_models(_scores(spark, source_dir))


def evaluate_models_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluation record per model, written as JSON partitioned by experiment.

    Dynamic partition overwrite replaces only the experiments being written.
    """
    shared_dir(spark)
    records = Mt.evaluation_records(_scores(spark, source_dir)).checkpoint(eager=True)
    out = work_path(spark, source_dir, "evaluation_records")
    records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("experiment_name").json(out)
    return records


def audit_nulls_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls and NaNs per column of the stored scores, over all rows."""
    return audit_nulls(_scores(spark, source_dir), SCORE_COLUMNS)


def serving_latency_shares_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sv.latency_shares(read_table(spark, source_dir, "serving_log"))


def serving_latency_percentiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sv.latency_percentiles(read_table(spark, source_dir, "serving_log"))


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "experiment_records")


def serving_health_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests, failures and response times per hour, kept current from the serving log as a stream.

    Files added to the log's folder continue its checkpoint; a log that is one
    single file starts anew when it is replaced.
    """
    source = table_path(source_dir, "serving_log")
    version = "folder" if is_folder(spark, source) else source_signature(spark, source_dir, ["serving_log"])
    base = work_path(spark, source_dir, f"serving_health/{version}")
    return run_health_stream(spark, source, f"{base}/sink", f"{base}/checkpoint")


def load_experiment_records_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed runs of every usable record; skipped records are written with their reason."""
    runs, skipped = X.load_experiment_records(_records(spark, source_dir))
    skipped.write.mode("overwrite").parquet(work_path(spark, source_dir, "experiment_records_skipped"))
    return runs.select(*X.RECORD_COLUMNS)


def concat_histories_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.concat_histories(_records(spark, source_dir))


def best_epochs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.best_epochs(X.concat_histories(_records(spark, source_dir)))


def _latest_parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    p = X.parse_records(_records(spark, source_dir)).where("is_object")
    rows = p.select(F.col("r.experiment_name").alias("experiment_name"), "written_at",
                    F.col("r.early_stopping_patience").alias("patience"),
                    F.col("r.accuracy_valid").alias("accuracy_valid")).where("experiment_name is not null")
    return X.latest_runs(rows)


def early_stop_epoch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Early-stopping epoch per experiment, with patience from its latest record."""
    patience = _latest_parsed(spark, source_dir).where("patience is not null").select("experiment_name", "patience")
    return X.early_stop(X.concat_histories(_records(spark, source_dir)), patience)


def epochs_reaching_target_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Epochs whose validation accuracy reached the run's final reported validation accuracy."""
    runs, _ = X.load_experiment_records(_records(spark, source_dir))
    target = X.latest_runs(runs.select("experiment_name", "written_at", "accuracy_valid")) \
        .select("experiment_name", F.col("accuracy_valid").alias("target"))
    h = X.concat_histories(_records(spark, source_dir))
    return h.join(target, "experiment_name").where(F.col("val_accuracy") >= F.col("target")) \
        .select("experiment_name", "epoch", "val_accuracy", "target")


def model_leaderboard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two best experiments by validation accuracy among runs with more than two epochs."""
    runs, _ = X.load_experiment_records(_records(spark, source_dir))
    return X.leaderboard(X.latest_runs(runs), k=2)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CLEAN = """clean AS (
  SELECT * FROM (SELECT DISTINCT * FROM model_scores)
  WHERE label IS NOT NULL AND probability IS NOT NULL AND NOT isnan(probability)
)"""
_CELLS = """count(*) AS n,
         count(*) FILTER (WHERE label = 1 AND probability >= 0.5) AS tp,
         count(*) FILTER (WHERE label = 0 AND probability >= 0.5) AS fp,
         count(*) FILTER (WHERE label = 1 AND probability < 0.5) AS fn,
         count(*) FILTER (WHERE label = 0 AND probability < 0.5) AS tn"""

THRESHOLD_PREDICTIONS_SQL = """
SELECT model, "set", image_prefix, label, probability,
       CASE WHEN probability IS NULL OR isnan(probability) THEN NULL WHEN probability < 0.5 THEN 0 ELSE 1 END
         AS prediction
FROM (SELECT DISTINCT * FROM model_scores)
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH {_CLEAN}, c AS (SELECT model, "set", {_CELLS} FROM clean GROUP BY model, "set"),
m AS (
  SELECT model, "set", n, (tp + tn)::DOUBLE / n AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall
  FROM c
)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m
"""

LOG_LOSS_SQL = f"""
WITH {_CLEAN}
SELECT model, "set", count(*) AS n,
       avg(-(label * ln(least(greatest(probability, 1e-7), 1 - 1e-7))
             + (1 - label) * ln(1 - least(greatest(probability, 1e-7), 1 - 1e-7)))) AS log_loss
FROM clean GROUP BY model, "set"
"""

CONFUSION_MATRIX_SQL = f"""
WITH {_CLEAN}, c AS (SELECT model, "set", {_CELLS} FROM clean GROUP BY model, "set"),
cells AS (
  SELECT model, "set", 1 AS label, 1 AS prediction, 1 AS row_order, tp AS n, tp + fn AS lab, fp + fn AS err, n AS tot FROM c
  UNION ALL SELECT model, "set", 1, 0, 2, fn, tp + fn, fp + fn, n FROM c
  UNION ALL SELECT model, "set", 0, 1, 3, fp, fp + tn, fp + fn, n FROM c
  UNION ALL SELECT model, "set", 0, 0, 4, tn, fp + tn, fp + fn, n FROM c
)
SELECT model, "set", label, prediction, row_order, n,
       CASE WHEN lab = 0 THEN NULL ELSE n::DOUBLE / lab END AS row_share, err::DOUBLE / tot AS error_rate
FROM cells
"""

_CURVE = f"""{_CLEAN}, per AS (
  SELECT model, "set", probability AS threshold, sum(label) AS pos, count(*) AS rows FROM clean
  GROUP BY model, "set", probability
), cum AS (
  SELECT *, sum(pos) OVER w AS tp, sum(rows) OVER w AS pp, sum(pos) OVER (PARTITION BY model, "set") AS positives
  FROM per WINDOW w AS (PARTITION BY model, "set" ORDER BY threshold DESC
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

PR_CURVE_SQL = f"""
WITH {_CURVE}
SELECT model, "set", threshold, tp::DOUBLE / pp AS precision,
       CASE WHEN positives = 0 THEN NULL ELSE tp::DOUBLE / positives END AS recall
FROM cum
"""

PR_CURVE_LONG_SQL = f"""
WITH {_CURVE}, curve AS (
  SELECT model, "set", threshold, tp::DOUBLE / pp AS precision,
         CASE WHEN positives = 0 THEN NULL ELSE tp::DOUBLE / positives END AS recall
  FROM cum
)
SELECT model, "set", 'precision' AS stat_name, threshold, precision AS stat_value FROM curve
UNION ALL SELECT model, "set", 'recall', threshold, recall FROM curve
"""

AVERAGE_PRECISION_SQL = f"""
WITH {_CURVE}
SELECT model, "set",
       CASE WHEN max(positives) = 0 THEN NULL ELSE sum(pos * tp::DOUBLE / pp) / max(positives) END AS average_precision
FROM cum GROUP BY model, "set"
"""

SCORE_HISTOGRAM_SQL = """
WITH s AS (
  SELECT * FROM (SELECT DISTINCT * FROM model_scores) WHERE probability IS NOT NULL AND NOT isnan(probability)
), r AS (
  SELECT model, "set", min(probability) AS lo0, max(probability) AS hi0 FROM s GROUP BY model, "set"
), g AS (
  SELECT model, "set", CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r
), grid AS (
  SELECT model, "set", lo, hi, (hi - lo) / 10 AS w, CAST(b AS INTEGER) AS bin FROM g, range(1, 11) t(b)
)
SELECT grid.model, grid."set", grid.bin, lo + (bin - 1) * w AS lower,
       CASE WHEN bin = 10 THEN hi ELSE lo + bin * w END AS upper,
       (SELECT count(*) FROM s WHERE s.model = grid.model AND s."set" = grid."set"
          AND s.probability >= grid.lo + (grid.bin - 1) * grid.w
          AND (s.probability < grid.lo + grid.bin * grid.w OR (grid.bin = 10 AND s.probability <= grid.hi))) AS n
FROM grid
"""

SCORE_DRIFT_SQL = """
WITH s AS (
  SELECT * FROM (SELECT DISTINCT * FROM model_scores) WHERE probability IS NOT NULL AND NOT isnan(probability)
), b AS (
  SELECT model, CAST(date_trunc('week', scored_at) AS DATE) AS week,
         CAST(least(greatest(floor(probability * 10), 0), 9) AS INTEGER) AS bin, probability, label FROM s
), weeks AS (
  SELECT model, week, count(*) AS n_scores, avg(probability) AS mean_probability,
         avg(CASE WHEN label = 1 THEN 1.0 WHEN label IS NOT NULL THEN 0.0 END) AS positive_share
  FROM b GROUP BY model, week
), models AS (
  SELECT model, count(*) AS total, avg(probability) AS model_mean FROM b GROUP BY model
), cells AS (
  SELECT w.model, w.week, CAST(t.bin AS INTEGER) AS bin,
         (SELECT count(*) FROM b WHERE b.model = w.model AND b.week = w.week AND b.bin = t.bin) AS n,
         (SELECT count(*) FROM b WHERE b.model = w.model AND b.bin = t.bin) AS m
  FROM weeks w, range(0, 10) t(bin)
)
SELECT w.model, w.week, w.n_scores, w.mean_probability, w.positive_share,
       list(c.n ORDER BY c.bin) AS histogram,
       sum(((c.n + 0.5) / (w.n_scores + 5.0) - (c.m + 0.5) / (mo.total + 5.0))
           * ln(((c.n + 0.5) / (w.n_scores + 5.0)) / ((c.m + 0.5) / (mo.total + 5.0)))) AS psi,
       w.mean_probability - mo.model_mean AS mean_shift
FROM weeks w JOIN models mo ON mo.model = w.model JOIN cells c ON c.model = w.model AND c.week = w.week
GROUP BY w.model, w.week, w.n_scores, w.mean_probability, w.positive_share, mo.model_mean
"""

ACTUAL_VS_PREDICTED_SQL = """
WITH p AS (
  SELECT model, "set", image_prefix, label,
         CASE WHEN probability IS NULL OR isnan(probability) THEN NULL WHEN probability < 0.5 THEN 0 ELSE 1 END
           AS prediction
  FROM (SELECT DISTINCT * FROM model_scores)
)
SELECT model, "set", image_prefix, 'actual' AS kind, label AS class_value FROM p
WHERE label IS NOT NULL AND prediction IS NOT NULL
UNION ALL
SELECT model, "set", image_prefix, 'predicted', prediction FROM p WHERE label IS NOT NULL AND prediction IS NOT NULL
"""

COMPARE_MODELS_SQL = f"""
WITH {_CURVE}, v AS (
  SELECT model, CASE WHEN max(positives) = 0 THEN NULL ELSE sum(pos * tp::DOUBLE / pp) / max(positives) END AS ap_valid
  FROM cum WHERE "set" = 'VALIDATION' GROUP BY model
), a AS (
  SELECT model,
         avg(CASE WHEN "set" = 'TRAIN' THEN CAST((probability >= 0.5) = (label = 1) AS DOUBLE) END) AS accuracy_train,
         avg(CASE WHEN "set" = 'VALIDATION' THEN CAST((probability >= 0.5) = (label = 1) AS DOUBLE) END) AS accuracy_valid,
         avg(CASE WHEN "set" = 'VALIDATION' THEN -(label * ln(least(greatest(probability, 1e-7), 1 - 1e-7))
             + (1 - label) * ln(1 - least(greatest(probability, 1e-7), 1 - 1e-7))) END) AS loss_valid
  FROM clean GROUP BY model
)
SELECT a.model, accuracy_train, accuracy_valid, loss_valid, ap_valid FROM a LEFT JOIN v USING (model)
"""

AUDIT_NULLS_SQL = """
SELECT 'model' AS column_name, count(*) FILTER (WHERE model IS NULL) AS null_count, 0 AS nan_count FROM model_scores
UNION ALL SELECT 'set', count(*) FILTER (WHERE "set" IS NULL), 0 FROM model_scores
UNION ALL SELECT 'image_prefix', count(*) FILTER (WHERE image_prefix IS NULL), 0 FROM model_scores
UNION ALL SELECT 'label', count(*) FILTER (WHERE label IS NULL), 0 FROM model_scores
UNION ALL SELECT 'probability', count(*) FILTER (WHERE probability IS NULL),
                 count(*) FILTER (WHERE isnan(probability)) FROM model_scores
UNION ALL SELECT 'scored_at', count(*) FILTER (WHERE scored_at IS NULL), 0 FROM model_scores
"""

SERVING_LATENCY_SHARES_SQL = """
SELECT request_id, any_value(success) AS success,
       any_value(CASE WHEN request_time = 0 THEN NULL ELSE inference_time * 100.0 / request_time END) AS inference_pct,
       any_value(CASE WHEN request_time = 0 THEN NULL ELSE processing_time * 100.0 / request_time END) AS processing_pct
FROM serving_log GROUP BY request_id
"""

SERVING_HEALTH_SQL = """
WITH requests AS (SELECT DISTINCT request_id, logged_at, success, request_time FROM serving_log),
timed AS (SELECT *, CASE WHEN isnan(request_time) THEN NULL ELSE request_time END AS t FROM requests)
SELECT date_trunc('hour', logged_at) AS hour, count(*) AS requests, count(*) FILTER (NOT success) AS failures,
       count(*) FILTER (NOT success) / count(*)::DOUBLE AS failure_rate, avg(t) AS mean_request_time,
       max(t) AS max_request_time
FROM timed GROUP BY 1
"""

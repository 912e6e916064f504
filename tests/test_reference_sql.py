"""Each job whose result SQL can state is compared with its DuckDB statement, on normal and odd data."""

import pytest

from patchframe.plans import catalog_jobs as C
from patchframe.plans import evaluation_jobs as E
from patchframe.plans import manifest_jobs as M
from patchframe.plans import review_jobs as R

from conftest import assert_same_rows, duck

CASES = {
    "build_catalog": (C.build_catalog_job, C.BUILD_CATALOG_SQL),
    "label_hash_catalog": (C.label_hash_catalog_job, C.LABEL_HASH_CATALOG_SQL),
    "read_flag_lists": (C.read_flag_lists_job, C.READ_FLAG_LISTS_SQL),
    "patch_keys_from_paths": (C.patch_keys_from_paths_job, C.PATCH_KEYS_FROM_PATHS_SQL),
    "split_by_class": (M.split_by_class_job, M.SPLIT_BY_CLASS_SQL),
    "sample_patches_exact": (M.sample_patches_exact_job, M.SAMPLE_PATCHES_EXACT_SQL),
    "sample_patches_fraction": (M.sample_patches_fraction_job, M.SAMPLE_PATCHES_FRACTION_SQL),
    "split_holdout": (M.split_holdout_job, M.SPLIT_HOLDOUT_SQL),
    "head_tail_subset": (M.head_tail_subset_job, M.HEAD_TAIL_SUBSET_SQL),
    "balance_classes": (M.balance_classes_job, M.BALANCE_CLASSES_SQL),
    "sample_patches_with_replacement": (M.sample_patches_with_replacement_job, M.SAMPLE_PATCHES_WITH_REPLACEMENT_SQL),
    "unseen_patches": (M.unseen_patches_job, M.UNSEEN_PATCHES_SQL),
    "patches_by_split": (M.patches_by_split_job, M.PATCHES_BY_SPLIT_SQL),
    "split_class_counts": (M.split_class_counts_job, M.SPLIT_CLASS_COUNTS_SQL),
    "audit_duplicates": (M.audit_duplicates_job, M.AUDIT_DUPLICATES_SQL),
    "manifest_originals": (M.manifest_originals_job, M.MANIFEST_ORIGINALS_SQL),
    "augment_manifest": (M.augment_manifest_job, M.AUGMENT_MANIFEST_SQL),
    "threshold_predictions": (E.threshold_predictions_job, E.THRESHOLD_PREDICTIONS_SQL),
    "classification_metrics": (E.classification_metrics_job, E.CLASSIFICATION_METRICS_SQL),
    "log_loss": (E.log_loss_job, E.LOG_LOSS_SQL),
    "confusion_matrix": (E.confusion_matrix_job, E.CONFUSION_MATRIX_SQL),
    "pr_curve": (E.pr_curve_job, E.PR_CURVE_SQL),
    "pr_curve_long": (E.pr_curve_long_job, E.PR_CURVE_LONG_SQL),
    "average_precision": (E.average_precision_job, E.AVERAGE_PRECISION_SQL),
    "score_histogram": (E.score_histogram_job, E.SCORE_HISTOGRAM_SQL),
    "score_drift": (E.score_drift_job, E.SCORE_DRIFT_SQL),
    "actual_vs_predicted": (E.actual_vs_predicted_job, E.ACTUAL_VS_PREDICTED_SQL),
    "compare_models": (E.compare_models_job, E.COMPARE_MODELS_SQL),
    "choose_score_threshold": (R.choose_score_threshold_job, R.CHOOSE_SCORE_THRESHOLD_SQL),
    "held_out_leakage": (R.held_out_leakage_job, R.HELD_OUT_LEAKAGE_SQL),
    "ground_overlap_leakage": (R.ground_overlap_leakage_job, R.GROUND_OVERLAP_SQL),
    "serving_health_stream": (E.serving_health_stream_job, E.SERVING_HEALTH_SQL),
    "audit_nulls": (E.audit_nulls_job, E.AUDIT_NULLS_SQL),
    "serving_latency_shares": (E.serving_latency_shares_job, E.SERVING_LATENCY_SHARES_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, source), duck(source, sql))

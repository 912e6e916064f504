"""Plan shape: no Python in expression jobs, pruned scans, no unpartitioned windows over raw rows."""

import re

from pyspark.sql import functions as F

from patchframe.functions.seeded import u
from patchframe.operators import sampling as Smp
from patchframe.operators.catalog import build_catalog
from patchframe.operators import metrics as Mt
from patchframe.plans import transform_jobs
from patchframe.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_catalog_and_metrics_stay_in_the_jvm(spark, sf001):
    catalog = build_catalog(read_table(spark, sf001, "patch_metadata"), read_table(spark, sf001, "patch_flags")).catalog
    scores = read_table(spark, sf001, "model_scores")
    for df in (catalog, Mt.pr_curve(scores), Mt.confusion_matrix(scores), Mt.score_histogram(scores)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_listing_never_reads_file_contents(spark, sf001):
    plan = _plan(transform_jobs.list_patch_files_job(spark, sf001))
    band_scans = [s for s in re.findall(r"ReadSchema: struct<[^>]*>", plan) if "path" in s and "length" in s]
    assert band_scans and all("content" not in s for s in band_scans)


def test_ranking_windows_are_partitioned(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("k"))
    plan = _plan(Smp.rank_by_hash(df, u(F.col("k"), "s"), "k"))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows and any("_b" in w for w in windows)


def test_filters_reach_the_scan(spark, sf001):
    scores = read_table(spark, sf001, "model_scores").where(F.col("model") == "x").select("label", "probability")
    plan = _plan(scores)
    assert "PushedFilters: [IsNotNull(model), EqualTo(model,x)]" in plan
    assert re.search(r"ReadSchema: struct<model:string,label:int,probability:double>", plan)


def test_stacking_shuffles_once_and_histogram_broadcasts_ranges(spark, sf001):
    from patchframe.sources.rasters import stack_images_with_reasons
    stack = _plan(stack_images_with_reasons(read_table(spark, sf001, "band_files")))
    assert stack.count("Exchange hashpartitioning") == 1, stack
    assert "FlatMapGroupsInPandas" not in stack and "MapInArrow" in stack
    hist = Mt.score_histogram(read_table(spark, sf001, "model_scores"))
    hist.collect()
    assert "BroadcastHashJoin" in _plan(hist)

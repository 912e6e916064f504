"""Classifier evaluation over tables of scores, grouped by model and set in one job.

Every metric takes a table with ``label`` (0/1), ``probability`` and group
columns (default ``model, set``). Counting metrics are single aggregates. The
precision-recall curve needs descending cumulative counts per group; they are
computed over distinct scores, bucketed by score range, so even a model that
holds most rows never lands in one task: buckets are totalled, offsets are
prefix-summed over the bounded bucket table, and each bucket finishes its own
running sum. Buckets narrow towards 0 and 1, where confident models put most
of their scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchframe.functions.arrays import array_envelope
from patchframe.functions.labels import MULTI_HOT_ORDER
from patchframe.session import shared_dir

GROUP = ["model", "set"]
EPS = 1e-7
BUCKETS_PER_E_FOLD = 64
SMALLEST_DISTANCE = 1e-30  # scores nearer to 0 or 1 than this share the outermost bucket


def clean_scores(scores: DataFrame) -> DataFrame:
    """Distinct score rows with a label and a probability that is neither null nor NaN."""
    return scores.distinct().where(F.col("label").isNotNull() & F.col("probability").isNotNull()
                                   & ~F.isnan(F.col("probability")))


def threshold(p: Column, t: float = 0.5) -> Column:
    """0 when p < t, else 1 (a tie gives 1); null for a null or NaN score."""
    return F.when(p.isNull() | F.isnan(p), F.lit(None).cast("int")).when(p < t, 0).otherwise(1)


def threshold_predictions(scores: DataFrame, t: float = 0.5) -> DataFrame:
    """Distinct score rows with a hard ``prediction``."""
    return scores.distinct().withColumn("prediction", threshold(F.col("probability"), t))


def _cells(pred: Column) -> list[Column]:
    y = F.col("label")
    return [F.count("*").alias("n"),
            F.count_if((y == 1) & (pred == 1)).alias("tp"), F.count_if((y == 0) & (pred == 1)).alias("fp"),
            F.count_if((y == 1) & (pred == 0)).alias("fn"), F.count_if((y == 0) & (pred == 0)).alias("tn")]


def _safe(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def classification_metrics(scores: DataFrame, by: list[str] = GROUP, t: float = 0.5) -> DataFrame:
    """n, accuracy, and precision, recall and F1 of class 1 per group; 0 on a zero denominator."""
    c = clean_scores(scores).groupBy(*by).agg(*_cells(threshold(F.col("probability"), t)))
    precision = _safe(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _safe(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(*by, "n", _safe(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
                    precision.alias("precision"), recall.alias("recall")) \
        .withColumn("f1", _safe(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def bce(y: Column, p: Column) -> Column:
    """Binary cross-entropy of one row, the probability clipped to [1e-7, 1 - 1e-7]."""
    q = F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))
    return -(y * F.log(q) + (1 - y) * F.log(1 - q))


def log_loss(scores: DataFrame, by: list[str] = GROUP) -> DataFrame:
    """n and mean binary cross-entropy per group."""
    return clean_scores(scores).groupBy(*by).agg(
        F.count("*").alias("n"), F.avg(bce(F.col("label"), F.col("probability"))).alias("log_loss"))


def confusion_matrix(scores: DataFrame, by: list[str] = GROUP, t: float = 0.5) -> DataFrame:
    """Four rows per group (label, prediction) in order (1,1), (1,0), (0,1), (0,0), zero counts included."""
    c = clean_scores(scores).groupBy(*by).agg(*_cells(threshold(F.col("probability"), t)))
    cells = F.array(*[F.struct(F.lit(lab).alias("label"), F.lit(pred).alias("prediction"),
                               F.lit(order).alias("row_order"), F.col(name).alias("cnt"),
                               (F.col("tp" if lab == 1 else "fp") + F.col("fn" if lab == 1 else "tn"))
                               .alias("label_rows"))
                      for lab, pred, order, name in [(1, 1, 1, "tp"), (1, 0, 2, "fn"), (0, 1, 3, "fp"),
                                                     (0, 0, 4, "tn")]])
    err = (F.col("fp") + F.col("fn")).cast("double") / F.col("n")
    return c.select(*by, err.alias("error_rate"), F.explode(cells).alias("c")).select(
        *by, F.col("c.label").cast("int").alias("label"), F.col("c.prediction").cast("int").alias("prediction"),
        F.col("c.row_order").cast("int").alias("row_order"), F.col("c.cnt").cast("bigint").alias("n"),
        F.when(F.col("c.label_rows") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("c.cnt") / F.col("c.label_rows")).alias("row_share"),
        "error_rate")


def score_bucket(p: Column) -> Column:
    """Bucket number that never falls as ``p`` grows; widths shrink in proportion to the distance from 0 or 1."""
    def scaled(distance: Column) -> Column:
        return F.floor(F.ln(F.greatest(distance, F.lit(SMALLEST_DISTANCE))) * BUCKETS_PER_E_FOLD)
    return F.when(p <= 0.5, scaled(p)).otherwise(-scaled(1 - p)).cast("int")


def score_counts(scores: DataFrame, by: list[str] = GROUP) -> DataFrame:
    """(group, threshold, pos, rows) per distinct score, with the descending cumulative counts.

    ``tp`` and ``pp`` count the rows with probability >= threshold (label 1,
    and all), ``positives`` the group's label-1 rows.
    """
    per_score = clean_scores(scores).groupBy(*by, F.col("probability").alias("threshold")).agg(
        F.sum("label").alias("pos"), F.count("*").alias("rows"))
    x = per_score.withColumn("_b", score_bucket(F.col("threshold")))
    totals = x.groupBy(*by, "_b").agg(F.sum("pos").alias("_bpos"), F.sum("rows").alias("_brows"))
    above = Window.partitionBy(*by).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = totals.select(*by, "_b",
                            F.coalesce(F.sum("_bpos").over(above), F.lit(0)).alias("_opos"),
                            F.coalesce(F.sum("_brows").over(above), F.lit(0)).alias("_orows"),
                            F.sum("_bpos").over(whole).alias("positives"))
    inside = Window.partitionBy(*by, "_b").orderBy(F.col("threshold").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (x.join(offsets, [*by, "_b"])
            .select(*by, "threshold", "pos", "rows", "positives",
                    (F.col("_opos") + F.sum("pos").over(inside)).alias("tp"),
                    (F.col("_orows") + F.sum("rows").over(inside)).alias("pp")))


def pr_curve(scores: DataFrame, by: list[str] = GROUP) -> DataFrame:
    """Precision and recall at each distinct score; recall is null when the group has no positives."""
    c = score_counts(scores, by)
    return c.select(*by, "threshold", (F.col("tp") / F.col("pp")).alias("precision"),
                    F.when(F.col("positives") == 0, F.lit(None).cast("double"))
                    .otherwise(F.col("tp") / F.col("positives")).alias("recall"))


def pr_curve_long(curve: DataFrame, by: list[str] = GROUP, percent: bool = False) -> DataFrame:
    """Curve rows to (group, stat_name, threshold, stat_value); values times 100 when ``percent``."""
    scale = 100.0 if percent else 1.0
    long = curve.select(*by, "threshold", (F.col("precision") * scale).alias("precision"),
                        (F.col("recall") * scale).alias("recall"))
    return long.unpivot([*by, "threshold"], ["precision", "recall"], "stat_name", "stat_value") \
        .select(*by, "stat_name", "threshold", "stat_value")


def average_precision(scores: DataFrame, by: list[str] = GROUP) -> DataFrame:
    """Sum over thresholds of the recall step times precision (no interpolation); null without positives."""
    c = score_counts(scores, by)
    return c.groupBy(*by).agg(
        (F.sum(F.col("pos") * F.col("tp") / F.col("pp")) / F.first("positives")).alias("ap"),
        F.first("positives").alias("positives")) \
        .select(*by, F.when(F.col("positives") == 0, F.lit(None).cast("double")).otherwise(F.col("ap"))
                .alias("average_precision"))


def score_histogram(scores: DataFrame, by: list[str] = GROUP, bins: int = 10) -> DataFrame:
    """Equal-width bins from the group's smallest to largest score, the last bin closed; empty bins kept.

    A group with one distinct score uses the range [lo - 0.5, hi + 0.5].
    """
    clean = scores.distinct().where(F.col("probability").isNotNull() & ~F.isnan(F.col("probability")))
    rng = clean.groupBy(*by).agg(F.min("probability").alias("lo0"), F.max("probability").alias("hi0"))
    rng = rng.select(*by, F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
                     F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
                     (F.col("lo0") == F.col("hi0")).alias("single"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    p, lo, w = F.col("probability"), F.col("lo"), F.col("w")
    b0 = F.least(F.floor((p - lo) / w) + 1, F.lit(bins)).cast("int")
    edge = lambda b: lo + (b - 1) * w
    b1 = F.when((b0 > 1) & (p < edge(b0)), b0 - 1).when((b0 < bins) & (p >= edge(b0 + 1)), b0 + 1).otherwise(b0)
    b1 = F.when(F.col("single"), bins // 2 + 1).otherwise(b1)  # rounding could put the one score a bin lower
    # one range row per group: broadcast, so a model holding most scores is not sent to one reducer
    counted = clean.join(F.broadcast(rng), by).groupBy(*by, b1.alias("bin")).agg(F.count("*").alias("n"))
    grid = rng.select(*by, "lo", "hi", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counted, [*by, "bin"], "left").select(
        *by, "bin", (lo + (F.col("bin") - 1) * w).alias("lower"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(lo + F.col("bin") * w).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def actual_vs_predicted(predictions: DataFrame, keys: list[str] = ["model", "set", "image_prefix"]) -> DataFrame:
    """Two rows per prediction with label and prediction: kind 'actual' and kind 'predicted'."""
    rows = predictions.where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
    return rows.select(*keys, F.explode(F.array(
        F.struct(F.lit("actual").alias("kind"), F.col("label").cast("int").alias("class_value")),
        F.struct(F.lit("predicted").alias("kind"), F.col("prediction").cast("int").alias("class_value")))).alias("r")) \
        .select(*keys, "r.kind", "r.class_value")


def compare_models(scores: DataFrame, model: str = "model") -> DataFrame:
    """Per model: train and validation accuracy, validation log loss and validation average precision."""
    clean = clean_scores(scores)
    pred = threshold(F.col("probability"))
    per_set = clean.groupBy(model).agg(
        F.avg(F.when(F.col("set") == "TRAIN", (pred == F.col("label")).cast("double"))).alias("accuracy_train"),
        F.avg(F.when(F.col("set") == "VALIDATION", (pred == F.col("label")).cast("double"))).alias("accuracy_valid"),
        F.avg(F.when(F.col("set") == "VALIDATION", bce(F.col("label"), F.col("probability")))).alias("loss_valid"))
    ap = average_precision(clean.where(F.col("set") == "VALIDATION"), [model]) \
        .withColumnRenamed("average_precision", "ap_valid")
    return per_set.join(ap, model, "left").select(model, "accuracy_train", "accuracy_valid", "loss_valid", "ap_valid") \
        .orderBy(F.col("accuracy_valid").desc_nulls_last(), F.col(model))


def choose_threshold(scores: DataFrame, min_threshold: float = 0.25) -> DataFrame:
    """Per model: the VALIDATION score with the highest F1, with precision and recall there on both held-out sets.

    Only scores strictly above ``min_threshold`` are candidates; ties go to the
    higher one. A model without a candidate or without positive VALIDATION rows
    gets nulls.
    """
    clean = clean_scores(scores)
    counts = score_counts(clean.where(F.col("set") == "VALIDATION"), ["model"]) \
        .where((F.col("threshold") > min_threshold) & (F.col("positives") > 0))
    f1 = 2 * F.col("tp") / (F.col("pp") + F.col("positives"))
    best = counts.groupBy("model").agg(
        F.max_by(F.struct("threshold", "tp", "pp", "positives"), F.struct(f1, "threshold")).alias("v")) \
        .select("model", "v.*")
    test = clean.where(F.col("set") == "TEST").join(best.select("model", "threshold"), "model")
    hit = F.col("probability") >= F.col("threshold")
    on_test = test.groupBy("model").agg(F.count_if(hit & (F.col("label") == 1)).alias("test_tp"),
                                        F.count_if(hit).alias("test_pp"),
                                        F.count_if(F.col("label") == 1).alias("test_positives"))
    return (clean.select("model").distinct().join(best, "model", "left").join(on_test, "model", "left")
            .select("model", "threshold", F.try_divide("tp", "pp").alias("precision_valid"),
                    F.try_divide("tp", "positives").alias("recall_valid"),
                    F.try_divide("test_tp", "test_pp").alias("precision_test"),
                    F.try_divide("test_tp", "test_positives").alias("recall_test")))


def mark_leaked(scores: DataFrame) -> DataFrame:
    """Clean VALIDATION and TEST scores with ``leaked``: the same model also has the patch in its TRAIN rows."""
    seen = scores.where(F.col("set") == "TRAIN").select("model", "image_prefix").distinct() \
        .withColumn("leaked", F.lit(True))
    held = clean_scores(scores).where(F.col("set").isin("VALIDATION", "TEST"))
    return held.join(seen, ["model", "image_prefix"], "left").fillna(False, ["leaked"])


def held_out_leakage(marked: DataFrame) -> DataFrame:
    """Per model and set: held-out scores, leaked ones, and the accuracy with and without them."""
    correct = (threshold(F.col("probability")) == F.col("label")).cast("double")
    return marked.groupBy(*GROUP).agg(
        F.count("*").alias("n"), F.count_if("leaked").alias("leaked"), F.avg(correct).alias("accuracy"),
        F.avg(F.when(~F.col("leaked"), correct)).alias("accuracy_clean"))


def errors_by_land_cover(scores: DataFrame, catalog: DataFrame) -> DataFrame:
    """False alarms and missed clouds per model, set and land-cover class of the scored patches.

    A score counts once for each class of its patch. Scores are first counted
    per patch, so a patch's classes multiply counts, not score rows.
    """
    per_patch = clean_scores(scores).groupBy(*GROUP, "image_prefix").agg(*_cells(threshold(F.col("probability"))))
    names = F.array(*[F.lit(c) for c in MULTI_HOT_ORDER])
    present = F.filter(F.arrays_zip(names.alias("name"), F.col("binarized_labels").alias("set")),
                       lambda c: c["set"] == 1)
    covers = catalog.select("image_prefix", present["name"].alias("covers"))
    return (per_patch.join(covers, "image_prefix")
            .select(*GROUP, F.explode("covers").alias("land_cover"), "n", "fp", "fn")
            .groupBy(*GROUP, "land_cover")
            .agg(F.sum("n").alias("n"), F.sum("fp").alias("false_positives"), F.sum("fn").alias("false_negatives"))
            .withColumn("error_rate", (F.col("false_positives") + F.col("false_negatives")) / F.col("n")))


def evaluation_records(scores: DataFrame, model: str = "model") -> DataFrame:
    """Per model: accuracies, F1 per set, validation loss and the validation confusion matrix as JSON."""
    clean = clean_scores(scores)
    pred = threshold(F.col("probability"))
    y = F.col("label")
    def in_set(s: str, cond: Column) -> Column:
        return F.count_if((F.col("set") == s) & cond)
    aggs = []
    for s, tag in (("TRAIN", "train"), ("VALIDATION", "valid")):
        aggs += [in_set(s, F.lit(True)).alias(f"n_{tag}"), in_set(s, pred == y).alias(f"ok_{tag}"),
                 in_set(s, (y == 1) & (pred == 1)).alias(f"tp_{tag}"), in_set(s, (y == 0) & (pred == 1)).alias(f"fp_{tag}"),
                 in_set(s, (y == 1) & (pred == 0)).alias(f"fn_{tag}"), in_set(s, (y == 0) & (pred == 0)).alias(f"tn_{tag}")]
    aggs.append(F.avg(F.when(F.col("set") == "VALIDATION", bce(y, F.col("probability")))).alias("loss"))
    c = clean.groupBy(model).agg(*aggs)
    def acc(tag):
        return F.when(F.col(f"n_{tag}") == 0, F.lit(None).cast("double")).otherwise(F.col(f"ok_{tag}") / F.col(f"n_{tag}"))
    def f1(tag):
        tp, fp, fn = F.col(f"tp_{tag}"), F.col(f"fp_{tag}"), F.col(f"fn_{tag}")
        return F.when(F.col(f"n_{tag}") == 0, F.lit(None).cast("double")) \
            .otherwise(_safe(2 * tp, 2 * tp + fp + fn))
    matrix = array_envelope(F.array(F.array(F.col("tn_valid"), F.col("fp_valid")),
                                    F.array(F.col("fn_valid"), F.col("tp_valid"))), [2, 2], "int64")
    return c.select(F.col(model).alias("experiment_name"), acc("train").alias("accuracy_train"),
                    acc("valid").alias("accuracy_valid"), f1("train").alias("f1_score_train"),
                    f1("valid").alias("f1_score_valid"), "loss",
                    F.when(F.col("n_valid") == 0, F.lit(None).cast("string")).otherwise(matrix).alias("confusion_matrix"))


def score_drift(scores: DataFrame, bins: int = 10) -> DataFrame:
    """Per model and scoring week: how the week's scores compare with the model's whole history.

    Weeks start on Monday (session time zone). For each (model, week): the
    number of scores, their mean, the share of label 1 among labelled rows,
    the counts of a fixed-width histogram over [0, 1] (``bins`` bins, the last
    closed, scores outside clamped), ``psi`` and ``mean_shift``. ``psi`` is the
    population stability index of the week's bin shares w against the model's
    all-weeks shares m, sum((w - m) * ln(w / m)), each share smoothed as
    (count + 0.5) / (total + 0.5 * bins) so empty bins stay finite.
    ``mean_shift`` is the week's mean minus the model's. Repeated rows count
    once; rows without a numeric score are left out.

    Rows are reduced map-side to one partial row per (model, week, bin), so a
    model holding most of the scores costs no more than the others. That
    aggregate (models x weeks x bins rows) is checkpointed once, so the scores
    are scanned a single time although four steps read it.
    """
    p = F.col("probability")
    clean = scores.distinct().where(p.isNotNull() & ~F.isnan(p))
    binned = clean.select(
        "model", F.to_date(F.date_trunc("week", F.col("scored_at"))).alias("week"),
        F.least(F.greatest(F.floor(p * bins), F.lit(0)), F.lit(bins - 1)).cast("int").alias("bin"),
        "probability", "label")
    cells = binned.groupBy("model", "week", "bin").agg(
        F.count("*").alias("n"), F.sum("probability").alias("s"),
        F.count("label").alias("labelled"), F.count_if(F.col("label") == 1).alias("pos"))
    shared_dir(scores.sparkSession)
    cells = cells.checkpoint(eager=True)
    weeks = cells.groupBy("model", "week").agg(
        F.sum("n").alias("n_scores"), (F.sum("s") / F.sum("n")).alias("mean_probability"),
        F.try_divide(F.sum("pos"), F.sum("labelled")).alias("positive_share"))
    per_bin = cells.groupBy("model", "bin").agg(F.sum("n").alias("m"))
    models = cells.groupBy("model").agg(F.sum("n").alias("total"), (F.sum("s") / F.sum("n")).alias("model_mean"))
    grid = weeks.select("model", "week", "n_scores", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    full = (grid.join(cells.select("model", "week", "bin", "n"), ["model", "week", "bin"], "left")
            .join(per_bin, ["model", "bin"], "left").join(models.select("model", "total"), "model")
            .fillna(0, ["n", "m"]))
    share = lambda c, t: (F.col(c) + 0.5) / (F.col(t) + 0.5 * bins)
    term = (share("n", "n_scores") - share("m", "total")) * F.ln(share("n", "n_scores") / share("m", "total"))
    drift = full.groupBy("model", "week").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("bin", "n"))), lambda x: x["n"]).alias("histogram"),
        F.sum(term).alias("psi"))
    return (weeks.join(drift, ["model", "week"]).join(models, "model")
            .select("model", "week", "n_scores", "mean_probability", "positive_share", "histogram", "psi",
                    (F.col("mean_probability") - F.col("model_mean")).alias("mean_shift")))

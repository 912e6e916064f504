"""Exact pixel statistics of image and band tables.

Every statistic is computed from mergeable partials: per image and band the
pixel count, sum, sum of squares (as ``bigint``, which cannot overflow for one
image), minimum and maximum. Partials are combined across images as
``decimal(38,0)`` sums, so means and population standard deviations are exact
for any 16-bit corpus size. No row per pixel is ever shuffled: pixels are
exploded and reduced inside the task that holds the image (partial hash
aggregation), and only the few partial rows per image move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchframe.functions.keys import BANDS
from patchframe.operators.histograms import pixel_value_counts
from patchframe.session import shared_dir

EXACT = "decimal(38,0)"
STAT_COLUMNS = ["pixels", "mean", "std", "min", "max"]


def image_band_partials(images: DataFrame, bands: list[str] = BANDS) -> DataFrame:
    """(image_prefix, band, n, s, ss, mn, mx) per channel-last image and band."""
    band_names = F.array(*[F.lit(b) for b in bands])
    exploded = images.select("image_prefix", F.posexplode("pixels").alias("pos", "v"))
    return (exploded.groupBy("image_prefix", (F.col("pos") % len(bands)).alias("c"))
            .agg(*_partial_aggs("v"))
            .select("image_prefix", F.element_at(band_names, F.col("c").cast("int") + 1).alias("band"),
                    "n", "s", "ss", "mn", "mx"))


def raster_partials(band_rows: DataFrame) -> DataFrame:
    """(path, image_prefix, band, n, s, ss, mn, mx) per decoded band raster."""
    exploded = band_rows.select("path", "image_prefix", "band", F.explode("pixels").alias("v"))
    return exploded.groupBy("path", "image_prefix", "band").agg(*_partial_aggs("v"))


def _partial_aggs(v: str) -> list[Column]:
    x = F.col(v).cast("bigint")
    return [F.count(x).alias("n"), F.sum(x).alias("s"), F.sum(x * x).alias("ss"),
            F.min(v).alias("mn"), F.max(v).alias("mx")]


def combine_partials(partials: DataFrame, by: list[str]) -> DataFrame:
    """Merge partials into pixels, mean, population std, min and max per ``by`` group."""
    agg = partials.groupBy(*by).agg(
        F.sum("n").alias("pixels"), F.sum(F.col("s").cast(EXACT)).alias("S"),
        F.sum(F.col("ss").cast(EXACT)).alias("SS"), F.min("mn").alias("min"), F.max("mx").alias("max"))
    return agg.select(*by, *moments(F.col("pixels"), F.col("S"), F.col("SS")), "min", "max")


def moments(n: Column, s: Column, ss: Column) -> list[Column]:
    """pixels, mean and population std from exact count, sum and sum of squares."""
    nd = n.cast(EXACT)
    numerator = nd * ss - s * s  # exact: n * sum(v^2) - (sum v)^2
    mean = (s.cast("double") / n.cast("double"))
    std = F.sqrt(F.greatest(numerator.cast("double"), F.lit(0.0)) / (n.cast("double") * n.cast("double")))
    return [n.cast("bigint").alias("pixels"), mean.alias("mean"), std.alias("std")]


def band_stats(images: DataFrame) -> DataFrame:
    """Per band over all pixels of all images: pixels, mean, population std, min, max."""
    return combine_partials(image_band_partials(images), ["band"])


def band_stats_from_rasters(band_rows: DataFrame) -> DataFrame:
    """The same statistics straight from decoded band rows (ok rows only)."""
    return combine_partials(raster_partials(band_rows.where("ok")), ["band"])


def cohort_band_stats(images: DataFrame, membership: DataFrame) -> DataFrame:
    """Statistics per cohort and band; ``membership`` is (image_prefix, cohort), cohorts may overlap.

    Images are reduced to partials first, so only partial rows are joined to
    the membership table and a patch listed twice in a cohort counts once.
    """
    members = membership.select("image_prefix", "cohort").distinct()
    partials = image_band_partials(images)
    return combine_partials(partials.join(members, "image_prefix"), ["cohort", "band"])


def pixel_totals(band_rows: DataFrame) -> DataFrame:
    """Number of decodable rasters and the exact sum of all their pixels."""
    parts = raster_partials(band_rows.where("ok"))
    return parts.agg(F.count("*").alias("rasters"),
                     F.coalesce(F.sum(F.col("s").cast(EXACT)), F.lit(0).cast(EXACT)).alias("pixel_sum"))


def image_stats(images: DataFrame, bound: int = 65536) -> DataFrame:
    """Per image over all bands: mean, population std, min, max and whether max exceeds ``bound``."""
    stats = combine_partials(image_band_partials(images), ["image_prefix"])
    return stats.select("image_prefix", "mean", "std", "min", "max", (F.col("max") > bound).alias("above"))


def pixel_quartiles(images: DataFrame, membership: DataFrame) -> DataFrame:
    """Exact quartiles (linear interpolation at rank (n - 1) p) per cohort and band."""
    counts = pixel_value_counts(images, membership)
    q = F.percentile(F.col("v"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("cnt"))
    return counts.groupBy("cohort", "band").agg(q.alias("q")).select(
        "cohort", "band", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


def approx_pixel_quartiles(images: DataFrame, membership: DataFrame, k: int = 800) -> DataFrame:
    """Approximate quartiles from mergeable KLL sketches, for corpora too large to count exactly.

    Each image's pixels are sketched per band inside the task that holds the
    image; only the small sketches are joined to the (possibly overlapping)
    cohort membership and merged per cohort and band. Returned values are
    pixel values of the data; with k = 800 the rank error is about half a percent.
    """
    band_names = F.array(*[F.lit(b) for b in BANDS])
    exploded = images.select("image_prefix", F.posexplode("pixels").alias("pos", "v"))
    sketches = (exploded.groupBy("image_prefix", (F.col("pos") % len(BANDS)).alias("c"))
                .agg(F.kll_sketch_agg_bigint(F.col("v").cast("bigint"), k).alias("sk")))
    members = membership.select("image_prefix", "cohort").distinct()
    merged = (sketches.join(members, "image_prefix")
              .groupBy("cohort", F.element_at(band_names, F.col("c").cast("int") + 1).alias("band"))
              .agg(F.kll_merge_agg_bigint("sk", k).alias("sk")))
    q = F.kll_sketch_get_quantile_bigint("sk", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return merged.select("cohort", "band", q.alias("q")).select(
        "cohort", "band", F.col("q")[0].cast("int").alias("q1"), F.col("q")[1].cast("int").alias("median"),
        F.col("q")[2].cast("int").alias("q3"))


def stats_pct_diff(stats: DataFrame, a: str, b: str, key: str = "cohort") -> DataFrame:
    """(a - b) / b * 100 per band and statistic, null where b is 0."""
    stat_names = ["mean", "std", "min", "max"]
    long = unpivot_stats(stats, key, stat_names)
    left = long.where(F.col(key) == a).select("band", "stat", F.col("stat_value").alias("a_value"))
    right = long.where(F.col(key) == b).select("band", "stat", F.col("stat_value").alias("b_value"))
    return left.join(right, ["band", "stat"]).select(
        "band", "stat", "a_value", "b_value",
        F.try_divide((F.col("a_value") - F.col("b_value")) * 100.0, F.col("b_value")).alias("pct_diff"))


def unpivot_stats(stats: DataFrame, key: str = "cohort", stat_names: list[str] | None = None) -> DataFrame:
    """Wide statistics to (key, band, stat, stat_value)."""
    names = stat_names or ["mean", "std", "min"]
    wide = stats.select(key, "band", *[F.col(s).cast("double").alias(s) for s in names])
    return wide.unpivot([key, "band"], names, "stat", "stat_value")


def stats_report(stats: DataFrame, key: str = "cohort") -> DataFrame:
    """Readable report: mean and std rounded down to integers, numbered by cohort then band."""
    ordered = stats.select(key, "band", F.floor("mean").cast("bigint").alias("mean"),
                           F.floor("std").cast("bigint").alias("std"), "min", "max")
    from pyspark.sql import Window
    w = Window.orderBy(F.col(key).cast("binary"), F.col("band").cast("binary"))
    return ordered.select(F.row_number().over(w).cast("int").alias("row_order"), key, "band", "mean", "std",
                          "min", "max")


def batch_profile(batches: DataFrame, images: DataFrame) -> DataFrame:
    """Per (epoch, batch_id): number of images and mean, population std, min, max of all their pixels.

    Each image is reduced to one partial row first, so the join to the batch
    rows moves a few numbers per image instead of its pixels.
    """
    per_image = combine_partials_raw(image_band_partials(images), ["image_prefix"])
    joined = batches.select("epoch", "batch_id", "image_prefix").join(per_image, "image_prefix")
    agg = joined.groupBy("epoch", "batch_id").agg(
        F.count("*").cast("int").alias("size"), F.sum("n").alias("n"), F.sum("S").alias("S"),
        F.sum("SS").alias("SS"), F.min("min").alias("min"), F.max("max").alias("max"))
    return agg.select("epoch", "batch_id", "size", *moments(F.col("n"), F.col("S"), F.col("SS"))[1:], "min", "max")


def combine_partials_raw(partials: DataFrame, by: list[str]) -> DataFrame:
    """Merged exact partials (n, S, SS as decimals, min, max) per ``by`` group, for further merging."""
    return partials.groupBy(*by).agg(
        F.sum("n").alias("n"), F.sum(F.col("s").cast(EXACT)).alias("S"), F.sum(F.col("ss").cast(EXACT)).alias("SS"),
        F.min("mn").alias("min"), F.max("mx").alias("max"))


def cohort_image_stats(images: DataFrame, membership: DataFrame, z_limit: float = 3.0,
                       accuracy: int = 10000) -> DataFrame:
    """Each image's mean and std beside the distribution of image means in each of its cohorts.

    Per (image, cohort): the image's mean and population std over all bands;
    the cohort's number of images, mean and population std of image means and
    their approximate quartiles (``approx_percentile`` at ``accuracy``); the
    image's z-score within the cohort and ``outlier`` when |z| > ``z_limit``.
    A bright patch in the clear cohort or a dark one in the cloudy cohort
    stands out as a likely mislabel.

    Pixels are reduced to one row per image once (checkpointed, since two
    steps read it); cohort statistics use partial aggregation, so a cohort
    holding most images is merged from bounded partial states. The cohort table
    has one row per cohort name and is broadcast.
    """
    members = membership.select("image_prefix", "cohort").distinct()
    per_image = image_stats(images).select("image_prefix", "mean", "std")
    tagged = per_image.join(members, "image_prefix")
    shared_dir(images.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    q = F.percentile_approx("mean", [0.25, 0.5, 0.75], accuracy)
    cohorts = tagged.groupBy("cohort").agg(
        F.count("*").alias("cohort_images"), F.avg("mean").alias("cohort_mean"),
        F.stddev_pop("mean").alias("cohort_std"), q.alias("_q"))
    z = F.when(F.col("cohort_std") > 0, (F.col("mean") - F.col("cohort_mean")) / F.col("cohort_std"))
    return tagged.join(F.broadcast(cohorts), "cohort").select(
        "image_prefix", "cohort", "mean", "std", "cohort_images", "cohort_mean", "cohort_std",
        F.col("_q")[0].alias("cohort_q1"), F.col("_q")[1].alias("cohort_median"), F.col("_q")[2].alias("cohort_q3"),
        z.alias("z"), F.coalesce(F.abs(z) > z_limit, F.lit(False)).alias("outlier"))

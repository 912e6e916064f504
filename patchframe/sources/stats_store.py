"""Band statistics kept current as band files are delivered, with their history by delivery day.

The store keeps the band files it has seen, still compressed, and for each
patch one row per day on which it changed: pixel count, sums and extremes of
its image as of that day's end. A delivery reads only the patches it changes
and replaces their rows. Statistics of any day are sums over small rows.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patchframe.functions.keys import BANDS
from patchframe.functions.times import utc_day
from patchframe.operators.stats import EXACT, moments
from patchframe.session import few_images, limit_batches_for_images
from patchframe.sources.commit_log import CommitLog
from patchframe.sources.rasters import _stack_one, band_file_rows
from patchframe.sources.writers import write_parquet

_FILES = "path string, modified_at timestamp, content binary, image_prefix string, band string"
_STATES = "image_prefix string, day date, band string, n bigint, s bigint, ss bigint, mn int, mx int"


def _state_moments(batches):
    """Pixel count, sum, sum of squares, minimum and maximum per band of each row's image; count 0 without one."""
    for batch in few_images(batches):
        cols, rows = batch.to_pydict(), []
        for key, day, *blobs in zip(cols["image_prefix"], cols["day"], *[cols[band] for band in BANDS]):
            _, _, pixels, reason = _stack_one(blobs)
            for c, band in enumerate(BANDS):
                if reason is None and pixels.size:
                    v = pixels[c::len(BANDS)].astype(np.int64)
                    rows.append((key, day, band, v.size, int(v.sum()), int((v * v).sum()), int(v.min()), int(v.max())))
                else:
                    rows.append((key, day, band, 0, 0, 0, None, None))
        types = [pa.string(), pa.date32(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        columns = zip(*rows) if rows else [[] for _ in types]
        yield pa.RecordBatch.from_arrays([pa.array(list(values), kind) for values, kind in zip(columns, types)],
                                         names=["image_prefix", "day", "band", "n", "s", "ss", "mn", "mx"])


def daily_states(versions: DataFrame) -> DataFrame:
    """Statistics of each patch's image as of the end of every day on which one of its band files changed.

    ``versions`` are band file rows (image_prefix, band, path, modified_at, content).
    """
    day = utc_day(F.col("modified_at")).alias("day")
    newest = [F.max_by(F.when(F.col("band") == band, F.col("content")),
                       F.when(F.col("band") == band, F.struct("modified_at", "path"))).alias(band) for band in BANDS]
    so_far = Window.partitionBy("image_prefix").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    changed = versions.groupBy("image_prefix", day).agg(*newest)
    known = changed.select("image_prefix", "day", *[F.last(band, True).over(so_far).alias(band) for band in BANDS])
    return known.mapInArrow(_state_moments, _STATES)


class BandStatsStore:
    """Segments below ``root``, each with the tables ``files`` and ``states``, and their commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, root)

    def _read(self, table: str, columns: str) -> DataFrame:
        """Rows of all committed segments with their number."""
        paths = [f"{self.root}/{entry['segment']}/{table}" for entry in self.log.entries()]
        if not paths:
            return self.spark.createDataFrame([], f"{columns}, batch int")
        return self.spark.read.schema(f"{columns}, batch int").parquet(*paths)

    def merge(self, files: DataFrame) -> int:
        """Take in the band files that the store has not seen; returns how many there were.

        A file counts as seen by its path and time, so a delivery may be
        repeated or overlap an earlier one.
        """
        limit_batches_for_images(self.spark)
        seen = self._read("files", _FILES).select("path", "modified_at")
        listing = band_file_rows(files).select("path", "modified_at").distinct().join(
            seen, ["path", "modified_at"], "left_anti")
        count, since = listing.agg(F.count("*"), F.min("modified_at")).first()
        if count == 0:
            return 0
        segment, batch = f"{self.root}/segment-{uuid.uuid4().hex}", len(self.log.entries()) + 1
        arrived = band_file_rows(files.where(F.col("modified_at") >= F.lit(since))) \
            .join(seen, ["path", "modified_at"], "left_anti").groupBy("path", "modified_at") \
            .agg(F.first("content").alias("content"), F.first("image_prefix").alias("image_prefix"),
                 F.first("band").alias("band"))
        write_parquet(arrived.withColumn("batch", F.lit(batch)), f"{segment}/files")
        arrived = self.spark.read.schema(f"{_FILES}, batch int").parquet(f"{segment}/files")
        earlier = self._read("files", _FILES).join(arrived.select("image_prefix").distinct(), "image_prefix", "left_semi")
        write_parquet(daily_states(arrived.unionByName(earlier)).withColumn("batch", F.lit(batch)), f"{segment}/states")
        self.log.append({"segment": segment.rsplit("/", 1)[-1]})
        return count

    def history(self) -> DataFrame:
        """Per delivery day and band, over the images as of its end: images, mean, population std, min, max.

        States that begin and end on the same days are summed first, so what
        is spread over the days they last is bounded by the calendar.
        """
        states = self._read("states", _STATES)
        newest = states.groupBy("image_prefix").agg(F.max("batch").alias("batch"))
        states = states.join(newest, ["image_prefix", "batch"], "left_semi")
        until = F.lead("day").over(Window.partitionBy("image_prefix", "band").orderBy("day"))
        spans = states.withColumn("until", until).groupBy("band", "day", "until").agg(
            F.count_if(F.col("n") > 0).alias("images"), F.sum("n").alias("n"), F.sum(F.col("s").cast(EXACT)).alias("s"),
            F.sum(F.col("ss").cast(EXACT)).alias("ss"), F.min("mn").alias("mn"), F.max("mx").alias("mx"))
        days = states.select("day").distinct()
        last = days.agg(F.max("day")).first()[0]
        lasting = F.sequence("day", F.coalesce(F.date_sub("until", 1), F.lit(last).cast("date")))
        by_day = spans.withColumn("day", F.explode(lasting)).join(days, "day", "left_semi").groupBy("day", "band").agg(
            F.sum("images").alias("images"), F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("ss").alias("ss"),
            F.min("mn").alias("min"), F.max("mx").alias("max"))
        return by_day.where("images > 0").select(
            "day", "band", "images", *moments(F.col("n"), F.col("s"), F.col("ss"))[1:], "min", "max")

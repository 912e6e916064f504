"""Streams that continue where they stopped, NPZ bundles and models supplied by the caller. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
from pyspark.sql import functions as F

from patchframe.operators.supplied_model import score_with_model
from patchframe.sources.bundles import image_bundles, read_image_bundles
from patchframe.sources.writers import write_files
from patchframe.streaming.health import run_health_stream, write_hours

IMAGES = "image_prefix string, height int, width int, pixels array<int>"
TEN = dt.datetime(2026, 1, 5, 10, 15)


def test_health_stream_adds_later_files_and_counts_repeats_once(spark, tmp_path):
    schema = "request_id bigint, logged_at timestamp, success boolean, request_time double"
    source, sink, checkpoint = (str(tmp_path / n) for n in ("log", "sink", "checkpoint"))
    spark.createDataFrame([(1, TEN, True, 0.5), (2, TEN, False, float("nan"))], schema).write.parquet(source)
    first = run_health_stream(spark, source, sink, checkpoint).collect()
    assert [tuple(r)[1:] for r in first] == [(2, 1, 0.5, 0.5, 0.5)]
    late = [(1, TEN, True, 0.5), (3, TEN, True, 1.5), (4, TEN + dt.timedelta(hours=3), True, 0.0)]
    spark.createDataFrame(late, schema).write.mode("append").parquet(source)
    for _ in range(2):  # the second run finds nothing new
        got = run_health_stream(spark, source, sink, checkpoint).orderBy("hour").collect()
        assert [tuple(r)[1:] for r in got] == [(3, 1, 1 / 3, 1.0, 1.5), (1, 0, 0.0, 0.0, 0.0)]
        assert got[0]["hour"] == dt.datetime(2026, 1, 5, 10)


def test_bundles_return_their_images(spark, tmp_path):
    rows = [(f"p{i}", 2, 3, [0, 65535] + [i * 100 + j for j in range(16)]) for i in range(5)]
    images = spark.createDataFrame(rows, IMAGES).repartition(2)
    root = str(tmp_path / "bundles")
    assert write_files(image_bundles(images), f"{root}/a").count() >= 1
    array = np.arange(18, dtype=">u2").reshape(3, 2, 3)
    np.savez(tmp_path / "bundles" / "other.npz", big=array, flat=np.zeros(4, np.uint16))
    (tmp_path / "bundles" / "damaged.npz").write_bytes(b"PK not a bundle")
    got = {r["image_prefix"]: r for r in read_image_bundles(spark, root).collect()}
    for key, height, width, pixels in rows:
        assert (got[key]["height"], got[key]["width"], got[key]["pixels"]) == (height, width, pixels)
    assert got["big"]["pixels"] == array.transpose(1, 2, 0).reshape(-1).tolist()
    assert got["flat"]["pixels"] is None and got["flat"]["reason"].startswith("not a three-band")
    assert got[None]["reason"].startswith("unreadable bundle")


def test_a_supplied_model_sees_whole_images_of_one_size(spark):
    rows = [("a", 1, 2, [1.0, 0.0, 0.0, 3.0, 0.0, 0.0]), ("b", 1, 1, [-1.0, 0.0, 0.0]), ("gap", 1, 1, [None, 0.0, 0.0])]
    images = spark.createDataFrame(rows, "image_prefix string, height int, width int, pixels array<double>")
    def predict(offset, batch):
        assert batch.ndim == 4 and not np.isnan(batch).any()
        return batch[..., 0].mean(axis=(1, 2)) / 4 + offset
    got = score_with_model(images, "0.25", float, predict).orderBy("image_prefix").collect()
    assert [tuple(r) for r in got] == [("a", 0.75, 1), ("b", 0.0, 0), ("gap", None, None)]


def test_hours_are_summed_up_by_a_task_each(spark, tmp_path):
    parts = spark.range(0, 8, 1, 4).select(F.spark_partition_id().alias("part"))
    write_hours(parts, str(tmp_path / "hours"))
    assert {r["part"] for r in spark.read.parquet(str(tmp_path / "hours")).collect()} == {0, 1, 2, 3}
    assert len(list((tmp_path / "hours").glob("part-*"))) == 1

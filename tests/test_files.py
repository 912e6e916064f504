"""File sinks and readers: round trips, idempotent rewrites, archives and catalog CSV layouts."""

import io
import tarfile

import numpy as np
from pyspark.sql import functions as F

from patchframe.sources import files as Fl
from patchframe.sources.writers import publish_files, write_files
from patchframe.plans.image_jobs import images_of


def _extreme_images(spark):
    px = np.array([0, 65535, 1, 2, 3, 4] * 4)
    return spark.createDataFrame([("a", 2, 4, ["B02", "B03", "B04"], px.tolist()),
                                  ("b", 4, 2, ["B02", "B03", "B04"], px[::-1].tolist())],
                                 "image_prefix string, height int, width int, bands array<string>, pixels array<int>")


def _same(a, b):
    key = lambda r: r["image_prefix"]
    return [tuple(r) for r in sorted(a.collect(), key=key)] == [tuple(r) for r in sorted(b.collect(), key=key)]


def test_npy_and_png_round_trips(spark, tmp_path):
    images = _extreme_images(spark)
    cols = ["image_prefix", "height", "width", "bands", "pixels"]
    for files, reader, name in ((Fl.npy_files, Fl.read_npy_images, "npy"), (Fl.png16_files, Fl.read_png16_images, "png")):
        root = str(tmp_path / name)
        assert write_files(files(images), root).count() == 2
        assert write_files(files(images), root).count() == 2
        back = reader(spark, root)
        assert back.where("reason is not null").count() == 0
        assert _same(back.select(*cols), images)


def test_image_table_round_trip_keeps_band_order(spark, tmp_path, sf001):
    images = images_of(spark, sf001)
    Fl.write_image_table(images, str(tmp_path / "t"))
    back = Fl.read_image_table(spark, str(tmp_path / "t")).withColumnRenamed("image_name", "image_prefix")
    assert _same(back, images)


def test_archives_unpack_every_member(spark, tmp_path):
    # Made-up archive members for the test.
    members = {"a/x_B02.tif": b"\x00\x01" * 10, "a/._x_B02.tif": b"junk", "a/x_labels_metadata.json": b"{}"}
    for name, mode in (("one.tar.gz", "w:gz"), ("two.tar", "w")):
        with tarfile.open(tmp_path / name, mode) as tar:
            for member, data in members.items():
                info = tarfile.TarInfo(member)
                info.size = len(data)
                tar.addfile(info, io.BytesIO(data))
            d = tarfile.TarInfo("a")
            d.type = tarfile.DIRTYPE
            tar.addfile(d)
    got = {(r["archive"], r["member"]): bytes(r["content"]) for r in Fl.ingest_archives(spark, str(tmp_path)).collect()}
    assert len(got) == 6
    assert all(got[(a, m)] == members[m] for a in ("one.tar.gz", "two.tar") for m in members)


def test_publish_plan_destinations(spark):
    bands = spark.createDataFrame([("r/k/k_B02.tif", "2026-01-01", b"a"), ("r/k/k_B02.tif", "2026-01-02", b"bb"),
                                   ("r/k/k_B09.tif", "2026-01-01", b"c"), ("r/k/._k_B03.tif", "2026-01-01", b"d")],
                                  "path string, modified_at string, content binary") \
        .withColumn("modified_at", F.to_timestamp("modified_at"))
    meta = spark.createDataFrame([("r/k/k_labels_metadata.json", "{\"labels\": []}", "2026-01-01")],
                                 "file_path string, content string, modified_at string") \
        .withColumn("modified_at", F.to_timestamp("modified_at"))
    plan = {r["source_path"]: r for r in Fl.publish_plan(bands, meta).collect()}
    assert set(plan) == {"r/k/k_B02.tif", "r/k/k_labels_metadata.json"}
    assert plan["r/k/k_B02.tif"]["destination"] == "tiff/k/k_B02.tif" and plan["r/k/k_B02.tif"]["bytes"] == 2
    assert plan["r/k/k_labels_metadata.json"]["content_type"] == "application/json"


def test_files_are_written_a_few_megabytes_at_a_time(spark, tmp_path):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    files = spark.createDataFrame([("a.txt", b"made up")], "name string, content binary")
    for write in (lambda: write_files(files, str(tmp_path / "written")).count(),
                  lambda: publish_files(files, str(tmp_path / "published"), str(tmp_path / "report")).count()):
        spark.conf.unset(key)
        assert write() == 1
        assert int(spark.conf.get(key)) <= 4 << 20

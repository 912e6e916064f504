"""Files that arrive bit by bit: archives, patch folders, published files, daily statistics. All files are made up."""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import json
import os
import tarfile

import pytest
from pyspark.sql import functions as F

from patchframe.operators.catalog import build_catalog
from patchframe.operators.stats import band_stats
from patchframe.sources.image_store import ImageStore
from patchframe.sources.rasters import stack_patch_images
from patchframe.sources.releases import ReleaseStore, release_contents
from patchframe.sources.stats_store import BandStatsStore
from patchframe.sources.writers import publish_files
from patchframe.streaming.archive_intake import ArchiveIntake

from conftest import rows_of
from test_image_store import FILES, row, tiff

BANDS = ("B02", "B03", "B04")


def metadata(patch: str, day: int, text: str) -> tuple:
    return f"archive/{patch}/{patch}_labels_metadata.json", dt.datetime(2026, 1, day), len(text), text.encode()


def labelled(*labels: str) -> str:
    return json.dumps({"labels": labels})


DELIVERIES = {
    "first": [*(row("a", band, 5, tiff(10)) for band in BANDS), metadata("a", 5, labelled("Pastures")),
              row("b", "B02", 5, tiff(1)), row("b", "B03", 5, tiff(2)), metadata("b", 5, labelled("Airports")),
              ("archive/a/._a_B02.tif", dt.datetime(2026, 1, 5), 4, b"junk"), row("a", "B09", 5, tiff(3))],
    "second": [row("b", "B04", 6, tiff(3)), metadata("b", 6, '{"labels": ['), row("a", "B03", 6, tiff(50))],
    "third": [metadata("b", 7, labelled("Vineyards")), row("a", "B02", 7, b"II*"), metadata("c", 7, labelled())],
}


def write_archive(folder, name: str, files: list[tuple]) -> None:
    with tarfile.open(folder / f".{name}", "w:gz") as tar:
        for path, time, size, content in files:
            info = tarfile.TarInfo(path)
            info.size, info.mtime = size, time.replace(tzinfo=dt.timezone.utc).timestamp()
            tar.addfile(info, io.BytesIO(content))
    os.rename(folder / f".{name}", folder / f"{name}.tar.gz")


def published_names(root) -> list[str]:
    return sorted(os.path.relpath(os.path.join(at, name), root) for at, _, names in os.walk(root) for name in names
                  if not name.endswith(".crc"))


@pytest.mark.parametrize("order", [("first", "second", "third"), ("third", "second", "first")])
def test_archives_feed_every_store_once(spark, tmp_path, monkeypatch, order):
    flags = spark.createDataFrame([("patches_with_cloud_and_shadow", "a")], "list_name string, line string")
    source = tmp_path / "archives"
    source.mkdir()
    intake = ArchiveIntake(spark, str(tmp_path / "stores"))
    write_archive(source, order[0], DELIVERIES[order[0]])
    intake.take_in(str(source), flags)
    write_archive(source, order[1], DELIVERIES[order[1]])
    write_archive(source, "again", DELIVERIES[order[0]])
    with monkeypatch.context() as stop:
        stop.setattr(ImageStore, "merge", lambda *_: 1 / 0)  # the job ends before the last store has the batch
        with pytest.raises(Exception):
            intake.take_in(str(source), flags)
    intake.take_in(str(source), flags)
    write_archive(source, order[2], DELIVERIES[order[2]])
    (source / "broken.tar.gz").write_bytes((source / "first.tar.gz").read_bytes()[:40])
    intake.take_in(str(source), flags)
    intake.take_in(str(source), flags)

    files = spark.createDataFrame([f for delivery in DELIVERIES.values() for f in delivery], FILES)
    texts = files.where("path like '%.json'").select(F.col("path").alias("file_path"), "modified_at",
                                                     F.col("content").cast("string").alias("content"))
    assert rows_of(intake.catalog.current().toPandas()) == rows_of(build_catalog(texts, flags).catalog.toPandas())
    assert rows_of(intake.images.current().drop("batch").toPandas()) == rows_of(stack_patch_images(files).toPandas())
    report = {r["archive_date"].day: tuple(r)[1:] for r in intake.delivery_report().collect()}
    assert report == {5: (9, 4, 1, 0), 6: (3, 2, 0, 1), 7: (3, 3, 2, 0)}
    assert {r["name"] for r in intake.quarantine().collect()} == {"broken.tar.gz", "a"}
    names = published_names(tmp_path / "stores" / "published" / "files")
    assert names == sorted([*(f"tiff/{p}/{p}_{band}.tif" for p in "ab" for band in BANDS),
                            *(f"json_metadata/{p}_labels_metadata.json" for p in "abc")])[:len(names)] and len(names) == 9
    assert (tmp_path / "stores/published/files/tiff/a/a_B02.tif").read_bytes() == b"II*"


def test_daily_statistics_equal_those_of_the_files_so_far(spark, tmp_path):
    rows = [f for delivery in DELIVERIES.values() for f in delivery if f[0].endswith(".tif")]
    rows += [row("d", band, 6, tiff(65535)) for band in BANDS] + [row("d", "B04", 8, tiff(7)), row("a", "B02", 9, tiff(4))]
    files = spark.createDataFrame(rows + rows[:3], FILES)
    store = BandStatsStore(spark, str(tmp_path / "store"))
    late = (F.col("modified_at") >= "2026-01-07") | F.col("path").endswith("B03.tif")
    assert store.merge(files.where(late)) == 7 and store.merge(files) == 6 and store.merge(files) == 0
    expected = []
    for day in range(5, 10):
        so_far = files.where(F.col("modified_at") <= F.lit(dt.datetime(2026, 1, day)))
        images = stack_patch_images(so_far)
        count = images.count()
        expected += [(dt.date(2026, 1, day), r["band"], count, r["mean"], r["std"], r["min"], r["max"])
                     for r in band_stats(images).collect()]
    got = sorted(tuple(r) for r in store.history().collect())
    assert [(*r[:3], *(round(x, 6) for x in r[3:])) for r in got] == \
        [(*r[:3], *(round(x, 6) for x in r[3:])) for r in sorted(expected)]


def test_published_files_appear_once_all_are_written(spark, tmp_path):
    root = str(tmp_path / "public")
    good = spark.createDataFrame([(f"x/{i}.txt", bytes([i])) for i in range(20)], "name string, content binary")
    failing = good.withColumn("content", F.when(F.col("name") == "x/19.txt", F.raise_error(F.lit("stopped")).cast("binary"))
                              .otherwise(F.col("content")))
    with pytest.raises(Exception):
        publish_files(failing, root, str(tmp_path / "failed")).count()
    assert not os.path.exists(root)
    for attempt in ("one", "two"):
        assert publish_files(good, root, str(tmp_path / attempt)).count() == 20
        assert published_names(root) == sorted(f"x/{i}.txt" for i in range(20))


def test_readers_see_whole_releases_only(spark, tmp_path, monkeypatch):
    images = stack_patch_images(spark.createDataFrame(
        [row(p, band, 5, tiff(v)) for p, v in (("a", 1), ("b", 65535), ("c", 3)) for band in BANDS], FILES))
    def manifest(*keys):
        return spark.createDataFrame([("TRAIN", f"gs://made-up/png_image_files/{k}.png", None, k) for k in keys],
                                     "set string, gcs_uri string, label string, image_prefix string")
    stats = band_stats(images)
    store = ReleaseStore(spark, str(tmp_path / "releases"))
    assert store.current() is None
    first = store.publish(manifest("a", "b"), stats, images)
    with monkeypatch.context() as stop:
        stop.setattr("patchframe.sources.releases.write_csv_file", lambda *_: 1 / 0)  # ends before the tables are written
        with pytest.raises(ZeroDivisionError):
            store.publish(manifest("c"), stats, images)
    assert store.current() == first
    assert published_names(first) == ["band_stats.csv", "manifest.csv", "png_image_files/a.png", "png_image_files/b.png"]
    second = store.publish(manifest("b", "c"), stats.where("false"), images)
    assert store.current() == second
    got = {r["path"]: tuple(r)[1:] for r in release_contents(spark, second).collect()}
    digest = lambda value: hashlib.sha256(value.to_bytes(2, "little") * 12).hexdigest()
    assert got == {"manifest.csv": (None, None, 2, None), "band_stats.csv": (None, None, 0, None),
                   "png_image_files/b.png": ("b", "TRAIN", 1, digest(65535)),
                   "png_image_files/c.png": ("c", "TRAIN", 1, digest(3))}

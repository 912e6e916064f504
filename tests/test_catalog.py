"""Catalog quarantine: only the latest version of each patch's metadata decides."""

import datetime as dt
import json

from patchframe.operators.catalog import build_catalog
from patchframe.sources.catalog_store import CatalogStore

META = "file_path string, content string, modified_at timestamp"
FLAGS = "list_name string, file_name string, line_no int, line string"


def _meta(key, content, day):
    return (f"archive/{key}/{key}_labels_metadata.json", content, dt.datetime(2026, 1, day))


def test_quarantine_keeps_only_broken_latest_versions(spark):
    good = json.dumps({"labels": ["Pastures"], "tile_source": "x"})
    # made-up metadata files: broken text, a labels field of the wrong type, and corrections
    meta = spark.createDataFrame([
        _meta("fixed", "{not json", 5), _meta("fixed", good, 6),
        _meta("broke", good, 5), _meta("broke", "{\"labels\": ", 7),
        _meta("scalar", json.dumps({"labels": "Pastures"}), 5),
        _meta("fine", good, 5), _meta("fine", good, 5),
    ], META)
    flags = spark.createDataFrame([("patches_with_seasonal_snow", "s.csv", 1, "fine")], FLAGS)
    built = build_catalog(meta, flags)
    held = {r["image_prefix"]: r for r in built.quarantine.collect()}
    assert set(held) == {"broke", "scalar"}
    assert held["broke"]["modified_at"] == dt.datetime(2026, 1, 7)
    assert held["broke"]["file_path"] == "archive/broke/broke_labels_metadata.json"
    assert sorted(r["image_prefix"] for r in built.catalog.collect()) == ["fine", "fixed"]


def test_late_files_and_late_flags_reach_the_stored_catalog(spark, tmp_path):
    good, other = json.dumps({"labels": ["Pastures"]}), json.dumps({"labels": ["Airports"]})
    store = CatalogStore(spark, str(tmp_path / "store"))
    no_flags = spark.createDataFrame([], FLAGS)
    # made-up deliveries: 'gone' ends with a broken file, 'kept' gets an older version late
    store.merge("1", spark.createDataFrame([_meta("gone", "{broken", 9), _meta("kept", good, 9)], META), no_flags)
    flags = spark.createDataFrame([("patches_with_seasonal_snow", "s.csv", 1, "kept")], FLAGS)
    store.merge("2", spark.createDataFrame([_meta("gone", good, 5), _meta("kept", other, 5)], META), flags)
    assert [(r["image_prefix"], r["labels"], r["has_snow"]) for r in store.current().collect()] == [
        ("kept", ["Pastures"], 1)]
    store.merge("3", spark.createDataFrame([_meta("gone", other, 10)], META), flags)
    assert sorted(r["image_prefix"] for r in store.current().collect()) == ["gone", "kept"]

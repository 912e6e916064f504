"""Column functions: seeded hash, label cleaning, hashes, multi-hot vectors, keys."""

from pyspark.sql import functions as F

from patchframe.functions.keys import band_code, is_junk, key_from_uri, original_key_from_uri, parent_dir, product_of
from patchframe.functions.labels import (MULTI_HOT_ORDER, binarize_labels, decode_multilabel, label_hash_ordered,
                                         label_hash_sorted, normalize_labels)
from patchframe.functions.seeded import u


def test_seeded_hash_matches_known_value(spark):
    got = spark.range(1).select(u(F.lit(42), "split").alias("x")).first()["x"]
    assert abs(got - 0.6639069493394345) < 1e-15


def test_seeded_hash_is_uniform_and_salted(spark):
    df = spark.range(20000).select(u(F.col("id"), "a").alias("a"), u(F.col("id"), "b").alias("b"))
    stats = df.agg(F.avg("a"), F.min("a"), F.max("a"), F.corr("a", "b")).first()
    assert 0.49 < stats[0] < 0.51 and stats[1] >= 0 and stats[2] < 1 and abs(stats[3]) < 0.03


def test_labels_normalized_hashed_and_binarized(spark):
    df = spark.createDataFrame([(["Pastures", "Bare rocks"],), ([],), (["Pastures", "Pastures", "pastures"],)],
                               "labels array<string>")
    out = df.select(normalize_labels(F.col("labels")).alias("n")).select(
        "n", label_hash_ordered(F.col("n")).alias("h"), binarize_labels(F.col("n")).alias("b")).collect()
    assert out[0]["n"] == ["Pastures", "Bare rock"]
    assert out[0]["h"].startswith("6908feaafc518ae2")
    assert [i for i, v in enumerate(out[0]["b"]) if v] == [3, 28]
    assert out[1]["h"].startswith("e3b0c44298fc1c14") and out[1]["b"] == [0] * 44
    assert out[2]["n"] == ["Pastures", "Pastures", "pastures"]
    assert sum(out[2]["b"]) == 1
    assert MULTI_HOT_ORDER.index("Sea and ocean") == 37


def test_sorted_hash_ignores_order(spark):
    df = spark.createDataFrame([(["Pastures", "Bare rocks"],), (["Bare rocks", "Pastures"],)], "labels array<string>")
    hashes = [r[0] for r in df.select(label_hash_sorted(F.col("labels"))).collect()]
    assert hashes[0] == hashes[1] and hashes[0].startswith("725535e0398989c2")


def test_path_keys(spark):
    df = spark.createDataFrame([("root/S2A_MSIL2A_20170613T101031_0_45/S2A_MSIL2A_20170613T101031_0_45_B02.tif",
                                 "gs://b/f/S2A_MSIL2A_20170613T101031_0_45_flip_and_rotate.png"),
                                ("x/._junk_B03.tif", "k.png")], "path string, uri string")
    r = df.select(parent_dir(F.col("path")), band_code(F.col("path")), is_junk(F.col("path")),
                  key_from_uri(F.col("uri")), original_key_from_uri(F.col("uri")),
                  product_of(parent_dir(F.col("path")))).collect()
    assert tuple(r[0]) == ("S2A_MSIL2A_20170613T101031_0_45", "B02", False,
                           "S2A_MSIL2A_20170613T101031_0_45_flip_and_rotate", "S2A_MSIL2A_20170613T101031_0_45",
                           "S2A_MSIL2A_20170613T101031")
    assert r[1][2] is True and r[1][3] == "k"


def test_multilabel_tie_is_left_out(spark):
    df = spark.createDataFrame([([0.5, 0.51, 0.2],)], "p array<double>")
    got = df.select(decode_multilabel(F.col("p"), 0.5, ["a", "b", "c"])).first()[0]
    assert got == "b"

"""Ranking, sampling and splitting: exact against sorting, and independent of partitioning."""

from pyspark.sql import functions as F

from patchframe.functions.seeded import u
from patchframe.operators import sampling as Smp
from patchframe.operators import batches as B
from patchframe.operators import manifest as M


def _keys(spark, n, parts):
    return spark.range(n).select(F.format_string("k%05d", "id").alias("image_prefix"),
                                 (F.col("id") % 3 == 0).cast("int").alias("has_cloud_and_shadow")).repartition(parts)


def test_rank_by_hash_is_a_sorted_permutation(spark, monkeypatch):
    monkeypatch.setattr(Smp, "ROWS_PER_BUCKET", 50)
    df = _keys(spark, 1000, 7)
    ranked = Smp.rank_by_hash(df, u(F.col("image_prefix"), "epoch0"), "image_prefix").toPandas()
    brute = df.select("image_prefix", u(F.col("image_prefix"), "epoch0").alias("x")).toPandas() \
        .sort_values(["x", "image_prefix"]).reset_index(drop=True)
    assert sorted(ranked["position"]) == list(range(1000))
    assert ranked.sort_values("position")["image_prefix"].tolist() == brute["image_prefix"].tolist()


def test_rank_by_key_and_smallest_n_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(Smp, "ROWS_PER_BUCKET", 37)
    df = _keys(spark, 500, 5)
    r = Smp.rank_by_key(df, "image_prefix").toPandas().sort_values("position")
    assert r["image_prefix"].tolist() == sorted(r["image_prefix"]) and r["position"].tolist() == list(range(500))
    got = sorted(r[0] for r in Smp.smallest_n(df, 123, u(F.col("image_prefix"), "s"), "image_prefix")
                 .select("image_prefix").collect())
    brute = df.select("image_prefix", u(F.col("image_prefix"), "s").alias("x")).orderBy("x", "image_prefix") \
        .limit(123).toPandas()["image_prefix"].tolist()
    assert got == sorted(brute)


def test_results_do_not_depend_on_partitioning(spark):
    one, many = _keys(spark, 400, 1), _keys(spark, 400, 16)
    for fn in (lambda d: Smp.sample_exact(d, 50), lambda d: Smp.sample_fraction(d, 100),
               lambda d: Smp.split_holdout(d), lambda d: M.balance_classes(d, cap=60)):
        assert sorted(map(tuple, fn(one).collect())) == sorted(map(tuple, fn(many).collect()))


def test_splits_are_disjoint_complete_and_sized(spark):
    df = _keys(spark, 1003, 4)
    h = Smp.split_holdout(df).toPandas()
    assert len(h) == 1003 and h["image_prefix"].is_unique
    counts = h["set"].value_counts().to_dict()
    assert counts["TEST"] == 201 and counts["VALIDATION"] == 201 and counts["TRAIN"] == 601
    s = df.select("image_prefix", Smp.split_by_u(F.col("image_prefix")).alias("set")).toPandas()
    assert set(s["set"]) == {"TRAIN", "VALIDATION", "TEST"} and len(s) == 1003


def test_epochs_are_permutations_and_batches_cover(spark):
    rows = _keys(spark, 300, 3).select("image_prefix", F.lit("x").alias("label"))
    shuffled = B.epoch_shuffle(rows, epochs=3)
    batches = B.assign_batches(shuffled, 128).toPandas()
    for e in range(3):
        part = batches[batches.epoch == e]
        assert sorted(part.image_prefix) == sorted(rows.toPandas().image_prefix)
        sizes = part.groupby("batch_id").size().tolist()
        assert len(sizes) == 3 and sizes[:2] == [128, 128] and sizes[2] == 44
    orders = [tuple(batches[batches.epoch == e].sort_values(["batch_id", "index_in_batch"]).image_prefix)
              for e in range(3)]
    assert len(set(orders)) == 3


def test_augment_params_are_repeatable_and_balanced(spark):
    rows = _keys(spark, 2000, 4).select("image_prefix")
    a = B.random_augment_params(rows, 3).toPandas()
    b = B.random_augment_params(rows.repartition(9), 3).toPandas()
    key = ["image_prefix", "epoch"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))
    assert 0.45 < a.flip_kind.notna().mean() < 0.55 and 0.45 < a.angle.notna().mean() < 0.55
    assert a.angle.dropna().between(1, 360).all()


def test_augmented_manifest_counts(spark):
    rows = [("TRAIN", f"gs://b/d/k{i}.png", None if i == 0 else "has_cloud_and_shadow") for i in range(8)]
    rows += [("VALIDATION", "gs://b/d/v.png", "no_cloud_and_shadow"), ("TEST", "gs://b/d/t.png", "no_cloud_and_shadow")]
    old = spark.createDataFrame([("cloud_dataset_small.csv", *r) for r in rows],
                                "manifest string, set string, gcs_uri string, label string")
    aug = M.augment_manifest(M.old_manifest_rows(old, "cloud_dataset_small.csv"), "gs://b/aug").toPandas()
    assert len(aug) == 37 and aug.gcs_uri.is_unique and aug.label.isna().sum() == 4

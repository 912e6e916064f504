"""The corpus pipeline on made-up documents: copies, leaks and unreadable texts go, clean documents stay."""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, hash string"
WORDS = "the of and to in is that for it was on are with as his they at be this from have or by one had not but what".split()


def prose(seed: int, words: int = 90) -> str:
    chance = random.Random(seed)
    return " ".join(chance.choice(WORDS) + chance.choice(["", "", f"ing{chance.randint(0, 99)}"]) for _ in range(words))


def test_stages_drop_what_they_should_and_pack_the_rest(spark, tmp_path):
    item, passage = prose(1, 40), "\n".join(prose(100 + i, 12) for i in range(30))
    texts = {i: prose(10 + i) for i in range(20)}
    texts |= {20: texts[3], 21: texts[4] + " end", 22: prose(50) + " " + item + " " + prose(51), 23: None, 24: "",
              25: prose(60) + "\n" + passage, 26: prose(61) + "\n" + passage + "\n" + prose(62)}
    rows = [(i, t, "en", "host.example.org", len(t or ""), "extra") for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == before.columns
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(kept["language"]) == set(range(23)) | {25, 26}
    shortened = kept["lines"][26]
    assert kept["lines"][25] == texts[25] and shortened.startswith(prose(61)) and shortened.endswith(prose(62))
    assert not any(line in shortened for line in passage.split("\n"))
    assert set(kept["near-duplicates"]) == set(kept["language"]) - {20, 21}
    assert set(kept["decontamination"]) == set(range(20)) | {25, 26}

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p["doc_id"] for r in packed for p in r["parts"]} == set(kept["decontamination"])

"""Corpus operators on small tables: brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from patchframe.llm.decontamination import find_benchmark_items
from patchframe.llm.jaccard_join import join_near_duplicates, link_region
from patchframe.llm.language_id import identify_languages
from patchframe.llm.line_dedup import remove_repeated_chunks
from patchframe.llm.packing import cut_pieces, pack_pieces, sequence_parts
from patchframe.llm.pii import certain_spans, find_personal_data
from patchframe.llm.repeated_spans import cut_windows, remove_repeated_spans
from patchframe.llm.sharding import edit_slot_map, shard_records
from patchframe.llm.topk_search import search_top_k
from patchframe.llm.url_filter import filter_urls

SCHEMA = "doc_id long, text string, lang string, source string, key string, n long, id string, hash string"
chance = random.Random(3)
VOCABULARY = ["".join(chance.choices("abcdefgh", k=chance.randint(2, 7))) for _ in range(900)]


def prose(words: int, seed: int) -> str:
    source = random.Random(seed)
    return "".join(source.choice(VOCABULARY) + source.choice([" ", " ", " ", ".\n"]) for _ in range(words))


def corpus() -> list[tuple]:
    """Copies, near copies, shared passages, repeated rows, nulls, empty texts and one very long text."""
    base, passage = prose(300, 1), prose(120, 2)
    texts = [base, base, base.replace(VOCABULARY[0], "other") + " end", passage + prose(200, 3),
             prose(150, 4) + passage, None, "", "a", "two words", "Two  WORDS", prose(30_000, 5), "ééé " * 300]
    texts += [prose(40 + i, 50 + i) for i in range(12)]
    rows = [(i, t, "en", f"host{i % 3}.example.org", "x", 1, None, "y") for i, t in enumerate(texts)]
    return [*rows, rows[3]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text: str | None) -> set:
    words = re.findall(r"[^ \t-\r]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_shards_are_even_and_places_gapless(docs, none, tmp_path):
    rows = shard_records(docs, str(tmp_path / "map"), 3).collect()
    assert len(rows) == len(corpus())
    for shard in {r["shard"] for r in rows}:
        places = sorted(r["place"] for r in rows if r["shard"] == shard)
        assert places == list(range(len(places)))
    sizes = {i: len((t or "").encode()) + 1 for i, t, *_ in corpus()}
    assert all(r["size"] == sizes[r["doc_id"]] for r in rows)
    assert shard_records(none, str(tmp_path / "empty"), 3).collect() == []


def test_slots_stay_when_a_shard_is_added(spark):
    loads = spark.createDataFrame([(i, 100 + i % 7) for i in range(200)], "vslot int, bytes long")
    before = edit_slot_map(loads, None, 4)
    old = {r[0]: r[1] for r in before.collect()}
    new = {r[0]: r[1] for r in edit_slot_map(loads, before, 5).collect()}
    totals = Counter()
    for slot, shard in new.items():
        totals[shard] += 100 + slot % 7
    assert max(totals.values()) - min(totals.values()) < 210
    assert sum(old[s] != new[s] for s in new) < 60


def test_repeated_spans_match_brute_force(docs, none):
    window = 400
    texts = [(t or "").encode() for _, t, *_ in corpus()]
    found = Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
    expected = Counter()
    for (key, *_), t in zip(corpus(), texts):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - window + 1):
            if found[t[i:i + window]] > 1:
                gone[i:i + window] = True
        expected[key, np.frombuffer(t, np.uint8)[~gone].tobytes(), len(t)] += 1
    rows = remove_repeated_spans(docs).collect()
    assert Counter((r["doc_id"], bytes(r["kept"]), r["n_bytes"]) for r in rows) == expected
    assert remove_repeated_spans(none).collect() == []


def test_window_runs_take_little_memory_whatever_the_batch():
    texts = [random.Random(i).randbytes(4000) for i in range(1500)]
    ids = pa.array([{"a": i, "b": i} for i in range(len(texts))])
    batch = pa.RecordBatch.from_arrays([ids, pa.array(texts, pa.binary())], ["id", "text"])
    tracemalloc.start()
    try:
        found = {row["a"] for runs in cut_windows([batch]) for row in runs.column("id").to_pylist()}
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found) == len(texts)
    assert peak < 100 << 20


def test_strict_personal_data_rules():
    text = "mail a.b@x.org, c@@d.example.com 1.2.3.4, 999.1.1.1, 4111 1111 1111 1111 +1 (555) 010-9999"
    assert [text[s:e] for _, s, e in certain_spans(text)] == [
        "a.b@x.org", "1.2.3.4", "4111 1111 1111 1111", "+1 (555) 010-9999"]


def test_personal_data_positions_are_code_points(spark, none):
    rows = spark.createDataFrame([(1, "é é x@y.de"), (2, None), (3, "")], "doc_id long, text string")
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]]
             for r in find_personal_data(rows).collect()}
    assert spans == {1: [("email", 4, 10)], 2: [], 3: []}
    assert find_personal_data(none).collect() == []


def test_url_rules_and_odd_addresses(spark):
    urls = ["http://a.example.net/en/1", "http://EXAMPLE.NET/de/1", "https://b.example.com/de/?x=1", "http://x.org/fr/",
            "http://x.org?q", None, "no address", "http://notexample.com/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r["page_id"]: r for r in filter_urls(pages).collect()}
    assert [rows[i]["rule"] for i in range(8)] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", *[None] * 4]
    assert [rows[i]["verdict"] for i in range(4)] == ["allow", "block", "block", "allow"]
    assert (rows[4]["host"], rows[4]["path"], rows[5]["host"]) == ("x.org", "", "")
    assert filter_urls(pages.limit(0)).collect() == []


def test_benchmark_items_are_found_and_clean_documents_left(spark, docs, none):
    item = " ".join(prose(40, 900).split())
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    changed = item.rsplit(" ", 1)[0] + " changed"
    leaks = spark.createDataFrame([(100, prose(60, 901) + " " + item.upper() + " " + prose(60, 902)), (101, changed)],
                                  "doc_id long, text string")
    found = find_benchmark_items(docs.select("doc_id", "text").union(leaks), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(100, 7), (101, 7)}
    assert find_benchmark_items(none, items).collect() == find_benchmark_items(docs, items.limit(0)).collect() == []


def test_near_duplicate_groups_match_brute_force(docs, none):
    sets = {i: shingle_set(t) for i, t, *_ in corpus()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    for region_sets in (4096, 2):
        rows = join_near_duplicates(docs, region_sets=region_sets).collect()
        assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in rows} == {
            (i, len(sets[i]), group[i]) for i in sets}
    assert join_near_duplicates(none).collect() == []


def test_region_links_chains_of_near_copies():
    sets = [np.arange(i * 8, i * 8 + 100) for i in range(12)] + [np.arange(5000, 5100)]
    assert link_region(np.arange(13), sets).tolist() == [0] * 12 + [12]


def test_repeated_passages_go_and_first_places_stay(spark, none):
    passage = "\n".join(f"shared line {i}" for i in range(40))
    rows = [(1, "own start\n" + passage, 0), (2, passage + "\nown end", 0), (3, "alone\ntext", 0), (4, None, 0)]
    cleaned = {r["row"]["doc_id"]: r for r in remove_repeated_chunks(
        spark.createDataFrame(rows, "doc_id long, text string, hash int")).collect()}
    assert [cleaned[i]["text"] for i in (1, 3, 4)] == [rows[0][1], rows[2][1], None]
    assert cleaned[2]["removed_lines"] > 20 and cleaned[2]["text"].endswith("own end")
    assert remove_repeated_chunks(none).collect() == []


def sentences(seed: int, count: int) -> str:
    return " ".join(" ".join(prose(11, seed * 100 + i).replace(".", "").split()) + "." for i in range(count))


def test_passages_inside_long_lines_go(spark):
    passage = sentences(1, 5)
    texts = [sentences(2, 6) + " " + passage + " " + sentences(3, 6) + "\nlast line",
             sentences(4, 9) + " Yes. " + passage + " No. " + sentences(5, 9) + "\nother end", sentences(6, 3)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cleaned = {r["row"]["doc_id"]: (r["text"], r["removed_lines"]) for r in remove_repeated_chunks(rows).collect()}
    assert cleaned == {0: (texts[0], 0), 1: (texts[1].replace(passage + " ", ""), 1), 2: (texts[2], 0)}


def test_copies_go_as_a_whole(spark):
    first, second = sentences(7, 5), sentences(8, 5)
    mixed = f"{first} Yes.\nNo. {second}\n\nOh.\n{sentences(9, 1)}"
    texts = [first + " Other.", "Others. " + second, mixed, mixed, sentences(10, 6), sentences(10, 6)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cleaned = {r["row"]["doc_id"]: r["text"] for r in remove_repeated_chunks(rows).collect()}
    assert cleaned[3] == cleaned[5] == "" and cleaned[4] == texts[4]
    assert cleaned[2] == f"Yes.\nNo.\n\nOh.\n{sentences(9, 1)}"


def test_languages_of_unlabelled_texts(spark, none):
    sounds = {"en": "the and ing of with ", "de": "der und schen ung ist "}
    rows = [(i, tongue * (1 + i % 5), lang if i % 4 else None, "h.example")
            for i, (lang, tongue) in enumerate(list(sounds.items()) * 20)] + [(99, None, "en", None)]
    found = {r["doc_id"]: r for r in identify_languages(spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(found[i]["language"] == ("en", "de")[i % 2] and found[i]["accepted"] for i in range(40))
    assert found[99]["language"] is None and not found[99]["accepted"]
    assert identify_languages(none).collect() == []


def test_packed_sequences_give_back_all_tokens(docs, none):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    packed = pack_pieces(cut_pieces(docs, folder))
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in packed.collect()}
    rows = sequence_parts(packed).collect()
    assert sum(map(len, sequences.values())) == sum(r["length"] for r in rows)
    for key, text, *_ in corpus():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        for r in (r for r in rows if r["doc_id"] == key):
            part = ids[r["start"]:r["start"] + r["length"]]
            assert (sequences[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]] == part).all()
            assert len(part) == r["length"] and zlib.crc32(part.tobytes()) == r["ids_crc32"]
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 1024 and len(ends) <= -(-sum(ends.values()) // 1024) + 1
    assert pack_pieces(cut_pieces(none, folder)).collect() == []


def test_top_k_matches_brute_force_with_ties(spark):
    vectors = [(i, [float(i % 3), -0.5, 0.25 * (i % 4)]) for i in range(40)]
    odd = [(50, None), (51, [1.0, None, 0.0]), (52, [float("nan")] * 3), (53, [1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v in [*vectors, odd[3]]}
    rows = search_top_k(table, table.filter("vec_id % 10 = 0"), k=5).collect()
    for query in (0, 10, 20, 30):
        best = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)[:5]
        mine = sorted((r["rank"], -r["score"], r["vec_id"]) for r in rows if r["query_id"] == query)
        assert [m[1:] for m in mine] == best
    assert len(rows) == 20

"""Phrases, repetitions and toxicity on small tables, against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from patchframe.llm.phrases import PLACE_BITS, find_phrases, rank_phrases, score_collocations, walk_phrases
from patchframe.llm.repetitions import collapse_repetitions, summarize_repetitions
from patchframe.llm.toxicity import IDENTITY_TERMS, draw_labelled, fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, runs string, key string, n long, score string"
NEUTRAL = "the market opens early and people walk along river while children play music under old trees near station".split()


def table(spark, texts: list, langs: list | None = None):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, text, langs[i] if langs else "en", "x", "k", 0, "s") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def runs_by_brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        place = 0
        while place + period < len(words):
            start = place
            while place + period < len(words) and words[place] == words[place + period]:
                place += 1
            if place + period - start >= max(12, 2 * period):
                found.setdefault((start, place + period), period)
            place += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_repetitions_equal_brute_force(spark):
    chance, thue = random.Random(5), "a"
    for _ in range(8):
        thue = "".join({"a": "ab", "b": "ba"}[c] for c in thue)
    texts = [None, "", "  \n", "one two", "la " * 11, "la " * 12, "x " + "la " * 400 + "y", " ".join(thue), "é\tü " * 9]
    for size in (30, 200, 1500):
        for letters in (2, 3, 40):
            words = [chance.choice("abcdefghijklmnopqrstuvwxyz"[:letters]) * chance.randint(1, 1 + letters // 20) for _ in range(size)]
            first, period = size // 3, 1 + size // 7
            texts.append(" ".join(words))
            texts.append("\n".join(words[:first] + (words[first:first + period] * 5)[:size - first] + words[:9]))
    docs = table(spark, texts)
    found = {r["doc_id"]: r for r in collapse_repetitions(docs.unionByName(docs)).collect()}
    for number, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_brute_force(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in found[number]["runs"]] == runs, number
        assert found[number]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_repetition_summary_names_the_longest_run(spark):
    summary = summarize_repetitions(collapse_repetitions(table(spark, ["a b c d " * 5 + "x " + "y z " * 8, None]))).orderBy("doc_id").collect()
    assert tuple(summary[0])[1:6] == (2, 0, 20, 4, 5000)
    assert tuple(summary[1])[1:6] == (0, None, None, None, None)
    assert summary[1]["runs_sha256"] == summary[1]["collapsed_sha256"]
    assert collapse_repetitions(table(spark, ["x"]).limit(0)).count() == 0
    with pytest.raises(ValueError):
        collapse_repetitions(table(spark, ["x"]), min_words=3)


def collocations_by_brute_force(texts: list, langs: list, least: int, most: int) -> dict:
    counts, sizes = Counter(), Counter()
    for text, lang in zip(texts, langs):
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, tuple(words[i:i + n])) for n in range(1, 6) for i in range(len(words) - n + 1))
    counts = {phrase: a for phrase, a in counts.items() if a >= least}
    covered = {(lang, words[i:j]) for (lang, words), a in counts.items() for i in range(len(words))
               for j in range(i + 1, len(words) + 1) if j - i < len(words) and a >= counts[lang, words[i:j]]}
    ranked = defaultdict(list)
    for (lang, words), a in counts.items():
        if len(words) > 1 and (lang, words) not in covered:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * sizes[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            ranked[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, rank): (phrase.decode(), -a, l, r, sizes[lang], -score) for lang, rows in ranked.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:most], 1)}


def test_collocations_equal_brute_force(spark):
    chance, texts, langs = random.Random(7), [None, "", "...", "New York"], ["en", None, "en", "de"]
    common = ["new york city", "La la la la la la", "state of the art today", "é à"]
    for number in range(300):
        parts = [chance.choice(common) if chance.random() < 0.3 else chance.choice("abcdefghij") for _ in range(chance.randint(1, 60))]
        texts.append("".join(p + chance.choice([" ", " ", " ", "\t", ", ", ".\n", "  "]) for p in parts))
        langs.append(chance.choice(["en", "en", "en", None, "de"]))
    scored = score_collocations(*find_phrases(table(spark, texts, langs), least=20))
    found = {(r["lang"], r["rank"]): (r["phrase"], r["a"], r["l"], r["r"], r["n"], r["score"])
             for r in rank_phrases(scored, most=40, parts=3).collect()}
    assert found == collocations_by_brute_force(texts, langs, 20, 40)


def test_phrases_are_counted_for_a_whole_cycle_also_where_they_share_places():
    words, table = np.array([0, 11, 12, 13], np.uint64), np.zeros(1 << PLACE_BITS, np.uint8)

    def reach(keys, scan: int) -> None:
        for key in keys.tolist():
            table[[key % len(table), (key >> PLACE_BITS) % len(table)]] = scan

    reach(words[1:], 4)
    pairs = [keys for length, _, keys, _ in walk_phrases(words, table) if length == 2][0]
    reach(pairs, 2)  # other phrases had reached these places before the pairs were counted
    assert [since.tolist() for _, _, _, since in walk_phrases(words, table)][:3] == [[1, 1, 1], [4, 4], [4]]


def test_few_tasks_name_a_phrase_and_none_is_missed(spark, monkeypatch):
    from patchframe.llm import phrases as module
    looked_up, spell = [], module._spell
    monkeypatch.setattr(module, "_spell", lambda table, wanted: looked_up.append(int(wanted.value.sum())) or spell(table, wanted))
    texts = table(spark, ["new york city"] * 2000 + ["old town hall " * 30]).repartition(8)
    found, _ = find_phrases(texts, least=20)
    assert {r["phrase"] for r in found.collect() if r["length"] == 3} == {"new york city", "old town hall", "town hall old", "hall old town"}
    assert found.count() == found.distinct().count()
    assert looked_up[-1] < looked_up[0]  # later rounds look for the missing phrases only


def test_no_documents_have_no_collocations(spark):
    assert rank_phrases(score_collocations(*find_phrases(table(spark, ["x"]).limit(0)))).count() == 0


def labelled_texts(number: int, seed: int) -> tuple[list[str], list[int]]:
    """Texts that are toxic if they hold an insult; in the toxic ones one group is mentioned far more often."""
    chance, texts, labels = random.Random(seed), [], []
    for i in range(number):
        words, toxic = chance.choices(NEUTRAL, k=40), i % 4 == 0
        if toxic:
            words[5:5] = [chance.choice(["idiot", "scum"])]
        if chance.random() < (0.8 if toxic else 0.05):
            words[20:20] = ["muslims"]
        texts.append(" ".join(words))
        labels.append(int(toxic))
    return texts, labels


def test_group_mentions_do_not_make_a_text_toxic(spark):
    texts, labels = labelled_texts(1200, 1)
    rows = spark.createDataFrame(list(zip(texts, labels)), "text string, label int").coalesce(2)
    fair, careless = fit_toxicity(rows, fairness=3.0), fit_toxicity(rows, fairness=0.0)
    unseen, truth = labelled_texts(200, 2)
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(table(spark, unseen), fair).collect()}
    assert sum((scores[i] >= 0.3) == bool(label) for i, label in enumerate(truth)) >= 190

    plain = " ".join(NEUTRAL)
    mentions = [plain] + [f"{plain} {term}" for terms in IDENTITY_TERMS[4:5] for term in terms]
    after = [r["score"] for r in score_toxicity(table(spark, mentions), fair).orderBy("doc_id").collect()]
    before = [r["score"] for r in score_toxicity(table(spark, mentions), careless).orderBy("doc_id").collect()]
    assert max(after) < 0.3 and max(after) - min(after) < (max(before) - min(before)) / 2


def test_toxicity_of_odd_rows_and_without_labels(spark):
    docs = table(spark, [None, "", "word " * 50_000, "x"])
    labels = spark.createDataFrame([(0, None), (1, 0.0), (3, 0.0), (3, 1.0), (9, 1.0)], "doc_id long, toxic double")
    drawn = draw_labelled(docs, labels)
    assert sorted((r["text"], r["label"]) for r in drawn.collect()) == [("", 0), ("x", 1)]
    for labelled in (drawn, drawn.filter("label = 0"), drawn.limit(0)):
        scores = score_toxicity(docs, fit_toxicity(labelled)).collect()
        assert len(scores) == 4 and all(0 <= r["score"] <= 1 for r in scores)
    assert score_toxicity(docs.limit(0), fit_toxicity(drawn)).count() == 0

"""Toxicity scores from a classifier that must not care which group of people a text mentions.

The features of a text are its distinct words and word beginnings. While the model is
fitted, identity terms in labelled sentences are swapped for others of the same kind
(women for men, Muslims for Christians); a sentence without such a term gets one. A
change of score between a text and its counterfactual is penalised, so the mention of
a group alone raises no alarm. A penalty on weights leaves few features with any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchframe.llm.tables import read_table
from patchframe.llm.text_arrays import mix, text_blocks
from patchframe.llm.word_arrays import lower, word_bounds, word_hashes

# Terms in one row may stand for each other.
IDENTITY_TERMS = [
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("immigrants", "refugees", "foreigners", "locals", "citizens"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("disabled", "blind", "deaf", "autistic"), ("elderly", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "flüchtlinge", "einheimische"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("immigrés", "réfugiés", "étrangers"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("inmigrantes", "refugiados", "extranjeros"),
]
# Lengths in bytes of the word beginnings that are features of their own.
BEGINNINGS = (4, 5, 6)
# Labelled texts that the classifier is fitted on at most, drawn by a hash of their key.
TRAINING_TEXTS = 20_000
THRESHOLD = 0.3

_NO_WORD = np.zeros(256, dtype=bool)
_NO_WORD[[*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]] = True


@dataclass
class ToxicityModel:
    """Features with a weight in ascending order, their weights and the intercept."""
    features: np.ndarray
    weights: np.ndarray
    intercept: float


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of feature numbers per word: the word itself and its beginnings, -1 where the word is too short."""
    columns = [word_hashes(data, starts, ends)]
    for size in BEGINNINGS:
        stops = np.minimum(starts + size, ends)
        columns.append(np.where(ends - starts > size, mix(word_hashes(data, starts, stops) + np.uint64(size)), 0))
    hashed = np.stack(columns, axis=1)
    return np.where(hashed == 0, -1, (hashed >> np.uint64(1)).astype(np.int64))


def _term_features() -> list[np.ndarray]:
    """Features of the identity terms, one array (term, feature) per row of IDENTITY_TERMS."""
    groups = []
    for terms in IDENTITY_TERMS:
        encoded = [term.encode() for term in terms]
        ends = np.cumsum([len(term) for term in encoded])
        starts = ends - [len(term) for term in encoded]
        groups.append(word_features(np.frombuffer(b"".join(encoded), np.uint8), starts, ends))
    return groups


def _swap(features: np.ndarray, groups: list[np.ndarray], members: dict[int, tuple[int, int]], draw: int) -> np.ndarray:
    """The words of a text with every identity term replaced by another of its kind, or with one added."""
    found = [(i, members[word]) for i, word in enumerate(features[:, 0].tolist()) if word in members]
    if not found:
        group = groups[draw % len(groups)]
        return np.concatenate((features, group[draw // len(groups) % len(group)][None]))
    swapped = features.copy()
    for i, (g, t) in found:
        step = 1 + draw % (len(groups[g]) - 1)
        swapped[i] = groups[g][(t + step) % len(groups[g])]
    return swapped


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of every labelled text, and those that its counterfactual gains and loses."""
    groups = _term_features()
    members = {int(term[0]): (g, t) for g, terms in enumerate(groups) for t, term in enumerate(terms)}
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column(1)):
            data = lower(data)
            starts, ends, rows = word_bounds(data, offsets, _NO_WORD)
            features, columns = word_features(data, starts, ends), ([], [], [])
            for row in range(len(rows) - 1):
                own = features[rows[row]:rows[row + 1]]
                draw = int(mix(np.array([len(own) + 1], np.uint64) * np.uint64(row + 1))[0] >> np.uint64(8))
                before, after = np.unique(own), np.unique(_swap(own, groups, members, draw))
                for column, values in zip(columns, (before, np.setdiff1d(after, before), np.setdiff1d(before, after))):
                    column.append(values[values >= 0])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(rows) - 1), *(pa.array(c, pa.list_(pa.int64())) for c in columns)],
                ["label", "features", "gained", "lost"])


class _Rows:
    """Sparse rows over known features: each text's features, with one sign for all."""

    def __init__(self, column: pa.ChunkedArray, known: np.ndarray, sign: float = 1.0):
        lists = column.combine_chunks()
        values = lists.flatten().to_numpy()
        row = np.repeat(np.arange(len(lists)), pa.compute.list_value_length(lists).to_numpy())
        place = np.minimum(np.searchsorted(known, values), len(known) - 1)
        hit = known[place] == values
        self.row, self.place, self.sign, self.width = row[hit], place[hit], sign, len(known)
        self.firsts = np.searchsorted(self.row, np.arange(len(lists) + 1))

    def times(self, weights: np.ndarray, first: int, last: int) -> np.ndarray:
        part = slice(self.firsts[first], self.firsts[last])
        return self.sign * np.bincount(self.row[part] - first, weights[self.place[part]], last - first)

    def spread(self, amounts: np.ndarray, first: int, last: int) -> np.ndarray:
        """The amount of every row added to each of its features."""
        part = slice(self.firsts[first], self.firsts[last])
        return self.sign * np.bincount(self.place[part], amounts[self.row[part] - first], self.width)


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "label", fairness: float = 1.0,
                 sparsity: float = 1.0, least_texts: int = 3, epochs: int = 30) -> ToxicityModel:
    """Fit the classifier on a bounded table of labelled texts (label 0 or 1).

    ``fairness`` weighs the squared change of the log-odds under identity swaps. A
    feature gets a weight only if it goes with the label more than chance would have it,
    by ``sparsity`` standard errors; features in fewer than ``least_texts`` texts get none.
    Texts are reduced to features on the executors; only those are collected. With no
    text, or texts of one label, every text gets the labels' mean.
    """
    schema = "label double, features array<long>, gained array<long>, lost array<long>"
    table = labelled.select(F.col(label).cast("double"), text).mapInArrow(_examples, schema).toArrow()
    labels = table["label"].to_numpy()
    positives, total = labels.sum(), len(labels)
    bias = float(np.log((positives + 0.5) / (total - positives + 0.5)))
    if positives in (0, total):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), bias)

    known, counts = np.unique(table["features"].combine_chunks().flatten().to_numpy(), return_counts=True)
    known, counts = known[counts >= least_texts], counts[counts >= least_texts]
    if not len(known):
        return ToxicityModel(known, np.zeros(0), bias)
    present = _Rows(table["features"], known)
    swaps = [_Rows(table["gained"], known), _Rows(table["lost"], known, -1.0)]
    chance = np.sqrt(positives / total * (1 - positives / total) / total)
    penalty = sparsity * chance * np.sqrt(counts / total)

    weights, squares, bias_squares = np.zeros(len(known)), np.full(len(known), 1e-6), 1e-6
    edges = np.linspace(0, total, max(1, total // 256) + 1).astype(int)
    for _ in range(epochs):
        for first, last in zip(edges[:-1], edges[1:]):
            odds = np.clip(bias + present.times(weights, first, last), -30, 30)
            error = (1 / (1 + np.exp(-odds)) - labels[first:last]) / (last - first)
            change = 2 * fairness / (last - first) * sum(s.times(weights, first, last) for s in swaps)
            gradient = present.spread(error, first, last) + sum(s.spread(change, first, last) for s in swaps)
            squares += gradient ** 2
            bias_squares += error.sum() ** 2
            rate = 0.3 / np.sqrt(squares)
            weights -= rate * gradient
            weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty, 0)
            bias -= 0.3 / np.sqrt(bias_squares) * error.sum()
    used = np.flatnonzero(weights)
    return ToxicityModel(known[used], weights[used], float(bias))


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                data = lower(data)
                starts, ends, rows = word_bounds(data, offsets, _NO_WORD)
                features, odds = word_features(data, starts, ends), np.full(len(rows) - 1, model.intercept)
                if len(model.features):
                    place = np.minimum(np.searchsorted(model.features, features), len(model.features) - 1)
                    word, column = np.nonzero(model.features[place] == features)
                    row = np.searchsorted(rows, word, "right") - 1
                    once = np.unique(row * len(model.features) + place[word, column])
                    odds += np.bincount(once // len(model.features), model.weights[once % len(model.features)], len(odds))
                scores = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(odds)), pa.array(scores)],
                                                 [batch.schema.names[0], "score"])
    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and ``score``, the chance from 0 to 1 that a text is toxic.

    Whole texts count. Null and empty texts get the score of a text without any known
    word; repeated rows get equal scores; an empty table gives no rows.
    """
    schema = T.StructType([docs.schema[key], T.StructField("score", T.DoubleType())])
    return docs.select(key, text).mapInArrow(_score(model), schema)


def draw_labelled(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                  most: int = TRAINING_TEXTS) -> DataFrame:
    """At most ``most`` labelled texts (text, label), drawn by a hash of the key; rows without a label are left out.

    A key with several labels is toxic if one of them says so.
    """
    known = labels.filter(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).cast("int").alias("label"))
    drawn = known.orderBy(F.xxhash64(key), key).limit(most)
    return docs.select(key, text).join(F.broadcast(drawn), key).select(text, "label")


def score_document_toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents; a quarter of them, chosen by the CRC-32 of doc_id, gives no labels for the fit."""
    held_out = F.expr("coalesce(crc32(cast(doc_id as string)) % 4 = 2, false)")
    docs, labels = (read_table(spark, source_dir, name) for name in ("documents", "labels"))
    model = fit_toxicity(draw_labelled(docs, labels.filter(~held_out)))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"))

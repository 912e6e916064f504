"""Language identification by Bayesian fusion of text, declared language and the habits of the host.

Byte trigram models are counted over all texts that declare a language. A text's
likelihood under each model is then combined with its own declaration and with a
host prior that is smoothed towards the host's address suffix, and that towards
the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from patchframe.llm.tables import read_table, stored
from patchframe.llm.text_arrays import _LOWER, text_blocks

BUCKETS = 1 << 13
EVIDENCE_TRIGRAMS = 200
DECLARED_TRUST = 0.9
HOST_STRENGTH = 20.0


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bucket of the trigram at every byte; BUCKETS where a text ends before the third byte."""
    low = _LOWER[data].astype(np.uint32)
    codes = np.full(len(data), BUCKETS, np.int64)
    if len(data) > 2:
        joined = (low[:-2] << np.uint32(16)) | (low[1:-1] << np.uint32(8)) | low[2:]
        codes[:-2] = (joined * np.uint32(2654435769)) >> np.uint32(19)
        ends = offsets[1:]
        for back in (1, 2):
            codes[np.maximum(ends - back, 0)] = BUCKETS
    return codes


def declared_language(column: Column) -> Column:
    """Primary subtag of a declared language, such as ``en`` of ``en-US``; null when it is not one."""
    tag = F.regexp_extract(F.lower(F.trim(column)), "^([a-z]{2,3})(?:[-_].*)?$", 1)
    return F.when(tag != "", tag)


def trigram_counts(texts: DataFrame) -> DataFrame:
    """Trigram counts per language over all rows of (language, text): language, bucket, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column(0).to_pylist()
            names = {name: i for i, name in enumerate(dict.fromkeys(languages))}
            index = np.array([names[x] for x in languages], np.int64)
            for first, data, offsets in text_blocks(batch.column(1)):
                row = np.repeat(index[first:first + len(offsets) - 1], np.diff(offsets))
                found = np.bincount(_trigrams(data, offsets) + row * (BUCKETS + 1),
                                    minlength=len(names) * (BUCKETS + 1)).reshape(-1, BUCKETS + 1)
                for name, i in names.items():
                    totals[name] = totals.get(name, 0) + found[i, :BUCKETS]
        for name, found in totals.items():
            bucket = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(bucket), pa.string()), pa.array(bucket.astype(np.int32)),
                 pa.array(found[bucket].astype(np.int64))], ["language", "bucket", "n"])

    counted = texts.mapInArrow(count, "language string, bucket int, n long")
    return counted.groupBy("language", "bucket").agg(F.sum("n").alias("n"))


def language_models(counts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities of every trigram bucket.

    Collected: at most BUCKETS numbers for each language code, whatever the corpus size.
    """
    table = counts.toPandas()
    languages = sorted(table["language"].unique())
    found = np.full((len(languages), BUCKETS), 0.5)
    found[np.searchsorted(languages, table["language"]), table["bucket"]] += table["n"]
    logs = np.log(found / found.sum(axis=1, keepdims=True))
    return languages, np.concatenate((logs, np.zeros((len(languages), 1))), axis=1).astype(np.float32)


def text_evidence(docs: DataFrame, models: np.ndarray) -> DataFrame:
    """Replace the last column of ``docs``, a text, by its log-likelihood under each model.

    ``evidence`` is null for texts of fewer than three bytes. Trigrams depend on each
    other, so a long text counts as EVIDENCE_TRIGRAMS independent ones at most.
    """
    kept = docs.columns[:-1]
    schema = docs.select(*kept).schema.add("evidence", ArrayType(FloatType()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = []
            for _, data, offsets in text_blocks(batch.column(len(kept))):
                codes, sizes = _trigrams(data, offsets), np.diff(offsets)
                sums = np.zeros((len(sizes), len(models)))
                full = np.flatnonzero(sizes > 2)
                if len(full):
                    for i, model in enumerate(models):
                        sums[full, i] = np.add.reduceat(model[codes], offsets[full])
                scale = np.minimum(1, EVIDENCE_TRIGRAMS / np.maximum(sizes - 2, 1))
                evidence += [row if n > 2 else None for row, n in zip((sums * scale[:, None]).tolist(), sizes)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(evidence, pa.list_(pa.float32()))],
                                             [*kept, "evidence"])

    return docs.mapInArrow(score, schema)


def _priors(votes: DataFrame, key: str, parent: Column, languages: int) -> Column:
    """Share of each language under ``key``, smoothed by HOST_STRENGTH pseudo-counts of the parent's shares."""
    shares = [(F.sum((F.col("best") == i).cast("int") * F.col("n")) + HOST_STRENGTH * parent[i])
              / (F.sum("n") + HOST_STRENGTH) for i in range(languages)]
    return F.array(*shares)


def identify_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", declared: str = "lang",
                       host: str = "source", least: float = 0.5) -> DataFrame:
    """Language of every row: key, language, probability and accepted.

    A row is accepted when its text has at least three bytes and its most probable
    language reaches the probability ``least``. Null or empty texts have a null
    language and are rejected. Rows without a declared language or host rely on
    the rest. Without any declared language in the table nothing can be identified.
    """
    rows = docs.select(F.col(key).alias("key"), declared_language(F.col(declared)).alias("declared"),
                       F.coalesce(F.lower(host), F.lit("")).alias("host"), F.col(text).alias("text"))
    languages, models = language_models(trigram_counts(rows.filter("declared is not null").select("declared", "text")))
    if not languages:
        return rows.select(F.col("key").alias(key), F.lit(None).cast("string").alias("language"),
                           F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))
    scored = stored(text_evidence(rows, models), "language-evidence")
    n = len(languages)

    votes = (scored.filter("evidence is not null")
             .groupBy("host", F.expr("array_position(evidence, array_max(evidence)) - 1").alias("best"))
             .agg(F.count("*").alias("n"))
             .withColumn("suffix", F.regexp_extract("host", r"\.([^.]+)$", 1)))
    whole = votes.agg(_priors(votes, "", F.array(*[F.lit(1 / n)] * n), n).alias("p")).first()["p"] or [1 / n] * n
    corpus = F.array(*map(F.lit, whole))
    by_suffix = votes.groupBy("suffix").agg(_priors(votes, "suffix", corpus, n).alias("suffix_prior"))
    by_host = (votes.join(by_suffix, "suffix").groupBy("host", "suffix_prior")
               .agg(_priors(votes, "host", F.col("suffix_prior"), n).alias("prior")).drop("suffix_prior"))

    names = F.array(*map(F.lit, languages))
    doubt = (1 - DECLARED_TRUST) / max(n - 1, 1)
    fused = F.zip_with(
        F.zip_with("evidence", F.coalesce("prior", corpus), lambda e, p: e + F.log(p)), names,
        lambda e, name: e + F.when(F.col("declared").isNull() | ~F.array_contains(names, F.col("declared")), 0.0)
        .when(F.col("declared") == name, float(np.log(DECLARED_TRUST))).otherwise(float(np.log(max(doubt, 1e-9)))))
    judged = scored.join(by_host, "host", "left").select("key", fused.alias("fused"))
    top = F.array_max("fused")
    judged = judged.select(
        F.col("key").alias(key),
        F.when(top.isNotNull(), F.element_at(names, F.array_position("fused", top).cast("int"))).alias("language"),
        F.coalesce(1 / F.aggregate("fused", F.lit(0.0), lambda t, x: t + F.exp(x - top)),
                   F.lit(0.0)).alias("probability"))
    return judged.withColumn("accepted", F.col("language").isNotNull() & (F.col("probability") >= least))


def identify_document_languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, from its text, its declared language and its source."""
    return identify_languages(read_table(spark, source_dir, "documents"))

"""Exact top-k search by inner product: every query scores every vector, one term at a time.

Vectors are kept as postings per term. A query row adds its weight times the
postings of each of its non-zero terms to a dense array of scores, from which the
best are selected; the selections of all vector blocks are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patchframe.llm.tables import read_table

BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096


def usable(vector: str) -> Column:
    """True for vectors that are not null and hold finite numbers only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad


def _weights(rows: pa.Table, scale: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Ids, and per term the rows that hold a non-zero weight with those weights, floor(scale * x)."""
    vectors = rows.column("vector").combine_chunks()
    values = np.floor(np.asarray(vectors.flatten(), dtype=np.float64) * scale).astype(np.int64)
    sizes = np.asarray(vectors.value_lengths(), dtype=np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    term = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    row, term, values = row[values != 0], term[values != 0], values[values != 0]
    order = np.argsort(term, kind="stable")
    cuts = np.searchsorted(term[order], np.arange(sizes.max(initial=0) + 1))
    postings = [(row[order[a:b]], values[order[a:b]]) for a, b in zip(cuts, cuts[1:])]
    return np.asarray(rows.column("id"), dtype=np.int64), postings


def search_block(queries: pa.Table, vectors: pa.Table, k: int, scale: int) -> pa.Table:
    """The k best vectors of one block for each query of another: (query_id, vec_id, score)."""
    found = []
    if len(queries) and len(vectors):
        query_ids, query_terms = _weights(queries, scale)
        ids, postings = _weights(vectors, scale)
        by_query: list[list[tuple[int, int]]] = [[] for _ in query_ids]
        for term, (rows, weights) in enumerate(query_terms[:len(postings)]):
            for row, weight in zip(rows.tolist(), weights.tolist()):
                by_query[row].append((term, weight))
        for query, terms in zip(query_ids, by_query):
            scores = np.zeros(len(ids), np.int64)
            for term, weight in terms:
                at, weights = postings[term]
                if len(at) == len(ids):
                    scores += weight * weights
                else:
                    scores[at] += weight * weights
            others = np.flatnonzero(ids != query)
            scores = scores[others]
            if len(others) > k:
                least = np.partition(scores, len(scores) - k)[len(scores) - k]
                top = np.flatnonzero(scores >= least)
                others, scores = others[top], scores[top]
            order = np.lexsort((ids[others], -scores))[:k]
            found.append((np.full(len(order), query), ids[others[order]], scores[order]))
    columns = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def search_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding",
                 scale: int = 1024) -> DataFrame:
    """The k highest-scoring vectors of every query: query_id, rank (from 1), vec_id, score.

    Weights are floor(scale * x) and scores their 64-bit integer inner products; a
    vector shorter than another has zeros for the missing terms. Rows with the
    query's own id are no candidates, and ties go to the smaller id. Vectors that are
    null or hold nulls or non-finite numbers take no part. Queries meet vectors
    block by block, so memory depends on the block sizes only.
    """
    def rows(table: DataFrame) -> DataFrame:
        return table.filter(usable(vector)).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))

    vectors, queries = rows(vectors), rows(queries)
    vector_blocks = -(-max(1, vectors.count()) // BLOCK_VECTORS)
    query_blocks = -(-max(1, queries.count()) // BLOCK_QUERIES)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = queries.withColumns({"query_block": F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int"),
                                 "vector_block": every(vector_blocks)})
    there = vectors.withColumns({"vector_block": F.pmod(F.xxhash64("id"), F.lit(vector_blocks)).cast("int"),
                                 "query_block": every(query_blocks)})
    blocks = ["query_block", "vector_block"]
    found = asked.groupBy(*blocks).cogroup(there.groupBy(*blocks)).applyInArrow(
        lambda q, v: search_block(q, v, k, scale), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_embeddings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest of all embeddings for every hundredth one."""
    vectors = read_table(spark, source_dir, "embeddings")
    return search_top_k(vectors, vectors.filter("vec_id % 100 = 0"))

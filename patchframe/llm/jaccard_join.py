"""Exact n-gram Jaccard join in metric space.

Jaccard distance obeys the triangle inequality. A pivot document gathers the
region of all documents that could be close to it; inside the region, distances
to pivots tell which documents can have no further partner and need no comparison
of their own. The others become pivots in turn until none is left.

Linked documents share several of their smallest shingle hashes. Documents that
share too few with all others have no partner. A region holds the remaining ones
that share such a hash with its pivot, so every linked pair meets in some region.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patchframe.llm.components import connected_components
from patchframe.llm.tables import read_table, sized, stored
from patchframe.llm.text_arrays import mix, shingle_sets, text_blocks

PERCENT = 80
REGION_SETS = 4096


def _arrow_lists(values: np.ndarray, firsts: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(firsts, pa.int64()), pa.array(values, pa.int64())).cast(
        pa.list_(pa.int64()))


def common_hashes(n):
    """How many of their smallest shingle hashes linked sets share, if the smaller has n shingles."""
    return 1 + n // 20


def shingle_signatures(docs: DataFrame, percent: int = PERCENT, whole: bool = False) -> DataFrame:
    """Per row (key, text): n, its number of distinct shingles, ``same``, equal for equal sets, and ``smallest``.

    ``smallest`` holds as many of the smallest shingle hashes as a set can lack and
    still be linked, plus those it must then have in common; with ``whole`` it holds all.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                hashes, rows = shingle_sets(data, offsets)
                n = np.diff(rows)
                sums = np.zeros(len(hashes) + 1, np.uint64)
                np.cumsum(mix(hashes.view(np.uint64)), out=sums[1:])
                same = mix(sums[rows[1:]] - sums[rows[:-1]]).view(np.int64)
                if not whole:
                    row = np.repeat(np.arange(len(n)), n)
                    wanted = np.minimum(n, n - (percent * n + 99) // 100 + common_hashes(n))
                    hashes = hashes[np.arange(len(hashes)) - rows[row] < wanted[row]]
                    rows = np.concatenate(([0], np.cumsum(wanted)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(n)), pa.array(n, pa.int64()), pa.array(same),
                     _arrow_lists(hashes, rows)], ["key", "n", "same", "smallest"])

    schema = docs.select("key").schema.add("n", "long").add("same", "long")
    empty = docs.sparkSession.createDataFrame([], "smallest array<long>").schema
    return docs.select("key", "text").mapInArrow(sign, type(schema)([*schema, *empty]))


def link_region(ids: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For every set the smallest id of those it is linked with, directly or through others.

    Sets link when ``100 * shared >= percent * joint``. A pivot's distances are exact
    and come from the postings of its shingles. A set near the pivot is settled when
    even the closest set beyond the pivot's reach is too far for a link with it.
    """
    count, sizes = len(ids), np.array([len(s) for s in sets])
    shingle, postings = np.concatenate(sets), np.repeat(np.arange(count), sizes)
    order = np.argsort(shingle, kind="stable")
    group = np.concatenate(([0], np.cumsum(np.diff(shingle[order]) != 0)))
    begins = np.concatenate((np.flatnonzero(np.diff(group, prepend=-1)), [len(order)]))
    member = np.empty(len(order), np.int64)
    member[order] = group
    postings, firsts = postings[order], np.concatenate(([0], np.cumsum(sizes)))
    reach = 1 - percent / 100
    parent, settled = np.arange(count), np.zeros(count, bool)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for pivot in range(count):
        if settled[pivot]:
            continue
        groups = member[firsts[pivot]:firsts[pivot + 1]]
        lengths = begins[groups + 1] - begins[groups]
        at = np.arange(lengths.sum()) + np.repeat(begins[groups] - np.cumsum(lengths) + lengths, lengths)
        shared = np.bincount(postings[at], minlength=count)
        joint = sizes + sizes[pivot] - shared
        linked = 100 * shared >= percent * joint
        distance = 1 - shared / joint
        beyond = distance[~linked].min(initial=2.0)
        settled |= linked & (distance + reach + 1e-9 < beyond)
        settled[pivot] = True
        roots = {root(i) for i in np.flatnonzero(linked).tolist()}
        least = min(roots, key=lambda i: ids[i])
        for i in roots:
            parent[i] = least
    return ids[[root(i) for i in range(count)]]


def join_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT,
                         region_sets: int = REGION_SETS) -> DataFrame:
    """Group documents linked by similar five-word shingles: key, n_shingles, component_id.

    component_id is the smallest key that links lead to, the row's own included.
    Texts without words have no shingles and no links. Equal shingle sets are joined
    once. A region of more than ``region_sets`` sets is cut into parts, and every two
    parts meet in a task of their own, so no task grows with a group of copies.
    Rows with a null key have no links; their component is null.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    signed = stored(shingle_signatures(rows, percent), "shingle-signatures")
    classes = stored(signed.filter("n > 0").groupBy("same").agg(F.min("key").alias("key")).dropna(), "equal-sets")

    hashes = (signed.join(classes.select("key"), "key", "left_semi")
              .select("same", "n", F.explode("smallest").alias("hash")).repartition("hash"))
    pivots = hashes.groupBy("hash").agg(F.min("same").alias("pivot"), F.max("same").alias("last")).filter("pivot != last")
    shared = stored(hashes.join(pivots, "hash").groupBy("pivot", "same", "n").agg(F.count("*").alias("hashes")),
                    "shared-hashes")
    # the smaller of two linked sets has at least this many shingles
    smaller = F.ceil(F.col("n") * percent / 100)
    paired = (shared.groupBy("same", "n").agg(F.sum("hashes").alias("hashes"))
              .filter(F.col("hashes") >= 1 + F.floor(smaller / 20)).select("same"))
    # Linked sets have so many hashes in common that each can stay out of the regions it
    # has least to do with, as long as both together miss fewer hashes than they share.
    spare = F.floor(F.col("n") * percent / (20 * (100 + percent)))
    least_first = Window.partitionBy("same").orderBy("hashes", "pivot").rowsBetween(Window.unboundedPreceding, 0)
    members = stored(shared.join(paired, "same").withColumn("missed", F.sum("hashes").over(least_first))
                     .filter(F.col("missed") > spare).select("pivot", "same"), "region-members")

    sizes = members.groupBy("pivot").agg(F.count("*").alias("sets")).filter("sets > 1")
    parts = sizes.select("pivot", F.ceil(F.col("sets") / region_sets).cast("int").alias("parts"))
    blocks = max(1, members.count() // region_sets)
    part, other = F.pmod(F.xxhash64("same"), F.col("parts")), F.col("other")
    placed = members.join(parts, "pivot").withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))).select(
        "same", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("pivot"), F.lit(blocks)))
        .otherwise(F.xxhash64("pivot", F.least(part, other), F.greatest(part, other))).alias("block")).distinct()
    placed = stored(placed, "region-blocks")

    wanted = classes.join(placed, "same", "left_semi").select("key")
    texts = rows.join(sized(stored(wanted, "region-keys")), "key", "left_semi")
    sets = shingle_signatures(texts, percent, whole=True).select("same", "smallest")

    def link(block: pa.Table) -> pa.Table:
        ids = np.asarray(block.column("same"))
        found = block.column("smallest").combine_chunks()
        values, cuts = np.asarray(found.flatten()), np.cumsum(np.asarray(found.value_lengths()))
        least = link_region(ids, np.split(values, cuts[:-1]), percent)
        return pa.table({"a": ids[ids != least], "b": least[ids != least]})

    links = placed.join(stored(sets, "region-sets"), "same").groupBy("block").applyInArrow(link, "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "same")
    named = signed.select("key", "n", "same").join(groups, "same", "left").withColumn(
        "component", F.when(F.col("n") > 0, F.coalesce("component", "same")))
    named = stored(named, "grouped-documents")
    smallest = named.filter("n > 0").groupBy("component").agg(F.min("key").alias("smallest"))
    return named.join(smallest, "component", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("key").isNotNull(), F.coalesce("smallest", "key")).alias("component_id"))


def join_similar_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return join_near_duplicates(read_table(spark, source_dir, "documents"))

"""Removal of long byte strings that occur more than once in a corpus, with suffix arrays.

Every window of WINDOW bytes names an anchor, the substring of ANCHOR bytes in it
with the smallest hash, so equal windows have equal anchors. Neighbouring windows
share their anchor and form a run. Runs whose anchor occurs once hold no repeats,
and runs that are equal as a whole hold nothing else. Only what is left, the edges
of repeated passages, goes to suffix-array shards that are chosen by anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.llm.tables import read_table, row_id, sized, stored
from patchframe.llm.text_arrays import mix, powers, prefix_hashes, text_blocks

WINDOW = 400
ANCHOR = 200
SHARD_RUNS = 3000
# Finding window runs takes up to 80 bytes of memory for every byte of a block.
CUT_BYTES = 512 << 10


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, in two passes whatever the width."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def window_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with a common anchor: row, first and last window in the row, anchor hash, content hash."""
    if len(data) < WINDOW:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.int64))
    sums, inverse = prefix_hashes(data), powers(len(data))[1]
    anchors = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[:len(data) - ANCHOR + 1])
    # the high half compares by content, the low half picks the leftmost of equal ones
    ranked = (anchors & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(anchors), dtype=np.uint64)
    at = (sliding_minimum(ranked, WINDOW - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(at) + 1, np.int64)
    sizes = np.diff(offsets)
    full = sizes >= WINDOW
    np.add.at(inside, offsets[:-1][full], 1)
    np.add.at(inside, offsets[1:][full] - WINDOW + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    change = np.concatenate(([True], (at[1:] != at[:-1]) | (inside[1:] != inside[:-1])))
    change[offsets[:-1][full]] = True
    first = np.flatnonzero(change)
    last = np.concatenate((first[1:], [len(at)])) - 1
    first, last = first[inside[first]], last[inside[first]]
    content = mix((sums[last + WINDOW] - sums[first]) * inverse[first]) ^ (last - first).astype(np.uint64)
    row = np.searchsorted(offsets, first, "right") - 1
    return (row, first - offsets[row], last - offsets[row], anchors[at[first]].view(np.int64), content.view(np.int64))


def cut_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The window runs of every text (id, text), a small block of texts at a time."""
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column(1), CUT_BYTES):
            row, *numbers = window_runs(data, offsets)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + first)), *map(pa.array, numbers)],
                                             ["id", "first", "last", "anchor", "content"])


def equal_windows(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """True for each start whose window equals that of another start.

    Larsson-Sadakane refinement: suffixes are ordered by their first 8 bytes, then by
    twice as many in each round, from the ranks of the round before. Two overlapping
    ranks of 256 bytes order whole windows; neighbours of equal rank have a common
    prefix of a window or more.
    """
    padded = np.concatenate((data, np.zeros(2 * WINDOW, np.uint8)))
    keys = np.zeros(len(data), np.uint64)
    for i in range(8):
        keys = (keys << np.uint64(8)) | padded[i:i + len(data)]
    length = 8
    while True:
        order = np.argsort(keys)
        ordered = keys[order]
        ranks = np.zeros(len(data) + WINDOW, np.uint64)
        ranks[order] = np.concatenate(([1], 1 + np.cumsum(ordered[1:] != ordered[:-1])))
        if 2 * length > WINDOW:
            break
        keys = (ranks[:len(data)] << np.uint64(32)) | ranks[length:length + len(data)]
        length *= 2
    keys = (ranks[starts] << np.uint64(32)) | ranks[starts + WINDOW - length]
    order = np.argsort(keys)
    same = np.concatenate(([False], keys[order][1:] == keys[order][:-1], [False]))
    repeated = np.empty(len(starts), bool)
    repeated[order] = same[1:] | same[:-1]
    return repeated


def search_shard(runs: pa.Table) -> pa.Table:
    """Repeated windows of the runs (id, first, copies, content) of one shard: id, first, last."""
    _, data, offsets = next(text_blocks(runs.column("content").combine_chunks(), 1 << 62))
    number = np.diff(offsets) - WINDOW + 1
    run = np.repeat(np.arange(len(number)), number)
    within = np.arange(len(run)) - np.repeat(np.cumsum(number) - number, number)
    # runs with copies are known to repeat and only serve as partners
    open_runs = np.asarray(runs.column("copies"))[run] == 1
    repeated = equal_windows(data, offsets[run] + within) & open_runs
    edge = np.flatnonzero(repeated)
    begin = edge[np.concatenate(([True], (np.diff(edge) > 1) | (np.diff(run[edge]) > 0)))] if len(edge) else edge
    end = edge[np.concatenate(((np.diff(edge) > 1) | (np.diff(run[edge]) > 0), [True]))] if len(edge) else edge
    base = np.asarray(runs.column("first"))[run[begin]]
    ids = runs.column("id").take(pa.array(run[begin])).cast(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
    return pa.table({"id": ids, "first": base + within[begin],
                     "last": base + within[end]})


def remove_repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          shard_runs: int = SHARD_RUNS) -> DataFrame:
    """Remove every byte covered by a 400-byte string that also starts anywhere else.

    Returns key, n_bytes, kept (the remaining bytes, joined) and removed, the maximal
    removed runs as (first byte, end). Strings are judged on the input and never cross
    texts. Null texts are empty; repeated rows are copies of each other.
    """
    rows = docs.select(F.col(key).alias("key"), row_id(key, text).alias("id"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))

    cuts = "id struct<a:long,b:long>, first long, last long, anchor long, content long"
    runs = stored(rows.select("id", "text").mapInArrow(cut_windows, cuts), "window-runs")
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("places"),
                                         (F.min("content") != F.max("content")).alias("mixed")).filter("places > 1")
    shared = stored(runs.join(anchors.select("anchor", "mixed"), "anchor"), "repeated-anchors")

    one = F.min(F.struct("id", "first", "last"))
    kinds = stored(shared.filter("mixed").groupBy("anchor", "content").agg(F.count("*").alias("copies"), one.alias("one"))
                   .select("anchor", "content", "copies", "one.*"), "run-kinds")
    copied = kinds.filter("copies > 1").select("anchor", "content")
    certain = shared.filter("not mixed").select("id", "first", "last").unionByName(
        shared.filter("mixed").join(copied, ["anchor", "content"], "left_semi").select("id", "first", "last"))

    parts = kinds.groupBy("anchor").agg(F.ceil(F.count("*") / shard_runs).cast("int").alias("parts"))
    shards = max(1, kinds.count() // shard_runs)
    content = F.expr(f"substring(text, int(first + 1), int(last - first + {WINDOW}))")
    edges = rows.select("id", "text").join(sized(kinds), "id").select(
        "id", "first", "copies", "anchor", F.col("content").alias("kind"), content.alias("content"))
    placed = edges.join(parts, "anchor").withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    part, other = F.pmod(F.xxhash64("kind"), F.col("parts")), F.col("other")
    placed = placed.select("id", "first", "copies", "content", F.when(
        F.col("parts") == 1, F.pmod(F.xxhash64("anchor"), F.lit(shards))).otherwise(
        F.xxhash64("anchor", F.least(part, other), F.greatest(part, other))).alias("shard"))
    found = placed.groupBy("shard").applyInArrow(search_shard, "id struct<a:long,b:long>, first long, last long")

    covered = stored(certain.unionByName(found).groupBy("id").agg(
        F.array_sort(F.collect_set(F.struct("first", (F.col("last") + WINDOW).alias("end")))).alias("covered")), "covered")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for value, spans in zip(batch.column(1), batch.column(2)):
                content, merged = value.as_py(), []
                for span in spans.as_py() or ():
                    if merged and span["first"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], span["end"])
                    else:
                        merged.append([span["first"], span["end"]])
                bounds = [0, *(place for span in merged for place in span), len(content)]
                kept.append(b"".join(content[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
                removed.append([{"first": a, "end": b} for a, b in merged])
            sizes = pc.binary_length(batch.column(1)).cast(pa.int64())
            span = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(kept, pa.binary()), pa.array(removed, span)],
                                             ["key", "n_bytes", "kept", "removed"])

    schema = f"key {docs.schema[key].dataType.simpleString()}, n_bytes long, kept binary, " \
             "removed array<struct<first:long,end:long>>"
    return (rows.join(covered, "id", "left").select("key", "text", "covered").mapInArrow(keep, schema)
            .withColumnRenamed("key", key))


def remove_repeated_document_spans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of every document without its repeated 400-byte strings, as counts and a hash."""
    cleaned = remove_repeated_spans(read_table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                          F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

"""Benchmark decontamination: find test items in a corpus, also slightly changed ones.

Every window of a document that is as long as an item gets a SimHash of its
shingles. Fingerprints are cut into one block more than the search radius, so two
within the radius agree on a whole block and meet in that block's index. The
exact weighted similarity of their shingles then decides.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.llm.tables import read_table
from patchframe.llm.text_arrays import shingles, text_blocks, words

SIMILARITY = 0.8
RADIUS = 19
GROUP_CHARACTERS = 32 << 20
_SIEVE_BITS = 22


def fingerprints(votes: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """64-bit SimHashes from the number of set bits per position (rows of 64) and of shingles."""
    majority = (2 * votes > np.reshape(sizes, (-1, 1))).astype(np.uint8)
    return np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()


def shingle_bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Jaccard similarity of shingle multisets: shared weight over joint weight."""
    shared = sum((a & b).values())
    return shared / (a.total() + b.total() - shared)


class ItemIndex:
    """Benchmark items by window length and fingerprint block."""

    def __init__(self, texts: list[str], radius: int = RADIUS, similarity: float = SIMILARITY):
        self.radius, self.similarity = radius, similarity
        cuts = np.linspace(0, 64, radius + 2).astype(int)
        self.blocks = [(int(a), (1 << int(b - a)) - 1) for a, b in zip(cuts, cuts[1:])]
        self.counts: list[Counter] = []
        self.prints: list[int] = []
        self.tables: dict[int, dict[tuple[int, int], list[int]]] = defaultdict(lambda: defaultdict(list))
        known = [np.zeros(0, np.uint64)]
        for number, (_, data, offsets) in enumerate(text_blocks(pa.array(texts, pa.string()), 0)):
            hashes, _ = shingles(*words(data, offsets))
            self.counts.append(Counter(hashes.tolist()))
            self.prints.append(0)
            if len(hashes):
                known.append(hashes)
                self.prints[-1] = int(fingerprints(shingle_bits(hashes).sum(axis=0, dtype=np.int64)[None], len(hashes))[0])
                for block, value in enumerate(self.split(self.prints[-1])):
                    self.tables[len(hashes)][block, value].append(number)
        self.known = np.unique(np.concatenate(known))
        self.sieve = np.zeros(1 << _SIEVE_BITS, bool)
        self.sieve[self.known >> np.uint64(64 - _SIEVE_BITS)] = True

    def split(self, fingerprint: int) -> list[int]:
        return [(fingerprint >> shift) & mask for shift, mask in self.blocks]

    def shared(self, hashes: np.ndarray) -> np.ndarray:
        """True for shingles that occur in any item."""
        found = self.sieve[hashes >> np.uint64(64 - _SIEVE_BITS)]
        at = np.flatnonzero(found)
        if len(at):
            place = np.minimum(np.searchsorted(self.known, hashes[at]), len(self.known) - 1)
            found[at] = self.known[place] == hashes[at]
        return found

    def matches(self, hashes: np.ndarray, shared: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """Best (similarity, first shingle, shingles) of every item that a text holds.

        A window can only reach the similarity if that share of its shingles occurs in
        items, so all others are left out without a loss.
        """
        best: dict[int, tuple[float, int, int]] = {}
        hits = np.concatenate(([0], np.cumsum(shared)))
        votes = None
        for length, table in self.tables.items():
            size = min(length, len(hashes))
            if hits[-1] < self.similarity * length:
                continue
            starts = np.flatnonzero(hits[size:] - hits[:len(hits) - size] >= self.similarity * length)
            if not len(starts):
                continue
            if votes is None:
                votes = np.zeros((len(hashes) + 1, 64), np.int32)
                np.cumsum(shingle_bits(hashes), axis=0, out=votes[1:])
            prints = fingerprints(votes[starts + size] - votes[starts], size)
            for start, fingerprint in zip(starts.tolist(), prints.tolist()):
                near = {i for entry in enumerate(self.split(fingerprint)) for i in table.get(entry, ())}
                near = [i for i in near if (self.prints[i] ^ fingerprint).bit_count() <= self.radius]
                if near:
                    window = Counter(hashes[start:start + size].tolist())
                    for item in near:
                        similarity = weighted_similarity(window, self.counts[item])
                        if similarity >= self.similarity and similarity > best.get(item, (0,))[0]:
                            best[item] = similarity, start, size
        return best


def _item_groups(items: DataFrame, item_key: str, item_text: str) -> Iterator[tuple[list, list[str]]]:
    """Items in groups of bounded size, read from the cluster one partition at a time."""
    ids, texts, size = [], [], 0
    for row in items.select(item_key, item_text).dropna().toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= GROUP_CHARACTERS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def find_benchmark_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                         item_key: str = "item_id", item_text: str = "text", similarity: float = SIMILARITY,
                         radius: int = RADIUS) -> DataFrame:
    """Every item that a document holds: key, item, similarity, first_word, words (of the best window).

    Documents without any item have no row, nor have null or empty texts. Items are
    sent to the tasks in groups of GROUP_CHARACTERS at most; a larger benchmark takes
    one pass over the documents for each group. An item of fewer than five words is
    one shingle and matches only documents that consist of the same words.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = rows.select("key").schema.add("place", "long")
    schema = schema.add("similarity", "double").add("first_word", "long").add("words", "long")
    result = None
    for ids, texts in _item_groups(items, item_key, item_text):
        shared_texts = docs.sparkSession.sparkContext.broadcast(texts)

        def search(batches: Iterator[pa.RecordBatch], texts=shared_texts) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(texts.value, radius, similarity)
            for batch in batches:
                found = []
                for first, data, offsets in text_blocks(batch.column(1)):
                    hashes, firsts = shingles(*words(data, offsets))
                    shared = index.shared(hashes)
                    hit_rows = np.unique(np.searchsorted(firsts, np.flatnonzero(shared), "right") - 1)
                    for row in hit_rows.tolist():
                        part = slice(firsts[row], firsts[row + 1])
                        for item, (similar, start, size) in index.matches(hashes[part], shared[part]).items():
                            found.append((first + row, item, similar, start, size + 4))
                row, place, similar, start, size = zip(*found) if found else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array(place, pa.int64()),
                     pa.array(similar, pa.float64()), pa.array(start, pa.int64()), pa.array(size, pa.int64())],
                    ["key", "place", "similarity", "first_word", "words"])

        names = docs.sparkSession.createDataFrame(
            list(enumerate(ids)), f"place long, item {items.schema[item_key].dataType.simpleString()}")
        part = rows.mapInArrow(search, schema).join(names, "place")
        result = part if result is None else result.unionByName(part)
    if result is None:
        result = rows.limit(0).select("key", F.lit(None).cast(items.schema[item_key].dataType).alias("item"),
                                      F.lit(0.0).alias("similarity"), F.lit(0).cast("long").alias("first_word"),
                                      F.lit(0).cast("long").alias("words"))
    return result.select(F.col("key").alias(key), F.col("item").alias(item_key), "similarity", "first_word", "words")


def find_contaminated_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_benchmark_items(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))

"""Frequent phrases and how strongly their words belong together, by dynamic itemset counting.

The corpus is stored in a few shards that are scanned in a cycle. Phrases of all
lengths are counted in the same scans: a longer phrase joins in as soon as both phrases
it consists of, without its last and without its first word, have reached the threshold,
and stays until it has seen every shard once. So long phrases need no pass of their own,
and hardly any phrase is counted that cannot be frequent. The threshold is one shard's
share of the least frequency: a frequent phrase reaches it in some shard of its cycle.

Which phrases have reached it is kept in a table of fixed size, addressed by phrase
hashes. Two phrases that share places there only mean that more phrases are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patchframe.llm.tables import read_table, stored
from patchframe.llm.text_arrays import mix, text_blocks
from patchframe.llm.word_arrays import lower, word_bounds, word_hashes

LEAST_COUNT = 100
LONGEST = 5
SHARDS = 4
PHRASES_PER_LANGUAGE = 2000
# Places of the table of frequent phrases, one byte each.
PLACE_BITS = 24
# Stored words that one task counts at a time.
BLOCK_BYTES = 16 << 20
# Shares of the texts in which the words of frequent phrases are looked up, one after the other, before all texts are.
LOOKUP_SHARES = (64, 4)
COUNTS = "key long, length int, n long"

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64((1 << PLACE_BITS) - 1)
_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(10, 14)]] = True
_BLANK = _BREAK.copy()
_BLANK[[9, 32]] = True


def piece_words(data: np.ndarray, offsets: np.ndarray, salts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Word hashes of every row with a 0 before each piece, each row's first place, the words' places, starts and ends.

    Pieces end at punctuation marks and line ends. ``salts`` keeps the words of different languages apart.
    """
    starts, ends, rows = word_bounds(data, offsets, _BLANK)
    piece = np.cumsum(_BREAK[data])[starts]
    opens = np.ones(len(starts), bool)
    opens[1:] = piece[1:] != piece[:-1]
    opens[rows[:-1][rows[:-1] < rows[1:]]] = True
    places = np.arange(len(starts)) + np.cumsum(opens)
    words = np.zeros(len(starts) + int(opens.sum()), np.uint64)
    words[places] = np.maximum(mix(word_hashes(data, starts, ends) ^ np.repeat(salts, np.diff(rows))), np.uint64(1))
    firsts = np.append(places - opens, len(words))[rows]
    return words, firsts, places, starts, ends


def reached_since(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The scan from which on each phrase counts as frequent, 0 if it does not."""
    since = table[(keys & _LOW).view(np.int64)]
    hit = np.flatnonzero(since)
    other = table[((keys[hit] >> np.uint64(PLACE_BITS)) & _LOW).view(np.int64)]
    since[hit] = np.where(other > 0, np.maximum(since[hit], other), 0)
    return since


def walk_phrases(words: np.ndarray, table: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For every length: the places of phrases whose two parts are frequent, their keys, and since when both are."""
    at = np.flatnonzero(words)
    keys, since = words[at], np.ones(len(at), np.uint8)
    for length in range(1, LONGEST + 1):
        yield length, at, keys, since
        if length == LONGEST:
            return
        frequent = np.zeros(len(words) + 1, np.uint8)
        frequent[at] = reached_since(table, keys)
        both = (frequent[at] > 0) & (frequent[at + 1] > 0)
        # Places shared with other phrases can be older than a part itself: a phrase is seen only once its parts are.
        seen = np.zeros(len(words) + 1, np.uint8)
        seen[at] = since
        at, keys = at[both], keys[both]
        since = np.maximum.reduce([frequent[at], frequent[at + 1], seen[at], seen[at + 1]])
        keys = np.maximum(mix(keys * _STEP + words[at + length]), np.uint64(1))


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        salts = batch.column(1).to_numpy().astype(np.uint64)
        for first, data, offsets in text_blocks(batch.column(2)):
            rows = len(offsets) - 1
            words, firsts, places, _, _ = piece_words(lower(data), offsets, salts[first:first + rows])
            counts = np.diff(np.searchsorted(places, firsts))
            # Drawn, so that texts which recur at a fixed distance do not share one shard.
            shards = np.random.default_rng(len(data)).integers(0, SHARDS, rows, np.int32)
            content = pa.Array.from_buffers(pa.binary(), rows, [
                None, pa.py_buffer((firsts * 8).astype(np.int32)), pa.py_buffer(words)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, rows), pa.array(shards),
                 pa.array(counts), content], ["lang", "shard", "n", "words"])


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The stored words of many rows together, however few rows a batch has."""
    block, size = [], 0
    for batch in batches:
        for words in batch.column(0):
            block.append(words.as_buffer())
            size += len(block[-1])
            if size >= BLOCK_BYTES:
                yield np.frombuffer(b"".join(block), np.uint64)
                block, size = [], 0
    if block:
        yield np.frombuffer(b"".join(block), np.uint64)


def _count(table, scan: int):
    """Count the phrases that are in their first cycle in scan number ``scan`` (from 1)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _word_blocks(batches):
            for length, _, keys, since in walk_phrases(words, table.value):
                found, counts = np.unique(keys[since > scan - SHARDS], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(np.full(len(found), length, np.int32)), pa.array(counts)],
                    ["key", "length", "n"])
    return run


def _places(frequent: DataFrame) -> np.ndarray:
    """One flag per place of the table: whether a phrase of ``frequent`` (key) has it. At most 2 MB are collected."""
    both = F.array(*(part.bitwiseAND(int(_LOW)) + 1 for part in (F.col("key"), F.shiftrightunsigned("key", PLACE_BITS))))
    rows = (frequent.select(F.explode(both).alias("place"))
            .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    flags = np.zeros(1 << PLACE_BITS, bool)
    for row in rows:
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little").astype(bool)
        flags[(row["bucket"] - 1) * len(bits):row["bucket"] * len(bits)] = bits
    return flags


def _known(table):
    """Keep only rows whose key has reached the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy().view(np.uint64)
            yield batch.filter(pa.array(reached_since(table.value, keys) > 0))
    return run


def count_phrases(words: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Phrases (key, length, a) that occur at least ``least`` times in stored rows (shard, words)."""
    context, table, scans = words.sparkSession.sparkContext, np.zeros(1 << PLACE_BITS, np.uint8), []
    enough = F.col("n") >= -(-least // SHARDS)
    latest = 1  # the scan from which on the most recently activated phrases are counted
    while latest > len(scans) + 1 - SHARDS:
        scan = len(scans) + 1
        shared = context.broadcast(table)
        counted = words.filter(F.col("shard") == scan % SHARDS).select("words").mapInArrow(
            _count(shared, scan), COUNTS)
        # A task names a phrase about once, so rows are only added up after they have met.
        scans.append(stored(counted.repartition("key").groupBy("key", "length").agg(F.sum("n").alias("n")), "phrase-counts"))
        shared.destroy()
        new = _places(scans[-1].filter(enough & (F.col("length") < LONGEST))) & (table == 0)
        if new.any():
            latest, table = scan + 1, np.where(new, scan + 1, table).astype(np.uint8)
    rows = reduce(DataFrame.unionByName, scans)
    possible = context.broadcast(_places(rows.filter(enough)).astype(np.uint8))
    return (rows.mapInArrow(_known(possible), COUNTS).groupBy("key", "length").agg(F.sum("n").alias("a"))
            .filter(F.col("a") >= least))


def _spell(table, wanted):
    """Every phrase of the table ``wanted`` once per task, with its words; ``table`` has all frequent phrases."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            salts = batch.column(1).to_numpy().astype(np.uint64)
            for first, data, offsets in text_blocks(batch.column(2)):
                rows, data = len(offsets) - 1, lower(data)
                words, firsts, places, starts, ends = piece_words(data, offsets, salts[first:first + rows])
                content = data.tobytes()
                for length, at, keys, _ in walk_phrases(words, table.value):
                    hit = reached_since(wanted.value, keys) > 0
                    found, sample = np.unique(keys[hit], return_index=True)
                    new = np.isin(found, seen, assume_unique=True, invert=True)
                    found, at, seen = found[new], at[hit][sample[new]], np.union1d(seen, found)
                    row, word = np.searchsorted(firsts, at, "right") - 1, np.searchsorted(places, at)
                    phrases = [b" ".join(content[a:b] for a, b in zip(starts[w:w + length], ends[w:w + length]))
                               for w in word.tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.view(np.int64)), batch.column(0).take(pa.array(row + first)),
                         pa.array(phrases, pa.binary()).cast(pa.string())], ["key", "lang", "phrase"])
    return run


def spell_phrases(frequent: DataFrame, texts: DataFrame, shares: tuple[int, ...] = LOOKUP_SHARES) -> DataFrame:
    """The stored phrases ``frequent`` (key, length, a) with their language and words, from texts (lang, salt, text).

    Nearly every phrase turns up in a small share of the texts, and then no other task
    has to name it again. Those still missing are looked up in a larger share and at
    last in all texts.
    """
    context = texts.sparkSession.sparkContext
    table, missing, found = context.broadcast(_places(frequent).astype(np.uint8)), frequent, []
    for share in (*shares, 1):
        wanted = context.broadcast(_places(missing).astype(np.uint8))
        some = texts.filter(F.rand(share) < 1 / share) if share > 1 else texts
        spelled = some.select("lang", "salt", "text").mapInArrow(_spell(table, wanted), "key long, lang string, phrase string")
        spelled = spelled.groupBy("key").agg(F.min(F.struct("lang", "phrase")).alias("p"))
        found.append(stored(missing.join(spelled, "key").select("key", "p.lang", "p.phrase", "length", "a"), "spelled-phrases"))
        missing = missing.join(found[-1], "key", "left_anti")
        if missing.isEmpty():
            break
    return reduce(DataFrame.unionByName, found).drop("key")


def find_phrases(docs: DataFrame, lang: str = "lang", text: str = "text", least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to five words with at least ``least`` occurrences, and the number of words per language.

    Returns stored tables (lang, phrase, length, a) and (lang, n). A-Z count as lower
    case; phrases do not cross punctuation marks or line ends. Rows without a language
    count as ``und``; null and empty texts have no words; repeated rows count each time;
    an empty table gives empty results. Phrases are told apart by 64-bit hashes.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    texts = texts.select("lang", F.xxhash64("lang").alias("salt"), "text")
    words = stored(texts.mapInArrow(_tokenize, "lang string, shard int, n long, words binary"), "phrase-words", "shard")
    frequent = stored(count_phrases(words, least), "frequent-phrases")
    return spell_phrases(frequent, texts), stored(words.groupBy("lang").agg(F.sum("n").alias("n")), "language-words")


def score_collocations(phrases: DataFrame, sizes: DataFrame) -> DataFrame:
    """How much more often a phrase occurs than its parts would by chance: lang, phrase, a, l, r, n, score.

    A phrase of two or more words is cut after each word into parts that occur l and r
    times; the cut with the lowest score, 1000 a n / (l r) rounded down, counts, and of
    equal ones the first. Phrases that occur only inside a longer frequent one are left out.
    """
    longer = phrases.filter("length > 1").withColumn("words", F.split("phrase", " "))
    inner = longer.filter("length > 2").select("lang", "a", F.explode(F.expr(
        "array(array_join(slice(words, 1, length - 1), ' '), array_join(slice(words, 2, length - 1), ' '))")).alias("phrase"))
    own = longer.join(inner, ["lang", "phrase", "a"], "left_anti")
    cuts = own.select("lang", "phrase", "a", F.explode(F.expr(
        """transform(sequence(1, length - 1), k -> struct(k, array_join(slice(words, 1, k), ' ') as head,
           array_join(slice(words, k + 1, length), ' ') as tail))""")).alias("cut")).select("lang", "phrase", "a", "cut.*")
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r"))
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(sizes, "lang").withColumn("score", F.expr(
        "(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"))
    return scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def rank_phrases(scored: DataFrame, most: int = PHRASES_PER_LANGUAGE, parts: int = 64) -> DataFrame:
    """The first ``most`` phrases of each language by score, then frequency, then UTF-8 order, with their rank.

    Each language is first reduced in ``parts`` parts, so no task sorts all of its phrases.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salted = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(parts)))
    best = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    best = best.filter(F.col("rank") <= most).drop("part")
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= most)


def rank_document_phrases_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest collocations of every language in all documents."""
    ranked = rank_phrases(score_collocations(*find_phrases(read_table(spark, source_dir, "documents"))))
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")

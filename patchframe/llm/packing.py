"""Packing tokenized documents into fixed-length training sequences with a grouping genetic algorithm.

Pieces are dealt into shards of bounded size. Several islands evolve packings of
the same shard, each from other random choices, and hand their best packing on to
the next island between epochs. Crossover works on whole sequences: it injects
well-filled ones of one parent into the other, drops those that would repeat a
piece, and fits the displaced pieces where they leave the least room.
"""

from __future__ import annotations

import base64
import os
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.llm.tables import read_table, sized, stored

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
# Bytes of a token id while pieces are stored and moved: enough for vocabularies of up to 65,536 tokens.
TOKEN_BYTES = 2
SHARD_PIECES = 8192
ISLANDS = 2
EPOCHS = 2
CROSSOVERS = 6

# Split pattern of the byte-level vocabulary.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
_LONG_BLANK = re.compile(r"\s{5000}")


class Encoder:
    """Token ids of the byte-level vocabulary ``byte_bpe_50k`` in a folder of tokenizer files.

    The rank file gives the same ids as the JSON file, several times faster. Only texts
    with very long runs of white space, which its pattern cannot split, use the latter.
    """

    def __init__(self, folder: str):
        import tiktoken
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.folder, self.slow = folder, None
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                                      special_tokens=SPECIAL_TOKENS)

    def ids(self, text: str) -> np.ndarray:
        if len(text) > 5000 and _LONG_BLANK.search(text):
            if self.slow is None:
                from tokenizers import Tokenizer
                self.slow = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, allowed_special="all")


def cut_pieces(docs: DataFrame, tokenizer_dir: str, key: str = "doc_id", text: str = "text",
               capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN, token_bytes: int = TOKEN_BYTES) -> DataFrame:
    """Tokenize every row, add the end token and cut what is longer than a sequence.

    Returns key, piece, start, length and ids (little-endian token ids of ``token_bytes``
    bytes each). All pieces but the first are full. Null texts are empty and consist of
    the end token.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_dir)
        for batch in batches:
            rows, tokens = [], []
            for i, content in enumerate(batch.column(1)):
                ids = np.append(encoder.ids(content.as_py() or ""), end_token).astype(f"<u{token_bytes}")
                first = len(ids) % capacity or capacity
                for n, start in enumerate([0, *range(first, len(ids), capacity)]):
                    part = ids[start:start + capacity] if n else ids[:first]
                    rows.append((i, n, start, len(part)))
                    tokens.append(part.tobytes())
            row, *numbers = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(numbers[0].astype(np.int32)), *map(pa.array, numbers[1:]),
                 pa.array(tokens, pa.binary())],
                [key, "piece", "start", "length", "ids"])

    schema = docs.select(key).schema.add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")
    return docs.select(key, text).mapInArrow(encode, schema)


def best_fit(sequences: list[list[int]], items: list[int], lengths: list[int], capacity: int) -> list[list[int]]:
    """Put items, longest first, each where it leaves the least room; ``sequences`` grows in place."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some sequence has room for exactly r more tokens
    for number, sequence in enumerate(sequences):
        room = capacity - sum(lengths[i] for i in sequence)
        by_room[room].append(number)
        rooms |= 1 << room
    for item in sorted(items, key=lambda i: -lengths[i]):
        size = lengths[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, number = capacity, len(sequences)
            sequences.append([])
        sequences[number].append(item)
        by_room[room - size].append(number)
        rooms |= 1 << (room - size)
    return sequences


def fitness(sequences: list[list[int]], lengths: list[int]) -> tuple[int, int]:
    """Fewer sequences are better; among equals, those whose room is gathered in few of them."""
    return -len(sequences), sum(sum(lengths[i] for i in s) ** 2 for s in sequences)


def crossover(giver: list[list[int]], taker: list[list[int]], lengths: list[int], capacity: int,
              chance: random.Random) -> list[list[int]]:
    injected = [s for s in giver if capacity - sum(lengths[i] for i in s) <= capacity // 256 and chance.random() < 0.5]
    present = {i for s in injected for i in s}
    kept, displaced = [], []
    for sequence in taker:
        room = capacity - sum(lengths[i] for i in sequence)
        if present.isdisjoint(sequence) and chance.random() > room / capacity:
            kept.append(list(sequence))
        else:
            displaced += [i for i in sequence if i not in present]
    return best_fit([list(s) for s in injected] + kept, displaced, lengths, capacity)


def evolve(lengths: list[int], starts: list[list[list[int]]], capacity: int, seed: int,
           crossovers: int = CROSSOVERS) -> list[list[int]]:
    """Best packing found from the given ones; stops as soon as no packing can have fewer sequences."""
    chance, fewest = random.Random(seed), -(-sum(lengths) // capacity)
    people = [*starts, best_fit([], list(range(len(lengths))), lengths, capacity)]
    ranked = sorted(((fitness(p, lengths), n, p) for n, p in enumerate(people)), reverse=True)
    if len(ranked[0][2]) > fewest:
        some = chance.sample(range(len(lengths)), len(lengths) // 3)
        mixed = best_fit([[i] for i in some[:fewest // 3]],
                         list(set(range(len(lengths))) - set(some[:fewest // 3])), lengths, capacity)
        ranked.append((fitness(mixed, lengths), len(ranked), mixed))
    for step in range(crossovers):
        if len(ranked[0][2]) <= fewest:
            break
        giver, taker = chance.sample(ranked, 2)
        child = crossover(giver[2], taker[2], lengths, capacity, chance)
        ranked = sorted([*ranked, (fitness(child, lengths), len(people) + 1 + step, child)], reverse=True)[:4]
    return ranked[0][2]


def _evolve_islands(shards: DataFrame, capacity: int, epoch: int) -> DataFrame:
    """One epoch on every island: rows (shard, island, lengths, migrant) give (shard, island, owner, quality)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                starts = []
                if row["migrant"]:
                    groups: dict[int, list[int]] = {}
                    for item, owner in enumerate(row["migrant"]):
                        groups.setdefault(owner, []).append(item)
                    starts.append(list(groups.values()))
                seed = row["shard"] * 1009 + row["island"] * 31 + epoch
                packing = evolve(row["lengths"], starts, capacity, seed)
                owner = np.empty(len(row["lengths"]), np.int32)
                for number, sequence in enumerate(packing):
                    owner[sequence] = number
                count, squares = fitness(packing, row["lengths"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]], pa.int64()), pa.array([row["island"]], pa.int32()),
                     pa.array([owner], pa.list_(pa.int32())), pa.array([[count, squares]], pa.list_(pa.int64()))],
                    ["shard", "island", "owner", "quality"])

    return shards.select("shard", "island", "lengths", "migrant").mapInArrow(
        run, "shard long, island int, owner array<int>, quality array<long>")


def _widen(token_bytes: int):
    """Arrow function that turns the token ids of every sequence into 32-bit numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(i.as_buffer(), f"<u{token_bytes}").astype("<u4").tobytes() for i in batch.column("ids")]
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.array(ids, pa.binary()))
    return run


def pack_pieces(pieces: DataFrame, key: str = "doc_id", capacity: int = SEQUENCE_TOKENS,
                shard_pieces: int = SHARD_PIECES, islands: int = ISLANDS, epochs: int = EPOCHS,
                token_bytes: int = TOKEN_BYTES) -> DataFrame:
    """Pack pieces (key, piece, start, length, ids) into sequences of at most ``capacity`` tokens.

    Returns one row per sequence: sequence_id, ids, its little-endian 32-bit token ids,
    and parts, the pieces in it (key, piece, start, length) with their offset, gapless
    from 0. Packings are searched on lengths alone, in shards of about ``shard_pieces``
    pieces however many there are in all, so memory stays bounded. An empty table gives
    no rows.
    """
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()).withColumn("hash", F.xxhash64("ids")),
                    "token-pieces")
    count = pieces.count()
    shards = max(1, round(count / shard_pieces))
    tasks = max(1, shards * islands // 8)
    item = F.struct("length", key, "piece", "start", "hash", "row")
    grouped = (pieces.groupBy(F.pmod(F.xxhash64(key, "piece", "hash"), F.lit(shards)).alias("shard"))
               .agg(F.array_sort(F.collect_list(item)).alias("items")))
    grouped = stored(grouped, "packing-shards")
    lengths = grouped.select("shard", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                             F.col("items.length").alias("lengths"))
    migrants = None
    for epoch in range(epochs):
        if migrants is None:
            settled = lengths.withColumn("migrant", F.lit(None).cast("array<int>"))
        else:
            elites = migrants.select("shard", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"),
                                     F.col("owner").alias("migrant"))
            settled = lengths.join(elites, ["shard", "island"])
        migrants = stored(_evolve_islands(settled.repartition(tasks, "shard", "island"), capacity, epoch),
                          f"packing-epoch-{epoch}")
    best = migrants.groupBy("shard").agg(F.max_by("owner", F.struct("quality", "island")).alias("owner"))
    placed = grouped.join(best, "shard").select(
        "shard", F.explode(F.arrays_zip("items", "owner")).alias("p")).select("p.items.*", (
            F.col("shard") * F.lit(1 << 32) + F.col("p.owner")).alias("sequence_id"))
    before = "coalesce(sum(length) over (partition by sequence_id order by length desc, {0}, piece, start, hash, row " \
             "rows between unbounded preceding and 1 preceding), 0)".format(f"`{key}`")
    places = stored(placed.select("row", "sequence_id", F.expr(before).alias("offset")), "packing-places")
    part = F.struct("offset", key, "piece", "start", "length", "ids")
    filled = (pieces.join(sized(places), "row").groupBy("sequence_id")
              .agg(F.array_sort(F.collect_list(part)).alias("parts")))
    sequences = filled.select("sequence_id", F.expr("aggregate(parts, X'', (ids, p) -> concat(ids, p.ids))").alias("ids"),
                              F.transform("parts", lambda p: p.dropFields("ids")).alias("parts"))
    return sequences.mapInArrow(_widen(token_bytes), sequences.schema)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Training sequences of documents (doc_id, text); the vocabulary folder defaults to TOKENIZER_DIR."""
    return pack_pieces(cut_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"]))


def sequence_parts(sequences: DataFrame) -> DataFrame:
    """One row per piece in packed sequences, with the CRC32 of the token ids at its place."""
    parts = sequences.select("sequence_id", "ids", F.explode("parts").alias("p")).select("sequence_id", "ids", "p.*")
    return parts.withColumn("ids_crc32", F.expr("crc32(substring(ids, int(4 * offset + 1), int(4 * length)))")).drop("ids")


def pack_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where all documents stand in training sequences of at most 1024 tokens."""
    return sequence_parts(pack_documents(read_table(spark, source_dir, "documents"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")

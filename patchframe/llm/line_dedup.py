"""Removal of passages that repeat across a corpus, cut at sentences by content.

A text is a list of sentences, which end at sentence marks and at line ends. A
longer sentence is a chunk of its own; short ones in a row are cut where the hash
of two neighbours falls into a fixed residue class. The cuts depend on nearby
sentences only, so a shared passage is cut alike wherever it stands in a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patchframe.llm.tables import read_table, row_id, sized, stored

CUT_CLASSES = 4
# Characters of a sentence that is a chunk of its own, about 8 words.
LONG_SENTENCE = 50
# Characters from which a repeated passage within one line goes, about 25 words: what is
# left of a passage of 50 words without the sentences that are cut at its two ends.
SHORTEST_PASSAGE = 150
# Short sentences on each side of a chunk that are compared together with it.
NEIGHBOURS = 6

SENTENCES = r"flatten(transform(split(text, '\n', -1), row -> split(row, ' (?<=[.!?] )', -1)))"
NUMBERED_SENTENCES = r"""
flatten(transform(split(text, '\n', -1), (row, n) ->
    transform(split(row, ' (?<=[.!?] )', -1), part -> named_struct('line', n, 'text', part))))
"""
CHUNKS = """
transform(ends, (last, i) -> named_struct(
    'first', if(i = 0, 1, ends[i - 1] + 1),
    'count', last - if(i = 0, 0, ends[i - 1])))
"""
WHOLE_TEXT = "array(named_struct('first', 1, 'count', size(hashes)))"


def sentence_chunks(rows: DataFrame, cut_classes: int = CUT_CLASSES) -> DataFrame:
    """Chunks of every row (id, text): id, first, count, hash.

    Single short sentences are none. The whole text is one more chunk, so that a copy
    of a document goes as a whole.
    """
    hashed = rows.select("id", F.expr(SENTENCES).alias("parts")).select(
        "id", F.expr("transform(parts, p -> xxhash64(p))").alias("hashes"),
        F.expr(f"transform(parts, p -> length(p) >= {LONG_SENTENCE})").alias("long"))
    cut = hashed.select("id", "hashes", "long", F.expr(
        f"""filter(sequence(1, size(hashes)), i -> i = size(hashes) or long[i - 1] or get(long, i)
            or i > 1 and pmod(xxhash64(get(hashes, i - 2), hashes[i - 1]), {int(cut_classes)}) = 0)""").alias("ends"))
    chunks = cut.select("id", "hashes", "long", F.expr(f"concat({CHUNKS}, {WHOLE_TEXT})").alias("chunks"))
    found = chunks.select("id", F.explode(F.expr(
        """transform(filter(chunks, c -> c.count > 1 or long[c.first - 1]),
                     c -> struct(c.first, c.count, xxhash64(slice(hashes, c.first, c.count)) as hash))""")).alias("c"))
    return found.select("id", "c.*")


def _passages(removed: DataFrame) -> DataFrame:
    """Join touching or overlapping ranges (id, start, stop) of a text: id, runs in order."""
    ordered = Window.partitionBy("id").orderBy("start")
    reach = F.max("stop").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = removed.withColumn("opens", F.when(F.col("start") <= reach + 1, 0).otherwise(1))
    runs = (opens.withColumn("run", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("id", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))
    return runs.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("runs"))


def _same(mine: str, kept: str) -> str:
    """SQL for the number of leading elements that two arrays share."""
    equal = f"zip_with({mine}, {kept}, (a, b) -> coalesce(a = b, false))"
    return f"coalesce(nullif(array_position({equal}, false), 0) - 1, size({mine}))"


def remove_repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop every passage that an earlier place of the corpus already holds.

    The place with the smallest key, and in it the first, keeps a chunk. A chunk goes
    only after its text was compared with the kept one, and with it the short sentences
    next to it that equal those next to the kept one. Chunks in a row form a passage,
    which goes if it has SHORTEST_PASSAGE characters or reaches over a line end.
    Returns ``row``, the input row as a struct, ``text``, what is left of its text, and
    ``removed_lines``, the number of lines that lost text. Null texts stay null; rows
    that repeat as a whole count as one document and end up equal; with all sentences
    removed the text is empty.
    """
    rows = docs.select(F.struct("*").alias("row"), row_id(key, text).alias("id"), F.col(key).alias("key"),
                       F.col(text).alias("text"))
    chunks = stored(sentence_chunks(rows.select(F.struct("key", "id").alias("id"), "text")), "sentence-chunks")
    place = F.struct("id", "first")
    repeated = (chunks.groupBy("hash").agg(F.min(place).alias("keeper"), F.count("*").alias("places"))
                .filter("places > 1").select("hash", "keeper"))
    marked = (chunks.join(repeated, "hash").groupBy(F.col("id.id").alias("id"))
              .agg(F.collect_set(F.struct("hash", "first", "count", (place == F.col("keeper")).alias("keeps")))
                   .alias("marks")))

    texts = rows.select("id", "text").join(marked, "id").select("id", "marks", F.expr(SENTENCES).alias("parts"))
    texts = texts.select("id", "marks", "parts", F.expr(
        f"transform(parts, p -> if(length(p) < {LONG_SENTENCE}, p, null))").alias("short"))
    texts = texts.select("id", F.explode(F.expr(f"""transform(marks, m -> struct(
        m.hash, m.first, m.count, m.keeps, slice(parts, m.first, m.count) as chunk,
        reverse(slice(short, greatest(m.first - {NEIGHBOURS}, 1), least({NEIGHBOURS}, m.first - 1))) as before,
        slice(short, m.first + m.count, {NEIGHBOURS}) as after))""")).alias("m")).select("id", "m.*")
    texts = stored(texts, "repeated-chunks")
    kept = (texts.filter("keeps").dropDuplicates(["hash"])
            .select("hash", *(F.col(c).alias(f"kept_{c}") for c in ("chunk", "before", "after"))))
    removed = texts.filter("not keeps").join(kept, "hash").filter("chunk = kept_chunk").selectExpr(
        "id", f"first - {_same('before', 'kept_before')} as start",
        f"first + count - 1 + {_same('after', 'kept_after')} as stop")

    passages = stored(_passages(removed), "repeated-passages")
    parts = rows.select("row", "id", F.col("row")[text].alias("text")).join(sized(passages), "id", "left").select(
        "row", "text", "runs", F.when(F.col("runs").isNotNull(), F.expr(NUMBERED_SENTENCES)).alias("parts"))
    parts = parts.select("row", "text", "parts", F.expr(f"""filter(runs, r -> parts[r.start - 1].line < parts[r.stop - 1].line
        or length(array_join(slice(parts, r.start, r.stop - r.start + 1).text, ' ')) >= {SHORTEST_PASSAGE})""").alias("runs"))
    left = parts.select("row", "text", F.expr(
        "size(array_distinct(flatten(transform(runs, r -> slice(parts, r.start, r.stop - r.start + 1).line))))").alias("lost"),
        F.expr("""flatten(transform(sequence(0, size(runs)), i -> slice(parts, coalesce(get(runs, i - 1).stop, 0) + 1,
            coalesce(get(runs, i).start - 1, size(parts)) - coalesce(get(runs, i - 1).stop, 0))))""").alias("left"))
    shortened = F.expr("""concat(coalesce(get(left, 0).text, ''), array_join(zip_with(
        slice(left, 2, size(left)), slice(left, 1, greatest(size(left) - 1, 0)),
        (part, last) -> concat(if(part.line = last.line, ' ', '\\n'), part.text)), ''))""")
    return left.select("row", F.when(F.col("lost") > 0, shortened).otherwise(F.col("text")).alias("text"),
                       F.coalesce("lost", F.lit(0)).alias("removed_lines"))


def dedupe_document_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the passages that earlier documents already hold."""
    cleaned = remove_repeated_chunks(read_table(spark, source_dir, "documents"))
    return cleaned.select("row.doc_id", "text", "removed_lines")

"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, source_dir), works on all documents the stage
before it kept and returns a DataFrame, which is written as Parquet and read
back as the next stage's input. All stages but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.llm.decontamination import find_benchmark_items
from patchframe.llm.jaccard_join import join_near_duplicates
from patchframe.llm.language_id import identify_languages
from patchframe.llm.line_dedup import remove_repeated_chunks
from patchframe.llm.packing import pack_documents
from patchframe.llm.tables import read_table, sized, stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose doc_id is not among the rejected ones; documents without an id stay."""
    keys = stored(rejected.select("doc_id").dropna().distinct(), "rejected-documents")
    return docs.join(sized(keys), "doc_id", "left_anti").select(docs.columns)


def keep_identified_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, empty ones among them."""
    return _without(docs, identify_languages(docs).filter("not accepted"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; a document with nothing left goes.

    The row number keeps the filter behind the cutting: Spark would otherwise cut every
    text again, many times over, to decide whether its row stays.
    """
    cleaned = remove_repeated_chunks(docs).withColumn("number", F.monotonically_increasing_id())
    cleaned = cleaned.filter("number >= 0 and (removed_lines = 0 or text != '')")
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(row.alias("row")).select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    return _without(docs, join_near_duplicates(docs).filter("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, find_benchmark_items(docs, read_table(spark, source_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place the remaining documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_identified_languages),
    ("lines", remove_repeated_passages),
    ("near-duplicates", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs

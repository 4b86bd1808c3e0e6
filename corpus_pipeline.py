"""From raw documents to packed training sequences, in five stages.

Each stage gets the documents that the one before it kept, as a table in storage,
and returns those it keeps; the last one writes the token files and describes every
document in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklake.llm import benchmark_overlap, corpus, near_duplicates, quality_classifier, source_mixing, token_sequences

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_classifier.accepted(docs, corpus.read(spark, sf_dir, "labels")).select(*COLUMNS)


def one_per_duplicate_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of exact and near copies."""
    classes = near_duplicates.group_duplicates(docs)
    copies = corpus.store(classes.where("doc_id != class_id").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(*COLUMNS)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no copy of a benchmark item."""
    found = benchmark_overlap.find_overlaps(docs, corpus.read(spark, sf_dir, "benchmark"))
    leaks = corpus.store(found.select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order in which the sources keep their target weights."""
    return source_mixing.in_order(source_mixing.mix(docs)).select(*COLUMNS)


def packed_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files in the order in which the documents were written, and each document's place in them."""
    # names hold the number of the file as written; as text, 100000 would come before 99999
    number = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    written = docs.select("doc_id", "text", number.alias("file"), "_metadata.row_index")
    return token_sequences.encode_documents(written, corpus.tokenizer_file("byte_bpe_50k.json"), ("file", "row_index"))


STAGES = [
    ("good quality", good_quality),
    ("one per duplicate group", one_per_duplicate_group),
    ("without benchmark items", without_benchmark_items),
    ("mixed sources", mixed_sources),
    ("packed tokens", packed_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result but the last is stored for the next stage."""
    docs = corpus.read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = corpus.store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

"""Prepares a document table for training: filters, removes copies and leaks, and tokenises.

Each stage takes (spark, docs, folder) and works on all documents that the last
one kept, with all their columns. ``run`` applies the stages to the documents
table under a folder, writing each stage's result to the shared folder. A
document without an id can't be named as a copy or a reject, so it stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.llm import queries
from ledgerspark.llm.decontaminate import leaked_items
from ledgerspark.llm.exact_copies import exact_copies
from ledgerspark.llm.quality_rules import quality_scores
from ledgerspark.llm.simhash_groups import simhash_groups
from ledgerspark.llm.tables import read, stored


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``, which are few against the texts."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return _without(docs, quality_scores(docs, read(spark, folder, "labels")).where("predicted = 0"))


def no_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of equal texts."""
    return _without(docs, exact_copies(docs).where("not kept"))


def no_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return _without(docs, simhash_groups(docs, shingle=3, radius=2).where("doc_id <> component_id"))


def no_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, leaked_items(docs, read(spark, folder, "benchmark")))


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, SentencePiece ids and the text that they decode to."""
    return queries.encode_and_decode(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", no_exact_copies),
    ("SimHash near-dedup", no_near_copies),
    ("benchmark decontamination", no_benchmark_items),
    ("SentencePiece encoding and decoding", tokenised),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents under ``folder`` after all stages."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus_pipeline")
    return docs

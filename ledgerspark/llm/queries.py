"""The corpus operators applied to the stored tables, with production settings.

Each function takes (spark, folder) and returns one row per document or page.
Tokenizer files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import (decision_list, decontaminate, language_model, lexical_search, piece_lattice,
                             quality_rules, token_files, warc)
from ledgerspark.llm import exact_copies as copies
from ledgerspark.llm import repeated_text as repeats
from ledgerspark.llm import secret_scan as credentials
from ledgerspark.llm import simhash_groups as near
from ledgerspark.llm.tables import read
from ledgerspark.session import work_dir


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Which of each group of equal documents stays."""
    return copies.exact_copies(read(spark, folder, "documents"))


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies: fingerprints of 3-word shingles, 2 bits apart at most."""
    return near.simhash_groups(read(spark, folder, "documents"), shingle=3, radius=2)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts by kind, a digest of the known kinds, all spans."""
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        found = credentials.secret_spans(read(spark, folder, "documents"), file.read())
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(joined(known), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokenised corpus, read it back, and locate and check each document in it."""
    path = work_dir(spark, "token_files")
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        token_files.write_tokens(read(spark, folder, "documents"), file.read(), path, end_id=1)
    return token_files.located(token_files.read_tokens(spark, path))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what each page's record holds.

    Responses of more than 4 KiB are archived in segments, which keeps records small.
    """
    path = work_dir(spark, "warc")
    warc.write_warc(read(spark, folder, "pages"), path, segment=2**12)
    return warc.read_warc(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 400-byte strings that occur elsewhere."""
    return repeats.without_repeats(read(spark, folder, "documents"), length=400).drop("kept")


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """doc_id, the SentencePiece ids of each whole text, and the text decoded from them."""
    pieces = piece_lattice.load_pieces(tokenizer_file("piece_bpe_32k.model"))
    return piece_lattice.encode_and_decode(docs, pieces)


def sentencepiece(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and decoded again."""
    return encode_and_decode(read(spark, folder, "documents"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.text_scores(read(spark, folder, "documents"), held_out)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, as the labelled ones mark it."""
    return quality_rules.quality_scores(read(spark, folder, "documents"), read(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents, and where."""
    return decontaminate.leaked_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether fixed limits and learned rules keep it."""
    return decision_list.rule_verdicts(read(spark, folder, "documents"), read(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return lexical_search.best_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"), most=10)

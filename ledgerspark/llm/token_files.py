"""Tokenised corpora as Parquet: one row per document with its ids as a list column.

The files are ordered by document id. Small row groups and the page index that
Spark's writer adds let a reader fetch the ids of a few documents, or only the
lengths, without reading the rest. Ids are dictionary-encoded where few differ
and delta-encoded otherwise, then compressed.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.tables import texts

LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",  # delta encoding where a dictionary doesn't pay
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size": str(256 * 2**10),
}
#: Distinct words whose ids a Python process remembers at once, about.
REMEMBERED = 600_000


#: What str.split takes for white space, though Unicode and tokenizers don't.
_SIGNS = "\x1c\x1d\x1e\x1f"
_WORD = re.compile(f"(?:\\S|[{_SIGNS}])+")


def split(text: str) -> list[str]:
    """The words of a text, at Unicode white space."""
    return _WORD.findall(text) if any(sign in text for sign in _SIGNS) else text.split()


class WordIds:
    """The ids of words as bytes, of which the lately met ones are remembered."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(tokenizer)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def of(self, words: set[str]) -> dict[str, bytes]:
        """A table that holds all of ``words``."""
        if len(self.known) > REMEMBERED // 2:
            self.known, self.older = {}, self.known
        missing = words.difference(self.known)
        self.known.update((word, self.older[word]) for word in missing if word in self.older)
        new = [word for word in missing if word not in self.older]
        for word, found in zip(new, self.model.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word] = array("i", found.ids).tobytes()
        return self.known


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """One table per Python process, so that its later tasks find the words of earlier ones."""
    return WordIds(tokenizer)


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int,
                 id_column: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text and write doc_id, ids and n_tokens under ``path``.

    ``tokenizer`` is the JSON text of a tokenizer that drops white space and never
    joins across it, so a word is encoded when a Python process first meets it and
    looked up afterwards. Its special tokens are recognised in texts. ``end_id`` closes each
    document. Null and empty texts hold only that id. Rows that repeat an id, or
    have none, are written like others.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("n_tokens", pa.int64())])

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end = word_ids(tokenizer), array("i", [end_id]).tobytes()
        for part in parts:
            for at in range(0, part.num_rows, 512):
                some = part.slice(at, 512)
                texts = [split(x.as_py().decode("utf-8", "replace")) for x in some.column(1)]
                known = table.of(set(chain.from_iterable(texts)))
                ids = [b"".join(chain(map(known.__getitem__, words), (end,))) for words in texts]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                starts = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(starts), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([some.column(0), lists, pa.array(sizes)], schema=schema)

    # Sorted before encoding: texts are smaller to shuffle than their ids.
    ordered = texts(docs, id_column, text).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, "doc_id long, ids array<int>, n_tokens long").write.options(**LAYOUT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, ids and n_tokens as written, and the file that holds each row."""
    return spark.read.schema("doc_id long, ids array<int>, n_tokens long").parquet(path).withColumn(
        "file", F.input_file_name())


def located(tokens: DataFrame) -> DataFrame:
    """One row per document: doc_id, start, n_tokens and ids_crc32.

    start counts the ids of all documents before it in id order, ids_crc32 is the
    unsigned CRC-32 of its ids as little-endian 32-bit integers. Documents without
    an id come first. Files are in id order and don't overlap, so counts are summed
    per file first and then within each file; no task sees more than one file's lengths.
    """

    def crc(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sums = [zlib.crc32(x.values.to_numpy().astype("<u4").tobytes()) for x in part.column(3)]
            yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(sums, pa.int64())],
                                             ["file", "doc_id", "n_tokens", "ids_crc32"])

    rows = tokens.select("file", "doc_id", "n_tokens", "ids").mapInArrow(
        crc, "file string, doc_id long, n_tokens long, ids_crc32 long")
    files = tokens.groupBy("file").agg(F.min(F.struct("doc_id")).alias("least"), F.sum("n_tokens").alias("n"))
    before = Window.orderBy("least", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(files, "file").select(
        "doc_id", (F.col("offset") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("start"),
        "n_tokens", "ids_crc32")

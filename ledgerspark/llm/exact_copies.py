"""Exact copies by composable polynomial fingerprints, settled by comparing the texts.

A text is a polynomial over its bytes, taken modulo a prime at two bases. The
hashes of a text's chunks come from one matrix product and combine by shifting
the left part by the length of the right one, so a huge text needs no serial
pass over its bytes. Equal fingerprints only propose copies: the texts are then
compared chunk by chunk as they stream past.

The work follows a partial aggregate. Each task first folds the copies it meets
itself, so a text that makes up a third of the table leaves each task about
once. Only those first copies are shuffled, by fingerprint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.tables import batches, stored, texts, unpacked

PRIME = 2**31 - 1
BASES = (1_000_003, 998_244_353)
#: Bytes hashed by one row of the matrix product; sums stay below 2**53, so floats are exact.
CHUNK = 4096
#: Bytes of first copies that a task remembers; beyond it, it starts afresh and
#: leaves the rest to the shuffled comparison.
REMEMBERED = 16 * 2**20


def _powers(base: int) -> list[int]:
    out = [1]
    for _ in range(CHUNK - 1):
        out.append(out[-1] * base % PRIME)
    return out[::-1]


_WEIGHTS = np.array([_powers(b) for b in BASES], dtype=np.float64).T
_SHIFTS = tuple(pow(b, CHUNK, PRIME) for b in BASES)


def combine(left: tuple[int, int], right: tuple[int, int], right_length: int) -> tuple[int, int]:
    """The fingerprint of two joined texts, from those of its parts."""
    return tuple((a * pow(base, right_length, PRIME) + b) % PRIME
                 for a, b, base in zip(left, right, BASES))


def fingerprint(data: bytes) -> tuple[int, int]:
    """Both hashes of ``data``; its first chunk is the short one."""
    if not data:
        return 0, 0
    rows = -(-len(data) // CHUNK)
    block = np.zeros(rows * CHUNK)
    block[-len(data):] = np.frombuffer(data, np.uint8)
    block[-len(data):] += 1
    first, second = 0, 0
    for a, b in (block.reshape(rows, CHUNK) @ _WEIGHTS).astype(np.int64).tolist():
        first = (first * _SHIFTS[0] + a) % PRIME
        second = (second * _SHIFTS[1] + b) % PRIME
    return first, second


def same(a: bytes, b: bytes, chunk: int = 2**20) -> bool:
    """Compare chunk by chunk, up to the first difference."""
    x, y = memoryview(a), memoryview(b)
    return len(a) == len(b) and all(
        x[i:i + chunk] == y[i:i + chunk] for i in range(0, len(a), chunk))


_FIRST = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("first", pa.int64()),
                    ("print", pa.int64()), ("sha256", pa.string()), ("data", pa.binary())])


def _fold_task(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Point each row at the first copy in this task; only first copies keep their text."""

    def rows():
        seen: dict[int, list[tuple[bytes, int]]] = {}
        held = 0
        for row, doc_id, data in unpacked(parts):
            a, b = fingerprint(data)
            key = a << 31 | b
            first = next((r for text, r in seen.get(key, ()) if same(text, data)), None)
            if first is not None:
                yield row, doc_id, first, key, None, None
                continue
            if held > REMEMBERED:
                seen, held = {}, 0
            seen.setdefault(key, []).append((data, row))
            held += len(data)
            yield row, doc_id, row, key, hashlib.sha256(data).hexdigest(), data

    return batches(rows(), _FIRST, 256)


_CLASS = pa.schema([("first", pa.int64()), ("class", pa.int64()), ("sha256", pa.string())])


def _fold_sorted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give equal texts among rows sorted by fingerprint one class."""

    def rows():
        current, known = None, []
        for key, row, sha, data in unpacked(parts):
            if key != current:
                current, known = key, []
            found = next((r for text, r in known if same(text, data)), None)
            if found is None:
                known.append((data, row))
            yield row, row if found is None else found, sha

    return batches(rows(), _CLASS)


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: which document of its group of equal texts stays.

    Texts are equal when identical after each run of white space (space, tab to
    carriage return) became one space; a null text counts as empty. The smallest
    id of a group stays. Rows that repeat an id are the same document and share
    its fate. A null id stays only where its whole group has none. An empty table
    gives an empty result. Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    clean = docs.withColumn(text, F.regexp_replace(F.col(text), r"[\x20\x09-\x0D]+", " "))
    numbered = texts(clean, id_column, text).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "data")
    folded = stored(numbered.mapInArrow(
        _fold_task, "row long, doc_id long, first long, print long, sha256 string, data binary"),
        "exact_copies")
    classes = (folded.where("data is not null").select("print", "row", "sha256", "data")
               .repartition("print").sortWithinPartitions("print", "row")
               .mapInArrow(_fold_sorted, "first long, class long, sha256 string"))
    members = folded.select("first", "doc_id")
    firsts = members.groupBy("first").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    classes = stored(classes.join(firsts, "first"), "exact_copies")
    groups = classes.groupBy("class").agg(F.min("least").alias("keep_id"),
                                          F.sum("n").alias("group_size"))
    return (members.join(classes.join(groups, "class"), "first")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("sha256").alias("text_sha256")))

"""Text that occurs more than once in a corpus, removed to the byte.

A byte goes when a string of ``length`` bytes that covers it also starts anywhere
else. Comparing all strings of that length would multiply the corpus, so each is
represented by an anchor: the run of ``SEED`` bytes in it with the least hash.
Equal strings have equal anchors at equal places. Neighbouring strings mostly
share one, and form a stretch.

* A stretch that occurs twice as a whole consists of repeated strings only.
* A stretch whose anchor occurs nowhere else has none.
* What is left are the ends of repeated passages. There, the strings around equal
  anchors are compared one by one, by hash.

Every step's size follows that of the text, however often a passage occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.tables import batches, stored, texts, unpacked

#: Bytes of an anchor.
SEED = 200
#: Strings of a long text that are looked at together.
BLOCK = 2**20
#: Stretches around one anchor that are compared in one group; more are dealt out by hash.
TOGETHER = 2000
_LOW = np.uint64(2**28 - 1)


class Hashes:
    """Hashes of all strings of any one length in a text, by differences of a running sum."""

    def __init__(self, size: int):
        rng = np.random.default_rng(20)
        self.codes = rng.integers(1, 2**64 - 1, 256, np.uint64)
        base = 0x9E3779B97F4A7C15
        self.up, self.down = (np.multiply.accumulate(np.append(np.uint64(1), np.full(size, b, np.uint64)))
                              for b in (base, pow(base, -1, 2**64)))

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.append(np.uint64(0), np.cumsum(self.codes[data] * self.up[:len(data)], dtype=np.uint64))

    def between(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (sums[ends] - sums[starts]) * self.down[starts]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))

    def every(self, sums: np.ndarray, length: int) -> np.ndarray:
        """The hash at each place where a string of ``length`` bytes starts."""
        return self.between(sums, slice(0, len(sums) - length), slice(length, len(sums)))


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n = len(values)
    blocks = np.append(values, np.full(-n % width, 2**64 - 1, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n - width + 1], behind[width - 1:n])


def stretches(data: np.ndarray, length: int, hashes: Hashes) -> Iterator[np.ndarray]:
    """Columns (first, last, anchor hash, whole hash): strings from first to last share an anchor."""
    for at in range(0, len(data) - length + 1, BLOCK):
        sums = hashes.sums(data[at:at + BLOCK + length - 1])
        seeds = hashes.every(sums, SEED)
        places = np.arange(len(seeds), dtype=np.uint64)
        # The last of equal hashes is taken, so the choice depends on the string alone.
        anchors = (_LOW - (least(seeds & ~_LOW | (_LOW - places), length - SEED + 1) & _LOW)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(anchors))
        first, last = np.append(0, cuts + 1), np.append(cuts, len(anchors) - 1)
        anchor = anchors[first]
        whole = hashes.between(sums, first, last + length) + (anchor - first).astype(np.uint64)
        yield np.stack([first + at, last + at, seeds[anchor].view(np.int64), whole.view(np.int64)])


def _ranges(places: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first, last) of each run of consecutive numbers."""
    for run in np.split(places, np.flatnonzero(np.diff(places) != 1) + 1):
        yield int(run[0]), int(run[-1])


def _compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of stretches sorted by group, the places whose hash another place in the group has."""

    def rows():
        group, seen = None, {}
        for anchor, share, row, places, found in unpacked(parts):
            if (anchor, share) != group:
                group, seen = (anchor, share), {}
            places = np.frombuffer(places, np.int64)
            again = []
            for i, h in enumerate(np.frombuffer(found, np.int64).tolist()):
                if h not in seen:
                    seen[h] = (row, int(places[i]))
                    continue
                again.append(i)
                if seen[h]:  # the first place with this hash is repeated as well
                    yield seen[h][0], seen[h][1], seen[h][1]
                    seen[h] = None
            if again:
                yield from ((row, a, b) for a, b in _ranges(places[again]))

    return batches(rows(), pa.schema([("row", pa.int64()), ("first", pa.int64()), ("last", pa.int64())]))


def _keep(data: bytes, firsts: list[int], lasts: list[int], length: int) -> tuple[int, int, bytes]:
    """Bytes removed, the runs they form, and what is left, given where repeated strings start."""
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, firsts, 1)
    np.add.at(edges, np.array(lasts) + length, -1)
    gone = np.cumsum(edges[:-1]) > 0
    runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
    return int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes()


def without_repeats(docs: DataFrame, length: int = 400, id_column: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its text without strings that occur elsewhere.

    Texts are compared as UTF-8 bytes; a null text is empty. Every byte in a
    string of ``length`` bytes (over 200) that also starts elsewhere, in the same
    text or another, is removed at all its places. No string crosses texts.
    Repeated rows are two texts, so they remove each other. Returns doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs), kept (the remaining bytes,
    which may split a character) and kept_sha256.
    """
    if length <= SEED:
        raise ValueError(f"strings must be longer than {SEED} bytes")
    rows = texts(docs, id_column, text).withColumn("row", F.monotonically_increasing_id())

    def find(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes(BLOCK + length)
        for part in parts:
            for row, data in zip(part.column(0).to_pylist(), part.column(1)):
                for found in stretches(np.frombuffer(data.as_buffer(), np.uint8), length, hashes):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(found.shape[1], row)), *map(pa.array, found)],
                        ["row", "first", "last", "anchor", "whole"])

    found = stored(rows.select("row", "data").where(F.octet_length("data") >= length).mapInArrow(
        find, "row long, first long, last long, anchor long, whole long"), "repeated_text")
    wholes = found.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct("row", "first")).alias("one"))
    anchors = wholes.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("all")).where("all > 1")
    met = stored(found.join(wholes.join(anchors, "anchor"), ["anchor", "whole"]).select(
        "row", "first", "last", "anchor", "n", "kinds",
        (F.struct("row", "first") == F.col("one")).alias("one")), "repeated_text")

    # Of each kind of stretch around an anchor, one is enough to compare the others with.
    unsure = met.where("kinds > 1 and one").groupBy("row").agg(
        F.collect_list(F.struct("first", "last", "anchor", "kinds")).alias("unsure"))

    def strings(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes(BLOCK + 2 * length)

        def rows():
            for part in parts:
                for row, data, unsure in zip(part.column(0).to_pylist(), part.column(1), part.column(2).to_pylist()):
                    data, base, sums = np.frombuffer(data.as_buffer(), np.uint8), None, None
                    for x in sorted(unsure, key=lambda x: x["first"]):
                        if base is None or x["last"] + length > base + BLOCK:
                            base = x["first"]
                            sums = hashes.sums(data[base:base + BLOCK + length])
                        places = np.arange(x["first"], x["last"] + 1)
                        values = hashes.between(sums, places - base, places - base + length).view(np.int64)
                        shares = -(-x["kinds"] // TOGETHER)
                        share = values % shares
                        for s in np.unique(share).tolist():
                            yield (x["anchor"], s, row, places[share == s].tobytes(), values[share == s].tobytes())

        return batches(rows(), pa.schema([("anchor", pa.int64()), ("share", pa.int64()), ("row", pa.int64()),
                                          ("places", pa.binary()), ("found", pa.binary())]), 1024)

    again = (rows.join(unsure, "row").select("row", "data", "unsure")
             .mapInArrow(strings, "anchor long, share long, row long, places binary, found binary")
             .repartition("anchor", "share").sortWithinPartitions("anchor", "share")
             .mapInArrow(_compare, "row long, first long, last long"))
    repeated = met.where("n > 1").select("row", "first", "last").unionByName(again).groupBy("row").agg(
        F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for doc_id, data, firsts, lasts in unpacked(parts):
                removed, spans, kept = _keep(data, firsts, lasts, length) if firsts else (0, 0, data)
                yield doc_id, len(data), removed, spans, kept, hashlib.sha256(kept).hexdigest()

        return batches(rows(), pa.schema([
            ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
            ("n_spans", pa.int64()), ("kept", pa.binary()), ("kept_sha256", pa.string())]), 512)

    return rows.join(repeated, "row", "left").select("doc_id", "data", "firsts", "lasts").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")

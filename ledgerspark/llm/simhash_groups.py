"""Near copies by SimHash fingerprints a few bits apart, found with pigeonring filtering.

The 64 bits are cut into 2r+1 segments on a ring, for a distance of at most r.
If two fingerprints differ in r bits or fewer, some segment starts a chain in
which every run of k segments holds at most k*r/(2r+1) differing bits. The first
r segments of that chain are therefore equal, which is what the candidate join
matches on; the longer runs prune its pairs before the full bit count.

Only distinct fingerprints are compared. Where very many of them share r
segments, pairs would grow with the square of their number, so these are linked
through the fingerprints between them instead (see ``_dense_links``).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.components import components
from ledgerspark.llm.tables import stored, texts

#: Fingerprints with equal leading segments that are still compared in pairs.
PAIRED = 16


def simhash(data: bytes, shingle: int = 3) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of the word shingles, repeats included.

    A-Z are lower-cased and words split at ASCII white space. Fewer words than
    ``shingle`` make one shingle; no words give zero.
    """
    words = data.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle, len(words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[i:i + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8),
                             axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhashes(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (a signed long with the same 64 bits) of (doc_id, data)."""

    def of(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            prints = np.array([simhash(x.as_py(), shingle) for x in part.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.mapInArrow(of, "doc_id long, print long")


def _segments(radius: int) -> list[tuple[int, int]]:
    """(first bit, bits) of the 2r+1 segments."""
    count = 2 * radius + 1
    ends = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(ends, ends[1:])]


def _chained(differing, radius: int, start: int):
    """Whether each run from segment ``start`` on keeps to its share of the radius."""
    parts = _segments(radius)
    total, test = F.lit(0), F.lit(True)
    for k in range(len(parts)):
        first, bits = parts[(start + k) % len(parts)]
        mask = (1 << bits) - 1
        total = total + F.bit_count(F.shiftrightunsigned(differing, first).bitwiseAND(F.lit(mask)))
        test = test & (total <= (k + 1) * radius // len(parts))
    return test


def _dense_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links that join the same components as all pairs at most ``radius`` bits apart.

    Two fingerprints are at most 2 bits apart exactly if one fingerprint lies
    within 1 bit of both. So each is listed under itself and its 64 neighbours,
    and those listed together, 65 at most, are linked to the least of them. For a
    radius of 1, the fingerprint between them must itself be one of the table's.
    """
    flips = [F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64)]
    near = F.array(F.col("print"), *[F.col("print").bitwiseXOR(x) for x in flips])
    met = (prints.select("print", F.explode(near).alias("middle")).groupBy("middle")
           .agg(F.collect_set("print").alias("all")).where("size(all) > 1"))
    pairs = met.select(F.explode("all").alias("a"), F.array_min("all").alias("b")).where("a <> b")
    if radius == 2:
        return pairs
    return met.select(F.explode("all").alias("a"), F.col("middle").alias("b")).where(
        "a <> b").join(prints.select(F.col("print").alias("b")), "b").select("a", "b")


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all within ``radius`` bits."""
    if not 1 <= radius <= 2:
        raise ValueError("fingerprints are linked at a distance of 1 or 2 bits")
    parts = _segments(radius)
    keys = []
    for start in range(len(parts)):
        chain = [parts[(start + k) % len(parts)] for k in range(radius)]
        mask = sum(((1 << bits) - 1) << first for first, bits in chain)
        mask = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(start).alias("start"),
                             F.col("print").bitwiseAND(F.lit(mask)).alias("key")))
    keyed = prints.select("print", F.explode(F.array(*keys)).alias("k")).select("print", "k.*")
    sizes = keyed.groupBy("start", "key").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(keyed.join(sizes, ["start", "key"]), "near_links")
    few = met.where(F.col("n") <= PAIRED).drop("n")
    pairs = few.alias("x").join(few.alias("y"), ["start", "key"]).where("x.print < y.print").select(
        "start", F.col("x.print").alias("b"), F.col("y.print").alias("a"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    test = F.lit(False)
    for start in range(len(parts)):
        test = test | ((F.col("start") == start) & _chained(differing, radius, start))
    pairs = pairs.where(test).where(F.bit_count(differing) <= radius).select("a", "b")
    many = met.where(F.col("n") > PAIRED).select("print").distinct()
    return pairs.unionByName(_dense_links(many, radius))


def simhash_groups(docs: DataFrame, shingle: int = 3, radius: int = 2,
                   id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its fingerprint and its group of near copies.

    Documents are linked when their fingerprints differ in ``radius`` bits or
    fewer, and grouped by reachability over such links. component_id is the
    smallest id in the group (null only if all ids in it are). Null and empty
    texts have fingerprint zero and link like any other; rows repeating an id are
    treated alike. Returns doc_id, fingerprint (16 hex digits), component_id.
    """
    prints = stored(simhashes(texts(docs, id_column, text), shingle), "simhash_groups")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("least")), "simhash_groups")
    roots = components(near_links(distinct.select("print"), radius))
    rooted = stored(distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root")), "simhash_groups")
    groups = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return prints.join(groups.select("print", "component_id"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")

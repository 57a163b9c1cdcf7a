"""Benchmark items that leaked into documents.

An item can only be similar enough to some window of a document if the document
holds enough of its word runs. Windows as long as such an item, laid where they
share a run with it, get a SimHash. Block tables over those items' fingerprints
return every one within a given number of differing bits, and the exact
similarity of the weighted word shingles decides.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.tables import batches, texts

#: Items looked for in one pass over the documents. Larger benchmarks take more
#: passes, so what is sent to the tasks keeps its size.
ITEMS_PER_PASS = 20_000
_UPPER = bytes(range(65, 91))
_LOWER = bytes.maketrans(_UPPER, _UPPER.lower())
_SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def words(data: bytes) -> list[bytes]:
    """Words at white space, with A-Z in lower case and ASCII punctuation dropped."""
    return data.translate(_LOWER, _SIGNS).split()


def shingles(found: list[bytes], size: int) -> np.ndarray:
    """XXH64 of each run of ``size`` words, in order."""
    runs = zip(*(found[i:] for i in range(size)))
    return np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(0)), np.uint64)


def simhash(hashes: np.ndarray) -> int:
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view(np.uint64)[0])


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard: each shingle weighs as often as it occurs."""
    shared = sum((a & b).values())
    return shared / (a.total() + b.total() - shared)


class Items:
    """Benchmark items with the tables that find them in a document."""

    def __init__(self, items: list[tuple[int, bytes]], size: int, radius: int):
        self.size, self.radius = size, radius
        self.blocks = [64 * i // (radius + 1) for i in range(radius + 2)]
        self.items: list[tuple[int, int, Counter, int]] = []  # id, words, shingles, fingerprint
        self.places: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        self.keys: list[list[int]] = []  # of each item's fingerprint, one per block
        for item_id, data in items:
            found = words(data)
            if not found:
                continue
            width = min(size, len(found))
            hashes = shingles(found, width)
            number, print_ = len(self.items), simhash(hashes)
            self.items.append((item_id, len(found), Counter(hashes.tolist()), print_))
            for offset, h in enumerate(hashes.tolist()):
                self.places[width][h].append((number, offset))
            self.keys.append(self._keys(print_))
        self.seen = {}
        for width, places in self.places.items():
            mask = np.zeros(2**22, bool)
            mask[np.fromiter(places, np.uint64) & np.uint64(2**22 - 1)] = True
            self.seen[width] = mask

    def _keys(self, print_: int) -> list[int]:
        return [print_ >> a & (1 << b - a) - 1 for a, b in zip(self.blocks, self.blocks[1:])]

    def block_tables(self, numbers: set[int]) -> list[dict[int, list[int]]]:
        """For each block, some items by the value of their fingerprint there."""
        tables = [defaultdict(list) for _ in range(self.radius + 1)]
        for number in numbers:
            for table, key in zip(tables, self.keys[number]):
                table[key].append(number)
        return tables

    def near(self, print_: int, tables: list[dict[int, list[int]]]) -> set[int]:
        """Every item in ``tables`` within the radius: it agrees in at least one of radius + 1 blocks."""
        found = {n for table, key in zip(tables, self._keys(print_)) for n in table.get(key, ())}
        return {n for n in found if (self.items[n][3] ^ print_).bit_count() <= self.radius}

    def search(self, data: bytes, threshold: float) -> Iterator[tuple[int, int, float]]:
        """(item id, first word of its best window, similarity) of each item in a text."""
        found = words(data)
        best: dict[int, tuple[float, int]] = {}
        for width, places in self.places.items():
            if len(found) < width:
                continue
            hashes = shingles(found, width)
            hits = np.flatnonzero(self.seen[width][hashes & np.uint64(2**22 - 1)])
            met, starts = Counter(), defaultdict(set)
            for at in hits.tolist():
                here = places.get(int(hashes[at]), ())
                met.update({n for n, _ in here})
                for n, offset in here:
                    starts[n].add(max(0, at - offset))
            # The similarity to any window is at most the share of an item's runs that occur.
            likely = {n for n, count in met.items() if count / (self.items[n][1] - width + 1) >= threshold}
            tables = self.block_tables(likely)
            windows = {(self.items[n][1], start) for n in likely for start in starts[n]}
            for length, start in windows:
                window = hashes[start:start + length - width + 1]
                counted = None
                for n in self.near(simhash(window), tables):
                    counted = counted or Counter(window.tolist())
                    score = similarity(counted, self.items[n][2])
                    if score >= threshold:
                        best[n] = max(best.get(n, (0.0, 0)), (score, -start))
        for n, (score, start) in best.items():
            yield self.items[n][0], -start, score


def leaked_items(docs: DataFrame, benchmark: DataFrame, size: int = 5, threshold: float = 0.8,
                 radius: int = 20, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, word, similarity.

    ``benchmark`` has item_id and text. Shingles have ``size`` words; shorter
    items are one shingle. A window is reported from a weighted similarity of
    ``threshold`` on, at its best place, which ``word`` numbers from 0. Null and
    empty texts and items match nothing. Repeated items or documents are
    reported as often as they occur.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("word", pa.int64()),
                        ("similarity", pa.float64())])
    wanted = texts(benchmark, "item_id")
    passes = max(1, -(-wanted.count() // ITEMS_PER_PASS))
    part_of = F.pmod(F.xxhash64("doc_id", "data"), F.lit(passes))
    source = texts(docs, id_column, text)

    def one_pass(number: int) -> DataFrame:
        items = [tuple(row) for row in wanted.where(part_of == number).collect()]

        def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Items([(i, bytes(data)) for i, data in items], size, radius)
            rows = ((doc_id.as_py(), *match) for part in parts for doc_id, data in zip(*part.columns)
                    for match in index.search(data.as_py(), threshold))
            return batches(rows, schema)

        return source.mapInArrow(search, "doc_id long, item_id long, word long, similarity double")

    found = one_pass(0)
    for number in range(1, passes):
        found = found.unionByName(one_pass(number))
    return found

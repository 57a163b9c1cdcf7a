"""Ranked search of a corpus for many queries at once, sharing their common parts.

A document's score for a query adds up what it earns with each of the query's
terms. Queries share many terms, and sets of terms. Those sets are mined first:
terms that the same queries hold form one sum, and two sums that stand side by
side in several queries form a new one. This gives a graph from terms to queries
in which each shared sum is a node. For a block of documents, every node is
added up once and serves all queries above it.

The corpus is read once for each block of queries: it leaves each document's
length and its counts of the queries' terms, from which corpus statistics and
scores follow. Tasks keep their own best documents, so few rows are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.tables import stored, texts

_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                    for c in range(256))
#: Terms, with repeats, of the queries that share one pass over the corpus.
BLOCK = 30_000
#: Documents scored together.
TOGETHER = 256
#: How much a document's length counts, in percent.
LENGTH = 75


def terms(data: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z become small."""
    return data.translate(_TERM_BYTES).split()


class SharedSums:
    """Sums over terms such that each query is one of them; ``nodes`` are sums of terms and earlier nodes."""

    def __init__(self, queries: list[list[bytes]]):
        self.terms = {term: i for i, term in enumerate(dict.fromkeys(t for query in queries for t in query))}
        self.nodes: list[list[int]] = []
        holders: dict[tuple[int, int], list[int]] = defaultdict(list)  # by term and its how-manieth occurrence
        for number, query in enumerate(queries):
            for term, count in Counter(query).items():
                for nth in range(count):
                    holders[self.terms[term], nth].append(number)
        together: dict[tuple[int, ...], list[int]] = defaultdict(list)
        for (term, _), numbers in holders.items():
            together[tuple(numbers)].append(term)
        parts: list[list[int]] = [[] for _ in queries]
        for numbers, members in together.items():
            node = self._node(members)
            for number in numbers:
                parts[number].append(node)
        self._pair(parts)
        self.roots = [part[0] if len(part) == 1 else self._node(part) for part in parts]
        self.steps = list(self._steps())

    def _node(self, members: list[int]) -> int:
        self.nodes.append(members)
        return len(self.terms) + len(self.nodes) - 1

    def _pair(self, parts: list[list[int]]) -> None:
        """Replace neighbours that several queries share by their sum, until none is left."""
        while True:
            shared = Counter(node for part in parts for node in part)
            for part in parts:  # common sums stand together
                part.sort(key=lambda node: (-shared[node], node))
            pairs = Counter(pair for part in parts for pair in zip(part, part[1:]))
            chosen: dict[int, tuple[int, int]] = {}
            used: set[int] = set()
            for (a, b), n in sorted(pairs.items(), key=lambda x: (-x[1], x[0])):
                if n > 1 and not used & {a, b}:
                    chosen[a] = b, self._node([a, b])
                    used |= {a, b}
            if not chosen:
                return
            for part in parts:
                held = set(part)
                for a in part:
                    if a in chosen and chosen[a][0] in held:
                        held -= {a, chosen[a][0]}
                        held.add(chosen[a][1])
                part[:] = held

    def _steps(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Nodes that can be added up at once, with their members in a row and where each one's begin."""
        depth = [0] * len(self.terms)
        levels: dict[int, list[int]] = defaultdict(list)
        for node, members in enumerate(self.nodes, len(self.terms)):
            depth.append(1 + max(depth[x] for x in members))
            levels[depth[-1]].append(node)
        for _, level in sorted(levels.items()):
            members = [self.nodes[node - len(self.terms)] for node in level]
            yield (np.array(level), np.array([x for some in members for x in some]),
                   np.cumsum([0, *map(len, members[:-1])]))

    def totals(self, earned: np.ndarray) -> np.ndarray:
        """A row per query from a row per term, with a column per document."""
        sums = np.empty((len(self.terms) + len(self.nodes), earned.shape[1]), np.int64)
        sums[:len(self.terms)] = earned
        for level, members, starts in self.steps:
            sums[level] = np.add.reduceat(sums[members], starts)
        return sums[self.roots]


class Best:
    """The ``most`` best documents of each query so far, equal scores by id."""

    def __init__(self, queries: int, most: int):
        self.most, self.least = most, np.ones(queries, np.int64)
        self.query = self.score = self.doc = np.empty(0, np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        if len(docs) > self.most:
            last = np.partition(scores, -self.most, axis=1)[:, -self.most]
            found = scores >= np.maximum(self.least, last)[:, None]
        else:
            found = scores >= self.least[:, None]
        query, at = np.nonzero(found)
        query, score = np.append(self.query, query), np.append(self.score, scores[query, at])
        doc = np.append(self.doc, docs[at])
        order = np.lexsort((doc, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self.most]
        full = order[rank == self.most - 1]
        self.query, self.score, self.doc = np.sort(query[rank < self.most]), score[kept], doc[kept]
        self.least[query[rank == self.most - 1]] = score[full]


def _count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, its length in terms, and which of the numbered terms it holds how often."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for data in part.column(1):
                words = terms(data.as_py())
                found = np.fromiter(map(numbers.get, words, repeat(-1)), np.int32, len(words))
                rows.append((len(words), *np.unique(found[found >= 0], return_counts=True)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([n for n, _, _ in rows], pa.int64()),
                 pa.array([held for _, held, _ in rows], pa.list_(pa.int32())),
                 pa.array([times for _, _, times in rows], pa.list_(pa.int64()))],
                ["doc_id", "length", "terms", "times"])

    return docs.mapInArrow(count, "doc_id long, length long, terms array<int>, times array<long>")


def _search(docs: DataFrame, queries: list[tuple[int | None, list[bytes]]], most: int) -> DataFrame:
    """item_id, query (its number), doc_id and score: the best documents of each task and more."""
    sums = SharedSums([words for _, words in queries])
    counted = stored(_count_terms(docs, sums.terms), "lexical_search")
    n, total = counted.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = {r["term"]: r["n"] for r in counted.select(F.explode("terms").alias("term"))
            .groupBy("term").agg(F.count("*").alias("n")).collect()}
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * held.get(i, 0) + 1)))
                        for i in range(len(sums.terms))], np.int64)
    items = [item for item, _ in queries]

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(items), most)
        for part in parts:
            for at in range(0, part.num_rows, TOGETHER):
                docs, norms, held, times = part.slice(at, TOGETHER).columns
                row = np.repeat(np.arange(len(docs)), held.value_lengths().to_numpy())
                held, times = (x.flatten().to_numpy() for x in (held, times))
                earned = np.zeros((len(weights), len(docs)), np.int64)
                earned[held, row] = weights[held] * (10**9 * times // (1000 * times + 8 * norms.to_numpy()[row]))
                best.add(sums.totals(earned), docs.to_numpy())
        yield pa.RecordBatch.from_arrays(
            [pa.array([items[i] for i in best.query], pa.int64()), pa.array(best.query), pa.array(best.doc),
             pa.array(best.score)], ["item_id", "query", "doc_id", "score"])

    # In decimals, since length times number of documents can pass 64 bits.
    norm = F.expr(f"{100 - LENGTH} + cast(length as decimal(18, 0)) * {LENGTH * n}BD div {max(total, 1)}BD")
    return (counted.where("size(terms) > 0 and doc_id is not null").select("doc_id", norm.alias("norm"), "terms", "times")
            .mapInArrow(score, "item_id long, query long, doc_id long, score long"))


def _blocks(queries: Iterable[tuple[int | None, bytes]]) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """Queries with their terms, as many together as ``BLOCK`` allows. Those without terms go."""
    block, size = [], 0
    for item, data in queries:
        words = terms(data)
        if not words:
            continue
        if block and size + len(words) > BLOCK:
            yield block
            block, size = [], 0
        block.append((item, words))
        size += len(words)
    if block:
        yield block


def best_documents(docs: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score: the ``most`` best documents for each row of ``queries`` (item_id, text).

    A term earns a document more the fewer others hold it and the more often it
    occurs there, less so in long documents; repeated query terms count again. Ranks
    start at 1; equal scores go by id. Documents that score nothing are left out.
    So are those without an id, though they count in the statistics. Null texts hold
    no terms. Rows that repeat a document, or a query, are ranked like others.
    """
    rows = texts(docs)
    found = docs.sparkSession.createDataFrame([], "item_id long, query long, doc_id long, score long")
    for number, block in enumerate(_blocks(texts(queries, "item_id").toLocalIterator())):
        found = found.union(_search(rows, block, most).withColumn("query", F.col("query") + number * BLOCK))

    def best(rows: DataFrame, *keys: str | Column) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    # In two steps, so that no task ranks what all others found for one query.
    some = best(found, "query", F.pmod("doc_id", F.lit(256)))
    return best(some, "query").select("item_id", "rank", "doc_id", "score")

"""A quality classifier made of readable rules over text statistics.

Shallow trees are grown on labelled documents. Each path from a root to a node
is a rule, a conjunction of thresholds on statistics. A logistic regression with
an L1 penalty weighs the rules and drops most of them. What is left compiles to
one Spark column expression, so scoring a corpus needs no model library.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.tables import stored, texts

#: Shares of a text's bytes by class, then statistics of its words and lines.
CLASSES = ("lower", "upper", "digit", "space", "stop", "bar", "mark", "other_sign", "high")
STATISTICS = (*CLASSES, "log_bytes", "log_words", "word_bytes", "distinct_words", "top_word",
              "repeated_words", "distinct_lines", "line_words", "capital_words", "marked_words")


def _table() -> np.ndarray:
    table = np.full(256, CLASSES.index("other_sign"), np.uint8)
    for name, chars in (("lower", b"abcdefghijklmnopqrstuvwxyz"), ("upper", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                        ("digit", b"0123456789"), ("space", b" \t\n\r\x0b\x0c"), ("stop", b".,;:'\"-()"),
                        ("bar", b"|<>{}[]\\/"), ("mark", b"!?#$%&*@^~=+_")):
        table[list(chars)] = CLASSES.index(name)
    table[128:] = CLASSES.index("high")
    return table


_TABLE = _table()


def statistics(data: bytes) -> list[float]:
    """The values of ``STATISTICS`` for a text in UTF-8; an empty text has zeros."""
    if not data:
        return [0.0] * len(STATISTICS)
    shares = np.bincount(_TABLE[np.frombuffer(data, np.uint8)], minlength=len(CLASSES)) / len(data)
    words = data.split()
    n = max(1, len(words))
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    lines = data.split(b"\n")
    return [*shares.tolist(), math.log1p(len(data)), math.log1p(len(words)), len(data) / n,
            len(counts) / n, max(counts.values(), default=0) / n,
            sum(a == b for a, b in zip(words, words[1:])) / n,
            len(set(lines)) / len(lines), math.log1p(n / len(lines)),
            sum(map(bytes.isupper, words)) / n, 1 - sum(map(bytes.isalnum, words)) / n]


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and one double column per statistic; null texts count as empty."""

    def measure(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = np.array([statistics(x.as_py()) for x in part.column(1)]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, found.T.copy())],
                                             ["doc_id", *STATISTICS])

    columns = ", ".join(f"{name} double" for name in STATISTICS)
    return texts(docs, id_column, text).mapInArrow(measure, f"doc_id long, {columns}")


@dataclass(frozen=True)
class Rule:
    """Thresholds that must all hold: (statistic, "<=" or ">", value)."""

    tests: tuple[tuple[str, str, float], ...]

    def column(self) -> Column:
        return reduce(and_, [F.col(s) <= v if sign == "<=" else F.col(s) > v for s, sign, v in self.tests])


def _paths(node, tests: tuple = ()) -> Iterator[Rule]:
    """A rule for each node below the root of a fitted tree."""
    if tests:
        yield Rule(tests)
    if node.getClass().getSimpleName() == "InternalNode":
        name, value = STATISTICS[node.split().featureIndex()], node.split().threshold()
        yield from _paths(node.leftChild(), (*tests, (name, "<=", value)))
        yield from _paths(node.rightChild(), (*tests, (name, ">", value)))


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; ``score`` is the probability of label 1 as a column expression."""

    rules: tuple[tuple[Rule, float], ...]
    intercept: float

    def score(self) -> Column:
        terms = [F.when(rule.column(), F.lit(weight)).otherwise(0.0) for rule, weight in self.rules]
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.intercept))))


def fit_rules(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 1e-3,
              seed: int = 7) -> RuleModel:
    """Fit on rows with the statistics' columns and a double ``label`` of 0 or 1.

    Rows with a null label are left out. With one label only, or no rows, the
    model has no rules and always gives that label's share (0.5 without rows).
    """
    rows = labelled.where("label is not null")
    seen, share = rows.agg(F.count("*"), F.avg("label")).first()
    if not seen or share in (0.0, 1.0):
        share = min(max(0.5 if share is None else share, 1e-6), 1 - 1e-6)
        return RuleModel((), math.log(share / (1 - share)))
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, minInstancesPerNode=5,
                                    featureSubsetStrategy="onethird").fit(vectors.select("features", "label"))
    found = dict.fromkeys(rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode")))
    if not found:
        return RuleModel((), math.log(share / (1 - share)))
    rules = list(found)
    held = F.array(*[rule.column().cast("double") for rule in rules])
    weighed = stored(rows.select(array_to_vector(held).alias("features"), "label"), "quality_rules")
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False,
                                maxIter=60).fit(weighed)
    kept = [(rule, float(w)) for rule, w in zip(rules, fitted.coefficients) if w]
    return RuleModel(tuple(kept), float(fitted.intercept))


def quality_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score and predicted.

    ``labels`` has doc_id and quality (0 or 1). Documents whose CRC-32 of the id
    as text is a multiple of 5 are held out: their labels are never learned from.
    predicted is 1 from a score of 0.3 on. Only the text matters for a score;
    empty and null texts get one too. Repeated rows are scored alike.
    """
    found = stored(text_statistics(docs, id_column, text), "quality_rules")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    marked = labels.select("doc_id", F.col("quality").cast("double").alias("label"))
    model = fit_rules(found.where(~held_out).join(marked, "doc_id"))
    return found.select("doc_id", held_out.alias("held_out"), model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))

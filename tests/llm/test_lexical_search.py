"""Ranked search against plain Python that scores every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np

from ledgerspark.llm import lexical_search
from tests.llm.rows import ODD, documents, prose

QUERIES = "item_id long, text string, doc_id string"


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if c < "\x80" else c for c in term) for term in found]


def expected(docs, queries, most):
    counted = [(i, Counter(terms(text))) for i, text in docs]
    held = Counter(term for _, counts in counted for term in counts)
    n, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    out = []
    for item, query in queries:
        scores = []
        for i, counts in counted:
            m = 25 + 75 * counts.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(query))
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out, key=str)


def found(spark, docs, queries, most=10):
    rows = spark.createDataFrame([(i, text, "clash") for i, text in queries], QUERIES)
    return sorted((tuple(r) for r in lexical_search.best_documents(
        documents(spark, docs).repartition(3), rows, most).collect()), key=str)


def test_ranks_like_plain_python(spark, monkeypatch):
    docs = list(enumerate([*ODD, *[prose(i, 5 + i % 70) for i in range(700)], *[prose(3, 40)] * 30]))
    docs += [(None, prose(4)), (5, prose(5)), (5, prose(5))]
    queries = [(i, prose(i, 12)) for i in range(30)] + [
        (30, None), (31, "?!"), (32, "lor LOR lor Élité élité 日本"), (33, prose(1, 12)), (33, prose(1, 12)), (None, "lor")]
    assert found(spark, docs, queries) == expected(docs, queries, 10)
    monkeypatch.setattr(lexical_search, "BLOCK", 100)  # many passes
    monkeypatch.setattr(lexical_search, "TOGETHER", 7)
    assert found(spark, docs, queries, 3) == expected(docs, queries, 3)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "lor")]) == []
    assert found(spark, [(1, "lor")], []) == []


def test_shared_sums_give_every_query_its_total():
    rng = random.Random(2)
    vocabulary = [f"t{i}".encode() for i in range(60)]
    common = rng.sample(vocabulary, 8)
    queries = [[*common, *rng.choices(vocabulary, k=rng.randint(0, 25))] for _ in range(80)] + [[vocabulary[0]]]
    sums = lexical_search.SharedSums(queries)
    earned = np.array([[rng.randrange(10**6) for _ in range(5)] for _ in sums.terms])
    wanted = np.array([sum(earned[sums.terms[t]] for t in query) for query in queries])
    assert (sums.totals(earned) == wanted).all()
    additions = sum(len(members) - 1 for members in sums.nodes)
    assert additions < 0.8 * sum(len(query) - 1 for query in queries)

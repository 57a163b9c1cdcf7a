"""The text categoriser against a plain-Python version of the same definitions.

The tables are small and made up for the test: merchant phrases in a few
classes, ledger rows with blank, punctuation-only, accented, CJK and
number-led descriptions, label variants and a class with a single row.
"""

from __future__ import annotations

import math
import os
import re
import tempfile
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerspark import jobs
from ledgerspark.operators.corpus import split_quotas
from ledgerspark.functions.text import ENGLISH_STOP_WORDS, NOISE_WORDS, clean_description
from ledgerspark.operators.categorizer import KEYWORD_PHRASES
from tests.tables import ledger_row, write_tables

PHRASES = [
    (1, "Starbucks Coffee", "Food & Dining"), (2, "coffee shop", "Food & Dining"),
    (3, "Pizza Hut delivery", "Food & Dining"), (4, "burger king", "Food & Dining"),
    (5, "coffee shop", "Food & Dining"), (6, "Whole Foods Market", "Groceries"),
    (7, "grocery store", "Groceries"), (8, "Kroger grocery", "Groceries"),
    (9, "farmers market", "Groceries"), (10, "Shell gas station", "Gas"),
    (11, "gas station fuel", "Gas"), (12, "Chevron fuel", "Gas"),
    (13, "Netflix subscription", "Entertainment"), (14, "movie theater", "Entertainment"),
    (15, "spotify subscription", "Entertainment"), (16, "electric bill", "Bills & Utilities"),
]

LEDGER = [
    ledger_row(100, 1, -5.5, "STARBUCKS #12345 PURCHASE POS DEBIT", "Food & Dining"),
    ledger_row(101, 1, -40.0, "Whole Foods Market 0042", "Groceries"),
    ledger_row(102, 1, -40.0, "Whole Foods Market 0042", "groceries"),
    ledger_row(103, 2, -30.0, " 123 Main St Cafe", None),
    ledger_row(104, 2, -3.0, "Café", ""),
    ledger_row(105, 2, -9.0, "PAYMENT", None),
    ledger_row(106, 3, -1.0, "   ", None),
    ledger_row(107, 3, -1.0, "", "Other"),
    ledger_row(108, 3, -2.0, "!!!", None),
    ledger_row(109, 3, -12.0, "\tshell\t gas  station #9", "Gas"),
    ledger_row(110, 4, 2500.0, "Salary deposit", "Income"),
    ledger_row(111, 4, -15.0, "咖啡 coffee shop", None),
    ledger_row(112, 4, -7.0, "netflix.com subscription", "Entertainment"),
    ledger_row(113, 4, -7.0, "kroger grocery 77 fuel", "Other"),
    ledger_row(114, 5, -60.0, "CHEVRON 0099 fuel", "Gas"),
    ledger_row(115, 5, -60.0, "zzqx unknown merchant", None),
    ledger_row(116, 5, float("nan"), "movie theater tickets", "Entertainment"),
]


def clean(text):
    if text is None or text == "":
        return ""
    s = text.lower()
    s = "".join(ch if (ch.isascii() and ch.isalnum()) or ch.isspace() else " " for ch in s)
    s = " ".join(s.split())
    for word in NOISE_WORDS:
        s = s.replace(word, "")
    s = re.sub(r"^[0-9]+ *", "", s)
    return " ".join(s.split())


def terms(cleaned):
    stop = set(ENGLISH_STOP_WORDS)
    tokens = [t for t in re.findall(r"\b[a-zA-Z]{2,}\b", cleaned, flags=re.ASCII)
              if t not in stop]
    return Counter(tokens + [f"{a} {b}" for a, b in zip(tokens, tokens[1:])])


def training_table():
    rows = [("seed", rid, clean(d), c) for rid, d, c in PHRASES]
    for r in LEDGER:
        desc, cat = r[4], r[5]
        if cat is not None and cat != "Other" and desc:
            rows.append(("ledger", r[0], clean(desc), cat))
    rows = [r for r in rows if r[2] != ""]
    counts = Counter(r[3] for r in rows)
    return [r for r in rows if counts[r[3]] >= 2]


def vocabulary(table):
    n = len(table)
    df, total = Counter(), Counter()
    for r in table:
        tc = terms(r[2])
        for t, k in tc.items():
            df[t] += 1
            total[t] += k
    kept = [t for t in df if df[t] >= 2 and df[t] <= 0.95 * n]
    kept.sort(key=lambda t: (-total[t], t))
    kept = kept[:5000]
    return {t: (df[t], total[t], math.log((1 + n) / (1 + df[t])) + 1) for t in kept}


def weights(cleaned, vocab):
    raw = {t: k * vocab[t][2] for t, k in terms(cleaned).items() if t in vocab}
    norm = math.sqrt(sum(v * v for v in raw.values()))
    return {t: v / norm for t, v in raw.items()} if norm > 0 else {}


def naive_bayes(table, vocab):
    n = len(table)
    counts = Counter(r[3] for r in table)
    s = defaultdict(lambda: defaultdict(float))
    for r in table:
        for t, w in weights(r[2], vocab).items():
            s[r[3]][t] += w
    params = {}
    for c, nc in counts.items():
        denom = sum(s[c].values()) + len(vocab)
        params[c] = (math.log(nc / n), {t: math.log((s[c][t] + 1) / denom) for t in vocab})
    return params


@pytest.fixture(scope="module")
def folder(spark):
    return write_tables(spark, {"labelled_phrases": PHRASES, "ledger": LEDGER})


def test_clean_descriptions(spark, folder):
    got = {r["id"]: r["description_clean"] for r in jobs.clean_descriptions(spark, folder).collect()}
    assert got == {r[0]: clean(r[4]) for r in LEDGER}
    assert got[100] == "starbucks 12345"
    assert got[110] == "salary deit"
    assert got[103] == "main st cafe"
    assert got[104] == "caf"
    assert got[105] == ""


def test_tokenize_descriptions(spark, folder):
    got = {(r["id"], r["term"]): r["count"]
           for r in jobs.tokenize_descriptions(spark, folder).collect()}
    want = {(r[0], t): k for r in LEDGER for t, k in terms(clean(r[4])).items()}
    assert got == want


def test_training_corpus_and_rare_classes(spark, folder):
    got = sorted(tuple(r) for r in jobs.drop_rare_classes(spark, folder)
                 .select("source", "row_id", "description_clean", "category").collect())
    assert got == sorted(training_table())
    # "groceries" (a label variant) and "Bills & Utilities" have one row each.
    assert {r[3] for r in got} == {"Food & Dining", "Groceries", "Gas", "Entertainment"}


def test_tfidf_vocabulary(spark, folder):
    want = vocabulary(training_table())
    got = {r["term"]: (r["df"], r["total"], r["idf"])
           for r in jobs.tfidf_vocabulary(spark, folder).collect()}
    assert set(got) == set(want)
    for t, (df, total, idf) in want.items():
        assert got[t][:2] == (df, total)
        assert got[t][2] == pytest.approx(idf, rel=1e-12)


def test_tfidf_vectors(spark, folder):
    table = training_table()
    vocab = vocabulary(table)
    want = {(r[0], r[1], t): w for r in table for t, w in weights(r[2], vocab).items()}
    got = {(r["source"], r["row_id"], r["term"]): r["weight"]
           for r in jobs.tfidf_vectors(spark, folder).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k] == pytest.approx(w, rel=1e-9)


def test_train_naive_bayes(spark, folder):
    table = training_table()
    params = naive_bayes(table, vocabulary(table))
    got = jobs.train_naive_bayes(spark, folder).collect()
    assert len(got) == len(params) * len(vocabulary(table))
    for r in got:
        prior, theta = params[r["category"]]
        assert r["log_prior"] == pytest.approx(prior, rel=1e-9)
        assert r["log_theta"] == pytest.approx(theta[r["term"]], rel=1e-9)


def test_categorize_descriptions(spark, folder):
    table = training_table()
    vocab = vocabulary(table)
    params = naive_bayes(table, vocab)
    got = {r["id"]: r for r in jobs.categorize_descriptions(spark, folder).collect()}
    assert set(got) == {r[0] for r in LEDGER}
    for r in LEDGER:
        row = got[r[0]]
        desc = r[4]
        if desc is None or desc.strip() == "":
            assert (row["category"], row["confidence"], row["error"]) == \
                ("Other", 0.0, "empty description")
            assert row["alternatives"] == []
            continue
        cleaned = clean(desc)
        assert row["description_clean"] == cleaned
        if cleaned == "":
            assert (row["category"], row["confidence"], row["error"]) == \
                ("Other", 0.5, "empty after cleaning")
            continue
        w = weights(cleaned, vocab)
        scores = {c: p + sum(v * theta[t] for t, v in w.items())
                  for c, (p, theta) in params.items()}
        top = max(scores.values())
        z = sum(math.exp(s - top) for s in scores.values())
        probs = sorted(((math.exp(s - top) / z, c) for c, s in scores.items()),
                       key=lambda x: (-x[0], x[1]))
        assert row["error"] is None
        assert row["category"] == probs[0][1]
        assert row["confidence"] == pytest.approx(probs[0][0], rel=1e-9)
        alts = [(a["category"], a["probability"]) for a in row["alternatives"]]
        assert [a[0] for a in alts] == [c for _, c in probs[1:4]]
        for (_, p), (q, _) in zip(alts, probs[1:4]):
            assert p == pytest.approx(q, rel=1e-9)


def test_stratified_split_laws(spark, folder):
    table = training_table()
    n = len(table)
    test_size = math.ceil(0.2 * n)
    got = jobs.stratified_split(spark, folder).collect()
    assert len(got) == n
    tests = Counter(r["category"] for r in got if r["split"] == "test")
    assert sum(tests.values()) == test_size
    counts = Counter(r[3] for r in table)
    if test_size >= len(counts):
        base = {c: math.floor(test_size * k / n) for c, k in counts.items()}
        left = test_size - sum(base.values())
        order = sorted(counts, key=lambda c: (-(test_size * counts[c] % n), c))
        for c in order[:left]:
            base[c] += 1
        assert dict(tests) == {c: q for c, q in base.items() if q > 0}
    again = jobs.stratified_split(spark, folder).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_equal_fractions_go_to_the_first_class_names(spark):
    counts = spark.createDataFrame([("A", 7), ("B", 2), ("C", 11)], "category string, row_count long")
    quotas = {r["category"]: r["quota"] for r in split_quotas(counts).collect()}
    assert quotas == {"A": 2, "B": 0, "C": 2}  # 1.4, 0.4 and 2.2 of 4 rows


def test_label_distribution(spark, folder):
    rows = jobs.label_distribution(spark, folder).collect()
    corpus = [("seed", rid, clean(d), c) for rid, d, c in PHRASES]
    corpus += [("ledger", r[0], clean(r[4]), r[5]) for r in LEDGER
               if r[5] is not None and r[5] != "Other" and r[4]]
    counts = Counter(c for _, _, text, c in corpus if text != "")
    assert {r["category"]: r["row_count"] for r in rows} == dict(counts)
    assert {r["n_classes"] for r in rows} == {len(counts)}


def test_keyword_categorize_laws(spark, folder):
    classes = {c for _, c in KEYWORD_PHRASES}
    got = {r["id"]: r for r in jobs.keyword_categorize(spark, folder).collect()}
    assert set(got) == {r[0] for r in LEDGER}
    for row in got.values():
        assert row["category"] in classes | {"Other"}
        assert 0 < row["confidence"] <= 1


def test_training_text_is_cleaned_once(spark, folder):
    plan = jobs.training_corpus(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("autopay") == 2  # once for the phrases, once for the ledger


def test_patterns_add_little_to_the_time_of_cleaning(spark):
    # Merchant texts made up for the test.
    text = F.format_string("CHECKCARD %s Quomer Gift-Shop #%s", F.col("id"), F.col("id") % 977)
    rows = spark.range(400_000, numPartitions=4).select(text.alias("description"))

    def seconds(column):
        def once():
            start = time.perf_counter()
            rows.select(column.alias("x")).write.format("noop").mode("overwrite").save()
            return time.perf_counter() - start
        return min(once() for _ in range(4))

    without_patterns = F.lower("description")
    for word in NOISE_WORDS:
        without_patterns = F.replace(without_patterns, F.lit(word), F.lit(""))
    assert seconds(clean_description(F.col("description"))) < 3 * seconds(without_patterns)

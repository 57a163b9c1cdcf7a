"""Fitted models: least squares against NumPy, held-out accuracy, and a reproducible cold-start ledger.

The labelled phrases below are made up for the test: three classes with
their own words, so a working categoriser separates them on held-out rows.
"""

from __future__ import annotations

import os
import statistics
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerspark import jobs
from ledgerspark.operators.monthly import feature_names
from ledgerspark.sources import synthetic
from tests.compare import data_dir
from tests.tables import write_tables

WORDS = {
    "Food & Dining": ["pizza", "burger", "sushi", "bistro", "noodle", "taco", "bakery"],
    "Gas": ["shell", "chevron", "fuel", "petrol", "exxon", "diesel", "texaco"],
    "Entertainment": ["netflix", "cinema", "concert", "spotify", "theater", "arcade", "museum"],
}


def _phrases():
    rows, rid = [], 0
    for cat, words in WORDS.items():
        for i, w in enumerate(words):
            for j in range(5):
                other = words[(i + j + 1) % len(words)]
                rid += 1
                rows.append((rid, f"{w} {other}" if j else w.upper(), cat))
    return rows


@pytest.fixture(scope="module")
def phrase_folder(spark):
    return write_tables(spark, {"labelled_phrases": _phrases()})


@pytest.mark.parametrize("job", ["train_logistic", "train_forest_classifier"])
def test_categoriser_held_out_accuracy(spark, phrase_folder, job):
    rows = getattr(jobs, job)(spark, phrase_folder).collect()
    split = {(r["source"], r["row_id"]): r["split"]
             for r in jobs.stratified_split(spark, phrase_folder).collect()}
    assert {(r["source"], r["row_id"]) for r in rows} == \
        {k for k, v in split.items() if v == "test"}
    accuracy = sum(r["label"] == r["prediction"] for r in rows) / len(rows)
    assert accuracy >= 0.9
    assert all(1 / len(WORDS) <= r["confidence"] <= 1 for r in rows)


def test_naive_bayes_report(spark, phrase_folder):
    report = {r["label"]: r for r in jobs.classification_report(spark, phrase_folder).collect()}
    assert report["accuracy"]["f1"] >= 0.9
    per_class = [report[c] for c in WORDS]
    total = sum(r["support"] for r in per_class)
    weighted_recall = sum(r["recall"] * r["support"] for r in per_class) / total
    assert weighted_recall == pytest.approx(report["accuracy"]["f1"], rel=1e-9)


def test_top_terms_laws(spark, phrase_folder):
    rows = jobs.top_terms(spark, phrase_folder, top_n=5).collect()
    vocab = {r["term"] for r in jobs.tfidf_vocabulary(spark, phrase_folder).collect()}
    groups = {}
    for r in rows:
        assert r["term"] in vocab
        groups.setdefault((r["model_type"], r["class"]), []).append(r)
    assert {m for m, _ in groups} == {"logistic_regression", "random_forest"}
    for (model, cls), rs in groups.items():
        assert (cls is None) == (model == "random_forest")
        rs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rs] == list(range(1, len(rs) + 1)) and len(rs) <= 5
        assert all(a["value"] >= b["value"] for a, b in zip(rs, rs[1:]))


def test_linear_forecaster_is_min_norm_least_squares(spark):
    folder = data_dir("sf0.01")
    names = feature_names()
    feats = jobs.forecast_features(spark, folder).toPandas()
    ok = jobs.trainable_series(spark, folder).where("trainable").select(
        "user_id", "category").toPandas()
    train = feats.merge(ok, on=["user_id", "category"])
    scaling = jobs.standardize_features(spark, folder).toPandas()
    coef = jobs.train_linear_forecaster(spark, folder).toPandas()
    assert set(coef["category"]) == set(train["category"])
    for cat, rows in train.groupby("category"):
        sc = scaling[scaling["category"] == cat].set_index("feature").loc[names]
        x = (rows[names].astype(float).to_numpy() - sc["mean"].to_numpy()) / sc["scale"].to_numpy()
        y = rows["target"].astype(float).to_numpy()
        xc, yc = x - x.mean(axis=0), y - y.mean()
        beta = np.linalg.lstsq(xc, yc, rcond=None)[0]
        got = coef[coef["category"] == cat].set_index("feature")["coefficient"]
        fitted = x @ got.loc[names].to_numpy() + got["intercept"]
        best = x @ beta + (y.mean() - x.mean(axis=0) @ beta)
        scale = max(1.0, float(np.abs(y).max()))
        assert np.allclose(fitted, best, atol=1e-6 * scale)
        assert np.linalg.norm(got.loc[names].to_numpy()) <= np.linalg.norm(beta) * (1 + 1e-6) + 1e-9


def test_synthetic_ledger_is_reproducible(spark):
    users = [(i, f"u{i}@example.com", None) for i in (1, 2, 5)]
    folder = write_tables(spark, {"app_users": users})
    first = jobs.synthetic_ledger(spark, folder).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = jobs.synthetic_ledger(spark, folder).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    key = ["id"]
    pd.testing.assert_frame_equal(first.sort_values(key).reset_index(drop=True),
                                  again.sort_values(key).reset_index(drop=True))
    assert first["id"].is_unique
    assert set(first["user_id"]) == {1, 2, 5}
    income = first["category"] == "Income"
    assert (first.loc[income, "amount"] > 0).all() and (first.loc[~income, "amount"] < 0).all()
    per_month = Counter(zip(first["user_id"], first["category"]))
    assert all(n >= 24 for n in per_month.values())



def test_synthetic_users_are_dealt_to_several_tasks(spark):
    users = spark.range(1, 1601)
    rows = synthetic.synthetic_ledger(users, ["Gas"], months=1)
    tasks = rows.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("user_id").alias("n")).collect()
    assert len(tasks) == 4 and sum(r["n"] for r in tasks) == 1600


def test_model_store_round_trip(spark):
    folder = data_dir("sf0.001")
    target = os.path.join(str(spark.sparkContext.getCheckpointDir()), "model-store-test")
    first = jobs.model_store(spark, folder, target=target).collect()
    again = jobs.model_store(spark, folder, target=target).collect()
    assert sorted(r["model_name"] for r in first) == ["budget_predictor", "expense_categorizer"]
    assert all(r["trained_now"] for r in first) and not any(r["trained_now"] for r in again)
    assert {r["model_name"]: (r["version"], r["classes"]) for r in first} == \
        {r["model_name"]: (r["version"], r["classes"]) for r in again}


def test_cross_validate_laws(spark, phrase_folder):
    rows = jobs.cross_validate(spark, phrase_folder).collect()
    n = len(_phrases())
    assert len(rows) == min(5, n // 10)
    assert sum(r["n_rows"] for r in rows) == n
    accs = [r["accuracy"] for r in rows]
    assert all(r["cv_mean"] == pytest.approx(statistics.fmean(accs), rel=1e-12) for r in rows)
    assert all(r["cv_std"] == pytest.approx(statistics.pstdev(accs), abs=1e-12) for r in rows)
    assert statistics.fmean(accs) >= 0.9

"""Saved models score as they did when fitted, and are not fitted again.

The phrases and monthly amounts are made up for the test.
"""

import os
import tempfile

import numpy as np
import pytest

from ledgerspark import jobs
from ledgerspark.operators.monthly import feature_names
from tests.tables import ledger_row, write_tables

PHRASES = [(i, f"{a} {b}", c) for i, (a, b, c) in enumerate(
    (a, b, c) for c, words in (("Gas", ["shell", "fuel", "exxon", "petrol"]),
                               ("Shopping", ["amazon", "target", "mall", "outlet"]))
    for a in words for b in words)]


def history(user, category, months, first=1):
    return [ledger_row(first + 2 * m + k, user, -(50.0 + (m * 37 + k * 11 + user) % 23), "made-up shop", category,
                       date=f"{2021 + m // 12}-{m % 12 + 1:02d}-{5 + 9 * k:02d}")
            for m in range(months) for k in (0, 1)]


def test_stored_categorizers_score_without_fitting_again(spark):
    folder = write_tables(spark, {"labelled_phrases": PHRASES, "ledger": [
        ledger_row(1, 1, -1.0, "SHELL fuel"), ledger_row(2, 1, -1.0, "amazon mall"), ledger_row(3, 1, -1.0, " "),
        ledger_row(4, 1, -1.0, "123"), ledger_row(5, 1, -1.0, "shell FUEL")]})
    target = tempfile.mkdtemp(prefix="store-")
    first = sorted(map(tuple, jobs.score_stored_categorizers(spark, folder, target=target).collect()))
    assert first == sorted(map(tuple, jobs.score_stored_categorizers(spark, folder, target=target).collect()))
    assert len(first) == 15 and all(len(os.listdir(f"{target}/{kind}")) == 1 for kind in os.listdir(target))
    fresh = {r["id"]: r for r in jobs.categorize_descriptions(spark, folder).collect()}
    for id_, kind, category, confidence, alternatives, error, _ in first:
        assert category == {1: "Gas", 2: "Shopping", 5: "Gas"}.get(id_, "Other")
        assert (error is None) == (id_ in (1, 2, 5)) and len(alternatives) == (error is None)
        if kind == "naive_bayes":
            assert confidence == pytest.approx(fresh[id_]["confidence"], rel=1e-12)
        elif error is None:
            assert confidence + alternatives[0]["probability"] == pytest.approx(1)


def test_saved_forecasters_forecast_with_intervals(spark):
    folder = write_tables(spark, {"ledger": history(1, "Shopping", 16) + history(2, "Shopping", 16, 100)})
    target = tempfile.mkdtemp(prefix="store-")
    first = sorted(map(tuple, jobs.forecast_with_intervals(spark, folder, target=target).collect()))
    assert first == sorted(map(tuple, jobs.forecast_with_intervals(spark, folder, target=target).collect()))
    assert [(r[0], r[2]) for r in first] == [(u, k) for u in (1, 2) for k in ("linear_regression", "random_forest")]
    names = feature_names()
    coefficients = jobs.train_linear_forecaster(spark, folder).toPandas().set_index("feature")["coefficient"]
    scaling = jobs.standardize_features(spark, folder).toPandas().set_index("feature").loc[names]
    rows = jobs.forecast_features(spark, folder).toPandas().sort_values("month_start")
    for user, _, kind, month, amount, lower, upper, _, _, average, months in first:
        own = rows[rows["user_id"] == user]
        spread = 1.96 * own["target"].std(ddof=0)
        assert (month, months) == (own["month_start"].iloc[-1], len(own))
        assert average == pytest.approx(own["target"].mean(), abs=0.006)
        assert (lower, upper) == pytest.approx((max(0, amount - spread), amount + spread), abs=0.02)
        if kind == "linear_regression":
            x = (own[names].astype(float).iloc[-1].to_numpy() - scaling["mean"].to_numpy()) / scaling["scale"].to_numpy()
            expected = np.dot(x, coefficients.loc[names].to_numpy()) + coefficients["intercept"]
            assert amount == pytest.approx(max(0, expected), abs=0.006)


def test_retraining_carries_over_the_forests_of_untrained_categories(spark):
    day = None
    users = [(1, "a@x.org", day)]
    full = write_tables(spark, {"app_users": users, "ledger": history(1, "Shopping", 16)})
    other = write_tables(spark, {"app_users": users, "ledger": history(1, "Gas", 16)})
    target = tempfile.mkdtemp(prefix="retrain-")
    seen = []
    for folder in (full, other, full):
        rows = jobs.retrain_forecaster(spark, folder, target=target).collect()
        seen.append({r["category"]: r["source"] for r in rows if r["source"] != "none"})
    assert seen == [{"Shopping": "new"}, {"Gas": "new", "Shopping": "previous"},
                    {"Shopping": "new", "Gas": "previous"}]

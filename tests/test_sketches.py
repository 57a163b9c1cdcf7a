"""Approximate per-user statistics held to their stated error bounds.

The rows are made up for the test: one user with thousands of distinct
amounts and merchant texts, small users, a user whose texts clean to
nothing, and non-finite amounts that must be left out.
"""

from __future__ import annotations

import math
import random

from ledgerspark import jobs
from tests.tables import ledger_row, write_tables
from tests.test_categoriser import clean


def _rows():
    rng = random.Random(11)
    rows, rid = [], 0

    def add(user, amount, text):
        nonlocal rid
        rid += 1
        rows.append(ledger_row(rid, user, amount, text, "Other"))
    for i in range(6000):
        add(1, -round(rng.lognormvariate(3, 1.5), 2), f"MERCHANT {rng.randrange(4000)} store")
    for i in range(40):
        add(2, -float(i % 7), f"shop {chr(97 + i % 5)}")
    add(3, -5.0, "!!!")
    add(3, float("nan"), "1234")
    add(4, float("inf"), "x")
    return rows


def test_quantiles_within_rank_error(spark):
    rows = _rows()
    folder = write_tables(spark, {"ledger": rows})
    got = {r["user_id"]: r for r in jobs.approx_amount_quantiles(spark, folder).collect()}
    users = {r[1] for r in rows if math.isfinite(r[3])}
    assert set(got) == users
    for user in users:
        a = sorted(abs(r[3]) for r in rows if r[1] == user and math.isfinite(r[3]))
        n = len(a)
        row = got[user]
        values = [row["p25"], row["p50"], row["p75"], row["p95"]]
        assert values == sorted(values)
        for q, v in zip([0.25, 0.5, 0.75, 0.95], values):
            assert v in a
            below = sum(1 for x in a if x < v)
            at_most = sum(1 for x in a if x <= v)
            assert below <= math.ceil(q * n + 0.01 * n)
            assert at_most >= math.floor(q * n - 0.01 * n)


def test_distinct_merchants_within_error(spark):
    rows = _rows()
    folder = write_tables(spark, {"ledger": rows})
    got = {r["user_id"]: r["distinct_merchants"]
           for r in jobs.approx_distinct_merchants(spark, folder).collect()}
    assert set(got) == {r[1] for r in rows}
    for user in got:
        exact = len({clean(r[4]) for r in rows if r[1] == user} - {""})
        assert abs(got[user] - exact) <= 0.1 * exact
    assert got[3] == 0

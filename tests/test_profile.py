"""Exact per-user median of absolute amounts against Python's statistics.median.

The rows are made up for the test: one user with many repeated and spread
amounts across several orders of magnitude, users with one row, two rows,
only zeros, and non-finite amounts that must be left out.
"""

from __future__ import annotations

import math
import random
import statistics

import pytest

from ledgerspark import jobs
from tests.tables import ledger_row, write_tables


def _ledger():
    rng = random.Random(7)
    rows, rid = [], 0
    amounts = {
        1: [round(rng.choice([-1, 1]) * 10 ** rng.uniform(-2, 5), 2) for _ in range(1500)]
        + [-12.5] * 300 + [0.0] * 20,
        2: [-40.0],
        3: [-3.0, 5.0],
        4: [0.0, -0.0, 0.0],
        5: [-7.0, float("nan"), float("inf"), 1.0, -2.0],
    }
    for user, values in amounts.items():
        for a in values:
            rid += 1
            rows.append(ledger_row(rid, user, a, f"row {rid}", "Other"))
    return rows, amounts


def test_median_matches_python(spark):
    rows, amounts = _ledger()
    folder = write_tables(spark, {"ledger": rows})
    got = {r["user_id"]: r["median_amount"] for r in jobs.amount_profile(spark, folder).collect()}
    for user, values in amounts.items():
        finite = [abs(a) for a in values if math.isfinite(a)]
        assert got[user] == pytest.approx(statistics.median(finite), rel=1e-12, abs=0.0)

"""Unusual expenses, recurring payments and comparison with other users, against plain Python.

The ledger rows are made up for the test: regular and irregular series, several
entries on one day, missed payments, changing reference numbers, equal amounts
with an outlier, non-finite amounts, missing labels and users without peers.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal
from statistics import median

import pytest

from ledgerspark import jobs
from ledgerspark.schema import INCOME, STANDARD_CATEGORIES
from tests.tables import ledger_row, write_tables
from tests.test_categoriser import clean


def _rows():
    rng, rows = random.Random(11), []

    def add(user, amount, text, category, day):
        rows.append(ledger_row(len(rows) + 1, user, amount, text, category, day.isoformat()))

    start = dt.date(2023, 1, 30)
    for i in range(9):
        add(1, -9.99, f"RECURRING PAYMENT Vin Streaming #{i}4", "Entertainment", start + dt.timedelta(30 * i + i % 3))
        add(1, -40.0 - i, "Gym", "Healthcare", start + dt.timedelta(7 * i + (21 if i > 5 else 0)))
        add(2, -5.0, "Corner shop", None, start + dt.timedelta(i * i * 3))
        add(2, -800.0, "Rent", "", start + dt.timedelta(31 * i))
        add(2, -3.0, "daily paper", "Other", start + dt.timedelta(i))
    add(1, -9.99, "vin streaming", "Entertainment", start)
    add(2, -600.0, "yearly club", "Travel", start)
    add(2, -600.0, "yearly club", "Travel", start + dt.timedelta(365))
    for gap in (0, 10, 25):  # a median gap between two days
        add(3, -12.5, "Box 7 order", "Shopping", start + dt.timedelta(gap))
    for gap in (0, 8, 15, 23, 30):
        add(3, -1.25, "Soap refill", "Shopping", start + dt.timedelta(gap))
    for user in (1, 2, 3, 4):
        for i in range(60):
            category = rng.choice(["Groceries", "Gas", "groceries", None, "Income"])
            add(user, rng.choice([-1, -1, -1, 1]) * round(rng.lognormvariate(3, 1.3), 2), f"{rng.randrange(99)}", category,
                start + dt.timedelta(rng.randrange(300)))
    for amount in [-20.0] * 11 + [-30.0, -30.01, float("nan"), float("-inf")]:
        add(5, amount, "!!", "Utilities", start)
    return rows


ROWS = _rows()


@pytest.fixture(scope="module")
def folder(spark):
    return write_tables(spark, {"ledger": ROWS})


def _expenses():
    return [r for r in ROWS if math.isfinite(r[3]) and r[3] < 0]


def test_unusual_transactions(spark, folder):
    groups = defaultdict(list)
    for r in _expenses():
        groups[r[1], r[5] or "Other"].append(r)
    expected = {}
    for (_, category), rows in groups.items():
        typical = median(-r[3] for r in rows)
        spread = max(median(abs(-r[3] - typical) for r in rows), typical / 10)
        for r in rows:
            if len(rows) >= 10 and (-r[3] - typical) / spread > 5:
                expected[r[0]] = (r[1], category, r[8], r[3], typical, pytest.approx((-r[3] - typical) / spread))
    found = {r["id"]: tuple(r)[1:] for r in jobs.unusual_transactions(spark, folder).collect()}
    assert found == expected
    assert [amount for user, _, _, amount, _, _ in found.values() if user == 5] == [-30.01]


def test_recurring_payments(spark, folder):
    series = defaultdict(list)
    for r in _expenses():
        name = " ".join(w for w in clean(r[4]).split() if not any(c.isdigit() for c in w))
        if name:
            series[r[1], name].append(r)
    expected = {}
    for key, rows in series.items():
        days = sorted({r[8] for r in rows})
        gaps = [(b - a).days for a, b in zip(days, days[1:])]
        if len(days) < 3 or not 7 <= median(gaps) <= 366:
            continue
        interval = median(gaps)
        if sum(abs(g - interval) <= interval / 4 for g in gaps) < 0.75 * len(gaps):
            continue
        typical = median(-r[3] for r in rows)
        expected[key] = (len(days), days[0], days[-1], interval, days[-1] + dt.timedelta(math.floor(interval + 0.5)),
                         typical, pytest.approx(typical * 365 / interval))
    found = {(r["user_id"], r["merchant"]): tuple(r)[2:] for r in jobs.recurring_payments(spark, folder).collect()}
    assert found == expected
    assert {(1, "vin streaming"), (1, "gym"), (2, "rent"), (3, "soap refill")} <= set(found)
    assert not {(2, "corner shop"), (2, "daily paper"), (2, "yearly club")} & set(found)


def test_compare_with_peers(spark, folder):
    months = defaultdict(lambda: defaultdict(Decimal))
    standard = {name for name, _ in STANDARD_CATEGORIES}
    for r in ROWS:
        if r[5] in standard and math.isfinite(r[3]) and (r[3] > 0 if r[5] == INCOME else r[3] < 0):
            months[r[5], r[1]][r[8].replace(day=1)] += Decimal(repr(abs(r[3])))
    averages = defaultdict(dict)
    for (category, user), totals in months.items():
        mean = sum(totals.values()) / len(totals)
        averages[category][user] = float(mean.quantize(Decimal("0.01"), ROUND_HALF_EVEN))
    expected = {}
    for category, of_users in averages.items():
        for user, average in of_users.items():
            others = len(of_users) - 1
            less = sum(other < average for other in of_users.values())
            expected[user, category] = (average, len(of_users), median(of_users.values()),
                                        pytest.approx(100 * less / others) if others else None)
    found = {(r["user_id"], r["category"]): tuple(r)[2:] for r in jobs.compare_with_peers(spark, folder).collect()}
    assert found == expected


def test_empty_ledger(spark):
    folder = write_tables(spark, {})
    for job in (jobs.unusual_transactions, jobs.recurring_payments, jobs.compare_with_peers):
        assert job(spark, folder).count() == 0


def test_merchants_are_cleaned_once_per_read(spark, folder):
    plan = jobs.recurring_payments(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("autopay") == plan.count("Relation [") > 0

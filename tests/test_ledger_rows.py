"""Row-level ledger jobs against plain-Python versions of their rules.

The ledger rows are made up for the test: padded and empty labels, label
variants, null predictions, zero, NaN and infinite amounts, blank
descriptions and dates on both sides of the filter bounds.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from ledgerspark import jobs
from ledgerspark.operators import ledger_rows
from ledgerspark.sources.tables import read_table
from tests.tables import ledger_row, write_tables
from tests.test_categoriser import clean

ROWS = [
    ledger_row(1, 1, -10.0, "a", "Groceries", "2024-01-01"),
    ledger_row(2, 1, -11.0, "b", "Groceries", "2024-12-31"),
    ledger_row(3, 1, -12.0, "c", "Groceries", "2023-12-31"),
    ledger_row(4, 1, -13.0, "d", "Groceries ", "2024-06-01"),
    ledger_row(5, 1, -14.0, "e", "groceries", "2024-06-01", "Groceries", 0.7),
    ledger_row(6, 1, 0.0, "f", None, "2024-06-02", "Gas", 0.6),
    ledger_row(7, 2, float("nan"), "", "  ", "2024-06-03"),
    ledger_row(8, 2, float("inf"), "   ", "Other", "2024-06-04", None, None),
    ledger_row(9, 2, -1.0, "h", "other", "2025-01-01", "Shopping", 0.0),
    ledger_row(10, 1, 5.0, "i", "", "2024-02-02", None, None),
    ledger_row(11, 1, -2.0, "j", None, "2024-02-03", None, None),
]


@pytest.fixture(scope="module")
def folder(spark):
    return write_tables(spark, {"ledger": ROWS})


def test_filter_transactions(spark, folder):
    got = {r["id"] for r in jobs.filter_transactions(spark, folder).collect()}
    assert got == {1, 2}
    ledger = read_table(spark, folder, "ledger")
    everything = ledger_rows.filter_transactions(ledger, 1, None, None, None).collect()
    assert {r["id"] for r in everything} == {r[0] for r in ROWS if r[1] == 1}
    since = ledger_rows.filter_transactions(ledger, 1, None, "2024-06-01", None).collect()
    assert {r["id"] for r in since} == {r[0] for r in ROWS
                                         if r[1] == 1 and r[8] >= dt.date(2024, 6, 1)}


def test_resolve_category(spark, folder):
    got = {r["id"]: (r["resolved_category"], r["source"])
           for r in jobs.resolve_category(spark, folder).collect()}
    want = {}
    for r in ROWS:
        label = r[5].strip() if r[5] is not None else None
        if label:
            want[r[0]] = (label, "user")
        elif r[6] is not None:
            want[r[0]] = (r[6], "model")
        else:
            want[r[0]] = ("Other", "default")
    assert got == want


def test_labelled_rows(spark, folder):
    got = {r["id"] for r in jobs.labelled_rows(spark, folder).collect()}
    want = {r[0] for r in ROWS if r[5] is not None and r[5] != "Other"
            and r[4] is not None and r[4] != ""}
    assert got == want
    assert 9 in got and 10 in got and 8 not in got


def test_income_by_sign(spark, folder):
    got = {r["id"]: (r["category"], r["confidence"], r["rule_applied"])
           for r in jobs.income_by_sign(spark, folder).collect()}
    for r in ROWS:
        amount = r[3]
        if not math.isnan(amount) and amount >= 0:
            assert got[r[0]] == ("Income", 1.0, True)
        else:
            assert got[r[0]] == (r[5], r[7], False)


def test_transactions_page(spark, folder):
    ledger = read_table(spark, folder, "ledger")
    got = {r["id"]: (r["user_id"], r["rank"], r["total_count"])
           for r in ledger_rows.transactions_page(ledger, offset=1, limit=3).collect()}
    want = {}
    for user in {r[1] for r in ROWS}:
        mine = sorted((r for r in ROWS if r[1] == user), key=lambda r: (r[8], r[0]), reverse=True)
        for pos, r in enumerate(mine[1:4], start=2):
            want[r[0]] = (user, pos, len(mine))
    assert got == want


def test_history_gates(spark):
    rows = [ledger_row(i, 1, -1.0, "x", "Gas" if i % 2 else "Other") for i in range(1, 32)]
    rows += [ledger_row(100 + i, 2, -1.0, "" if i < 3 else "y", "Gas") for i in range(12)]
    rows += [ledger_row(200, 9, -1.0, "z", None)]
    users = [(1, "a@example.com", None), (2, "b@example.com", None), (3, "c@example.com", None)]
    folder = write_tables(spark, {"ledger": rows, "app_users": users})
    got = {r["user_id"]: tuple(r)[1:] for r in jobs.history_gates(spark, folder).collect()}
    want = {}
    for user in (1, 2, 3, 9):
        mine = [r for r in rows if r[1] == user]
        n = len(mine)
        labelled = sum(1 for r in mine if r[5] is not None and r[5] != "Other" and r[4] != "")
        retrain = n >= 20
        want[user] = (n, labelled, n >= 5, n >= 10, retrain, retrain and labelled >= 10,
                      retrain and n >= 30)
    assert got == want


def test_prepare_transactions(spark, folder):
    got = {r["id"]: r for r in jobs.prepare_transactions(spark, folder).collect()}
    assert set(got) == {r[0] for r in ROWS if math.isfinite(r[3])}
    for r in ROWS:
        if r[0] not in got:
            continue
        row, day, amount = got[r[0]], r[8], r[3]
        assert row["description_clean"] == clean(r[4])
        assert (row["year"], row["month"], row["day_of_month"]) == (day.year, day.month, day.day)
        assert row["day_of_week"] == day.weekday()
        assert row["is_weekend"] == (day.weekday() >= 5)
        assert (row["amount_abs"], row["is_expense"], row["is_income"]) == \
            (abs(amount), amount < 0, amount > 0)

"""Forecasting features over absolute amounts, against plain Python on amounts made up for the test."""

import math
from collections import defaultdict

import pytest

from ledgerspark import jobs
from tests.tables import ledger_row, write_tables


def test_features_over_absolute_amounts(spark):
    months = [m for m in range(12) if m != 4]  # a month without rows is skipped
    labels = {0: "Shopping", 1: None, 2: "", 3: "No such category"}
    ledger = [ledger_row(10 * m + k, 1, (-1) ** (m + k) * (10.0 * m + k), "x", labels[k % 4],
                         date=f"2023-{m + 1:02d}-{3 * k + 1:02d}") for m in months for k in range(7)]
    ledger.append(ledger_row(999, 1, float("nan"), "x", "Shopping", date="2023-05-01"))
    groups = defaultdict(lambda: defaultdict(list))
    for row in ledger:
        if row[5] != "No such category" and not math.isnan(row[3]):
            groups[row[5] or "Other"][row[8].replace(day=1)].append(row)
    expected = {}
    for category, by_month in groups.items():
        stats = []
        for month, rows in sorted(by_month.items()):
            n, total = len(rows), sum(abs(r[3]) for r in rows)
            means = [sum(x) / n for x in ([abs(r[3]) for r in rows], [r[8].weekday() for r in rows],
                                          [r[8].day for r in rows])]
            if len(stats) >= 6:
                angle = 2 * math.pi * month.month / 12
                expected[category, month] = [x for s in stats[-6:] for x in s] + [
                    math.sin(angle), math.cos(angle), month.month, sum(s[0] for s in stats[-3:]) / 3, total]
            stats.append([total, n, *means])
    found = {(r["category"], r["month_start"]): list(r)[3:]
             for r in jobs.forecast_features_v2(spark, write_tables(spark, {"ledger": ledger})).collect()}
    assert found.keys() == expected.keys() and len(found) == 10
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, abs=0.0051), key

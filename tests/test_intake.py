"""Intake of raw postings: validation rules, append-once, JSON export and the stacked history.

The postings below are made up for the test. They cover every rule:
cut-off and non-object bodies, blank descriptions, amounts that are
text, padded numbers, NaN and infinities, dates in other layouts or on
days that do not exist, extra keys, copies of one record and records
already in the ledger.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerspark import jobs
from ledgerspark.functions.money import as_double, exact, exact_mean
from ledgerspark.plans.ingest import intake_tables
from tests.tables import ledger_row, write_tables

T0 = dt.datetime(2025, 12, 1, 8, 0)


def body(**kw):
    return json.dumps(kw)


BODIES = [
    body(amount=-12.5, description=" Coffee ", category=" Groceries ", date="2025-12-03"),
    body(amount=" 42.10 ", description="Refund", date="2025-6-5"),
    body(amount="abc", description="x", date="2025-12-03"),
    body(amount="12d", description="x", date="2025-12-03"),
    body(amount="nan", description="x", date="2025-12-03"),
    body(amount="-Infinity", description="x", date="2025-12-03"),
    body(amount="$12.00", description="x", date="2025-12-03"),
    body(amount="1,234.50", description="x", date="2025-12-03"),
    body(amount=None, description="x", date="2025-12-03"),
    body(description="x", date="2025-12-03"),
    body(amount=5, description="   ", date="2025-12-03"),
    body(amount="abc", date="2025-12-03"),
    None,
    "{}",
    "[]",
    '{"amount": 1, "desc',
    body(amount=3, description="x", date="06/23/2025"),
    body(amount=3, description="x", date="2025-02-30"),
    body(amount=3, description="x", date="20251203"),
    body(amount=3, description="x", date="2025-12-03T10:00:00"),
    body(amount=3, description="x", date=""),
    body(amount=3, description="x", date=None),
    body(amount=3, description="x"),
    body(amount=0, description="Zero row", category="", date="2025-12-01"),
    body(amount="1e3", description="Bonus", category=None, date="2024-01-31"),
    json.dumps({"date": "2025-11-30", "memo": "m", "description": "Café 東京", "currency": "EUR",
                "amount": -7.25}, ensure_ascii=True),
    json.dumps({"description": "Café 東京", "amount": "-7.25", "date": "2025-11-29"},
               ensure_ascii=False),
    body(amount=-20, description="shell gas station", date="2025-12-02"),
    body(amount=-3, description="Stored already", date="2025-12-02"),
]

# (record_id, user_id, received_at offset in minutes, body index); record 28 arrives
# twice, later first in the file, and record 1000 is already in the ledger.
DELIVERIES = [(i + 1, 1 + i % 3, i, i) for i in range(len(BODIES) - 1)]
DELIVERIES += [(28, 2, 500, 27), (1000, 1, 30, 28)]

POSTINGS = [(rid, uid, T0 + dt.timedelta(minutes=m), BODIES[b]) for rid, uid, m, b in DELIVERIES]

LEDGER = [ledger_row(1000, 1, -3.0, "Stored already", "Other", "2025-12-02"),
          ledger_row(1001, 2, -8.0, "Tea", "Food & Dining", "2025-11-02")]

PHRASES = [(1, "coffee shop", "Food & Dining"), (2, "coffee", "Food & Dining"),
           (3, "shell gas", "Gas"), (4, "gas station", "Gas"), (5, "tokyo cafe", "Travel"),
           (6, "cafe", "Travel")]

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
DAY = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")


def validate(text):
    """(reason, description, amount, category, date) by the intake rules, first failure wins."""
    try:
        rec = json.loads(text) if text is not None else None
    except ValueError:
        rec = None
    if not isinstance(rec, dict) or not rec:
        return ("no_data", None, None, None, None)
    desc = rec.get("description")
    if desc is None or desc.strip() == "":
        return ("description_required", None, None, None, None)
    amount = rec.get("amount")
    if amount is None:
        return ("amount_required", None, None, None, None)
    if isinstance(amount, str):
        if not NUMBER.fullmatch(amount.strip()):
            return ("amount_not_number", None, None, None, None)
        amount = float(amount.strip())
    if not math.isfinite(float(amount)):
        return ("amount_not_number", None, None, None, None)
    date = rec.get("date")
    if date is None or date == "":
        return ("date_required", None, None, None, None)
    m = DAY.fullmatch(date)
    try:
        day = dt.date(*map(int, m.groups())) if m else None
    except ValueError:
        day = None
    if day is None:
        return ("date_format", None, None, None, None)
    cat = rec.get("category")
    cat = cat.strip() if isinstance(cat, str) and cat.strip() != "" else None
    return (None, desc.strip(), float(amount), cat, day)


@pytest.fixture(scope="module")
def folder(spark):
    return write_tables(spark, {"postings_raw": POSTINGS, "ledger": LEDGER,
                                "labelled_phrases": PHRASES})


def _first_deliveries():
    first = {}
    for rid, uid, at, text in POSTINGS:
        if rid not in first or at < first[rid][1]:
            first[rid] = (uid, at, text)
    return first


def test_validate_transactions(spark, folder):
    got = Counter(
        (r["record_id"], r["accepted"], r["reject_reason"], r["description"], r["amount"],
         r["category"], r["date"])
        for r in jobs.validate_transactions(spark, folder).collect())
    want = Counter()
    for rid, _, _, text in POSTINGS:
        reason, *fields = validate(text)
        want[(rid, reason is None, reason, *fields)] += 1
    assert got == want
    reasons = {k[2] for k in want}
    assert reasons == {None, "no_data", "description_required", "amount_required",
                       "amount_not_number", "date_required", "date_format"}


def test_history_union_keeps_every_delivery(spark, folder):
    rows = jobs.history_union(spark, folder).collect()
    accepted = [p for p in POSTINGS if validate(p[3])[0] is None]
    assert len(rows) == len(LEDGER) + len(accepted)
    assert Counter(r["id"] for r in rows) == Counter(
        [r[0] for r in LEDGER] + [p[0] for p in accepted])


def test_append_ledger_once(spark, folder):
    target = tempfile.mkdtemp(prefix="append-")
    first = {r["id"]: r for r in jobs.append_ledger(spark, folder, target=target).collect()}
    again = {r["id"]: r for r in jobs.append_ledger(spark, folder, target=target).collect()}
    assert first == again
    want = {}
    for rid, (uid, at, text) in _first_deliveries().items():
        reason, desc, amount, cat, day = validate(text)
        if reason is None and rid not in {r[0] for r in LEDGER}:
            want[rid] = (uid, amount, desc, cat or "Other", day, at)
    new = {i: r for i, r in first.items() if i not in {x[0] for x in LEDGER}}
    assert {i: (r["user_id"], r["amount"], r["description"], r["category"], r["date"],
                r["created_at"]) for i, r in new.items()} == want
    assert len(first) == len(LEDGER) + len(want)


def test_ingest_postings_once(spark, folder):
    target = tempfile.mkdtemp(prefix="ingest-")
    first = jobs.ingest_postings(spark, folder, target=target).collect()
    again = jobs.ingest_postings(spark, folder, target=target).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    ids = [r["id"] for r in first]
    assert len(ids) == len(set(ids))
    stored = {r[0] for r in LEDGER}
    want = {rid for rid, (_, _, text) in _first_deliveries().items()
            if validate(text)[0] is None and rid not in stored}
    assert set(ids) == want
    for r in first:
        if r["predicted_category"] is None:
            assert r["confidence"] is None and r["category"] is not None
        else:
            assert r["category"] == r["predicted_category"]
            assert 0 < r["confidence"] <= 1
    rejected = intake_tables(spark, target)[1].read().collect()
    assert len({r["record_id"] for r in rejected}) + len(want) == len(
        set(_first_deliveries()) - stored)


def test_export_json_round_trip(spark, folder):
    got = {r["id"]: json.loads(r["json"]) for r in jobs.export_json(spark, folder).collect()}
    assert set(got) == {r[0] for r in LEDGER}
    for row in LEDGER:
        obj = got[row[0]]
        assert set(obj) == {"id", "user_id", "account_id", "amount", "description", "category",
                            "predicted_category", "confidence", "date", "created_at"}
        assert obj["account_id"] is None and obj["confidence"] is None
        assert obj["amount"] == row[3] and obj["description"] == row[4]
        assert obj["date"] == row[8].isoformat()
        stamp = dt.datetime.fromisoformat(obj["created_at"].replace("Z", "+00:00"))
        assert stamp.replace(tzinfo=None) == row[9]


def test_reject_reason_counts(spark, folder):
    got = {(r["day"], r["outcome"]): (r["deliveries"], r["records"])
           for r in jobs.reject_reason_counts(spark, folder).collect()}
    deliveries, records = Counter(), {}
    for rid, _, at, text in POSTINGS:
        key = (at.date(), validate(text)[0] or "accepted")
        deliveries[key] += 1
        records.setdefault(key, set()).add(rid)
    assert got == {k: (n, len(records[k])) for k, n in deliveries.items()}


GOOD = '{"amount": 1, "description": "x", "date": "2025-12-03"}'


def test_mean_of_more_rows_than_ten_digits_count(spark):
    mean = as_double(exact_mean(exact(F.lit(5e10)), F.lit(2 * 10**10)))
    assert spark.range(1).select(mean).first()[0] == 2.5


def test_very_large_and_very_small_amounts_count_in_every_summary(spark):
    day = dt.datetime(2024, 1, 1)
    folder = write_tables(spark, {"app_users": [(i, f"{i}@x.org", day) for i in (1, 2, 3)], "ledger": [
        ledger_row(1, 1, -1e23, "a", "Shopping"), ledger_row(2, 1, -5.0, "b", "Shopping"),
        ledger_row(3, 1, 1e25, "c", "Income"), ledger_row(4, 2, -1e-7, "d", "Shopping"),
        ledger_row(5, 3, -0.125, "e", "Shopping"), ledger_row(6, 3, 10.0, "f", "Income")]})
    flow = {r["user_id"]: tuple(r)[1:] for r in jobs.cashflow_summary(spark, folder).collect()}
    assert flow[1] == (1e23, 1e25, 1e25 - 1e23, 3)
    assert flow[2] == (0.0, 0.0, 0.0, 1)
    assert flow[3] == (0.12, 10.0, 9.88, 2)
    months = {r["user_id"]: r["total_spent"] for r in jobs.monthly_spending(spark, folder).collect()}
    assert months == {1: 1e23, 2: 1e-7, 3: 0.125}
    top = {r["user_id"]: r["top_category"] for r in jobs.top_category(spark, folder).collect()}
    assert top == {1: "Income", 2: "Shopping", 3: "Income"}
    profile = {r["user_id"]: r["avg_amount"] for r in jobs.amount_profile(spark, folder).collect()}
    assert profile[1] == pytest.approx((1e25 + 1e23) / 3) and profile[2] == 1e-7
    for job in (jobs.category_breakdown, jobs.spending_trends, jobs.category_grid, jobs.fallback_forecast,
                jobs.volume_average_forecast, jobs.recent_average_forecast, jobs.monthly_category_stats,
                jobs.rolling_month_stats, jobs.seasonality_profile, jobs.budget_totals,
                jobs.stream_cashflow_summary):
        assert {r["user_id"] for r in job(spark, folder).collect()} >= {1, 3}, job.__name__


def test_days_and_json_times_do_not_depend_on_the_session_time_zone(spark):
    folder = write_tables(spark, {"ledger": [ledger_row(1, 1, 1.0, "x")], "postings_raw": [
        (1, 1, dt.datetime(2024, 3, 5, 20, tzinfo=dt.timezone.utc), GOOD)]})
    before = spark.conf.get("spark.sql.session.timeZone")

    def results():
        return ([tuple(r) for r in jobs.reject_reason_counts(spark, folder).collect()],
                [r["json"] for r in jobs.export_json(spark, folder).collect()])

    expected = results()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert results() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert expected[0][0][0] == dt.date(2024, 3, 5)


def test_duplicate_transactions(spark):
    folder = write_tables(spark, {"ledger": [
        ledger_row(5, 1, -4.5, "VISA Lo Butcher"), ledger_row(2, 1, -4.5, "LO BUTCHER"),
        ledger_row(9, 1, -4.5, "lo butcher"), ledger_row(3, 2, -4.5, "lo butcher"),
        ledger_row(4, 1, 4.5, "lo butcher"), ledger_row(6, 1, 0.0, "free"), ledger_row(7, 1, 0.0, "free"),
        ledger_row(8, 1, 1.0, "??"), ledger_row(10, 1, 1.0, "??"),
        ledger_row(11, 1, float("nan"), "x shop"), ledger_row(12, 1, float("nan"), "x shop")]})
    rows = jobs.duplicate_transactions(spark, folder).orderBy("id").collect()
    assert [tuple(r)[:3] for r in rows] == [(5, 2, 2), (9, 2, 3)]

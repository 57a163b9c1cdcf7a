"""A cold-start training ledger: monthly category spending with trend, season and noise.

Every registered user gets the same spending pattern with its own draws.
All randomness is a hash of the row's keys and the seed, so the ledger is
reproducible whatever the partitioning, and each executor generates its
own users' rows: nothing is built on the driver. The users are few bytes but
many rows to be, so they are dealt out by number and not by size.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.arrays import let
from ledgerspark.schema import INCOME

# Seasonal factor of each calendar month, January to December.
SEASON = [0.8, 0.8, 0.9, 1.0, 1.0, 1.1, 1.1, 1.0, 0.9, 1.0, 1.2, 1.3]

# Spending pattern per category: monthly base amount, monthly trend factor
# and mean number of rows per month. Education and Travel have none.
PATTERNS = {
    "Food & Dining": (300.0, 1.02, 12),
    "Groceries": (400.0, 1.01, 8),
    "Transportation": (200.0, 1.03, 6),
    "Shopping": (250.0, 1.01, 5),
    "Bills & Utilities": (350.0, 1.02, 4),
    "Entertainment": (150.0, 1.01, 4),
    "Healthcare": (200.0, 1.02, 2),
    "Gas": (120.0, 1.03, 4),
    "Other": (100.0, 1.01, 3),
    "Income": (3000.0, 1.03, 2),
}

# Largest row count drawn for one month; Poisson(12) exceeds it with
# probability below 1e-40.
MAX_ROWS = 100
_TWO53 = float(2 ** 53)

#: Users whose rows one task generates.
USERS_PER_TASK = 500


def _uniform(seed: int, *keys: Column) -> Column:
    """A uniform draw in (0, 1) from a hash of the seed and the keys."""
    h = F.xxhash64(F.lit(seed), *keys)
    return (F.pmod(h, F.lit(2 ** 53)).cast("double") + 0.5) / _TWO53


def _normal(seed: int, *keys: Column) -> Column:
    """A standard normal draw (Box-Muller) from two hashed uniforms."""
    u1 = _uniform(seed, *keys, F.lit("n1"))
    u2 = _uniform(seed, *keys, F.lit("n2"))
    return F.sqrt(-2 * F.log(u1)) * F.cos(2 * math.pi * u2)


def _poisson_steps(rate: float) -> list[float]:
    """The probabilities of at most 0, 1, 2... rows, up to where they stop growing."""
    p = math.exp(-rate)
    steps = [p]
    for k in range(1, MAX_ROWS):
        p = p * rate / k
        if steps[-1] + p == steps[-1]:
            break
        steps.append(steps[-1] + p)
    return steps


def _poisson(ordinal: Column, u: Column) -> Column:
    """Inverse-CDF Poisson draw for uniform ``u`` with the rate of the pattern at ``ordinal``."""
    steps = F.array(*[F.array(*[F.lit(x) for x in _poisson_steps(rate)]) for _, _, rate in PATTERNS.values()])
    return let(u, lambda u: F.size(F.filter(F.element_at(steps, ordinal + 1), lambda x: x < u)))


def synthetic_ledger(users: DataFrame, category_names: list[str], months: int = 24,
                     as_of: dt.date = dt.date(2025, 12, 1), seed: int = 42,
                     noise: float = 0.2) -> DataFrame:
    """Ledger rows for every user id in ``users`` (column ``id``) over ``months`` 30-day steps,
    in the categories of ``category_names`` that have a spending pattern.

    A step's total is max(base * trend^k * season * Normal(1, noise), 0.3 * base),
    split over max(1, Poisson(rate)) rows on uniform days of the step; each
    row is total / n * Uniform(0.5, 1.5) (the whole total when n = 1) and at
    least 1. Income rows are positive, all others negative.
    """
    start = as_of - dt.timedelta(days=30 * months)
    pats = F.array(*[F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("category"),
                              F.lit(b).alias("base"), F.lit(t).alias("trend"))
                     for i, (c, (b, t, _)) in enumerate(PATTERNS.items())
                     if c in category_names])
    season = F.array(*[F.lit(s) for s in SEASON])
    tasks = max(1, math.ceil(users.count() / USERS_PER_TASK))
    steps = (users.select(F.col("id").alias("user_id")).repartition(tasks, "user_id").distinct()
             .select("user_id", F.explode(pats).alias("p"))
             .select("user_id", "p.*", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
                     .alias("k")))
    step_day = F.date_add(F.lit(start), (F.col("k") * 30).cast("int"))
    keys = [F.col("user_id"), F.col("ordinal"), F.col("k")]
    total = F.greatest(
        F.col("base") * F.pow(F.col("trend"), F.col("k"))
        * F.element_at(season, F.month(step_day)) * (1 + noise * _normal(seed, *keys)),
        0.3 * F.col("base"))
    n = F.greatest(F.lit(1), _poisson(F.col("ordinal"), _uniform(seed, *keys, F.lit("n"))))
    steps = (steps.withColumn("_day0", step_day).withColumn("_total", total)
             .withColumn("_n", n))
    # Never empty; for explode, a filter on its size would draw the numbers of rows a second time.
    rows = steps.select("*", F.explode_outer(F.sequence(F.lit(1), F.col("_n"))).alias("j"))
    rkeys = keys + [F.col("j")]
    share = F.when(F.col("_n") == 1, F.col("_total")).otherwise(
        F.col("_total") / F.col("_n") * (0.5 + _uniform(seed, *rkeys, F.lit("share"))))
    amount = F.greatest(share, F.lit(1.0))
    sign = F.when(F.col("category") == INCOME, 1.0).otherwise(-1.0)
    day = F.date_add(F.col("_day0"), F.floor(_uniform(seed, *rkeys, F.lit("day")) * 30)
                     .cast("int"))
    rid = ((F.col("user_id") * len(PATTERNS) + F.col("ordinal")) * months + F.col("k")) \
        * (MAX_ROWS + 1) + F.col("j")
    return rows.select(
        rid.cast("bigint").alias("id"), "user_id", F.lit(None).cast("string").alias("account_id"),
        (sign * F.round(amount, 2)).alias("amount"),
        F.concat(F.lit("synthetic "), F.lower("category")).alias("description"),
        "category", F.lit(None).cast("string").alias("predicted_category"),
        F.lit(None).cast("double").alias("confidence"), day.alias("date"),
        F.lit(None).cast("timestamp").alias("created_at"))

"""Descriptive per-user profile: amounts, category mix, activity, seasonality, sizes.

The simple statistics come out of one wide aggregate over a single scan. The
exact median is found from per-user value counts (amounts repeat, so the
counted table is far smaller than the ledger) and their ranks,
instead of buffering or sorting every amount of a user in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import as_double, exact_mean, exact_sum, is_finite, minus
from ledgerspark.functions.text import clean_description
from ledgerspark.operators.cashflow import category_list
from ledgerspark.operators.ranks import medians


def finite_rows(ledger: DataFrame) -> DataFrame:
    return ledger.where(is_finite(F.col("amount")))


def _wide(ledger: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    a = F.col("amount")
    ab = F.abs(a)
    cols = [
        F.count(F.lit(1)).alias("total_transactions"),
        exact_sum(ab).alias("_abs_sum"),
        F.stddev_samp(ab).alias("std_amount"),
        exact_sum(ab, a < 0).alias("_spending"),
        exact_sum(a, a > 0).alias("_income"),
        F.min("date").alias("_first"),
        F.max("date").alias("_last"),
        F.count(F.when(F.weekday("date") >= 5, F.lit(1))).alias("_weekend"),
        F.count(F.when(ab > 100, F.lit(1))).alias("_large"),
        F.count(F.when(ab < 10, F.lit(1))).alias("_small"),
    ]
    if categories is not None:
        for _, name, slug, _ in category_list(categories):
            cols.append(F.count(F.when(F.col("category") == F.lit(name), F.lit(1)))
                        .alias(f"count_{slug}"))
    return finite_rows(ledger).groupBy("user_id").agg(*cols)


def _pct(c, n="total_transactions"):
    return F.col(c) / F.col(n) * 100.0


def _basic_cols():
    return [
        "total_transactions",
        as_double(exact_mean(F.col("_abs_sum"), F.col("total_transactions"))).alias("avg_amount"),
    ]


def _money_cols():
    return [
        F.coalesce(as_double(F.col("_spending")), F.lit(0.0)).alias("total_spending"),
        F.coalesce(as_double(F.col("_income")), F.lit(0.0)).alias("total_income"),
        as_double(minus(F.col("_income"), F.col("_spending"))).alias("net_amount"),
    ]


def _activity_cols():
    span = F.datediff("_last", "_first")
    n = F.col("total_transactions")
    return [
        span.cast("int").alias("days_span"),
        (n / F.greatest(span / 7.0, F.lit(1.0))).alias("avg_transactions_per_week"),
        (n / F.greatest(span / 30.0, F.lit(1.0))).alias("avg_transactions_per_month"),
        _pct("_weekend").alias("weekend_transaction_pct"),
    ]


def _size_cols():
    return [_pct("_large").alias("large_transaction_pct"),
            _pct("_small").alias("small_transaction_pct")]


def exact_median_abs(ledger: DataFrame) -> DataFrame:
    """Exact median of |amount| per user."""
    return medians(finite_rows(ledger), ["user_id"], F.abs("amount"), "median_amount").drop("n")


def amount_profile(ledger: DataFrame) -> DataFrame:
    wide = _wide(ledger)
    return (wide.join(exact_median_abs(ledger), "user_id")
            .select("user_id", *_basic_cols(), "median_amount", "std_amount", *_money_cols()))


def category_mix(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    slugs = [c[2] for c in category_list(categories)]
    wide = _wide(ledger, categories)
    return wide.select("user_id", *[F.col(f"count_{s}") for s in slugs],
                       *[_pct(f"count_{s}").alias(f"pct_{s}") for s in slugs])


def activity_profile(ledger: DataFrame) -> DataFrame:
    return _wide(ledger).select("user_id", *_activity_cols())


def size_mix(ledger: DataFrame) -> DataFrame:
    return _wide(ledger).select("user_id", *_size_cols())


def seasonality_profile(ledger: DataFrame) -> DataFrame:
    """Peak month of pooled expenses and spread of the month-of-year totals."""
    fin = finite_rows(ledger)
    a = F.col("amount")
    by_month = (fin.where(a < 0)
                .groupBy("user_id", F.month("date").alias("moy"))
                .agg(exact_sum(-a).alias("t")))
    total = as_double(F.col("t"))
    stats = by_month.groupBy("user_id").agg(
        F.max_by("moy", F.struct(total, F.col("t.exact"), -F.col("moy"))).alias("peak"),
        (F.stddev_samp(total) / F.avg(total)).alias("ratio"))
    users = fin.select("user_id").distinct()
    j = users.join(stats, "user_id", "left")
    has = F.col("peak").isNotNull()
    return j.select(
        "user_id",
        F.when(has, F.col("peak")).otherwise(F.lit(0)).cast("int").alias("highest_spending_month"),
        F.when(has, F.col("ratio")).otherwise(F.lit(0.0)).alias("spending_seasonality"),
    )


def user_profile(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """All 39 descriptive values per user in one row."""
    slugs = [c[2] for c in category_list(categories)]
    wide = _wide(ledger, categories)
    return (wide.join(exact_median_abs(ledger), "user_id")
            .join(seasonality_profile(ledger), "user_id")
            .select("user_id", *_basic_cols(), "median_amount", "std_amount", *_money_cols(),
                    *[F.col(f"count_{s}") for s in slugs],
                    *[_pct(f"count_{s}").alias(f"pct_{s}") for s in slugs],
                    *_activity_cols(),
                    "highest_spending_month", "spending_seasonality",
                    *_size_cols()))


def approx_amount_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of |amount| per user.

    ``percentile_approx`` keeps a bounded sketch per user and merges sketches
    across partitions, so even a user holding much of the ledger costs
    constant memory; with ``accuracy`` 10000 the rank error is at most 0.01 %.
    """
    q = F.percentile_approx(F.abs("amount"), [0.25, 0.5, 0.75, 0.95], accuracy)
    return (finite_rows(ledger).groupBy("user_id").agg(q.alias("q"))
            .select("user_id", *[F.col("q")[i].alias(n)
                                 for i, n in enumerate(["p25", "p50", "p75", "p95"])]))


def approx_distinct_merchants(ledger: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct non-empty cleaned descriptions per user."""
    # Cleaned once in a projection; the aggregate reads the column twice.
    texts = ledger.select("user_id", clean_description(F.col("description")).alias("_c"))
    c = F.col("_c")
    return (texts.groupBy("user_id")
            .agg(F.approx_count_distinct(F.when(c != "", c), rsd).alias("distinct_merchants")))


# Reference SQL (DuckDB) for the profile values.

_PROFILE_BASE_SQL = """
WITH f AS (SELECT * FROM ledger WHERE isfinite(amount)),
w AS (
  SELECT user_id, count(*) AS total_transactions,
         (sum(abs(amount)::DECIMAL(28,6)) / count(*))::DOUBLE AS avg_amount,
         median(abs(amount)) AS median_amount, stddev_samp(abs(amount)) AS std_amount,
         coalesce(sum(abs(amount)::DECIMAL(28,6)) FILTER (WHERE amount < 0), 0) AS sp,
         coalesce(sum(amount::DECIMAL(28,6)) FILTER (WHERE amount > 0), 0) AS inc,
         (max(date) - min(date))::INT AS days_span,
         count(*) FILTER (WHERE isodow(date) >= 6) AS wk,
         count(*) FILTER (WHERE abs(amount) > 100) AS lg,
         count(*) FILTER (WHERE abs(amount) < 10) AS sm,
         {mix}
  FROM f GROUP BY user_id),
mo AS (
  SELECT user_id, month(date) AS moy, sum(-amount::DECIMAL(28,6)) AS t
  FROM f WHERE amount < 0 GROUP BY ALL),
se AS (
  SELECT user_id, arg_max(moy, (t, -moy)) AS peak, stddev_samp(t::DOUBLE) / avg(t::DOUBLE) AS ratio
  FROM mo GROUP BY user_id)
"""

_SLUGS = [("Food & Dining", "food_and_dining"), ("Shopping", "shopping"),
          ("Transportation", "transportation"), ("Entertainment", "entertainment"),
          ("Bills & Utilities", "bills_and_utilities"), ("Healthcare", "healthcare"),
          ("Education", "education"), ("Travel", "travel"), ("Groceries", "groceries"),
          ("Gas", "gas"), ("Income", "income"), ("Other", "other")]
_MIX = ",\n         ".join(f"count(*) FILTER (WHERE category = '{n}') AS count_{s}" for n, s in _SLUGS)
_BASE = _PROFILE_BASE_SQL.replace("{mix}", _MIX)
_COUNTS = ", ".join(f"count_{s}" for _, s in _SLUGS)
_PCTS = ", ".join(f"count_{s} / total_transactions * 100.0 AS pct_{s}" for _, s in _SLUGS)
_BASIC = ("user_id, total_transactions, avg_amount, median_amount, std_amount, "
          "sp::DOUBLE AS total_spending, inc::DOUBLE AS total_income, (inc - sp)::DOUBLE AS net_amount")
_ACT = ("days_span, total_transactions / greatest(days_span / 7.0, 1.0) AS avg_transactions_per_week, "
        "total_transactions / greatest(days_span / 30.0, 1.0) AS avg_transactions_per_month, "
        "wk / total_transactions * 100.0 AS weekend_transaction_pct")
_SIZE = ("lg / total_transactions * 100.0 AS large_transaction_pct, "
         "sm / total_transactions * 100.0 AS small_transaction_pct")
_SEASON = ("coalesce(se.peak, 0)::INT AS highest_spending_month, "
           "CASE WHEN se.peak IS NULL THEN 0.0 ELSE se.ratio END AS spending_seasonality")

AMOUNT_PROFILE_SQL = _BASE + f"SELECT {_BASIC} FROM w"
CATEGORY_MIX_SQL = _BASE + f"SELECT user_id, {_COUNTS}, {_PCTS} FROM w"
ACTIVITY_PROFILE_SQL = _BASE + f"SELECT user_id, {_ACT} FROM w"
SIZE_MIX_SQL = _BASE + f"SELECT user_id, {_SIZE} FROM w"
SEASONALITY_PROFILE_SQL = _BASE + f"SELECT w.user_id, {_SEASON} FROM w LEFT JOIN se USING (user_id)"
USER_PROFILE_SQL = _BASE + (f"SELECT {_BASIC.replace('user_id,', 'w.user_id,', 1)}, {_COUNTS}, {_PCTS}, "
                            f"{_ACT}, {_SEASON}, {_SIZE} FROM w LEFT JOIN se USING (user_id)")

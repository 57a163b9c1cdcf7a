"""What is usual for a user: unusual expenses, regular payments and comparison with others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import exact_mean, exact_sum, is_finite, rounded
from ledgerspark.functions.text import clean_description
from ledgerspark.operators.cashflow import label
from ledgerspark.operators.monthly import MONTHLY_CATEGORY_STATS_SQL, monthly_category_stats
from ledgerspark.operators.ranks import medians, value_ranks


def _expenses(ledger: DataFrame) -> DataFrame:
    return ledger.where(is_finite(F.col("amount")) & (F.col("amount") < 0))


def unusual_transactions(ledger: DataFrame, min_expenses: int = 10, min_score: float = 5.0) -> DataFrame:
    """Expenses far above what the user normally spends at once under that category label.

    ``score`` counts how many times the usual spread an expense lies above the usual
    amount. Both are medians, which a few extreme rows can't move. The spread is at
    least a tenth of the usual amount, so equal amounts can have outliers too. Labels
    with fewer than ``min_expenses`` expenses of the user have no usual amount yet.
    """
    group = ["user_id", "category"]
    rows = _expenses(ledger).select("id", "user_id", label().alias("category"), "date", "amount")
    counts = rows.groupBy(*group, (-F.col("amount")).alias("a")).agg(F.count(F.lit(1)).alias("times"))
    typical = medians(counts, group, F.col("a"), "typical_amount", F.col("times")).where(F.col("n") >= min_expenses)
    spread = medians(counts.join(typical.drop("n"), group), [*group, "typical_amount"],
                     F.abs(F.col("a") - F.col("typical_amount")), "spread", F.col("times"))
    usual = F.greatest("spread", F.col("typical_amount") / 10)
    return (rows.join(spread.drop("n"), group)
            .withColumn("score", (-F.col("amount") - F.col("typical_amount")) / usual)
            .where(F.col("score") > min_score)
            .select("id", "user_id", "category", "date", "amount", "typical_amount", "score"))


def merchant(description: Column) -> Column:
    """The cleaned text without words that hold digits, which differ between payments."""
    return F.array_join(F.filter(F.split(clean_description(description), " "), lambda w: ~w.rlike("[0-9]")), " ")


def recurring_payments(ledger: DataFrame) -> DataFrame:
    """Subscriptions and regular bills: one row per user and merchant paid at even intervals.

    A series needs three days with payments, a median gap of 7 to 366 days, and three
    quarters of its gaps within a quarter of that. Entries of one day are one payment.
    Days are gathered per series; their number is bounded by the calendar.
    """
    series = ["user_id", "merchant"]
    # A filter isn't pushed below a generator, so each text is cleaned once, not again for the filter.
    name = F.explode_outer(F.array(merchant(F.col("description"))))
    rows = (_expenses(ledger).select("user_id", name.alias("merchant"), "date", (-F.col("amount")).alias("a"))
            .where(F.col("merchant") != "")
            .groupBy(*series, "date", "a").agg(F.count(F.lit(1)).alias("times")))
    days, gaps, count = F.col("days"), F.col("gaps"), F.size("gaps")
    gap = F.col("interval_days")
    regular = (rows.groupBy(*series).agg(F.array_sort(F.collect_set("date")).alias("days"))
               .where(F.size("days") >= 3)
               .withColumn("gaps", F.array_sort(F.zip_with(
                   F.slice(days, 2, F.size(days) - 1), F.slice(days, 1, F.size(days) - 1), F.datediff)))
               .withColumn("interval_days", (F.get(gaps, F.floor((count - 1) / 2).cast("int"))
                                             + F.get(gaps, F.floor(count / 2).cast("int"))) / 2.0)
               .where(gap.between(7, 366))
               .where(4 * F.size(F.filter(gaps, lambda g: F.abs(g - gap) * 4 <= gap)) >= 3 * count)
               .select(*series, F.size(days).cast("bigint").alias("payments"), F.get(days, F.lit(0)).alias("first_date"),
                       F.element_at(days, -1).alias("last_date"), "interval_days"))
    amounts = medians(rows.join(regular.select(*series), series, "left_semi"), series, F.col("a"),
                      "typical_amount", F.col("times"))
    return regular.join(amounts, series).select(
        *series, "payments", "first_date", "last_date", "interval_days",
        F.date_add("last_date", F.floor(gap + 0.5).cast("int")).alias("next_date"), "typical_amount",
        (F.col("typical_amount") * 365 / gap).alias("yearly_cost"))


def compare_with_peers(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Each user's average month per standard category, beside those of all other users.

    ``percentile`` is the share of the other users who spend less (earn less, for
    Income), times 100; null where there is no other user.
    """
    months = monthly_category_stats(ledger, categories)
    averages = months.groupBy("user_id", "category").agg(
        rounded(exact_mean(exact_sum(F.col("total_spent")), F.count(F.lit(1)))).alias("monthly_average"))
    value = F.col("monthly_average")
    ranks = value_ranks(averages, ["category"], value).select(
        "category", F.col("v").alias("monthly_average"), F.col("n").alias("users"),
        (F.try_divide(F.col("below"), F.col("n") - 1) * 100).alias("percentile"))
    middle = medians(averages, ["category"], value, "peer_median").drop("n")
    # One row per standard category, so the medians are small enough to broadcast.
    return (averages.join(ranks, ["category", "monthly_average"]).join(F.broadcast(middle), "category")
            .select("user_id", "category", "monthly_average", "users", "peer_median", "percentile"))


UNUSUAL_TRANSACTIONS_SQL = """
WITH e AS (
  SELECT id, user_id, coalesce(nullif(category, ''), 'Other') AS category, date, amount
  FROM ledger WHERE isfinite(amount) AND amount < 0),
t AS (SELECT user_id, category, median(-amount) AS typical_amount FROM e
      GROUP BY user_id, category HAVING count(*) >= 10),
s AS (SELECT user_id, category, typical_amount,
             greatest(median(abs(-amount - typical_amount)), typical_amount / 10) AS spread
      FROM e JOIN t USING (user_id, category) GROUP BY user_id, category, typical_amount)
SELECT id, user_id, category, date, amount, typical_amount, (-amount - typical_amount) / spread AS score
FROM e JOIN s USING (user_id, category) WHERE (-amount - typical_amount) / spread > 5
"""

COMPARE_WITH_PEERS_SQL = f"""
WITH months AS ({MONTHLY_CATEGORY_STATS_SQL}),
s AS (SELECT user_id, category, (sum(total_spent::DECIMAL(28,2)) * 100)::HUGEINT AS cents, count(*) AS n
      FROM months GROUP BY user_id, category),
-- Whole cents, since a quotient of doubles would miss exact halves, which go to the even cent.
a AS (SELECT user_id, category, (cents // n + CASE WHEN 2 * (cents % n) > n
               OR (2 * (cents % n) = n AND (cents // n) % 2 = 1) THEN 1 ELSE 0 END) / 100 AS monthly_average
      FROM s)
SELECT user_id, category, monthly_average, count(*) OVER c AS users,
       median(monthly_average) OVER c AS peer_median,
       (rank() OVER (PARTITION BY category ORDER BY monthly_average) - 1) * 100.0
         / nullif(count(*) OVER c - 1, 0) AS percentile
FROM a WINDOW c AS (PARTITION BY category)
"""

"""Per-user money summaries over the ledger.

All of these are hash aggregates: Spark combines partial sums on each
executor before the shuffle on the grouping key, so a user owning a large
share of the ledger costs one partial row per input partition, not a skewed
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerspark.functions.dates import month_start
from ledgerspark.functions.money import (add_up, as_double, exact, exact_mean, exact_sum,
                                         is_finite, minus, round_even, rounded)
from ledgerspark.schema import OTHER


def label(c: Column | None = None) -> Column:
    """Category label for summaries: the stored string, Other when null or empty."""
    c = F.col("category") if c is None else c
    return F.when(c.isNull() | (c == ""), F.lit(OTHER)).otherwise(c)


def all_user_ids(users: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every registered user id plus ledger owners missing from the users table."""
    return (users.select(F.col("id").alias("user_id"))
            .unionByName(ledger.select("user_id"))
            .distinct())


def _flows(ledger: DataFrame) -> DataFrame:
    amount = F.col("amount")
    fin = is_finite(amount)
    return ledger.groupBy("user_id").agg(
        exact_sum(-amount, fin & (amount < 0)).alias("_spending"),
        exact_sum(amount, fin & (amount > 0)).alias("_income"),
        F.count(F.lit(1)).alias("transaction_count"),
    )


def cashflow_summary(ledger: DataFrame, users: DataFrame) -> DataFrame:
    """Total spending, income, net and row count per user; zeros without rows."""
    ids = users.select(F.col("id").alias("user_id"))
    agg = _flows(ledger)
    joined = ids.join(agg, "user_id", "full")
    spending, income = F.col("_spending"), F.col("_income")
    return joined.select(
        "user_id",
        F.coalesce(rounded(spending), F.lit(0.0)).alias("total_spending"),
        F.coalesce(rounded(income), F.lit(0.0)).alias("total_income"),
        rounded(minus(income, spending)).alias("net_amount"),
        F.coalesce("transaction_count", F.lit(0)).cast("bigint").alias("transaction_count"),
    )


def category_breakdown(ledger: DataFrame) -> DataFrame:
    """Sum of absolute amounts and row count per user and category label."""
    return (ledger.where(is_finite(F.col("amount")))
            .groupBy("user_id", label().alias("category"))
            .agg(rounded(exact_sum(F.abs(F.col("amount")))).alias("total"),
                 F.count(F.lit(1)).alias("transaction_count")))


def category_confidence(ledger: DataFrame) -> DataFrame:
    """Mean model confidence per user and label, skipping null and zero."""
    conf = F.col("confidence")
    usable = conf.isNotNull() & (conf != 0) & is_finite(conf)
    total = F.sum(F.when(usable, conf.cast("decimal(30,12)")))
    n = F.count(F.when(usable, F.lit(1)))
    mean = F.try_divide(total, n.cast("decimal(20,0)"))
    return (ledger.groupBy("user_id", label().alias("category"))
            .agg(F.coalesce(round_even(mean, 3), F.lit(0.0)).alias("avg_confidence")))


def label_totals(ledger: DataFrame) -> DataFrame:
    """Exact absolute total and first row id per user and label."""
    return (ledger.where(is_finite(F.col("amount")))
            .groupBy("user_id", label().alias("category"))
            .agg(exact_sum(F.abs(F.col("amount"))).alias("_total"), F.min("id").alias("_first_id")))


def top_category(ledger: DataFrame) -> DataFrame:
    """The label with the largest absolute total per user; earliest label wins ties."""
    totals = label_totals(ledger)
    total = F.col("_total")
    best = F.max_by(F.struct(F.col("category"), total),
                    F.struct(as_double(total), total["exact"], -F.col("_first_id")))
    return (totals.groupBy("user_id").agg(best.alias("b"))
            .select("user_id", F.col("b.category").alias("top_category"),
                    rounded(F.col("b._total")).alias("total")))


def expenses(ledger: DataFrame) -> DataFrame:
    """Rows with a finite negative amount."""
    a = F.col("amount")
    return ledger.where(is_finite(a) & (a < 0))


def monthly_spending(ledger: DataFrame, category: str | None = None) -> DataFrame:
    """Expense total per user and calendar month, optionally for one category."""
    df = expenses(ledger)
    if category is not None:
        df = df.where(F.col("category") == F.lit(category))
    return (df.groupBy("user_id", F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(as_double(exact_sum(-F.col("amount"))).alias("total_spent")))


def monthly_cashflow(ledger: DataFrame) -> DataFrame:
    """Income, spending, net and counts per user and month of the row's date."""
    a = F.col("amount")
    income = exact_sum(a, a > 0)
    spending = exact_sum(-a, a < 0)
    return (ledger.where(is_finite(a))
            .groupBy("user_id", month_start(F.col("date")).alias("month_start"))
            .agg(income.alias("_in"), spending.alias("_out"),
                 F.count(F.lit(1)).alias("transaction_count"),
                 F.count(F.when(a < 0, F.lit(1))).alias("expense_count"))
            .select("user_id", "month_start",
                    F.coalesce(as_double(F.col("_in")), F.lit(0.0)).alias("income"),
                    F.coalesce(as_double(F.col("_out")), F.lit(0.0)).alias("spending"),
                    as_double(minus(F.col("_in"), F.col("_out"))).alias("net"),
                    "transaction_count", "expense_count"))


def spending_trends(ledger: DataFrame, periods: int = 6) -> DataFrame:
    """Recent versus overall monthly spending, growth, volatility and trend label."""
    monthly = (expenses(ledger)
               .groupBy("user_id", month_start(F.col("date")).alias("m"))
               .agg(exact_sum(-F.col("amount")).alias("t")))
    w = Window.partitionBy("user_id").orderBy(F.col("m").desc())
    ranked = monthly.withColumn("r", F.row_number().over(w))
    stats = ranked.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        add_up(F.col("t")).alias("all_sum"),
        add_up(F.col("t"), F.col("r") <= periods).alias("recent_sum"),
        F.count(F.when(F.col("r") <= periods, F.lit(1))).alias("recent_n"),
        F.min_by("t", "m").alias("first_t"),
        F.max_by("t", "m").alias("last_t"),
        F.stddev_samp(as_double(F.col("t"))).alias("sd"),
    )
    users = ledger.select("user_id").distinct()
    j = users.join(stats, "user_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    ok = n >= 2
    recent = exact_mean(F.col("recent_sum"), F.col("recent_n"))
    overall = exact_mean(F.col("all_sum"), F.col("n"))
    both = recent["exact"].isNotNull() & overall["exact"].isNotNull()
    increasing = F.when(both, recent["exact"] > overall["exact"]).otherwise(
        as_double(recent) > as_double(overall))
    growth = F.try_divide(as_double(minus(F.col("last_t"), F.col("first_t"))),
                          as_double(F.col("first_t"))) * 100
    volatility = F.try_divide(F.col("sd"), as_double(overall)) * 100
    return j.select(
        "user_id",
        F.when(ok, rounded(recent)).alias("recent_avg"),
        F.when(ok, rounded(overall)).alias("overall_avg"),
        F.when(ok, round_even(growth)).alias("growth_rate_pct"),
        F.when(ok, round_even(volatility)).alias("volatility_pct"),
        F.when(ok, F.when(increasing, "increasing").otherwise("decreasing")).alias("trend"),
        n.cast("bigint").alias("months_analyzed"),
        F.when(~ok, F.lit("Not enough data for trend analysis")).alias("error"),
    )


def category_list(categories: DataFrame, limit: int = 1000) -> list[tuple]:
    """The small category dimension as Python rows, in list order.

    The table is a fixed list of a dozen rows; the limit is a guard so a wrong
    table can never be pulled whole into the driver.
    """
    rows = (categories.select("ordinal", "category", "slug", "default_budget")
            .orderBy("ordinal").limit(limit + 1).collect())
    if len(rows) > limit:
        raise ValueError("categories table is larger than a category list can be")
    return [tuple(r) for r in rows]


def category_grid(ledger: DataFrame, users: DataFrame, categories: DataFrame) -> DataFrame:
    """Every registered user against every standard category, with totals."""
    cats = category_list(categories)
    names = [c[1] for c in cats]
    grid = users.select(
        F.col("id").alias("user_id"),
        F.explode(F.array(*[F.struct(F.lit(o).cast("int").alias("ordinal"),
                                     F.lit(n).alias("category")) for o, n, _, _ in cats]))
        .alias("c")).select("user_id", "c.ordinal", "c.category")
    a = F.col("amount")
    used = (ledger.where(is_finite(a) & F.col("category").isin(names))
            .groupBy("user_id", "category")
            .agg(exact_sum(F.abs(a)).alias("_t"), F.count(F.lit(1)).alias("_n")))
    return (grid.join(used, ["user_id", "category"], "left")
            .select("user_id", "ordinal", "category",
                    F.coalesce(as_double(F.col("_t")), F.lit(0.0)).alias("total"),
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias("transaction_count")))


def budget_vs_actual(budgets: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each stored monthly budget (latest version) against actual flows."""
    key = ["user_id", "category", "year", "month"]
    order = F.struct(F.col("created_at").isNotNull(), F.col("created_at"), F.col("id"))
    latest = budgets.groupBy(*key).agg(
        F.max_by(F.struct("amount", "predicted", "confidence"), order).alias("w"),
        F.count(F.lit(1)).alias("versions"))
    a = F.col("amount")
    actual = (ledger.where(is_finite(a))
              .groupBy("user_id", "category", F.year("date").alias("year"),
                       F.month("date").alias("month"))
              .agg(exact_sum(a, a > 0).alias("_in"), exact_sum(-a, a < 0).alias("_out")))
    j = latest.join(actual, key, "left")
    value = F.when(F.col("category") == "Income", F.col("_in")).otherwise(F.col("_out"))
    actual_value = F.coalesce(as_double(value), F.lit(0.0))
    return j.select(
        *key,
        F.col("w.amount").alias("budget_amount"),
        F.col("w.predicted").alias("predicted"),
        F.col("w.confidence").alias("confidence"),
        "versions",
        actual_value.alias("actual"),
        F.when(F.col("w.amount").isNotNull(), as_double(minus(value, exact(F.col("w.amount")))))
        .alias("difference"),
        (actual_value > F.col("w.amount")).alias("over_budget"),
    )


# Reference SQL (DuckDB) stating what each summary returns; the test suite
# runs it over the same tables and compares.

CASHFLOW_SUMMARY_SQL = """
WITH agg AS (
  SELECT user_id,
         coalesce(sum(CASE WHEN isfinite(amount) AND amount < 0 THEN -amount::DECIMAL(28,6) END), 0) AS s,
         coalesce(sum(CASE WHEN isfinite(amount) AND amount > 0 THEN amount::DECIMAL(28,6) END), 0) AS i,
         count(*) AS n
  FROM ledger GROUP BY user_id),
ids AS (SELECT id AS user_id FROM app_users UNION SELECT user_id FROM ledger)
SELECT ids.user_id,
       round_even(coalesce(s, 0), 2)::DOUBLE AS total_spending,
       round_even(coalesce(i, 0), 2)::DOUBLE AS total_income,
       round_even(coalesce(i, 0) - coalesce(s, 0), 2)::DOUBLE AS net_amount,
       coalesce(n, 0)::BIGINT AS transaction_count
FROM ids LEFT JOIN agg USING (user_id)
"""

CATEGORY_BREAKDOWN_SQL = """
SELECT user_id, CASE WHEN category IS NULL OR category = '' THEN 'Other' ELSE category END AS category,
       round_even(sum(abs(amount)::DECIMAL(28,6)), 2)::DOUBLE AS total, count(*) AS transaction_count
FROM ledger WHERE isfinite(amount) GROUP BY ALL
"""

CATEGORY_CONFIDENCE_SQL = """
SELECT user_id, CASE WHEN category IS NULL OR category = '' THEN 'Other' ELSE category END AS category,
       coalesce(round_even(sum(confidence::DECIMAL(30,12)) FILTER (WHERE confidence <> 0)
                / count(*) FILTER (WHERE confidence <> 0), 3)::DOUBLE, 0.0) AS avg_confidence
FROM ledger GROUP BY ALL
"""

TOP_CATEGORY_SQL = """
WITH t AS (
  SELECT user_id, CASE WHEN category IS NULL OR category = '' THEN 'Other' ELSE category END AS category,
         sum(abs(amount)::DECIMAL(28,6)) AS total, min(id) AS first_id
  FROM ledger WHERE isfinite(amount) GROUP BY ALL)
SELECT user_id, arg_max(category, (total, -first_id)) AS top_category,
       round_even(max(total), 2)::DOUBLE AS total
FROM t GROUP BY user_id
"""

MONTHLY_SPENDING_SQL = """
SELECT user_id, year(date)::INT AS year, month(date)::INT AS month,
       sum(-amount::DECIMAL(28,6))::DOUBLE AS total_spent
FROM ledger WHERE isfinite(amount) AND amount < 0 GROUP BY ALL
"""

MONTHLY_CASHFLOW_SQL = """
SELECT user_id, date_trunc('month', date)::DATE AS month_start,
       coalesce(sum(amount::DECIMAL(28,6)) FILTER (WHERE amount > 0), 0)::DOUBLE AS income,
       coalesce(sum(-amount::DECIMAL(28,6)) FILTER (WHERE amount < 0), 0)::DOUBLE AS spending,
       (coalesce(sum(amount::DECIMAL(28,6)) FILTER (WHERE amount > 0), 0)
        - coalesce(sum(-amount::DECIMAL(28,6)) FILTER (WHERE amount < 0), 0))::DOUBLE AS net,
       count(*) AS transaction_count, count(*) FILTER (WHERE amount < 0) AS expense_count
FROM ledger WHERE isfinite(amount) GROUP BY ALL
"""

def _half_even_cents_sql(total: str, n: str) -> str:
    """DuckDB expression: exact mean total / n rounded half to even to cents."""
    num = f"(({total}) * 1000000)::HUGEINT"
    den = f"(({n}) * 10000)::HUGEINT"
    q = f"({num} // {den})"
    r = f"({num} - {q} * {den})"
    return (f"(({q} + CASE WHEN 2 * {r} > {den} THEN 1 WHEN 2 * {r} = {den} THEN {q} % 2 ELSE 0 END)"
            f"::DOUBLE / 100)")


SPENDING_TRENDS_SQL = """
WITH m AS (
  SELECT user_id, date_trunc('month', date) AS m, sum(-amount::DECIMAL(28,6)) AS t
  FROM ledger WHERE isfinite(amount) AND amount < 0 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY m DESC) AS rn FROM m),
s AS (
  SELECT user_id, count(*) AS n, sum(t) AS all_sum,
         sum(t) FILTER (WHERE rn <= 6) AS recent_sum, count(*) FILTER (WHERE rn <= 6) AS recent_n,
         arg_min(t, m) AS first_t, arg_max(t, m) AS last_t, stddev_samp(t::DOUBLE) AS sd
  FROM r GROUP BY user_id),
u AS (SELECT DISTINCT user_id FROM ledger)
SELECT u.user_id,
       CASE WHEN n >= 2 THEN {recent} END AS recent_avg,
       CASE WHEN n >= 2 THEN {overall} END AS overall_avg,
       CASE WHEN n >= 2 THEN round_even((last_t - first_t)::DOUBLE / first_t::DOUBLE * 100, 2) END AS growth_rate_pct,
       CASE WHEN n >= 2 THEN round_even(sd / (all_sum / n)::DOUBLE * 100, 2) END AS volatility_pct,
       CASE WHEN n >= 2 THEN CASE WHEN recent_sum * n > all_sum * recent_n THEN 'increasing' ELSE 'decreasing' END END AS trend,
       coalesce(n, 0)::BIGINT AS months_analyzed,
       CASE WHEN coalesce(n, 0) < 2 THEN 'Not enough data for trend analysis' END AS error
FROM u LEFT JOIN s USING (user_id)
""".format(recent=_half_even_cents_sql("recent_sum", "recent_n"),
           overall=_half_even_cents_sql("all_sum", "n"))

CATEGORY_GRID_SQL = """
WITH used AS (
  SELECT user_id, category, sum(abs(amount)::DECIMAL(28,6))::DOUBLE AS total, count(*) AS n
  FROM ledger WHERE isfinite(amount) GROUP BY ALL)
SELECT u.id AS user_id, c.ordinal, c.category, coalesce(used.total, 0.0) AS total,
       coalesce(used.n, 0)::BIGINT AS transaction_count
FROM app_users u CROSS JOIN categories c
LEFT JOIN used ON used.user_id = u.id AND used.category = c.category
"""

BUDGET_VS_ACTUAL_SQL = """
WITH b AS (
  SELECT user_id, category, year, month,
         arg_max(amount, (created_at IS NOT NULL, created_at, id)) AS budget_amount,
         arg_max_null(predicted, (created_at IS NOT NULL, created_at, id)) AS predicted,
         arg_max_null(confidence, (created_at IS NOT NULL, created_at, id)) AS confidence,
         count(*) AS versions
  FROM budgets GROUP BY ALL),
a AS (
  SELECT user_id, category, year(date) AS year, month(date) AS month,
         coalesce(sum(amount::DECIMAL(28,6)) FILTER (WHERE amount > 0), 0) AS i,
         coalesce(sum(-amount::DECIMAL(28,6)) FILTER (WHERE amount < 0), 0) AS s
  FROM ledger WHERE isfinite(amount) GROUP BY ALL)
SELECT b.user_id, b.category, b.year, b.month, budget_amount, predicted, confidence, versions,
       coalesce(CASE WHEN b.category = 'Income' THEN i ELSE s END, 0)::DOUBLE AS actual,
       (coalesce(CASE WHEN b.category = 'Income' THEN i ELSE s END, 0) - budget_amount::DECIMAL(28,6))::DOUBLE AS difference,
       coalesce(CASE WHEN b.category = 'Income' THEN i ELSE s END, 0)::DOUBLE > budget_amount AS over_budget
FROM b LEFT JOIN a ON a.user_id = b.user_id AND a.category = b.category AND a.year = b.year AND a.month = b.month
"""

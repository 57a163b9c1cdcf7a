"""Monthly category series and the forecasting features built over them.

The ledger is aggregated to one row per (user, category, observed month)
before any window runs, so the windows sort a table that is at most a few
hundred rows per series, whatever the ledger size. All windows share one
partitioning, (user_id, category) ordered by month, so Spark sorts once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerspark.functions.dates import month_start
from ledgerspark.functions.money import as_double, exact_mean, exact_sum, is_finite, round_even, rounded
from ledgerspark.operators.cashflow import category_list, label
from ledgerspark.schema import INCOME

STATS = ["total_spent", "transaction_count", "avg_amount", "std_amount",
         "avg_day_of_week", "avg_day_of_month", "weekend_ratio"]
LOOKBACK = 6
SERIES = ["user_id", "category"]


def feature_names(lookback: int = LOOKBACK) -> list[str]:
    """The forecasting feature columns in model order (49 for six months)."""
    lags = [f"lag{k}_{s}" for k in range(lookback, 0, -1) for s in STATS]
    return lags + ["month_sin", "month_cos", "month", "is_holiday_season",
                   "historical_average", "trend_ratio", "volatility"]


def feature_names_v2(lookback: int = LOOKBACK) -> list[str]:
    """The feature columns of ``forecast_features_v2`` (34 for six months)."""
    lags = [f"lag{k}_{s}" for k in range(lookback, 0, -1) for s in STATS if s not in ("std_amount", "weekend_ratio")]
    return [*lags, "month_sin", "month_cos", "month", "recent_average"]


def category_flows(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Rows that are flows of a standard category: income for Income, expenses otherwise."""
    names = [c[1] for c in category_list(categories)]
    a, c = F.col("amount"), F.col("category")
    keep = (c.isin(names) & is_finite(a)
            & F.when(c == INCOME, a > 0).otherwise(a < 0))
    return ledger.where(keep).select(
        "id", "user_id", "category", "amount", F.abs(a).alias("amount_abs"), "date",
        month_start(F.col("date")).alias("month_start"))


def _dec_mean(c: Column, n: Column) -> Column:
    return rounded(exact_mean(exact_sum(c.cast("double")), n))


def _whole_mean(c: Column, n: Column) -> Column:
    """Mean of whole numbers to two places, halves to even."""
    return round_even(F.sum(c.cast("long")).cast("decimal(30,8)") / n.cast("decimal(20,0)"))


def monthly_category_stats(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Seven statistics per (user, standard category, month with flows), rounded to cents."""
    flows = category_flows(ledger, categories)
    a = F.col("amount_abs")
    n = F.count(F.lit(1))
    return (flows.groupBy("user_id", "category", "month_start").agg(
        rounded(exact_sum(a)).alias("total_spent"),
        n.alias("transaction_count"),
        _dec_mean(a, n).alias("avg_amount"),
        round_even(F.coalesce(F.stddev_samp(a), F.lit(0.0))).alias("std_amount"),
        _whole_mean(F.weekday("date"), n).alias("avg_day_of_week"),
        _whole_mean(F.dayofmonth("date"), n).alias("avg_day_of_month"),
        _whole_mean(F.weekday("date") >= 5, n).alias("weekend_ratio"),
    ))


def _w():
    return Window.partitionBy(*SERIES).orderBy("month_start")


def _with_running(stats: DataFrame) -> DataFrame:
    w = _w()
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    last3 = w.rowsBetween(-3, -1)
    last6 = w.rowsBetween(-LOOKBACK, -1)
    # Sums get columns of their own, so that each is computed once.
    sums = stats.select(
        *stats.columns, F.row_number().over(w).alias("_seq"),
        exact_sum(F.col("total_spent"), over=earlier).alias("_all"),
        exact_sum(F.col("total_spent"), over=last3).alias("_last3"),
        F.stddev_samp("total_spent").over(last6).alias("rolling_volatility"))
    before = F.col("_seq") - 1
    return (sums
            .withColumn("expanding_average", as_double(exact_mean(F.col("_all"), before)))
            .withColumn("_prev3", as_double(exact_mean(F.col("_last3"), F.least(before, F.lit(3)))))
            .withColumn("trend_ratio", F.when(before >= 3, F.col("_prev3") / (F.col("expanding_average") + 1e-6))
                        .otherwise(F.lit(1.0)))
            .drop("_all", "_last3"))


def rolling_month_stats(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Running average, three-month trend ratio and six-month volatility per observed month."""
    r = _with_running(monthly_category_stats(ledger, categories))
    return r.select("user_id", "category", "month_start", "total_spent", "expanding_average",
                    "trend_ratio", "rolling_volatility")


def forecast_frame(stats: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Feature rows from monthly statistics, with the three-month mean kept as ``_prev3``."""
    w = _w()
    r = _with_running(stats)
    lags = [F.lag(F.col(s).cast("double"), k).over(w).alias(f"lag{k}_{s}")
            for k in range(lookback, 0, -1) for s in STATS]
    m = F.month("month_start")
    r = r.select(
        "user_id", "category", "month_start", "_seq", "_prev3", *lags,
        F.sin(2 * math.pi * m / 12).alias("month_sin"),
        F.cos(2 * math.pi * m / 12).alias("month_cos"),
        m.cast("int").alias("month"),
        m.isin(11, 12, 1).cast("int").alias("is_holiday_season"),
        F.col("expanding_average").alias("historical_average"),
        "trend_ratio",
        F.col("rolling_volatility").alias("volatility"),
        F.col("total_spent").alias("target"),
    )
    return r.where(F.col("_seq") > lookback)


def forecast_features(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """The 49 features and the target per (user, category, month with 6 earlier months)."""
    f = forecast_frame(monthly_category_stats(ledger, categories))
    return f.select("user_id", "category", "month_start", *feature_names(), "target")


def forecast_features_v2(ledger: DataFrame, categories: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """34 features and the target per (user, category, month with 6 earlier months), over absolute amounts.

    Unlike ``forecast_features``, rows of both signs count, and rows without a
    label count as Other. There are five statistics per lag instead of seven.
    """
    names = [c[1] for c in category_list(categories)]
    a, n, w = F.abs(F.col("amount")), F.count(F.lit(1)), _w()
    stats = (ledger.where(is_finite(F.col("amount"))).withColumn("category", label())
             .where(F.col("category").isin(names))
             .groupBy(*SERIES, month_start(F.col("date")).alias("month_start")).agg(
                 rounded(exact_sum(a)).alias("total_spent"), n.cast("double").alias("transaction_count"),
                 _dec_mean(a, n).alias("avg_amount"), _whole_mean(F.weekday("date"), n).alias("avg_day_of_week"),
                 _whole_mean(F.dayofmonth("date"), n).alias("avg_day_of_month")))
    lags = [F.lag(s, k).over(w).alias(f"lag{k}_{s}") for k in range(lookback, 0, -1)
            for s in stats.columns[3:]]
    m = F.month("month_start")
    recent = exact_mean(exact_sum(F.col("total_spent"), over=w.rowsBetween(-3, -1)), F.lit(3))
    return stats.select(
        *SERIES, "month_start", *lags, F.sin(2 * math.pi * m / 12).alias("month_sin"),
        F.cos(2 * math.pi * m / 12).alias("month_cos"), m.alias("month"),
        as_double(recent).alias("recent_average"), F.col("total_spent").alias("target"),
        F.row_number().over(w).alias("_seq")).where(F.col("_seq") > lookback).drop("_seq")


def trainable_series(ledger: DataFrame, categories: DataFrame,
                     stats: DataFrame | None = None) -> DataFrame:
    """Whether each (user, category) series is long and varied enough to fit a model."""
    n_categories = len(category_list(categories))
    stats = stats if stats is not None else monthly_category_stats(ledger, categories)
    seq = stats.withColumn("_seq", F.row_number().over(_w()))
    per = seq.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("observed_months"),
        F.count_distinct(F.when(F.col("_seq") > LOOKBACK, F.col("total_spent")))
        .alias("distinct_targets"))
    per = (per.withColumn("feature_rows",
                          F.greatest(F.col("observed_months") - LOOKBACK, F.lit(0)).cast("bigint"))
           .withColumn("trainable", (F.col("feature_rows") >= 3) & (F.col("distinct_targets") >= 2)))
    pct = per.groupBy("user_id").agg(
        (F.count(F.when(F.col("trainable"), F.lit(1))) / n_categories * 100.0).alias("trained_pct"))
    return per.join(pct, "user_id").select(
        "user_id", "category", "observed_months", "feature_rows", "distinct_targets",
        "trainable", "trained_pct")


def trainable_features(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Feature rows of trainable series only (keeps the stand-in ``_prev3``)."""
    stats = monthly_category_stats(ledger, categories)
    frame = forecast_frame(stats)
    ok = (trainable_series(ledger, categories, stats).where("trainable")
          .select(*SERIES))
    return frame.join(ok, SERIES, "left_semi")


def standardize_features(features: DataFrame, group: str = "category") -> DataFrame:
    """Mean and population deviation (1.0 when zero) per group and feature.

    One aggregate computes all 98 statistics per group; only the small result
    is turned into one row per feature.
    """
    names = feature_names()
    aggs = []
    for i, n in enumerate(names):
        x = F.col(n).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    wide = features.groupBy(group).agg(*aggs)
    long = wide.select(group, F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(f"m{i}").alias("mean"),
                 F.col(f"s{i}").alias("sd")) for i, n in enumerate(names)])).alias("f"))
    return long.select(group, F.col("f.feature").alias("feature"), F.col("f.mean").alias("mean"),
                       F.when(F.col("f.sd") == 0, F.lit(1.0)).otherwise(F.col("f.sd"))
                       .alias("scale"))


def standardize_features_job(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    return standardize_features(trainable_features(ledger, categories))


# Reference SQL (DuckDB) for the monthly series and their features.

def half_even_sql(total: str, n: str, scale: int = 10) -> str:
    """DuckDB expression: exact non-negative ``total / n`` rounded half to even to cents."""
    num = f"(({total}) * {10 ** scale})::HUGEINT"
    den = f"(({n}) * {10 ** (scale - 2)})::HUGEINT"
    q = f"({num} // {den})"
    r = f"({num} - {q} * {den})"
    return (f"(({q} + CASE WHEN 2 * {r} > {den} THEN 1 WHEN 2 * {r} = {den} THEN {q} % 2 "
            f"ELSE 0 END)::DOUBLE / 100)")


MONTHLY_STATS_CTE = f"""
flows AS (
  SELECT id, user_id, category, amount, abs(amount) AS amount_abs, date,
         date_trunc('month', date)::DATE AS month_start
  FROM ledger
  WHERE category IN (SELECT category FROM categories) AND isfinite(amount)
    AND CASE WHEN category = 'Income' THEN amount > 0 ELSE amount < 0 END),
stats AS (
  SELECT user_id, category, month_start,
         round_even(sum(amount_abs::DECIMAL(28,6)), 2)::DOUBLE AS total_spent,
         count(*) AS transaction_count,
         {half_even_sql("sum(amount_abs::DECIMAL(28,6))", "count(*)")} AS avg_amount,
         round_even(coalesce(stddev_samp(amount_abs), 0), 2) AS std_amount,
         {half_even_sql("sum(isodow(date) - 1)", "count(*)")} AS avg_day_of_week,
         {half_even_sql("sum(day(date))", "count(*)")} AS avg_day_of_month,
         {half_even_sql("count(*) FILTER (WHERE isodow(date) >= 6)", "count(*)")} AS weekend_ratio
  FROM flows GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER w AS seq,
         avg(total_spent::DECIMAL(28,6)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)::DOUBLE
           AS expanding_average,
         avg(total_spent::DECIMAL(28,6)) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)::DOUBLE AS prev3,
         count(*) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS n3,
         stddev_samp(total_spent) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rolling_volatility
  FROM stats WINDOW w AS (PARTITION BY user_id, category ORDER BY month_start)),
t AS (
  SELECT user_id, category, count(*) AS observed_months, greatest(count(*) - 6, 0) AS feature_rows,
         count(DISTINCT CASE WHEN seq > 6 THEN total_spent END) AS distinct_targets
  FROM r GROUP BY ALL),
ts AS (
  SELECT *, feature_rows >= 3 AND distinct_targets >= 2 AS trainable,
         sum(CASE WHEN feature_rows >= 3 AND distinct_targets >= 2 THEN 1 ELSE 0 END)
           OVER (PARTITION BY user_id) / 12 * 100.0 AS trained_pct
  FROM t),
ff AS (
  SELECT r.*, CASE WHEN n3 >= 3 THEN prev3 / (expanding_average + 1e-6) ELSE 1.0 END AS trend_ratio,
         {{lags}}
  FROM r WINDOW w AS (PARTITION BY user_id, category ORDER BY month_start)),
feat AS (SELECT * FROM ff WHERE seq > 6),
scored AS (SELECT feat.*, total_spent AS target, prev3 AS prediction FROM feat)
"""
_LAGS = ",\n         ".join(f"lag({s}::DOUBLE, {k}) OVER w AS lag{k}_{s}"
                            for k in range(LOOKBACK, 0, -1) for s in STATS)
MONTHLY_STATS_CTE = "WITH " + MONTHLY_STATS_CTE.replace("{lags}", _LAGS)

CATEGORY_FLOWS_SQL = MONTHLY_STATS_CTE + "SELECT * FROM flows"
MONTHLY_CATEGORY_STATS_SQL = MONTHLY_STATS_CTE + "SELECT * FROM stats"
ROLLING_MONTH_STATS_SQL = MONTHLY_STATS_CTE + """
SELECT user_id, category, month_start, total_spent, expanding_average,
       CASE WHEN n3 >= 3 THEN prev3 / (expanding_average + 1e-6) ELSE 1.0 END AS trend_ratio,
       rolling_volatility
FROM r"""
FORECAST_FEATURES_SQL = MONTHLY_STATS_CTE + f"""
SELECT user_id, category, month_start,
       {", ".join(f"lag{k}_{s}" for k in range(LOOKBACK, 0, -1) for s in STATS)},
       sin(2 * pi() * month(month_start) / 12) AS month_sin,
       cos(2 * pi() * month(month_start) / 12) AS month_cos,
       month(month_start)::INT AS month,
       CASE WHEN month(month_start) IN (11, 12, 1) THEN 1 ELSE 0 END AS is_holiday_season,
       expanding_average AS historical_average, trend_ratio, rolling_volatility AS volatility,
       total_spent AS target
FROM feat"""
TRAINABLE_SERIES_SQL = MONTHLY_STATS_CTE + """
SELECT user_id, category, observed_months, feature_rows::BIGINT AS feature_rows, distinct_targets,
       trainable, trained_pct
FROM ts"""

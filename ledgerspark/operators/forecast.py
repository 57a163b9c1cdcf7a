"""Budget forecasts: model-free rules and the logic around a fitted forecaster.

``forecast_category``, ``forecast_confidence``, ``forecast_interval`` and
``forecast_metrics`` take feature rows that carry a ``prediction`` column, so
the same code grades a fitted model or the three-month-mean stand-in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerspark.functions.money import (add_up, exact_mean, exact_sum, is_finite, minus,
                                         round_even, rounded, times)
from ledgerspark.operators.cashflow import category_list
from ledgerspark.operators.monthly import (MONTHLY_STATS_CTE, SERIES, feature_names,
                                           half_even_sql, trainable_features)
from ledgerspark.schema import INCOME, OTHER

N_FEATURES = len(feature_names())


def with_stand_in(features: DataFrame) -> DataFrame:
    """Use the mean of the three previous monthly totals as the prediction."""
    return features.withColumn("prediction", F.col("_prev3"))


def forecast_metrics(scored: DataFrame) -> DataFrame:
    """In-sample MAE, RMSE, R^2 and means per series over its feature rows."""
    y, p = F.col("target"), F.col("prediction")
    n = F.count(F.lit(1))
    return scored.groupBy(*SERIES).agg(
        n.alias("n_rows"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.sqrt(F.avg((y - p) * (y - p))).alias("rmse"),
        (1 - F.sum((y - p) * (y - p)) / (F.var_pop(y) * n)).alias("r2"),
        F.avg(p).alias("mean_prediction"),
        F.avg(y).alias("mean_actual"),
        F.lit(N_FEATURES).alias("n_features"),
    )


def _series_summary(scored: DataFrame) -> DataFrame:
    y, p = F.col("target"), F.col("prediction")
    return scored.groupBy(*SERIES).agg(
        F.max("month_start").alias("forecast_month"),
        F.max_by(p, "month_start").alias("_last_pred"),
        exact_sum(y).alias("_tsum"),
        F.count(F.lit(1)).alias("training_months"),
        F.avg(F.abs(y - p)).alias("_mae"),
        F.avg(y).alias("_ymean"),
        F.stddev_pop(y).alias("_ysd"),
    )


def forecast_category(scored: DataFrame) -> DataFrame:
    """Forecast from the latest feature row, clamped at zero, with history facts."""
    s = _series_summary(scored)
    return s.select(
        *SERIES, "forecast_month",
        round_even(F.greatest(F.col("_last_pred"), F.lit(0.0))).alias("predicted_amount"),
        rounded(exact_mean(F.col("_tsum"), F.col("training_months"))).alias("historical_average"),
        F.col("training_months").cast("bigint"))


def confidence_label(mae, ymean, rows, high=0.15, medium=0.30):
    rel = mae / (ymean + 1e-6)
    lab = (F.when(rows < 2, "low").when(rel < high, "high").when(rel < medium, "medium")
           .otherwise("low"))
    return F.when(rows >= 2, rel), lab


def forecast_confidence(scored: DataFrame) -> DataFrame:
    """high / medium / low from the relative in-sample error of the predictions."""
    s = _series_summary(scored)
    rel, lab = confidence_label(F.col("_mae"), F.col("_ymean"), F.col("training_months"))
    return s.select(*SERIES, rel.alias("relative_error"), lab.alias("confidence"))


def forecast_interval(scored: DataFrame) -> DataFrame:
    """Forecast +- 1.96 population deviations of past targets, floored at zero."""
    s = _series_summary(scored)
    f = F.greatest(F.col("_last_pred"), F.lit(0.0))
    half = 1.96 * F.col("_ysd")
    ok = F.col("training_months") >= 3
    return s.select(
        *SERIES, round_even(f).alias("predicted_amount"),
        F.when(ok, round_even(F.greatest(F.lit(0.0), f - half))).alias("lower"),
        F.when(ok, round_even(f + half)).alias("upper"))


def forecast_with_interval(scored: DataFrame) -> DataFrame:
    """Per series: the forecast with its interval, confidence label and history."""
    s = _series_summary(scored)
    f = F.greatest(F.col("_last_pred"), F.lit(0.0))
    half, ok = 1.96 * F.col("_ysd"), F.col("training_months") >= 3
    rel, lab = confidence_label(F.col("_mae"), F.col("_ymean"), F.col("training_months"))
    return s.select(
        *SERIES, "forecast_month", round_even(f).alias("predicted_amount"),
        F.when(ok, round_even(F.greatest(F.lit(0.0), f - half))).alias("lower"),
        F.when(ok, round_even(f + half)).alias("upper"),
        rel.alias("relative_error"), lab.alias("confidence"),
        rounded(exact_mean(F.col("_tsum"), F.col("training_months"))).alias("historical_average"),
        "training_months")


def stand_in_scored(ledger: DataFrame, categories: DataFrame, trainable_only: bool) -> DataFrame:
    from ledgerspark.operators.monthly import forecast_frame, monthly_category_stats
    if trainable_only:
        frame = trainable_features(ledger, categories)
    else:
        frame = forecast_frame(monthly_category_stats(ledger, categories))
    return with_stand_in(frame)


# -- rule-based budgets ---------------------------------------------------------

def user_category_grid(users: DataFrame, ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """(user_id, ordinal, category, default_budget) for every user and standard category.

    Users are the registered ids plus ledger owners missing from the users
    table; the twelve categories are exploded from a literal, so no join is
    needed to pair them with users.
    """
    cats = category_list(categories)
    ids = (users.select(F.col("id").alias("user_id"))
           .unionByName(ledger.select("user_id")).distinct())
    return ids.select(
        "user_id",
        F.explode(F.array(*[F.struct(F.lit(o).cast("int").alias("ordinal"),
                                     F.lit(n).alias("category"),
                                     F.lit(float(b)).alias("default_budget"))
                            for o, n, _, b in cats])).alias("c")
    ).select("user_id", "c.ordinal", "c.category", "c.default_budget")


def fallback_forecast(ledger: DataFrame, users: DataFrame, categories: DataFrame) -> DataFrame:
    """Recent average spending + 2 %, or the category default without expense history."""
    a = F.col("amount")
    names = [c[1] for c in category_list(categories)]
    monthly = (ledger.where(is_finite(a) & (a < 0) & F.col("category").isin(names))
               .groupBy("user_id", "category", F.trunc("date", "month").alias("m"))
               .agg(exact_sum(-a).alias("t")))
    w = Window.partitionBy("user_id", "category").orderBy(F.col("m").desc())
    ranked = monthly.withColumn("r", F.row_number().over(w))
    per = ranked.groupBy("user_id", "category").agg(
        add_up(F.col("t"), F.col("r") <= 3).alias("_s3"),
        F.count(F.when(F.col("r") <= 3, F.lit(1))).alias("_n3"),
        add_up(F.col("t")).alias("_s"), F.count(F.lit(1)).alias("_n"))
    grid = user_category_grid(users, ledger, categories)
    j = grid.join(per, ["user_id", "category"], "left")
    has = F.col("_n").isNotNull()
    pred = exact_mean(times(F.col("_s3"), "1.02"), F.col("_n3"))
    return j.select(
        "user_id", "category",
        F.when(has, rounded(pred)).otherwise(F.col("default_budget")).alias("predicted_amount"),
        F.when(has, rounded(exact_mean(F.col("_s"), F.col("_n")))).alias("historical_average"),
        F.when(has, "low").otherwise("very_low").alias("confidence"),
        F.when(has, "simple_average").otherwise("default").alias("method"),
    )


def users_with_history(ledger: DataFrame, min_rows: int = 5) -> DataFrame:
    """Owners with at least ``min_rows`` ledger rows."""
    return (ledger.groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") >= min_rows).select("user_id"))


def with_flat_low_history(forecasts: DataFrame, ledger: DataFrame, min_rows: int = 5,
                          flat: float = 100.0) -> DataFrame:
    """Replace forecasts of users with fewer than ``min_rows`` rows by a flat amount."""
    enough = users_with_history(ledger, min_rows).withColumn("_enough", F.lit(True))
    j = forecasts.join(enough, "user_id", "left")
    low = F.col("_enough").isNull()
    out = (j.withColumn("predicted_amount", F.when(low, F.lit(flat))
                        .otherwise(F.col("predicted_amount")))
           .withColumn("confidence", F.when(low, F.lit("low")).otherwise(F.col("confidence")))
           .withColumn("method", F.when(low, F.lit("default")).otherwise(F.col("method"))))
    if "historical_average" in out.columns:
        out = out.withColumn("historical_average",
                             F.when(low, F.lit(None).cast("double"))
                             .otherwise(F.col("historical_average")))
    if "training_months" in out.columns:
        out = out.withColumn("training_months",
                             F.when(low, F.lit(None).cast("bigint"))
                             .otherwise(F.col("training_months")))
    return out.drop("_enough")


def budget_totals(forecasts: DataFrame) -> DataFrame:
    """Planned spending over non-Income forecasts, income, savings and positive count."""
    p = F.col("predicted_amount")
    is_income = F.col("category") == INCOME
    agg = forecasts.groupBy("user_id").agg(
        exact_sum(p, ~is_income).alias("_total"),
        exact_sum(p, is_income).alias("_income"),
        F.count(F.when(F.col("predicted_amount") > 0, F.lit(1))).alias("categories_count"))
    total, income = F.col("_total"), F.col("_income")
    return agg.select("user_id", F.coalesce(rounded(total), F.lit(0.0)).alias("total_budget"),
                      F.coalesce(rounded(income), F.lit(0.0)).alias("income"),
                      rounded(minus(income, total)).alias("savings"),
                      F.col("categories_count").cast("bigint"))


def recent_average_forecast(ledger: DataFrame, window_rows: int = 100) -> DataFrame:
    """Mean |amount| of a label's latest 100 rows + 10 %; 100 / low under 3 rows.

    The rank filter is planned as a group limit before the shuffle, so a hot
    (user, label) pair ships at most ``window_rows`` rows per input partition.
    """
    a = F.col("amount")
    base = ledger.where(is_finite(a) & F.col("category").isNotNull())
    w = Window.partitionBy("user_id", "category").orderBy(F.col("date").desc(), F.col("id").desc())
    latest = (base.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= window_rows)
              .groupBy("user_id", "category")
              .agg(exact_sum(F.abs(a)).alias("_s"), F.count(F.lit(1)).alias("_k")))
    sizes = base.groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("_n"))
    j = latest.join(sizes, ["user_id", "category"])
    enough = F.col("_n") >= 3
    avg = exact_mean(F.col("_s"), F.col("_k"))
    return j.select(
        "user_id", "category",
        F.when(enough, rounded(times(avg, "1.1")))
        .otherwise(F.lit(100.0)).alias("predicted_amount"),
        F.when(enough, rounded(avg)).alias("historical_average"),
        F.when(~enough, "low").when(F.col("_n") >= 10, "high").otherwise("medium")
        .alias("confidence"))


def volume_average_forecast(ledger: DataFrame, users: DataFrame,
                            categories: DataFrame) -> DataFrame:
    """Sum of |amount| divided by max(1, rows / 30) per user and standard category."""
    a = F.col("amount")
    per = (ledger.where(is_finite(a))
           .groupBy("user_id", F.coalesce(F.col("category"), F.lit(OTHER)).alias("category"))
           .agg(exact_sum(F.abs(a)).alias("_s"), F.count(F.lit(1)).alias("_n")))
    grid = user_category_grid(users, ledger, categories)
    j = grid.join(per, ["user_id", "category"], "left")
    has = F.col("_n").isNotNull()
    per_block = F.when(F.col("_n") <= 30, rounded(F.col("_s"))).otherwise(
        rounded(exact_mean(times(F.col("_s"), "30"), F.col("_n"))))
    return j.select(
        "user_id", "category",
        F.when(has, per_block).otherwise(F.lit(100.0)).alias("predicted_amount"),
        F.when(has, "low").otherwise("very_low").alias("confidence"),
        F.when(has, "simple_average").otherwise("default").alias("method"))


# Reference SQL (DuckDB) for the stand-in forecast grading and the budget rules.


_TRAINABLE_SCORED = ("(SELECT scored.* FROM scored JOIN ts USING (user_id, category) "
                     "WHERE ts.trainable)")

FORECAST_METRICS_SQL = MONTHLY_STATS_CTE + f"""
SELECT user_id, category, count(*) AS n_rows, avg(abs(target - prediction)) AS mae,
       sqrt(avg((target - prediction) ^ 2)) AS rmse,
       1 - sum((target - prediction) ^ 2) / (var_pop(target) * count(*)) AS r2,
       avg(prediction) AS mean_prediction, avg(target) AS mean_actual, 49 AS n_features
FROM {_TRAINABLE_SCORED} s GROUP BY ALL"""

_SUMMARY = """
summary AS (
  SELECT user_id, category, max(month_start) AS forecast_month, arg_max(prediction, month_start) AS last_pred,
         sum(target::DECIMAL(28,6)) AS tsum, count(*) AS training_months,
         avg(abs(target - prediction)) AS mae, avg(target) AS ymean, stddev_pop(target) AS ysd
  FROM scored GROUP BY ALL)
"""

FORECAST_CATEGORY_SQL = MONTHLY_STATS_CTE + "," + _SUMMARY + f"""
SELECT user_id, category, forecast_month, round_even(greatest(last_pred, 0), 2) AS predicted_amount,
       {half_even_sql("tsum", "training_months")} AS historical_average, training_months
FROM summary"""

FORECAST_CONFIDENCE_SQL = MONTHLY_STATS_CTE + "," + _SUMMARY + """
SELECT user_id, category,
       CASE WHEN training_months >= 2 THEN mae / (ymean + 1e-6) END AS relative_error,
       CASE WHEN training_months < 2 THEN 'low' WHEN mae / (ymean + 1e-6) < 0.15 THEN 'high'
            WHEN mae / (ymean + 1e-6) < 0.30 THEN 'medium' ELSE 'low' END AS confidence
FROM summary"""

FORECAST_INTERVAL_SQL = MONTHLY_STATS_CTE + "," + _SUMMARY + """
SELECT user_id, category, round_even(greatest(last_pred, 0), 2) AS predicted_amount,
       CASE WHEN training_months >= 3 THEN round_even(greatest(0, greatest(last_pred, 0) - 1.96 * ysd), 2) END AS lower,
       CASE WHEN training_months >= 3 THEN round_even(greatest(last_pred, 0) + 1.96 * ysd, 2) END AS upper
FROM summary"""

_GRID_CTE = """
WITH ids AS (SELECT id AS user_id FROM app_users UNION SELECT user_id FROM ledger),
grid AS (SELECT user_id, ordinal, category, default_budget FROM ids CROSS JOIN categories),
mt AS (
  SELECT user_id, category, date_trunc('month', date) AS m, sum(-amount::DECIMAL(28,6)) AS t
  FROM ledger WHERE isfinite(amount) AND amount < 0 AND category IN (SELECT category FROM categories)
  GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY user_id, category ORDER BY m DESC) AS r FROM mt),
per AS (
  SELECT user_id, category, sum(t) FILTER (WHERE r <= 3) AS s3, count(*) FILTER (WHERE r <= 3) AS n3,
         sum(t) AS s, count(*) AS n
  FROM rk GROUP BY ALL),
fb AS (
  SELECT grid.user_id, grid.category,
         CASE WHEN n IS NULL THEN default_budget ELSE {pred} END AS predicted_amount,
         CASE WHEN n IS NOT NULL THEN {hist} END AS historical_average,
         CASE WHEN n IS NULL THEN 'very_low' ELSE 'low' END AS confidence,
         CASE WHEN n IS NULL THEN 'default' ELSE 'simple_average' END AS method
  FROM grid LEFT JOIN per USING (user_id, category)),
rows_per_user AS (SELECT user_id, count(*) AS rows FROM ledger GROUP BY user_id)
""".format(pred=half_even_sql("s3 * 1.02", "n3"), hist=half_even_sql("s", "n"))

FALLBACK_FORECAST_SQL = _GRID_CTE + "SELECT * FROM fb"

BUDGET_TOTALS_SQL = _GRID_CTE + """,
f AS (
  SELECT fb.user_id, category,
         CASE WHEN coalesce(rows, 0) < 5 THEN 100.0 ELSE predicted_amount END AS p
  FROM fb LEFT JOIN rows_per_user USING (user_id))
SELECT user_id,
       round_even(coalesce(sum(p::DECIMAL(28,6)) FILTER (WHERE category <> 'Income'), 0), 2)::DOUBLE AS total_budget,
       round_even(coalesce(sum(p::DECIMAL(28,6)) FILTER (WHERE category = 'Income'), 0), 2)::DOUBLE AS income,
       round_even(coalesce(sum(p::DECIMAL(28,6)) FILTER (WHERE category = 'Income'), 0)
                  - coalesce(sum(p::DECIMAL(28,6)) FILTER (WHERE category <> 'Income'), 0), 2)::DOUBLE AS savings,
       count(*) FILTER (WHERE p > 0) AS categories_count
FROM f GROUP BY user_id"""

RECENT_AVERAGE_FORECAST_SQL = """
WITH b AS (SELECT * FROM ledger WHERE isfinite(amount) AND category IS NOT NULL),
rk AS (SELECT *, row_number() OVER (PARTITION BY user_id, category ORDER BY date DESC, id DESC) AS r FROM b),
g AS (
  SELECT user_id, category, sum(abs(amount)::DECIMAL(28,6)) FILTER (WHERE r <= 100) AS s,
         count(*) FILTER (WHERE r <= 100) AS k, count(*) AS n
  FROM rk GROUP BY ALL)
SELECT user_id, category,
       CASE WHEN n >= 3 THEN {pred} ELSE 100.0 END AS predicted_amount,
       CASE WHEN n >= 3 THEN {hist} END AS historical_average,
       CASE WHEN n < 3 THEN 'low' WHEN n >= 10 THEN 'high' ELSE 'medium' END AS confidence
FROM g""".format(pred=half_even_sql("s * 1.1", "k"), hist=half_even_sql("s", "k"))

VOLUME_AVERAGE_FORECAST_SQL = """
WITH ids AS (SELECT id AS user_id FROM app_users UNION SELECT user_id FROM ledger),
grid AS (SELECT user_id, category FROM ids CROSS JOIN categories),
per AS (
  SELECT user_id, coalesce(category, 'Other') AS category,
         sum(abs(amount)::DECIMAL(28,6)) AS s, count(*) AS n
  FROM ledger WHERE isfinite(amount) GROUP BY ALL)
SELECT grid.user_id, grid.category,
       CASE WHEN n IS NULL THEN 100.0 WHEN n <= 30 THEN round_even(s, 2)::DOUBLE ELSE {per} END AS predicted_amount,
       CASE WHEN n IS NULL THEN 'very_low' ELSE 'low' END AS confidence,
       CASE WHEN n IS NULL THEN 'default' ELSE 'simple_average' END AS method
FROM grid LEFT JOIN per USING (user_id, category)""".format(per=half_even_sql("s * 30", "n"))

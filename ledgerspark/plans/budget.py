"""Budget forecasting end to end: train the forecasters, forecast every user, store, report.

The forecasters are pooled per category, so training reads the feature
rows of every trainable series once; the fitted forests and the scaling
table are small and reused for scoring all users.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.money import TOTAL_DECIMAL, exact_mean, round_even, rounded
from ledgerspark.operators import cashflow, forecasters, monthly
from ledgerspark.operators import forecast as fc
from ledgerspark.operators.cashflow import category_list
from ledgerspark.operators.monthly import SERIES
from ledgerspark.session import materialize

FORECAST_COLUMNS = ["user_id", "category", "predicted_amount", "confidence", "method",
                    "historical_average", "training_months"]


class ForestForecaster:
    """Fitted per-category forests with the scaling values they were trained on."""

    def __init__(self, models, scaling: DataFrame, training_rows: DataFrame | None = None):
        self.models = models
        self.scaling = scaling
        self.training_rows = training_rows

    def predict(self, features: DataFrame) -> DataFrame:
        return forecasters.predict_forests(features, self.scaling, self.models)

    def save(self, path: str) -> None:
        forecasters.save_forests(self.models, self.scaling, path)


class LinearForecaster:
    """Per-category least-squares coefficients with the scaling values they were trained on."""

    def __init__(self, coefficients: DataFrame, scaling: DataFrame, training_rows: DataFrame | None = None):
        self.coefficients = coefficients
        self.scaling = scaling
        self.training_rows = training_rows

    def predict(self, features: DataFrame) -> DataFrame:
        return forecasters.predict_linear(features, self.scaling, self.coefficients)

    def save(self, path: str) -> None:
        forecasters.save_linear(self.coefficients, self.scaling, path)


def training_rows(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Feature rows of trainable series, written once for the fits that read them."""
    return materialize(monthly.trainable_features(ledger, categories))


def train_forest(ledger: DataFrame, categories: DataFrame, params: dict | None = None
                 ) -> ForestForecaster:
    train = training_rows(ledger, categories)
    scaling = materialize(monthly.standardize_features(train))
    names = [c[1] for c in category_list(categories)]
    models = forecasters.fit_forests(train, scaling, names, params)
    return ForestForecaster(models, scaling, train)


def fit_report(model: ForestForecaster | LinearForecaster) -> DataFrame:
    """In-sample fit per category of a forecaster trained in this run."""
    scored = model.predict(model.training_rows)
    return forecasters.fit_metrics(scored).select("category", "n_rows", "n_features", "mae",
                                                   "rmse", "r2")


def train_linear(ledger: DataFrame, categories: DataFrame) -> LinearForecaster:
    """The pooled least-squares forecasters."""
    train = training_rows(ledger, categories)
    scaling = materialize(monthly.standardize_features(train))
    return LinearForecaster(materialize(forecasters.fit_linear(train, scaling)), scaling, train)


def load_forecaster(spark: SparkSession, kind: str, path: str, categories: DataFrame
                    ) -> ForestForecaster | LinearForecaster:
    """A saved forecaster, ready to predict."""
    if kind == "linear_regression":
        return LinearForecaster(*forecasters.load_linear(spark, path))
    return ForestForecaster(*forecasters.load_forests(spark, path, [c[1] for c in category_list(categories)]))


def forecast_with_intervals(ledger: DataFrame, categories: DataFrame,
                            models: dict[str, ForestForecaster | LinearForecaster]) -> DataFrame:
    """Every series' forecast by each model type, with an interval and a confidence label."""
    frame = materialize(monthly.forecast_frame(monthly.monthly_category_stats(ledger, categories)))
    parts = [fc.forecast_with_interval(model.predict(frame)).select(
        *SERIES, F.lit(kind).alias("model_type"), "forecast_month", "predicted_amount", "lower", "upper",
        "relative_error", "confidence", "historical_average", "training_months")
        for kind, model in models.items()]
    return reduce(DataFrame.unionByName, parts)


def forecast_all_categories(ledger: DataFrame, users: DataFrame, categories: DataFrame,
                            model: ForestForecaster | None) -> DataFrame:
    """Twelve forecasts per user: the forest where a series has feature rows, else the rule.

    Users with fewer than five ledger rows get a flat 100 / low / default.
    """
    fb = fc.fallback_forecast(ledger, users, categories)
    if model is not None and model.models:
        # Each category's forest reads these rows; stored, they are computed once.
        frame = materialize(monthly.forecast_frame(monthly.monthly_category_stats(ledger, categories)))
        scored = model.predict(frame)
        mb = forecasters.model_branch(scored)
        j = fb.join(mb, SERIES, "left")
    else:
        j = fb.select("*", *[F.lit(None).cast(t).alias(c) for c, t in [
            ("_pred", "double"), ("_conf", "string"), ("training_months", "bigint"),
            ("_tsum", f"struct<exact:{TOTAL_DECIMAL},rest:double>")]])
    has = F.col("_pred").isNotNull()
    out = j.select(
        "user_id", "category",
        F.when(has, round_even(F.col("_pred"))).otherwise(F.col("predicted_amount"))
        .alias("predicted_amount"),
        F.when(has, F.col("_conf")).otherwise(F.col("confidence")).alias("confidence"),
        F.when(has, F.lit("random_forest")).otherwise(F.col("method")).alias("method"),
        F.when(has, rounded(exact_mean(F.col("_tsum"), F.col("training_months"))))
        .otherwise(F.col("historical_average")).cast("double").alias("historical_average"),
        F.when(has, F.col("training_months")).cast("bigint").alias("training_months"))
    return fc.with_flat_low_history(out, ledger).select(*FORECAST_COLUMNS)


def budget_rows(forecasts: DataFrame, categories: DataFrame, year: int, month: int,
                first_id: int) -> DataFrame:
    """Forecasts in the budgets table's shape for one target month.

    Ids are ``first_id`` + user_id * 12 + the category's list position, which
    is unique per (user, category) for the month without numbering rows in
    one task.
    """
    cats = category_list(categories)
    pos = F.element_at(F.create_map(*[x for o, n, _, _ in cats for x in (F.lit(n), F.lit(o))]),
                       F.col("category"))
    return forecasts.select(
        (F.lit(first_id) + F.col("user_id") * len(cats) + pos).cast("bigint").alias("id"),
        "user_id", "category", F.col("predicted_amount").alias("amount"),
        F.lit(month).cast("int").alias("month"), F.lit(year).cast("int").alias("year"),
        F.lit(True).alias("predicted"), "confidence",
        F.current_timestamp().alias("created_at"))


def merge_budgets(budgets: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Budgets with forecast rows of the new keys replaced; manual rows kept."""
    key = ["user_id", "category", "year", "month"]
    replaced = (budgets.where(F.coalesce(F.col("predicted"), F.lit(False)))
                .join(new_rows.select(*key), key, "left_semi").select("id"))
    kept = budgets.join(replaced, "id", "left_anti")
    return kept.unionByName(new_rows.select(*budgets.columns))


def store_budget_forecasts(spark: SparkSession, budgets: DataFrame, forecasts: DataFrame,
                           categories: DataFrame, target: str,
                           when: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Write the merged budgets table under ``target``; return the stored forecast rows."""
    top = budgets.agg(F.coalesce(F.max("id"), F.lit(0)).alias("top")).first()["top"]
    rows = materialize(budget_rows(forecasts, categories, when.year, when.month, int(top) + 1))
    merge_budgets(budgets, rows).write.mode("overwrite").parquet(os.path.join(target, "budgets"))
    return rows.select("user_id", "category", "year", "month", "amount", "confidence",
                       "predicted")


def insights_report(ledger: DataFrame, users: DataFrame, categories: DataFrame,
                    model: ForestForecaster | None, min_rows: int = 10) -> DataFrame:
    """One row per user: cash flow, breakdown, confidence, top category and, from
    ``min_rows`` rows up, spending trends, the twelve forecasts and their totals.

    Every part is keyed by user_id; the nested parts are per-user maps built
    from small per-user groups (labels or categories of one user).
    """
    flow = cashflow.cashflow_summary(ledger, users)
    breakdown = (cashflow.category_breakdown(ledger).groupBy("user_id")
                 .agg(F.map_from_entries(F.collect_list(F.struct("category", "total")))
                      .alias("category_breakdown")))
    conf = (cashflow.category_confidence(ledger).groupBy("user_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("category", "avg_confidence")))
                 .alias("category_confidence")))
    top = cashflow.top_category(ledger).select(
        "user_id", "top_category", F.col("total").alias("top_category_total"))
    trends = cashflow.spending_trends(ledger).select(
        "user_id", F.struct("recent_avg", "overall_avg", "growth_rate_pct", "volatility_pct",
                            "trend", "months_analyzed", "error").alias("spending_trends"))
    forecasts = materialize(forecast_all_categories(ledger, users, categories, model))
    per_user = forecasts.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct(
        "category", F.struct("predicted_amount", "confidence", "method")))).alias(
        "budget_forecasts"))
    totals = fc.budget_totals(forecasts)
    j = (flow.join(breakdown, "user_id", "left").join(conf, "user_id", "left")
         .join(top, "user_id", "left").join(trends, "user_id", "left")
         .join(per_user, "user_id", "left").join(totals, "user_id", "left"))
    deep = F.col("transaction_count") >= min_rows
    return j.select(
        "user_id", "total_spending", "total_income", "net_amount", "transaction_count",
        "top_category", "top_category_total", "category_breakdown", "category_confidence",
        F.when(deep, F.col("spending_trends")).alias("spending_trends"),
        F.when(deep, F.col("budget_forecasts")).alias("budget_forecasts"),
        F.when(deep, F.col("total_budget")).alias("total_budget"),
        F.when(deep, F.col("income")).alias("expected_income"),
        F.when(deep, F.col("savings")).alias("savings"),
        F.when(deep, F.col("categories_count")).alias("categories_count"))

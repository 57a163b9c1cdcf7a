"""Runnable jobs: each reads the stored tables under ``folder`` and returns a result.

A job is ``(spark, folder) -> DataFrame``; parameters beyond the folder have
defaults and are keyword arguments. The operators the jobs call are plain
DataFrame functions and can be used on any DataFrame with the same columns.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark import schema as S

from ledgerspark.operators import (categorizer, cashflow, classifiers, corpus, forecast, forecasters, habits,
                                  ingest, ledger_rows,
                                  monthly, profile, repairs, tfidf)
from ledgerspark.operators import naive_bayes as nb
from ledgerspark.sources.tables import load_ledger as _load_ledger
from ledgerspark.plans import backtest, budget
from ledgerspark.plans import ingest as ingest_plan
from ledgerspark.plans import training
from ledgerspark.session import materialize, work_dir
from ledgerspark.sources import synthetic, versions
from ledgerspark.sources.id_buckets import IdBuckets
from ledgerspark.sources.tables import read_table, stream_path
from ledgerspark.streaming import ledger_streams


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# -- reads and row-level jobs -------------------------------------------------

def load_ledger(spark, folder, user_ids=None):
    return _load_ledger(spark, folder, user_ids)


def clean_descriptions(spark, folder):
    return ledger_rows.clean_descriptions(_t(spark, folder, "ledger"))


def duplicate_transactions(spark, folder):
    return ledger_rows.duplicate_transactions(_t(spark, folder, "ledger"))


def prepare_transactions(spark, folder):
    return ledger_rows.prepare_transactions(_t(spark, folder, "ledger"))


def filter_transactions(spark, folder, user_id=1, category="Groceries",
                        start_date="2024-01-01", end_date="2024-12-31"):
    return ledger_rows.filter_transactions(_t(spark, folder, "ledger"), user_id, category,
                                           start_date, end_date)


def transactions_page(spark, folder, offset=0, limit=100):
    return ledger_rows.transactions_page(_t(spark, folder, "ledger"), offset, limit)


def user_ledger(spark, folder, email=None):
    return ledger_rows.user_ledger(_t(spark, folder, "ledger"), _t(spark, folder, "app_users"),
                                   email)


def resolve_category(spark, folder):
    return ledger_rows.resolve_category(_t(spark, folder, "ledger"))


def income_by_sign(spark, folder):
    return ledger_rows.income_by_sign(_t(spark, folder, "ledger"))


def labelled_rows(spark, folder):
    return ledger_rows.labelled_rows(_t(spark, folder, "ledger"))


def history_gates(spark, folder):
    return ledger_rows.history_gates(_t(spark, folder, "ledger"), _t(spark, folder, "app_users"))


# -- money summaries ------------------------------------------------------------

def cashflow_summary(spark, folder):
    return cashflow.cashflow_summary(_t(spark, folder, "ledger"), _t(spark, folder, "app_users"))


def category_breakdown(spark, folder):
    return cashflow.category_breakdown(_t(spark, folder, "ledger"))


def category_confidence(spark, folder):
    return cashflow.category_confidence(_t(spark, folder, "ledger"))


def top_category(spark, folder):
    return cashflow.top_category(_t(spark, folder, "ledger"))


def monthly_spending(spark, folder, category=None):
    return cashflow.monthly_spending(_t(spark, folder, "ledger"), category)


def monthly_cashflow(spark, folder):
    return cashflow.monthly_cashflow(_t(spark, folder, "ledger"))


def spending_trends(spark, folder, periods=6):
    return cashflow.spending_trends(_t(spark, folder, "ledger"), periods)


def category_grid(spark, folder):
    return cashflow.category_grid(_t(spark, folder, "ledger"), _t(spark, folder, "app_users"),
                                  _t(spark, folder, "categories"))


def budget_vs_actual(spark, folder):
    return cashflow.budget_vs_actual(_t(spark, folder, "budgets"), _t(spark, folder, "ledger"))


# -- profile ------------------------------------------------------------------

def amount_profile(spark, folder):
    return profile.amount_profile(_t(spark, folder, "ledger"))


def category_mix(spark, folder):
    return profile.category_mix(_t(spark, folder, "ledger"), _t(spark, folder, "categories"))


def activity_profile(spark, folder):
    return profile.activity_profile(_t(spark, folder, "ledger"))


def seasonality_profile(spark, folder):
    return profile.seasonality_profile(_t(spark, folder, "ledger"))


def size_mix(spark, folder):
    return profile.size_mix(_t(spark, folder, "ledger"))


def user_profile(spark, folder):
    return profile.user_profile(_t(spark, folder, "ledger"), _t(spark, folder, "categories"))


def approx_amount_quantiles(spark, folder):
    return profile.approx_amount_quantiles(_t(spark, folder, "ledger"))


def approx_distinct_merchants(spark, folder):
    return profile.approx_distinct_merchants(_t(spark, folder, "ledger"))


def unusual_transactions(spark, folder):
    return habits.unusual_transactions(_t(spark, folder, "ledger"))


def recurring_payments(spark, folder):
    return habits.recurring_payments(_t(spark, folder, "ledger"))


def compare_with_peers(spark, folder):
    return habits.compare_with_peers(_t(spark, folder, "ledger"), _t(spark, folder, "categories"))


# -- monthly series, features and forecasts -------------------------------------

def category_flows(spark, folder):
    return monthly.category_flows(_t(spark, folder, "ledger"), _t(spark, folder, "categories"))


def monthly_category_stats(spark, folder):
    return monthly.monthly_category_stats(_t(spark, folder, "ledger"),
                                          _t(spark, folder, "categories"))


def rolling_month_stats(spark, folder):
    return monthly.rolling_month_stats(_t(spark, folder, "ledger"), _t(spark, folder, "categories"))


def forecast_features(spark, folder):
    return monthly.forecast_features(_t(spark, folder, "ledger"), _t(spark, folder, "categories"))


def forecast_features_v2(spark, folder):
    return monthly.forecast_features_v2(_t(spark, folder, "ledger"), _t(spark, folder, "categories"))


def trainable_series(spark, folder):
    return monthly.trainable_series(_t(spark, folder, "ledger"), _t(spark, folder, "categories"))


def standardize_features(spark, folder):
    return monthly.standardize_features_job(_t(spark, folder, "ledger"),
                                            _t(spark, folder, "categories"))


def forecast_metrics(spark, folder):
    scored = forecast.stand_in_scored(_t(spark, folder, "ledger"), _t(spark, folder, "categories"),
                                      trainable_only=True)
    return forecast.forecast_metrics(scored)


def _all_series_scored(spark, folder):
    return forecast.stand_in_scored(_t(spark, folder, "ledger"), _t(spark, folder, "categories"),
                                    trainable_only=False)


def forecast_category(spark, folder):
    return forecast.forecast_category(_all_series_scored(spark, folder))


def forecast_confidence(spark, folder):
    return forecast.forecast_confidence(_all_series_scored(spark, folder))


def forecast_interval(spark, folder):
    return forecast.forecast_interval(_all_series_scored(spark, folder))


def fallback_forecast(spark, folder):
    return forecast.fallback_forecast(_t(spark, folder, "ledger"), _t(spark, folder, "app_users"),
                                      _t(spark, folder, "categories"))


def budget_totals(spark, folder):
    ledger = _t(spark, folder, "ledger")
    fb = forecast.fallback_forecast(ledger, _t(spark, folder, "app_users"),
                                    _t(spark, folder, "categories"))
    return forecast.budget_totals(forecast.with_flat_low_history(fb, ledger))


def recent_average_forecast(spark, folder):
    return forecast.recent_average_forecast(_t(spark, folder, "ledger"))


def volume_average_forecast(spark, folder):
    return forecast.volume_average_forecast(_t(spark, folder, "ledger"),
                                            _t(spark, folder, "app_users"),
                                            _t(spark, folder, "categories"))


# -- categoriser --------------------------------------------------------------

def _corpus(spark, folder):
    return corpus.training_corpus(_t(spark, folder, "labelled_phrases"), _t(spark, folder, "ledger"))


def _training_table(spark, folder):
    return categorizer.training_table(_t(spark, folder, "labelled_phrases"),
                                      _t(spark, folder, "ledger"))


def training_corpus(spark, folder):
    return _corpus(spark, folder)


def label_distribution(spark, folder):
    return corpus.label_distribution(_corpus(spark, folder))


def drop_rare_classes(spark, folder):
    return _training_table(spark, folder)


def tokenize_descriptions(spark, folder):
    cleaned = ledger_rows.clean_descriptions(_t(spark, folder, "ledger"))
    return tfidf.tokenize(cleaned, ["id"])


def tfidf_vocabulary(spark, folder):
    docs = tfidf.with_term_counts(_training_table(spark, folder))
    return tfidf.fit_vocabulary(docs)


def tfidf_vectors(spark, folder):
    docs = materialize(tfidf.with_term_counts(_training_table(spark, folder)).select(*corpus.DOC, "tc"))
    return tfidf.vectors(docs, tfidf.fit_vocabulary(docs), corpus.DOC, broadcast_vocab=True)


def stratified_split(spark, folder):
    split = corpus.stratified_split(_training_table(spark, folder))
    return split.select("source", "row_id", "category", "split")


def train_naive_bayes(spark, folder):
    model = nb.fit(_training_table(spark, folder))
    return model.parameters().drop("_model")


def categorize_descriptions(spark, folder):
    model = nb.fit(_training_table(spark, folder))
    return categorizer.categorize(_t(spark, folder, "ledger"), model)


def classification_report(spark, folder):
    return categorizer.classification_report(_training_table(spark, folder))


def cross_validate(spark, folder):
    return categorizer.cross_validate(_training_table(spark, folder))


def evaluate_categorizer(spark, folder):
    return categorizer.evaluate_categorizer(_t(spark, folder, "labelled_phrases"),
                                            _t(spark, folder, "ledger"))


def keyword_categorize(spark, folder):
    return categorizer.keyword_categorize(_t(spark, folder, "ledger"),
                                          categorizer.keyword_model(spark))


def _stored(spark, folder, name, target):
    """The table ``name`` as jobs have changed it under ``target``, by default as it lies in ``folder``."""
    return IdBuckets(os.path.join(target, name), _t(spark, folder, name))


# -- intake, registration, export and the training log ---------------------------

def validate_transactions(spark, folder):
    return ingest.validate_transactions(_t(spark, folder, "postings_raw"))


def reject_reason_counts(spark, folder):
    return ingest.reject_reason_counts(_t(spark, folder, "postings_raw"))


def history_union(spark, folder):
    return ingest.history_union(_t(spark, folder, "ledger"), _t(spark, folder, "postings_raw"))


def append_ledger(spark, folder, target=None):
    """Append accepted new records to the ledger stored under ``target``; return the whole ledger."""
    table = _stored(spark, folder, "ledger", target or work_dir(spark, "append_ledger"))
    postings = _t(spark, folder, "postings_raw")
    table.put(ingest.append_rows(postings, table.near(postings.select(F.col("record_id").alias("id")))))
    return table.read()


def ingest_postings(spark, folder, target=None):
    return ingest_plan.run_ingest(spark, _t(spark, folder, "postings_raw"),
                                  _t(spark, folder, "ledger"),
                                  _t(spark, folder, "labelled_phrases"),
                                  target or work_dir(spark, "ingest_postings"))


def register_users(spark, folder, target=None):
    """Winning registration requests; new user rows and rejects go under ``target``."""
    signups, users = _t(spark, folder, "signups"), _t(spark, folder, "app_users")
    target = target or work_dir(spark, "register_users")
    outcomes = materialize(ingest.registration_outcomes(signups, users))
    winners = (outcomes.where(F.col("reject_reason").isNull())
               .select("signup_id", F.col("email_norm").alias("email"), "requested_at"))
    ingest.new_user_rows(winners, users).write.mode("overwrite").parquet(
        os.path.join(target, "app_users_new"))
    (outcomes.where(F.col("reject_reason").isNotNull())
     .write.mode("overwrite").parquet(os.path.join(target, "rejected_signups")))
    return winners


def export_json(spark, folder, target=None):
    """Ledger rows as JSON lines written under ``target``; returns (id, json)."""
    out = ingest.export_json(_t(spark, folder, "ledger"))
    path = os.path.join(target or work_dir(spark, "export_json"), "ledger_json")
    out.write.mode("overwrite").parquet(path + "_keyed")
    keyed = spark.read.parquet(path + "_keyed")
    keyed.select("json").write.mode("overwrite").text(path)
    return keyed


def model_status(spark, folder):
    return ingest.model_status(_t(spark, folder, "training_runs"))


def backfill_categories(spark, folder, target=None):
    """Score unlabelled ledger rows and store the updated ledger under ``target``.

    A later run on the same ``target`` continues from the ledger stored there.
    """
    table = _stored(spark, folder, "ledger", target or work_dir(spark, "backfill_categories"))
    ledger = table.read()
    fills = materialize(categorizer.backfill(ledger, nb.fit(_training_table(spark, folder))))
    table.put(categorizer.apply_backfill(ledger.join(fills.select("id"), "id", "left_semi"), fills))
    return fills


# -- repairs of stored tables ----------------------------------------------------

def merge_accounts(spark, folder, target=None):
    """Merge accounts with one email; store the changed tables under ``target``.

    ``merged_accounts`` there says which account each merged id went to, over all runs.
    """
    target = target or work_dir(spark, "merge_accounts")
    users_path, record_path = (os.path.join(target, name) for name in ("app_users", "merged_accounts"))
    users = versions.latest(spark, users_path, _t(spark, folder, "app_users"))
    owned = {name: _stored(spark, folder, name, target) for name in ("ledger", "budgets")}
    survivors = materialize(repairs.surviving_accounts(users))
    merged = materialize(repairs.merged_ids(users, survivors))
    earlier = versions.latest(spark, record_path, merged.limit(0))
    versions.write_next(repairs.all_merges(earlier, merged), record_path)
    for table in owned.values():
        table.put(repairs.with_new_owners(table.read(), merged))
    versions.write_next(users.join(merged, users["id"] == merged["merged_id"], "left_anti"), users_path)
    return repairs.account_sizes(survivors, owned["ledger"].read(), owned["budgets"].read())


def standardize_labels(spark, folder, target=None):
    """Give labels that are variants of a standard category its name; list the changed rows."""
    table = _stored(spark, folder, "ledger", target or work_dir(spark, "standardize_labels"))
    ledger, categories = table.read(), _t(spark, folder, "categories")
    variants = materialize(repairs.label_variants(ledger, categories))
    table.put(repairs.with_standard_labels(ledger, categories))
    return variants


# -- streams -------------------------------------------------------------------

def _stream_summary(spark, folder, kind, target):
    return ledger_streams.run_summary(spark, kind, stream_path(folder, "ledger"),
                                      target or work_dir(spark, f"stream_{kind}"))


def stream_category_totals(spark, folder, target=None):
    return _stream_summary(spark, folder, "category_totals", target)


def stream_cashflow_summary(spark, folder, target=None):
    return _stream_summary(spark, folder, "cashflow", target)


def stream_monthly_spending(spark, folder, target=None):
    return _stream_summary(spark, folder, "monthly_spending", target)


def stream_ingest_postings(spark, folder, target=None):
    return ledger_streams.run_ingest_stream(
        spark, stream_path(folder, "postings_raw"), _t(spark, folder, "ledger"),
        _t(spark, folder, "labelled_phrases"), target or work_dir(spark, "stream_ingest_postings"))


# -- learned forecasters and budgets --------------------------------------------

def train_forest_forecaster(spark, folder, target=None):
    """Fit and save the per-category forests; report their in-sample fit."""
    model = budget.train_forest(_t(spark, folder, "ledger"), _t(spark, folder, "categories"))
    model.save(target or work_dir(spark, "train_forest_forecaster"))
    return budget.fit_report(model)


def train_forest_forecaster_v2(spark, folder, target=None, params=None):
    """Fit and save the deep forests of each category, and forecast every series with them."""
    models, forecasts = backtest.fit_deep_forests(_t(spark, folder, "ledger"), _t(spark, folder, "categories"), params)
    if models:
        training.publish(spark, target or work_dir(spark, "train_forest_forecaster_v2"),
                         lambda path: forecasters.save_trees(models, path))
    return forecasts


def backtest_forecasters(spark, folder, test_from=dt.date(2025, 7, 1), **params):
    """Fit all forecasters on the months before ``test_from`` and compare their errors on later ones."""
    return backtest.backtest(_t(spark, folder, "ledger"), _t(spark, folder, "categories"), test_from, **params)


def train_linear_forecaster(spark, folder, target=None):
    """Fit and save the per-category least-squares forecasters; return the coefficients."""
    model = budget.train_linear(_t(spark, folder, "ledger"), _t(spark, folder, "categories"))
    model.save(target or work_dir(spark, "train_linear_forecaster"))
    return model.coefficients


def forecast_with_intervals(spark, folder, target=None):
    """Forecast every series with the models saved under ``target``, training those it lacks."""
    ledger, categories = _t(spark, folder, "ledger"), _t(spark, folder, "categories")
    models = training.stored_forecasters(ledger, categories, target or work_dir(spark, "forecast_with_intervals"))
    return budget.forecast_with_intervals(ledger, categories, models)


def _forecasts(spark, folder):
    ledger, cats = _t(spark, folder, "ledger"), _t(spark, folder, "categories")
    model = budget.train_forest(ledger, cats)
    return budget.forecast_all_categories(ledger, _t(spark, folder, "app_users"), cats, model)


def forecast_all_categories(spark, folder):
    return _forecasts(spark, folder)


def store_budget_forecasts(spark, folder, target=None, year=2026, month=1):
    return budget.store_budget_forecasts(
        spark, _t(spark, folder, "budgets"), materialize(_forecasts(spark, folder)),
        _t(spark, folder, "categories"), target or work_dir(spark, "store_budget_forecasts"),
        dt.date(year, month, 1))


def insights_report(spark, folder):
    ledger, cats = _t(spark, folder, "ledger"), _t(spark, folder, "categories")
    model = budget.train_forest(ledger, cats)
    return budget.insights_report(ledger, _t(spark, folder, "app_users"), cats, model)


# -- other categorisers ------------------------------------------------------------

def _split_parts(spark, folder):
    split = materialize(corpus.stratified_split(_training_table(spark, folder)))
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def _holdout(model, test):
    return model.predict(test).select("source", "row_id", F.col("category").alias("label"),
                                      "prediction", "confidence")


def train_logistic(spark, folder):
    train, test = _split_parts(spark, folder)
    return _holdout(classifiers.fit_logistic(train), test)


def train_forest_classifier(spark, folder):
    train, test = _split_parts(spark, folder)
    return _holdout(classifiers.fit_forest(train), test)


def top_terms(spark, folder, top_n=20):
    train, _ = _split_parts(spark, folder)
    return (classifiers.top_terms(classifiers.fit_logistic(train), top_n)
            .unionByName(classifiers.top_terms(classifiers.fit_forest(train), top_n)))


def score_stored_categorizers(spark, folder, target=None):
    """Categorise the ledger with the models saved under ``target``, training those it lacks."""
    return training.score_stored_categorizers(
        _t(spark, folder, "labelled_phrases"), _t(spark, folder, "ledger"),
        target or work_dir(spark, "score_stored_categorizers"))


# -- training, model store and the cold-start ledger ----------------------------------

def _runs_path(target):
    return os.path.join(target, "training_runs")


def retrain_categorizer(spark, folder, target=None):
    target = target or work_dir(spark, "retrain_categorizer")
    return training.retrain_categorizer(
        _t(spark, folder, "labelled_phrases"), _t(spark, folder, "ledger"),
        _t(spark, folder, "app_users"), os.path.join(target, "models"), _runs_path(target))


def retrain_forecaster(spark, folder, target=None, previous=None):
    target = target or work_dir(spark, "retrain_forecaster")
    return training.retrain_forecaster(
        _t(spark, folder, "ledger"), _t(spark, folder, "app_users"),
        _t(spark, folder, "categories"), os.path.join(target, "models"), _runs_path(target),
        previous)


def train_all_models(spark, folder, target=None, categorizer_type="naive_bayes",
                     forecaster_type="random_forest"):
    target = target or work_dir(spark, "train_all_models")
    return training.train_all_models(
        _t(spark, folder, "labelled_phrases"), _t(spark, folder, "ledger"),
        _t(spark, folder, "categories"), _t(spark, folder, "training_runs"),
        os.path.join(target, "models"), _runs_path(target), categorizer_type, forecaster_type)


def model_store(spark, folder, target=None):
    return training.model_store(
        _t(spark, folder, "labelled_phrases"), _t(spark, folder, "ledger"),
        _t(spark, folder, "categories"), target or work_dir(spark, "model_store"))


def synthetic_ledger(spark, folder, months=24, seed=42):
    names = [c[1] for c in cashflow.category_list(_t(spark, folder, "categories"))]
    return synthetic.synthetic_ledger(_t(spark, folder, "app_users"), names, months=months,
                                      seed=seed)

"""Declared schemas of the stored tables and the fixed category list."""

from __future__ import annotations

from pyspark.sql import types as T

LEDGER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("predicted_category", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("created_at", T.TimestampType()),
])

POSTINGS_RAW = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

QUARANTINE = T.StructType([*POSTINGS_RAW.fields, T.StructField("reject_reason", T.StringType())])

APP_USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

SIGNUPS = T.StructType([
    T.StructField("signup_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

BUDGETS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("predicted", T.BooleanType()),
    T.StructField("confidence", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

TRAINING_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("metrics", T.StringType()),
    T.StructField("model_path", T.StringType()),
    T.StructField("error", T.StringType()),
])

CATEGORIES = T.StructType([
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("slug", T.StringType()),
    T.StructField("default_budget", T.DoubleType()),
])

LABELLED_PHRASES = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
])

TABLES = {
    "ledger": LEDGER,
    "postings_raw": POSTINGS_RAW,
    "app_users": APP_USERS,
    "signups": SIGNUPS,
    "budgets": BUDGETS,
    "training_runs": TRAINING_RUNS,
    "categories": CATEGORIES,
    "labelled_phrases": LABELLED_PHRASES,
}

# The twelve standard categories in list order, with their default monthly
# budgets (used when a user has no history in a category).
STANDARD_CATEGORIES = [
    ("Food & Dining", 250.0),
    ("Shopping", 200.0),
    ("Transportation", 150.0),
    ("Entertainment", 100.0),
    ("Bills & Utilities", 300.0),
    ("Healthcare", 150.0),
    ("Education", 100.0),
    ("Travel", 100.0),
    ("Groceries", 300.0),
    ("Gas", 100.0),
    ("Income", 2500.0),
    ("Other", 100.0),
]
CATEGORY_NAMES = [name for name, _ in STANDARD_CATEGORIES]
INCOME = "Income"
OTHER = "Other"


def slug(name: str) -> str:
    """Column-safe name of a category: lower case, spaces to _, & to and."""
    return name.lower().replace("&", "and").replace(" ", "_")

"""Row-level ledger operators: projections, filters, lookups and paging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerspark.functions.money import is_finite
from ledgerspark.functions.text import clean_description, strip_ws
from ledgerspark.schema import INCOME, OTHER


def clean_descriptions(ledger: DataFrame) -> DataFrame:
    return ledger.select("id", clean_description(F.col("description")).alias("description_clean"))


def prepare_transactions(ledger: DataFrame) -> DataFrame:
    """Finite-amount rows with cleaned text, calendar fields and sign flags."""
    a, d = F.col("amount"), F.col("date")
    return (ledger.where(is_finite(a))
            .select("id", "user_id", "category", "date", "amount",
                    clean_description(F.col("description")).alias("description_clean"),
                    F.year(d).alias("year"), F.month(d).alias("month"),
                    F.dayofmonth(d).alias("day_of_month"),
                    F.weekday(d).alias("day_of_week"),
                    (F.weekday(d) >= 5).alias("is_weekend"),
                    F.abs(a).alias("amount_abs"),
                    (a < 0).alias("is_expense"), (a > 0).alias("is_income")))


def filter_transactions(ledger: DataFrame, user_id: int, category: str | None = None,
                        start_date: dt.date | str | None = None,
                        end_date: dt.date | str | None = None) -> DataFrame:
    """One user's rows, optionally of one exact category and inside inclusive dates.

    Every condition is a simple comparison on a stored column, so all of them
    are pushed into the Parquet scan.
    """
    df = ledger.where(F.col("user_id") == F.lit(int(user_id)))
    if category is not None:
        df = df.where(F.col("category") == F.lit(category))
    if start_date is not None:
        df = df.where(F.col("date") >= F.to_date(F.lit(str(start_date))))
    if end_date is not None:
        df = df.where(F.col("date") <= F.to_date(F.lit(str(end_date))))
    return df.select("id", "user_id", "date", "amount", "description", "category")


def transactions_page(ledger: DataFrame, offset: int = 0, limit: int = 100) -> DataFrame:
    """Per user, rows offset+1..offset+limit newest first, with the user's row count.

    The rank filter becomes a per-partition group limit ahead of the shuffle,
    so a user with millions of rows ships only offset+limit of them; the total
    count is a separate partial aggregate.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("date").desc(), F.col("id").desc())
    page = (ledger.select("user_id", "id", "date", "amount", "description", "category")
            .withColumn("rank", F.row_number().over(w))
            .where((F.col("rank") > offset) & (F.col("rank") <= offset + limit)))
    counts = ledger.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_count"))
    return (page.join(counts, "user_id")
            .select("user_id", F.col("rank").cast("int"), "id", "date", "amount",
                    "description", "category", "total_count"))


def normalize_email(c):
    return F.lower(strip_ws(c))


def user_ledger(ledger: DataFrame, users: DataFrame, email: str | None = None) -> DataFrame:
    """Ledger rows with their owner's normalised email, optionally for one address."""
    owners = users.select(F.col("id").alias("user_id"), normalize_email(F.col("email")).alias("email"))
    if email is not None:
        owners = owners.where(F.col("email") == normalize_email(F.lit(email)))
    return (ledger.join(owners, "user_id")
            .select("id", "user_id", "email", "amount", "date", "category", "description"))


def resolve_category(ledger: DataFrame) -> DataFrame:
    """User label, else model prediction, else Other, with where it came from."""
    lab = strip_ws(F.col("category"))
    has_label = lab.isNotNull() & (lab != "")
    has_pred = F.col("predicted_category").isNotNull()
    return ledger.select(
        "id",
        F.when(has_label, lab).when(has_pred, F.col("predicted_category"))
        .otherwise(F.lit(OTHER)).alias("resolved_category"),
        F.when(has_label, "user").when(has_pred, "model").otherwise("default").alias("source"),
    )


def income_by_sign(ledger: DataFrame) -> DataFrame:
    """Non-negative amounts are Income with confidence 1.0; the rest keep their values."""
    rule = F.coalesce(F.col("amount") >= 0, F.lit(False)) & ~F.isnan("amount")
    return ledger.select(
        "id",
        F.when(rule, F.lit(INCOME)).otherwise(F.col("category")).alias("category"),
        F.when(rule, F.lit(1.0)).otherwise(F.col("confidence")).alias("confidence"),
        rule.alias("rule_applied"),
    )


def is_labelled(category="category", description="description"):
    c, d = F.col(category), F.col(description)
    return c.isNotNull() & (c != F.lit(OTHER)) & d.isNotNull() & (d != "")


def labelled_rows(ledger: DataFrame) -> DataFrame:
    """Rows fit for training: a label other than Other and a non-empty description."""
    return ledger.where(is_labelled()).select("id", "user_id", "description", "category")


def history_gates(ledger: DataFrame, users: DataFrame) -> DataFrame:
    """Row counts per user and which features the history is long enough for."""
    counts = ledger.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(is_labelled(), F.lit(1))).alias("_l"))
    ids = users.select(F.col("id").alias("user_id"))
    j = ids.join(counts, "user_id", "full")
    n = F.coalesce("_n", F.lit(0)).cast("bigint")
    lab = F.coalesce("_l", F.lit(0)).cast("bigint")
    return j.select(
        "user_id",
        n.alias("transaction_count"), lab.alias("labelled_count"),
        (n >= 5).alias("can_forecast"), (n >= 10).alias("can_insights"),
        (n >= 20).alias("can_retrain"),
        ((n >= 20) & (lab >= 10)).alias("can_retrain_classifier"),
        ((n >= 20) & (n >= 30)).alias("can_retrain_forecaster"),
    )


def export_json(ledger: DataFrame) -> DataFrame:
    """Each row as one JSON object with ISO dates and explicit nulls."""
    obj = F.struct(
        "id", "user_id", "account_id", "amount", "description", "category",
        "predicted_category", "confidence",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("created_at"),
    )
    return ledger.select("id", F.to_json(obj, {"ignoreNullFields": "false"}).alias("json"))


def history_union(ledger: DataFrame, accepted_postings: DataFrame) -> DataFrame:
    """Stored rows stacked with accepted deliveries that carry fewer columns."""
    new = accepted_postings.select(
        F.col("record_id").alias("id"), "user_id", "amount", "description", "category", "date")
    return ledger.unionByName(new, allowMissingColumns=True).select(*ledger.columns)


def duplicate_transactions(ledger: DataFrame) -> DataFrame:
    """Entries that repeat an earlier one: same owner, day, amount and cleaned text.

    The entry with the smallest id is the original; ``entry_number`` counts from it.
    Rows with a zero or non-finite amount, or no text after cleaning, are left out.
    """
    rows = (ledger.where(is_finite(F.col("amount")) & (F.col("amount") != 0))
            .select("id", "user_id", "date", "amount",
                    clean_description(F.col("description")).alias("description_clean"))
            .where(F.col("description_clean") != ""))
    same = Window.partitionBy("user_id", "date", "amount", "description_clean").orderBy("id")
    return (rows.withColumn("original_id", F.first("id").over(same))
            .withColumn("entry_number", F.row_number().over(same).cast("bigint"))
            .where(F.col("entry_number") > 1)
            .select("id", "original_id", "entry_number", "user_id", "date", "amount",
                    "description_clean"))

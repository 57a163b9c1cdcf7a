"""Repairs of stored tables: accounts registered twice, and labels in other spellings.

Rows move or change where they are. No group of rows is gathered, so an owner
of a large share of the ledger costs no more than its rows.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.cashflow import category_list
from ledgerspark.operators.ledger_rows import normalize_email


def surviving_accounts(users: DataFrame) -> DataFrame:
    """One row per person: the smallest id of each normalised email, and how many accounts share it.

    Accounts without an email stay apart.
    """
    email = F.coalesce(normalize_email(F.col("email")), F.lit(""))
    return (users.select("id", email.alias("email"), "created_at")
            .groupBy("email", F.when(F.col("email") == "", F.col("id")).alias("_apart"))
            .agg(F.min("id").alias("user_id"), F.count(F.lit(1)).alias("accounts"),
                 F.min_by("created_at", "id").alias("created_at"))
            .select("user_id", "email", "accounts", "created_at"))


def merged_ids(users: DataFrame, survivors: DataFrame) -> DataFrame:
    """(merged_id, user_id) for every account that another one replaces."""
    named = users.select(F.col("id").alias("merged_id"), normalize_email(F.col("email")).alias("email"))
    return (named.where(F.col("email") != "")
            .join(survivors.select("email", "user_id"), "email")
            .where(F.col("merged_id") != F.col("user_id"))
            .groupBy("merged_id").agg(F.min("user_id").alias("user_id")))


def all_merges(earlier: DataFrame, merged: DataFrame) -> DataFrame:
    """Earlier and new (merged_id, user_id); accounts that went to one merged now follow it."""
    return with_owners(earlier, merged).unionByName(merged)


def with_owners(rows: DataFrame, merged: DataFrame, how: str = "left") -> DataFrame:
    """``rows`` with user_id replaced where its account was merged; all else as it was."""
    moved = merged.select(F.col("merged_id").alias("_merged"), F.col("user_id").alias("_owner"))
    j = rows.join(moved, F.col("user_id") == F.col("_merged"), how)
    return j.select(*[F.coalesce("_owner", "user_id").alias(c) if c == "user_id" else F.col(c)
                      for c in rows.columns])


def with_new_owners(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """The rows of merged accounts, each with the account that it now belongs to."""
    return with_owners(rows, merged, "inner")


def account_sizes(survivors: DataFrame, ledger: DataFrame, budgets: DataFrame) -> DataFrame:
    """Surviving accounts with the number of transactions and budgets that each owns."""
    out = survivors
    for rows, name in ((ledger, "transaction_count"), (budgets, "budget_count")):
        out = out.join(rows.groupBy("user_id").agg(F.count(F.lit(1)).alias(name)), "user_id", "left")
    return out.fillna(0, ["transaction_count", "budget_count"])


def standard_label(label: Column, categories: DataFrame) -> Column:
    """The standard category that ``label`` spells with other letter case or white space.

    Null for standard names themselves and for labels that spell none. Only ASCII
    letters are compared without case.
    """
    plain = F.translate(F.trim(F.regexp_replace(label, r"(?U)\s+", " ")), ascii_uppercase, ascii_lowercase)
    names = [name for _, name, _, _ in category_list(categories)]
    fold = str.maketrans(ascii_uppercase, ascii_lowercase)
    known = F.create_map(*[F.lit(x) for name in names for x in (name.translate(fold), name)])
    return F.when(~label.isin(names), F.try_element_at(known, plain))


def label_variants(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """(id, old_category, category) of the rows whose label is a variant of a standard name."""
    return (ledger.select("id", F.col("category").alias("old_category"),
                          standard_label(F.col("category"), categories).alias("category"))
            .where(F.col("category").isNotNull()))


def with_standard_labels(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """The rows whose label is a variant, each with the standard name."""
    return ledger.withColumn("category", standard_label(F.col("category"), categories)).where("category is not null")

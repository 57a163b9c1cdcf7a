"""The categorised intake of raw postings, and the writers that make it run once.

Re-runs are harmless because records are stored by id, and a copy replaces a
stored record only if it arrived earlier. The categoriser is a small fitted
table (at most 5,000 terms per class) and is broadcast to the scoring join.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import categorizer
from ledgerspark.operators import naive_bayes as nb
from ledgerspark.operators.ingest import as_ledger_rows, new_records, quarantine
from ledgerspark.schema import LEDGER, OTHER, QUARANTINE
from ledgerspark.session import materialize
from ledgerspark.sources.id_buckets import IdBuckets, near
from ledgerspark.sources.postings import validated


def seed_categorizer(phrases: DataFrame) -> nb.NaiveBayesModel:
    """The intake categoriser: naive Bayes on the cleaned seed phrases alone."""
    return categorizer.fit_default(phrases, None)


def categorised_rows(accepted: DataFrame, model: nb.NaiveBayesModel) -> DataFrame:
    """Accepted records as ledger rows; unlabelled ones scored by ``model``.

    With a label the row keeps it and has no prediction. Without one the
    model's class is both category and prediction; text that cleans to
    nothing stores Other with confidence 0.5.
    """
    labelled = accepted.where(F.col("category").isNotNull())
    todo = accepted.where(F.col("category").isNull())
    scored = categorizer.categorize(
        todo.select(F.col("record_id").alias("id"), "description"), model)
    guess = scored.select(
        F.col("id").alias("record_id"),
        F.when(F.col("error").isNull(), F.col("category")).otherwise(F.lit(OTHER)).alias("_c"),
        F.when(F.col("error").isNull(), F.col("confidence")).otherwise(F.lit(0.5)).alias("_k"))
    guessed = todo.join(guess, "record_id").withColumn("category", F.col("_c"))
    return (as_ledger_rows(labelled)
            .unionByName(as_ledger_rows(guessed, "_c", predicted="_c", confidence="_k")))


def ingest(postings: DataFrame, stored_ids: DataFrame,
           model: nb.NaiveBayesModel) -> tuple[DataFrame, DataFrame]:
    """(new ledger rows, rejected records) for records not yet stored."""
    v = materialize(validated(new_records(postings, stored_ids)))  # each body is parsed once
    return categorised_rows(v.where("accepted"), model), quarantine(v)


def intake_tables(spark: SparkSession, target: str) -> tuple[IdBuckets, IdBuckets]:
    """The appended ledger rows and the rejected records stored under ``target``."""
    return (IdBuckets(os.path.join(target, "ledger"), spark.createDataFrame([], LEDGER)),
            IdBuckets(os.path.join(target, "quarantine"), spark.createDataFrame([], QUARANTINE), "record_id"))


def store_records(postings: DataFrame, ledger: DataFrame, model: nb.NaiveBayesModel, target: str) -> None:
    """Validate, score and store the records of ``postings`` that ``ledger`` lacks.

    A record seen before is stored again only if this copy arrived earlier. Of the
    ledger and the stored records, only the buckets with ids of ``postings`` are read.
    """
    rows_table, rejected_table = intake_tables(postings.sparkSession, target)
    ids = postings.select(F.col("record_id").alias("id"))
    rows, rejected = ingest(postings, near(ledger.select("id"), ids), model)
    rows_table.put_earliest(rows, "created_at")
    rejected_table.put_earliest(rejected, "received_at")


def run_ingest(spark: SparkSession, postings: DataFrame, ledger: DataFrame,
               phrases: DataFrame, target: str) -> DataFrame:
    """Ingest into the tables under ``target``; return all ledger rows appended there.

    The job can run again on the same feed: each record is stored once, as it first arrived.
    """
    store_records(postings, ledger, seed_categorizer(phrases), target)
    return intake_tables(spark, target)[0].read()

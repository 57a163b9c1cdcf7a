"""Tables that jobs store on the way: how much disk they take and how often rows are computed."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import functions as F

from ledgerspark import schema as S
from ledgerspark.operators import categorizer
from ledgerspark.session import materialize
from tests.tables import ledger_row


def test_stored_text_takes_less_disk_than_its_rows(spark):
    text = "coffee shop on the corner of the market square"
    rows = spark.range(20_000).select("id", F.lit(text).alias("text"))
    stored = materialize(rows)
    size = sum(os.path.getsize(urlparse(f).path) for f in stored.inputFiles())
    assert 0 < size < 20_000 * len(text) / 2
    assert stored.orderBy("id").collect() == rows.orderBy("id").collect()


def test_report_scores_each_row_once(spark):
    scored = spark.sparkContext.accumulator(0)

    def count(parts):
        for part in parts:
            scored.add(part.num_rows)
            yield part

    pairs = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("c", "a")], "label string, prediction string")
    found = {r["label"]: r for r in categorizer.report(pairs.mapInArrow(count, pairs.schema)).collect()}
    assert scored.value == 4
    assert [tuple(found[k][c] for c in ("support", "predicted", "correct")) for k in "abc"] == [
        (2, 2, 1), (1, 2, 1), (1, 0, 0)]
    assert found["accuracy"]["f1"] == 0.5


def test_training_text_is_cleaned_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part

    labels = ["Gas", "Gas", "Travel", "Income", "Income"]
    ledger = spark.createDataFrame([ledger_row(i, 1, -5.0, f"shop {i}", label) for i, label in enumerate(labels)],
                                   S.TABLES["ledger"])
    phrases = spark.createDataFrame([], S.TABLES["labelled_phrases"])
    table = categorizer.training_table(phrases, ledger.mapInArrow(count, ledger.schema))
    assert sorted(r["category"] for r in table.collect()) == ["Gas", "Gas", "Income", "Income"]
    assert read.value == len(labels)

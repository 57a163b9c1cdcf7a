"""Saved model versions and the training log, with fits that fail on purpose."""

import os

import pytest
from ledgerspark.operators.categorizer import folded_lower


def test_text_is_folded_before_it_is_lower_cased(spark):
    rows = spark.createDataFrame([("Shop™",), ("CAFÉ",), ("Plain",), ("日本",), (None,)], "t string")
    assert {r["t"]: r["out"] for r in folded_lower(rows, "t", "out").collect()} == {
        "Shop™": "shoptm", "CAFÉ": "cafe", "Plain": "plain", "日本": "", None: None}

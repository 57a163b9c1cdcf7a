"""Small stored tables that tests build themselves, written as Parquet under a fresh folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

from ledgerspark import schema as S


def write_tables(spark: SparkSession, tables: dict[str, list[tuple]]) -> str:
    """Write each table's rows with its declared schema; return the folder.

    Tables not given are written empty, and ``categories`` defaults to the
    standard list, so every job finds all of its inputs.
    """
    folder = tempfile.mkdtemp(prefix="ledgerspark-tables-")
    tables = dict(tables)
    tables.setdefault("categories", [(i, name, S.slug(name), budget) for i, (name, budget)
                                     in enumerate(S.STANDARD_CATEGORIES)])
    for name, schema in S.TABLES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def ledger_row(id_, user_id, amount, description, category=None, date="2024-03-05",
               predicted=None, confidence=None, created_at=None):
    """One ledger row in the declared column order."""
    day = dt.date.fromisoformat(date)
    created = created_at or dt.datetime(day.year, day.month, day.day, 12, 0)
    return (id_, user_id, None, amount, description, category, predicted, confidence, day,
            created)

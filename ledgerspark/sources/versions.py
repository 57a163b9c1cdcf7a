"""Stored tables that jobs rewrite as a whole.

Each rewrite goes to a new numbered folder, so a table is never overwritten
while it is read, and a rewrite that was cut short is not taken for the table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.session import path_exists


def _numbers(spark: SparkSession, path: str) -> list[int]:
    if not path_exists(spark, path):
        return []
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    names = [f.getPath().getName().partition("version-") for f in files]
    return sorted(int(number) for _, found, number in names if found)


def _folder(path: str, number: int) -> str:
    return os.path.join(path, f"version-{number:06d}")


def latest(spark: SparkSession, path: str, first: DataFrame) -> DataFrame:
    """The last complete version under ``path``, or ``first`` where there is none."""
    for number in reversed(_numbers(spark, path)):
        if path_exists(spark, os.path.join(_folder(path, number), "_SUCCESS")):
            return spark.read.schema(first.schema).parquet(_folder(path, number))
    return first


def write_next(df: DataFrame, path: str) -> None:
    """Write ``df`` as the next version of the table under ``path``."""
    numbers = _numbers(df.sparkSession, path)
    df.write.parquet(_folder(path, max(numbers, default=0) + 1))

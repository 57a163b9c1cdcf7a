"""Typed readers for the stored tables.

Every read declares its schema instead of inferring it: columns missing from
older files come back as null, and no job pays for a schema-inference pass.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark import schema as S


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives under ``folder`` (a file or a folder of parts)."""
    return os.path.join(folder, f"{name}.parquet")


def stream_path(folder: str, name: str) -> str:
    """Path for reading table ``name`` as a stream.

    A file stream source needs a folder or a glob; a one-letter character
    class turns the table's path into a glob that matches exactly it,
    whether it is a single file or a folder of parts.
    """
    return os.path.join(folder, f"[{name[0]}]{name[1:]}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read one stored table with its declared schema."""
    reader = spark.read.schema(S.TABLES[name]).format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(table_path(folder, name) if fmt == "parquet" else folder)


def load_ledger(spark: SparkSession, folder: str,
                user_ids: Iterable[int] | None = None) -> DataFrame:
    """The ledger, for all users or only ``user_ids``.

    The user filter is a plain predicate, so it reaches the Parquet scan as a
    pushed filter and skips row groups of other users.
    """
    df = read_table(spark, folder, "ledger")
    if user_ids is not None:
        ids = sorted({int(u) for u in user_ids})
        df = df.where(F.col("user_id").isin(ids))
    return df


def load_ledger_jdbc(spark: SparkSession, url: str, table: str = "transaction",
                     properties: dict[str, str] | None = None) -> DataFrame:
    """The ledger from a relational database, cast to the declared schema."""
    df = spark.read.jdbc(url, table, properties=properties or {})
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in S.LEDGER.fields])

"""What the corpus operators share: reading id and text, and tables written between steps."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import work_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def texts(df: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The id and the UTF-8 bytes of the text, null texts as empty; other columns go."""
    return df.select(F.col(id_column).cast("long").alias("doc_id"),
                     F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder once and return the written table.

    Every later use reads the files, so lost executors cost no recomputation
    and values that depend on the partitioning stay as they were written.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unpacked(parts: Iterable[pa.RecordBatch], size: int = 256) -> Iterator[tuple]:
    """Row tuples of Arrow batches, of which few are Python objects at a time."""
    for part in parts:
        for at in range(0, part.num_rows, size):
            yield from zip(*(c.to_pylist() for c in part.slice(at, size).columns))


def batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Pack row tuples into Arrow batches of at most ``size`` rows."""
    block: list[tuple] = []
    for row in rows:
        block.append(row)
        if len(block) == size:
            yield _pack(block, schema)
            block = []
    if block:
        yield _pack(block, schema)


def _pack(block: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*block), schema)], schema=schema)


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows of ``counts`` (with a column n) that have the largest n, at most ``limit``.

    Rows of equal n are in or out together, so it takes a threshold and no sort.
    To find it, the driver reads how many rows have each n: of values adding up to
    N, no more than the square root of 2N differ.
    """
    sizes = sorted(((r["n"], r["rows"]) for r in counts.groupBy("n").agg(F.count("*").alias("rows")).collect()),
                   reverse=True)
    least, total = None, 0
    for n, rows in sizes:
        total += rows
        if total > limit:
            break
        least = n
    return counts.where(F.col("n") >= least if least is not None else F.lit(False))

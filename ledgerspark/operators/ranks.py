"""Exact ranks and medians of non-negative values per group, without sorting a group in one task.

Equal values are counted first. Their counts per value bucket (a log scale, so
ordered like the values) give each bucket's rank range, and values are only
ordered inside their bucket. A group with a third of all rows is thereby dealt
over many narrow buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Buckets per doubling of the value: each spans about 2 % of its values.
BUCKETS_PER_DOUBLING = 32


def _holds_middle() -> Column:
    """Whether rows ``below`` to ``below + rows`` include one of the group's middle ranks."""
    def holds(rank: Column) -> Column:
        return (F.col("below") <= rank) & (rank < F.col("below") + F.col("rows"))
    return holds(F.floor((F.col("n") - 1) / 2)) | holds(F.floor(F.col("n") / 2))


def value_ranks(df: DataFrame, keys: Sequence[str], value: Column, weight: Column | None = None,
                only_middle: bool = False) -> DataFrame:
    """One row per group and distinct value: keys, ``v``, ``rows``, ``below`` and ``n``.

    ``rows`` of the group's ``n`` rows hold the value, and ``below`` hold a smaller one.
    A row counts ``weight`` times (once by default). ``only_middle`` keeps the one or two
    values in the middle of each group.
    """
    bucket = F.when(F.col("v") > 0, F.floor(F.log2("v") * BUCKETS_PER_DOUBLING)).cast("bigint")
    counted = (df.groupBy(*keys, value.alias("v"))
               .agg(F.sum(F.lit(1) if weight is None else weight).alias("rows"))
               .withColumn("b", F.coalesce(bucket, F.lit(-(2 ** 62)))))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (counted.groupBy(*keys, "b").agg(F.sum("rows").alias("rows"))
               .withColumn("below", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
               .withColumn("n", F.sum("rows").over(group)))
    if only_middle:
        buckets = buckets.where(_holds_middle())
    inside = Window.partitionBy(*keys, "b").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (counted.join(buckets.select(*keys, "b", F.col("below").alias("_base"), "n"), [*keys, "b"])
              .withColumn("below", F.col("_base") + F.coalesce(F.sum("rows").over(inside), F.lit(0))))
    return (ranked.where(_holds_middle()) if only_middle else ranked).select(*keys, "v", "rows", "below", "n")


def medians(df: DataFrame, keys: Sequence[str], value: Column, name: str,
            weight: Column | None = None) -> DataFrame:
    """Median of ``value`` per group as ``name``, and the group's rows as ``n``.

    The median of an even number of values is the mean of the middle two.
    """
    middle = value_ranks(df, keys, value, weight, only_middle=True)
    return middle.groupBy(*keys).agg(((F.min("v") + F.max("v")) / 2.0).alias(name), F.first("n").alias("n"))

"""Labelled training text for the categoriser, class counts, splits and folds.

Splitting and fold assignment need a row's rank inside its class. A window
partitioned by class alone would put a class holding a third of all rows in
one task, so ranks are computed inside (class, hash bucket) partitions and
shifted by the sizes of the earlier buckets of the class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerspark.functions.text import clean_description
from ledgerspark.operators.ledger_rows import is_labelled

DOC = ["source", "row_id"]


def training_corpus(phrases: DataFrame, ledger: DataFrame | None = None,
                    clean: bool = True) -> DataFrame:
    """Seed phrases plus labelled ledger rows, cleaned, empty texts dropped."""
    def text(c):
        cleaned = clean_description(F.col(c)) if clean else F.coalesce(F.col(c), F.lit(""))
        # A filter isn't pushed below a generator, so the filter on empty texts doesn't clean each text again.
        return F.explode_outer(F.array(cleaned))

    seed = phrases.select(F.lit("seed").alias("source"), F.col("row_id").cast("bigint"),
                          text("description").alias("description_clean"), "category")
    parts = seed
    if ledger is not None:
        rows = ledger.where(is_labelled()).select(
            F.lit("ledger").alias("source"), F.col("id").alias("row_id"),
            text("description").alias("description_clean"), "category")
        parts = seed.unionByName(rows)
    return parts.where(F.col("description_clean") != "")


def class_counts(corpus: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return corpus.groupBy(*keys, "category").agg(F.count(F.lit(1)).alias("row_count"))


def label_distribution(corpus: DataFrame) -> DataFrame:
    """Rows per class and the number of distinct classes (same on every row)."""
    counts = class_counts(corpus)
    return counts.select("category", "row_count",
                         F.count(F.lit(1)).over(Window.partitionBy()).alias("n_classes"))


def drop_rare_classes(corpus: DataFrame, min_rows: int = 2,
                      keys: Sequence[str] = ()) -> DataFrame:
    """Rows of classes with at least ``min_rows`` rows.

    ``corpus`` is read twice, so it should be a stored table. The class-count table
    is small and broadcast: a join by class would gather each class in one task.
    """
    keep = class_counts(corpus, keys).where(F.col("row_count") >= min_rows).drop("row_count")
    return corpus.join(F.broadcast(keep), [*keys, "category"], "left_semi")


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[str],
                buckets: int = 64, salt: Sequence[str] | None = None) -> DataFrame:
    """Add ``_rank`` (1-based) within ``group`` in the order (bucket, ``order``).

    ``_bucket`` is a hash of ``salt`` (default ``order``). Each (group,
    bucket) partition holds about 1/``buckets`` of its group, and the
    per-bucket offsets come from a table of groups x buckets counts.
    """
    salt = list(salt or order)
    b = F.pmod(F.xxhash64(*[F.col(c) for c in salt]), F.lit(buckets))
    df = df.withColumn("_bucket", b)
    counts = df.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group).orderBy("_bucket")
    offsets = (counts.withColumn("_off", F.sum("_c").over(w) - F.col("_c")).drop("_c"))
    w2 = Window.partitionBy(*group, "_bucket").orderBy(*order)
    return (df.join(offsets, [*group, "_bucket"])
            .withColumn("_rank", F.col("_off") + F.row_number().over(w2))
            .drop("_off"))


def split_quotas(counts: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Per class: test quota by largest remainder of ceil(fraction * n) over classes.

    Works on the class-count table only (one row per class). Adds
    ``stratified``: false when the test size is below the number of classes,
    in which case only the total test size holds.
    """
    all_ = Window.partitionBy()
    c = (counts
         .withColumn("_n", F.sum("row_count").over(all_))
         .withColumn("_classes", F.count(F.lit(1)).over(all_))
         .withColumn("test_size", F.ceil(F.col("_n") * F.lit(test_fraction)).cast("bigint"))
         # Whole numbers, so that equal fractions tie and class names decide.
         .withColumn("_frac", (F.col("test_size") * F.col("row_count")) % F.col("_n"))
         .withColumn("_floor", F.expr("(test_size * row_count) div _n")))
    c = (c.withColumn("_left", F.col("test_size") - F.sum("_floor").over(all_))
         .withColumn("_order", F.row_number().over(
             all_.orderBy(F.col("_frac").desc(), F.col("category")))))
    return c.select("category", "row_count", "test_size",
                    (F.col("_floor") + F.when(F.col("_order") <= F.col("_left"), 1).otherwise(0))
                    .alias("quota"),
                    (F.col("test_size") >= F.col("_classes")).alias("stratified"))


def stratified_split(corpus: DataFrame, test_fraction: float = 0.2, seed: int = 42,
                     buckets: int = 64) -> DataFrame:
    """Mark each row 'train' or 'test' with per-class quotas; reproducible for a seed."""
    quotas = split_quotas(class_counts(corpus), test_fraction)
    u = F.xxhash64(F.lit(seed), *[F.col(c) for c in DOC])
    df = corpus.withColumn("_u", u).join(F.broadcast(quotas.select("category", "quota", "test_size",
                                                                   "stratified")), "category")
    df = df.withColumn("_grp", F.when(F.col("stratified"), F.col("category")).otherwise(F.lit("")))
    ranked = rank_within(df, ["_grp"], ["_u", *DOC], buckets, salt=["_u"])
    limit = F.when(F.col("stratified"), F.col("quota")).otherwise(F.col("test_size"))
    return (ranked.withColumn("split", F.when(F.col("_rank") <= limit, "test").otherwise("train"))
            .drop("_u", "_grp", "_bucket", "_rank", "quota", "test_size", "stratified"))


def assign_folds(corpus: DataFrame, k: int, buckets: int = 64) -> DataFrame:
    """Deal each class's rows round-robin into ``k`` folds (counts differ by at most 1)."""
    ranked = rank_within(corpus, ["category"], DOC, buckets)
    return (ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int"))
            .drop("_bucket", "_rank"))

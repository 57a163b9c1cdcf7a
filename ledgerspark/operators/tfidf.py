"""Term statistics of the categoriser: tokens, vocabulary with IDF, unit-length vectors.

Every function takes a ``keys`` list naming the model a row belongs to (for
example a cross-validation fold), so several vocabularies are fitted in the
same job instead of one Spark job per model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ledgerspark.functions import text as text_fn
from ledgerspark.functions.text import LETTER_WORD, explode_terms


@dataclass(frozen=True)
class TermSettings:
    """How text becomes terms and which terms enter the vocabulary."""
    min_df: int = 2
    max_df: float = 0.95
    max_features: int | None = 5000
    bigrams: bool = True
    stop_words: tuple[str, ...] | None = None
    pattern: str = LETTER_WORD
    extra: dict = field(default_factory=dict)

    def add_terms(self, df: DataFrame, text: str, out: str = "tc") -> DataFrame:
        sw = None if self.stop_words is None else list(self.stop_words)
        return text_fn.with_term_counts(df, text, out, stop_words=sw, bigrams=self.bigrams,
                                        pattern=self.pattern)


DEFAULT_TERMS = TermSettings()


def with_term_counts(df: DataFrame, text: str = "description_clean",
                     settings: TermSettings = DEFAULT_TERMS) -> DataFrame:
    """Add ``tc``: array<struct<term, count>> of the row's distinct terms."""
    return settings.add_terms(df, text)


def tokenize(df: DataFrame, id_cols: Sequence[str], text: str = "description_clean",
             settings: TermSettings = DEFAULT_TERMS) -> DataFrame:
    """One row per (id, term) with the term's count in the row."""
    t = with_term_counts(df, text, settings)
    return (t.select(*id_cols, explode_terms(F.col("tc"))).where(F.col("x").isNotNull())
            .select(*id_cols, F.col("x.term").alias("term"), F.col("x.count").alias("count")))


def top_k(df: DataFrame, keys: Sequence[str], order, k: int, split_col: str,
          buckets: int = 32) -> DataFrame:
    """The first ``k`` rows per ``keys`` in ``order``, in two stages.

    Stage one keeps k per (keys, hash bucket of ``split_col``) so no single
    task ever sorts all candidates of a key; stage two ranks the survivors.
    """
    b = F.pmod(F.xxhash64(F.col(split_col)), F.lit(buckets))
    w1 = Window.partitionBy(*keys, b).orderBy(*order)
    first = df.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r")
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return first.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= k).drop("_r")


def fit_vocabulary(docs: DataFrame, keys: Sequence[str] = (),
                   settings: TermSettings = DEFAULT_TERMS) -> DataFrame:
    """(keys, term, df, total, idf) from documents carrying ``tc``.

    Terms need df >= min_df and df <= max_df * n; the ``max_features`` terms
    with the largest total count are kept, ties by term; idf is
    ln((1 + n) / (1 + df)) + 1.
    """
    keys = list(keys)
    single = not keys
    if single:
        docs, keys = docs.withColumn("_model", F.lit(0)), ["_model"]
    n = docs.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    ex = docs.select(*keys, explode_terms(F.col("tc"))).where(F.col("x").isNotNull())
    stats = ex.groupBy(*keys, F.col("x.term").alias("term")).agg(
        F.count(F.lit(1)).alias("df"), F.sum("x.count").cast("bigint").alias("total"))
    stats = stats.join(n, keys)
    stats = stats.where((F.col("df") >= settings.min_df)
                        & (F.col("df") <= F.lit(settings.max_df) * F.col("_n")))
    if settings.max_features:
        stats = top_k(stats, keys, [F.col("total").desc(), F.col("term")],
                      settings.max_features, "term")
    out = stats.select(*keys, "term", "df", "total",
                       (F.log((1 + F.col("_n")) / (1 + F.col("df"))) + 1).alias("idf"))
    return out.drop("_model") if single else out


def row_names(columns: Sequence[pa.Array]) -> pa.Array:
    """The values of each row as one string, to tell models and their terms apart."""
    return pc.binary_join_element_wise(*[pc.cast(c, pa.string()) for c in columns], "\0")


def unit_weights(counted: pa.ListArray, terms: pa.Array, idf: np.ndarray, names: pa.Array | None = None
                 ) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Count x idf at unit length for those terms of ``counted`` that ``terms`` holds.

    Returns their rows, the terms, their places in ``terms`` and the weights. Where
    ``names`` has a name for each row, ``terms`` have it before them.
    """
    items = counted.flatten()
    row = np.repeat(np.arange(len(counted)), counted.value_lengths().fill_null(0).to_numpy())
    term = pc.struct_field(items, "term")
    sought = term if names is None else row_names([names.take(pa.array(row)), term])
    place = pc.index_in(sought, value_set=terms).fill_null(-1).to_numpy()
    held = place >= 0
    row, term, place = row[held], term.filter(pa.array(held)), place[held]
    raw = pc.struct_field(items, "count").to_numpy(zero_copy_only=False)[held] * idf[place]
    length = np.sqrt(np.bincount(row, raw * raw, len(counted)))
    return row, term, place, raw / length[row]


def weighted_terms(docs: DataFrame, vocab: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``columns`` with ``tc`` as array<struct<term, weight>>: the unit-length vector of each row.

    The vocabulary, which must have a size cap, goes to every task. Weights then
    follow inside the rows, a batch at a time, and no term is shuffled.
    """
    known = vocab.select(*keys, "term", "idf").toArrow()
    keys = list(keys)
    terms = row_names([known.column(name).combine_chunks() for name in [*keys, "term"]])
    idf = known.column("idf").to_numpy()

    def weigh(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            counted = part.column("tc")
            names = row_names([part.column(name) for name in keys]) if keys else None
            row, term, _, weight = unit_weights(counted, terms, idf, names)
            ends = np.cumsum(np.bincount(row, minlength=len(counted)))
            vectors = pa.ListArray.from_arrays(
                pa.array(np.append(0, ends).astype(np.int32)),
                pa.StructArray.from_arrays([term, pa.array(weight)], ["term", "weight"]))
            yield pa.RecordBatch.from_arrays([*[part.column(name) for name in columns], vectors], [*columns, "tc"])

    rows = docs.select(*columns, "tc")
    vector = T.ArrayType(T.StructType([T.StructField("term", T.StringType()), T.StructField("weight", T.DoubleType())]))
    return rows.mapInArrow(weigh, T.StructType([*rows.schema.fields[:-1], T.StructField("tc", vector)]))


def vectors(docs: DataFrame, vocab: DataFrame, doc_cols: Sequence[str],
            keys: Sequence[str] = (), carry: Sequence[str] = (),
            broadcast_vocab: bool = False) -> DataFrame:
    """(keys, doc, carry..., term, weight): count x idf over vocabulary terms, unit length.

    Pass ``broadcast_vocab`` only when the vocabulary has a size cap (it then
    holds at most cap terms per model key), so the term lookup needs no shuffle.
    """
    keys = list(keys)
    if broadcast_vocab:
        columns = [*keys, *doc_cols, *carry]
        weighted = weighted_terms(docs, vocab, keys, columns)
        return weighted.select(*columns, F.explode("tc").alias("x")).select(*columns, "x.term", "x.weight")
    ex = (docs.select(*keys, *doc_cols, *carry, explode_terms(F.col("tc")))
          .where(F.col("x").isNotNull()))
    ex = ex.select(*keys, *doc_cols, *carry, F.col("x.term").alias("term"),
                   F.col("x.count").alias("count"))
    v = ex.join(vocab.select(*keys, "term", "idf"), [*keys, "term"])
    raw = F.col("count") * F.col("idf")
    w = Window.partitionBy(*keys, *doc_cols)
    return (v.withColumn("_raw", raw)
            .withColumn("weight", F.col("_raw") / F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(w)))
            .select(*keys, *doc_cols, *carry, "term", "weight"))

"""The categoriser's jobs: fit on the labelled corpus, score ledger text, evaluate.

Ledger text is scored per distinct cleaned description and joined back to
the rows, because merchant text repeats heavily: the model work grows with
the number of different merchants, not with the number of purchases.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf
from pyspark.sql.window import Window

from ledgerspark.functions.text import UNICODE_WORD, clean_description, is_blank
from ledgerspark.operators import naive_bayes as nb
from ledgerspark.operators.classifiers import ClassifierModel
from ledgerspark.operators.corpus import (DOC, assign_folds, drop_rare_classes, stratified_split,
                                          training_corpus)
from ledgerspark.operators.ledger_rows import labelled_rows
from ledgerspark.operators.tfidf import TermSettings, with_term_counts
from ledgerspark.schema import OTHER
from ledgerspark.session import materialize

ALTERNATIVES = T.ArrayType(T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("probability", T.DoubleType()),
]))

# The first-generation keyword categoriser's built-in training phrases and
# their classes, as the fixed list it was fitted on.
KEYWORD_PHRASES = [
    ("starbucks", "Food & Dining"), ("mcdonalds", "Food & Dining"),
    ("pizza", "Food & Dining"), ("restaurant", "Food & Dining"),
    ("cafe", "Food & Dining"), ("coffee", "Food & Dining"),
    ("amazon", "Shopping"), ("target", "Shopping"), ("walmart", "Shopping"),
    ("best buy", "Shopping"), ("clothing", "Shopping"), ("store", "Shopping"),
    ("uber", "Transportation"), ("gas station", "Transportation"),
    ("metro", "Transportation"), ("parking", "Transportation"),
    ("car", "Transportation"), ("fuel", "Transportation"),
    ("netflix", "Entertainment"), ("movie", "Entertainment"),
    ("spotify", "Entertainment"), ("game", "Entertainment"),
    ("concert", "Entertainment"), ("theater", "Entertainment"),
    ("electric", "Bills & Utilities"), ("internet", "Bills & Utilities"),
    ("phone bill", "Bills & Utilities"), ("water", "Bills & Utilities"),
    ("rent", "Bills & Utilities"), ("utility", "Bills & Utilities"),
    ("pharmacy", "Healthcare"), ("doctor", "Healthcare"),
    ("dental", "Healthcare"), ("hospital", "Healthcare"),
    ("medicine", "Healthcare"), ("health", "Healthcare"),
    ("grocery", "Groceries"), ("supermarket", "Groceries"),
    ("whole foods", "Groceries"), ("market", "Groceries"),
    ("shell", "Gas"), ("exxon", "Gas"), ("chevron", "Gas"),
    ("salary", "Income"), ("paycheck", "Income"), ("deposit", "Income"),
]

# Keyword model: Unicode words of 2+ word characters, unigrams, no frequency cuts.
KEYWORD_TERMS = TermSettings(min_df=1, max_df=1.0, max_features=None, bigrams=False,
                             pattern=UNICODE_WORD)


def training_table(phrases: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """The corpus the categoriser learns from: cleaned once and stored, rare classes removed."""
    return drop_rare_classes(materialize(training_corpus(phrases, ledger)))


def fit_default(phrases: DataFrame, ledger: DataFrame | None) -> nb.NaiveBayesModel:
    return nb.fit(training_table(phrases, ledger))


def categorize(ledger: DataFrame, model: nb.NaiveBayesModel | ClassifierModel) -> DataFrame:
    """Class, confidence, runner-ups and cleaned text for every ledger row.

    Blank descriptions give Other / 0.0 and text that cleans to nothing gives
    Other / 0.5, each with an error; other rows are scored once per distinct
    cleaned text. The ledger is read twice, once for its distinct texts and
    once to join the scores back; no filter sits between the scan and the
    cleaning, so each read cleans every row once.
    """
    rows = ledger.select("id", is_blank(F.col("description")).alias("_blank"),
                         clean_description(F.col("description")).alias("description_clean"))
    texts = rows.select("description_clean").distinct()
    ranked = model.rank(texts) if isinstance(model, ClassifierModel) else nb.predict(
        model, texts, ["description_clean"])
    scored = ranked.select(
        "description_clean", F.col("category").alias("_c"), F.col("confidence").alias("_p"),
        F.col("alternatives").alias("_a"))
    j = rows.join(scored, "description_clean")
    blank, empty = F.col("_blank"), F.col("description_clean") == ""
    guard = blank | empty
    return j.select(
        "id",
        F.when(guard, F.lit(OTHER)).otherwise(F.col("_c")).alias("category"),
        F.when(blank, F.lit(0.0)).when(empty, F.lit(0.5)).otherwise(F.col("_p"))
        .alias("confidence"),
        F.when(guard, F.array().cast(ALTERNATIVES)).otherwise(F.col("_a")).alias("alternatives"),
        "description_clean",
        F.when(blank, F.lit("empty description")).when(empty, F.lit("empty after cleaning"))
        .alias("error"))


def backfill_targets(ledger: DataFrame) -> DataFrame:
    """Rows without a usable label: category null or blank."""
    return ledger.where(is_blank(F.col("category")))


def backfill(ledger: DataFrame, model: nb.NaiveBayesModel) -> DataFrame:
    """(id, category, predicted_category, confidence) for the rows to fill in."""
    scored = categorize(backfill_targets(ledger), model)
    return scored.select("id", "category", F.col("category").alias("predicted_category"),
                         "confidence")


def apply_backfill(ledger: DataFrame, fills: DataFrame) -> DataFrame:
    """The ledger with filled rows replaced by id; all other rows unchanged."""
    f = fills.select("id", F.col("category").alias("_c"),
                     F.col("predicted_category").alias("_p"), F.col("confidence").alias("_k"))
    j = ledger.join(f, "id", "left")
    hit = F.col("_c").isNotNull()
    return j.select(*[
        F.when(hit, F.col("_c")).otherwise(F.col("category")).alias("category") if c == "category"
        else F.when(hit, F.col("_p")).otherwise(F.col("predicted_category")).alias(c)
        if c == "predicted_category"
        else F.when(hit, F.col("_k")).otherwise(F.col("confidence")).alias(c) if c == "confidence"
        else F.col(c)
        for c in ledger.columns])


def report(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus macro, weighted and accuracy rows.

    The counts per label and prediction are stored, so each row is scored once.
    """
    counts = materialize(pairs.groupBy(F.col(label).alias("_label"), F.col(prediction).alias("_prediction"))
                         .agg(F.count(F.lit(1)).alias("_n")))
    lab = counts.groupBy(F.col("_label").alias("label")).agg(F.sum("_n").alias("support"))
    pre = counts.groupBy(F.col("_prediction").alias("label")).agg(F.sum("_n").alias("predicted"))
    cor = counts.where(F.col("_label") == F.col("_prediction")).select(
        F.col("_label").alias("label"), F.col("_n").alias("correct"))
    per = (lab.join(pre, "label", "full").join(cor, "label", "left")
           .select("label", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                              for c in ["support", "predicted", "correct"]]))
    p = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).otherwise(0.0)
    r = F.when(F.col("support") > 0, F.col("correct") / F.col("support")).otherwise(0.0)
    per = per.withColumn("precision", p).withColumn("recall", r)
    per = per.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                      2 * F.col("precision") * F.col("recall")
                                      / (F.col("precision") + F.col("recall"))).otherwise(0.0))
    tot = per.agg(
        F.sum("support").alias("n"), F.sum("correct").alias("c"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"))
    def row(name, precision, recall, f1):
        return F.struct(F.lit(name).alias("label"), F.col("n").alias("support"),
                        F.col("n").alias("predicted"), F.col("c").alias("correct"),
                        precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1.cast("double").alias("f1"))

    summary = tot.select(F.explode(F.array(
        row("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
        row("weighted avg", F.col("wp"), F.col("wr"), F.col("wf")),
        row("accuracy", F.lit(None), F.lit(None), F.col("c") / F.col("n")),
    )).alias("s")).select("s.*")
    return per.select("label", "support", "predicted", "correct", "precision", "recall",
                      "f1").unionByName(summary.select(
                          "label", F.col("support").cast("bigint"),
                          F.col("predicted").cast("bigint"), F.col("correct").cast("bigint"),
                          "precision", "recall", "f1"))


def holdout_predictions(table: DataFrame, seed: int = 42) -> DataFrame:
    """Split, fit on the train rows, predict the test rows: (source, row_id, label, prediction, confidence)."""
    split = materialize(stratified_split(table, seed=seed))
    model = nb.fit(split.where(F.col("split") == "train"))
    test = split.where(F.col("split") == "test")
    test = test.select(*DOC, F.col("category").alias("label"), "description_clean")
    return nb.predict(model, test, [*DOC, "label"]).select(
        *DOC, "label", F.col("category").alias("prediction"), "confidence")


def classification_report(table: DataFrame, seed: int = 42) -> DataFrame:
    return report(holdout_predictions(table, seed))


def cross_validate(table: DataFrame, max_folds: int = 5, seed: int = 42) -> DataFrame:
    """Per-fold accuracy with their mean and population deviation.

    All folds train in one job: each row goes to the models of the other
    folds and ``fold`` is a model key through vocabulary, fit and scoring.
    Terms are counted and stored once per row, not once per model.
    """
    n = table.count()
    k = min(max_folds, n // 10)
    if k < 2:
        pairs = holdout_predictions(table, seed)
        acc = pairs.agg(F.count(F.lit(1)).alias("n_rows"),
                        F.avg((F.col("label") == F.col("prediction")).cast("double"))
                        .alias("accuracy"))
        return acc.select(F.lit(0).alias("fold"), "n_rows", "accuracy",
                          F.col("accuracy").alias("cv_mean"), F.lit(0.0).alias("cv_std"))
    folded = materialize(with_term_counts(assign_folds(table, k)).select(*DOC, "category", "fold", "tc"))
    train = folded.withColumn("model_fold", F.explode(
        F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda f: f != F.col("fold"))))
    model = nb.fit_counted(train, keys=["model_fold"])
    test = folded.select(F.col("fold").alias("model_fold"), *DOC, F.col("category").alias("label"), "tc")
    scored = nb.predict_counted(model, test, [*DOC, "label"]).withColumnRenamed("category", "prediction")
    per_fold = scored.groupBy(F.col("model_fold").alias("fold")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
    w = Window.partitionBy()
    return per_fold.select(F.col("fold").cast("int"), "n_rows", "accuracy",
                           F.avg("accuracy").over(w).alias("cv_mean"),
                           F.stddev_pop("accuracy").over(w).alias("cv_std"))


@pandas_udf(T.StringType())
def ascii_fold(s: pd.Series) -> pd.Series:
    """Decompose (NFKD) and drop what is not ASCII; a per-row helper of the tokenizer."""
    return s.map(lambda x: None if x is None
                 else unicodedata.normalize("NFKD", x).encode("ascii", "ignore").decode("ascii"))


def folded_lower(df: DataFrame, col: str, out: str) -> DataFrame:
    """``out`` = accent-folded, then lower-cased ``col``; only non-ASCII rows reach Python."""
    non_ascii = F.coalesce(F.regexp_like(F.col(col), F.lit(r"[^\x00-\x7F]")), F.lit(False))
    plain = df.where(~non_ascii).withColumn(out, F.lower(F.col(col)))
    folded = df.where(non_ascii).withColumn(out, F.lower(ascii_fold(F.col(col))))
    return plain.unionByName(folded)


def evaluate_categorizer(phrases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Report of a seed-phrase model on user-labelled ledger rows, text not cleaned."""
    model = fit_default(phrases, None)
    rows = labelled_rows(ledger)
    texts = folded_lower(rows.select("description").distinct(), "description", "_t")
    pred = nb.predict(model, texts, ["description", "_t"], text="_t").select(
        "description", F.col("category").alias("prediction"))
    pairs = rows.select("description", F.col("category").alias("label")).join(pred, "description")
    n = rows.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("_k", F.lit(1))
    return report(pairs).withColumn("_k", F.lit(1)).join(n, "_k").drop("_k")


def keyword_model(spark) -> nb.NaiveBayesModel:
    phrases = spark.createDataFrame(
        [(i, p, c) for i, (p, c) in enumerate(KEYWORD_PHRASES)],
        "row_id long, description string, category string")
    train = phrases.select(F.lit("keyword").alias("source"), "row_id",
                           F.lower("description").alias("description_clean"), "category")
    return nb.fit(train, settings=KEYWORD_TERMS)


def keyword_categorize(ledger: DataFrame, model: nb.NaiveBayesModel) -> DataFrame:
    """First-generation keyword naive Bayes applied to every ledger row, uncleaned."""
    rows = ledger.select("id", F.lower("description").alias("_t"))
    texts = rows.where(F.col("_t").isNotNull()).select("_t").distinct()
    pred = nb.predict(model, texts, ["_t"], text="_t").select("_t", "category", "confidence")
    good = rows.where(F.col("_t").isNotNull()).join(pred, "_t").select("id", "category",
                                                                       "confidence")
    bad = rows.where(F.col("_t").isNull()).select("id", F.lit(OTHER).alias("category"),
                                                  F.lit(0.5).alias("confidence"))
    return good.unionByName(bad)

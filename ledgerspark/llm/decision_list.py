"""Quality rules for documents: fixed limits, then a learned decision list.

Every text gets readable statistics. Documents that fail the fixed limits go.
For the rest, an ordered list of rules is learned from labelled documents by
sequential covering: a rule grows by the threshold that gains most, loses the
thresholds that don't hold up on rows kept apart, and takes the rows that it
covers out of the search for the next one. The list compiles to one conditional
expression. Statistics, learning and verdicts all run as built-in expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.tables import stored

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: What the learned rules test; each is a function of the counted columns.
STATISTICS = {
    "words": lambda: F.col("n_words").cast("double"),
    "word_length": lambda: _share("word_chars", "n_words"),
    "symbol_share": lambda: _share("n_symbols", "word_chars"),
    "capital_share": lambda: _share("n_capitals", "word_chars"),
    "digit_share": lambda: _share("n_digits", "word_chars"),
    "distinct_share": lambda: _share("n_distinct", "n_words"),
    "repeat_share": lambda: _share("n_repeat_words", "n_words"),
    "duplicate_lines": lambda: _share("n_dup_lines", "n_lines"),
    "line_words": lambda: _share("n_words", "n_lines"),
}
#: Thresholds tried for each statistic, at equal shares of the labelled rows.
CUTS = 32


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often a lambda inside reads it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that the array holds twice or more.

    Windows are told apart by a 64-bit hash of their words' hashes.
    """
    def windows(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0))),
                           lambda _, i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return _let(ordered, lambda s: _let(
            F.sort_array(F.transform(
                F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
                         | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))), lambda x: x["at"])),
            lambda places: F.aggregate(
                F.transform(places, lambda at, i: F.least(F.lit(WINDOW), F.get(places, i + 1) - at)),
                F.lit(0), lambda total, n: total + n)))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _let(
        windows(hashes), lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0)
        .otherwise(covered(found))))


def text_counts(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and whole-number counts of each text; a null text has no words.

    Words are parted by white space. n_dup_lines counts lines with a word that
    equal an earlier line, n_repeat_words the words in repeated eight-word windows.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    words = F.array_remove(F.split("text", SPACES), "")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select("doc_id", "text", _let(words, lambda w: F.struct(
        F.size(w).alias("n_words"), F.size(F.array_distinct(w)).alias("n_distinct"),
        F.length(F.array_join(w, "")).alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words"))).alias("word"), _let(lines, lambda x: F.struct(
            F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))).alias("line"))
    characters = {"n_symbols": f"[{SYMBOLS}]", "n_capitals": r"\p{Lu}", "n_digits": "[0-9]"}
    return rows.select(
        "doc_id", *[F.col(f"{group}.{name}").cast("long").alias(name) for group, name in (
            ("word", "n_words"), ("word", "word_chars"), ("word", "n_distinct"), ("word", "n_repeat_words"),
            ("line", "n_lines"), ("line", "n_dup_lines"))],
        *[F.regexp_count("text", F.lit(pattern)).cast("long").alias(name) for name, pattern in characters.items()])


@dataclass(frozen=True)
class Test:
    """A statistic at most (``above`` false) or above a threshold, the ``cut``-th of its thresholds."""

    statistic: str
    above: bool
    threshold: float
    cut: int

    def column(self) -> Column:
        value = STATISTICS[self.statistic]()
        return value > self.threshold if self.above else value <= self.threshold

    def on_bins(self) -> Column:
        """The same test over the bin numbers that learning works with."""
        bin_ = F.col("bins")[list(STATISTICS).index(self.statistic)]
        return bin_ > self.cut if self.above else bin_ <= self.cut


Rule = tuple[Test, ...]


def verdict(rules: Sequence[Rule]) -> Column:
    """False where the first matching rule rejects a document, true where none matches."""
    found = F
    for rule in rules:
        found = found.when(reduce(and_, [test.column() for test in rule]), False)
    return found.otherwise(True) if rules else F.lit(True)


def _gain(hits: int, misses: int, before: tuple[int, int]) -> float:
    """The information that a test adds about the rows it should find."""
    purity = lambda p, n: math.log2(p / (p + n))
    return hits * (purity(hits, misses) - purity(*before)) if hits else -math.inf


def _bin(value: Column, cuts: list[float]) -> Column:
    """How many of the thresholds lie below the value."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < value))


def _grow(rows: DataFrame, cuts: dict[str, list[float]], longest: int) -> Rule:
    """Add the test of the best gain until only rows to reject are left, or none gains."""
    rule: Rule = ()
    while len(rule) < longest:
        left = rows.where(reduce(and_, [test.on_bins() for test in rule])) if rule else rows
        counts = (left.select("bad", F.posexplode("bins").alias("statistic", "bin"))
                  .groupBy("statistic", "bin").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect())
        table = {(r["statistic"], r["bin"]): (r["bad"], r["n"] - r["bad"]) for r in counts}
        total = tuple(sum(v[i] for (s, _), v in table.items() if s == 0) for i in (0, 1))
        if not all(total):
            break
        options = []
        for number, (name, thresholds) in enumerate(cuts.items()):
            bad = good = 0
            for cut, threshold in enumerate(thresholds):
                more = table.get((number, cut), (0, 0))
                bad, good = bad + more[0], good + more[1]
                options.append((_gain(bad, good, total), Test(name, False, threshold, cut)))
                options.append((_gain(total[0] - bad, total[1] - good, total), Test(name, True, threshold, cut)))
        gain, best = max(options, key=lambda x: x[0], default=(0.0, None))
        if gain <= 1e-9:
            break
        rule = (*rule, best)
    return rule


def _prune(rows: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """The beginning of ``rule`` that is worth most on ``rows``, with the rows it rejects rightly and wrongly."""
    held = [reduce(and_, [test.on_bins() for test in rule[:k + 1]]) for k in range(len(rule))]
    sums = rows.agg(*[F.struct(F.count_if(x & (F.col("bad") == 1)), F.count_if(x & (F.col("bad") == 0)))
                      for x in held]).first()
    worth = lambda k: (sums[k][0] - sums[k][1]) / max(1, sums[k][0] + sums[k][1])
    best = max(range(len(rule)), key=lambda k: (worth(k), -k))
    return rule[:best + 1], *sums[best]


def learn_rules(labelled: DataFrame, precision: float = 0.9, most: int = 12, longest: int = 4) -> list[Rule]:
    """An ordered list of rules that reject documents, from rows of ``text_counts`` with a ``quality`` of 0 or 1.

    A third of the rows, chosen by id, prunes the rules and checks them: learning
    ends with the first rule of which less than ``precision`` of the rows found
    there should go, or after ``most`` rules of up to ``longest`` tests. Rows
    without a quality are left out. Labels of one kind only give no rules.
    """
    values = [make().alias(name) for name, make in STATISTICS.items()]
    rows = labelled.where("quality is not null").select(
        "doc_id", (1 - F.col("quality")).cast("int").alias("bad"), *values)
    shares = [i / CUTS for i in range(1, CUTS)]
    found = rows.agg(*[F.percentile_approx(name, shares, 10_000).alias(name) for name in STATISTICS]).first()
    if found[0] is None:
        return []
    cuts = {name: sorted(set(found[name])) for name in STATISTICS}
    bins = F.array(*[_bin(F.col(name), cuts[name]) for name in STATISTICS])
    rows = stored(rows.select("bad", bins.alias("bins"),
                              (F.crc32(F.col("doc_id").cast("string")) % 3 == 0).alias("apart")), "decision_list")
    rules: list[Rule] = []
    while len(rules) < most:
        left = rows.where(~reduce(or_, [reduce(and_, [t.on_bins() for t in rule]) for rule in rules])) if rules else rows
        rule = _grow(left.where("not apart"), cuts, longest)
        if not rule:
            break
        rule, right, wrong = _prune(left.where("apart"), rule)
        if not right or right < precision * (right + wrong):
            break
        rules.append(rule)
    return rules


def rule_verdicts(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
                  least_words: int = 20, repeated_percent: int = 30) -> DataFrame:
    """One row per row of ``docs``: its counts, base_failed, and whether it is kept.

    A document fails the fixed limits with fewer than ``least_words`` words, or if
    more than ``repeated_percent`` of them lie in repeated windows. The others are
    judged by rules learned from ``labels`` (doc_id, quality 0 or 1). Null and
    empty texts fail. Repeated rows are judged alike, also without an id.
    """
    counts = stored(text_counts(docs, id_column, text), "decision_list").withColumn(
        "base_failed", (F.col("n_words") < least_words)
        | (100 * F.col("n_repeat_words") > repeated_percent * F.col("n_words")))
    rules = learn_rules(counts.where("not base_failed").join(labels.select("doc_id", "quality"), "doc_id"))
    return counts.withColumn("kept", ~F.col("base_failed") & verdict(rules))

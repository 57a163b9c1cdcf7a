"""The counts of the quality rules against plain Python, and rules learned on made-up labels."""

import re
from collections import Counter

from ledgerspark.llm import decision_list
from tests.llm.rows import ODD, documents, prose

LABELS = "doc_id long, quality int, text string"


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>") if text else 0,
            len(lines) - len(set(lines)), len(covered))


def test_counts_equal_plain_python(spark):
    a = "one two three four five six seven eight nine"
    texts = [*ODD, a, f"{a} {a}", f"{a}\n{a}\n \n \n{a} $5 #<|>", "x " * 50, "a\x0bb\x1cc\x85d e", "a b c d e f g h",
             "w " * 8 + "v", f"{a} ten {a} eleven {a}", prose(3, 2_000) + prose(3, 40)]
    rows = decision_list.text_counts(documents(spark, texts)).collect()
    found = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
             for r in rows}
    assert found == {i: counted(text) for i, text in enumerate(texts)}


def test_learns_an_ordered_list_that_holds_for_other_rows(spark):
    good = [prose(i, 60) for i in range(120)]
    shouted = [prose(i, 60).upper() for i in range(120, 180)]
    numbers = [re.sub("[aeiou]", "7", prose(i, 60)) for i in range(180, 240)]
    texts = good + shouted + numbers
    labels = spark.createDataFrame([(i, int(i < 120), "clash") for i in range(240) if i % 4], LABELS)
    rows = decision_list.rule_verdicts(documents(spark, texts), labels).collect()
    assert not any(r["base_failed"] for r in rows)
    right = [r["kept"] == (r["doc_id"] < 120) for r in rows if r["doc_id"] % 4 == 0]
    assert len(right) == 60 and sum(right) >= 59


def test_fixed_limits(spark):
    sentence = " ".join(f"word{i}" for i in range(10))
    texts = [" ".join(["w"] * 19), " ".join(f"w{i}" for i in range(20)), f"{sentence} {sentence}",
             f"{sentence} {sentence} " + " ".join(f"v{i}" for i in range(47)), None, ""]
    none = spark.createDataFrame([], LABELS)
    rows = decision_list.rule_verdicts(documents(spark, texts), none).orderBy("doc_id").collect()
    assert [r["base_failed"] for r in rows] == [True, False, True, False, True, True]
    assert [r["kept"] for r in rows] == [not r["base_failed"] for r in rows]


def test_odd_tables(spark):
    labels = spark.createDataFrame([(1, None, None), (2, 1, None), (2, 1, None), (None, 0, None)], LABELS)
    rows = [(None, prose(1)), (None, prose(1)), (2, prose(2)), (2, prose(2))]
    found = decision_list.rule_verdicts(documents(spark, rows), labels).collect()
    assert sorted((str(r["doc_id"]), r["kept"]) for r in found) == [
        ("2", True), ("2", True), ("None", True), ("None", True)]
    assert decision_list.rule_verdicts(documents(spark, []), labels).count() == 0

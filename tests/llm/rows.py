"""Small document tables that the tests make up, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, data string, print long, row long"


def documents(spark, texts, first=0):
    """A documents table with columns whose names clash with those operators use inside."""
    return spark.createDataFrame(
        [(None if i is None else i, t, None, "s", None, "x", 1, 1)
         for i, t in (texts if texts and isinstance(texts[0], tuple) else enumerate(texts, first))], SCHEMA)


def prose(seed, words=60):
    rng = random.Random(seed)
    vocabulary = ["lor", "ipsa", "dolen", "sitam", "Ametu", "conse", "ctetur", "elité", "sedor", "eiusm,", "tempo."]
    return " ".join(rng.choice(vocabulary) + rng.choice(["", "", "a", "is"]) for _ in range(words))


ODD = [None, "", " ", "\n\t", "a", "é 日本 😀", "x" * 70_000, prose(1, 9_000), prose(2), prose(2)]

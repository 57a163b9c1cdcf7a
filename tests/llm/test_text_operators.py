"""Tokenisers, secrets, language and quality scores and archives on small tables."""

import base64
import gzip
import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import language_model, piece_lattice, quality_rules, queries, secret_scan, token_files, warc
from tests.llm.rows import ODD, documents, prose


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_sentencepiece_ids_and_round_trip(spark):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    model, pieces = SentencePieceProcessor(model_file=path), piece_lattice.load_pieces(path)
    texts = [*ODD, "  two  spaces ", "<s> </s>", "tab\tand\nline", " ".join([prose(3)] * 3)]
    rows = piece_lattice.decode(piece_lattice.encode(documents(spark, texts), pieces), pieces).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == model.encode(text)
        assert row.text == text
    assert len(rows) == len(texts)
    assert sorted(piece_lattice.encode_and_decode(documents(spark, texts), pieces).collect()) == sorted(rows)
    assert piece_lattice.encode(documents(spark, []), pieces).count() == 0


def test_lattice_gives_the_same_ids_as_the_batches(spark):
    pieces = piece_lattice.load_pieces(tokenizer("piece_bpe_32k.model"))
    words = sorted({w for t in (prose(1, 400), "  a   é 日本😀 \n?!") for w in piece_lattice.split(t)})
    frame = spark.createDataFrame([(w,) for w in words], "word string")
    found = {r.word: tuple(r.ids) for r in piece_lattice.encode_words(frame, pieces).collect()}
    ids, sizes = piece_lattice.Joins(pieces).encode(words)
    for word, own in zip(words, np.split(ids, np.cumsum(sizes)[:-1])):
        assert found[word] == tuple(own.tolist()) == piece_lattice.encode_long(word, pieces)


def test_secrets(spark):
    with open(tokenizer("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    # All credentials here are made up for the test.
    key, digest = "AKIA" + "Q7" * 8, hashlib.sha1(b"x").hexdigest()
    texts = [None, "", f"é Password = 'abc123' token=abc {key}", f'api_key: "{digest}"', digest[:23] + " AKIA123",
             "see 4fQz9LmX2vRt8KpW1sYd", "an_ordinary_identifier_name internationalization2024", "x" * 100_000]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.secret_spans(documents(spark, texts), ranks).collect()}
    at = texts[2].index("AKIA")
    assert found[0] == found[1] == found[6] == found[7] == []
    assert found[4] == [("random", 0, 23)]  # too short for the hex kind, and no digest any more
    assert [s for s in found[2] if s[0] != "random"] == [("assign", 2, 20), ("access", at, at + 20)]
    assert found[3] == [("assign", 0, 10 + 40), ("hex", 10, 50)]
    assert found[5] == [("random", 4, 24)]


def test_random_keys_without_digits_are_secrets():
    with open(tokenizer("byte_bpe_50k.tiktoken"), "rb") as file:
        encoding = secret_scan.vocabulary(file.read())
    # The keys are made up for the test.
    for key in ("qXvRtKpWzLmJcYdB", "hGfZ/kQwN+xUvTjRbMsE"):
        assert secret_scan.find(f"see {key}.", b"", encoding, 2.2) == [(4, 3, 4 + len(key))]
    for word in ("getElementsByClassName", "Wahrscheinlichkeitsrechnung", "INTERNATIONALIZATION"):
        assert secret_scan.find(word, b"", encoding, 2.2) == []


def test_language_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "HELD", 20)
    texts = [*ODD, *[prose(i, 80) for i in range(20, 60)]]
    held_out = F.col("doc_id") % 5 == 1
    rows = language_model.text_scores(documents(spark, texts), held_out).collect()
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t in enumerate(texts)}
    counts = Counter(w for i, words in tokens.items() if i % 5 != 1 for w in words)
    total = counts.total() + 0.5 * (len(counts) + 1)
    for row in rows:
        words = tokens[row.doc_id]
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / total) for w in words))
        assert (row.n_tokens, row.n_known) == (len(words), sum(w in counts for w in words))
        assert row.train_tokens == counts.total() and row.held_out == (row.doc_id % 5 == 1) and row.score < 0
    assert language_model.text_scores(documents(spark, []), held_out).count() == 0
    alone = language_model.text_scores(documents(spark, [(1, "no training text")]), held_out).first()
    assert (alone.n_known, alone.train_tokens) == (0, 0) and math.isfinite(alone.score)


def test_language_model_learns_pairs_and_is_normalised():
    counts = np.zeros((6, 6))
    counts[0, 1] = counts[1, 2] = counts[2, 0] = 500
    counts[3:, 3:] = 20
    context, target, bias = language_model.train(counts)
    sums = language_model.log_sums(context, target, bias)
    table = (context @ target.T + bias - sums[:, None]) / math.log(10)
    assert np.allclose((10**table).sum(1), 1)
    assert table[0, 1] > math.log10(0.8) and table[1, 2] > math.log10(0.8)


def test_language_model_learns_pairs_of_words_beyond_the_most_frequent(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=7)) + "x" for _ in range(3000)]
    pairs = [f"{a} {b}" for a, b in zip(words[::2], words[1::2])]
    texts = [" ".join(rng.sample(pairs, 1000)) for _ in range(60)]
    true = " ".join(pairs)
    false = " ".join(f"{a} {b}" for a, b in zip(words[::2], words[3::2] + words[1:2]))
    rows = language_model.text_scores(documents(spark, [true, false, *texts]), F.col("doc_id") < 2)
    scores = {r.doc_id: r.score for r in rows.collect()}
    # The same words in other pairs: less likely by a factor of ten a pair at least.
    assert scores[0] > scores[1] + len(pairs)


def test_word_probabilities_add_up_to_one():
    rng = np.random.default_rng(3)
    words = [b"", *(b"%dx" % i for i in range(2000))]
    known = language_model.vocabulary(words, np.full(len(words), 50.0))
    draw = lambda *shape: rng.normal(0, 0.5, shape).astype(np.float32)
    classes, own = known.classes, len(known.share)
    context, target, bias = draw(classes + own, 8), draw(classes, 8), draw(classes)
    model = language_model.Model(context, language_model.log_sums(context, target, bias), target, bias,
                                 draw(own, 8), draw(own))
    rare = np.arange(language_model.ALONE, language_model.SHARED)
    for before in (b"", b"7x", b"1999x"):
        _, first, row = known.find([before])
        _, group, rows = known.find(words)
        group, rows = np.append(group, rare), np.append(rows, np.full(len(rare), -1))
        total = sum(np.exp(language_model.pair_scores(model, known, np.append(first, g), np.append(row, r))[0])
                    for g, r in zip(group, rows))
        assert total == pytest.approx(1, abs=1e-3)


def test_quality_scores_on_held_out_documents(spark):
    rng = random.Random(1)
    good = {i: rng.random() < 0.7 for i in range(400)}
    texts = [prose(i) if ok else prose(i).upper().replace(" ", "!! ") for i, ok in good.items()]
    labels = spark.createDataFrame([(i, int(ok)) for i, ok in good.items()] + [(10**6, None)], "doc_id long, quality int")
    rows = quality_rules.quality_scores(documents(spark, [*texts, None, ""]), labels).collect()
    assert len(rows) == len(texts) + 2
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    test = [r for r in rows if r.held_out and r.doc_id in good]
    assert sum(r.predicted == good[r.doc_id] for r in test) >= 0.97 * len(test)
    assert {r.score for r in quality_rules.quality_scores(documents(spark, ["a"]), labels.limit(0)).collect()} == {0.5}


def test_forgotten_words_keep_their_ids(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 6)
    with open(queries.tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        table = token_files.WordIds(file.read())
    for words in ("a few words", "are met", "and some of a few", "come again", "words", "are forgotten", "a few"):
        known = table.of(set(words.split()))
        for word in words.split():
            assert np.frombuffer(known[word], np.int32).tolist() == table.model.encode(word).ids
        assert len(table.known) + len(table.older) <= 16


def test_token_files(spark, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    texts = [*ODD, "Don't <b>stop</b> 12 3", "<|endoftext|> x", "x<|endoftext|>y,<|startoftext|>", "a\x1cb \x1f\x1e c\x85d\xa0e",
             "It's they'LL 'so ''s don't, WORD. word;", "Ἀθῆναι ΟΔΟΣ e\u0301 ﬁ"]
    docs = [*enumerate(texts), (None, "No id."), (None, "Nor this"), (3, "Again 3")]
    model = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        token_files.write_tokens(documents(spark, docs).repartition(4), file.read(), str(tmp_path / "t"), end_id=1)
    tokens = token_files.read_tokens(spark, str(tmp_path / "t"))
    expected = [(i, (*model.encode(text or "", add_special_tokens=False).ids, 1)) for i, text in docs]
    assert sorted(((r.doc_id, tuple(r.ids)) for r in tokens.collect()), key=str) == sorted(expected, key=str)
    found = sorted(token_files.located(tokens).collect(), key=lambda r: r.start)
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in found), key=str) == sorted(
        ((i, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, ids in expected), key=str)
    start = 0
    for row, (doc_id, _) in zip(found, sorted(expected, key=lambda x: (x[0] is not None, x[0] or 0))):
        assert (row.doc_id, row.start) == (doc_id, start)
        start += row.n_tokens
    nothing = str(tmp_path / "nothing")
    with open(path, encoding="utf-8") as file:
        token_files.write_tokens(documents(spark, []), file.read(), nothing, end_id=1)
    assert token_files.located(token_files.read_tokens(spark, nothing)).count() == 0


def test_warc_round_trip(spark, tmp_path):
    pages = [(i, f"https://x.test/{i}", t) for i, t in enumerate([*ODD, "\r\n\r\n", "WARC/1.1\r\n\r\n0\r\n"])] + [(99, None, "é")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    path = str(tmp_path / "w")
    warc.write_warc(frame, path, segment=5000, chunk=999, records_per_file=2)
    found = {r.page_id: r for r in warc.read_warc(spark, path).collect()}
    payloads = {i: (t or "").encode() for i, _, t in pages}
    assert found.keys() == payloads.keys()
    for i, payload in payloads.items():
        first = min(j for j, other in payloads.items() if other == payload)
        row = found[i]
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload_bytes == len(payload)
        assert (row.record_type, row.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert row.payload == (payload if first == i else None)


def test_pages_are_archived_in_segments(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "work_dir", lambda *_: str(tmp_path / "archive"))
    page = "<p>" + prose(4, 1500)
    spark.createDataFrame([(1, "u", page), (2, "v", "short")], "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet"))
    sizes = {r.page_id: r.payload_bytes for r in queries.warc_round_trip(spark, str(tmp_path)).collect()}
    assert sizes == {1: len(page.encode()), 2: 5}
    archives = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "archive").glob("*.gz"))
    assert b"WARC-Type: continuation" in archives


def test_a_missing_segment_is_an_error(spark, tmp_path):
    records = list(warc.page_records(1, "u", b"p" * 9000, None, 2000, 500))
    (tmp_path / "part.gz").write_bytes(gzip.compress(b"".join(r + warc.END for r in records if b"Number: 3" not in r)))
    with pytest.raises(Exception, match="bytes were found"):
        warc.read_warc(spark, str(tmp_path)).collect()

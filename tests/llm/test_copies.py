"""Exact and near copies, repeated text and leaked items against brute force."""

import hashlib
import random
import re
from collections import Counter

import pytest
import xxhash

from ledgerspark.llm import decontaminate, exact_copies, repeated_text, simhash_groups
from tests.llm.rows import ODD, documents, prose


def test_fingerprints_combine():
    rng = random.Random(3)
    for size in (0, 1, 4095, 4096, 4097, 20_000):
        data = rng.randbytes(size)
        cut = size // 3
        assert exact_copies.combine(exact_copies.fingerprint(data[:cut]), exact_copies.fingerprint(data[cut:]),
                                    size - cut) == exact_copies.fingerprint(data)
    assert exact_copies.fingerprint(b"\0") != exact_copies.fingerprint(b"\0\0")


@pytest.mark.parametrize("same_prints", [False, True])
def test_exact_copies(spark, monkeypatch, same_prints):
    if same_prints:  # then only the comparison of texts tells documents apart
        monkeypatch.setattr(exact_copies, "fingerprint", lambda data: (1, 2))
    texts = [*ODD, prose(2).replace(" ", " \n "), *[prose(5)] * 40, "a ", "A"]
    found = {r.doc_id: r for r in exact_copies.exact_copies(documents(spark, texts).repartition(5)).collect()}
    clean = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    sizes = Counter(clean)
    assert len(found) == len(texts)
    for i, text in enumerate(clean):
        row = found[i]
        assert (row.keep_id, row.group_size, row.kept) == (clean.index(text), sizes[text], clean.index(text) == i)
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_exact_copies_without_ids_and_without_rows(spark):
    rows = exact_copies.exact_copies(documents(spark, [(None, "b"), (3, "b"), (3, "b"), (None, "c")])).collect()
    assert sorted((r.doc_id or -1, r.keep_id or -1, r.group_size, r.kept) for r in rows) == [
        (-1, -1, 1, True), (-1, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True)]
    assert exact_copies.exact_copies(documents(spark, [])).count() == 0


def _print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _groups(prints, radius):
    """Least index reachable from each fingerprint, by comparing all."""
    root = list(range(len(prints)))
    for _ in prints:
        before = list(root)
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= radius)
        if root == before:
            return root
    return root


def test_simhash_groups(spark):
    long = prose(9, 900).split()
    near = [" ".join([*long[:i * 7], "extra", *long[i * 7:]]) for i in range(25)]
    texts = [*ODD, *near, "one two", "one two three"]
    found = {r.doc_id: r for r in simhash_groups.simhash_groups(documents(spark, texts)).collect()}
    prints = [_print(t) for t in texts]
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == _groups(prints, 2)
    assert simhash_groups.simhash_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize("paired", [0, 3, 10_000])
@pytest.mark.parametrize("radius", [1, 2])
def test_links_in_pairs_and_in_dense_places(spark, monkeypatch, paired, radius):
    monkeypatch.setattr(simhash_groups, "PAIRED", paired)
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = sorted({c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
                     for c in centres for _ in range(12)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash_groups.near_links(spark.createDataFrame([(p,) for p in signed], "print long"), radius)
    roots = {r.node: r.root for r in simhash_groups.components(links).collect()}
    expected = _groups(prints, radius)
    together = {(i, j) for i in range(len(prints)) for j in range(i) if expected[i] == expected[j]}
    found = [roots.get(p, p) for p in signed]
    assert together == {(i, j) for i in range(len(prints)) for j in range(i) if found[i] == found[j]}


def _without_repeats(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[p:p + length] for t in texts for p in range(len(t) - length + 1))
    for text in texts:
        gone = bytearray(len(text))
        for p in range(len(text) - length + 1):
            if seen[text[p:p + length]] > 1:
                gone[p:p + length] = b"\1" * length
        kept = bytes(c for c, g in zip(text, gone) if not g)
        yield len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept


@pytest.mark.parametrize("together", [2, 2000])
def test_repeated_text(spark, monkeypatch, together):
    monkeypatch.setattr(repeated_text, "TOGETHER", together)
    monkeypatch.setattr(repeated_text, "BLOCK", 1500)
    passage = prose(50, 90)
    texts = [None, "", "short", "x" * 900, prose(1, 700), prose(2), prose(2), passage[:399], passage[:400],
             *[prose(60 + i, 40) + passage[i:] + prose(80 + i, 40) for i in range(12)], passage + passage]
    found = {r.doc_id: r for r in repeated_text.without_repeats(documents(spark, texts)).collect()}
    for i, expected in enumerate(_without_repeats(texts, 400)):
        row = found[i]
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == expected, i
        assert row.kept_sha256 == hashlib.sha256(expected[3]).hexdigest()
    assert repeated_text.without_repeats(documents(spark, [])).count() == 0


def test_leaked_items(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "ITEMS_PER_PASS", 3)
    items = [prose(i, 40) for i in range(100, 106)] + ["Two words", None, ""]
    changed = items[1].split()
    changed[1] = "other"  # changes 2 of 36 shingles
    texts = [None, "", prose(1, 300), f"{prose(3)} {items[0]} {prose(4)}", f"{prose(3)} {' '.join(changed)} end",
             items[2].upper().replace("É", "é"), " ".join(items[3].split()[:15]), "say two, words!"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.leaked_items(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(3, 0), (4, 1), (5, 2), (7, 6)}
    assert {r.doc_id: r.word for r in found}[3] == 60
    assert all(r.similarity == 1 for r in found if r.doc_id != 4)
    assert decontaminate.leaked_items(documents(spark, []), benchmark).count() == 0
    assert decontaminate.leaked_items(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_few_leaked_items_are_missed_or_compared_in_vain():
    opening = "Which of the following answers is right?"  # shared by all items
    items = [(i, f"{opening} {prose(i, 80)}".encode()) for i in range(2000)]
    index = decontaminate.Items(items, size=5, radius=20)
    compared = []
    near = index.near
    index.near = lambda print_, tables: compared.append(sum(map(len, tables))) or near(print_, tables)
    rng = random.Random(5)
    expected, found = set(), set()
    for doc_id in range(150):
        leaked = items[doc_id][1].split()
        for _ in range(doc_id % 3):
            leaked[rng.randrange(len(leaked))] = b"changed"
        text = b" ".join([prose(5000 + doc_id).encode(), *leaked, prose(6000 + doc_id).encode()])
        runs = decontaminate.shingles(decontaminate.words(text), 5)
        for item_id, words, own, _ in index.items[:150]:
            if any(decontaminate.similarity(Counter(runs[i:i + words - 4].tolist()), own) >= 0.8
                   for i in range(58, 63)):
                expected.add((doc_id, item_id))
        found |= {(doc_id, item_id) for item_id, _, _ in index.search(text, 0.8)}
    assert found <= expected and len(found) >= 0.99 * len(expected) > 100
    assert sum(compared) / len(compared) / 21 < 0.01 * len(items)

"""Log-probabilities of texts under a log-bilinear neural language model.

Every word in training is counted. Each word that occurs often enough to learn
from has a feature vector as context and another as target, so the vocabulary
grows with the corpus. Their products, plus a bias, score a pair of neighbours.
Rarer words share vectors by their last byte, and follow their counts there.

A word's probability is that of its class after the word before, times its own
within the class. The most frequent words are classes of their own; the others
share classes with words that end alike, about as many as a class has words. So
normalising a pair takes two short sums in place of one over the vocabulary.

Training is by noise-contrastive estimation on pair counts, which hold all that
the loss needs, so no noise has to be drawn. The vectors of the classes are
learned first. That loss has no normaliser, so with them given every word's
vectors are learned apart from all others', side by side in the tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.tables import batches, most_frequent, stored, texts, unpacked

#: Occurrences from which a word has vectors of its own.
LEAST = 20
#: Words that are classes of their own, including the end of a text.
ALONE = 512
#: The first class of several words; before it is one for each last byte of rare words.
SHARED = ALONE + 256
#: Words whose counts every task holds, or more if more have vectors; the counts of rarer ones are joined.
HELD = 200_000
#: Distinct words that a task counts before it passes the counts on.
COUNTED = 300_000
#: Pairs that a task gathers before it counts them and passes the counts on.
GATHERED = 2**22
#: Rows of the pair counts that are summed, and learned from, at once.
ROWS = 256
#: Tokens that are scored at once; a longer text is scored whole.
SCORED = 2**17
#: False pairs for each true one in training.
NOISE = 10
#: The end of a text, as a word; words proper are never empty.
END = b""


def tokens(data: bytes) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, and the end."""
    return [*data.lower().split(), END]


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n over (doc_id, data)."""
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            seen: Counter[bytes] = Counter()
            for part in parts:
                for data in part.column(1):
                    seen.update(tokens(data.as_py()))
                    if len(seen) > COUNTED:
                        yield from seen.items()
                        seen = Counter()
            yield from seen.items()
        return batches(rows(), schema, 16_384)

    return docs.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """The words that every task holds. Arrays go by a word's place; their last entry is for all other words."""

    index: dict[bytes, int]
    log_count: np.ndarray  # log10(count + 0.5)
    group: np.ndarray  # the word's class
    own: np.ndarray  # the row of its own vectors, -1 where it has none beside its class's
    starts: np.ndarray  # the first such row of each shared class, and the end of the last
    share: np.ndarray  # of those rows: log of the word's share of its class's counts

    @property
    def classes(self) -> int:
        return SHARED + len(self.starts) - 1

    def find(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place, class and row of each word."""
        last = len(self.index)
        places = np.fromiter(map(self.index.get, words, repeat(last)), np.int64, len(words))
        groups = self.group[places]
        missing = np.flatnonzero(places == last)
        groups[missing] = [_rare(words[i]) for i in missing.tolist()]
        return places, groups, self.own[places]


def _rare(word: bytes) -> int:
    """The class of a word that is too rare for vectors of its own."""
    return ALONE + word[-1] if word else 0


def vocabulary(words: list[bytes], counts: np.ndarray) -> Vocabulary:
    """Of words and their counts in falling order, after the end of a text."""
    known = 1 + int((counts[1:] >= LEAST).sum()) if words else 0
    group = np.array([i if i < min(known, ALONE) else _rare(w) for i, w in enumerate(words)] + [0])
    own = np.full(len(words) + 1, -1)
    alike = np.array(sorted(range(ALONE, known), key=lambda i: words[i][::-1]), np.int64)
    own[alike] = np.arange(len(alike))
    starts = np.linspace(0, len(alike), int(np.ceil(np.sqrt(len(alike)))) + 1).astype(np.int64)
    sizes = np.diff(starts)
    group[alike] = SHARED + np.repeat(np.arange(len(sizes)), sizes)
    n = counts[alike]
    whole = np.repeat(np.add.reduceat(n, starts[:-1]), sizes) if len(alike) else n
    return Vocabulary({w: i for i, w in enumerate(words)}, np.log10(np.append(counts + 0.5, 1.0)), group, own,
                      starts, np.log(n / whole).astype(np.float32))


def _blocks(rows: int) -> int:
    return -(-rows // ROWS)


_CELLS = pa.schema([("block", pa.int64()), ("cells", pa.binary()), ("n", pa.binary())])
_CELLS_SQL = "block long, cells binary, n binary"


def pair_counts(docs: DataFrame, known: Vocabulary) -> DataFrame:
    """How often words follow each other, as blocks of a sparse table with a column for each class.

    Its rows are the classes, with the classes that follow; then the words with
    vectors of their own, with the classes that follow; then these words again,
    with the classes before them. Each part starts with a new block. A text starts
    after an end.
    """
    width = known.classes
    after = _blocks(width) * ROWS
    before = after + _blocks(len(known.share)) * ROWS

    def packed(codes: np.ndarray) -> Iterator[tuple]:
        cells, n = np.unique(codes, return_counts=True)
        blocks = cells // (ROWS * width)
        bounds = np.flatnonzero(np.diff(blocks, prepend=-1, append=-1))
        for start, end in zip(bounds, bounds[1:]):
            for at in range(start, end, 1024):
                part = slice(at, min(at + 1024, end))
                yield (int(blocks[at]), (cells[part] % (ROWS * width)).astype(np.int32).tobytes(),
                       n[part].astype(np.int64).tobytes())

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            codes, size = [], 0
            for part in parts:
                for at in range(0, part.num_rows, 256):
                    words = [END, *(w for data in part.column(1).slice(at, 256) for w in tokens(data.as_py()))]
                    _, group, own = known.find(words)
                    left, right = np.flatnonzero(own[:-1] >= 0), np.flatnonzero(own[1:] >= 0)
                    codes += [group[:-1] * width + group[1:], (after + own[left]) * width + group[left + 1],
                              (before + own[right + 1]) * width + group[right]]
                    size += sum(map(len, codes[-3:]))
                    if size > GATHERED:
                        yield from packed(np.concatenate(codes))
                        codes, size = [], 0
            if codes:
                yield from packed(np.concatenate(codes))
        return batches(rows(), _CELLS, 256)

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for block, group in groupby(unpacked(parts), itemgetter(0)):
                total = np.zeros(ROWS * width, np.int64)
                for _, cells, n in group:
                    total[np.frombuffer(cells, np.int32)] += np.frombuffer(n, np.int64)
                used = np.flatnonzero(total)
                yield block, used.astype(np.int32).tobytes(), total[used].tobytes()
        return batches(rows(), _CELLS, 16)

    return docs.mapInArrow(count, _CELLS_SQL).repartition("block").sortWithinPartitions("block").mapInArrow(
        add, _CELLS_SQL)


def _dense(cells: bytes, n: bytes, width: int) -> np.ndarray:
    table = np.zeros(ROWS * width, np.float32)
    table[np.frombuffer(cells, np.int32)] = np.frombuffer(n, np.int64)
    return table.reshape(ROWS, width)


def _shares(counts: np.ndarray) -> np.ndarray:
    """Each column's share of all counts, with half a count added."""
    return ((counts.sum(0) + 0.5) / (counts.sum() + 0.5 * len(counts))).astype(np.float32)


def train(counts: np.ndarray, size: int = 24, steps: int = 150,
          rate: float = 0.05, seed: int = 7) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of each class as context and as target, and its bias, from how often each (column) follows each."""
    rng = np.random.default_rng(seed)
    n = len(counts)
    frequency = _shares(counts)
    scale = n / max(1.0, counts.sum())
    true = (counts * scale).astype(np.float32)
    false = NOISE * true.sum(1, keepdims=True) * frequency
    both, offset = true + false, np.log(NOISE * frequency)
    weights = [rng.normal(0, 0.1, (n, size)).astype(np.float32),
               rng.normal(0, 0.1, (n, size)).astype(np.float32), np.log(frequency)]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        context, target, bias = weights
        # The slope of the loss: how far each pair's odds of being true text are off.
        off = both / (1 + np.exp(np.clip(offset - bias - context @ target.T, -30, 30))) - true
        for i, slope in enumerate((off @ target, off.T @ context, off.sum(0))):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.99 * square[i] + 0.01 * slope**2
            weights[i] = weights[i] - rate * (mean[i] / (1 - 0.9**step)) / (
                np.sqrt(square[i] / (1 - 0.99**step)) + 1e-6)
    return tuple(weights)


def log_sums(context: np.ndarray, target: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """For each context the log of the sum over all targets, which normalises its scores."""
    scores = context @ target.T
    scores += bias
    most = scores.max(1, keepdims=True)
    scores -= most
    return np.log(np.exp(scores, out=scores).sum(1)) + most[:, 0]


def fit(features: np.ndarray, offset: np.ndarray | float, true: np.ndarray, false: np.ndarray,
        start: np.ndarray, steps: int = 15, rate: float = 0.2) -> np.ndarray:
    """Each row's vector, whose products with ``features`` tell its true pairs from the false ones.

    ``offset`` is what the log-odds are without it. Rows don't depend on each other.
    The fewer pairs a row has, the nearer it stays to ``start``.
    """
    both, found = true + false, start
    mean, square = np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        odds = found @ features.T
        odds += offset
        np.clip(odds, -30, 30, out=odds)
        np.exp(np.negative(odds, out=odds), out=odds)
        odds += 1
        slope = (both / odds - true) @ features + found - start
        mean, square = 0.8 * mean + 0.2 * slope, 0.95 * square + 0.05 * slope**2
        found = found - rate * (1 - (step - 1) / steps) * (mean / (1 - 0.8**step)) / (
            np.sqrt(square / (1 - 0.95**step)) + 1e-6)
    return found


@dataclass(frozen=True)
class Model:
    """Vectors of the classes and of all words that have their own."""

    context: np.ndarray  # of the classes, then of the words
    log_sum: np.ndarray  # over all classes after each of these contexts
    target: np.ndarray  # of the classes
    bias: np.ndarray
    word_target: np.ndarray
    word_bias: np.ndarray


def learn(docs: DataFrame, known: Vocabulary) -> Model:
    """The model of the texts' pairs of neighbours."""
    width, own = known.classes, len(known.share)
    first, second = _blocks(width), _blocks(width) + _blocks(own)
    pairs = stored(pair_counts(docs, known), "language_model")
    counts = np.zeros((first * ROWS, width), np.float32)
    for block, cells, n in pairs.where(F.col("block") < first).toPandas().itertuples(index=False):
        counts[block * ROWS:(block + 1) * ROWS] = _dense(cells, n, width)
    counts = counts[:width]
    context, target, bias = train(counts)
    frequency = _shares(counts)
    group = SHARED + np.repeat(np.arange(len(known.starts) - 1), np.diff(known.starts))
    share = known.share

    def vectors(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        padded = np.column_stack([context, np.ones(width, np.float32)])

        def rows():
            for block, cells, n in unpacked(parts, 16):
                at = (block - (first if block < second else second)) * ROWS
                mine = slice(at, min(at + ROWS, own))
                true = _dense(cells, n, width)[:mine.stop - at]
                if block < second:
                    found = fit(target, bias - np.log(NOISE * frequency), true,
                                NOISE * true.sum(1, keepdims=True) * frequency, context[group[mine]])
                    found = np.column_stack([found, log_sums(found, target, bias)])
                else:
                    false = NOISE * counts.T[group[mine]] * np.exp(share[mine])[:, None]
                    found = fit(padded, -np.log(NOISE), true, false, np.zeros((len(true), padded.shape[1]), np.float32))
                yield block, found.astype(np.float32).tobytes()
        return batches(rows(), pa.schema([("block", pa.int64()), ("found", pa.binary())]), 256)

    found = np.zeros((2, _blocks(own) * ROWS, context.shape[1] + 1), np.float32)
    for block, data in pairs.where(F.col("block") >= first).mapInArrow(
            vectors, "block long, found binary").toPandas().itertuples(index=False):
        part, at = divmod(block - first, second - first)
        values = np.frombuffer(data, np.float32).reshape(-1, found.shape[2])
        found[part, at * ROWS:at * ROWS + len(values)] = values
    after, before = found[:, :own]
    return Model(np.concatenate([context, after[:, :-1]]),
                 np.concatenate([log_sums(context, target, bias), after[:, -1]]),
                 target, bias, before[:, :-1].copy(), before[:, -1] + share)


def pair_scores(model: Model, known: Vocabulary, group: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Log-probability of each word's class after the word before, times the word's own within the class.

    The first word only stands before the second. Within a class of rare words, all have 1.
    """
    before = np.where(own >= 0, known.classes + own, group)[:-1]
    group, own = group[1:], own[1:]
    product = lambda a, b: np.einsum("ij,ij->i", a, b)
    scores = (product(model.context[before], model.target[group]) + model.bias[group]
              - model.log_sum[before]).astype(np.float64)
    shared = np.flatnonzero(own >= 0)
    before, group, own = before[shared], group[shared], own[shared]
    # Equal pairs of a context and a class have the same sum.
    keys, place = np.unique(group * len(model.context) + before, return_inverse=True)
    classes, contexts = np.divmod(keys, len(model.context))
    sums = np.zeros(len(keys), np.float32)
    bounds = np.flatnonzero(np.diff(classes, prepend=-1, append=-1))
    for start, end in zip(bounds, bounds[1:]):
        members = slice(*known.starts[classes[start] - SHARED:][:2])
        for at in range(start, end, 1024):
            some = slice(at, min(at + 1024, end))
            sums[some] = log_sums(model.context[contexts[some]], model.word_target[members], model.word_bias[members])
    scores[shared] += product(model.context[before], model.word_target[own]) + model.word_bias[own] - sums[place]
    return scores


_PARTS = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()),
                    ("n_known", pa.int64()), ("counts", pa.float64()), ("model", pa.float64()),
                    ("rare", pa.list_(pa.binary()))])


def _score(known: Vocabulary, model: Model, log_mass: np.ndarray, found: list[tuple]) -> Iterator[tuple]:
    """Everything about texts, given as (row, doc_id, words), except the counts of words that aren't held."""
    words = [END, *(w for _, _, text in found for w in text)]
    places, group, own = known.find(words)
    scores = pair_scores(model, known, group, own) / np.log(10)
    places, group = places[1:], group[1:]
    counts = known.log_count[places]
    rare = (group >= ALONE) & (group < SHARED)
    scores[rare] += counts[rare] - log_mass[group[rare] - ALONE]
    at = 0
    for row, doc_id, text in found:
        mine = slice(at, at := at + len(text))
        missing = [text[i] for i in np.flatnonzero(places[mine] == len(known.index)).tolist()]
        yield (row, doc_id, len(text), len(text) - len(missing), float(counts[mine].sum()),
               float(scores[mine].sum()), missing)


def text_scores(docs: DataFrame, held_out: Column, id_column: str = "doc_id",
                text: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its log10 probability, learned where not ``held_out``.

    ``held_out`` is a condition on doc_id. Returns doc_id, held_out, n_tokens,
    n_known (tokens seen in training), train_tokens, base_score and score.
    base_score is that of word frequencies with half a count added to each; score
    is the neural model's. Null and empty texts are one token, the end. Repeated
    rows are scored alike and count as often as they occur. Without any training
    text every word is equally unknown.
    """
    rows = texts(docs, id_column, text)
    held_out = F.coalesce(held_out, F.lit(False))
    learned = rows.where(~held_out)
    counts = stored(word_counts(learned), "language_model")
    full = F.length("word") > 0
    often = full & (F.col("n") >= LEAST)
    total, distinct, own = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(often)).first()
    rarer = counts.where(full & ~often)
    top = counts.where(often | ~full).unionByName(most_frequent(rarer, max(0, HELD - own))).toPandas()
    # The end of a text comes first, however few texts there are.
    top = top.assign(end=top["word"].map(len) == 0).sort_values(["end", "n", "word"], ascending=[False, False, True])
    known = vocabulary([bytes(w) for w in top["word"]], top["n"].to_numpy(np.float64))
    ending = F.conv(F.hex(F.substring("word", -1, 1)), 16, 10).cast("int")
    mass = np.full(256, 0.5)
    for last_byte, weight in rarer.groupBy(ending).agg(F.sum(F.col("n") + 0.5)).collect():
        mass[last_byte] += weight
    log_mass, model = np.log10(mass), learn(learned, known)

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            found, size = [], 0
            for row, doc_id, data in unpacked(parts):
                found.append((row, doc_id, tokens(data)))
                size += len(found[-1][2])
                if size > SCORED:
                    yield from _score(known, model, log_mass, found)
                    found, size = [], 0
            if found:
                yield from _score(known, model, log_mass, found)
        return batches(rows(), _PARTS, 512)

    scored = stored(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "data").mapInArrow(
        score, "row long, doc_id long, n_tokens long, n_known long, counts double, model double, "
               "rare array<binary>"), "language_model")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"))
    more, unit = F.coalesce("more", F.lit(0.0)), float(np.log10(total + 0.5 * (distinct + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id", held_out.alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("counts") + more - F.col("n_tokens") * unit).alias("base_score"),
        (F.col("model") + more).alias("score"))

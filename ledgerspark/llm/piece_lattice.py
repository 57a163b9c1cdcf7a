"""SentencePiece encoding and decoding of whole tables.

The pieces of a text never cross from a letter to the space after it, so a text
is a row of words, each with the spaces before it. The most frequent words are
encoded relationally: their substrings, no longer than the longest piece, are
joined to the piece table; the matches are the edges of a lattice, grouped by
word; and a fold over each lattice picks the path. The vocabularies served here
are byte-pair ones, whose encoding is not the path of the best total score. The
fold therefore takes the best edge that joins two neighbours until none is left,
which gives the ids that SentencePiece itself gives.

The resulting dictionary has a fixed size and goes to every task. The words it
lacks are encoded where they occur, over the same edges and by the same rule.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.tables import batches, most_frequent, stored, texts

SPACE = "▁"
WORD = re.compile(" *[^ ]+| +")
#: Words of the dictionary, and the longest word it takes.
DICTIONARY = 150_000
LONGEST = 32
#: Distinct words that a task counts, or remembers the ids of, at once.
REMEMBERED = 300_000


@dataclass(frozen=True)
class Pieces:
    """A byte-pair vocabulary: score and id by piece, the id of byte 0, and bytes by id."""

    scores: dict[str, tuple[float, int]]
    first_byte: int
    content: list[bytes]


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece model with byte fallback, unchanged input and a leading space."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    content = [b""] * len(ids)
    for i in plain:
        content[i] = model.id_to_piece(i).replace(SPACE, " ").encode()
    first = model.piece_to_id("<0x00>")
    for byte in range(256):
        content[first + byte] = bytes([byte])
    return Pieces({model.id_to_piece(i).replace(SPACE, " "): (model.get_score(i), i) for i in plain},
                  first, content)


def split(text: str) -> list[str]:
    """Words with the spaces before them; together they are the text after one more space."""
    return WORD.findall(" " + text.replace(SPACE, " ")) if text else []


class Joins:
    """Encodes many words at once. Symbols are piece ids, and beyond them characters without a piece."""

    NONE = np.int64(2**62)

    def __init__(self, pieces: Pieces):
        scores, self.pieces, self.count = pieces.scores, pieces, len(pieces.content)
        self.characters = np.arange(0x110000, dtype=np.int64) + self.count
        for piece, (_, number) in scores.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = number
        rank = {s: i for i, s in enumerate(sorted({s for s, _ in scores.values()}, reverse=True))}
        symbol = lambda x: scores[x][1] if x in scores else int(self.characters[ord(x)])
        joins = sorted((symbol(x[:i]) << 32 | symbol(x[i:]), rank[score], number)
                       for x, (score, number) in scores.items() for i in range(1, len(x))
                       if (i == 1 or x[:i] in scores) and (i == len(x) - 1 or x[i:] in scores))
        self.pairs, self.ranks, self.joined = np.array([*joins, (self.NONE, 0, 0)], np.int64).T.copy()

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of the piece that two neighbours make, NONE if it isn't one, and its id."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at], self.NONE), self.joined[at]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids in a row, and how many each has.

        Joins the neighbours that make the best piece, the left ones first.
        """
        symbols = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        last = np.append(word[1:] != word[:-1], True)[:len(word)]
        ranks, joined = self._look_up(symbols, np.roll(symbols, -1))
        ranks[last] = self.NONE
        while len(symbols):
            starts = np.flatnonzero(np.append(True, last[:-1]))
            best = np.minimum.reduceat(ranks, starts)
            at = np.flatnonzero((ranks == best[word]) & (ranks < self.NONE))
            if not len(at):
                break
            at = at[np.append(True, word[at[1:]] != word[at[:-1]])]  # the first such place in each word
            symbols[at], last[at] = joined[at], last[at + 1]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            at = np.cumsum(kept)[at] - 1
            symbols, word, last, ranks, joined = (x[kept] for x in (symbols, word, last, ranks, joined))
            for i in (at, at[at > 0] - 1):
                ranks[i], joined[i] = self._look_up(symbols[i], symbols[np.minimum(i + 1, len(symbols) - 1)])
                ranks[i[last[i]]] = self.NONE
        ends = np.flatnonzero(last) + 1
        other = symbols >= self.count
        if other.any():  # characters without a piece become their bytes
            codes = symbols[other] - self.count
            width = np.ones(len(symbols), np.int64)
            width[other] += (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
            symbols, other = np.repeat(symbols, width), np.repeat(other, width)
            data = codes.astype("<u4").tobytes().decode("utf-32-le").encode()
            symbols[other] = np.frombuffer(data, np.uint8).astype(np.int64) + self.pieces.first_byte
            ends = np.cumsum(width)[ends - 1]
        return symbols.astype(np.int32), np.diff(ends, prepend=0)


class Dictionary:
    """The ids of words seen so far, kept in one array."""

    def __init__(self, pieces: Pieces, joins: Joins, known: pa.Table):
        """``known`` has the columns word and ids."""
        self.pieces, self.joins = pieces, joins
        self.places = {word: i for i, word in enumerate(known.column("word").to_pylist())}
        lists = known.column("ids").combine_chunks()
        self.sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        self.ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int32)

    def encode(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and how many each text has."""
        words = list(chain.from_iterable(texts))
        places = self._places(words)
        missing = np.flatnonzero(places < 0)
        if len(missing):
            self._add({words[i] for i in missing.tolist()})
            places[missing] = self._places([words[i] for i in missing.tolist()])
        sizes = self.sizes[places]
        starts = (np.cumsum(self.sizes) - self.sizes)[places]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())]
        edges = np.append(0, ends)[np.cumsum([0, *map(len, texts)])]
        return ids, np.diff(edges)

    def _places(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))

    def _add(self, new: set[str]) -> None:
        short = [word for word in new if len(word) <= LONGEST]
        long = [word for word in new if len(word) > LONGEST]
        ids, sizes = self.joins.encode(short)
        more = [np.array(encode_long(word, self.pieces), np.int32) for word in long]
        self.places.update(zip(short + long, range(len(self.places), len(self.places) + len(new))))
        self.sizes = np.concatenate([self.sizes, sizes, np.array(list(map(len, more)), np.int64)])
        self.ids = np.concatenate([self.ids, ids, *more])


def encode_long(word: str, pieces: Pieces) -> tuple[int, ...]:
    """What ``Joins`` gives for one word, with a heap, so that time follows its length."""
    n, scores = len(word), pieces.scores
    ends, starts = list(range(1, n + 1)), list(range(-1, n))  # of the part at, and before, a place
    heap = [(-scores[x][0], i, i + 2) for i in range(n - 1) if (x := word[i:i + 2]) in scores]
    heapify(heap)
    while heap:
        _, i, end = heappop(heap)
        middle = ends[i]
        if not middle or middle >= n or ends[middle] != end:
            continue  # one of the two has been joined to another
        ends[i], ends[middle] = end, 0
        starts[end] = i
        before = starts[i]
        if before >= 0 and (x := word[before:end]) in scores:
            heappush(heap, (-scores[x][0], before, end))
        if end < n and (x := word[i:ends[end]]) in scores:
            heappush(heap, (-scores[x][0], i, ends[end]))
    parts = (word[i:end] for i, end in enumerate(ends[:n]) if end)
    return tuple(chain.from_iterable((scores[x][1],) if x in scores else [pieces.first_byte + b for b in x.encode()]
                                     for x in parts))


def frequent_words(docs: DataFrame) -> DataFrame:
    """The most frequent words of up to ``LONGEST`` characters in (doc_id, data), ``DICTIONARY`` at most.

    A word that a task meets once doesn't count there: it is encoded where it
    occurs, as all words outside the dictionary are.
    """
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def often(seen: Counter[str]):
            return ((w, n) for w, n in seen.items() if n > 1 and len(w) <= LONGEST)

        def rows():
            seen: Counter[str] = Counter()
            for part in parts:
                for data in part.column(1):
                    seen.update(split(data.as_py().decode("utf-8", "replace")))
                    if len(seen) > REMEMBERED:
                        yield from often(seen)
                        seen = Counter()
            yield from often(seen)

        return batches(rows(), schema, 16_384)

    counts = docs.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return most_frequent(stored(counts, "piece_lattice"), DICTIONARY).select("word")


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """word and ids for distinct words, through the lattice of their substrings."""
    spark = words.sparkSession
    table = spark.createDataFrame([(x, float(s), i) for x, (s, i) in pieces.scores.items()],
                                  "piece string, score double, id int")
    longest = max(map(len, pieces.scores), default=1)
    size = F.length("word")
    substrings = (words.select("word", F.explode(F.sequence(F.lit(0), size - 1)).alias("start"))
                  .select("word", "start", F.explode(F.sequence(
                      F.col("start") + 1, F.least(F.col("start") + longest, size))).alias("end"))
                  .withColumn("piece", F.substring("word", F.col("start") + 1, F.col("end") - F.col("start"))))
    edges = substrings.join(F.broadcast(table), "piece").groupBy("word").agg(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("cost"), "start", "end", "id"))).alias("edges"))
    lattice = words.join(edges, "word", "left").withColumn(
        "edges", F.coalesce("edges", F.array().cast("array<struct<cost:double,start:int,end:int,id:int>>")))
    # cuts: the places between the parts of the word, at first around every character.
    # Each step removes the cut inside the best edge that spans just two parts.
    path = lattice.select("word", "edges", F.expr("""
        aggregate(sequence(1, length(word)), sequence(0, length(word)), (cuts, step) ->
            coalesce(array_remove(cuts, try_element_at(transform(
                slice(filter(edges, e -> array_position(cuts, e.start) > 0
                    and array_position(cuts, e.end) = array_position(cuts, e.start) + 2), 1, 1),
                e -> cuts[int(array_position(cuts, e.start))]), 1)), cuts))""").alias("cuts"))
    byte = "cast(substring(word, cuts[i - 1] + 1, cuts[i] - cuts[i - 1]) as binary)"
    return path.select("word", F.expr(f"""
        flatten(transform(sequence(1, size(cuts) - 1), i -> coalesce(
            nullif(transform(filter(edges, e -> e.start = cuts[i - 1] and e.end = cuts[i]), e -> e.id), array()),
            transform(sequence(1, octet_length({byte})), b ->
                {pieces.first_byte} + int(conv(hex(substring({byte}, b, 1)), 16, 10))))))""").alias("ids"))


Batches = Iterator[pa.RecordBatch]


def slices(part: pa.RecordBatch, size: int = 2**21) -> Batches:
    """Runs of rows whose texts (second column) hold about ``size`` bytes, or one long text."""
    ends = np.cumsum(pc.binary_length(part.column(1)).to_numpy(zero_copy_only=False))
    at = 0
    while at < part.num_rows:
        held = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, held + size)))
        yield part.slice(at, end - at)
        at = end


def _encoder(rows: DataFrame, pieces: Pieces) -> Callable[[Batches], Batches]:
    """A function from (doc_id, data) to (doc_id, ids), with the dictionary of ``rows``."""
    # An Arrow table reaches the tasks as a few buffers, not as many small objects.
    known = encode_words(stored(frequent_words(rows), "piece_lattice"), pieces).toArrow()

    def encode_all(parts: Batches) -> Batches:
        joins = Joins(pieces)
        dictionary = Dictionary(pieces, joins, known)
        for part in parts:
            for some in slices(part):
                if len(dictionary.places) > known.num_rows + REMEMBERED:
                    dictionary = Dictionary(pieces, joins, known)
                ids, sizes = dictionary.encode([split(x.as_py().decode("utf-8", "replace")) for x in some.column(1)])
                ends = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([some.column(0), pa.ListArray.from_arrays(ends, pa.array(ids))],
                                                 ["doc_id", "ids"])

    return encode_all


def _decoder(pieces: Pieces) -> Callable[[Batches], Batches]:
    """A function from (doc_id, ids) to (doc_id, ids, text)."""
    content = pieces.content

    def decode_all(parts: Batches) -> Batches:
        for part in parts:
            found = []
            for ids in part.column(1):
                data = b"".join(map(content.__getitem__, ids.values.to_pylist())) if ids.is_valid else None
                found.append(data if data is None else data.removeprefix(b" ").decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string())],
                                             ["doc_id", "ids", "text"])

    return decode_all


def encode(docs: DataFrame, pieces: Pieces, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and ids (array<int>) of every row of ``docs``, for its whole text.

    Null and empty texts have no ids. Repeated rows are encoded alike; null ids of
    documents stay null.
    """
    rows = texts(docs, id_column, text)
    return rows.mapInArrow(_encoder(rows, pieces), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text column that its ids stand for.

    Null ids give null. Control ids stand for nothing. Bytes that don't form
    UTF-8 become replacement characters.
    """
    return encoded.select("doc_id", "ids").mapInArrow(_decoder(pieces), "doc_id long, ids array<int>, text string")


def encode_and_decode(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``decode`` of ``encode``, without moving the ids between two Python processes."""
    rows = texts(docs)
    encoder, decoder = _encoder(rows, pieces), _decoder(pieces)
    return rows.mapInArrow(lambda parts: decoder(encoder(parts)), "doc_id long, ids array<int>, text string")

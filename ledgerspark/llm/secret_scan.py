"""Credentials in texts: known shapes, and random strings that tokenise badly.

A byte-pair vocabulary packs ordinary writing into three to five characters a
token. Random keys hold no frequent pieces, so they need a token for every one
or two characters. Strings with such a low ratio are reported if they hold digits
or a capital right after a small letter, unless they are known not to be secrets:
digests, UUIDs and plain numbers. Letters of one case are left out, as long words
of some languages tokenise as badly as random ones.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from ledgerspark.llm.tables import batches, texts

#: Kind, pattern, the group that must have a least length, and that length.
KNOWN = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
KINDS = ("assign", "access", "hex", "random")
#: Every match of the first pattern contains one of these, whatever its case.
WORDS = (b"passw", b"secret", b"token", b"api")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: What random keys hold and long words don't.
MIXED = re.compile(r"[0-9]|[a-z][A-Z]")
#: Strings of random look that are no secrets: MD5, SHA-1 and SHA-2 digests, UUIDs, numbers.
HARMLESS = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                      r"|[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12}|[0-9+/_=-]+)", re.IGNORECASE)
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Longest piece of a candidate that is tokenised at once; pieces add up.
PIECE = 256


def vocabulary(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content: a base64 token and its rank on each line."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})


def find(text: str, raw: bytes, encoding: tiktoken.Encoding, ratio: float) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every secret in order; ``raw`` is the text in UTF-8."""
    found = []
    lower = raw.lower()
    for number, (_, pattern, group, least) in enumerate(KNOWN):
        if number == 0 and not any(w in lower for w in WORDS):
            continue
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), number, m.end()))
    for m in CANDIDATE.finditer(text):
        word = m[0]
        if HARMLESS.fullmatch(word) or not MIXED.search(word):
            continue
        tokens = sum(len(encoding.encode_ordinary(word[i:i + PIECE])) for i in range(0, len(word), PIECE))
        if len(word) < ratio * tokens:
            found.append((m.start(), len(KNOWN), m.end()))
    return sorted(found)


def secret_spans(docs: DataFrame, ranks: bytes, ratio: float = 2.2,
                 id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id and spans, an array of (kind, start, end) in order.

    ``ranks`` is the content of a byte-pair rank file. Kinds: ``assign`` (a value
    of 6 characters or more given to a name such as password or api_key),
    ``access`` (cloud access keys), ``hex`` (24 hexadecimal digits or more) and
    ``random`` (a mixed string with fewer than ``ratio`` characters a token).
    Kinds may overlap. Positions count code points, ends are exclusive. Null and
    empty texts have no spans; repeated rows and null ids are kept as they are.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))])

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary(ranks)

        def rows():
            for part in parts:
                for doc_id, data in zip(part.column(0).to_pylist(), part.column(1)):
                    raw = data.as_py()
                    spans = find(raw.decode("utf-8", "replace"), raw, encoding, ratio)
                    yield doc_id, [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]

        return batches(rows(), schema)

    return texts(docs, id_column, text).mapInArrow(
        scan, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")

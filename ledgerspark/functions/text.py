"""Merchant-text expressions: cleaning, tokenising and term counting.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.arrays import let

# Characters Python's str.isspace() treats as white space, as a Java regex
# class. Java's own \s knows only the ASCII ones.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Transaction noise words removed from merchant text, in the order they are
# deleted (as substrings, so "deposit" also goes from inside longer words).
NOISE_WORDS = [
    "pos", "debit", "credit", "purchase", "payment", "transfer",
    "withdrawal", "deposit", "transaction", "recurring", "autopay",
    "checkcard", "visa", "mastercard", "amex", "discover",
]

# The standard 318-word English stop-word list of the categoriser's
# vectoriser (note that it includes "bill", "amount" and "interest").
ENGLISH_STOP_WORDS = [
    "a", "about", "above", "across", "after", "afterwards", "again", "against",
    "all", "almost", "alone", "along", "already", "also", "although", "always",
    "am", "among", "amongst", "amoungst", "amount", "an", "and", "another",
    "any", "anyhow", "anyone", "anything", "anyway", "anywhere", "are",
    "around", "as", "at", "back", "be", "became", "because", "become",
    "becomes", "becoming", "been", "before", "beforehand", "behind", "being",
    "below", "beside", "besides", "between", "beyond", "bill", "both",
    "bottom", "but", "by", "call", "can", "cannot", "cant", "co", "con",
    "could", "couldnt", "cry", "de", "describe", "detail", "do", "done",
    "down", "due", "during", "each", "eg", "eight", "either", "eleven", "else",
    "elsewhere", "empty", "enough", "etc", "even", "ever", "every", "everyone",
    "everything", "everywhere", "except", "few", "fifteen", "fifty", "fill",
    "find", "fire", "first", "five", "for", "former", "formerly", "forty",
    "found", "four", "from", "front", "full", "further", "get", "give", "go",
    "had", "has", "hasnt", "have", "he", "hence", "her", "here", "hereafter",
    "hereby", "herein", "hereupon", "hers", "herself", "him", "himself", "his",
    "how", "however", "hundred", "i", "ie", "if", "in", "inc", "indeed",
    "interest", "into", "is", "it", "its", "itself", "keep", "last", "latter",
    "latterly", "least", "less", "ltd", "made", "many", "may", "me",
    "meanwhile", "might", "mill", "mine", "more", "moreover", "most", "mostly",
    "move", "much", "must", "my", "myself", "name", "namely", "neither",
    "never", "nevertheless", "next", "nine", "no", "nobody", "none", "noone",
    "nor", "not", "nothing", "now", "nowhere", "of", "off", "often", "on",
    "once", "one", "only", "onto", "or", "other", "others", "otherwise", "our",
    "ours", "ourselves", "out", "over", "own", "part", "per", "perhaps",
    "please", "put", "rather", "re", "same", "see", "seem", "seemed",
    "seeming", "seems", "serious", "several", "she", "should", "show", "side",
    "since", "sincere", "six", "sixty", "so", "some", "somehow", "someone",
    "something", "sometime", "sometimes", "somewhere", "still", "such",
    "system", "take", "ten", "than", "that", "the", "their", "them",
    "themselves", "then", "thence", "there", "thereafter", "thereby",
    "therefore", "therein", "thereupon", "these", "they", "thick", "thin",
    "third", "this", "those", "though", "three", "through", "throughout",
    "thru", "thus", "to", "together", "too", "top", "toward", "towards",
    "twelve", "twenty", "two", "un", "under", "until", "up", "upon", "us",
    "very", "via", "was", "we", "well", "were", "what", "whatever", "when",
    "whence", "whenever", "where", "whereafter", "whereas", "whereby",
    "wherein", "whereupon", "wherever", "whether", "which", "while", "whither",
    "who", "whoever", "whole", "whom", "whose", "why", "will", "with",
    "within", "without", "would", "yet", "you", "your", "yours", "yourself",
    "yourselves",
]

# Token patterns (Java regex). Letters-only words for the categoriser; any
# run of two or more word characters, Unicode-aware, for the keyword model.
LETTER_WORD = r"\b[a-zA-Z]{2,}\b"
_WORD_CHAR = r"[\p{L}\p{N}_]"
UNICODE_WORD = rf"(?<!{_WORD_CHAR}){_WORD_CHAR}{{2,}}(?!{_WORD_CHAR})"


def strip_ws(c: Column) -> Column:
    """Trim leading and trailing white space of any kind (Python's strip())."""
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def is_blank(c: Column) -> Column:
    """True when null, empty or only white space."""
    return c.isNull() | F.regexp_like(c, F.lit(f"^{WHITESPACE_CLASS}*$"))


def clean_description(c: Column, noise_words: list[str] | None = None,
                      drop_leading_digits: bool = True) -> Column:
    """Normalise merchant text.

    Lower-case; everything but ASCII letters, digits and white space becomes a
    space; white space is collapsed; the noise words are deleted as
    substrings, one after another; a leading run of digits with the spaces
    after it is dropped; white space is collapsed again. Null gives ''.
    """
    # One plain character class: alternatives that spare single spaces take several times as long.
    s = F.trim(F.regexp_replace(F.lower(c), "[^a-z0-9]+", " "))
    for word in NOISE_WORDS if noise_words is None else noise_words:
        s = F.replace(s, F.lit(word), F.lit(""))
    if drop_leading_digits:
        s = F.ltrim(s, F.lit("0123456789"))
    s = F.trim(F.regexp_replace(s, "  +", " "))
    return F.coalesce(s, F.lit(""))


def _stop_filter(tokens: Column, stop_words: list[str] | None) -> Column:
    words = ENGLISH_STOP_WORDS if stop_words is None else stop_words
    if not words:
        return tokens
    # A literal list this long becomes a hash-set lookup (InSet), not a scan.
    stop = sorted(set(words))
    return F.filter(tokens, lambda t: ~t.isin(*stop))


def term_array(text: Column, stop_words: list[str] | None = None, bigrams: bool = True,
               pattern: str = LETTER_WORD) -> Column:
    """Terms of ``text`` in order: tokens matching ``pattern`` minus stop words,
    then each pair of adjacent remaining tokens joined by a space.

    ``text`` must already be lower-cased (and accent-folded where wanted).
    """
    tok = _stop_filter(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0),
                       stop_words)
    if not bigrams:
        return tok

    def with_pairs(t):
        k = F.greatest(F.size(t) - 1, F.lit(0))
        pairs = F.zip_with(F.slice(t, 1, k), F.slice(t, 2, k),
                           lambda a, b: F.concat(a, F.lit(" "), b))
        return F.concat(t, pairs)
    return let(tok, with_pairs)


def with_term_array(df: DataFrame, text: str, out: str, **settings) -> DataFrame:
    """Add ``out``: the term array of column ``text`` (see :func:`term_array`)."""
    return df.withColumn(out, term_array(F.col(text), **settings))


def with_term_counts(df: DataFrame, text: str, out: str = "tc",
                     stop_words: list[str] | None = None, bigrams: bool = True,
                     pattern: str = LETTER_WORD) -> DataFrame:
    """Add ``out``: array<struct<term, count>> of the distinct terms of ``text``.

    Each intermediate array is bound once with :func:`let`, so no stage is
    re-evaluated per element of a later one. Counting inside the row keeps
    the work on the row's own executor; an explode followed by a group-by
    would shuffle every term of every row.
    """
    terms = term_array(F.col(text), stop_words, bigrams, pattern)
    counts = let(F.array_sort(terms), lambda s: F.transform(
        F.array_distinct(s),
        lambda term: F.struct(term.alias("term"),
                              F.size(F.filter(s, lambda x: x == term)).cast("int").alias("count"))))
    return df.withColumn(out, counts)


def explode_terms(tc: Column) -> Column:
    """Explode a term-count array into one ``x`` struct per term.

    ``explode_outer`` rather than ``explode``: for ``explode`` the optimizer
    infers a ``size(tc) > 0`` filter and pushes it below the projections
    that stage the term arrays, inlining the whole text pipeline (with every
    repeated reference) into the scan filter. Callers drop the null row that
    an empty array gives.
    """
    return F.explode_outer(tc).alias("x")

"""Column functions for cleaning and splitting post text.

All of these are built-in Spark expressions (regular expressions run in the
JVM inside whole-stage code generation); nothing here calls Python per row.
Java needs ``(?U)`` for ``\\w`` and ``\\s`` to be Unicode-aware.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns blanked out of lower-cased text, in this order.
URL_PATTERN = r"(?U)http\S+|www\S+"
# One pass blanks both @names and #tags. Neither sign is a word character, so
# no match can contain or create another and this equals blanking @names first
# and #tags second.
MENTION_OR_HASHTAG_PATTERN = r"(?U)[@#]\w+"
# What lies between words, white space or not. A single space stays as it is, so
# most gaps are no match and cost nothing.
GAP_PATTERN = r"[^a-z']{2,}|[^a-z' ]"

# A word of cleaned text: letters, optionally joined by inner apostrophes.
WORD_PATTERN = r"[a-z]+(?:'[a-z]+)*"
# A word kept for counting: letters only.
LETTERS_ONLY_PATTERN = r"^[a-z]+$"

# Contraction fragments and markup debris dropped from single-word tokens
# (not from word pairs). The list includes the real word "ill".
NOISE_WORDS = (
    "im", "ive", "id", "ill", "dont", "didnt", "cant", "wont", "isnt", "wasnt",
    "arent", "werent", "youre", "theyre", "didn", "wasn", "isn", "aren", "weren",
    "couldn", "wouldn", "shouldn", "amp", "rt", "http", "gon", "wan", "url", "quot",
)

# Words that turn the sentiment of the next one round, besides all that end in n't.
NEGATIONS = (
    "not", "no", "never", "without", "cannot", "dont", "didnt", "cant", "wont", "isnt", "wasnt",
    "arent", "werent",
)

MIN_WORD_LENGTH = 3
MIN_POST_WORDS = 5


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_case(c: Column | str) -> Column:
    """Lower-case, then turn the right single quote U+2019 into an apostrophe."""
    return F.replace(F.lower(_as_col(c)), F.lit("’"), F.lit("'"))


def strip_urls(c: Column | str) -> Column:
    """Blank ``http...`` and ``www...`` runs, even when they start mid-word."""
    return F.regexp_replace(_as_col(c), URL_PATTERN, " ")


def strip_mentions_hashtags(c: Column | str) -> Column:
    """Blank ``@name`` and ``#tag`` runs."""
    return F.regexp_replace(_as_col(c), MENTION_OR_HASHTAG_PATTERN, " ")


def keep_letters(c: Column | str) -> Column:
    """Make one space of every run of other characters than a-z and apostrophes, and trim."""
    return F.trim(F.regexp_replace(_as_col(c), GAP_PATTERN, " "))


def clean_text(c: Column | str) -> Column:
    """The full cleaning chain: case, URLs, mentions and tags, non-letters."""
    return keep_letters(strip_mentions_hashtags(strip_urls(normalize_case(c))))


def word_count(clean: Column | str) -> Column:
    """Number of space-separated runs of cleaned text (a lone ``'`` counts)."""
    c = _as_col(clean)
    return (F.when(c.isNull(), F.lit(None).cast("int"))
            .when(c == "", F.lit(0))
            .otherwise(F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit(""))) + 1)).cast("int")


def word_matches(clean: Column | str) -> Column:
    """All words of cleaned text, in order, as an array."""
    return F.regexp_extract_all(_as_col(clean), F.lit(WORD_PATTERN), 0)


def is_negation(word: Column | str) -> Column:
    """Whether a word of cleaned text negates the one after it."""
    w = _as_col(word)
    return w.isin(*NEGATIONS) | w.endswith("n't")


def is_countable_word(word: Column | str, min_length: int = MIN_WORD_LENGTH) -> Column:
    """Letters only and at least ``min_length`` of them."""
    w = _as_col(word)
    return w.rlike(LETTERS_ONLY_PATTERN) & (F.length(w) >= min_length)


def is_countable_match(word: Column | str, min_length: int = MIN_WORD_LENGTH) -> Column:
    """:func:`is_countable_word` for words from :func:`word_matches`.

    Besides letters these can only hold apostrophes, so no pattern is needed.
    """
    w = _as_col(word)
    return (F.length(w) >= min_length) & ~F.contains(w, F.lit("'"))


def signed_log(x: Column | str) -> Column:
    """sign(x) * ln(1 + |x|): a log scale that keeps the sign."""
    v = _as_col(x).cast("double")
    return F.signum(v) * F.log1p(F.abs(v))


# Score bands: right-closed intervals over these edges, with these names.
BAND_EDGES = (-10, -5, -2, 0, 2, 5, 10)
BAND_LABELS = ("<= -10", "-10 to -5", "-5 to -2", "-2 to 0", "0 to 2", "2 to 5",
               "5 to 10", ">= 10")


def score_band_index(x: Column | str, edges=BAND_EDGES) -> Column:
    """1-based band of ``x``: band i holds (edge[i-2], edge[i-1]]; the last band
    holds everything above the last edge."""
    v = _as_col(x)
    expr = None
    for i, edge in enumerate(edges, start=1):
        expr = (F.when(v <= edge, F.lit(i)) if expr is None
                else expr.when(v <= edge, F.lit(i)))
    return expr.when(v.isNotNull(), F.lit(len(edges) + 1)).cast("int")


def score_band_label(index: Column | str, labels=BAND_LABELS) -> Column:
    return F.element_at(F.array(*[F.lit(s) for s in labels]), _as_col(index))

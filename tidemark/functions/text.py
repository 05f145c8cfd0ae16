"""Post and article text cleaning, tokens and n-grams as column expressions.

Everything here is a native Spark expression (regular expressions and
higher-order array functions), so it runs inside the JVM with no Python
round trip per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mentions, and http/https links running to the next space (newlines included).
MENTION_OR_LINK = r"@[A-Za-z0-9_]+|https?://[^ ]+"
# "www", any one character except a newline, then a run of non-spaces. The dot
# is deliberately a wildcard: "awww so cute" loses "ww so cute".
WWW_LINK = r"www[^\n][^ ]+"
# Negations expanded after lowercasing, as whole words, straight apostrophe only.
IRREGULAR_NEGATIONS = {"won't": "will not", "can't": "can not"}
NEGATION_STEMS = ["is", "are", "was", "were", "have", "has", "had", "would", "do", "does",
                  "did", "could", "should", "might", "must"]
LETTERS_AND_SPACES = r"[A-Za-z ]+"
TOKEN = r"[A-Za-z]{2,}"


def strip_mentions_links(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, MENTION_OR_LINK, ""), WWW_LINK, "")


def expand_negations(lowered: Column) -> Column:
    # Patterns begin with fixed letters and look back from there: texts without them are passed over fast.
    out = lowered
    for word, expansion in IRREGULAR_NEGATIONS.items():
        out = F.regexp_replace(out, word + r"\b(?<=\b" + word + ")", expansion)
    stems = "|".join(NEGATION_STEMS)
    return F.regexp_replace(out, r"n't\b(?<=\b(?:" + stems + ")n't)", " not")


def clean_text(text: Column, keep_case: bool = False) -> Column:
    """Remove mentions and links, lowercase, expand negations, keep ASCII letters and spaces, trim.

    ``keep_case`` skips lowercasing and negation expansion. NULL stays NULL.
    Trimming removes spaces only, so inner runs of spaces survive.
    """
    out = strip_mentions_links(text)
    if not keep_case:
        out = expand_negations(F.lower(out))
    # Joining what is kept takes a small part of the time of replacing everything else.
    return F.trim(F.array_join(F.regexp_extract_all(out, F.lit(LETTERS_AND_SPACES), F.lit(0)), ""))


def tokens(clean: Column) -> Column:
    """Runs of two or more ASCII letters, lowercased, in order (empty array for NULL)."""
    found = F.regexp_extract_all(F.coalesce(clean, F.lit("")), F.lit(TOKEN), 0)
    return F.transform(found, lambda t: F.lower(t))


def remove_stop_words(toks: Column, stop_words: Sequence[str]) -> Column:
    """Drop tokens equal to a stop word (case-insensitively), keeping order and repeats."""
    stop = [w.lower() for w in stop_words]
    return F.filter(toks, lambda t: ~F.lower(t).isin(stop))


def ngrams(toks: Column, n: int) -> Column:
    """Word n-grams of one order: each run of ``n`` consecutive tokens joined by a space."""
    starts = F.sequence(F.lit(0), F.size(toks) - n)
    grams = F.transform(starts, lambda i: F.array_join(F.slice(toks, i + 1, n), " "))
    return F.when(F.size(toks) >= n, grams).otherwise(F.array().cast("array<string>"))


def ngrams_by_order(toks: Column, lo: int, hi: int) -> Column:
    """Array of ``struct(n, position, gram)`` for every order from ``lo`` to ``hi``."""
    def tagger(n: int):
        return lambda gram, i: F.struct(F.lit(n).alias("n"), i.alias("position"), gram.alias("gram"))

    parts = [F.transform(ngrams(toks, n), tagger(n)) for n in range(lo, hi + 1)]
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def contains_any(text: Column, terms: Sequence[str]) -> Column:
    """True when the lowercased text contains any lowercased term as a substring; NULL text is False."""
    lowered = F.lower(text)
    cond = F.lit(False)
    for term in terms:
        cond = cond | F.coalesce(lowered.contains(term.lower()), F.lit(False))
    return cond

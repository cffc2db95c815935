"""Tokenization and n-gram extraction for review text.

A *word* is a run of the letters a-z in the lowercased text, so digits, punctuation, emoji and accented
letters all separate words. A *token* is a word that is not a stop word. A *bigram* is two consecutive
tokens, so it can span removed stop words and sentence boundaries.

None of these expressions references its input inside a lambda body. The optimizer may inline the input,
which inside a lambda would re-tokenize the text for every word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starphrase.functions import ColumnOrName

# A bigram of two single letters, such as "x y", is noise.
MIN_BIGRAM_CHARS = 4


def normalize_text(text: ColumnOrName) -> Column:
    """Return the text's lowercased words joined by single spaces. Nulls are preserved."""
    return F.trim(F.regexp_replace(F.lower(text), "[^a-z]+", " "))


def tokenize(text: ColumnOrName) -> Column:
    """Split text into words, preserving order and duplicates. Null text returns an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit("[a-z]+"), 0
    )


def skip(items: ColumnOrName, count: Column | int) -> Column:
    """Drop the first ``count`` elements of an array."""
    return F.slice(items, count + 1, F.size(items))


def ngrams(tokens: ColumnOrName, n: int = 2) -> Column:
    """Return the space-joined n-grams of a token array, or an empty array if it has fewer than ``n`` tokens."""
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")
    ngram_count = F.greatest(F.size(tokens) - (n - 1), F.lit(0))
    phrases = F.slice(tokens, 1, ngram_count)
    for start in range(2, n + 1):
        next_tokens = F.slice(tokens, start, ngram_count)
        phrases = F.zip_with(
            phrases,
            next_tokens,
            lambda prefix, token: F.concat(prefix, F.lit(" "), token),
        )
    return phrases


def is_countable(bigram: ColumnOrName, min_chars: int = MIN_BIGRAM_CHARS) -> Column:
    """Return whether a bigram meets the minimum length to be counted."""
    return F.octet_length(bigram) >= min_chars


def bigrams(tokens: ColumnOrName) -> Column:
    """Return the bigrams that meet the minimum length, preserving order and duplicates."""
    return F.filter(ngrams(tokens, 2), lambda bigram: is_countable(bigram))


def sliding_window(items: ColumnOrName, column_names: list[str]) -> Column:
    """Explode an array into one row per element, holding that element and its successors, padded with nulls.

    Unlike a higher-order function, this generator supports whole-stage code generation, so it is the
    faster way to turn an array into rows of phrases.
    """
    shifted = [skip(items, offset) for offset in range(1, len(column_names))]
    return F.inline(F.arrays_zip(items, *shifted)).alias(*column_names)

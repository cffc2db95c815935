"""Side effects of stop-word removal: dropped negations and bigrams formed from non-adjacent words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starphrase.functions.text import sliding_window, tokenize
from starphrase.operators.phrases import filter_phrases
from starphrase.operators.reviews import with_rating
from starphrase.operators.terms import TermSet

# Words that negate what follows. The "t" left by tokenizing "doesn't" or "can't" also counts as one.
NEGATORS = ("no", "not", "nor", "never", "cannot")
NEGATION_WINDOW = 2
# Matches a word or a sentence terminator.
WORD_OR_BREAK = r"[a-z]+|[.!?\n]"


def count_negated_bigrams(
    reviews: DataFrame, stop: TermSet, min_negated: int = 2
) -> DataFrame:
    """Count, per rating, the bigram occurrences with a negator just before or between their tokens."""
    tokenized = with_rating(reviews).select(
        "rating", tokenize("content").alias("pieces")
    )
    prev_words = F.array_prepend("pieces", "")
    is_negator = F.zip_with(
        "pieces",
        prev_words,
        lambda word, prev_word: word.isin(*NEGATORS)
        | ((word == "t") & prev_word.endswith("n")),
    )
    spans = _extract_bigram_spans(
        tokenized.withColumn("marks", is_negator), stop, lookback=NEGATION_WINDOW
    )
    return (
        spans.groupBy("rating", "bigram")
        .agg(F.count("*").alias("count"), F.count_if("is_marked").alias("n_negated"))
        .filter(F.col("n_negated") >= min_negated)
        .withColumn("negated_share", F.col("n_negated") / F.col("count"))
    )


def count_gapped_bigrams(
    reviews: DataFrame, stop: TermSet, min_count: int = 5
) -> DataFrame:
    """Count, per rating, how often each common bigram is contiguous, spans stop words or spans sentences."""
    tokens = F.regexp_extract_all(F.lower("content"), F.lit(WORD_OR_BREAK), 0)
    tokenized = with_rating(reviews, required=["content"]).select(
        "rating", tokens.alias("pieces")
    )
    spans = _extract_bigram_spans(
        tokenized.withColumn("marks", F.transform("pieces", lambda token: token < "a")),
        stop,
    )
    is_adjacent = F.col("distance") == 1
    return (
        spans.groupBy("rating", "bigram")
        .agg(
            F.count("*").alias("count"),
            F.count_if(is_adjacent).alias("n_direct"),
            F.count_if(~is_adjacent & ~F.col("is_marked")).alias("n_across_stop_words"),
            F.count_if("is_marked").alias("n_across_sentences"),
        )
        .filter(F.col("count") >= min_count)
    )


def _extract_bigram_spans(df: DataFrame, stop: TermSet, lookback: int = 0) -> DataFrame:
    """Extract each bigram with the ``distance`` between its tokens and whether its span contains a flagged token.

    ``pieces`` holds a review's raw tokens (words and optionally punctuation), and ``marks`` holds a flag for
    each. A span covers the raw tokens between the bigram's two words, plus ``lookback`` tokens before the first.
    """
    is_content_word = F.zip_with(
        "pieces", "removed", lambda token, is_stop_word: (token >= "a") & ~is_stop_word
    )
    positions = F.array_compact(
        F.transform(is_content_word, lambda flag, position: F.when(flag, position))
    )
    indexed = stop.flag(df, "pieces", "removed").select(
        "rating", "pieces", "marks", positions.alias("places")
    )
    pairs = indexed.select(
        "rating", "pieces", "marks", sliding_window("places", ["first", "second"])
    )

    first_pos = F.col("first")
    second_pos = F.col("second")
    is_marked = F.array_contains(
        F.slice("marks", first_pos + 2, second_pos - first_pos - 1), True
    )
    for offset in range(1, lookback + 1):
        is_marked |= F.get("marks", first_pos - offset)
    return filter_phrases(
        pairs.filter(second_pos.isNotNull()).select(
            "rating",
            F.concat(
                F.get("pieces", first_pos), F.lit(" "), F.get("pieces", second_pos)
            ).alias("bigram"),
            (second_pos - first_pos).alias("distance"),
            is_marked.alias("is_marked"),
        )
    )

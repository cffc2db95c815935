"""The text pipeline shared by all phrase jobs: tokenize, remove stop words, extract bigrams and count them.

Every step before the count is row-local. Counts are partially aggregated before the shuffle, so even a phrase
that makes up a third of the data costs one shuffled row per task. With many groups per task, partial
aggregation saves little, so ``count_top_phrase_candidates`` shuffles the tokens instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starphrase.functions import ColumnOrName
from starphrase.functions.text import (
    MIN_BIGRAM_CHARS,
    is_countable,
    ngrams,
    sliding_window,
    tokenize,
)
from starphrase.operators.distribution import IS_SPLIT, TASK, assign_groups_to_tasks
from starphrase.operators.joins import join_null_safe
from starphrase.operators.ranking import top_n_per_group
from starphrase.operators.terms import TermSet


def remove_stopwords(
    df: DataFrame, words: ColumnOrName, stop_words: TermSet, out: str = "tokens"
) -> DataFrame:
    """Add the array column ``out`` with stop words removed from ``words``, preserving order and duplicates."""
    return stop_words.drop(df, words, out)


def with_tokens(
    df: DataFrame, stop_words: TermSet, text: str = "content", out: str = "tokens"
) -> DataFrame:
    """Tokenize a text column into the array column ``out``, removing stop words."""
    return remove_stopwords(df, tokenize(text), stop_words, out)


def explode_phrases(
    tokenized: DataFrame, keys: Sequence[str], once_per_row: bool = False
) -> DataFrame:
    """Return one row of ``keys`` and ``bigram`` for each pair of consecutive ``tokens``.

    Args:
        once_per_row: deduplicate bigrams within each review.
    """
    if once_per_row:
        with_bigrams = tokenized.select(*keys, ngrams("tokens").alias("phrases"))
        return with_bigrams.select(
            *keys, F.explode(F.array_distinct("phrases")).alias("bigram")
        )
    pairs = tokenized.select(*keys, sliding_window("tokens", ["first", "second"]))
    return pairs.filter(F.col("second").isNotNull()).select(
        *keys, F.concat("first", F.lit(" "), "second").alias("bigram")
    )


def filter_phrases(phrases: DataFrame, min_chars: int = MIN_BIGRAM_CHARS) -> DataFrame:
    """Drop rows whose ``bigram`` is too short to be meaningful."""
    return phrases.filter(is_countable("bigram", min_chars))


def extract_phrase_mentions(
    reviews: DataFrame,
    stop_words: TermSet,
    keys: Sequence[str],
    once_per_row: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Return one row of ``keys`` and ``bigram`` for each countable bigram in the reviews' content.

    Args:
        tasks: first repartition by ``TASK`` into this many partitions. Tokens are joined into a string to
            reduce shuffle size.
    """
    tokenized = with_tokens(reviews, stop_words)
    if tasks:
        serialized = tokenized.select(
            *keys, F.array_join("tokens", " ").alias("tokens")
        ).repartitionById(tasks, TASK)
        tokenized = serialized.withColumn("tokens", F.split("tokens", " "))
    return filter_phrases(explode_phrases(tokenized, keys, once_per_row))


def extract_token_mentions(
    reviews: DataFrame,
    stop_words: TermSet,
    keys: Sequence[str],
    once_per_row: bool = False,
    text: str = "content",
) -> DataFrame:
    """Return one row of ``keys`` and ``token`` for each token in a text column."""
    tokens = F.array_distinct("tokens") if once_per_row else wrap_for_explode("tokens")
    return with_tokens(reviews, stop_words, text).select(
        *keys, F.explode(tokens).alias("token")
    )


def wrap_for_explode(array_col: str) -> Column:
    """Wrap a computed array column in a no-op slice so that ``explode`` does not recompute it.

    Given a bare column, the optimizer infers a non-empty filter and pushes it down together with a copy of
    the whole text pipeline, which then runs three times per row. It does not do this for other expressions.
    """
    return F.slice(array_col, 1, F.size(array_col))


def count_phrases(
    reviews: DataFrame,
    stop_words: TermSet,
    keys: Sequence[str],
    once_per_row: bool = False,
    out: str = "count",
    tasks: int | None = None,
) -> DataFrame:
    """Count each bigram's occurrences per group or, with ``once_per_row``, the reviews that contain it."""
    mentions = extract_phrase_mentions(reviews, stop_words, keys, once_per_row, tasks)
    return mentions.groupBy(*keys, "bigram").agg(F.count("*").alias(out))


def count_top_phrase_candidates(
    reviews: DataFrame, stop_words: TermSet, keys: Sequence[str], n: int
) -> DataFrame:
    """Count bigrams like :func:`count_phrases`, but allow those outside a group's top ``n`` to be pruned.

    Each group's tokens go to one task, which counts and ranks them, so its counts are never shuffled.
    A group that is too large for one task is split, and all its partial counts are kept and summed.
    """
    assignment = assign_groups_to_tasks(reviews, keys, by="content")
    if assignment is None:
        return count_phrases(reviews, stop_words, keys)
    assigned_reviews, tasks = assignment
    counts = count_phrases(
        assigned_reviews, stop_words, [*keys, TASK, IS_SPLIT], tasks=tasks
    )
    # In a split group, each bigram gets its own window partition, so no partial count is pruned.
    window_keys = [F.when(F.col(IS_SPLIT), F.col("bigram")), *keys, TASK]
    return (
        top_phrases(counts, window_keys, n)
        .groupBy(*keys, "bigram")
        .agg(F.sum("count").alias("count"))
    )


def top_phrases(
    counts: DataFrame, keys: Sequence[ColumnOrName], n: int, by: str = "count"
) -> DataFrame:
    """Return each group's top ``n`` bigrams with their ``rank``. Ties are broken by ascending bigram."""
    return top_n_per_group(counts, keys, [F.desc(by), "bigram"], n)


def top_phrases_with_share(counts: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return :func:`top_phrases` with each bigram's ``share`` of its group's total count."""
    totals = counts.groupBy(*keys).agg(F.sum("count").alias("total"))
    return join_null_safe(top_phrases(counts, keys, n), totals, keys).select(
        *keys,
        "rank",
        "bigram",
        "count",
        (F.col("count") / F.col("total")).alias("share"),
    )

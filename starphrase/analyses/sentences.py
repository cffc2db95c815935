"""Sentence-level analyses: extractive summaries, pros and cons of mixed reviews, and per-feature sentiment."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starphrase.analyses.counts import APP_GROUP_KEYS
from starphrase.functions.ratings import EXTREME_RATINGS, NEGATIVE, POSITIVE
from starphrase.functions.text import ngrams, normalize_text
from starphrase.operators.joins import (
    broadcast_if_small,
    join_lookup,
    materialize_with_size,
)
from starphrase.operators.phrases import (
    extract_phrase_mentions,
    extract_token_mentions,
    top_phrases,
    with_tokens,
)
from starphrase.operators.ranking import first_per_group, top_n_per_group
from starphrase.operators.reviews import with_rating
from starphrase.operators.terms import TermSet
from starphrase.workspace import Scratch, materialize, materialize_with_totals

SENTENCE_END = "[.!?\n]"
MIXED_RATINGS = (2, 3, 4)
# Minimum absolute sum of token log-odds for a sentence to be classified as positive or negative.
MIN_POLARITY = 1
# Captures a sentence's one- or two-word subject, such as "dark theme" in "the dark theme is ugly".
SUBJECT_PATTERN = r"\b(?:the|your|its) ([a-z]+(?: [a-z]+)??) (?:is|are|was|were)\b"


def digest(reviews: DataFrame, stop_words: TermSet, n: int = 5) -> DataFrame:
    """Summarize each app with up to ``n`` one-star and ``n`` five-star sentences selected for bigram coverage.

    Runs greedy maximum coverage for all apps at once: each pass selects the sentence with the highest ``gain``,
    the total occurrence count of its bigrams that no previously selected sentence covers.
    """
    sentences = _get_distinct_sentences(
        with_rating(reviews, EXTREME_RATINGS, required=["app_name", "content"]),
        APP_GROUP_KEYS,
    )
    phrase_keys = [*APP_GROUP_KEYS, "bigram"]
    selected_by_pass = []
    with Scratch(reviews.sparkSession, "digest") as scratch:
        mentions = extract_phrase_mentions(
            sentences, stop_words, [*APP_GROUP_KEYS, "id", "copies"]
        )
        mentions = scratch.store(
            mentions.groupBy(*phrase_keys, "id").agg(F.sum("copies").alias("uses"))
        )
        weights = materialize_with_size(
            mentions.groupBy(*phrase_keys).agg(F.sum("uses").alias("weight"))
        )
        weighted_mentions = uncovered = scratch.store(
            join_lookup(mentions.drop("uses"), weights, phrase_keys, "weight")
        )
        for rank in range(1, n + 1):
            gains = sentences.join(
                uncovered.groupBy("id").agg(F.sum("weight").alias("gain")), "id"
            )
            top_sentences = first_per_group(
                gains, APP_GROUP_KEYS, [F.desc("gain"), F.length("content"), "content"]
            )
            selected_by_pass.append(
                scratch.store(top_sentences.withColumn("rank", F.lit(rank)))
            )
            selected = reduce(DataFrame.unionByName, selected_by_pass)
            if rank < n:
                covered = weighted_mentions.join(selected, "id", "left_semi").select(
                    *phrase_keys
                )
                uncovered = weighted_mentions.join(
                    broadcast_if_small(covered), phrase_keys, "left_anti"
                )

        totals = weights.rows.groupBy(*APP_GROUP_KEYS).agg(
            F.sum("weight").alias("total")
        )
        coverage = F.sum("gain").over(
            Window.partitionBy(*APP_GROUP_KEYS).orderBy("rank")
        ) / F.col("total")
        columns = [
            *APP_GROUP_KEYS,
            "rank",
            F.col("content").alias("sentence"),
            "unique_id",
            "gain",
            coverage.alias("coverage"),
        ]
        return materialize(selected.join(totals, list(APP_GROUP_KEYS)).select(*columns))


def extract_pros_and_cons(
    reviews: DataFrame, stop_words: TermSet, n: int = 10
) -> DataFrame:
    """Return each app's top bigrams in the positive and in the negative sentences of two- to four-star reviews."""
    classified = _classify_sentence_polarity(
        with_rating(reviews, MIXED_RATINGS, required=["app_name", "content"]),
        reviews,
        stop_words,
    )
    mentions = extract_phrase_mentions(
        classified, stop_words, ["app_name", "side", "copies"]
    )
    counts = mentions.groupBy("app_name", "side", "bigram").agg(
        F.sum("copies").alias("count")
    )
    return top_phrases(counts, ["app_name", "side"], n).select(
        "app_name", "side", "rank", "bigram", "count"
    )


def feature_opinions(
    reviews: DataFrame, stop_words: TermSet, min_count: int = 3, n_words: int = 3
) -> DataFrame:
    """Count positive and negative sentences per app and feature, and list their most frequent sentiment words.

    A feature is one or two tokens that occur as a sentence's subject at least ``min_count`` times; it is then
    matched in any position. Polarity is classified per sentence, so one review can contribute to both counts.
    """
    subjects = reviews.select(
        F.explode(
            F.regexp_extract_all(F.lower("content"), F.lit(SUBJECT_PATTERN), 1)
        ).alias("feature")
    )
    features = TermSet.from_table(
        subjects.groupBy("feature").count().filter(F.col("count") >= min_count),
        "feature",
    )

    classified = with_tokens(
        _classify_sentence_polarity(
            with_rating(reviews, required=["app_name", "content"]), reviews, stop_words
        ),
        stop_words,
    )
    classified = features.keep(classified, ngrams("tokens"), "pairs")
    # Exclude the tokens of matched two-word features so they are not also counted as one-word features.
    classified = features.keep(
        classified,
        F.array_except("tokens", F.split(F.array_join("pairs", " "), " ")),
        "singles",
    )
    feature = F.explode(F.array_union("pairs", "singles")).alias("feature")
    mentions = materialize(
        classified.select("app_name", "side", "copies", "telling", feature)
    )
    words = mentions.withColumn(
        "word", F.explode(F.array_except("telling", F.split("feature", " ")))
    )
    words = words.groupBy("app_name", "feature", "side", "word").agg(
        F.sum("copies").alias("n")
    )
    top_words = top_n_per_group(
        words, ["app_name", "feature", "side"], [F.desc("n"), "word"], n_words
    )

    count_aggs, word_aggs = [], []
    for polarity, count_col, words_col in (
        ("pro", "n_praised", "praise_words"),
        ("con", "n_criticised", "complaint_words"),
    ):
        count_aggs.append(
            F.sum(
                F.when(F.col("side") == polarity, F.col("copies")).otherwise(0)
            ).alias(count_col)
        )
        ranked = F.sort_array(
            F.collect_list(F.when(F.col("side") == polarity, F.struct("rank", "word")))
        )
        word_aggs.append(
            F.nullif(F.array_join(ranked["word"], ", "), F.lit("")).alias(words_col)
        )
    keys = ["app_name", "feature"]
    return (
        mentions.groupBy(*keys)
        .agg(*count_aggs)
        .join(top_words.groupBy(*keys).agg(*word_aggs), keys, "left")
    )


def _get_distinct_sentences(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split ``content`` into normalized sentences and deduplicate them within each group.

    Each sentence is returned as ``content``, with an ``id``, its count (``copies``) and its lowest ``unique_id``.
    """
    raw_sentences = df.select(
        *keys, "unique_id", F.explode(F.split("content", SENTENCE_END)).alias("piece")
    )
    sentences = raw_sentences.groupBy(*keys, normalize_text("piece").alias("content"))
    sentences = sentences.agg(
        F.count("*").alias("copies"), F.min("unique_id").alias("unique_id")
    )
    return materialize(sentences.withColumn("id", F.monotonically_increasing_id()))


def _classify_sentence_polarity(
    df: DataFrame, training_df: DataFrame, stop_words: TermSet
) -> DataFrame:
    """Label each app's sentences as pro or con (``side``), using token log-odds from one-star and five-star reviews.

    Neutral sentences are dropped. ``telling`` holds the tokens that individually reach ``MIN_POLARITY`` for that label.
    """
    token_counts = extract_token_mentions(
        with_rating(training_df, EXTREME_RATINGS), stop_words, ["rating"]
    ).groupBy("token")
    token_counts = token_counts.agg(
        F.count_if(F.col("rating") == NEGATIVE).alias("bad"),
        F.count_if(F.col("rating") == POSITIVE).alias("good"),
    )
    token_counts, totals = materialize_with_totals(
        token_counts, bad=F.sum(F.col("bad") + 1), good=F.sum(F.col("good") + 1)
    )
    odds = ((F.col("good") + 1.0) * F.lit(totals["bad"])) / (
        (F.col("bad") + 1.0) * F.lit(totals["good"])
    )
    weights = token_counts.select(
        "token",
        (F.col("bad") + F.col("good")).alias("uses"),
        F.log(odds).alias("weight"),
    )

    sentences = _get_distinct_sentences(df, ["app_name"])
    weighted_tokens = join_lookup(
        extract_token_mentions(sentences, stop_words, ["id"]),
        weights,
        ["token"],
        "uses",
    )
    polarity_score = F.round(F.sum("weight"), 6)
    positive_tokens, negative_tokens = (
        F.collect_set(F.when(sign * F.col("weight") >= MIN_POLARITY, F.col("token")))
        for sign in (1, -1)
    )
    polarities = weighted_tokens.groupBy("id").agg(
        F.when(polarity_score >= MIN_POLARITY, "pro")
        .when(polarity_score <= -MIN_POLARITY, "con")
        .alias("side"),
        F.when(polarity_score > 0, positive_tokens)
        .otherwise(negative_tokens)
        .alias("telling"),
    )
    return sentences.join(polarities.filter(F.col("side").isNotNull()), "id")

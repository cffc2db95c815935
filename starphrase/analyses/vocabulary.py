"""Vocabulary maintenance: stop-word impact, stop-word suggestions and misspelling detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starphrase.functions.names import split_name_words
from starphrase.functions.numbers import exact_product
from starphrase.functions.ratings import NEGATIVE, POSITIVE
from starphrase.functions.text import sliding_window, tokenize
from starphrase.operators.joins import broadcast_if_small
from starphrase.operators.phrases import extract_token_mentions
from starphrase.operators.ranking import first_per_group
from starphrase.operators.reviews import with_rating
from starphrase.operators.stop_words import global_stop_words
from starphrase.operators.terms import TermSet
from starphrase.workspace import materialize

# A filler word appears in at least 1/200 of the one-star and five-star reviews, and its rate in either
# rating is at most 3/2 of its rate in the other.
FILLER_ONE_IN = 200
FILLER_RATIO = (3, 2)
# A brand word is part of the reviewed app's name in at least 3, and at least 1/3, of the reviews containing it.
BRAND_MIN_ROWS = 3
BRAND_ONE_IN = 3


def compute_stop_word_impact(reviews: DataFrame, stop_lists: DataFrame) -> DataFrame:
    """Return each stop word with the lists that contain it and the number of occurrences and reviews it affects."""
    matched = global_stop_words(stop_lists).keep(
        with_rating(reviews), tokenize("content"), "removed"
    )
    # Sorting makes a review's duplicate words adjacent, so counting the last of each run counts the review once.
    sorted_words = matched.select("rating", F.sort_array("removed").alias("removed"))
    is_last = ~F.col("word").eqNullSafe(F.col("following"))
    aggregations = {
        "n_occurrences": F.count("*"),
        "n_rows": F.count_if(is_last),
        "n_negative": F.count_if(is_last & (F.col("rating") == NEGATIVE)),
        "n_positive": F.count_if(is_last & (F.col("rating") == POSITIVE)),
    }
    counts = (
        sorted_words.select("rating", sliding_window("removed", ["word", "following"]))
        .groupBy("word")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    lists_by_word = stop_lists.groupBy(F.lower("word").alias("word")).agg(
        F.array_join(F.sort_array(F.collect_set("list_name")), ",").alias("lists")
    )
    return lists_by_word.join(counts, "word", "left").fillna(0, list(aggregations))


def suggest_stop_words(reviews: DataFrame, stop: TermSet) -> DataFrame:
    """Suggest stop words: ``filler`` used at similar rates in one-star and five-star reviews, and ``brand`` names."""
    rated_reviews = with_rating(reviews).withColumn(
        "own_words", split_name_words("app_name")
    )
    rating_counts = [
        F.count_if(F.col("rating") == NEGATIVE).alias("n_negative"),
        F.count_if(F.col("rating") == POSITIVE).alias("n_positive"),
    ]
    total_negative, total_positive = rated_reviews.agg(*rating_counts).first()
    is_in_app_name = F.array_contains("own_words", F.col("token"))
    token_counts = (
        extract_token_mentions(
            rated_reviews, stop, ["rating", "own_words"], once_per_row=True
        )
        .groupBy("token")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_in_app_name).alias("n_own"),
            *rating_counts,
        )
    )

    scaled_rates = [
        exact_product("n_negative", F.lit(total_positive)),
        exact_product("n_positive", F.lit(total_negative)),
    ]
    numerator, denominator = FILLER_RATIO
    is_filler = (
        (
            FILLER_ONE_IN * (F.col("n_negative") + F.col("n_positive"))
            >= total_negative + total_positive
        )
        & (F.least(*scaled_rates) > 0)
        & (
            denominator * F.greatest(*scaled_rates)
            <= numerator * F.least(*scaled_rates)
        )
    )
    is_brand = (F.col("n_own") >= BRAND_MIN_ROWS) & (
        BRAND_ONE_IN * F.col("n_own") >= F.col("n_rows")
    )
    reasons = F.array_compact(
        F.array(F.when(is_filler, "filler"), F.when(is_brand, "brand"))
    )
    return token_counts.select("token", F.explode(reasons).alias("reason"), "n_rows")


def find_misspellings(
    reviews: DataFrame, stop: TermSet, min_letters: int = 5, min_ratio: int = 20
) -> DataFrame:
    """Find tokens at edit distance 1 from a token at least ``min_ratio`` times as frequent.

    To avoid an all-pairs comparison, each token generates a wildcard pattern per position as a blocking key:
    tokens that share a pattern are one edit apart. Only pattern hashes and token IDs are shuffled, regardless
    of token length, and each match is verified by Levenshtein distance. A pattern is shared by at most
    27 tokens for each of its letters.
    """
    if min_ratio < 2:
        raise ValueError(f"min_ratio must be at least 2, not {min_ratio}")
    long_tokens = extract_token_mentions(reviews, stop, []).filter(
        F.octet_length("token") >= min_letters
    )
    counts = (
        long_tokens.groupBy("token").count().withColumn("letters", F.length("token"))
    )
    counts = materialize(counts.withColumn("id", F.monotonically_increasing_id()))
    common = counts.filter(F.col("count") >= min_ratio)

    replaced = _hash_edited_token("?", 1)
    inserted = _hash_edited_token("?", 0)
    deleted = _hash_edited_token("", 1)
    canonical_keys = _explode_edit_positions(common).select(
        F.explode(F.array(replaced, inserted, deleted)), "id", "count"
    )
    candidate_lengths = common.select(
        F.explode(F.sequence(F.col("letters") - 1, F.col("letters") + 1)).alias(
            "letters"
        )
    )
    variant_keys = _explode_edit_positions(
        counts.join(
            broadcast_if_small(candidate_lengths.distinct()), "letters", "left_semi"
        )
    )
    variant_keys = variant_keys.select(
        F.when(F.col("place") <= F.col("letters"), replaced).otherwise(deleted),
        "id",
        "count",
    )

    def rename_columns(df: DataFrame, first_col: str, prefix: str) -> DataFrame:
        return df.toDF(first_col, f"{prefix}_id", f"{prefix}_count")

    candidates = rename_columns(variant_keys, "form", "variant").join(
        rename_columns(canonical_keys.distinct(), "form", "canonical"), "form"
    )
    candidates = (
        candidates.filter(
            F.col("canonical_count") >= min_ratio * F.col("variant_count")
        )
        .drop("form")
        .distinct()
    )
    for side in ("variant", "canonical"):
        candidates = candidates.join(
            rename_columns(counts.select("token", "id", "count"), side, side),
            [f"{side}_id", f"{side}_count"],
        )
    confirmed = candidates.filter(F.levenshtein("variant", "canonical", 1) == 1)
    best_matches = first_per_group(
        confirmed, ["variant_id"], [F.desc("canonical_count"), "canonical"]
    )
    return best_matches.select(
        "variant", "canonical", "variant_count", "canonical_count"
    )


def _explode_edit_positions(tokens: DataFrame) -> DataFrame:
    return tokens.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.col("letters") + 1))
    )


def _hash_edited_token(replacement: str, n_removed: int) -> Column:
    """Hash the token after editing it at ``place``. Uses bytes because character offsets require a linear scan."""
    return F.xxhash64(
        F.overlay(
            F.col("token").cast("binary"),
            F.lit(replacement.encode()),
            "place",
            F.lit(n_removed),
        )
    )

"""Phrase statistics beyond raw counts: rating distribution, polarity, collocation strength and reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starphrase.functions.ratings import (
    EXTREME_RATINGS,
    NEGATIVE,
    POSITIVE,
    STARS,
    lookup_by_rating,
)
from starphrase.operators.joins import SizedTable, join_lookup, materialize_with_size
from starphrase.operators.phrases import (
    count_phrases,
    extract_phrase_mentions,
    top_phrases,
)
from starphrase.operators.reviews import with_rating
from starphrase.operators.terms import TermSet
from starphrase.workspace import materialize, materialize_with_totals

# Critical z-score for a two-sided test at the 5% significance level.
SIGNIFICANT_Z = 1.96


def compute_rating_distribution(
    reviews: DataFrame, stop_words: TermSet, min_count: int = 10
) -> DataFrame:
    """Return the distribution of each frequent bigram's occurrences across the five star ratings."""
    count_cols = [f"n{rating}" for rating in STARS]
    distribution = (
        extract_phrase_mentions(with_rating(reviews, STARS), stop_words, ["rating"])
        .groupBy("bigram")
        .agg(
            *[
                F.count_if(F.col("rating") == rating).alias(name)
                for rating, name in zip(STARS, count_cols)
            ],
            F.count("*").alias("count"),
            F.avg("rating").alias("mean_rating"),
        )
    )
    top_rating = F.array_position(F.array(*count_cols), F.greatest(*count_cols)).cast(
        "int"
    )
    return distribution.filter(F.col("count") >= min_count).withColumn(
        "top_rating", top_rating
    )


def compute_polarity_scores(
    reviews: DataFrame, stop_words: TermSet, min_count: int = 10
) -> DataFrame:
    """Return each frequent bigram's smoothed five-star versus one-star log odds ratio, with its z-score."""
    counts, totals = materialize_with_totals(
        extract_phrase_mentions(
            with_rating(reviews, EXTREME_RATINGS), stop_words, ["rating"]
        )
        .groupBy("bigram")
        .agg(
            F.count_if(F.col("rating") == NEGATIVE).alias("n_negative"),
            F.count_if(F.col("rating") == POSITIVE).alias("n_positive"),
        ),
        n_negative=F.sum("n_negative"),
        n_positive=F.sum("n_positive"),
    )
    smoothed = {name: F.col(name) + 0.5 for name in totals}
    odds = {
        name: smoothed[name] / ((total or 0) - F.col(name) + 0.5)
        for name, total in totals.items()
    }
    log_odds = F.log(odds["n_positive"] / odds["n_negative"])
    z = log_odds / F.sqrt(1 / smoothed["n_negative"] + 1 / smoothed["n_positive"])
    polarity = (
        F.when(z >= SIGNIFICANT_Z, "positive")
        .when(z <= -SIGNIFICANT_Z, "negative")
        .otherwise("mixed")
    )
    frequent = counts.filter(F.col("n_negative") + F.col("n_positive") >= min_count)
    return frequent.withColumns({"log_odds": log_odds, "z": z, "polarity": polarity})


def find_collocations(
    reviews: DataFrame, stop_words: TermSet, min_count: int = 5
) -> DataFrame:
    """Score frequent bigrams by pointwise mutual information (PMI), the log of observed over expected count."""
    counts, totals = materialize_with_totals(
        count_phrases(reviews, stop_words, []), n_all=F.sum("count")
    )
    pairs = counts.withColumns(
        {
            "first": F.substring_index("bigram", " ", 1),
            "second": F.substring_index("bigram", " ", -1),
        }
    )
    frequent = pairs.filter(F.col("count") >= min_count)
    for token_col in ("first", "second"):
        marginals = pairs.groupBy(token_col).agg(
            F.sum("count").alias(f"n_{token_col}"), F.max("count").alias("largest")
        )
        marginal_lookup = marginals.filter(F.col("largest") >= min_count).drop(
            "largest"
        )
        frequent = join_lookup(frequent, marginal_lookup, [token_col], f"n_{token_col}")
    pmi = F.log(
        F.col("count") / F.col("n_first") * F.lit(totals["n_all"]) / F.col("n_second")
    )
    return frequent.select("bigram", "count", "n_first", "n_second", pmi.alias("pmi"))


def reach(reviews: DataFrame, stop_words: TermSet, n: int = 200) -> DataFrame:
    """Return the top ``n`` one-star and five-star bigrams by distinct reviews, with author, app and vote counts.

    Duplicate rows and repeats within a review count once. A distinct count shuffles every mention, so it is
    computed only for bigrams that can make the top ``n``: first for those with the most occurrences, then for any
    other whose occurrence count is at least the ``n``-th highest review count among those.
    """
    eligible = with_rating(reviews, EXTREME_RATINGS, required=["review_id"])
    occurrences = materialize(count_phrases(eligible, stop_words, ["rating"]))
    initial_candidates = top_phrases(occurrences, ["rating"], 2 * n).drop("rank")
    reach_stats = materialize(
        _compute_phrase_reach(initial_candidates, eligible, stop_words)
    )

    cutoff_rows = top_phrases(reach_stats, ["rating"], n, by="n_reviews").filter(
        F.col("rank") == n
    )
    thresholds = dict.fromkeys(EXTREME_RATINGS, 0) | {
        row.rating: row.n_reviews for row in cutoff_rows.collect()
    }
    candidates = occurrences.filter(F.col("count") >= lookup_by_rating(thresholds))
    remaining_candidates = materialize_with_size(
        candidates.join(reach_stats, ["rating", "bigram"], "left_anti")
    )
    if remaining_candidates.n_rows:
        reach_stats = reach_stats.unionByName(
            _compute_phrase_reach(remaining_candidates, eligible, stop_words)
        )
    ranked = top_phrases(reach_stats, ["rating"], n, by="n_reviews")
    return ranked.select(
        "rating", "rank", "bigram", "n_reviews", "n_authors", "n_apps", "votes"
    )


def _compute_phrase_reach(
    candidates: DataFrame | SizedTable, reviews: DataFrame, stop_words: TermSet
) -> DataFrame:
    """Count distinct reviews, authors and apps per candidate, and sum each review's maximum vote count."""
    phrase_keys = ["rating", "bigram"]
    count_aliases = {
        "review_id": "n_reviews",
        "author_id": "n_authors",
        "app_name": "n_apps",
    }
    mentions = join_lookup(
        extract_phrase_mentions(
            reviews, stop_words, ["rating", *count_aliases, "thumbs_up"]
        ),
        candidates,
        phrase_keys,
        "count",
    )
    deduplicated = mentions.groupingSets(
        [[*phrase_keys, id_col] for id_col in count_aliases],
        *phrase_keys,
        *count_aliases,
    ).agg(F.max(F.coalesce("thumbs_up", F.lit(0))).alias("votes"))
    return deduplicated.groupBy(*phrase_keys).agg(
        *[F.count(id_col).alias(name) for id_col, name in count_aliases.items()],
        F.sum(F.when(F.col("review_id").isNotNull(), F.col("votes"))).alias("votes"),
    )

"""Product feedback analyses: classify complaints into themes using issue terms, and extract feature requests."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starphrase.functions.ratings import STARS, valid_rating_or_null
from starphrase.operators.joins import join_lookup, materialize_with_size
from starphrase.operators.matching import TermMatcher
from starphrase.operators.phrases import (
    wrap_for_explode,
    extract_token_mentions,
    with_tokens,
)
from starphrase.operators.ranking import top_n_per_group
from starphrase.operators.reviews import filter_complaints, with_rating
from starphrase.operators.terms import TermSet
from starphrase.workspace import keep, materialize

# Regular expressions for phrases that introduce a feature request.
FEATURE_REQUEST_PATTERNS = (
    "(?:please|pls|plz|should|can you|could you) add",
    "bring back",
    "wish (?:it had|there was|there were)",
    "would (?:like|love) to (?:have|see)",
)


def count_complaints_by_theme(reviews: DataFrame, terms: DataFrame) -> DataFrame:
    """Count one-star reviews per app and theme, with subtotals per ``kind`` (null ``theme``).

    A review counts once per group regardless of how many terms it matches, but may belong to multiple groups.
    """
    complaints = filter_complaints(reviews, required=["app_name"])
    mentions = TermMatcher(terms).match(complaints, ["unique_id", "app_name"])
    kind_keys = ["app_name", "kind"]
    theme_counts = mentions.groupingSets(
        [[*kind_keys, "theme"], kind_keys], *kind_keys, "theme"
    ).agg(F.count_distinct("unique_id").alias("n_rows"))
    app_totals = complaints.groupBy("app_name").agg(F.count("*").alias("total"))
    share = (F.col("n_rows") / F.col("total")).alias("share")
    return theme_counts.join(app_totals, "app_name").select(
        *kind_keys, "theme", "n_rows", share
    )


def estimate_theme_rating_impact(reviews: DataFrame, terms: DataFrame) -> DataFrame:
    """Compare the mean rating of reviews that do and do not mention each theme, per app.

    ``stars_lost`` is how much the app's mean rating would rise if reviews mentioning the theme were rated like
    the rest, so it reflects both the frequency and the severity of an issue.
    """
    rated_reviews = with_rating(reviews, STARS, required=["app_name"])
    agg_exprs = [F.count("*").alias("n_rows"), F.sum("rating").alias("stars")]
    mentions = TermMatcher(terms.select("term", "theme")).match(
        rated_reviews, ["unique_id", "app_name", "rating"]
    )
    theme_totals = (
        mentions.drop("term").distinct().groupBy("app_name", "theme").agg(*agg_exprs)
    )
    app_totals = (
        rated_reviews.groupBy("app_name")
        .agg(*agg_exprs)
        .toDF("app_name", "all_rows", "all_stars")
    )
    mean_without = F.try_divide(
        F.col("all_stars") - F.col("stars"), F.col("all_rows") - F.col("n_rows")
    )
    return theme_totals.join(app_totals, "app_name").select(
        "app_name",
        "theme",
        "n_rows",
        (F.col("stars") / F.col("n_rows")).alias("mean_with"),
        mean_without.alias("mean_without"),
        (mean_without - F.col("all_stars") / F.col("all_rows")).alias("stars_lost"),
    )


def extract_feature_requests(
    reviews: DataFrame, stop: TermSet, n: int = 5
) -> DataFrame:
    """Return each app's ``n`` most frequent feature requests.

    A request consists of the tokens between a trigger phrase such as "please add" and the end of the clause.
    """
    clauses = F.regexp_extract_all(
        F.lower("content"),
        F.lit(rf"\b(?:{'|'.join(FEATURE_REQUEST_PATTERNS)}) ([^.,;!?\n]*)"),
        1,
    )
    review_clauses = with_rating(reviews, required=["app_name"]).withColumn(
        "clause", F.explode(clauses)
    )
    requests = with_tokens(review_clauses, stop, "clause").select(
        "unique_id", "app_name", "rating", F.array_join("tokens", " ").alias("request")
    )
    counts = (
        requests.filter(F.col("request") != "")
        .distinct()
        .groupBy("app_name", "request")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(valid_rating_or_null("rating")).alias("mean_rating"),
        )
    )
    ranked = top_n_per_group(counts, ["app_name"], [F.desc("n_rows"), "request"], n)
    return ranked.select("app_name", "rank", "request", "n_rows", "mean_rating")


def expand_terms(
    reviews: DataFrame,
    terms: DataFrame,
    stop: TermSet,
    min_support: int = 3,
    min_share: float = 0.5,
) -> DataFrame:
    """Expand each theme's seed tokens by co-occurrence in one-star reviews, recording the distance in ``hops``.

    There is an edge from token A to token B if they co-occur in at least ``min_support`` reviews and in at least
    ``min_share`` of the reviews containing B. The breadth-first search counts co-occurrences only for the
    current frontier, so the full table of token pairs is never built.
    """
    token_sets = with_tokens(filter_complaints(reviews), stop).groupBy(
        F.sort_array(F.array_distinct("tokens")).alias("tokens")
    )
    token_sets = materialize(token_sets.agg(F.count("*").alias("copies")))
    tokens = token_sets.select("copies", F.explode("tokens").alias("token"))
    doc_freq = materialize(tokens.groupBy("token").agg(F.sum("copies").alias("n_rows")))
    seeds = (
        extract_token_mentions(terms, stop, ["theme"], text="term")
        .distinct()
        .join(doc_freq, "token")
    )
    # Prune tokens below the minimum support, since they cannot have incoming or outgoing edges.
    frequent_tokens = materialize_with_size(
        doc_freq.filter(F.col("n_rows") >= min_support)
    )
    baskets = materialize(
        TermSet.from_table(frequent_tokens.rows, "token").keep(
            token_sets, "tokens", "tokens"
        )
    )

    visited = frontier = keep(
        seeds.select("theme", "token", F.lit(0).alias("hops"), "n_rows"), "terms"
    )
    for hops in count(1):
        cooccurrences = (
            TermSet.from_table(frontier, "token")
            .keep(baskets, "tokens", "sources")
            .select(
                "copies",
                "tokens",
                F.explode(wrap_for_explode("sources")).alias("source"),
            )
            .select("copies", "source", F.explode("tokens").alias("token"))
            .groupBy("source", "token")
            .agg(F.sum("copies").alias("n_both"))
        )
        candidate_edges = join_lookup(
            cooccurrences.filter(F.col("n_both") >= min_support),
            frequent_tokens,
            ["token"],
            "n_rows",
        )
        new_tokens = (
            frontier.select("theme", F.col("token").alias("source"))
            .join(
                candidate_edges.filter(F.col("n_both") >= min_share * F.col("n_rows")),
                "source",
            )
            .join(visited.select("theme", "token"), ["theme", "token"], "left_anti")
            .select("theme", "token", F.lit(hops).alias("hops"), "n_rows")
        )
        frontier = keep(new_tokens.distinct(), "terms")
        if frontier.isEmpty():
            break
        visited = visited.unionByName(frontier)
    return visited

"""Review selection for manual inspection: examples of top phrases, stratified sampling and BM25 search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starphrase.analyses.counts import APP_GROUP_KEYS
from starphrase.functions.ratings import EXTREME_RATINGS, STARS
from starphrase.operators.joins import broadcast_if_small
from starphrase.operators.phrases import (
    count_phrases,
    extract_phrase_mentions,
    extract_token_mentions,
    top_phrases,
    with_tokens,
)
from starphrase.operators.ranking import first_per_group, top_n_per_group
from starphrase.operators.reviews import with_rating
from starphrase.operators.terms import TermSet
from starphrase.workspace import materialize, materialize_with_totals

# Standard BM25 parameters: term-frequency saturation and length normalization.
BM25_K1 = 1.2
BM25_B = 0.75


def get_helpful_examples(
    reviews: DataFrame, stop_words: TermSet, n_phrases: int = 10, n_examples: int = 3
) -> DataFrame:
    """Return the most helpful reviews containing each top one-star and five-star bigram, deduplicated by text."""
    eligible = with_rating(reviews, EXTREME_RATINGS, required=["content"])
    top_bigrams = broadcast_if_small(
        top_phrases(
            count_phrases(eligible, stop_words, ["rating"]), ["rating"], n_phrases
        )
    )
    review_cols = ["unique_id", "app_name", "thumbs_up", "content"]
    # Join directly after the explode, so a review's text is copied only for the top bigrams it contains.
    mentions = extract_phrase_mentions(
        eligible, stop_words, ["rating", *review_cols], once_per_row=True
    ).join(top_bigrams, ["rating", "bigram"])

    helpfulness_order = [F.desc_nulls_last("thumbs_up"), "unique_id"]
    deduplicated = first_per_group(
        mentions, ["rating", "rank", "content"], helpfulness_order
    )
    examples = top_n_per_group(
        deduplicated, ["rating", "rank"], helpfulness_order, n_examples, "example_no"
    )
    return examples.select("rating", "rank", "bigram", "example_no", *review_cols)


def stratified_sample(reviews: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` reviews with text per app and star rating, weighted by inverse sampling probability.

    The reviews with the lowest hash of their id are selected, so the sample does not depend on row order.
    """
    eligible = with_rating(reviews, STARS, required=["app_name", "content"]).select(
        "unique_id", *APP_GROUP_KEYS, "content"
    )
    sampled = top_n_per_group(
        eligible,
        APP_GROUP_KEYS,
        [F.xxhash64(F.lit(seed), "unique_id"), "unique_id"],
        size,
    )
    group_sizes = eligible.groupBy(*APP_GROUP_KEYS).agg(F.count("*").alias("n_group"))
    weight = F.col("n_group") / F.least("n_group", F.lit(size))
    return sampled.join(group_sizes, list(APP_GROUP_KEYS)).select(
        *eligible.columns, "n_group", weight.alias("weight")
    )


def search_by_theme(
    reviews: DataFrame, terms: DataFrame, stop_words: TermSet, n: int = 20
) -> DataFrame:
    """Return the top ``n`` reviews by BM25 score for each theme, using the theme's tokenized terms as the query.

    The text is scanned once. Only each review's length and matching query tokens are kept for scoring.
    """
    queries = materialize(
        extract_token_mentions(terms, stop_words, ["theme"], text="term").distinct()
    )
    matched = TermSet.from_table(queries, "token").keep(
        with_tokens(reviews, stop_words), "tokens", "hits"
    )
    documents, corpus_stats = materialize_with_totals(
        matched.select("unique_id", F.size("tokens").alias("length"), "hits"),
        n_documents=F.count_if(F.col("length") > 0),
        mean_length=F.avg(F.nullif("length", F.lit(0))),
    )
    postings = documents.withColumn("token", F.explode(F.array_distinct("hits")))
    doc_freq = F.count("*")
    idf = postings.groupBy("token").agg(
        F.log(
            1 + (corpus_stats["n_documents"] - doc_freq + 0.5) / (doc_freq + 0.5)
        ).alias("idf")
    )

    term_freq = F.size("hits") - F.size(F.array_remove("hits", F.col("token")))
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * F.col("length") / F.lit(corpus_stats["mean_length"])
    )
    scores = (
        postings.join(broadcast_if_small(queries.join(idf, "token")), "token")
        .groupBy("theme", "unique_id")
        .agg(
            F.sum(
                F.col("idf") * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)
            ).alias("relevance")
        )
    )
    ranked = top_n_per_group(
        scores, ["theme"], [F.round("relevance", 6).desc(), "unique_id"], n
    )
    return ranked.select("theme", "rank", "unique_id", "relevance")

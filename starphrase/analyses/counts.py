"""Phrase frequency counts by star rating and by app."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starphrase.functions.ratings import STARS, lookup_by_rating
from starphrase.functions.text import bigrams, is_countable, sliding_window, tokenize
from starphrase.operators.joins import join_null_safe, materialize_with_size
from starphrase.operators.phrases import (
    count_top_phrase_candidates,
    count_phrases,
    remove_stopwords,
    top_phrases,
    with_tokens,
)
from starphrase.operators.ranking import top_k, top_n_per_group
from starphrase.operators.reviews import drop_incomplete, drop_short_text, with_rating
from starphrase.operators.terms import TermSet
from starphrase.workspace import Scratch, materialize

GLOBAL_REPORT_ROWS = 1000
APP_REPORT_RANKS = 10
APP_GROUP_KEYS = ("app_name", "rating")
# Largest rank limit that Spark pushes below the shuffle by default. Affects performance only, not results.
LEADING_BIGRAMS = 1000


def get_global_sort_order() -> list[Column]:
    """Return the global report's sort order: count descending, then rating (nulls first) and bigram ascending."""
    return [F.desc("count"), F.asc_nulls_first("rating"), F.asc("bigram")]


def count_bigrams_by_rating(reviews: DataFrame, stop: TermSet) -> DataFrame:
    """Count bigram occurrences per rating. Missing or out-of-range ratings are grouped separately."""
    return count_phrases(with_rating(reviews, required=["content"]), stop, ["rating"])


def count_bigrams_by_app(
    reviews: DataFrame, stop: TermSet, leading: int | None = None
) -> DataFrame:
    """Count bigram occurrences per app and rating, excluding reviews without an app.

    Args:
        leading: number of top bigrams required per group. If set, lower-ranked bigrams may be omitted.
    """
    if leading:
        # Null content yields no bigrams, and filtering on it would scan the whole column just to compute group sizes.
        return count_top_phrase_candidates(
            with_rating(reviews, required=["app_name"]), stop, APP_GROUP_KEYS, leading
        )
    return count_phrases(
        with_rating(reviews, required=["content", "app_name"]), stop, APP_GROUP_KEYS
    )


def build_global_report(
    counts_df: DataFrame, k: int = GLOBAL_REPORT_ROWS, rank: str | None = None
) -> DataFrame:
    """Return the top ``k`` rows by count across all ratings, adding a rank column named ``rank`` if given."""
    return top_k(counts_df, get_global_sort_order(), k, rank)


def build_app_report(counts_df: DataFrame, n: int = APP_REPORT_RANKS) -> DataFrame:
    """Return the ``n`` most frequent bigrams per app and rating."""
    return top_phrases(counts_df, APP_GROUP_KEYS, n).select(
        *APP_GROUP_KEYS, "rank", "bigram", "count"
    )


def tokenized_reviews(reviews: DataFrame, stop: TermSet) -> DataFrame:
    """Return each review's cleaned text, space-delimited tokens and ``|``-delimited bigrams."""
    words_df = drop_short_text(with_rating(reviews)).select(
        "unique_id", "rating", tokenize("content").alias("words")
    )
    return remove_stopwords(words_df, "words", stop).select(
        "unique_id",
        "rating",
        F.array_join("words", " ").alias("clean_text"),
        F.size("words").alias("n_words"),
        F.array_join("tokens", " ").alias("tokens"),
        F.array_join(bigrams("tokens"), "|").alias("bigrams"),
    )


def get_top_ngrams(
    reviews: DataFrame, stop: TermSet, max_tokens: int = 4, n: int = 50
) -> DataFrame:
    """Return the ``n`` most frequent n-grams per star rating and length, with exact counts.

    Unigrams and bigrams are counted in full. The bigram counts then prune most longer n-grams before the shuffle.
    """
    tokenized_df = with_tokens(with_rating(reviews, STARS), stop)
    texts_df = materialize(
        tokenized_df.select("rating", F.array_join("tokens", " ").alias("text"))
    )
    lengths = range(1, max_tokens + 1)
    short_df = _count_ngrams(texts_df, lengths[:2])
    if max_tokens <= 2:
        return _rank_ngrams(short_df, n)
    with Scratch(reviews.sparkSession, "short_phrases") as scratch:
        short_df = scratch.store(short_df)
        top_df = materialize(_rank_ngrams(short_df, max(n, LEADING_BIGRAMS)))
        is_bigram = F.col("n") == 2
        long_df = _get_top_long_ngrams(
            texts_df,
            lengths[2:],
            n,
            short_df.filter(is_bigram),
            top_df.filter(is_bigram),
        )
    return top_df.filter(F.col("rank") <= n).unionByName(long_df)


def compute_result_cardinality(counts_df: DataFrame) -> DataFrame:
    """Return a single row with the number of groups and total occurrences in a count table."""
    total = F.coalesce(F.sum("count"), F.lit(0))
    return counts_df.agg(F.count("*").alias("n_groups"), total.alias("n_occurrences"))


def summarize_cardinality(
    counts_df: DataFrame, k: int = GLOBAL_REPORT_ROWS
) -> DataFrame:
    """Summarize a count table's cardinality and its number of global report rows, per rating and overall."""
    metrics = {
        "n_pairs": F.count("*"),
        "n_single": F.count_if(F.col("count") == 1),
        "n_occurrences": F.sum("count"),
    }
    agg_exprs = [expr.alias(name) for name, expr in metrics.items()]
    per_rating_df = counts_df.groupBy(F.lit("rating").alias("level"), "rating").agg(
        *agg_exprs, F.count("*").alias("n_bigrams")
    )
    overall_df = (
        counts_df.groupBy("bigram")
        .agg(*agg_exprs)
        .agg(
            *[F.sum(name).alias(name) for name in metrics],
            F.count("*").alias("n_bigrams"),
        )
        .withColumn("level", F.lit("all"))
    )
    level = F.when(F.grouping("rating") == 1, "all").otherwise("rating").alias("level")
    reported_df = (
        build_global_report(counts_df, k)
        .rollup("rating")
        .agg(level, F.count("*").alias("n_reported"))
    )

    combined_df = per_rating_df.unionByName(overall_df, True).unionByName(
        reported_df, True
    )
    metric_cols = ["n_pairs", "n_bigrams", "n_single", "n_occurrences", "n_reported"]
    return combined_df.groupBy("level", "rating").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_cols]
    )


def compare_reports(
    old_counts: DataFrame, new_counts: DataFrame, k: int = GLOBAL_REPORT_ROWS
) -> DataFrame:
    """Compare the global reports of two count tables, labeling each (rating, bigram) pair with its rank change."""

    def build_ranked_report(counts_df: DataFrame, prefix: str) -> DataFrame:
        ranked_df = build_global_report(counts_df, k, rank=f"{prefix}_rank")
        return ranked_df.select(
            "rating",
            "bigram",
            f"{prefix}_rank",
            F.col("count").alias(f"{prefix}_count"),
        )

    old_rank = F.col("old_rank")
    new_rank = F.col("new_rank")
    movement = (
        F.when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(new_rank < old_rank, "rose")
        .when(new_rank > old_rank, "fell")
        .otherwise("same")
    )
    joined_df = join_null_safe(
        build_ranked_report(old_counts, "old"),
        build_ranked_report(new_counts, "new"),
        ["rating", "bigram"],
        "full",
    )
    return joined_df.withColumn("movement", movement)


def find_changed_counts(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return the (rating, bigram) pairs whose counts differ between two tables, treating missing pairs as 0."""
    old_df = old_counts.withColumnRenamed("count", "old_count")
    new_df = new_counts.withColumnRenamed("count", "new_count")
    combined_df = old_df.unionByName(new_df, allowMissingColumns=True).fillna(
        0, ["old_count", "new_count"]
    )
    totals_df = combined_df.groupBy("rating", "bigram").agg(
        *[F.sum(name).alias(name) for name in ("old_count", "new_count")]
    )
    return totals_df.filter(F.col("old_count") != F.col("new_count"))


def _get_top_long_ngrams(
    texts_df: DataFrame,
    lengths: range,
    n: int,
    bigrams_df: DataFrame,
    leading: DataFrame,
) -> DataFrame:
    """Rank n-grams of three or more tokens, given all bigram counts and the top-ranked bigrams in ``leading``.

    An n-gram cannot be more frequent than any bigram it contains. The first pass therefore counts only n-grams made
    of top bigrams. The count at rank ``n`` is a threshold that any other n-gram, and each of its bigrams, must reach.
    If additional bigrams could reach it, the rating is recounted using all bigrams that do.
    """
    allowed_df = leading.filter(F.col("rank") <= LEADING_BIGRAMS)
    ranked_df = materialize(
        _rank_ngrams(_count_ngrams(texts_df, lengths, allowed_df), n)
    )
    nth_counts = {
        (row.rating, row.n): row["count"]
        for row in ranked_df.filter(F.col("rank") == n).collect()
    }
    thresholds = {
        rating: min(nth_counts.get((rating, length), 1) for length in lengths)
        for rating in STARS
    }
    cutoff_rows = allowed_df.filter(F.col("rank") == LEADING_BIGRAMS).collect()
    ratings_to_recount = [
        row.rating for row in cutoff_rows if row["count"] >= thresholds[row.rating]
    ]
    if not ratings_to_recount:
        return ranked_df
    needs_recount = F.col("rating").isin(ratings_to_recount)
    candidates = materialize_with_size(
        bigrams_df.filter(
            needs_recount & (F.col("count") >= lookup_by_rating(thresholds))
        )
    )
    recounted_df = _count_ngrams(
        texts_df.filter(needs_recount),
        lengths,
        candidates.rows if candidates.is_small else None,
    )
    return ranked_df.filter(~needs_recount).unionByName(_rank_ngrams(recounted_df, n))


def _count_ngrams(
    texts_df: DataFrame, lengths: range, allowed_df: DataFrame | None = None
) -> DataFrame:
    """Count n-grams of the given lengths per rating in texts of space-delimited tokens.

    Args:
        allowed_df: small allowlist of bigrams per rating. N-grams containing any other countable bigram are excluded.
    """
    token_cols = [f"token_{offset}" for offset in range(lengths[-1])]
    tokenized_df = texts_df.filter(F.col("text") != "").select(
        "rating", F.split("text", " ").alias("tokens")
    )
    windows_df = tokenized_df.select("rating", sliding_window("tokens", token_cols))
    if allowed_df is not None:
        # Broadcast only the hashes. A collision admits extra n-grams, but their counts are still exact.
        hashes_df = allowed_df.select(
            F.xxhash64("rating", "phrase").alias("hash")
        ).distinct()
        # Truncate each window at its first disallowed bigram and drop windows that become too short.
        for prev_col, token_col in pairwise(token_cols):
            pairs_df = windows_df.withColumn(
                "bigram", F.concat(prev_col, F.lit(" "), token_col)
            )
            joined_df = pairs_df.join(
                F.broadcast(hashes_df),
                F.xxhash64("rating", "bigram") == F.col("hash"),
                "left",
            )
            windows_df = joined_df.withColumn(
                token_col,
                F.when(
                    F.col("hash").isNotNull() | ~is_countable("bigram"),
                    F.col(token_col),
                ),
            )
            windows_df = drop_incomplete(windows_df, token_cols[: lengths[0]]).select(
                "rating", *token_cols
            )
    ngram_exprs = [F.col(token_cols[0])]
    for token_col in token_cols[1:]:
        ngram_exprs.append(F.concat(ngram_exprs[-1], F.lit(" "), token_col))
    return (
        windows_df.select(
            "rating",
            F.posexplode(F.array(*ngram_exprs[lengths[0] - 1 :])).alias(
                "offset", "phrase"
            ),
        )
        .withColumn("n", F.col("offset") + lengths[0])
        .filter(
            F.col("phrase").isNotNull() & ((F.col("n") != 2) | is_countable("phrase"))
        )
        .groupBy("rating", "n", "phrase")
        .count()
    )


def _rank_ngrams(counts_df: DataFrame, n: int) -> DataFrame:
    ranked_df = top_n_per_group(
        counts_df, ["rating", "n"], [F.desc("count"), "phrase"], n
    )
    return ranked_df.select("rating", "n", "rank", "phrase", "count")

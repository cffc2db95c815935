"""Cross-app comparisons of distinctive and shared review phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starphrase.analyses.counts import APP_GROUP_KEYS, APP_REPORT_RANKS
from starphrase.functions.names import decode_app_name
from starphrase.functions.numbers import exact_product
from starphrase.functions.ratings import EXTREME_RATINGS, STARS, lookup_by_rating
from starphrase.functions.text import bigrams, sliding_window, tokenize
from starphrase.operators.joins import broadcast_if_small, join_lookup
from starphrase.operators.neighbours import nearest_by_cosine
from starphrase.operators.phrases import (
    count_phrases,
    top_phrases,
    top_phrases_with_share,
    with_tokens,
)
from starphrase.operators.ranking import top_n_per_group
from starphrase.operators.reviews import filter_complaints, with_rating
from starphrase.operators.terms import TermSet
from starphrase.workspace import materialize, materialize_with_totals


def find_distinctive_phrases(
    reviews: DataFrame, stop: TermSet, n: int = 10, min_count: int = 2
) -> DataFrame:
    """Return each app's most overrepresented one-star and five-star bigrams relative to all apps.

    ``lift`` is a bigram's share within the app divided by its share across all apps. ``weight`` is
    ``count * ln(lift)``, which favours phrases that are both distinctive and frequent.
    """
    counts, totals = materialize_with_totals(
        count_phrases(
            with_rating(reviews, EXTREME_RATINGS, required=["app_name"]),
            stop,
            APP_GROUP_KEYS,
        ),
        **{
            f"n{rating}": F.sum(F.when(F.col("rating") == rating, F.col("count")))
            for rating in EXTREME_RATINGS
        },
    )
    rating_total = lookup_by_rating(
        {rating: totals[f"n{rating}"] or 0 for rating in EXTREME_RATINGS}
    )
    app_totals = counts.groupBy(*APP_GROUP_KEYS).agg(F.sum("count").alias("app_total"))
    meets_min_count = F.col("count") >= min_count
    phrase_totals = (
        counts.groupBy("rating", "bigram")
        .agg(
            F.sum("count").alias("phrase_total"),
            F.count_if(meets_min_count).alias("n_candidates"),
        )
        .filter(F.col("n_candidates") > 0)
    )
    candidates = join_lookup(
        counts.filter(meets_min_count),
        phrase_totals,
        ["rating", "bigram"],
        "n_candidates",
    )

    observed = exact_product("count", rating_total)
    expected = exact_product("app_total", "phrase_total")
    scored = (
        join_lookup(candidates, app_totals, APP_GROUP_KEYS, "app_total")
        .filter(observed > expected)
        .withColumn("lift", observed.cast("double") / expected.cast("double"))
        .withColumn("weight", F.col("count") * F.log("lift"))
    )
    ranked = top_n_per_group(
        scored, APP_GROUP_KEYS, [F.round("weight", 6).desc(), "bigram"], n
    )
    return ranked.select(*APP_GROUP_KEYS, "rank", "bigram", "count", "lift", "weight")


def find_shared_phrases(
    reviews: DataFrame, stop: TermSet, n: int = APP_REPORT_RANKS, min_apps: int = 2
) -> DataFrame:
    """Return bigrams in the top ``n`` of at least ``min_apps`` apps, each with the app where it occurs most."""
    counts = materialize(
        count_phrases(
            with_rating(reviews, EXTREME_RATINGS, required=["app_name"]),
            stop,
            APP_GROUP_KEYS,
        )
    )
    top_bigrams = (
        top_phrases(counts, APP_GROUP_KEYS, n)
        .groupBy("rating", "bigram")
        .agg(F.count("*").alias("n_top_apps"))
    )
    shared = broadcast_if_small(top_bigrams.filter(F.col("n_top_apps") >= min_apps))
    return (
        counts.join(shared, ["rating", "bigram"])
        .groupBy("rating", "bigram", "n_top_apps")
        .agg(
            F.count("*").alias("n_apps"),
            F.sum("count").alias("count"),
            F.min_by("app_name", F.struct(-F.col("count"), "app_name")).alias(
                "lead_app"
            ),
            (F.max("count") / F.sum("count")).alias("lead_share"),
        )
    )


def rank_phrases_by_category(
    reviews: DataFrame, catalogue: DataFrame, stop: TermSet, n: int = 10
) -> DataFrame:
    """Return the top one-star and five-star bigrams per category. Apps not in the catalogue get a null category."""
    join_condition = decode_app_name("app_name") == F.col("title")
    categorized = with_rating(reviews, EXTREME_RATINGS).join(
        broadcast_if_small(catalogue), join_condition, "left"
    )
    group_keys = ["category", "rating"]
    return top_phrases_with_share(
        count_phrases(categorized, stop, group_keys), group_keys, n
    )


def find_similar_apps(reviews: DataFrame, stop: TermSet, n: int = 5) -> DataFrame:
    """Return each app's ``n`` nearest neighbours by cosine similarity of one-star bigram counts."""
    counts = count_phrases(
        filter_complaints(reviews, required=["app_name"]), stop, ["app_name"]
    )
    neighbours = nearest_by_cosine(counts.toDF("item", "feature", "count"), n)
    return neighbours.withColumnsRenamed({"item": "app_name", "other": "other_app"})


def compute_coverage(
    reviews: DataFrame, stop: TermSet, n: int = APP_REPORT_RANKS
) -> DataFrame:
    """Compute the review coverage and occurrence share of the top ``n`` bigrams per app and star rating."""
    rated_reviews = with_rating(reviews, STARS, required=["app_name", "content"])
    counts = materialize(count_phrases(rated_reviews, stop, APP_GROUP_KEYS))
    top_bigrams = (
        top_phrases(counts, APP_GROUP_KEYS, n)
        .groupBy(*APP_GROUP_KEYS)
        .agg(
            F.collect_list("bigram").alias("leading"), F.sum("count").alias("top_total")
        )
    )
    review_bigrams = with_tokens(rated_reviews, stop).select(
        *APP_GROUP_KEYS, bigrams("tokens").alias("bigrams")
    )
    coverage = (
        join_lookup(review_bigrams, top_bigrams, APP_GROUP_KEYS, "top_total")
        .groupBy(*APP_GROUP_KEYS, "top_total")
        .agg(
            F.count_if(F.size("bigrams") > 0).alias("n_rows"),
            F.count_if(F.arrays_overlap("bigrams", "leading")).alias("n_covered"),
        )
    )
    top_share = (F.col("top_total") / F.col("total")).alias("top_share")
    return coverage.join(
        _count_phrases_for_half_coverage(counts), list(APP_GROUP_KEYS)
    ).select(*APP_GROUP_KEYS, "n_rows", "n_covered", top_share, "n_for_half")


def _count_phrases_for_half_coverage(counts: DataFrame) -> DataFrame:
    """Return each group's ``total`` occurrences and the number of top bigrams needed to cover half of them.

    The running sum is computed over distinct count values rather than individual bigrams, because a group
    with ``t`` occurrences has fewer than ``sqrt(2 * t)`` distinct counts.
    """
    group_window = Window.partitionBy(*APP_GROUP_KEYS)
    histogram = counts.groupBy(*APP_GROUP_KEYS, "count").agg(
        F.count("*").alias("n_bigrams")
    )
    bin_total = F.col("count") * F.col("n_bigrams")
    cumulative = histogram.withColumns(
        {
            "total": F.sum(bin_total).over(group_window),
            "ahead": F.sum(bin_total).over(group_window.orderBy(F.desc("count")))
            - bin_total,
        }
    )
    bigrams_needed = F.expr("(total - 2 * ahead + 2 * count - 1) div (2 * count)")
    return (
        cumulative.filter(2 * F.col("ahead") < F.col("total"))
        .groupBy(*APP_GROUP_KEYS, "total")
        .agg(F.sum(F.least("n_bigrams", bigrams_needed)).alias("n_for_half"))
    )


def find_competitor_mentions(
    reviews: DataFrame, catalogue: DataFrame, common_words: TermSet
) -> DataFrame:
    """Summarize competitor brand mentions per app: review count, mean rating and counts following "to" or "from".

    A brand is the first word of a catalogue title that is not in ``common_words``.
    """
    brands = TermSet.from_table(
        with_tokens(catalogue, common_words, text="title"), F.get("tokens", 0)
    )
    df = with_rating(reviews, STARS, required=["app_name", "content"])
    df = df.select(
        "unique_id",
        "app_name",
        "rating",
        F.explode(F.array(tokenize("content"))).alias("words"),
    )
    df = brands.keep(df, F.array_distinct("words"), "named").filter(F.size("named") > 0)
    competitors = F.array_except("named", tokenize(decode_app_name("app_name")))
    df = df.withColumn("rivals", F.explode(F.array(competitors))).withColumn(
        "words", F.array_prepend("words", "")
    )
    mentions = df.select("*", sliding_window("words", ["before", "brand"])).filter(
        "array_contains(rivals, brand)"
    )
    per_review = mentions.groupBy("app_name", "brand", "unique_id", "rating").agg(
        F.bool_or(F.col("before") == "to").alias("goes"),
        F.bool_or(F.col("before") == "from").alias("comes"),
    )
    return per_review.groupBy("app_name", "brand").agg(
        F.count("*").alias("n_rows"),
        F.avg("rating").alias("mean_rating"),
        F.count_if("goes").alias("n_to"),
        F.count_if("comes").alias("n_from"),
    )

"""Phrase trends: month-over-month rankings, weekly spikes, release comparisons and review edits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starphrase.functions.fields import VERSION, matches, parse_version
from starphrase.functions.numbers import exact_product
from starphrase.functions.ratings import EXTREME_RATINGS, NEGATIVE, STARS
from starphrase.functions.text import bigrams
from starphrase.operators.joins import (
    broadcast_if_small,
    join_lookup,
    materialize_with_size,
    prefilter_by_changes,
)
from starphrase.operators.phrases import (
    count_phrases,
    top_phrases,
    top_phrases_with_share,
    with_tokens,
)
from starphrase.operators.ranking import first_per_group, top_n_per_group
from starphrase.operators.reviews import filter_complaints, with_rating
from starphrase.operators.terms import TermSet
from starphrase.operators.versions import (
    get_latest_fetched_versions,
    get_latest_stored_versions,
)
from starphrase.workspace import materialize


def get_monthly_top_phrases(
    reviews: DataFrame, stop: TermSet, n: int = 10
) -> DataFrame:
    """Return each month's top one-star and five-star bigrams, with their previous month's count and rank.

    The previous rank is unbounded. Ranking a whole month would sort it in a single task, so the rank is
    computed by counting the bigrams that sort at or before each top bigram.
    """
    group_keys = ["month", "rating"]
    monthly_reviews = with_rating(
        reviews, EXTREME_RATINGS, required=["posted_at"]
    ).withColumn("month", F.trunc("posted_at", "month"))
    counts = materialize(count_phrases(monthly_reviews, stop, group_keys))
    top_bigrams = materialize_with_size(top_phrases_with_share(counts, group_keys, n))

    prev_counts = counts.select(
        F.add_months("month", 1).alias("month"), "rating", "bigram", "count"
    )
    top_prev_counts = prev_counts.join(
        top_bigrams.join_side(), [*group_keys, "bigram"], "left_semi"
    )
    comparison_counts = prev_counts.withColumnsRenamed(
        {"bigram": "rival", "count": "rival_count"}
    )
    ranks_at_or_above = (F.col("rival_count") > F.col("prev_count")) | (
        (F.col("rival_count") == F.col("prev_count"))
        & (F.col("rival") <= F.col("bigram"))
    )
    prev_ranks = (
        comparison_counts.join(
            broadcast_if_small(
                top_prev_counts.withColumnRenamed("count", "prev_count")
            ),
            group_keys,
        )
        .filter(ranks_at_or_above)
        .groupBy(*group_keys, "bigram", "prev_count")
        .agg(F.count("*").cast("int").alias("prev_rank"))
    )
    trends = top_bigrams.rows.join(prev_ranks, [*group_keys, "bigram"], "left").fillna(
        0, ["prev_count"]
    )
    return trends.select(
        *group_keys, "rank", "bigram", "count", "share", "prev_count", "prev_rank"
    )


def detect_weekly_spikes(
    reviews: DataFrame,
    stop: TermSet,
    prior_weeks: int = 4,
    min_rows: int = 3,
    n: int = 5,
) -> DataFrame:
    """Find each app's top complaint bigrams with more reviews in one week than in the prior weeks combined."""
    spikes = _compute_weekly_counts(reviews, stop, prior_weeks, min_rows).filter(
        "emerges"
    )
    excess = F.col("n_rows") - F.col("n_prior")
    ranked = top_n_per_group(spikes, ["app_name", "week"], [excess.desc(), "bigram"], n)
    return ranked.select("app_name", "week", "rank", "bigram", "n_rows", "n_prior")


def track_complaint_spikes(
    reviews: DataFrame,
    releases: DataFrame,
    stop: TermSet,
    prior_weeks: int = 4,
    min_rows: int = 3,
) -> DataFrame:
    """Track each weekly spike until it returns to baseline, and attach the app's latest release as of the spike week.

    ``calm_week`` is the first later week whose review count is at or below the mean of the weeks before the spike,
    or null if the data ends first. ``n_wave`` counts the reviews from the spike until then.
    """
    [[last_week]] = _get_complaints_with_week(reviews).agg(F.max("week")).collect()
    history = F.collect_list(F.struct("week", "n_rows")).over(
        Window.partitionBy("app_name", "bigram")
    )
    spikes = (
        _compute_weekly_counts(reviews, stop, prior_weeks, min_rows)
        .withColumn("history", history)
        .filter("emerges")
    )

    def extend_period(acc: Column, entry: Column) -> Column:
        is_ongoing = (entry["week"] == acc["end"]) & (
            prior_weeks * entry["n_rows"] > F.col("n_prior")
        )
        extended = F.struct(
            F.date_add(acc["end"], 7).alias("end"),
            (acc["n"] + entry["n_rows"]).alias("n"),
        )
        return F.when(is_ongoing, extended).otherwise(acc)

    week_end = F.date_add("week", 7)
    period = F.aggregate(
        F.sort_array("history"),
        F.struct(week_end.alias("end"), F.col("n_rows").alias("n")),
        extend_period,
    )
    spike_periods = materialize(
        spikes.select("app_name", "week", "bigram", period.alias("wave"))
    )

    # As-of join: union spike weeks and release weeks into one timeline, with at most one row per app and week.
    release = F.struct("released_at", "app_version").alias("release")
    release_weeks = releases.dropna(subset="released_at").select(
        "app_name", F.trunc("released_at", "week").alias("week"), release
    )
    weeks = (
        spike_periods.select("app_name", "week")
        .unionByName(release_weeks, allowMissingColumns=True)
        .groupBy("app_name", "week")
    )
    weeks = weeks.agg(F.max("release").alias("release"), F.count("*").alias("n"))
    latest_releases = weeks.withColumn(
        "release", F.max("release").over(Window.partitionBy("app_name").orderBy("week"))
    )
    return join_lookup(
        spike_periods, latest_releases, ["app_name", "week"], "n"
    ).select(
        "app_name",
        "week",
        "bigram",
        "release.app_version",
        "release.released_at",
        F.when(F.col("wave.end") <= F.lit(last_week), F.col("wave.end")).alias(
            "calm_week"
        ),
        F.col("wave.n").alias("n_wave"),
    )


def _get_complaints_with_week(reviews: DataFrame) -> DataFrame:
    return filter_complaints(reviews, ["app_name", "posted_at"]).withColumn(
        "week", F.trunc("posted_at", "week")
    )


def _compute_weekly_counts(
    reviews: DataFrame, stop: TermSet, prior_weeks: int, min_rows: int
) -> DataFrame:
    """Compute ``n_rows``, the trailing total ``n_prior`` and the spike flag ``emerges`` per app, week and bigram."""
    counts = count_phrases(
        _get_complaints_with_week(reviews),
        stop,
        ["app_name", "week"],
        once_per_row=True,
        out="n_rows",
    )
    # A window partition holds one row per week, so popular apps and phrases do not cause skew.
    week_window = Window.partitionBy("app_name", "bigram").orderBy(F.unix_date("week"))
    n_prior = F.coalesce(
        F.sum("n_rows").over(week_window.rangeBetween(-7 * prior_weeks, -1)), F.lit(0)
    )
    is_spike = (F.col("n_rows") >= min_rows) & (F.col("n_rows") > F.col("n_prior"))
    return counts.withColumn("n_prior", n_prior).withColumn("emerges", is_spike)


def compare_releases(reviews: DataFrame, stop: TermSet) -> DataFrame:
    """Compare each app version with the previous one: mean rating and the complaint whose per-review rate rose most."""
    release_keys = ["app_name", "app_version"]
    versioned_reviews = with_rating(reviews, STARS, required=["app_name"]).filter(
        matches("app_version", VERSION)
    )
    version_window = Window.partitionBy("app_name").orderBy(
        parse_version("app_version"), "app_version"
    )
    releases = materialize(
        versioned_reviews.groupBy(*release_keys)
        .agg(F.count("*").alias("n_rows"), F.avg("rating").alias("mean_rating"))
        .withColumns(
            {
                "number": F.row_number().over(version_window),
                "prev_version": F.lag("app_version").over(version_window),
                "prev_rows": F.lag("n_rows").over(version_window),
                "prev_mean_rating": F.lag("mean_rating").over(version_window),
            }
        )
    )

    counts = count_phrases(
        versioned_reviews.filter(F.col("rating") == NEGATIVE), stop, release_keys
    )
    prev_release_window = (
        Window.partitionBy("app_name", "bigram").orderBy("number").rangeBetween(-1, -1)
    )
    prev_count = F.coalesce(F.sum("count").over(prev_release_window), F.lit(0))
    # All rates within a release share the same denominators, so cross-multiplying orders the gains exactly.
    gains = join_lookup(
        counts,
        releases.select(*release_keys, "number", "n_rows", "prev_rows"),
        release_keys,
        "n_rows",
    )
    gains = gains.withColumn(
        "gain",
        exact_product("count", "prev_rows") - exact_product(prev_count, "n_rows"),
    )
    top_gains = first_per_group(
        gains.filter(F.col("gain") > 0), release_keys, [F.desc("gain"), "bigram"]
    )
    return releases.join(
        top_gains.select(*release_keys, F.col("bigram").alias("rising_bigram")),
        release_keys,
        "left",
    ).select(
        *release_keys,
        "n_rows",
        "mean_rating",
        "prev_version",
        "prev_mean_rating",
        "rising_bigram",
    )


def find_phrases_added_in_edits(
    reviews: DataFrame, feed: DataFrame, stop: TermSet, n: int = 50
) -> DataFrame:
    """Find the bigrams most often added in edits that move a review's rating ``up`` or ``down``."""

    def select_with_prefix(versions: DataFrame, prefix: str) -> DataFrame:
        columns = [
            F.col(column).alias(f"{prefix}_{column}")
            for column in ("rating", "content", "posted_at")
        ]
        return with_rating(versions, STARS).select("review_id", *columns)

    value_cols = ["score", "content", "posted_at"]
    refetched, latest = prefilter_by_changes(
        reviews,
        select_with_prefix(get_latest_fetched_versions(feed, value_cols), "new"),
        ["review_id"],
    )
    edits = (
        select_with_prefix(get_latest_stored_versions(refetched, value_cols), "old")
        .join(latest, "review_id")
        .filter(
            (F.col("new_posted_at") > F.col("old_posted_at"))
            & (F.col("new_rating") != F.col("old_rating"))
        )
    )
    for prefix in ("old", "new"):
        edits = with_tokens(edits, stop, f"{prefix}_content", f"{prefix}_tokens")
    added = edits.select(
        F.when(F.col("new_rating") > F.col("old_rating"), "up")
        .otherwise("down")
        .alias("direction"),
        F.explode(F.array_except(bigrams("new_tokens"), bigrams("old_tokens"))).alias(
            "bigram"
        ),
    )
    counts = added.groupBy("direction", "bigram").agg(F.count("*").alias("n_reviews"))
    return top_phrases(counts, ["direction"], n, by="n_reviews").select(
        "direction", "rank", "bigram", "n_reviews"
    )

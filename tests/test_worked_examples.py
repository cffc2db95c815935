"""Check analyses against hand-calculated results on small sets of synthetic reviews."""

import math
from datetime import date, datetime, timedelta

from starphrase.analyses import (
    apps,
    issues,
    ratings,
    reading,
    sentences,
    trends,
    wording,
)
from starphrase.operators.terms import TermSet
from starphrase.sources.tables import SCHEMAS
from tests.comparison import assert_same_rows
from tests.sample_data import feed, review, reviews, table

REPORT_SCHEMA = "app_name string, rating int, rank int, bigram string, count bigint"
TERMS_SCHEMA = "term string, theme string"


def get_week_start(week):
    return datetime(2025, 1, 6) + timedelta(weeks=week)


def make_weekly_reviews(text, counts, score=1, app="Notes"):
    return [
        review(text, score, app, posted_at=get_week_start(week))
        for week, n in enumerate(counts)
        for _ in range(n)
    ]


def test_feature_requests_end_at_clause_boundary_and_count_once_per_review(spark, stop):
    rows = [
        review("Please add dark mode, thanks. Pls add the dark mode!", 4),
        review("Bring back dark mode", 1),
    ]
    result_df = issues.extract_feature_requests(
        reviews(spark, [*rows, review("Wish it had tabs", 17), review("add ons")]), stop
    )
    assert_same_rows(
        result_df.collect(),
        [("Notes", 1, "dark mode", 2, 2.5), ("Notes", 2, "tabs", 1, None)],
    )


def test_theme_impact_is_mean_rating_gain_when_theme_is_excluded(spark):
    df = reviews(
        spark,
        [review("Crash, then a freeze", 1), review("fine", 5), review("crashes", 3)],
    )
    terms_df = table(
        spark, TERMS_SCHEMA, [("crash", "stability"), ("freeze", "stability")]
    )
    assert_same_rows(
        issues.estimate_theme_rating_impact(df, terms_df).collect(),
        [("Notes", "stability", 1, 1.0, 4.0, 1.0)],
    )


def test_detects_change_point_at_rating_drop(spark):
    df = reviews(
        spark,
        make_weekly_reviews("x", [2, 2], score=5)
        + make_weekly_reviews("x", [0, 0, 2, 2], score=1),
    )
    expected = [("Notes", get_week_start(2).date(), 4, 4, 5.0, 1.0, -math.sqrt(8))]
    assert_same_rows(ratings.detect_change_points(df, min_rows=2).collect(), expected)


def test_author_mean_rating_weights_authors_equally(spark):
    df = reviews(
        spark,
        [
            *[review("x", 1, author_id=7)] * 3,
            review("x", 5, author_id=8),
            review("x", 5),
        ],
    )
    assert ratings.compute_author_mean_ratings(df).collect() == [
        ("Notes", 4, 2, 0.75, 2.0, 3.0)
    ]


def test_monthly_top_phrase_includes_previous_month_rank(spark, stop):
    df = reviews(
        spark,
        make_weekly_reviews("slow sync", [3])
        + make_weekly_reviews("ugly icons", [1, 0, 0, 0, 2]),
    )
    expected = [
        (date(2025, 1, 1), 1, 1, "slow sync", 3, 0.75, 0, None),
        (date(2025, 2, 1), 1, 1, "ugly icons", 2, 1.0, 1, 2),
    ]
    assert_same_rows(trends.get_monthly_top_phrases(df, stop, n=1).collect(), expected)


def test_complaint_spikes_are_tracked_and_attributed_to_latest_release(spark, stop):
    df = reviews(
        spark,
        make_weekly_reviews("slow sync", [2, 2, 5, 2, 1])
        + make_weekly_reviews("ugly icons", [0, 0, 0, 3, 1], app="Chess"),
    )
    expected_spikes = [
        ("Notes", get_week_start(2).date(), 1, "slow sync", 5, 4),
        ("Chess", get_week_start(3).date(), 1, "ugly icons", 3, 0),
    ]
    assert_same_rows(trends.detect_weekly_spikes(df, stop).collect(), expected_spikes)

    versions = [
        ("1.0", get_week_start(0)),
        ("1.10", get_week_start(2.9)),
        ("1.9", get_week_start(2.9)),
        ("2.0", get_week_start(3)),
        ("3.0", None),
    ]
    releases_df = table(
        spark,
        SCHEMAS["app_releases"],
        [("Notes", *version) for version in versions] * 2,
    )
    expected_tracked_spikes = [
        (
            "Notes",
            get_week_start(2).date(),
            "slow sync",
            "1.9",
            get_week_start(2.9),
            get_week_start(4).date(),
            7,
        ),
        ("Chess", get_week_start(3).date(), "ugly icons", None, None, None, 4),
    ]
    assert_same_rows(
        trends.track_complaint_spikes(df, releases_df, stop).collect(),
        expected_tracked_spikes,
    )


def test_releases_are_compared_in_numeric_order(spark, stop):
    old_rows = [
        review(text, score, app_version="1.9.0")
        for text, score in (("slow sync", 1), ("fine", 5))
    ]
    new_rows = [
        review(text, 1, app_version="1.10.0") for text in ("slow sync", "ugly icons")
    ]
    expected = [
        ("Notes", "1.9.0", 2, 3.0, None, None, None),
        ("Notes", "1.10.0", 2, 1.0, "1.9.0", 3.0, "ugly icons"),
    ]
    assert_same_rows(
        trends.compare_releases(reviews(spark, old_rows + new_rows), stop).collect(),
        expected,
    )


def test_edit_counts_only_newly_added_phrases(spark, stop):
    stored_df = reviews(
        spark, [review("slow sync", 2, posted_at=get_week_start(0))] * 2
    )
    edits = [
        review("slow sync solved", 5, posted_at=get_week_start(1)),
        review("same stars", 2, posted_at=get_week_start(1)),
    ]
    assert trends.find_phrases_added_in_edits(
        stored_df, feed(spark, edits), stop
    ).collect() == [("up", 1, "sync solved", 1)]


def test_counts_negated_and_gapped_bigrams(spark, stop):
    df = reviews(
        spark,
        map(review, ["Not a good tool", "good, not tool", "good tool", "Good. Tool"]),
    )
    assert wording.count_negated_bigrams(df, stop).collect() == [
        (1, "good tool", 4, 2, 0.5)
    ]
    assert wording.count_gapped_bigrams(df, stop, min_count=1).collect() == [
        (1, "good tool", 4, 2, 1, 1)
    ]


def test_search_favors_high_term_frequency_and_short_reviews(spark, stop):
    df = reviews(
        spark, map(review, ["crash again today", "crash crash", "crash", "all good"])
    )
    result_df = reading.search_by_theme(
        df, table(spark, TERMS_SCHEMA, [("The crash", "stability")]), stop
    ).orderBy("rank")
    idf = math.log(1 + 1.5 / 3.5)
    expected = [
        (1, 1, idf * 4.4 / 3.2),
        (2, 2, idf * 2.2 / 1.75),
        (3, 0, idf * 2.2 / 2.65),
    ]
    assert_same_rows(
        [(row["rank"], row.unique_id, row[-1]) for row in result_df.collect()], expected
    )


def test_competitor_mentions_exclude_own_brand(spark):
    apps_df = table(
        spark,
        SCHEMAS["apps"],
        [("The Zorva Chat", None), ("QUILL notes", None), ("The", None)],
    )
    rated_texts = [
        ("Quill is slow. Off to: Zorva, from zorva", 1),
        ("Zorva chat", 4),
        ("to Zorva", 17),
    ]
    df = reviews(
        spark, [review(*rated_text, "My%20Quill") for rated_text in rated_texts]
    )
    assert apps.find_competitor_mentions(df, apps_df, TermSet(["the"])).collect() == [
        ("My%20Quill", "zorva", 2, 2.5, 1, 1)
    ]


def test_digest_skips_redundant_sentences(spark, stop):
    texts = [
        "It is a slow sync. Ugly icons!",
        "Slow sync, slow sync",
        "SLOW sync\nugly icons",
        None,
    ]
    result_df = sentences.digest(
        reviews(spark, [*map(review, texts), review("Lovely tool", 5)]), stop, n=3
    )
    expected = [
        ("Notes", 1, 1, "slow sync slow sync", 1, 5, 5 / 7),
        ("Notes", 1, 2, "ugly icons", 0, 2, 1.0),
        ("Notes", 5, 1, "lovely tool", 4, 1, 1.0),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_mixed_review_yields_separate_sentiment_per_feature(spark, stop):
    training_rows = [
        review("awful " * 9, 1, app=None),
        review("lovely " * 9, 5, app=None),
    ]
    df = reviews(
        spark,
        [
            *training_rows,
            *[review("The widget is lovely. The sync is awful! The menu exists", 3)]
            * 3,
        ],
    )
    expected_pros_and_cons = [
        ("Notes", "pro", 1, "widget lovely", 3),
        ("Notes", "con", 1, "sync awful", 3),
    ]
    assert_same_rows(
        sentences.extract_pros_and_cons(df, stop).collect(), expected_pros_and_cons
    )
    expected_sentiment = [
        ("Notes", "widget", 3, 0, "lovely", None),
        ("Notes", "sync", 0, 3, None, "awful"),
    ]
    assert_same_rows(sentences.feature_opinions(df, stop).collect(), expected_sentiment)

"""Check that rankings stay exact when most rare phrases are pruned before the shuffle. All reviews are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starphrase.analyses import counts
from starphrase.operators import distribution
from starphrase.operators.terms import TermSet
from starphrase.settings import BROADCAST_BYTES, scoped_settings
from tests.comparison import assert_same_rows
from tests.sample_data import review, reviews, word

STOP_WORDS = TermSet(["the"])
EDGE_CASE_TEXTS = [None, "", "!!! 5", "the", "x", "x y", "x the y z x y", "good " * 9]


def make_edge_case_reviews():
    """Generate reviews with many tied phrase counts, single-letter bigrams, duplicate IDs and null fields."""
    rng = random.Random(1)
    words = ["x", "y", "the", *map(word, range(6))]
    texts = [
        " ".join(rng.choices(words, range(9, 0, -1), k=rng.randrange(9)))
        for _ in range(300)
    ]
    scores = [1, 1, 1, 2, 5, 17, None]
    apps = ["Notes", "Notes", "Notes", "Maps", "", None]
    rows = [
        review(text, rng.choice(scores), rng.choice(apps))
        for text in texts + EDGE_CASE_TEXTS * 5
    ]
    return [
        *rows,
        review("only two", 3),
        *[review("said twice over", 4, unique_id=0, review_id=0)] * 2,
    ]


def compute_expected_top_phrases(rows, key_func, length, n):
    counts_by_group = defaultdict(Counter)
    for row in rows:
        tokens = [
            token
            for token in re.findall("[a-z]+", row["content"] or "")
            if token != "the"
        ]
        phrases = [
            " ".join(tokens[start : start + length])
            for start in range(len(tokens) - length + 1)
        ]
        counts_by_group[key_func(row)].update(
            phrase for phrase in phrases if length != 2 or len(phrase) > 3
        )
    return [
        (*group_key, rank, *pair)
        for group_key, phrase_counts in counts_by_group.items()
        for rank, pair in enumerate(
            sorted(phrase_counts.items(), key=lambda pair: (-pair[1], pair[0]))[:n], 1
        )
    ]


def compute_expected_top_ngrams(rows, max_tokens, n):
    rated_rows = [row for row in rows if row["score"] in list("12345")]
    return [
        ranked_row
        for length in range(1, max_tokens + 1)
        for ranked_row in compute_expected_top_phrases(
            rated_rows, lambda row: (int(row["score"]), length), length, n
        )
    ]


@pytest.mark.parametrize(
    ("max_tokens", "n", "n_leading", "broadcast_bytes"),
    [
        (1, 3, 3, 10**6),
        (2, 3, 3, 10**6),
        (3, 2, 25, 10**6),
        (4, 9, 3, 10**6),
        (4, 9, 3, 0),
        (5, 3, 12, 10**6),
    ],
)
def test_top_ngrams_match_brute_force_counts(
    spark, monkeypatch, max_tokens, n, n_leading, broadcast_bytes
):
    monkeypatch.setattr(counts, "LEADING_BIGRAMS", n_leading)
    rows = make_edge_case_reviews()
    with scoped_settings(spark, {BROADCAST_BYTES: broadcast_bytes}):
        actual = counts.get_top_ngrams(
            reviews(spark, rows), STOP_WORDS, max_tokens, n
        ).collect()
    assert_same_rows(actual, compute_expected_top_ngrams(rows, max_tokens, n))


def test_phrase_outside_top_bigrams_can_win_tiebreak(spark, monkeypatch):
    monkeypatch.setattr(counts, "LEADING_BIGRAMS", 3)
    rows = [
        review(text)
        for text in ["slow sync again", "bad dark mode"] * 2
        + ["slow sync", "sync again"]
    ]
    assert (1, 3, 1, "bad dark mode", 2) in counts.get_top_ngrams(
        reviews(spark, rows), STOP_WORDS, 3, 1
    ).collect()


def test_long_ngrams_with_rare_bigrams_are_pruned(spark, monkeypatch):
    rows = [
        review(" ".join(word(20 * i + position) for position in range(20)))
        for i in range(500)
    ]
    rows += [review("sync fails every single night")] * 2
    original_top_n = counts.top_n_per_group
    long_ngram_counts = []

    def spy_top_n(counts_df, *args):
        long_ngram_counts.append(counts_df.filter("n > 2").count())
        return original_top_n(counts_df, *args)

    monkeypatch.setattr(counts, "top_n_per_group", spy_top_n)
    assert_same_rows(
        counts.get_top_ngrams(reviews(spark, rows), STOP_WORDS, n=2).collect(),
        compute_expected_top_ngrams(rows, 4, 2),
    )
    assert 0 < sum(long_ngram_counts) < 500 * (18 + 17) / 5


@pytest.mark.parametrize("texts", [[], [None, "", "the"]])
def test_reviews_without_tokens_have_no_top_ngrams(spark, texts):
    assert (
        counts.get_top_ngrams(reviews(spark, map(review, texts)), STOP_WORDS).collect()
        == []
    )


def write_multi_file_dataset(spark, rows, directory):
    reviews(spark, rows).repartition(4).write.parquet(f"{directory}/reviews")
    return f"{directory}/reviews"


@pytest.fixture
def tiny_groups_are_gathered(monkeypatch):
    monkeypatch.setattr(distribution, "MIN_TASK_ROWS", 1)
    monkeypatch.setattr(distribution, "MIN_SCATTER", 1)


def test_repartitioning_by_group_preserves_report_with_stop_word_join(
    spark, nothing_is_small, tiny_groups_are_gathered
):
    df = reviews(spark, make_edge_case_reviews())
    joined_stop_words = TermSet.from_table(spark.range(1), F.lit("the"))
    report_df = counts.build_app_report(
        counts.count_bigrams_by_app(df, joined_stop_words, leading=3), 3
    )
    assert_same_rows(
        report_df.collect(),
        counts.build_app_report(
            counts.count_bigrams_by_app(df, STOP_WORDS), 3
        ).collect(),
    )


def test_skewed_group_is_split_across_tasks_even_with_identical_texts(
    spark, tiny_groups_are_gathered
):
    id_col = F.col("id")
    df = spark.range(8000, numPartitions=10).select(
        F.when(id_col % 2 == 1, id_col % 97).alias("app"),
        F.when(id_col % 10 > 0, id_col).alias("text"),
    )
    assigned_df, n_tasks = distribution.assign_groups_to_tasks(df, ["app"], by="text")
    rows_per_task = [
        row["count"] for row in assigned_df.groupBy(distribution.TASK).count().collect()
    ]
    assert sum(rows_per_task) == 8000 and max(rows_per_task) <= 4 * 8000 / n_tasks
    assert assigned_df.filter(distribution.IS_SPLIT).select(
        "app"
    ).distinct().collect() == [(None,)]


@pytest.mark.parametrize(
    ("n_rows", "app"), [(800_000, "id div 70000"), (800, "id % 11")]
)
def test_colocated_groups_and_small_tables_are_not_repartitioned(spark, n_rows, app):
    df = spark.range(n_rows, numPartitions=8).withColumn("app", F.expr(app))
    assert distribution.assign_groups_to_tasks(df, ["app"], by="id") is None

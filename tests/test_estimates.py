"""Compare estimates with exact results on data large enough for the sketches to start approximating."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from starphrase.analyses import reading, sketches
from starphrase.plans import estimates
from starphrase.plans.catalog import equivalent_sql
from tests.comparison import connect
from tests.sample_data import review, reviews, table, word


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    vocabulary = [word(number) for number in range(600)]
    weights = [1 / (number + 1) for number in range(600)]
    random_reviews = [
        review(
            " ".join(rng.choices(vocabulary, weights, k=int(rng.expovariate(1 / 60)))),
            rng.choice([1, 1, 1, 1, 5, 17, None]),
            rng.choice(["Big", "Big", "Large", "Large", "Small", None]),
        )
        for _ in range(8000)
    ]
    return [
        *random_reviews,
        review("only these words", 1, "Tiny"),
        review("single", 1, "Mute"),
        review(None),
    ]


@pytest.fixture(scope="module")
def stored(spark, rows):
    return reviews(spark, rows).repartition(5).checkpoint()


def count_phrases(rows, key_func):
    counts = defaultdict(Counter)
    for row in rows:
        for pair in pairwise((row["content"] or "").split()):
            counts[key_func(row["app_name"], row["score"] and int(row["score"]))][
                " ".join(pair)
            ] += 1
    return counts


def get_eligible_groups(rows):
    groups = defaultdict(list)
    for row_id, row in enumerate(rows):
        if (
            row["score"] in ("1", "5")
            and row["app_name"]
            and row["content"] is not None
        ):
            groups[row["app_name"], int(row["score"])].append(row_id)
    return groups


def test_distinct_phrase_estimates_are_within_three_percent(stored, rows, stop):
    exact = {
        **count_phrases(rows, lambda app, rating: ("app_rating", app, rating)),
        **count_phrases(rows, lambda app, rating: ("app", app, None)),
        **count_phrases(rows, lambda app, rating: ("all", None, None)),
    }
    actual = sketches.estimate_distinct_phrases(stored, stop).collect()
    assert {row[:3]: row.n_occurrences for row in actual} == {
        key: counts.total() for key, counts in exact.items()
    }
    assert all(
        row.est_bigrams == pytest.approx(len(exact[row[:3]]), rel=0.03)
        for row in actual
    )


def test_heavy_hitters_include_frequent_phrases_and_exclude_rare_ones(
    stored, rows, stop
):
    exact = count_phrases(rows, lambda app, rating: rating)
    actual = sketches.find_heavy_hitters(stored, stop).collect()
    for rating, bigram, estimate, total in actual:
        assert total == exact[rating].total()
        assert (
            abs(estimate - exact[rating][bigram])
            <= total / 2000
            <= exact[rating][bigram]
        )
    for rating in (1, 5):
        total = exact[rating].total()
        heavy_hitters = {
            bigram for bigram, count in exact[rating].items() if 1000 * count > total
        }
        assert heavy_hitters and heavy_hitters <= {
            row.bigram for row in actual if row.rating == rating
        }


def test_count_min_never_underestimates_and_stays_within_error_bound(
    spark, stored, rows, stop
):
    exact = count_phrases(rows, lambda app, rating: rating)
    totals = {rating: exact[rating].total() for rating in range(1, 6)}
    phrases_df = table(
        spark, "bigram string", zip([*list(exact[1])[::200], "never written"])
    )
    actual = sketches.estimate_phrase_counts(
        sketches.build_count_min_sketches(stored, stop), phrases_df
    ).collect()
    assert len(actual) == 5 * phrases_df.count()
    for rating, bigram, estimate, total in actual:
        assert total == totals[rating]
        assert 0 <= estimate - exact[rating][bigram] <= total / 10_000


def test_issue_phrase_sketch_lookups_match_exact_counts(spark, odd_dir):
    exact = {
        row[:2]: row[2]
        for row in connect(odd_dir)
        .sql(equivalent_sql("phrase_counts_by_rating"))
        .fetchall()
    }
    actual = {
        row[:2]: row.est_count
        for row in estimates.approx_phrase_lookup(spark, odd_dir).collect()
    }
    assert actual == {key: exact.get(key, 0) for key in actual}
    assert actual[1, "drains battery"] > 0 and actual[3, "fresh glitch"] == 0


def test_length_quantile_rank_error_is_within_half_a_percent(stored, rows):
    groups = get_eligible_groups(rows)
    actual = sketches.compute_length_quantiles(stored).collect()
    assert {row[:2] for row in actual} == set(groups)
    for row in actual:
        lengths = [len(rows[row_id]["content"].split()) for row_id in groups[row[:2]]]
        assert (row.n_rows, row.max_words) == (len(lengths), max(lengths))
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[name] in lengths
            assert (
                sum(length < row[name] for length in lengths)
                <= (quantile + 0.005) * len(lengths) + 1
            )
            assert (
                sum(length <= row[name] for length in lengths)
                >= (quantile - 0.005) * len(lengths) - 1
            )


def test_jaccard_estimates_are_within_two_percentage_points(
    stored, rows, stop, monkeypatch
):
    monkeypatch.setattr(sketches, "APPS_PER_TILE", 2)
    counts = count_phrases(rows, lambda app, rating: app if rating == 1 else None)
    exact = {
        (a, b): len(counts[a].keys() & counts[b].keys())
        / len(counts[a].keys() | counts[b].keys())
        for a, b in combinations(sorted(counts.keys() - {None}), 2)
    }
    actual = sketches.estimate_complaint_overlap(stored, stop).collect()
    assert len(actual) == len(exact) == 6
    assert {row[:2]: row.est_jaccard for row in actual} == pytest.approx(
        exact, abs=0.02
    )


def test_stratified_sample_is_full_sized_unbiased_and_deterministic(stored, rows):
    groups = get_eligible_groups(rows)
    sample = reading.stratified_sample(stored).collect()
    assert sorted(sample) == sorted(
        reading.stratified_sample(stored.repartition(2, "content")).collect()
    )
    assert Counter(row[1:3] for row in sample) == {
        key: min(20, len(ids)) for key, ids in groups.items()
    }
    assert sum(row.weight for row in sample) == pytest.approx(
        sum(map(len, groups.values()))
    )
    assert all(row.content == rows[row.unique_id]["content"] for row in sample)
    relative_ranks = [
        (groups[row[1:3]].index(row.unique_id) + 0.5) / row.n_group for row in sample
    ]
    assert sum(relative_ranks) / len(relative_ranks) == pytest.approx(
        0.5, abs=1 / math.sqrt(len(relative_ranks))
    )

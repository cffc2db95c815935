"""Validate fitted models against direct solutions, held-out rows and known structure in synthetic reviews."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from starphrase.analyses import effects, naive_bayes, segments, topics, word_vectors
from starphrase.plans import models
from starphrase.plans.catalog import equivalent_sql
from starphrase.settings import BROADCAST_BYTES, scoped_settings
from starphrase.sources.tables import Tables
from tests.comparison import assert_same_rows, connect
from tests.sample_data import review, reviews, table, word


def test_classifier_is_accurate_on_held_out_reviews(spark, data_root, tmp_path):
    tables = Tables(spark, str(data_root / "sf0.01"))
    predictions = models.train_polarity_model(
        tables.reviews(), tables.stop_words(), str(tmp_path)
    ).collect()
    confusion = Counter(
        f"n{row.rating}_as_{row.predicted_rating}" for row in predictions
    )
    accuracy = (confusion["n1_as_1"] + confusion["n5_as_5"]) / len(predictions)
    assert accuracy > 0.85
    assert spark.read.parquet(f"{tmp_path}/evaluation").first().asDict() == {
        "accuracy": accuracy,
        **confusion,
    }


def test_same_tokens_score_equally_regardless_of_held_out_rating(spark, stop):
    words = [word(number) for number in range(40)]
    training = [
        review(" ".join(words[n::3]), [1, 5][n % 2], review_id=5 * n + 1)
        for n in range(9)
    ]
    held_out = [
        review(" ".join(words[::step]), score, review_id=0)
        for step, score in ((1, 1), (-1, 5))
    ]
    train_df, test_df = naive_bayes.split_for_training(
        reviews(spark, training + held_out), stop
    )
    first, second = naive_bayes.classify_polarity(
        naive_bayes.NaiveBayes.train(train_df, stop), test_df, stop
    ).collect()
    assert first.p_negative == second.p_negative


def test_reviews_without_tokens_do_not_affect_prior(spark, stop, tmp_path):
    rows = [
        review("awful", 1, review_id=1),
        review("lovely", 5, review_id=2),
        review("awful", 1, review_id=5),
    ]
    rows += [review("!!! the", 5, review_id=3)] * 10
    [prediction] = models.train_polarity_model(
        reviews(spark, rows), stop, str(tmp_path)
    ).collect()
    assert math.isclose(prediction.p_negative, 2 / 3, rel_tol=1e-6)


def test_long_review_has_finite_probability_and_ties_resolve_to_lower_rating(
    spark, stop
):
    examples = [
        ("awful both", 2),
        ("lovely both", 4),
        ("lovely " * 5000, None),
        ("both", 17),
        ("unseen", None),
    ]
    imputed_df = naive_bayes.predict_missing_ratings(
        reviews(spark, [review(*example) for example in examples]), stop
    )
    assert sorted(imputed_df.collect()) == [(2, 4, 1.0), (3, 2, 0.5)]


def test_flags_mismatch_when_model_is_trained_only_on_opposite_rating(spark, stop):
    df = reviews(
        spark, [review("lovely tool", 5), review("lovely tool", 5), review("lovely", 1)]
    )
    assert naive_bayes.find_rating_mismatches(df, stop).collect() == [
        (2, "Notes", 1, 1.0)
    ]


def test_effects_match_a_direct_least_squares_solution(spark, stop):
    rng = random.Random(5)
    texts = [
        rng.choices(["slow", "fast", "sync", "menu"], k=rng.randint(0, 6))
        for _ in range(200)
    ]
    ratings = [rng.randint(1, 5) for _ in texts]
    rows = [review(" ".join(text), score) for text, score in zip(texts, ratings)] + [
        review("slow sync", None)
    ]
    actual = effects.estimate_rating_effects(
        reviews(spark, rows), stop, n_features=10
    ).collect()

    phrase_sets = [set(map(" ".join, pairwise(text))) for text in texts]
    doc_freq = Counter(phrase for phrases in phrase_sets for phrase in phrases)
    features = sorted(doc_freq, key=lambda phrase: (-doc_freq[phrase], phrase))[:10]
    design_matrix = np.array(
        [[1, *[feature in phrases for feature in features]] for phrases in phrase_sets],
        float,
    )
    solution = np.linalg.lstsq(
        np.vstack([design_matrix, np.eye(11)[1:]]), [*ratings, *[0] * 10]
    )[0]
    assert [row[:2] for row in actual] == [
        (effects.INTERCEPT, 200),
        *[(name, doc_freq[name]) for name in features],
    ]
    assert [row.effect for row in actual] == pytest.approx(solution)


def test_effects_without_phrases_return_mean_rating_as_intercept(spark, stop):
    result_df = effects.estimate_rating_effects(
        reviews(spark, [review("good", 5), review(None, 2)]), stop
    )
    assert result_df.collect() == [(effects.INTERCEPT, 2, 3.5)]


def test_segments_are_deterministic_and_assign_apps_to_nearest_centroid(spark, odd_dir):
    actual = sorted(models.app_segments(spark, odd_dir).collect())
    assert actual == sorted(models.app_segments(spark, odd_dir).collect())

    mentions = connect(odd_dir).sql(f"""SELECT app_name, unnest(split(bigrams, '|'))
        FROM ({equivalent_sql("tokenize_reviews")}) JOIN reviews USING (unique_id)
        WHERE rating = 1 AND bigrams <> '' AND app_name IS NOT NULL""")
    counts = Counter(mentions.fetchall())
    totals = Counter(phrase for _, phrase in counts.elements())
    features = sorted(totals, key=lambda phrase: (-totals[phrase], phrase))[:100]
    assert {row.app_name for row in actual} == {
        app for app, phrase in counts if phrase in features
    }
    vectors = np.array(
        [[counts[row.app_name, feature] for feature in features] for row in actual],
        float,
    )
    assert [row.n_mentions for row in actual] == list(vectors.sum(axis=1))

    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([row.segment - 1 for row in actual])
    assert set(labels) == set(range(8))
    distances = np.array(
        [
            np.linalg.norm(vectors - vectors[labels == k].mean(axis=0), axis=1)
            for k in range(8)
        ]
    )
    assert [row.distance for row in actual] == pytest.approx(
        distances[labels, range(len(actual))]
    )
    assert [row.distance for row in actual] == pytest.approx(distances.min(axis=0))


def test_apps_with_proportional_complaints_share_a_segment(spark, stop):
    rows = [
        review("slow sync again", app="A"),
        *[review("slow sync again", app="B")] * 7,
        review("ugly icons"),
    ]
    a, b, other = sorted(segments.segment_apps(reviews(spark, rows), stop).collect())
    assert a.segment == b.segment and {a.segment, other.segment} == {1, 2}
    assert a.distance == b.distance == other.distance == 0


def test_topic_model_recovers_known_themes(spark, stop):
    rng = random.Random(6)
    themes = {
        app: [word(100 * n + k) for k in range(3)]
        for n, app in enumerate(["A", "B"], 1)
    }
    rows = [
        review(" ".join(rng.choices(themes[app], k=12)), app=app)
        for app in themes
        for _ in range(60)
    ]
    rows += [review("lovely tool", 5, "C"), review(None), review("alone", app="D")]
    actual = topics.compute_topic_shares(
        reviews(spark, rows), stop, n_topics=2, n_phrases=4
    ).collect()

    by_app = defaultdict(list)
    for row in actual:
        by_app[row.app_name].append(row)
    assert set(by_app) == set(themes)
    for app, shares in by_app.items():
        dominant_topic = max(shares, key=lambda row: row.share)
        assert (
            math.isclose(sum(row.share for row in shares), 1)
            and dominant_topic.share > 0.8
        )
        assert set(dominant_topic.leading_phrases.replace(",", "").split()) <= set(
            themes[app]
        )


def test_topic_model_finds_rare_phrase_topic_and_counts_all_reviews(spark, stop):
    rng = random.Random(9)
    common = [word(n) for n in range(25)]
    rare = [word(n) for n in range(100, 110)]
    rows = [
        review(" ".join(rng.choices(common, k=40)), app="Common") for _ in range(400)
    ]
    rows += [
        review(" ".join(rng.choices(rare, k=20)), app=app)
        for app in ("Rare", None)
        for _ in range(25)
    ]
    rows.append(review("lone phrase", app="Lone"))
    doc_freq = Counter(
        pair for row in rows for pair in set(pairwise(row["content"].split()))
    )
    assert all(first in common for (first, _), _ in doc_freq.most_common(500))

    actual = topics.compute_topic_shares(
        reviews(spark, rows), stop, n_topics=3
    ).collect()
    assert {row.app_name: row.n_reviews for row in actual} == {
        "Common": 400,
        "Rare": 25,
        "Lone": 1,
    }
    [dominant_topic] = [
        row for row in actual if row.app_name == "Rare" and row.share > 0.9
    ]
    assert set(dominant_topic.leading_phrases.replace(",", "").split()) <= set(rare)


def test_synonyms_are_found_through_rare_contexts(spark, stop):
    filler = [review(" ".join(word(n) for n in range(2100)))] * 3
    df = reviews(
        spark,
        [
            *filler,
            review("seldom glitches hereabouts"),
            review("seldom hiccups hereabouts"),
        ],
    )
    terms_df = table(spark, "term string", [("glitches",)])
    result_df = word_vectors.find_nearest_words(
        word_vectors.learn_vectors(df, stop), terms_df, stop, n=1
    )
    assert result_df.collect() == [("glitches", 1, "hiccups", 1.0)]


def test_words_with_similar_contexts_are_nearest_neighbours(spark, stop):
    rng = random.Random(7)
    groups = [["crashes", "freezes"], ["pricey", "costly"], ["ugly", "plain"]]
    rows = [
        review(
            f"{word(10 * n + rng.randrange(4))} {rng.choice(synonyms)} {word(10 * n + 5 + rng.randrange(4))}"
        )
        for n, synonyms in enumerate(groups)
        for _ in range(150)
    ]
    vectors_df = word_vectors.learn_vectors(
        reviews(spark, [*rows, review(None), review("echo " * 99)]), stop
    )
    terms_df = table(
        spark, "term string", zip(["It CRASHES", "pricey", "pricey", "$$$", "unheard"])
    )
    actual = word_vectors.find_nearest_words(vectors_df, terms_df, stop, n=1).collect()
    assert sorted(row[:3] for row in actual) == [
        ("It CRASHES", 1, "freezes"),
        ("pricey", 1, "costly"),
    ]
    assert all(0.9 < row.similarity <= 1 for row in actual)


def test_word_vectors_match_a_dense_computation(spark, stop):
    rng = random.Random(8)
    texts = [[rng.randrange(8) for _ in range(rng.randrange(6))] for _ in range(80)]
    counts = np.zeros((8, 8))
    for text in texts:
        for a, b in [*zip(text, text[1:]), *zip(text, text[2:])]:
            counts[[a, b], [b, a]] += a != b
    totals = counts.sum(axis=1)
    weights = np.log(
        np.maximum(counts / totals[:, None] / (totals**0.75 / (totals**0.75).sum()), 1)
    )
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)

    df = reviews(spark, [review(" ".join(map(word, text))) for text in texts])
    expected = [
        (word(a), word(b), float(weights[a, b])) for a, b in zip(*weights.nonzero())
    ]
    assert_same_rows(word_vectors.learn_vectors(df, stop).collect(), expected)


def test_topic_model_iteration_does_not_shuffle_model_or_frequent_phrase_pairs(
    spark, stop, monkeypatch, capsys
):
    rng = random.Random(3)
    themes = {
        app: [word(100 * n + k) for k in range(4 + n)] for n, app in enumerate("AB", 1)
    }
    df = reviews(
        spark,
        [
            review(" ".join(rng.choices(themes[app], k=12)), app=app)
            for app in "AAB" * 30
        ],
    )
    expected = sorted(topics.compute_topic_shares(df, stop, n_topics=2).collect())

    original_update = topics._improved
    monkeypatch.setattr(
        topics,
        "_improved",
        lambda *args: original_update(*args).explain() or original_update(*args),
    )
    # A third of the phrases fit within the first broadcast limit; none fit within the second.
    for limit in (800, 0):
        with scoped_settings(
            spark, {BROADCAST_BYTES: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
        ):
            actual = sorted(topics.compute_topic_shares(df, stop, n_topics=2).collect())
        assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
        assert [row.share for row in actual] == pytest.approx(
            [row.share for row in expected], abs=1e-9
        )
    plans = capsys.readouterr().out.split("== Physical Plan ==")[1:]
    # Expect two shuffles: one for pairs where both phrases are rare, and one to aggregate the sums.
    assert plans and all(plan.count("ENSURE_REQUIREMENTS") == 2 for plan in plans)

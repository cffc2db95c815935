"""Test pattern mining on adversarial inputs: long duplicated texts, long chains and threshold boundaries."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from starphrase.analyses import (
    associations,
    issues,
    long_phrases,
    phrase_stats,
    vocabulary,
)
from starphrase.operators.support import SupportThreshold
from tests.comparison import assert_same_rows
from tests.sample_data import review, reviews, table, word


def compute_expected_maximal_phrases(rows, min_reviews):
    review_ids_by_phrase = defaultdict(set)
    for row in rows:
        tokens = tuple(row["content"].split())
        for start, end in combinations(range(len(tokens)), 2):
            review_ids_by_phrase[int(row["score"]), tokens[start : end + 1]].add(
                row["review_id"]
            )
    frequent = {
        key: len(ids)
        for key, ids in review_ids_by_phrase.items()
        if len(ids) >= min_reviews
    }
    subphrases = {
        (rating, subphrase)
        for rating, phrase in frequent
        for subphrase in (phrase[1:], phrase[:-1])
    }
    return [
        (key[0], " ".join(key[1]), len(key[1]), n)
        for key, n in frequent.items()
        if key not in subphrases
    ]


@pytest.mark.parametrize("n_words", [2, 40])
def test_maximal_phrases_of_overlapping_excerpts_match_brute_force(
    spark, stop, n_words
):
    rng = random.Random(n_words)
    passage = [word(rng.randrange(n_words)) for _ in range(130)]
    rows = []
    for _ in range(50):
        excerpt = passage[rng.randrange(30) : rng.randrange(20, 130)]
        excerpt.insert(rng.randrange(200), word(rng.randrange(n_words)))
        rows.append(
            review(" ".join(excerpt), rng.choice([1, 5]), review_id=rng.randrange(35))
        )
    rows += [rows[0] | {"review_id": review_id} for review_id in (100, 101)]
    result_df = long_phrases.find_maximal_frequent_phrases(
        reviews(spark, rows), stop, SupportThreshold(3, 2000)
    )
    assert_same_rows(result_df.collect(), compute_expected_maximal_phrases(rows, 3))


def test_duplicated_text_yields_one_maximal_phrase(spark, stop):
    long_text = " ".join(word(number) for number in range(600))
    result_df = long_phrases.find_maximal_frequent_phrases(
        reviews(spark, [review(long_text)] * 200), stop
    )
    assert result_df.collect() == [(1, long_text, 600, 200)]


def test_very_long_text_yields_one_maximal_phrase_without_broadcast(
    spark, stop, nothing_is_small
):
    long_text = " ".join(word(number) for number in range(8000))
    result_df = long_phrases.find_maximal_frequent_phrases(
        reviews(spark, [review(long_text)] * 5), stop
    )
    assert result_df.collect() == [(1, long_text, 8000, 5)]


def test_term_expansion_is_transitive_and_stops_at_weak_association(spark, stop):
    chain = ["crash", "freeze", "hang", "stall"]
    rows = [
        review(f"{first} {second}")
        for first, second in zip(chain, chain[1:])
        for _ in range(3)
    ]
    rows += [review("stall common")] * 3 + [review("common")] * 4
    terms_df = table(
        spark,
        "term string, theme string",
        [("The CRASH", "stability"), ("absent", "other")],
    )
    actual = issues.expand_terms(reviews(spark, rows), terms_df, stop).collect()
    assert {row.token: row.hops for row in actual} == {
        token: hops for hops, token in enumerate(chain)
    }


def test_word_subsets_of_duplicated_complaint_are_frequent_itemsets(spark, stop):
    words = [word(number) for number in range(9)]
    rows = [review(" ".join(words))] * 5 + [review(" ".join(words[::-1]), 4)] * 15
    expected = [
        (" ".join(itemset), n, 5, 20, 0.25)
        for n in (2, 3, 4)
        for itemset in combinations(words, n)
    ]
    assert_same_rows(
        associations.find_frequent_word_sets(reviews(spark, rows), stop).collect(),
        expected,
    )


def test_misspellings_are_one_edit_from_much_more_frequent_tokens(spark, stop):
    text = (
        "battery " * 40
        + "buttery " * 20
        + "batery xbattery batterx bottery battrey "
        + "batter " * 3
        + "z" * 9000
    )
    actual = vocabulary.find_misspellings(
        reviews(spark, [review(text)]), stop
    ).collect()
    assert sorted(actual) == [
        (typo, "battery", 1, 40)
        for typo in ("batery", "batterx", "bottery", "xbattery")
    ]


def test_finds_misspelling_of_very_long_token(spark, stop):
    token = "".join(random.Random(1).choices("abcdefgh", k=17_000))
    df = reviews(spark, [*[review(token)] * 20, review(token[:9000] + token[9001:])])
    assert vocabulary.find_misspellings(df, stop).collect() == [
        (token[:9000] + token[9001:], token, 1, 20)
    ]


def test_reach_ranks_widely_used_phrase_above_repeats_in_one_review(spark, stop):
    spam = [review("buy cheap coins " * 50, review_id=1, author_id=1)] * 3
    genuine = [
        review("slow sync", review_id=2 + n % 2, author_id=n or None, thumbs_up=n)
        for n in range(3)
    ]
    assert phrase_stats.reach(reviews(spark, spam + genuine), stop, n=1).collect() == [
        (1, 1, "slow sync", 2, 2, 1, 3)
    ]

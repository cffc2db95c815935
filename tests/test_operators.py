"""Test the DataFrame operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starphrase.operators.distribution import (
    add_row_id,
    replicate_to_target,
    repartition_small_scan,
)
from starphrase.operators.graph import connected_components, weighted_centrality
from starphrase.operators.joins import (
    broadcast_hot_rows,
    join_lookup,
    join_null_safe,
    join_salted,
    materialize_with_size,
)
from starphrase.operators.matching import TermMatcher
from starphrase.operators.neighbours import nearest_by_cosine, score_candidate_pairs
from starphrase.operators.products import count_pairs, dot_products
from starphrase.operators.ranking import GROUP_LIMIT_SETTING, top_n_per_group
from starphrase.operators.support import SupportThreshold
from starphrase.operators.terms import TermSet
from starphrase.settings import BROADCAST_BYTES, INLINE_TERMS, scoped_settings
from tests.comparison import assert_same_rows
from tests.sample_data import table, word

SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 16}


@pytest.mark.parametrize(
    ("n_rows", "target", "copies"),
    [(3, 10, 4), (5, 10, 3), (10, 10, 2), (12, 10, 1), (0, 10, 0), (1, 9000, 9001)],
)
def test_replication_exceeds_target_with_equal_copies_per_row(
    spark, n_rows, target, copies
):
    rows = add_row_id(replicate_to_target(spark.range(n_rows), target)).collect()
    assert Counter(row.id for row in rows) == {
        row_id: copies for row_id in range(n_rows)
    }
    assert len({row.unique_id for row in rows}) == len(rows)


def test_repartition_small_scan_shuffles_only_when_cores_would_idle(spark):
    partitioned_df = spark.range(100, numPartitions=3)
    assert repartition_small_scan(partitioned_df) is partitioned_df
    assert (
        repartition_small_scan(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == 4
    )


@pytest.mark.parametrize("threshold", [1000, 2])
def test_top_n_per_group_with_and_without_window_group_limit(spark, threshold):
    df = spark.range(300).select(
        F.when(F.col("id") > 1, F.col("id") % 2).alias("key"), "id"
    )
    with scoped_settings(spark, {GROUP_LIMIT_SETTING: threshold}):
        actual = top_n_per_group(df, ["key"], [F.desc("id")], 3).collect()
    ids = {None: [1, 0], 0: [298, 296, 294], 1: [299, 297, 295]}
    assert_same_rows(
        actual,
        [(key, value, rank) for key in ids for rank, value in enumerate(ids[key], 1)],
    )


def test_size_check_counts_bytes_and_not_just_rows(spark):
    with scoped_settings(spark, {BROADCAST_BYTES: 1000}):
        assert materialize_with_size(
            table(spark, "text string", [("short",), (None,)])
        ).is_small
        assert not materialize_with_size(
            table(spark, "texts array<string>", [(["long" * 300],)])
        ).is_small


def test_lookup_join_is_complete_when_the_lookup_is_too_large_to_broadcast(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr("starphrase.operators.joins.ROWS_PER_SALT", 5)
    keys = [0] * 50 + list(range(20)) + [None, 99]
    lookup_df = table(
        spark, "key int, weight int", [(key, keys.count(key)) for key in range(20)]
    )
    joined_df = join_lookup(
        table(spark, "key int", [(key,) for key in keys]), lookup_df, ["key"], "weight"
    )
    assert_same_rows(joined_df.collect(), [(key, keys.count(key)) for key in keys[:-2]])


def test_salted_join_scans_fact_table_once_and_splits_hot_key(spark, nothing_is_small):
    fact_df = spark.range(20_000, numPartitions=8).select(
        F.when(F.col("id") > 1, 7).otherwise(F.col("id")).alias("key")
    )
    lookup_df = table(spark, "key int, weight int", [(7, 19_998), (0, 1)])
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = join_salted(fact_df, lookup_df, ["key"], "weight", "left")
        assert (
            joined_df._jdf.queryExecution().executedPlan().toString().count("Range (")
            == 1
        )
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter((row.key, row.weight) for row in rows) == {
        (7, 19_998): 19_998,
        (0, 1): 1,
        (1, None): 1,
    }
    assert len({row.task for row in rows if row.key == 7}) > 1


def test_hot_rows_fit_within_broadcast_limit(spark):
    lookup_df = table(
        spark,
        "word string, count int",
        [("the", 900), ("of", 500), ("rare", 1), ("long" * 99, 950)],
    )
    with scoped_settings(spark, {BROADCAST_BYTES: 60}):
        assert_same_rows(
            broadcast_hot_rows(lookup_df, "count").collect(), [("the",), ("of",)]
        )


def test_null_safe_join_matches_null_keys(spark):
    left = table(spark, "key int, a int", [(None, 1), (1, 2)])
    right = table(spark, "key int, b int", [(None, 3), (2, 4)])
    assert_same_rows(
        join_null_safe(left, right, ["key"], "full").collect(),
        [(None, 1, 3), (1, 2, None), (2, None, 4)],
    )


@pytest.mark.parametrize("limit", [100, 1])
def test_term_set_inline_and_join_strategies_are_equivalent(spark, limit):
    terms_df = table(
        spark, "term string", [("a",), ("b c",), ("a",), ("x') OR ('",), (None,)]
    )
    df = table(
        spark,
        "items array<string>",
        [(["z", "a", "b c", "a"],), (["z"],), (["z"],), ([],)],
    )
    with scoped_settings(spark, {INLINE_TERMS: limit}):
        terms = TermSet.from_table(terms_df, "term")
    result_df = terms.flag(
        terms.drop(terms.keep(df, "items", "kept"), "items", "left"), "items", "flags"
    )
    mixed_row = (["a", "b c", "a"], ["z"], [False, True, True, True])
    assert_same_rows(
        result_df.drop("items").collect(),
        [mixed_row, *[([], ["z"], [False])] * 2, ([], [], [])],
    )


def test_terms_match_whole_consecutive_words(spark):
    texts = ["It WON'T  sync!", "won't syncing", "lags", "lag, lag", "wont sync", None]
    df = table(spark, "id int, content string", enumerate(texts))
    terms_df = table(spark, "term string", [("won't sync",), ("Lag",), ("$$$",)])
    assert_same_rows(
        TermMatcher(terms_df).match(df, ["id"]).collect(),
        [(0, "won't sync"), (3, "Lag"), (3, "Lag")],
    )


def test_duplicate_terms_do_not_count_towards_inline_limit(spark):
    with scoped_settings(spark, {INLINE_TERMS: 5}):
        stop_words = TermSet.from_table(
            table(spark, "word string", [("the",)] * 6), "word"
        )
    filtered_df = stop_words.drop(
        table(spark, "words array<string>", [(["the", "end"],)]), "words", "words"
    )
    assert filtered_df.collect() == [(["end"],)]
    assert "Join" not in filtered_df._jdf.queryExecution().analyzed().toString()


def test_pair_counts_match_brute_force(spark):
    rng = random.Random(1)
    names = [word(number) for number in range(25)] + ["Zé", "🙂", ""]
    baskets = [rng.sample(names, rng.choice([0, 1, 3, 28])) for _ in range(150)]
    df = table(spark, "items array<string>", zip(baskets)).repartition(3)
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    with scoped_settings(spark, SMALL_ARROW_BATCH_CONF):
        assert_same_rows(
            count_pairs(df, "items").collect(),
            [(*pair, n) for pair, n in pair_counts.items()],
        )


@pytest.mark.parametrize("tile_items", [100, 4])
def test_dot_products_match_brute_force_regardless_of_tile_size(spark, tile_items):
    rng = random.Random(2)
    vectors = {
        word(n): {
            feature: rng.randint(1, 10**11) for feature in rng.sample(range(12), 3)
        }
        for n in range(15)
    }
    entries = [
        (item, feature, value)
        for item, vector in vectors.items()
        for feature, value in vector.items()
    ]
    expected = [
        (
            a,
            b,
            len(shared),
            float(sum(vectors[a][feature] * vectors[b][feature] for feature in shared)),
        )
        for a, b in combinations(sorted(vectors), 2)
        if (shared := vectors[a].keys() & vectors[b].keys())
    ]
    df = table(spark, "item string, feature int, value bigint", entries)
    assert_same_rows(
        dot_products(df, "item", "feature", "value", 15, tile_items).collect(), expected
    )


def test_nearest_neighbours_are_exact_without_all_pairs_join_on_hot_feature(spark):
    rng = random.Random(4)
    counts = np.zeros((2000, 100))
    counts[:, 0] = 1
    for row in range(1700):
        counts[row, [0, 1, 2 + row % 98]] = (
            rng.randint(1, 3),
            rng.randint(0, 2),
            rng.randint(1, 30),
        )
    names = [f"{row:04}" for row in range(len(counts))]
    entries = [
        (names[row], int(column), int(counts[row, column]))
        for row, column in np.argwhere(counts)
    ]
    df = table(spark, "item string, feature int, count bigint", entries)

    norms = np.linalg.norm(counts, axis=1)
    cosines = counts @ counts.T / np.outer(norms, norms)
    shared_counts = np.sign(counts) @ np.sign(counts).T
    np.fill_diagonal(cosines, -1)
    expected = [
        (
            names[row],
            rank,
            names[neighbour],
            float(cosines[row, neighbour]),
            int(shared_counts[row, neighbour]),
        )
        for row, neighbours in enumerate(
            np.argsort(-cosines.round(9), kind="stable")[:, :5]
        )
        for rank, neighbour in enumerate(neighbours, 1)
    ]
    assert_same_rows(nearest_by_cosine(df, 5).collect(), expected)
    assert (
        score_candidate_pairs(df.filter("feature != 1"), 5).count()
        < len(counts) ** 2 / 100
    )


def test_connected_components_span_arrow_batches(spark):
    chain = [(number, number + 1) for number in range(120)]
    star = [(500, number) for number in range(501, 560)]
    edges = [
        (word(a), word(b))
        for a, b in [*chain, *star, (900, 901), (901, 900), (950, 950)]
    ]
    random.Random(3).shuffle(edges)
    with scoped_settings(spark, SMALL_ARROW_BATCH_CONF):
        actual = connected_components(
            table(spark, "source string, target string", edges)
        ).collect()
    members = defaultdict(list)
    for node, component in sorted(actual):
        members[component].append(node)
    expected = [range(121), range(500, 560), [900, 901], [950]]
    assert sorted(members.values()) == sorted(
        sorted(map(word, nodes)) for nodes in expected
    )


def test_centrality_matches_brute_force_when_a_hub_is_split(spark):
    edges = [("hub", word(number), number + 1) for number in range(9)] + [
        ("wa", "wb", 2),
        ("wb", "wa", 3),
    ]
    graph = defaultdict(Counter)
    for a, b, weight in edges:
        graph[a][b] += weight
        graph[b][a] += weight
    scores = dict.fromkeys(graph, 1.0)
    for _ in range(3):
        scores = {
            node: 0.15
            + 0.85
            * sum(
                scores[src] * weight / graph[src].total()
                for src, weight in neighbours.items()
            )
            for node, neighbours in graph.items()
        }
    edges_df = table(spark, "source string, target string, weight int", edges)
    actual = weighted_centrality(
        edges_df, [], iterations=3, links_per_block=2
    ).collect()
    assert_same_rows(
        actual, [(node, len(graph[node]), score) for node, score in scores.items()]
    )


def test_support_threshold_uses_stricter_bound():
    assert [
        SupportThreshold(3, 1000).rows_of(total)
        for total in (0, 3000, 3001, 10**18 + 1)
    ] == [3, 3, 4, 10**15 + 1]

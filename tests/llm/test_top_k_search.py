"""Test histogram-based top-k selection against a full sort of all scores."""

import math
import random

from starphrase.llm.top_k_search import quantize, top_k_search
from tests.comparison import assert_same_rows
from tests.llm.samples import with_clashing_columns
from tests.sample_data import table

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(query_ids, vectors, k):
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        scores = {
            vec_id: max(-(2**63), min(score, 2**63 - 1))
            for vec_id, score in scores.items()
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k], 1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


def test_batched_queries_handle_ties_hot_vectors_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr("starphrase.llm.top_k_search.QUERY_BLOCK_BYTES", 40_000)
    rng = random.Random(1)
    vectors = {
        n: [9, 9, -9] if n % 3 == 0 else [rng.randint(-20, 20) for _ in range(3)]
        for n in range(300)
    }
    vectors |= {300: [], 310: [0, 0, 0], 320: [-7], 321: [1, 2, 3, 4]}
    edge_cases = [
        (None, [99, 99, 99]),
        (330, None),
        (340, [99, None, 99]),
        (0, vectors[0]),
        (3, [-99, 0, 0]),
    ]
    df = with_clashing_columns(
        table(spark, VECTORS_SCHEMA, [*vectors.items(), *edge_cases])
    )
    result = top_k_search(df.filter("vec_id % 10 = 0"), df, k=4).collect()
    assert_same_rows(result, brute_force(range(0, 321, 10), vectors, 4))


def test_large_scores_are_exact_and_all_candidates_are_returned_when_fewer_than_k(
    spark,
):
    vectors = {
        0: [2**30 + 1, 1],
        1: [2**30 + 1, 0],
        2: [2**30 + 1, 1],
        3: [-(2**62), 0],
        4: [2**62, 0],
    }
    df = table(spark, VECTORS_SCHEMA, list(vectors.items()))
    assert_same_rows(
        top_k_search(df, df, k=9).collect(), brute_force(vectors, vectors, 9)
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    rows = [
        (0, [0.5, -0.001, 0.0]),
        (1, [math.nan, math.inf, -math.inf, None]),
        (2, None),
    ]
    result = quantize(
        table(spark, "vec_id bigint, embedding array<float>", rows)
    ).collect()
    assert result == [(0, [128, -1, 0]), (1, [None] * 4), (2, None)]


def test_empty_tables(spark):
    single_row_df = table(spark, VECTORS_SCHEMA, [(0, [1])])
    empty_df = table(spark, VECTORS_SCHEMA, [])
    assert (
        top_k_search(empty_df, single_row_df).collect()
        == top_k_search(single_row_df, empty_df).collect()
        == []
    )

"""Test SimHash fingerprints, vantage-point trees and near-duplicate groups against brute force."""

import re
from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest

from starphrase.llm.simhash_dedup import find_near_duplicates
from starphrase.llm.vantage_tree import VantageTree
from tests.llm.samples import (
    replace_words,
    make_edge_case_documents,
    collect_by_id,
    brute_force_components,
    make_empty_documents,
    make_text,
)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_tree_prunes_most_leaves_without_false_negatives():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 2**64, 20_000, np.uint64)
    queries = points ^ np.bitwise_or.reduce(
        np.uint64(1) << rng.integers(0, 64, (3, len(points)), np.uint64)
    )
    tree = VantageTree(points, 16)
    visits = [
        (tree.leaves[leaf], query_indices)
        for leaf, query_indices in tree.visit(queries, 3)
    ]
    assert sum(
        len(np.intersect1d(members, query_indices)) for members, query_indices in visits
    ) == len(points)
    assert (
        sum(len(members) * len(query_indices) for members, query_indices in visits)
        < len(points) ** 2 / 8
    )


def test_groups_match_brute_force_across_shard_boundaries(spark, nothing_is_small):
    variants = [
        replace_words(make_text(seed, 250), n, 3 * n)
        for seed in range(6)
        for n in range(60)
    ]
    edge_cases = [
        " \t\n",
        "One",
        "ONE",
        "one two",
        "É a\xa0b c",
        "é a\xa0b c",
        "a\x0bb\x1cc d",
        make_text(9, 40_000),
    ]
    docs, texts_by_id = make_edge_case_documents(
        spark,
        [
            *variants,
            *[make_text(100 + n, 8) for n in range(400)],
            *["same"] * 50,
            *edge_cases,
        ],
    )

    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts_by_id.items()}
    component_ids = brute_force_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ],
    )
    result = collect_by_id(find_near_duplicates(docs))
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in result.items()
    } == fingerprints
    assert {doc_id: row.component_id for doc_id, row in result.items()} == component_ids
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 3
        for doc_id, root in component_ids.items()
    )


def test_empty_table(spark):
    assert find_near_duplicates(make_empty_documents(spark)).collect() == []

"""Test deduplication of synthetic templated lines and paragraphs, which share buckets but are rarely similar."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starphrase.llm import linking
from starphrase.llm.line_dedup import _LineMatcher, dedup_lines
from starphrase.llm.paragraph_dedup import _ParagraphMatcher, dedup_paragraphs
from starphrase.llm.prefix_filter import select_prefix_tokens
from starphrase.workspace import Scratch
from tests.llm.samples import (
    replace_words,
    collect_by_id,
    brute_force_components,
    make_text,
)
from tests.llm.test_line_dedup import brute_force, edit_similarity
from tests.sample_data import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


@pytest.fixture
def tile_checks(monkeypatch):
    """Lower the bucket-splitting thresholds and record how many pairs each search leaves for tiled comparison."""
    counts = []
    remaining_links = linking._remaining_links

    def remaining_links_spy(members, matcher):
        counts.append(members.agg(F.sum("n_outside")).first()[0] or 0)
        return remaining_links(members, matcher)

    monkeypatch.setattr(linking, "TANGLED_NODES", 2)
    monkeypatch.setattr(linking, "WORTH_SPLITTING", 2)
    monkeypatch.setattr(linking, "_remaining_links", remaining_links_spy)
    return counts


def jaccard(first, second):
    return len({*first} & {*second}) / len({*first, *second})


@pytest.mark.parametrize(
    ("matcher", "similarity", "gather"),
    [(_LineMatcher, edit_similarity, list), (_ParagraphMatcher, jaccard, set)],
)
def test_similar_units_always_share_a_prefix_token(spark, matcher, similarity, gather):
    base = make_text(1, 24).split()
    contents = [
        list(
            gather([*base[n % 5 : 24 - n % 3], *[f"x{n % 11}"] * (n % 4), f"y{n % 70}"])
        )
        for n in range(120)
    ]
    units = table(
        spark,
        "node bigint, content array<string>",
        list(enumerate([*contents, ["alone"]])),
    )
    with Scratch(spark, "test") as scratch:
        rows = select_prefix_tokens(
            units, matcher(units, 3, 0.8).may_be_similar, scratch
        ).collect()

    tokens = [{row.token for row in rows if row.node == node} for node in range(121)]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(120), 2)
        if similarity(contents[a], contents[b]) >= 0.8
    ]
    assert len(similar_pairs) > 500 and all(
        tokens[a] & tokens[b] for a, b in similar_pairs
    )
    assert max(map(len, tokens)) <= 6 and not tokens[120]


def test_templated_lines_avoid_all_pairs_comparison(spark, tile_checks):
    texts = [f"Reply to comment {i}" for i in range(1500)]
    # Rotated lines share the original's fingerprint and prevent it from being adjacent to its near-duplicates.
    base = make_text(1, 70)
    rotated = [
        " ".join(base.split()[offset:] + base.split()[:offset])
        for offset in (14, 28, 42, 56)
    ]
    texts += [
        rotated[0],
        *[replace_words(line, pos) for pos in (3, 20, 41) for line in (base, *rotated)],
        rotated[0],
    ]

    result = collect_by_id(
        dedup_lines(table(spark, DOCUMENTS_SCHEMA, list(enumerate(texts))))
    )
    assert {doc_id: row.text for doc_id, row in result.items()} == brute_force(
        dict(enumerate(texts))
    )
    assert sum(row.n_removed for row in result.values()) > 1
    assert 0 < tile_checks[0] < len(texts)


def test_templated_paragraphs_avoid_all_pairs_comparison(spark, tile_checks):
    texts = [
        " ".join([make_text(1, 84), *[f"w{n}x{pos}" for pos in range(16)]])
        for n in range(400)
    ]
    near_duplicates = [replace_words(text, 99) for text in texts[:20]]
    docs = table(spark, DOCUMENTS_SCHEMA, list(enumerate(texts + near_duplicates)))

    result = collect_by_id(dedup_paragraphs(docs, passage_words=None))
    assert [result[doc_id].text for doc_id in range(420)] == texts + [""] * 20
    assert tile_checks[0] < len(texts)


class OneBucket(_LineMatcher):
    """Matcher that assigns all lines to one bucket, so similar lines are rarely adjacent."""

    def buckets(self, n_units):
        return F.array(F.lit(0).cast("bigint"))


def test_bucket_splitting_finds_non_adjacent_matches(
    spark, tile_checks, nothing_is_small
):
    texts = [
        f"see the shelf {n % 40} in room r{n % 40} for item{n} note{n % 80}"
        for n in range(120)
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, list(enumerate(texts)))
    occurrences = docs.select(
        "doc_id", F.lit(0).alias("place"), F.md5("text").alias("digest")
    )
    with Scratch(spark, "test") as scratch:
        stored = scratch.store(occurrences.withColumn("sketch", F.col("doc_id")))
        duplicates = collect_by_id(
            linking.find_duplicate_occurrences(
                stored, OneBucket(docs, 64, 0.8), scratch
            )
        )

    lines = [text.split() for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(120), 2)
        if edit_similarity(lines[a], lines[b]) >= 0.8
    ]
    assert duplicates.keys() == {
        node
        for node, root in brute_force_components(range(120), edges).items()
        if node != root
    }
    assert len(duplicates) == 80 and 0 < tile_checks[0] < 10 * len(texts)

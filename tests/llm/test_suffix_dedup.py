"""Test sorted suffix runs, the loser tree merge and duplicate substring removal against brute force."""

import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starphrase.llm import suffix_runs
from starphrase.llm.suffix_dedup import remove_duplicate_substrings
from starphrase.llm.suffix_runs import decode_run, encode_run, merge_runs
from tests.llm.samples import (
    replace_words,
    make_edge_case_documents,
    collect_by_id,
    make_empty_documents,
    make_text,
)

RUNS = st.lists(
    st.lists(st.text("ab\0", max_size=8).map(str.encode), min_size=1, max_size=9).map(
        sorted
    ),
    max_size=9,
)


def round_trip_runs(runs):
    return [
        decode_run(encode_run([(text, text[:2], 7, -1, 3) for text in run]))
        for run in runs
    ]


@settings(max_examples=200)
@given(runs=RUNS)
def test_merge_runs_returns_sorted_suffixes_with_lcp_lengths(runs):
    texts = sorted(text for run in runs for text in run)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *texts], texts)
    ]
    assert list(merge_runs(round_trip_runs(runs))) == [
        (n, (text, text[:2], 7, -1, 3)) for n, text in zip(lcp_lengths, texts)
    ]


def test_common_prefix_is_compared_at_most_once_per_run(monkeypatch):
    runs = round_trip_runs(
        [[b"x" * 100 + bytes([pos, run]) for pos in range(50)] for run in range(8)]
    )
    compare, starts = suffix_runs.common_prefix, []
    monkeypatch.setattr(
        suffix_runs,
        "common_prefix",
        lambda a, b, offset: starts.append(offset) or compare(a, b, offset),
    )
    assert len(list(merge_runs(runs))) == 400
    assert sum(start < 100 for start in starts) == 7


def assert_equals_brute_force(spark, texts, min_bytes):
    docs, texts_by_id = make_edge_case_documents(spark, texts)
    corpus = {doc_id: text.encode() for doc_id, text in texts_by_id.items()}
    counts = Counter(
        data[pos : pos + min_bytes]
        for data in corpus.values()
        for pos in range(len(data) - min_bytes + 1)
    )
    result = collect_by_id(remove_duplicate_substrings(docs, min_bytes))
    assert result.keys() == corpus.keys()
    for doc_id, data in corpus.items():
        spans = []
        for pos in range(len(data) - min_bytes + 1):
            if counts[data[pos : pos + min_bytes]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= pos else pos,
                        pos + min_bytes,
                    )
                )
        removed_positions = {pos for span in spans for pos in range(*span)}
        expected_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_positions
        )
        assert result[doc_id][1:] == (
            expected_bytes,
            len(data),
            len(removed_positions),
            spans,
        )


def test_removes_duplicate_substrings_across_and_within_documents(spark):
    passage = make_text(1, 90, "de")
    long_text = make_text(2, 40_000)
    at_threshold = make_text(3, 60)[:200]
    below_threshold = make_text(4, 60)[:199]
    texts = [
        *[
            f"{make_text(10 + n, n * 7)}{passage}{make_text(20 + n, 5)}"
            for n in range(4)
        ],
        replace_words(passage, 45),
        *[
            f"{separator}{at_threshold}{separator}{below_threshold}{separator}"
            for separator in "#%"
        ],
        "a" * 200,
        "b" * 201,
        "né " * 300,
        # A passage split across adjacent documents must not match the full passage.
        *[make_text(5, 60)[:300], make_text(5, 60)[:150], make_text(5, 60)[150:300]],
        long_text,
        long_text[2**18 - 150 : 2**18 + 150],
    ]
    assert_equals_brute_force(spark, texts, 200)


def test_matches_brute_force_with_skewed_anchors_and_multilevel_merge(
    spark, monkeypatch
):
    monkeypatch.setattr("starphrase.llm.suffix_dedup.CROWDED_SUFFIXES", 1)
    monkeypatch.setattr("starphrase.llm.suffix_dedup.FAN_OUT", 2)
    texts = [
        f"{make_text(n, 12)} all rights reserved {make_text(n % 150 + 999, 6)}"
        for n in range(300)
    ]
    assert_equals_brute_force(spark, texts, 26)


def test_empty_table_and_invalid_min_bytes(spark):
    assert remove_duplicate_substrings(make_empty_documents(spark)).collect() == []
    with pytest.raises(ValueError, match="min_bytes"):
        remove_duplicate_substrings(make_empty_documents(spark), 1)

"""Test paragraph and passage deduplication against brute force and on injected duplicate passages."""

import re
from itertools import combinations

import pytest

from starphrase.llm.paragraph_dedup import dedup_paragraphs, tune_bands
from tests.llm.samples import (
    replace_words,
    make_edge_case_documents,
    collect_by_id,
    brute_force_components,
    make_empty_documents,
    make_text,
)
from tests.sample_data import table


def brute_force(texts):
    paragraphs = {
        (doc_id, n): line
        for doc_id, text in texts.items()
        for n, line in enumerate(text.splitlines(True))
    }
    words = {key: re.findall(r"\w+", line.lower()) for key, line in paragraphs.items()}
    shingles = {
        key: set(zip(*[tokens[n:] for n in range(5)])) or {tuple(tokens)}
        for key, tokens in words.items()
        if tokens
    }
    component_ids = brute_force_components(
        paragraphs,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
        ],
    )
    return {
        doc_id: "".join(
            line
            for key, line in paragraphs.items()
            if key[0] == doc_id and component_ids[key] == key
        )
        for doc_id in texts
    }


def test_tune_bands_selects_longest_bands_meeting_target_recall():
    assert tune_bands(0.8, 0.995, 64) == (11, 4)
    assert tune_bands(0.8, 0.995, 128) == (18, 6)
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(0.1, 0.999, 4)


def test_paragraph_groups_match_brute_force(spark, nothing_is_small, monkeypatch):
    monkeypatch.setattr("starphrase.llm.linking.TILE_NODES", 6)
    base = make_text(1, 100, "es")
    chain_base = make_text(2, 60)
    heading = make_text(3, 19)
    variants = [
        replace_words(base, *range(n, 100, 25 + 3 * n), word=f"edit{n}")
        for n in range(30)
    ]
    # Build a chain in which only consecutive variants are similar.
    variants += [replace_words(chain_base, *range(5, 5 + 10 * n, 10)) for n in range(5)]
    texts = [
        f"{heading}\n{variant}\n\n🙂 {make_text(100 + n, 25)}"
        for n, variant in enumerate(variants)
    ]
    texts += [
        f"{make_text(4, 20)}\n{make_text(4, 20).upper()}!",
        make_text(5, 40_000),
        replace_words(make_text(5, 40_000), 7),
    ]
    docs, texts_by_id = make_edge_case_documents(spark, texts)

    result = collect_by_id(dedup_paragraphs(docs, passage_words=None))
    assert {doc_id: row.text for doc_id, row in result.items()} == brute_force(
        texts_by_id
    )
    assert result[30].spans == [(0, len(heading) + 1)]
    assert all(
        result[n].spans == [(0, len(heading) + len(variants[n]) + 2)]
        for n in range(31, 35)
    )
    assert [bool(result[n].n_removed) for n in range(35, 38)] == [True, False, True]


def test_keeps_only_first_occurrence_of_short_paragraphs(spark):
    short_paragraphs = "".join(
        f"{make_text(length, length)}\n" for length in range(1, 20)
    )
    texts = [
        short_paragraphs,
        f"{short_paragraphs.upper()}\n---",
        replace_words(make_text(19, 19), 18),
        make_text(3, 3),
        replace_words(make_text(4, 4), 3),
        "---",
    ]
    docs = table(
        spark, "doc_id bigint, text string", list(enumerate(texts))
    ).repartitionByRange(6, "doc_id")
    result = collect_by_id(dedup_paragraphs(docs))
    assert [result[n].text for n in range(6)] == [
        short_paragraphs,
        "\n---",
        "",
        "",
        texts[4],
        "---",
    ]
    min_words_result = collect_by_id(
        dedup_paragraphs(docs, min_words=20, passage_words=None)
    )
    assert [min_words_result[n].text for n in range(6)] == texts


def test_keeps_only_first_occurrence_of_passages_within_paragraphs(spark):
    passages = [make_text(n, 50 + n, "de") for n in range(20)]
    texts = [
        f"{make_text(100 + n, 30 + n)} {passages[n % 20]} {make_text(200 + n, 60)}"
        for n in range(60)
    ]
    texts += [
        f"{make_text(300 + n, 40)} {make_text(99, 39, 'de')} {make_text(400 + n, 40)}"
        for n in range(5)
    ]
    result = collect_by_id(dedup_paragraphs(make_edge_case_documents(spark, texts)[0]))
    assert {doc_id for doc_id, row in result.items() if row.n_removed} == set(
        range(20, 60)
    )
    for n in range(20, 60):
        [(start, stop)] = result[n].spans
        removed = texts[n][start:stop]
        assert removed in passages[n % 20] and len(removed.split()) >= max(
            40, 50 + n % 20 - 20
        )
        assert result[n].text == texts[n].replace(removed, "")


def test_empty_table(spark):
    assert dedup_paragraphs(make_empty_documents(spark)).collect() == []

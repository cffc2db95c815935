"""Tests for contamination detection, using synthetic benchmark items injected into documents."""

import numpy as np
import pytest

from starphrase.llm.decontamination import HammingIndex, find_contamination
from tests.llm.samples import (
    replace_words,
    make_edge_case_documents,
    make_empty_documents,
    make_text,
    with_clashing_columns,
)
from tests.sample_data import table

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_matches_brute_force_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 14, replace=False))
        for n in range(3000)
    ]
    probes = np.tile(fingerprints, 10) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert set(HammingIndex(fingerprints, radius).search(probes)) == set(
        map(tuple, expected.tolist())
    )


def test_detects_verbatim_items_at_every_offset_across_index_blocks(spark, monkeypatch):
    monkeypatch.setattr("starphrase.llm.decontamination.INDEX_BYTES", 400_000)
    items = {
        length: make_text(length, length, "de") for length in (5, 9, 14, 33, 58, 400)
    }
    injected = [(length, offset) for length in items for offset in range(15)]
    texts = [
        f"{make_text(1000 + n, offset)} {items[length]} {make_text(2000 + n, offset % 3)}"
        for n, (length, offset) in enumerate(injected)
    ]
    texts += [
        items[33].upper().replace(" ", ",\n"),
        f"{make_text(7, 60_000)} {items[14]}",
        make_text(8, 20, "es"),
    ]
    injected += [(33, 0), (14, 60_000), (None, 0)]
    tokens = items[58].split(" ")
    texts += [
        " ".join(tokens[:29]),
        " ".join(tokens[29:]),
        " ".join(reversed(tokens)),
        "too short to match",
        make_text(6, 500),
    ]

    edge_case_items = [
        (9, items[9]),
        (None, make_text(8, 20, "es")),
        (1, None),
        (2, ""),
        (3, "too short to match"),
    ]
    benchmark = with_clashing_columns(
        table(spark, ITEMS_SCHEMA, [*items.items(), *edge_case_items])
    )
    matches = (
        find_contamination(make_edge_case_documents(spark, texts)[0], benchmark)
        .orderBy("doc_id")
        .collect()
    )
    assert matches == [
        (doc_id, item_id, 1.0, offset)
        for doc_id, (item_id, offset) in enumerate(injected)
    ]


def test_detects_near_duplicate_items_and_downweights_shared_instructions(spark):
    instruction = make_text(1, 40, "es")
    items = [make_text(n, 44, "de") for n in range(100)] + [
        f"{instruction} {make_text(n, 8)}" for n in range(100, 150)
    ]
    texts = [
        f"{make_text(500 + n, n)} {replace_words(item, 4 + n % 36)} {make_text(700 + n, 9)}"
        for n, item in enumerate(items[:100])
    ]
    texts += [replace_words(items[0], 10, 20, 30), f"{instruction} {make_text(999, 8)}"]
    matches = find_contamination(
        make_edge_case_documents(spark, texts)[0],
        table(spark, ITEMS_SCHEMA, list(enumerate(items))),
    ).collect()
    assert len(matches) >= 98
    assert all(
        row.doc_id == row.item_id < 100 and row.similarity == 35 / 40 for row in matches
    )


def test_empty_tables(spark):
    docs, _ = make_edge_case_documents(spark, [make_text(1, 30)])
    assert find_contamination(docs, table(spark, ITEMS_SCHEMA, [])).collect() == []
    assert (
        find_contamination(
            make_empty_documents(spark),
            table(spark, ITEMS_SCHEMA, [(1, make_text(1, 30))]),
        ).collect()
        == []
    )

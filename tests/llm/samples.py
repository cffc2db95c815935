"""Synthetic text and document DataFrames for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.sample_data import table

SYLLABLES = {
    "en": ["th", "ing", "er", "wh", "ly", "ea", "sh", "ou"],
    "de": ["sch", "ung", "keit", "ü", "pf", "ein", "tz", "ß"],
    "es": ["ción", "ñ", "ado", "rr", "que", "os", "ja", "í"],
}
# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = [
    "count",
    "word",
    "place",
    "digest",
    "node",
    "ids",
    "spans",
    "score",
    "feature",
    "others",
    "kept",
    "a.b",
]


def words(seed: int, n_words: int, lang: str = "en") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(n_words)
    ]


def make_text(seed: int, n_words: int, lang: str = "en") -> str:
    return " ".join(words(seed, n_words, lang))


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    return " ".join(
        word if position in positions else original
        for position, original in enumerate(text.split(" "))
    )


def make_edge_case_documents(
    spark: SparkSession, texts: list[str | None]
) -> tuple[DataFrame, dict[int, str]]:
    """Return ``texts`` as documents with null, empty, duplicate and null-ID rows added, and the expected text by ID."""
    rows = [
        *enumerate(texts),
        (-1, None),
        (-2, ""),
        (-3, "less"),
        (-3, "more"),
        (-3, None),
        (0, texts[0]),
        (None, "lost"),
    ]
    docs = table(spark, "doc_id bigint, text string", rows).repartition(3)
    expected_texts = {doc_id: text or "" for doc_id, text in enumerate(texts)} | {
        -1: "",
        -2: "",
        -3: "more",
    }
    return with_clashing_columns(docs), expected_texts


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("extra").alias(name) for name in CLASHING_NAMES])


def make_empty_documents(spark: SparkSession) -> DataFrame:
    return table(
        spark,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
        [],
    )


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def brute_force_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

"""Feature extraction for the two co-training views of a document: text content and page metadata.

Each view has a few numeric features (``numbers``) and a set of hashed ``tokens``.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from starphrase.llm.batches import list_array, compute_offsets, slice_text_batches
from starphrase.llm.corpus import deduplicate_by_key
from starphrase.llm.hashing import (
    ASSIGNED_CODES,
    Words,
    compute_rolling_hashes,
    to_strings,
)
from starphrase.workers import Batches, map_batches

VIEWS = ("content", "page")
TOKEN_BITS = 20
# Character classes whose relative frequencies are used as content features.
SYMBOL, LETTER, CAPITAL, DIGIT, SPACE, PROSE_MARK = KINDS = range(6)
PROSE_PUNCTUATION = ".,;:'\"-()’“”、。，"
MAX_SHORT_WORD_CHARS = 3
PHRASE_WORDS = 3


def build_document_views(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """Return ``doc_id`` and the ``<view>_numbers`` and ``<view>_tokens`` feature columns for each view.

    The content view covers words, character classes and repetition. The page view covers the ``metadata``
    columns and line layout, and uses no word features.
    """
    metadata_tokens = [
        _metadata_token(name, docs.schema[name].dataType) for name in metadata
    ]
    rows = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.array(*metadata_tokens).cast("array<int>").alias("page_tokens"),
    )
    columns = [
        f"{view}_numbers array<float>, {view}_tokens array<int>" for view in VIEWS
    ]
    return map_batches(
        deduplicate_by_key(rows, "doc_id", "text", "page_tokens"),
        _extract_features,
        ", ".join(["doc_id bigint", *columns]),
    )


def _metadata_token(name: str, data_type: DataType) -> Column:
    """Hash a metadata column to a token. Numbers are bucketed by magnitude, and null is a separate category."""
    value = F.col(f"`{name}`")
    if isinstance(data_type, NumericType):
        value = F.rint(2 * F.asinh(value))
    return F.pmod(F.xxhash64(F.lit(name), value.cast("string")), F.lit(2**TOKEN_BITS))


def _extract_features(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        words = Words(to_strings(batch["text"]))
        doc_idx, tokens = np.divmod(
            _pack_distinct_pairs(words.owners(), words.hashes, TOKEN_BITS),
            2**TOKEN_BITS,
        )
        n_distinct = np.bincount(doc_idx, minlength=len(batch))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "content_numbers": _columns_to_list_array(
                    _compute_content_features(words, n_distinct)
                ),
                "content_tokens": list_array(
                    compute_offsets(n_distinct), tokens.astype(np.int32)
                ),
                "page_numbers": _columns_to_list_array(_compute_layout_features(words)),
                "page_tokens": batch["page_tokens"],
            }
        )


def _compute_content_features(words: Words, n_distinct: np.ndarray) -> list[np.ndarray]:
    n_words = np.diff(words.firsts)
    n_chars = np.diff(words.text_starts)
    doc_idx = words.owners()

    def mean_per_word(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(n_words)) / np.maximum(1, n_words)

    bins = np.repeat(
        len(KINDS) * np.arange(len(n_words)), n_chars
    ) + _build_character_class_table().take(words.codes[1:])
    class_counts = np.bincount(bins, minlength=len(KINDS) * len(n_words)).reshape(
        -1, len(KINDS)
    )
    lengths = words.stops - words.starts
    ngrams = compute_rolling_hashes(words.hashes, PHRASE_WORDS)
    within_doc = np.flatnonzero(doc_idx[: len(ngrams)] == doc_idx[PHRASE_WORDS - 1 :])
    return [
        *(class_counts.T / n_chars),
        np.log1p(n_words),
        mean_per_word(doc_idx, np.log(lengths)),
        mean_per_word(doc_idx[lengths <= MAX_SHORT_WORD_CHARS]),
        np.log(2 + n_distinct) / np.log(2 + n_words),
        mean_per_word(
            doc_idx[1:][
                (words.hashes[1:] == words.hashes[:-1]) & (doc_idx[1:] == doc_idx[:-1])
            ]
        ),
        mean_per_word(doc_idx[within_doc])
        - mean_per_word(
            _pack_distinct_pairs(doc_idx[within_doc], ngrams[within_doc], 32) >> 32
        ),
    ]


def _compute_layout_features(words: Words) -> list[np.ndarray]:
    line_starts = 1 + np.flatnonzero(words.codes == ord("\n"))
    first_lines = np.searchsorted(line_starts, words.text_starts)
    n_lines = np.diff(first_lines)
    n_chars = np.diff(words.text_starts)
    max_line_len = np.maximum.reduceat(np.diff(line_starts), first_lines[:-1])
    return [
        np.log(n_chars),
        np.log(n_lines),
        np.log(n_chars / n_lines),
        np.log(max_line_len),
        max_line_len / n_chars,
    ]


def _pack_distinct_pairs(
    doc_idx: np.ndarray, hashes: np.ndarray, n_bits: int
) -> np.ndarray:
    """Pack each (document index, hash prefix) pair into one integer and return the sorted distinct values."""
    pairs = np.sort(doc_idx << n_bits | (hashes >> 64 - n_bits).view(np.int64))
    return pairs[np.diff(pairs, prepend=-1) > 0]


def _columns_to_list_array(columns: list[np.ndarray]) -> pa.ListArray:
    matrix = np.column_stack(columns).astype(np.float32)
    return list_array(len(columns) * np.arange(len(matrix) + 1), matrix.ravel())


@cache
def _build_character_class_table() -> np.ndarray:
    by_category = {"Lu": CAPITAL, "L": LETTER, "M": LETTER, "N": DIGIT, "Z": SPACE}
    categories = map(unicodedata.category, map(chr, range(ASSIGNED_CODES)))
    table = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    table[:ASSIGNED_CODES] = [
        by_category.get(name) or by_category.get(name[0], SYMBOL) for name in categories
    ]
    table[list(map(ord, "\t\n\r"))] = SPACE
    table[list(map(ord, PROSE_PUNCTUATION))] = PROSE_MARK
    return table

"""Deduplicate paragraphs with MinHash LSH, and passages within paragraphs with winnowing.

Paragraphs that collide in a band of their MinHash signatures are compared by the exact Jaccard similarity of their
word shingles, and the first in each connected component is kept. Paragraphs shorter than a shingle match only if
their words are identical.

Paragraph similarity misses a passage pasted into a longer paragraph. To catch these, winnowing selects
content-defined chunks by the minimum hash in a sliding window (Schleimer, Wilkerson and Aiken, 2003). Every copy
of a passage yields the same chunks, and chunks that appear in an earlier document are also removed.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starphrase.llm.batches import (
    expand_ranges,
    list_array,
    compute_offsets,
    slice_text_batches,
)
from starphrase.llm.corpus import join_on_doc_id, get_document_texts
from starphrase.llm.hashing import (
    Words,
    mix64,
    generate_odd_constants,
    compute_rolling_hashes,
    to_strings,
    sliding_argmin,
)
from starphrase.llm.linking import find_duplicate_occurrences
from starphrase.llm.spans import remove_spans
from starphrase.operators.joins import join_salted
from starphrase.workers import Batches, map_batches
from starphrase.workspace import Scratch, temporary_results

SPAN_FIELD = "place struct<start: bigint, stop: bigint>"
PARAGRAPH_SCHEMA = (
    f"doc_id bigint, {SPAN_FIELD}, digest binary, sketch bigint, bands array<bigint>"
)
PIECE_SHARE = 0.8
ROUNDING_TOLERANCE = 1e-9


def dedup_paragraphs(
    docs: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    recall: float = 0.995,
    max_hashes: int = 64,
    min_words: int = 1,
    passage_words: int | None = 50,
) -> DataFrame:
    """Keep only the first paragraph, by ``doc_id`` and position, in each connected component of similar paragraphs.

    Text is split on line feeds, and case and punctuation are ignored. Null text becomes an empty string. Rows with
    a null id are dropped, and duplicate ids resolve to the row with the greatest text. Other columns are ignored.
    Empty input produces an empty result.

    Args:
        recall: minimum probability that two paragraphs collide when their similarity is exactly ``min_similarity``.
        min_words: shorter paragraphs are not compared. Raise it to keep repeated headings.
        passage_words: a sequence of this many words that also appears in an earlier document is removed at any
            position, except for at most a fifth of that length at either end. ``None`` compares whole paragraphs only.

    Returns:
        One row per document: ``doc_id``, the remaining ``text``, its original ``length``, ``n_removed``, and the
        maximal removed ``spans`` as character offsets ``start`` and ``stop``.
    """
    spark = docs.sparkSession
    texts = get_document_texts(docs)
    n_bands, band_rows = tune_bands(min_similarity, recall, max_hashes)
    compute_signatures = partial(
        _compute_paragraph_signatures,
        shingle_words,
        max(min_words, 1),
        n_bands,
        band_rows,
    )
    matcher = _ParagraphMatcher(texts, shingle_words, min_similarity)
    with Scratch(spark, "repeats") as span_scratch:
        # Each pass frees its large intermediate tables before the next begins.
        with Scratch(spark, "paragraphs") as scratch, temporary_results():
            paragraphs = scratch.store(
                map_batches(texts, compute_signatures, PARAGRAPH_SCHEMA)
            )
            spans = span_scratch.store(
                find_duplicate_occurrences(paragraphs, matcher, scratch).select(
                    "doc_id", "place.*"
                )
            )
        if passage_words:
            with Scratch(spark, "pieces") as scratch:
                spans = spans.unionByName(
                    span_scratch.store(
                        _find_duplicate_spans(texts, passage_words, scratch)
                    )
                )
        return remove_spans(texts, spans)


def tune_bands(similarity: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return ``(n_bands, band_rows)`` that meet ``recall``, preferring more rows per band, then fewer bands."""
    for band_rows in range(max_hashes, 0, -1):
        for n_bands in range(1, max_hashes // band_rows + 1):
            if 1 - (1 - similarity**band_rows) ** n_bands >= recall:
                return n_bands, band_rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at similarity {similarity}"
    )


def _compute_paragraph_signatures(
    shingle_words: int, min_words: int, n_bands: int, band_rows: int, batches: Batches
) -> Batches:
    """Yield each paragraph's span, word digest, word count (as ``sketch``) and LSH band keys.

    A paragraph shorter than a shingle has no bands, so it can only match by digest.
    """
    multipliers = (
        generate_odd_constants(n_bands * band_rows, seed=1)
        .astype(np.uint32)
        .reshape(n_bands, band_rows)
    )
    for batch in slice_text_batches(batches):
        words = Words(to_strings(batch["text"]))
        line_starts = 1 + np.flatnonzero(words.codes == ord("\n"))
        line_word_offsets = np.searchsorted(words.starts, line_starts)
        line_indices = np.flatnonzero(np.diff(line_word_offsets) >= min_words)
        if not len(line_indices):
            continue
        word_starts, word_stops = (
            line_word_offsets[line_indices],
            line_word_offsets[line_indices + 1],
        )

        has_shingles = word_stops - word_starts >= shingle_words
        n_shingles = (word_stops - word_starts)[has_shingles] - shingle_words + 1
        _, shingle_indices = expand_ranges(word_starts[has_shingles], n_shingles)
        shingles = (
            compute_rolling_hashes(words.hashes, shingle_words)[shingle_indices] >> 32
        ).astype(np.uint32)
        shingle_offsets = compute_offsets(n_shingles)[:-1]
        band_keys = np.arange(n_bands, dtype=np.uint64)[:, None] << 32
        for row in multipliers.T:
            band_keys = mix64(
                band_keys
                + np.array(
                    [
                        np.minimum.reduceat(shingles * multiplier, shingle_offsets)
                        for multiplier in row
                    ]
                )
            )

        doc_indices = (
            np.searchsorted(words.text_starts, line_starts[line_indices], "right") - 1
        )
        line_stops = np.minimum(
            line_starts[line_indices + 1], words.text_starts[doc_indices + 1] - 1
        )
        span_bounds = [
            line_starts[line_indices] - words.text_starts[doc_indices],
            line_stops - words.text_starts[doc_indices],
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "place": pa.StructArray.from_arrays(span_bounds, ["start", "stop"]),
                "digest": [
                    hashlib.blake2b(words.hashes[a:b], digest_size=16).digest()
                    for a, b in zip(word_starts, word_stops)
                ],
                "sketch": word_stops - word_starts,
                "bands": list_array(
                    n_bands * compute_offsets(has_shingles),
                    band_keys.T.ravel().view(np.int64),
                ),
            }
        )


@dataclass(frozen=True)
class _ParagraphMatcher:
    texts: DataFrame
    shingle_words: int
    min_similarity: float

    def buckets(self, n_units: int) -> Column:
        return F.col("bands")

    def is_near(self, sketch: Column, other: Column) -> Column:
        return F.lit(True)

    def with_content(self, required_units: DataFrame) -> DataFrame:
        schema = f"node bigint, weight bigint, {SPAN_FIELD}, doc_id bigint, content array<bigint>"
        return map_batches(
            join_on_doc_id(self.texts, required_units),
            partial(_build_shingle_sets, self.shingle_words),
            schema,
        )

    def tokens(self, content: Column) -> Column:
        return content

    def is_similar(self, content: Column, other: Column) -> Column:
        min_overlap = (
            self.min_similarity
            / (1 + self.min_similarity)
            * (F.size(content) + F.size(other))
        )
        return (
            F.size(F.array_intersect(content, other))
            >= min_overlap - ROUNDING_TOLERANCE
        )

    def may_be_similar(
        self, length: Column, n_unmatched: Column, n_other_unmatched: Column
    ) -> Column:
        return (
            length - n_unmatched
            >= self.min_similarity * (length + n_other_unmatched)
            - 2 * ROUNDING_TOLERANCE
        )


def _build_shingle_sets(shingle_words: int, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        units = pa.RecordBatch.from_struct_array(batch["units"].flatten())
        texts, doc_indices = to_strings(batch["text"]), np.repeat(
            np.arange(len(batch)), batch["units"].value_lengths()
        )
        words = Words(
            [
                texts[i][span["start"] : span["stop"]]
                for i, span in zip(doc_indices, units["place"].to_pylist())
            ]
        )
        shingles = compute_rolling_hashes(words.hashes, shingle_words).view(np.int64)
        shingle_sets = [
            np.unique(shingles[a : b - shingle_words + 1])
            for a, b in zip(words.firsts, words.firsts[1:])
        ]
        yield units.append_column(
            "doc_id", batch["doc_id"].take(doc_indices)
        ).append_column("content", pa.array(shingle_sets))


def _find_duplicate_spans(
    texts: DataFrame, passage_words: int, scratch: Scratch
) -> DataFrame:
    """Return the spans of chunks that also appear in a document with a smaller id."""
    digest_columns = ["low", "high"]
    schema = "doc_id bigint, start bigint, stop bigint, low bigint, high int"
    chunks = scratch.store(
        map_batches(texts, partial(_winnow_spans, passage_words), schema)
    )
    chunk_stats = chunks.groupBy(*digest_columns).agg(
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        F.count("*").alias("n"),
    )
    shared_chunks = scratch.store(
        chunk_stats.filter(F.col("first") < F.col("last")).drop("last")
    )
    duplicates = join_salted(chunks, shared_chunks, digest_columns, "n").filter(
        F.col("doc_id") > F.col("first")
    )
    return duplicates.select("doc_id", "start", "stop")


def _winnow_spans(passage_words: int, batches: Batches) -> Batches:
    """Yield the chunk with the smallest hash in each sliding window of ``passage_words`` words."""
    chunk_words = max(1, round(PIECE_SHARE * passage_words))
    for batch in slice_text_batches(batches):
        words = Words(to_strings(batch["text"]))
        high_hashes = (
            compute_rolling_hashes(words.hashes, chunk_words, seed=1) >> 32
        ).astype(np.uint32)
        _, window_starts = expand_ranges(
            words.firsts[:-1], np.maximum(0, np.diff(words.firsts) - passage_words + 1)
        )
        chunk_starts = sliding_argmin(high_hashes, passage_words - chunk_words + 1)[
            window_starts
        ]
        chunk_starts = chunk_starts[np.diff(chunk_starts, prepend=-1) > 0]
        doc_indices = words.owners()[chunk_starts]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": words.starts[chunk_starts] - words.text_starts[doc_indices],
                "stop": words.stops[chunk_starts + chunk_words - 1]
                - words.text_starts[doc_indices],
                "low": compute_rolling_hashes(words.hashes, chunk_words)[
                    chunk_starts
                ].view(np.int64),
                "high": high_hashes[chunk_starts].view(np.int32),
            }
        )

"""Utilities for merging spans and removing them from documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starphrase.llm.batches import list_array, slice_text_batches
from starphrase.llm.corpus import join_on_doc_id
from starphrase.llm.hashing import to_strings, to_utf8
from starphrase.workers import Batches, map_batches
from starphrase.workspace import keep

# Texts are smaller than 2 GiB, so a document index and an offset fit in one sort key.
OFFSET_BITS = 32
REMOVAL_SLICE_BYTES = 2**22


def merge_spans(
    doc_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each document and return them sorted."""
    if not len(doc_ids):
        return doc_ids, starts, stops
    unique_ids, doc_idx = np.unique(doc_ids, return_inverse=True)
    start_keys = np.sort(doc_idx << OFFSET_BITS | starts)
    stop_keys = np.sort(doc_idx << OFFSET_BITS | stops)
    is_gap = start_keys[1:] > stop_keys[:-1]
    start_keys = start_keys[np.append(True, is_gap)]
    stop_keys = stop_keys[np.append(is_gap, True)]
    return (
        unique_ids[start_keys >> OFFSET_BITS],
        start_keys % 2**OFFSET_BITS,
        stop_keys % 2**OFFSET_BITS,
    )


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` (``doc_id``, ``start``, ``stop``) from ``texts``. Spans may overlap.

    Offsets are in bytes if ``text`` is binary, and in characters if it is a string.

    Returns:
        One row per document: ``doc_id``, the remaining ``text``, its original ``length``, ``n_removed``, and the
        removed ``spans``, merged and sorted.
    """
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")
    )
    spans_by_doc = keep(spans_by_doc, "spans")
    schema = (
        f"doc_id bigint, text {dict(texts.dtypes)['text']}, length bigint, n_removed bigint, "
        "spans array<struct<start: bigint, stop: bigint>>"
    )
    return map_batches(
        join_on_doc_id(texts, spans_by_doc, "left"), _remove_spans_from_batches, schema
    )


def _remove_spans_from_batches(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches, REMOVAL_SLICE_BYTES):
        text_type = batch["text"].type
        spans = batch["spans"].flatten()
        texts = (
            to_utf8(batch["text"])
            if text_type in (pa.binary(), pa.large_binary())
            else to_strings(batch["text"])
        )
        doc_idx = np.repeat(
            np.arange(len(batch)),
            batch["spans"].value_lengths().fill_null(0).to_numpy(),
        )
        doc_idx, starts, stops = merge_spans(
            doc_idx, spans.field("start").to_numpy(), spans.field("stop").to_numpy()
        )
        offsets = np.searchsorted(doc_idx, np.arange(len(batch) + 1))

        cleaned_texts = []
        for text, first, last in zip(texts, offsets, offsets[1:]):
            gaps = zip(
                [0, *stops[first:last].tolist()],
                [*starts[first:last].tolist(), len(text)],
            )
            cleaned_texts.append(
                text[:0].join(text[start:stop] for start, stop in gaps)
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(cleaned_texts, text_type),
                "length": [len(text) for text in texts],
                "n_removed": [
                    len(text) - len(cleaned)
                    for text, cleaned in zip(texts, cleaned_texts)
                ],
                "spans": list_array(
                    offsets,
                    pa.StructArray.from_arrays([starts, stops], ["start", "stop"]),
                ),
            }
        )

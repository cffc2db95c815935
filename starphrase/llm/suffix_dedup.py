"""Exact substring deduplication using a distributed merge sort of suffixes.

Tasks build sorted runs of suffixes and shuffle them in front-coded form. A loser tree merges each bucket's runs and
also yields the longest common prefix (LCP) lengths of adjacent suffixes, which identify the duplicates.

Sorting every suffix would shuffle a hundred times the corpus size, so the suffix array is sparse, without missing any
match. Each window is anchored at its minimizer: the short substring with the smallest hash. Equal windows have their
anchors at the same offset, and adjacent windows usually share one. Only suffixes at anchors are therefore sorted, each
with the left context that its windows cover. Suffixes are bucketed by the anchor's bytes. If an anchor is hot (shared
by too many distinct suffixes), each of its windows is instead sorted as a separate suffix and bucketed by its full
content.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starphrase.llm.batches import (
    SLICE_BYTES,
    bounded_slices,
    compute_offsets,
    slice_text_batches,
)
from starphrase.llm.corpus import get_document_texts
from starphrase.llm.hashing import compute_rolling_hashes, to_utf8, sliding_argmin
from starphrase.llm.spans import merge_spans, remove_spans
from starphrase.llm.suffix_runs import (
    Run,
    Suffix,
    common_prefix,
    decode_run,
    encode_run,
    merge_runs,
)
from starphrase.settings import SHUFFLE_PARTITIONS
from starphrase.workers import Batches, map_batches
from starphrase.workspace import materialize_with_totals

ANCHOR_BYTES = 32
SUFFIXES_PER_RUN = 100_000
SUFFIXES_PER_BUCKET = 200_000
# Maximum number of partitions per run. Larger bucket counts are reached with a multi-level merge.
FAN_OUT = 4096
SAMPLE_STEP = 64
CROWDED_SUFFIXES = 50_000
MAX_HOT_ANCHORS = 500_000
# Each row holds either a partition of a run with its bucket, or a span already known to be a duplicate.
EXCHANGE_TYPES = {
    "bucket": "int64",
    "run": "binary",
    "doc_id": "int64",
    "start": "int64",
    "stop": "int64",
}
EXCHANGE_SCHEMA = "bucket bigint, run binary, doc_id bigint, start bigint, stop bigint"


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs elsewhere in the corpus.

    Texts are processed as UTF-8. All occurrences are removed, within or across documents and including overlapping
    ones, but a match never crosses a document boundary. Null texts are treated as empty, and texts shorter than
    ``min_bytes`` are unchanged. Rows with a null id are dropped, duplicate ids resolve to the row with the greatest
    text, other columns are ignored, and empty input produces an empty result.

    Returns:
        One row per document: ``doc_id``, the remaining ``text`` (binary, since a removal can split a character), its
        original ``length``, ``n_removed``, and the maximal removed ``spans`` as byte offsets ``start`` and ``stop``.
    """
    if min_bytes < 2:
        raise ValueError(f"min_bytes must be at least 2, but is {min_bytes}")
    spark = docs.sparkSession
    texts = get_document_texts(docs).withColumn("text", F.col("text").cast("binary"))
    n_suffixes, hot_anchors = _sample_anchors(texts, min_bytes)
    target_buckets = max(
        2,
        int(spark.conf.get(SHUFFLE_PARTITIONS)),
        math.ceil(n_suffixes / SUFFIXES_PER_BUCKET),
    )
    n_levels = math.ceil(math.log(target_buckets, FAN_OUT))
    fan_out = math.ceil(target_buckets ** (1 / n_levels))
    n_tasks = fan_out**n_levels

    rows = map_batches(
        texts,
        partial(_build_sorted_runs, min_bytes, hot_anchors, fan_out),
        EXCHANGE_SCHEMA,
    )
    for level in range(1, n_levels + 1):
        n_buckets = fan_out**level
        # Before the last level, each bucket's runs are salted across several tasks.
        salt = F.pmod(F.xxhash64("run"), F.lit(n_tasks // n_buckets))
        task_id = F.coalesce(
            F.col("bucket") + n_buckets * salt,
            F.pmod(F.xxhash64("doc_id"), F.lit(n_tasks)),
        )
        merge = partial(
            _merge_bucket, min_bytes, n_buckets * fan_out if level < n_levels else None
        )
        rows = map_batches(
            rows.repartitionById(n_tasks, task_id.cast("int")), merge, EXCHANGE_SCHEMA
        )
    return remove_spans(texts, rows)


def _anchor_bytes(min_bytes: int) -> int:
    return min(ANCHOR_BYTES, min_bytes // 2)


def _sample_anchors(texts: DataFrame, min_bytes: int) -> tuple[int, Broadcast]:
    """Estimate the suffix count and broadcast the hot anchors. Both affect only the plan, never the result."""
    anchor_len = _anchor_bytes(min_bytes)

    def sample_batches(batches: Batches) -> Batches:
        suffixes = _iter_anchored_suffixes(batches, min_bytes)
        while run := list(islice(suffixes, SUFFIXES_PER_RUN)):
            hashed = (
                (text, crc32(text, crc32(left_context)))
                for text, left_context, _, _ in run
            )
            if sampled := {
                (text[:anchor_len], crc)
                for text, crc in hashed
                if crc % SAMPLE_STEP == 0
            }:
                yield pa.record_batch(list(zip(*sampled)), ["anchor", "context"])

    anchors = map_batches(
        texts, sample_batches, "anchor binary, context bigint"
    ).groupBy("anchor")
    anchors = anchors.agg(
        F.count("*").alias("n"), F.count_distinct("context").alias("n_different")
    )
    anchors, totals = materialize_with_totals(anchors, n=F.sum("n"))
    hot_anchors = anchors.filter(F.col("n_different") * SAMPLE_STEP >= CROWDED_SUFFIXES)
    hot_anchors = (
        hot_anchors.orderBy(F.desc("n_different"), "anchor")
        .limit(MAX_HOT_ANCHORS)
        .collect()
    )
    broadcast_anchors = texts.sparkSession.sparkContext.broadcast(
        {bytes(row.anchor) for row in hot_anchors}
    )
    return SAMPLE_STEP * (totals["n"] or 0), broadcast_anchors


def _iter_anchored_suffixes(
    batches: Batches, min_bytes: int
) -> Iterator[tuple[bytes, bytes, int, int]]:
    """Yield (suffix, left context, document id, offset) for each anchor, limited to the bytes its windows cover."""
    anchor_len = _anchor_bytes(min_bytes)
    for batch in slice_text_batches(batches):
        # Split long texts into overlapping chunks so that every window falls in exactly one chunk.
        chunks = [
            (text[start : start + SLICE_BYTES + min_bytes - 1], doc_id, start)
            for doc_id, text in zip(batch["doc_id"].to_pylist(), to_utf8(batch["text"]))
            for start in range(0, len(text) - min_bytes + 1, SLICE_BYTES)
        ]
        sizes = np.array([len(chunk[0]) for chunk in chunks], np.int64)
        for chunk_slice in bounded_slices(sizes, SLICE_BYTES):
            texts, doc_ids, chunk_offsets = zip(*chunks[chunk_slice])
            data = b"".join(texts)
            bounds = compute_offsets(sizes[chunk_slice])
            hashes = compute_rolling_hashes(
                np.frombuffer(data, np.uint8).astype(np.uint32), anchor_len
            )
            minimizers = sliding_argmin(hashes, min_bytes - anchor_len + 1)
            for bound in bounds[1:-1]:
                minimizers[bound - min_bytes + 1 : bound] = -1
            changes = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
            starts = np.append(0, changes)
            stops = np.append(changes, len(minimizers)) + min_bytes - 1
            starts, stops = (
                starts[minimizers[starts] >= 0],
                stops[minimizers[starts] >= 0],
            )
            anchors = minimizers[starts]
            chunk_indices = np.searchsorted(bounds, starts, "right") - 1
            offsets = (
                anchors - bounds[chunk_indices] + np.take(chunk_offsets, chunk_indices)
            )
            columns = (starts, anchors, stops, np.take(doc_ids, chunk_indices), offsets)
            for start, anchor, stop, doc_id, offset in zip(
                *[column.tolist() for column in columns]
            ):
                yield data[anchor:stop], data[start:anchor], doc_id, offset


def _build_sorted_runs(
    min_bytes: int, crowded: Broadcast, n_buckets: int, batches: Batches
) -> Batches:
    def iter_hashed_suffixes() -> Iterator[Suffix]:
        anchor_len = _anchor_bytes(min_bytes)
        hot_anchors = crowded.value
        for text, left_context, doc_id, offset in _iter_anchored_suffixes(
            batches, min_bytes
        ):
            if (anchor := text[:anchor_len]) not in hot_anchors:
                yield text, left_context, crc32(anchor), doc_id, offset
                continue
            covered = left_context + text
            for start in range(len(covered) - min_bytes + 1):
                window = covered[start : start + min_bytes]
                yield window, b"", crc32(window), doc_id, offset - len(
                    left_context
                ) + start

    suffixes = iter_hashed_suffixes()
    while run := list(islice(suffixes, SUFFIXES_PER_RUN)):
        unique_suffixes, spans = _deduplicate_suffixes(run)
        unique_suffixes.sort(key=lambda suffix: suffix[0])
        yield spans
        yield _build_run_batch(unique_suffixes, n_buckets)


def _merge_bucket(
    min_bytes: int, n_next_buckets: int | None, batches: Batches
) -> Batches:
    """Merge a task's runs and emit them for the next level, or convert them to duplicate spans at the last level."""
    runs = []
    for batch in batches:
        runs += map(decode_run, batch["run"].drop_null().to_pylist())
        yield batch.filter(batch["run"].is_null())
    if n_next_buckets is None:
        yield _find_duplicate_spans(merge_runs(runs), min_bytes)
    else:
        unique_suffixes, spans = _deduplicate_suffixes(
            suffix for _, suffix in merge_runs(runs)
        )
        yield spans
        yield _build_run_batch(unique_suffixes, n_next_buckets)


def _deduplicate_suffixes(
    suffixes: Iterable[Suffix],
) -> tuple[list[Suffix], pa.RecordBatch]:
    """Deduplicate suffixes by text and left context so that frequent passages do not cause skew.

    Returns:
        The unique suffixes, and the spans of all duplicates including their first occurrences.
    """
    first_seen: dict[tuple[bytes, bytes], Suffix] = {}
    duplicates = []
    for suffix in suffixes:
        if (first := first_seen.setdefault(suffix[:2], suffix)) is not suffix:
            duplicates += (first, suffix)
    spans = [
        (doc_id, offset - len(context), offset + len(text))
        for text, context, _, doc_id, offset in duplicates
    ]
    return list(first_seen.values()), _build_span_batch(
        *np.array(spans, np.int64).reshape(-1, 3).T
    )


def _find_duplicate_spans(merged: Run, min_bytes: int) -> pa.RecordBatch:
    """Find the spans covered by duplicate windows in a merged run.

    Windows that start ``lookback`` bytes before two anchors are equal if the ``lookback`` bytes before the anchors
    and the first ``min_bytes - lookback`` bytes of the suffixes both match.
    """
    anchor_len = _anchor_bytes(min_bytes)
    suffix_lcps = []
    suffixes = []
    pending = None
    for lcp, suffix in merged:
        if lcp < anchor_len:
            pending = suffix
            continue
        if pending:
            suffix_lcps.append(0)
            suffixes.append(pending)
            pending = None
        suffix_lcps.append(lcp)
        suffixes.append(suffix)
    if not suffixes:
        return _build_exchange_batch(bucket=[])

    rev_contexts = [suffix[1][::-1] for suffix in suffixes]
    order = sorted(range(len(suffixes)), key=rev_contexts.__getitem__)
    context_lcps = np.array(
        [
            0,
            *[
                common_prefix(rev_contexts[a], rev_contexts[b])
                for a, b in zip(order, order[1:])
            ],
        ]
    )
    suffix_lcps = np.array(suffix_lcps)
    ranks = np.argsort(order)
    max_lookback = np.full(len(suffixes), -1)
    min_lookback = np.full(len(suffixes), min_bytes)
    for lookback in range(min_bytes - anchor_len + 1):
        matches_prev = suffix_lcps >= min_bytes - lookback
        candidates = np.flatnonzero(matches_prev | np.append(matches_prev[1:], False))
        group_keys = (
            np.cumsum(~matches_prev)[candidates] << 32
            | np.cumsum(context_lcps < lookback)[ranks[candidates]]
        )
        _, group_ids, group_sizes = np.unique(
            group_keys, return_inverse=True, return_counts=True
        )
        duplicates = candidates[group_sizes[group_ids] > 1]
        max_lookback[duplicates] = lookback
        min_lookback[duplicates] = np.minimum(min_lookback[duplicates], lookback)

    has_match = max_lookback >= 0
    doc_ids, offsets = np.array([suffix[3:] for suffix in suffixes], np.int64)[
        has_match
    ].T
    return _build_span_batch(
        doc_ids,
        offsets - max_lookback[has_match],
        offsets - min_lookback[has_match] + min_bytes,
    )


def _build_run_batch(suffixes: list[Suffix], n_buckets: int) -> pa.RecordBatch:
    buckets: dict[int, list[Suffix]] = {}
    for suffix in suffixes:
        buckets.setdefault(suffix[2] % n_buckets, []).append(suffix)
    return _build_exchange_batch(
        bucket=list(buckets), run=[encode_run(run) for run in buckets.values()]
    )


def _build_span_batch(
    doc_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.RecordBatch:
    doc_ids, starts, stops = merge_spans(doc_ids, starts, stops)
    return _build_exchange_batch(doc_id=doc_ids, start=starts, stop=stops)


def _build_exchange_batch(**columns: list | np.ndarray) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    arrays = [
        columns.get(name, pa.nulls(n_rows, dtype))
        for name, dtype in EXCHANGE_TYPES.items()
    ]
    return pa.record_batch(arrays, schema=pa.schema(EXCHANGE_TYPES))

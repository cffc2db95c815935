"""Detect benchmark contamination in documents using SimHash over sliding windows.

Benchmark items are grouped by length. For each group, a window of about that length slides over every document, and
its fingerprint is looked up among the item fingerprints using multi-index hashing (Norouzi, Punjani and Fleet, 2012),
which finds every match within the Hamming radius. Candidates are then verified by exact weighted shingle similarity.

Windows are slightly shorter than the items, which are indexed at every offset. This allows a stride of several words
while still aligning with an indexed window inside any verbatim copy. The corpus is scanned, never shuffled.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starphrase.llm.batches import (
    bounded_slices,
    expand_ranges,
    list_array,
    slice_text_batches,
)
from starphrase.llm.blocks import probe_in_blocks
from starphrase.llm.corpus import get_document_texts
from starphrase.llm.hashing import Words, compute_rolling_hashes, to_strings
from starphrase.operators.joins import join_lookup, materialize_with_size
from starphrase.workers import Batches, map_batches

N_BLOCKS = 4
BLOCK_VALUES = 2**16
BLOCK_OFFSETS = np.arange(N_BLOCKS) * BLOCK_VALUES
INDEX_BYTES = 64 * 2**20
INDEX_ENTRY_BYTES = 4
WORD_BYTES = 200
COMPARISONS_PER_STEP = 2**20
MATCH_SCHEMA = "doc_id bigint, item_id bigint, similarity double, first_word bigint"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    radius: int = 11,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Find exact and near-duplicate copies of benchmark items in each document, ignoring case and punctuation.

    Similarity is the fraction of an item's shingle weight contained in a window of the item's length, counting
    repeats. Shingles are IDF-weighted across items, so shared instructions contribute little. Verbatim copies are
    always found; modified copies are found if a window's fingerprint is within a Hamming distance of ``radius``.

    Items whose text is null or shorter than a shingle never match, items without an id match with a null
    ``item_id``, and duplicate items count once. Null or empty documents have no matches. Documents without an id are
    dropped, and duplicate ids are deduplicated by keeping the maximum text. Other columns are ignored. If either
    input is empty, the result is empty.

    Args:
        benchmark: ``item_id`` and ``text``. Large benchmarks are processed in blocks, with one corpus scan per block.

    Returns:
        ``doc_id``, ``item_id``, the highest ``similarity``, and the zero-based ``first_word`` of the best window.
    """
    texts = get_document_texts(docs)
    bytes_per_word = (
        WORD_BYTES
        + INDEX_ENTRY_BYTES * N_BLOCKS * len(_get_block_error_masks(radius)) // 3
    )
    matches = probe_in_blocks(
        _build_weighted_items(benchmark, shingle_words),
        F.size("words").cast("bigint") * bytes_per_word,
        INDEX_BYTES,
        lambda items: _BenchmarkIndex(items, radius, shingle_words),
        lambda index: map_batches(
            texts, partial(_scan, index, min_similarity), MATCH_SCHEMA
        ),
        MATCH_SCHEMA,
    )
    earliest_best_start = F.max_by(
        "first_word", F.struct("similarity", -F.col("first_word"))
    ).alias("first_word")
    return matches.groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity"), earliest_best_start
    )


class HammingIndex:
    """Multi-index hash table for finding all 64-bit fingerprints within a Hamming radius.

    Two fingerprints within the radius differ by at most ``radius // 4`` bits in one of their four 16-bit blocks. Each
    block is indexed under every value within that distance, so a query only reads four posting lists.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        error_masks = _get_block_error_masks(radius)
        keys = (
            (self._keys(fingerprints)[:, None] ^ error_masks).astype(np.int32).ravel()
        )
        self._entries = (np.argsort(keys) // (N_BLOCKS * len(error_masks))).astype(
            np.int32
        )
        self._sizes = np.bincount(keys, minlength=N_BLOCKS * BLOCK_VALUES).astype(
            np.int32
        )
        self._starts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (query index, fingerprint index) pairs within the radius. Pairs may be duplicated."""
        keys = self._keys(queries)
        sizes = self._sizes.take(keys)
        nonempty = np.flatnonzero(sizes)
        starts = self._starts.take(keys.take(nonempty))
        sizes = sizes.take(nonempty)
        for chunk in bounded_slices(sizes, COMPARISONS_PER_STEP):
            list_idx, positions = expand_ranges(starts[chunk], sizes[chunk])
            query_idx = nonempty[chunk].take(list_idx) // N_BLOCKS
            entry_idx = self._entries.take(positions)
            hits = np.flatnonzero(
                np.bitwise_count(
                    queries.take(query_idx) ^ self.fingerprints.take(entry_idx)
                )
                <= self.radius
            )
            yield from zip(query_idx[hits].tolist(), entry_idx[hits].tolist())

    @staticmethod
    def _keys(fingerprints: np.ndarray) -> np.ndarray:
        return (
            fingerprints.view(np.uint16).reshape(-1, N_BLOCKS) + BLOCK_OFFSETS
        ).ravel()


def _get_block_error_masks(radius: int) -> np.ndarray:
    return np.flatnonzero(
        np.bitwise_count(np.arange(BLOCK_VALUES)) <= radius // N_BLOCKS
    )


def _stride(width: int) -> int:
    return max(1, width // 4)


def _window_width(n_words: int) -> int:
    """Return the largest width in a fixed series whose stride cannot skip an item of ``n_words`` words."""
    width = 1
    while (next_width := width + _stride(width)) + _stride(next_width) - 1 <= n_words:
        width = next_width
    return width


class _WindowHasher:
    """Computes the SimHash of any word window from per-bit prefix sums, packing several counters into each uint64."""

    def __init__(self, hashes: np.ndarray, max_width: int):
        self._count_type = np.min_scalar_type(max_width)
        bits = np.unpackbits(np.append(np.uint64(0), hashes).view(np.uint8)).reshape(
            -1, 64
        )
        self._running = np.cumsum(
            bits.astype(self._count_type, copy=False).view(np.uint64), axis=0
        )

    def fingerprints(self, starts: np.ndarray, width: int) -> np.ndarray:
        counts = self._running.take(starts + width, axis=0) - self._running.take(
            starts, axis=0
        )
        return np.packbits(counts.view(self._count_type) > width // 2).view(np.uint64)


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: int | None
    words: np.ndarray
    counts: Counter[int]
    weights: dict[int, float]

    def best_window(self, shingles: list[int]) -> tuple[float, int]:
        """Return the similarity and start offset of the best item-sized window. Ties go to the earliest window."""
        if self.weights.keys().isdisjoint(shingles):
            return 0.0, 0
        window_size = self.counts.total()
        window_counts = Counter()
        weight = 0
        best = (0, 0)
        for pos, incoming in enumerate(shingles):
            window_counts[incoming] += 1
            if window_counts[incoming] <= self.counts[incoming]:
                weight += self.weights[incoming]
            if pos >= window_size:
                outgoing = shingles[pos - window_size]
                window_counts[outgoing] -= 1
                if window_counts[outgoing] < self.counts[outgoing]:
                    weight -= self.weights[outgoing]
            if weight > best[0]:
                best = weight, max(0, pos - window_size + 1)
        return (
            best[0]
            / sum(self.weights[shingle] * n for shingle, n in self.counts.items()),
            best[1],
        )


@dataclass
class _BenchmarkIndex:
    """Index over one block of benchmark items, built lazily on each worker."""

    rows: pa.Table
    radius: int
    shingle_words: int

    @cached_property
    def items(self) -> list[_BenchmarkItem]:
        items = []
        for row in self.rows.to_pylist():
            words = np.array(row["words"], np.int64).view(np.uint64)
            counts = Counter(
                compute_rolling_hashes(words, self.shingle_words)
                .view(np.int64)
                .tolist()
            )
            weights = {entry["shingle"]: entry["weight"] for entry in row["weights"]}
            items.append(_BenchmarkItem(row["item_id"], words, counts, weights))
        return items

    @cached_property
    def by_width(self) -> dict[int, tuple[HammingIndex, list[tuple[int, int]]]]:
        """Map each window width to its Hamming index and the (item index, offset) of every indexed window."""
        fingerprints = defaultdict(list)
        locations = defaultdict(list)
        for item_idx, item in enumerate(self.items):
            width = _window_width(len(item.words))
            offsets = np.arange(len(item.words) - width + 1)
            fingerprints[width].append(
                _WindowHasher(item.words, width).fingerprints(offsets, width)
            )
            locations[width] += [(item_idx, offset) for offset in offsets.tolist()]
        return {
            width: (
                HammingIndex(np.concatenate(fingerprints[width]), self.radius),
                locations[width],
            )
            for width in locations
        }

    def candidates(self, words: Words) -> set[tuple[int, int, int]]:
        """Return (text, item, segment) indices for the item-sized text segments in which a match may start."""
        hasher = _WindowHasher(words.hashes, max(self.by_width))
        candidates = set()
        for width, (index, locations) in self.by_width.items():
            n_windows = np.maximum(
                0, (np.diff(words.firsts) - width) // _stride(width) + 1
            )
            text_indices, starts = expand_ranges(
                words.firsts[:-1], n_windows, _stride(width)
            )
            for window_idx, entry_idx in index.search(
                hasher.fingerprints(starts, width)
            ):
                text_idx, (item_idx, offset) = (
                    text_indices.item(window_idx),
                    locations[entry_idx],
                )
                start = max(
                    0, starts.item(window_idx) - words.firsts.item(text_idx) - offset
                )
                candidates.add(
                    (text_idx, item_idx, start // len(self.items[item_idx].words))
                )
        return candidates


def _tokenize_texts(texts: pa.Array) -> Words:
    return Words([text.casefold() for text in to_strings(texts)])


def _scan(shared: Broadcast, min_similarity: float, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        index = shared.value
        words = _tokenize_texts(batch["text"])
        matches = []
        shingles = compute_rolling_hashes(words.hashes, index.shingle_words).view(
            np.int64
        )
        for text_idx, item_idx, segment_idx in index.candidates(words):
            item, text_start, text_end = (
                index.items[item_idx],
                *words.firsts[text_idx : text_idx + 2].tolist(),
            )
            text_shingles = shingles[text_start : text_end - index.shingle_words + 1]
            search_start = max(0, math.floor((segment_idx - 0.5) * len(item.words)))
            similarity, offset = item.best_window(
                text_shingles[
                    search_start : search_start + 3 * len(item.words)
                ].tolist()
            )
            if similarity >= min_similarity:
                matches.append(
                    (
                        batch["doc_id"][text_idx].as_py(),
                        item.item_id,
                        similarity,
                        search_start + offset,
                    )
                )
        if matches:
            types = {
                "doc_id": pa.int64(),
                "item_id": pa.int64(),
                "similarity": pa.float64(),
                "first_word": pa.int64(),
            }
            yield pa.record_batch(list(zip(*matches)), schema=pa.schema(types))


def _build_weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's ``item_id``, hashed ``words`` and shingle IDF ``weights`` (scaled by 1000)."""

    def hash_items(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            words = _tokenize_texts(batch["text"])
            shingles = [
                np.unique(
                    compute_rolling_hashes(item_hashes, shingle_words).view(np.int64)
                )
                for item_hashes in np.split(words.hashes, words.firsts[1:-1])
            ]
            hashes = list_array(words.firsts, words.hashes.view(np.int64))
            yield pa.record_batch(
                {"item_id": batch["item_id"], "words": hashes, "shingles": shingles}
            )

    distinct_items = (
        benchmark.select(F.col("item_id").cast("bigint"), "text")
        .dropna(subset="text")
        .distinct()
    )
    items = map_batches(
        distinct_items,
        hash_items,
        "item_id bigint, words array<bigint>, shingles array<bigint>",
    )
    items = materialize_with_size(
        items.filter(F.size("shingles") > 0).withColumn(
            "item", F.monotonically_increasing_id()
        )
    )
    item_shingles = items.rows.select("item", F.explode("shingles").alias("shingle"))
    idf_weight = (
        F.round(1000 * F.log1p(items.n_rows / F.col("count")))
        .cast("bigint")
        .alias("weight")
    )
    with_counts = join_lookup(
        item_shingles, item_shingles.groupBy("shingle").count(), ["shingle"], "count"
    )
    weights = with_counts.groupBy("item").agg(
        F.collect_list(F.struct("shingle", idf_weight)).alias("weights")
    )
    return items.rows.join(weights, "item").select("item_id", "words", "weights")

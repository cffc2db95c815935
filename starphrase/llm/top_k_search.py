"""Exact top-k inner-product search using histogram-based radix selection.

Every query is scored against every vector, but the score matrix is never stored, sorted or shuffled. Each pass over
the vectors builds one histogram per query, narrowing the range that contains its k-th score by a factor of 256. Once
that score is known exactly, a final pass keeps the candidates at or above it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starphrase.llm.blocks import probe_in_blocks
from starphrase.llm.corpus import deduplicate_by_key
from starphrase.operators.distribution import repartition_small_scan
from starphrase.operators.ranking import top_n_per_group
from starphrase.workers import Batches, map_batches
from starphrase.workspace import Scratch

DIGIT_BITS = 8
N_BINS = 2**DIGIT_BITS
QUERY_BLOCK_BYTES = 32 * 2**20
SCORES_PER_TILE = 2**21
MAX_EXACT_DOUBLE = 2**52
SCORE_RANGE = np.iinfo(np.int64)
HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)``, with null for any null or non-finite x."""
    components = F.col("embedding").cast("array<double>")
    vector = F.transform(
        components, lambda x: F.when(F.abs(x) < math.inf, F.floor(scale * x))
    )
    return embeddings.select("vec_id", vector.alias("vector"))


def top_k_search(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` candidates with the highest inner product for each query, or all if there are fewer.

    Both inputs have ``vec_id`` and an integer ``vector``. Self-matches (same id) are excluded, and ties are broken
    by ascending id. Rows with a null id, vector or vector element are dropped; duplicate ids resolve to the row
    with the greatest vector. Shorter vectors, including empty ones, are zero-padded, and scores are clamped to the
    int64 range. Other columns are ignored, and the result is empty if either input is empty.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, but is {k}")
    with Scratch(queries.sparkSession, "vectors") as scratch:
        queries, candidates = scratch.store(
            _filter_valid_vectors(queries)
        ), scratch.store(_filter_valid_vectors(candidates))
        (query_norm, dim), (candidate_norm, _) = _get_max_norm_and_dim(
            queries
        ), _get_max_norm_and_dim(candidates)
        # Scores are bounded by the product of the norms; add one bit for rounding error and one for the sign.
        score_bits = min(64, int(query_norm * candidate_norm).bit_length() + 2)
        hits = probe_in_blocks(
            queries,
            F.lit(8 * (2 * dim + N_BINS)),
            QUERY_BLOCK_BYTES,
            lambda table: _Vectors.of(table.combine_chunks().to_batches()[0], dim),
            partial(
                _radix_select_top_k,
                repartition_small_scan(candidates, by=["vec_id"]),
                k,
                score_bits,
            ),
            f"{HIT_SCHEMA}, rank int",
        )
    return hits.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return deduplicate_by_key(vectors, "vec_id", "vector").filter(
        F.forall("vector", lambda x: x.isNotNull())
    )


def _get_max_norm_and_dim(vectors: DataFrame) -> tuple[float, int]:
    """Return the maximum L2 norm and the maximum dimension of the vectors."""
    squared_norm = F.aggregate(
        F.col("vector").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    max_norm, max_dim = vectors.agg(
        F.sqrt(F.max(squared_norm)), F.max(F.size("vector"))
    ).first()
    return max_norm or 0.0, max_dim or 0


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    exact: np.ndarray
    rounded: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, dim: int) -> _Vectors:
        lengths = batch["vector"].value_lengths().to_numpy()
        matrix = np.zeros((len(batch), max(dim, lengths.max())), np.int64)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
            batch["vector"].flatten().to_numpy()
        )
        return cls(
            batch["vec_id"].to_numpy(),
            matrix[:, :dim],
            matrix[:, :dim].astype(np.float64),
        )

    def scores(self, other: _Vectors) -> np.ndarray:
        """Compute pairwise inner products, falling back to Python integers where float64 could lose precision."""
        products = self.rounded @ other.rounded.T
        norms = [np.linalg.norm(vectors.rounded, axis=1) for vectors in (self, other)]
        if norms[0].max() * norms[1].max() < MAX_EXACT_DOUBLE:
            return products.astype(np.int64)
        may_lose_precision = np.outer(*norms) >= MAX_EXACT_DOUBLE
        scores = np.where(may_lose_precision, 0, products).astype(np.int64)
        for row, column in np.argwhere(may_lose_precision):
            score = self.exact[row].astype(object) @ other.exact[column].astype(object)
            scores[row, column] = min(max(score, SCORE_RANGE.min), SCORE_RANGE.max)
        return scores


def _radix_select_top_k(
    candidates: DataFrame, k: int, score_bits: int, block: Broadcast
) -> DataFrame:
    """Find each query's k-th score by radix selection, then rank the candidates at or above it."""
    floors = np.full(len(block.value.ids), -(2 ** (score_bits - 1)), np.int64)
    needed = np.full(len(floors), k)
    higher_bins = (
        Window.partitionBy("query")
        .orderBy(F.desc("bin"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for shift in reversed(range(0, score_bits, DIGIT_BITS)):
        build_histograms = partial(
            _build_histograms, block, floors.copy(), needed.copy(), shift
        )
        bins = map_batches(
            candidates,
            build_histograms,
            "query bigint, needed bigint, bin bigint, n bigint",
        )
        bins = bins.groupBy("query", "needed", "bin").agg(F.sum("n").alias("n"))
        bins = bins.withColumn(
            "above", F.coalesce(F.sum("n").over(higher_bins), F.lit(0))
        )
        kth_bins = (
            bins.filter(F.col("above") < F.col("needed"))
            .groupBy("query")
            .agg(F.min("bin"), F.max("above"))
        )
        query_idx, digit, n_above = (
            column.to_numpy() for column in kth_bins.toArrow().columns
        )
        floors[query_idx] += digit << shift
        needed[query_idx] -= n_above
    hits = map_batches(
        candidates, partial(_filter_by_kth_score, block, floors, k), HIT_SCHEMA
    )
    return top_n_per_group(hits, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)


def _score_tiles(
    queries: _Vectors, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the ids, query-by-candidate score matrix and self-match mask for each tile of candidates."""
    tile_size = max(1, SCORES_PER_TILE // max(queries.exact.shape))
    for batch in batches:
        for start in range(0, len(batch), tile_size):
            tile = _Vectors.of(batch[start : start + tile_size], queries.exact.shape[1])
            yield tile.ids, queries.scores(tile), queries.ids[:, None] == tile.ids


def _build_histograms(
    block: Broadcast,
    floors: np.ndarray,
    needed: np.ndarray,
    shift: int,
    batches: Batches,
) -> Batches:
    """Build a task's score histogram for each query, starting at the query's lower bound in ``floors``.

    Only the highest bins, covering the task's top ``needed`` in-range scores, are emitted.
    """
    # Out-of-range scores go to an overflow bin: those below the lower bound wrap around to large unsigned values.
    counts = np.zeros((len(floors), N_BINS + 1), np.int64)
    row_offsets = np.arange(0, counts.size, N_BINS + 1)[:, None]
    for _, scores, is_self_match in _score_tiles(block.value, batches):
        bins = np.minimum(
            (scores - floors[:, None]).view(np.uint64) >> shift, N_BINS
        ).view(np.int64)
        bins[is_self_match] = N_BINS
        counts += np.bincount(
            (row_offsets + bins).ravel(), minlength=counts.size
        ).reshape(counts.shape)
    counts = counts[:, :N_BINS]
    n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bins = np.nonzero((counts > 0) & (n_above < needed[:, None]))
    yield pa.record_batch(
        {
            "query": query_idx,
            "needed": needed[query_idx],
            "bin": bins,
            "n": counts[query_idx, bins],
        }
    )


def _filter_by_kth_score(
    block: Broadcast, kth_scores: np.ndarray, k: int, batches: Batches
) -> Batches:
    """Yield candidates at or above each query's k-th score. Even with ties, only a task's top k per query can rank."""
    hits = np.empty((3, 0), np.int64)
    for ids, scores, is_self_match in _score_tiles(block.value, batches):
        query_idx, candidate_idx = np.nonzero(
            (scores >= kth_scores[:, None]) & ~is_self_match
        )
        hits = np.hstack(
            [hits, [query_idx, ids[candidate_idx], scores[query_idx, candidate_idx]]]
        )
        hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
        hits = hits[:, np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) < k]
    yield pa.record_batch(
        {"query_id": block.value.ids[hits[0]], "vec_id": hits[1], "score": hits[2]}
    )

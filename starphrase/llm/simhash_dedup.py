"""Near-duplicate detection with SimHash, using vantage-point trees to find all pairs within a Hamming radius.

One tree, built on a bounded sample, partitions the fingerprint space into shards. Each distinct fingerprint has one
primary shard and is replicated (``is_guest``) to later shards within the search radius. In each shard, a second tree
finds the exact pairs. Tasks emit only one edge per fingerprint and component, never the full list of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starphrase.llm.batches import slice_text_batches
from starphrase.llm.corpus import get_document_texts
from starphrase.llm.hashing import to_utf8
from starphrase.llm.vantage_tree import VantageTree
from starphrase.operators.graph import connected_components
from starphrase.operators.joins import SizedTable, join_salted, materialize_with_size
from starphrase.workers import Batches, map_batches
from starphrase.workspace import materialize

SEED = 42
SHINGLES_PER_CHUNK = 2**15
SHARDS_PER_CORE = 4
POINTS_PER_SHARD = 1_000_000
# Fingerprints sampled per shard to build the partitioning tree. The shard count is capped at MAX_SHARDS.
SAMPLE_PER_SHARD = 32
MAX_SHARDS = 2**16
LEAF_SIZE = 128
QUERIES_PER_CHUNK = 2**18
COMPARISONS_PER_CHUNK = 2**17


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Null, empty and whitespace-only texts have fingerprint zero and are linked like any other. Rows with a null id
    are dropped, duplicate ids keep the row whose text sorts last, other columns are ignored, and an empty input
    gives an empty result.

    Returns:
        One row per document: ``doc_id``, ``fingerprint`` (a signed 64-bit integer), and ``component_id``, the
        smallest ``doc_id`` in its component.
    """
    hashed = map_batches(
        get_document_texts(docs),
        partial(_compute_fingerprints, shingle_words),
        "doc_id bigint, fingerprint bigint",
    )
    hashed = materialize(hashed)
    points = materialize_with_size(
        hashed.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("copies")
        )
    )
    components = connected_components(_build_edges(points, max_distance)).toDF(
        "fingerprint", "component"
    )

    duplicates = points.rows.join(components, "fingerprint", "left").filter(
        "component IS NOT NULL OR copies > 1"
    )
    duplicates = materialize(
        duplicates.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    groups = materialize(
        duplicates.groupBy("component").agg(
            F.min("first").alias("component_id"), F.count("*").alias("size")
        )
    )
    labels = materialize(
        join_salted(duplicates, groups, ["component"], "size").select(
            "fingerprint", "copies", "component_id"
        )
    )
    labelled = join_salted(hashed, labels, ["fingerprint"], "copies", "left")
    return labelled.select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute SimHash as the strict bitwise majority of the word shingles' XXH64 hashes, including repeats.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with too few words is one short shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "big", signed=True)


def _compute_fingerprints(shingle_words: int, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        fingerprints = [simhash(text, shingle_words) for text in to_utf8(batch["text"])]
        yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": fingerprints})


def _build_edges(points: SizedTable, radius: int) -> DataFrame:
    """Build (``source``, ``target``) edges with the same connected components as all pairs within ``radius``."""
    sc = points.rows.sparkSession.sparkContext
    fingerprints = points.rows.select("fingerprint")
    n_shards = min(
        MAX_SHARDS,
        max(
            SHARDS_PER_CORE * sc.defaultParallelism,
            math.ceil(points.n_rows / POINTS_PER_SHARD),
        ),
    )
    sample = (
        fingerprints.orderBy(F.xxhash64("fingerprint"))
        .limit(n_shards * SAMPLE_PER_SHARD)
        .toArrow()
    )
    shards = sc.broadcast(
        VantageTree(_to_uint64(sample["fingerprint"]), SAMPLE_PER_SHARD)
    )

    sharded = map_batches(
        fingerprints,
        partial(_assign_shards, shards, radius),
        "shard bigint, is_guest boolean, fingerprint bigint",
    )
    sharded = sharded.repartition(
        len(shards.value.leaves), "shard"
    ).sortWithinPartitions("shard", "is_guest")
    return map_batches(
        sharded, partial(_find_shard_edges, radius), "source bigint, target bigint"
    )


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)


def _assign_shards(shards: Broadcast, radius: int, batches: Batches) -> Batches:
    """Assign each fingerprint to its primary shard and replicate it to later shards within ``radius``.

    Pairs with earlier shards are already covered by the replicas that those shards send.
    """
    for batch in filter(len, batches):
        points, primary = _to_uint64(batch["fingerprint"]), np.empty(
            len(batch), np.int64
        )
        for shard, members in shards.value.visit(points, 0):
            primary[members] = shard
        by_shard = {
            shard: members[primary[members] <= shard]
            for shard, members in shards.value.visit(points, radius)
        }
        shard = np.repeat(
            list(by_shard), [len(members) for members in by_shard.values()]
        )
        members = np.concatenate(list(by_shard.values()))
        yield pa.record_batch(
            {
                "shard": shard,
                "is_guest": primary[members] != shard,
                "fingerprint": points[members].view(np.int64),
            }
        )


def _find_shard_edges(radius: int, batches: Batches) -> Batches:
    """Find edges one shard at a time, indexing its primary fingerprints in memory and streaming replicas as queries."""

    def iter_chunks() -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        for batch in filter(len, batches):
            keys = 2 * batch["shard"].to_numpy() + batch["is_guest"].to_numpy(
                zero_copy_only=False
            )
            unique_keys, starts = np.unique(keys, return_index=True)
            for key, points in zip(
                unique_keys.tolist(),
                np.split(_to_uint64(batch["fingerprint"]), starts[1:]),
            ):
                yield divmod(key, 2), points

    # Every shard has primary fingerprints (at least the sampled ones), and they sort before its replicas.
    for (_, is_replica), group in groupby(iter_chunks(), key=lambda chunk: chunk[0]):
        arrays = (points for _, points in group)
        if not is_replica:
            shard = _Shard(np.concatenate(list(arrays)), radius)
            yield shard.own_links()
            continue
        buffer = np.empty(0, np.uint64)
        for replicas in arrays:
            buffer = np.append(buffer, replicas)
            if len(buffer) >= QUERIES_PER_CHUNK:
                yield shard.guest_links(buffer)
                buffer = buffer[:0]
        yield shard.guest_links(buffer)


class _Shard:
    """An index of one shard's primary fingerprints, with a union-find structure for their local components."""

    def __init__(self, points: np.ndarray, radius: int):
        self._points, self._radius = points, radius
        self._tree = VantageTree(points, LEAF_SIZE)
        self._parents = np.arange(len(points))

    def own_links(self) -> pa.RecordBatch:
        """Union all pairs within the radius and return edges from the points to their component roots."""
        for left, right in self._close_pairs(self._points):
            while len(left):
                left = self._roots(left)
                right = self._roots(right)
                left, right = left[left != right], right[left != right]
                np.minimum.at(
                    self._parents, np.maximum(left, right), np.minimum(left, right)
                )
        return self._edges(
            self._points, self._points[self._roots(np.arange(len(self._points)))]
        )

    def guest_links(self, replicas: np.ndarray) -> pa.RecordBatch:
        """Return edges from each replica to the root of every component that has a point within the radius."""
        matches = [
            np.unique(replica << 32 | self._roots(point))
            for replica, point in self._close_pairs(replicas)
        ]
        pairs = np.unique(np.concatenate([np.empty(0, np.int64), *matches]))
        return self._edges(replicas[pairs >> 32], self._points[pairs & 0xFFFFFFFF])

    def _close_pairs(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        chunk_size = COMPARISONS_PER_CHUNK // LEAF_SIZE
        for leaf, query_idx in self._tree.visit(queries, self._radius):
            members = self._tree.leaves[leaf]
            for chunk in np.split(
                query_idx, range(chunk_size, len(query_idx), chunk_size)
            ):
                distances = np.bitwise_count(
                    queries[chunk, None] ^ self._points[members]
                )
                rows, columns = np.divmod(
                    np.flatnonzero(distances <= self._radius), len(members)
                )
                if len(rows):
                    yield chunk[rows], members[columns]

    def _roots(self, nodes: np.ndarray) -> np.ndarray:
        roots = self._parents[nodes]
        while not np.array_equal(parents := self._parents[roots], roots):
            self._parents[nodes] = roots = parents
        return roots

    @staticmethod
    def _edges(sources: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
        differs = sources != targets
        return pa.record_batch(
            {
                "source": sources[differs].view(np.int64),
                "target": targets[differs].view(np.int64),
            }
        )

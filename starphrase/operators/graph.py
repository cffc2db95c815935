"""Graph algorithms on edge DataFrames. They checkpoint between iterations to truncate lineage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starphrase.operators.distribution import choose_task_count
from starphrase.operators.joins import (
    SizedTable,
    join_lookup,
    join_salted,
    materialize_with_size,
)
from starphrase.settings import AQE_ENABLED, SHUFFLE_PARTITIONS, scoped_settings
from starphrase.workspace import Scratch, materialize

LINKS_PER_BLOCK = 100_000
CHECKPOINT_INTERVAL = 5
# Reusing a node ordering lets a component's minimum node absorb one more hop per iteration, so stars collapse at once.
ITERATIONS_PER_ORDER = 6


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each ``source`` to ``target`` edge in both directions."""
    attribute_cols = [
        name for name in edges.columns if name not in ("source", "target")
    ]
    forward = F.struct("source", "target")
    backward = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    return edges.select(*attribute_cols, F.inline(F.array(forward, backward)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` in ``edges``, labelled with a representative node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node is merged into its minimum neighbour
    under a pseudo-random ordering. This shrinks the graph by at least a constant factor, so the iteration count is
    logarithmic in a component's size rather than proportional to its diameter.

    Args:
        edges: non-null ``source`` and ``target`` columns of the same type.
    """
    spark, mappings = edges.sparkSession, []
    # Write edges to scratch tables. Checkpoints would carry over size estimates, which every join multiplies.
    with Scratch(spark, "components") as scratch:
        remaining_edges = scratch.store(edges.select("source", "target"))
        n_nodes = 2 * remaining_edges.count()
        while True:
            tasks, seed = (
                choose_task_count(spark, n_nodes),
                len(mappings) // ITERATIONS_PER_ORDER,
            )
            mappings.append(
                materialize_with_size(
                    _find_min_neighbours(remaining_edges, seed).coalesce(tasks)
                )
            )
            if not (n_nodes := mappings[-1].n_rows):
                break
            remaining_edges = scratch.store(
                _contract_edges(remaining_edges, mappings[-1]).coalesce(tasks)
            )

    # The last mapping is empty. Compose the rest in reverse, so each node inherits its representative's component.
    *earlier_mappings, resolved = mappings[:-1] or mappings
    for mapping in reversed(earlier_mappings):
        final_labels = resolved.rows.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        if resolved.is_small:
            joined = mapping.rows.join(F.broadcast(final_labels), "component", "left")
        else:
            weighted_labels = materialize(
                mapping.rows.groupBy("component")
                .count()
                .join(final_labels, "component")
            )
            joined = join_salted(
                mapping.rows, weighted_labels, ["component"], "count", "left"
            )
        resolved = replace(
            mapping,
            rows=joined.select(
                "node", F.coalesce("final", "component").alias("component")
            ),
        )
    return resolved.rows.select("node", "component")


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node``, its ``degree`` and, as ``component``, the minimum by hash of itself and its neighbours."""

    def sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("rank"),
            F.col(node_col).alias("node"),
        )

    min_node = F.least(sort_key("source"), F.min(sort_key("target")))["node"]
    nodes = symmetrize_edges(edges).groupBy("source").agg(min_node, F.count("*"))
    return nodes.toDF("node", "component", "degree")


def _contract_edges(edges: DataFrame, mapping: SizedTable) -> DataFrame:
    """Replace each endpoint with its representative, then drop self-loops and duplicate edges."""
    for endpoint in ("source", "target"):
        lookup = replace(
            mapping, rows=mapping.rows.toDF(endpoint, f"new_{endpoint}", "degree")
        )
        edges = join_lookup(edges, lookup, [endpoint], "degree").drop("degree")
    endpoints = ("new_source", "new_target")
    non_loops = edges.filter(F.col("new_source") != F.col("new_target"))
    return non_loops.select(
        F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
    ).distinct()


def weighted_centrality(
    edges: DataFrame,
    keys: Sequence[str],
    iterations: int,
    damping: float = 0.85,
    links_per_block: int = LINKS_PER_BLOCK,
) -> DataFrame:
    """Compute PageRank on undirected, weighted graphs, one per value of ``keys``. Scores average 1 per graph.

    Edges are partitioned once; each iteration shuffles only node scores and partial sums.
    The edges of a high-degree node are split into blocks, and its score is replicated to each block.

    Args:
        edges: ``keys``, ``source``, ``target`` and ``weight``. Weights of parallel edges are summed.

    Returns:
        ``keys``, ``node``, ``n_neighbours`` and ``centrality``.
    """
    links = materialize_with_size(
        symmetrize_edges(edges)
        .groupBy(*keys, "source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    nodes = materialize_with_size(
        links.rows.groupBy(*keys, F.col("source").alias("node"))
        .agg(F.count("*").alias("n_neighbours"), F.sum("weight").alias("strength"))
        .withColumn("id", F.monotonically_increasing_id())
    )

    def join_nodes(df: DataFrame, endpoint: str) -> DataFrame:
        return join_lookup(
            df.withColumnRenamed(endpoint, "node"),
            nodes,
            [*keys, "node"],
            "n_neighbours",
        )

    n_blocks = F.ceil(F.col("n_neighbours") / links_per_block)
    with_target_id = join_nodes(links.rows, "target").select(
        *keys, "source", "weight", F.col("id").alias("target_id")
    )
    blocks = join_nodes(with_target_id, "source").select(
        "id",
        F.pmod(F.hash("target_id"), n_blocks).alias("block"),
        "target_id",
        (F.col("weight") / F.col("strength")).alias("share"),
    )
    spark = edges.sparkSession
    # Every iteration has the same, known size, so there is nothing for adaptive execution to re-plan.
    with scoped_settings(
        spark,
        {
            SHUFFLE_PARTITIONS: choose_task_count(spark, links.n_rows, links_per_block),
            AQE_ENABLED: False,
        },
    ):
        initial_scores = nodes.rows.select(
            "id", "n_neighbours", F.lit(1.0).alias("centrality")
        )
        scores = _propagate_centrality(
            initial_scores, blocks, n_blocks, iterations, damping
        )
    return nodes.rows.join(scores.drop("n_neighbours"), "id").select(
        *keys, "node", "n_neighbours", "centrality"
    )


def _propagate_centrality(
    scores: DataFrame,
    blocks: DataFrame,
    n_blocks: Column,
    iterations: int,
    damping: float,
) -> DataFrame:
    """Run the PageRank iterations, propagating each node's ``centrality`` along its edge blocks."""
    # If every node fits in one block, the scores stay co-partitioned with the edges, which saves a shuffle.
    join_keys = ["id"] if scores.filter(n_blocks > 1).isEmpty() else ["id", "block"]
    blocks = blocks.repartition(*join_keys).persist()
    block_ids = F.explode(F.sequence(F.lit(0), n_blocks - 1))
    new_score = (
        1 - damping + damping * F.sum(F.col("centrality") * F.col("share"))
    ).alias("centrality")
    try:
        for iteration in range(1, iterations + 1):
            contribs = blocks.join(
                scores.withColumn("block", block_ids).hint("shuffle_hash"), join_keys
            )
            scores = contribs.groupBy(F.col("target_id").alias("id")).agg(
                F.count("*").alias("n_neighbours"), new_score
            )
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores)
        return scores
    finally:
        blocks.unpersist()

"""Deduplicate similar text units, such as lines or paragraphs, keeping the first in each connected component.

Two units are connected by an edge if they share a bucket and pass an exact similarity check. The connected
components are computed without enumerating all pairs within a bucket:

1. Collapse exact duplicates into one node.
2. Compare each node with its bucket's most frequent node and with its neighbour in the bucket. This connects a
   large cluster of near-duplicates in a linear number of comparisons.
3. Split buckets that still have many disconnected nodes, as happens with templated text, by the rare tokens that
   similar nodes must share (prefix filtering).
4. In buckets that still have multiple components, compare the nodes outside the largest component with the nodes of
   the other components, in tiles of bounded size. This ensures that no edge between components is missed.

This module uses only DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starphrase.llm.prefix_filter import select_prefix_tokens
from starphrase.operators.distribution import choose_task_count
from starphrase.operators.graph import connected_components
from starphrase.operators.joins import (
    broadcast_hot_rows,
    join_lookup,
    join_salted,
    materialize_with_size,
)
from starphrase.settings import (
    AQE_ENABLED,
    SHUFFLE_CLEANUP_ENABLED,
    SHUFFLE_PARTITIONS,
    scoped_settings,
    filter_unset_settings,
)
from starphrase.workspace import (
    Scratch,
    materialize,
    materialize_with_totals,
    temporary_results,
)

# A bucket is hot if it holds at least CROWDED_IN_SAMPLE nodes from a 1-in-SAMPLE_STEP sample.
SAMPLE_STEP = 64
CROWDED_IN_SAMPLE = 16
CHAIN_NODES = 50_000
# A bucket is fragmented if more than this many nodes lie outside its largest component.
TANGLED_NODES = 64
# Splitting fragmented buckets takes several jobs, so it only pays off once a bucket has more than this many nodes
# outside its largest component.
WORTH_SPLITTING = 1024
TILE_NODES = 128
CHECKS_PER_TASK = 1000
LOCATION_COLUMNS = ["doc_id", "place"]


class Matcher(Protocol):
    """Blocking and comparison strategy for one type of text unit."""

    def buckets(self, n_units: int) -> Column:
        """Return a unit's buckets as an array of 64-bit keys."""

    def is_near(self, sketch: Column, other: Column) -> Column:
        """Return a cheap, symmetric predicate on two sketches that every matching pair must satisfy."""

    def with_content(self, required_units: DataFrame) -> DataFrame:
        """Explode each document's ``units`` into one row per unit with ``doc_id``, its fields and its ``content``."""

    def tokens(self, content: Column) -> Column:
        """Return the array of tokens in ``content``."""

    def is_similar(self, content: Column, other: Column) -> Column:
        """Return the exact, symmetric similarity predicate for the contents of two units."""

    def may_be_similar(
        self, length: Column, n_unmatched: Column, n_other_unmatched: Column
    ) -> Column:
        """Check whether a unit of ``length`` tokens can match another, given each side's unmatched token count."""


def find_duplicate_occurrences(
    occurrences: DataFrame, matcher: Matcher, scratch: Scratch
) -> DataFrame:
    """Return ``doc_id`` and ``place`` of all but the first occurrence in each component, ranked by those columns.

    Args:
        occurrences: ``doc_id``, ``place`` (unique within a document), ``digest`` (equal for equal units), ``sketch``
            and any columns the matcher needs for bucketing. The first two are read twice, and the others once.
    """
    nodes = scratch.store(_deduplicate_by_digest(occurrences))
    exact_duplicates = occurrences.select(*LOCATION_COLUMNS).join(
        nodes, LOCATION_COLUMNS, "left_anti"
    )
    return exact_duplicates.unionByName(
        _find_near_duplicates(nodes, nodes, matcher, scratch)
    )


def find_first_occurrences(
    occurrences: DataFrame,
    matcher: Matcher,
    scratch: Scratch,
    generate_candidates: Callable[[DataFrame, Scratch], DataFrame] | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``place`` of the first occurrence in each component, reading the input only once.

    This is the complement of ``find_duplicate_occurrences``.

    Args:
        generate_candidates: callback for buckets that depend on the whole corpus. It receives the distinct units,
            each with ``node`` and ``copies``, and writes those that may have a match to scratch storage, along with
            their ``sketch`` and buckets.
        n_partitions: partition count for the input to ``generate_candidates``, if it needs a specific one.
    """
    spark = occurrences.sparkSession
    if generate_candidates:
        # A checkpoint copies long arrays in bulk, whereas Parquet would encode and decode each element.
        with temporary_results():
            partition_settings = (
                {SHUFFLE_PARTITIONS: n_partitions, AQE_ENABLED: False}
                if n_partitions
                else {}
            )
            # Spark removes a checkpoint's shuffle files only if cleanup was enabled when the DataFrame was defined.
            with scoped_settings(
                spark,
                partition_settings
                | filter_unset_settings(spark, {SHUFFLE_CLEANUP_ENABLED: True}),
            ):
                units = materialize(_deduplicate_by_digest(occurrences))
            nodes, candidates = scratch.store(
                units.select(*LOCATION_COLUMNS, "node")
            ), generate_candidates(units, scratch)
    else:
        nodes = candidates = scratch.store(_deduplicate_by_digest(occurrences))
    return nodes.select(*LOCATION_COLUMNS).join(
        _find_near_duplicates(nodes, candidates, matcher, scratch),
        LOCATION_COLUMNS,
        "left_anti",
    )


def _deduplicate_by_digest(occurrences: DataFrame) -> DataFrame:
    """Return the first occurrence of each digest, with its number of ``copies`` and a unique ``node`` id."""
    first = F.min(
        F.struct(
            *LOCATION_COLUMNS, *occurrences.drop("digest", *LOCATION_COLUMNS).columns
        )
    ).alias("first")
    # Spark sorts rows by the grouping keys, which is much faster when the first key is numeric.
    deduplicated = occurrences.groupBy(F.xxhash64("digest"), "digest").agg(
        first, F.count("*").alias("copies")
    )
    return deduplicated.select(
        "first.*", "copies", F.monotonically_increasing_id().alias("node")
    )


def _find_near_duplicates(
    nodes: DataFrame, candidates: DataFrame, matcher: Matcher, scratch: Scratch
) -> DataFrame:
    """Return ``doc_id`` and ``place`` of nodes connected to an earlier node by edges among ``candidates``."""
    members = materialize_with_size(
        _find_candidate_members(candidates, matcher, scratch)
    )
    if not members.n_rows:
        return nodes.select(*LOCATION_COLUMNS).limit(0)
    tasks = choose_task_count(nodes.sparkSession, members.n_rows, CHECKS_PER_TASK)
    neighbours = materialize(
        _with_neighbours(members.rows.coalesce(tasks), tasks).coalesce(tasks)
    )
    contents = scratch.store(
        matcher.with_content(_select_required_units(neighbours, nodes))
    )

    edges = _link_similar_neighbours(neighbours, contents, matcher).coalesce(tasks)
    components = materialize(connected_components(edges))
    unresolved = _find_unresolved_members(
        neighbours, components, contents, matcher, scratch, tasks
    )
    components = _merge_components(
        components, _remaining_links(unresolved, matcher), tasks
    )

    connected_nodes = components.join(
        contents.select("node", *LOCATION_COLUMNS), "node"
    )
    first_occurrences = (
        connected_nodes.groupBy("component")
        .agg(F.min(F.struct(*LOCATION_COLUMNS)).alias("first"))
        .select("first.*")
    )
    return connected_nodes.select(*LOCATION_COLUMNS).join(
        first_occurrences, LOCATION_COLUMNS, "left_anti"
    )


def _find_candidate_members(
    nodes: DataFrame, matcher: Matcher, scratch: Scratch
) -> DataFrame:
    """Return one row per node and bucket, pruning nearly all rows that have no sketch match in their bucket."""
    member_columns = [
        name for name in nodes.columns if name in ("node", "sketch", "copies")
    ]
    members = nodes.select(
        *member_columns, F.explode(matcher.buckets(nodes.count())).alias("bucket")
    )
    sample_counts = (
        members.filter(F.pmod(F.xxhash64("node"), F.lit(SAMPLE_STEP)) == 0)
        .groupBy("bucket")
        .count()
    )
    hot_buckets = scratch.store(
        sample_counts.filter(F.col("count") >= CROWDED_IN_SAMPLE)
    )

    def filter_by_sketch(df: DataFrame) -> DataFrame:
        # Spark reuses the shuffle for both sides only if both use all the columns, in their stored order.
        left, right = [
            F.struct(*[f"{side}.{name}" for name in df.columns]) for side in "ab"
        ]
        is_candidate = matcher.is_near(F.col("a.sketch"), F.col("b.sketch")) & (
            left != right
        )
        return df.alias("a").join(
            df.alias("b"),
            (F.col("a.bucket") == F.col("b.bucket")) & is_candidate,
            "left_semi",
        )

    if hot_buckets.isEmpty():
        return filter_by_sketch(members)
    # Hot buckets would skew the self-join, so their members pass through unfiltered.
    hot_keys = broadcast_hot_rows(hot_buckets, "count")
    cold_members = members.join(hot_keys, "bucket", "left_anti").select(members.columns)
    return filter_by_sketch(cold_members).unionByName(
        members.join(hot_keys, "bucket", "left_semi")
    )


def _with_neighbours(members: DataFrame, tasks: int) -> DataFrame:
    """Add the bucket's ``size`` and ``leader``, and the ``previous`` member in sketch order, to each member."""
    member = F.struct("node", "sketch")
    # Break ties by smallest sketch. If the sketch is a length, this picks the node closest to the shared content.
    leader = F.min_by(member, F.struct(-F.col("copies"), "sketch", "node")).alias(
        "leader"
    )
    buckets = materialize(
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), leader)
        .coalesce(tasks)
    )
    salt = F.pmod(F.xxhash64("bucket", "node"), F.ceil(F.col("size") / CHAIN_NODES))
    previous = F.lag(member).over(
        Window.partitionBy("bucket", salt).orderBy("sketch", "node")
    )
    return (
        join_salted(members, buckets, ["bucket"], "size")
        .withColumn("previous", previous)
        .drop("copies")
    )


def _select_required_units(neighbours: DataFrame, nodes: DataFrame) -> DataFrame:
    """Collect the ``units`` whose content is needed per document, each with its estimated use count as ``weight``."""
    weight = F.sum(
        F.when(F.col("node") == F.col("leader.node"), F.col("size")).otherwise(1)
    ).alias("weight")
    required_nodes = neighbours.groupBy("node").agg(weight).join(nodes, "node")
    return required_nodes.groupBy("doc_id").agg(
        F.collect_list(F.struct("node", "weight", "place")).alias("units")
    )


def _link_similar_neighbours(
    neighbours: DataFrame, contents: DataFrame, matcher: Matcher
) -> DataFrame:
    candidate_pairs = neighbours.select(
        "node", "sketch", F.explode(F.array("leader", "previous")).alias("other")
    )
    near_pairs = candidate_pairs.filter(
        (F.col("node") != F.col("other.node"))
        & matcher.is_near(F.col("sketch"), F.col("other.sketch"))
    )
    # Compare each pair once, in its most frequent direction, so that only targets are hot keys.
    pair_counts = near_pairs.groupBy(
        F.col("node").alias("source"), F.col("other.node").alias("target")
    ).count()
    undirected_pairs = pair_counts.groupBy(
        F.least("source", "target"), F.greatest("source", "target")
    )
    most_frequent = F.max(F.struct("count", "source", "target")).alias("pair")
    pairs = undirected_pairs.agg(most_frequent).select("pair.source", "pair.target")

    sources = contents.select(F.col("node").alias("source"), "content")
    targets = contents.select(
        F.col("node").alias("target"), F.col("content").alias("other"), "weight"
    )
    pair_contents = join_salted(
        pairs.join(sources, "source"), targets, ["target"], "weight"
    )
    return pair_contents.filter(
        matcher.is_similar(F.col("content"), F.col("other"))
    ).select("source", "target")


def _find_unresolved_members(
    neighbours: DataFrame,
    components: DataFrame,
    contents: DataFrame,
    matcher: Matcher,
    scratch: Scratch,
    tasks: int,
) -> DataFrame:
    """Return members of multi-component buckets with their content, skipping already compared two-node buckets."""
    labelled = neighbours.filter(F.col("size") > 2).join(components, "node", "left")
    labelled = labelled.select(
        "bucket", "node", "sketch", F.coalesce("component", "node").alias("component")
    )
    labelled = materialize(labelled.coalesce(tasks))
    unresolved_buckets, stats = materialize_with_totals(
        _find_multi_component_buckets(labelled).coalesce(tasks), most=F.max("n_outside")
    )
    if (stats["most"] or 0) > WORTH_SPLITTING:
        fragmented_buckets = unresolved_buckets.filter(
            F.col("n_outside") > TANGLED_NODES
        )
        labelled = scratch.store(
            _split_buckets_by_prefix(
                labelled, fragmented_buckets, contents, matcher, scratch
            )
        )
        unresolved_buckets = materialize(
            _find_multi_component_buckets(labelled).coalesce(tasks)
        )
    members = join_salted(labelled, unresolved_buckets, ["bucket"], "size")
    return materialize(
        members.join(contents.select("node", "content"), "node").coalesce(tasks)
    )


def _find_multi_component_buckets(members: DataFrame, *keys: str) -> DataFrame:
    """Return ``largest``, ``size`` and ``n_outside`` for each multi-component bucket, or sub-bucket by ``keys``."""
    buckets = (
        members.groupBy("bucket", *keys, "component").count().groupBy("bucket", *keys)
    )
    return buckets.agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.sum("count").alias("size"),
        (F.sum("count") - F.max("count")).alias("n_outside"),
    ).filter(F.col("n_outside") > 0)


def _split_buckets_by_prefix(
    members: DataFrame,
    fragmented_buckets: DataFrame,
    contents: DataFrame,
    matcher: Matcher,
    scratch: Scratch,
) -> DataFrame:
    """Return the members, splitting each fragmented bucket by prefix token where that reduces comparisons."""
    fragmented_members = scratch.store(
        join_salted(members, fragmented_buckets, ["bucket"], "size").select(
            members.columns
        )
    )
    units = contents.select("node", matcher.tokens(F.col("content")).alias("content"))
    units = scratch.store(units.join(fragmented_members, "node", "left_semi"))
    sub_buckets = scratch.store(
        fragmented_members.join(
            select_prefix_tokens(units, matcher.may_be_similar, scratch), "node"
        )
    )

    n_comparisons = F.col("n_outside") * F.col("size").cast("double")
    split_costs = (
        _find_multi_component_buckets(sub_buckets, "token")
        .groupBy("bucket")
        .agg(F.sum(n_comparisons).alias("in_parts"))
    )
    buckets_to_split = fragmented_buckets.join(split_costs, "bucket", "left").filter(
        F.coalesce("in_parts", F.lit(0)) < n_comparisons
    )
    combined = members.unionByName(sub_buckets, allowMissingColumns=True)
    flagged = join_salted(
        combined,
        scratch.store(buckets_to_split.select("bucket", "size")),
        ["bucket"],
        "size",
        "left",
    )
    is_sub_bucket = F.col("token").isNotNull()
    is_split = F.col("size").isNotNull()
    return (
        flagged.filter(is_sub_bucket == is_split)
        .withColumn("bucket", F.xxhash64("bucket", "token"))
        .select(members.columns)
    )


def _remaining_links(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Find edges between different components within each bucket."""

    def assign_tiles(
        df: DataFrame,
        hash_col: str,
        size_col: str,
        replica_col: str,
        other_size_col: str,
    ) -> DataFrame:
        df = df.withColumn(
            hash_col, F.pmod(F.xxhash64("node"), F.ceil(F.col(size_col) / TILE_NODES))
        )
        return df.withColumn(
            replica_col,
            F.explode(
                F.sequence(F.lit(0), F.ceil(F.col(other_size_col) / TILE_NODES) - 1)
            ),
        )

    outside_largest = assign_tiles(
        members.filter(F.col("component") != F.col("largest")),
        "row",
        "n_outside",
        "column",
        "size",
    )
    all_members = assign_tiles(members, "column", "size", "row", "n_outside")
    should_compare = (F.col("b.component") == F.col("b.largest")) | (
        F.col("a.component") < F.col("b.component")
    )
    is_match = F.when(
        should_compare & matcher.is_near(F.col("a.sketch"), F.col("b.sketch")),
        matcher.is_similar(F.col("a.content"), F.col("b.content")),
    )
    same_tile = [
        F.col(f"a.{key}") == F.col(f"b.{key}") for key in ("bucket", "row", "column")
    ]
    edges = outside_largest.alias("a").join(
        all_members.alias("b").hint("merge"), [*same_tile, is_match]
    )
    return edges.select(
        F.col("a.component").alias("source"), F.col("b.component").alias("target")
    ).distinct()


def _merge_components(components: DataFrame, edges: DataFrame, tasks: int) -> DataFrame:
    """Update component labels with new edges between components or to previously isolated nodes."""
    merges = materialize_with_size(
        connected_components(edges.coalesce(tasks)).toDF("component", "merged")
    )
    if not merges.n_rows:
        return components
    merges_with_size = materialize(
        merges.rows.join(
            components.groupBy("component").count(), "component", "left"
        ).coalesce(tasks)
    )
    relabelled = join_lookup(
        components, merges_with_size, ["component"], "count", "left"
    )
    new_nodes = (
        merges_with_size.filter(F.col("count").isNull())
        .select("component", "merged")
        .toDF("node", "component")
    )
    return relabelled.select(
        "node", F.coalesce("merged", "component").alias("component")
    ).unionByName(new_nodes)

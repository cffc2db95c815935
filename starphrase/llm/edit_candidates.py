"""Generate candidate buckets for an edit similarity join using q-gram prefix filtering (Xiao, Wang and Lin, 2008).

Each sequence is padded at both ends and split into overlapping grams of ``q`` words. An edit changes at most ``q``
grams, which gives a minimum overlap for similar sequences. With grams ordered globally by ascending frequency, the
first gram a pair shares must come early enough to reach that overlap. Only these prefix grams become buckets, so any
two similar sequences share a bucket, and a sequence that shares too few grams with the corpus gets none. Hash
collisions can add false positives but never cause false negatives.

Most grams occur once, and shuffling one row per occurrence would dominate the cost. Instead, each occurrence is packed
into one integer and shuffled in arrays, one per hash partition (``cell``). Sorting an array exposes repeated grams.
The integer also encodes the approximate sequence length, so a gram only counts if a similar-length sequence shares it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starphrase.llm.corpus import compute_once
from starphrase.operators.distribution import choose_task_count
from starphrase.operators.joins import (
    broadcast_if_small,
    broadcast_hot_rows,
    join_salted,
)
from starphrase.settings import (
    AQE_ENABLED,
    WHOLE_STAGE_CODEGEN,
    OBJECT_HASH_FALLBACK_THRESHOLD,
    SHUFFLE_PARTITIONS,
    scoped_settings,
)
from starphrase.workspace import Scratch

# Any gram size finds the same pairs, but in a large corpus unrelated sequences share many shorter grams by chance.
GRAM_WORDS = 4
# Extra bucket hash bits beyond those needed to enumerate the grams. More would only increase the shuffle size.
SPARE_BITS = 8
# Count the grams of a large corpus in multiple passes to limit peak disk usage.
GRAMS_PER_PASS = 30_000_000
MAX_PASSES = 2
GRAMS_PER_TASK = 1_000_000
CELLS_PER_TASK = 10
# A gram is frequent if it occurs at least FREQUENT_IN_SAMPLE times in a 1-in-SAMPLE_STEP sample of nodes.
SAMPLE_STEP = 512
FREQUENT_IN_SAMPLE = 32
# monotonically_increasing_id() stores the row number in this many low bits and the partition id in the high bits.
ROW_BITS = 33
# Node hashes are truncated to this many bits to leave headroom for summing them.
HOLDER_BITS = 36
# Lengths are binned on a log scale, with this many bins (grades) per doubling. Longer ones are clamped to the last bin.
GRADES_PER_DOUBLING = 16
GRADE_BITS = 8
PARITY_LANES = 16
ROUNDING_TOLERANCE = 1e-6


def edit_candidates(
    nodes: DataFrame, scratch: Scratch, min_similarity: float
) -> DataFrame:
    """Return ``node``, ``copies``, ``sketch`` and ``buckets`` for each node that may be similar to another.

    Args:
        nodes: a materialized table of ``node`` (a row number or a generated id), ``copies``, ``length`` in words and
            word ``hashes``. The words of one partition must fit in a task's memory.
    """
    occurrences = _GramOccurrences.of(nodes, _GramScheme(min_similarity))
    with Scratch(nodes.sparkSession, "grams") as gram_scratch:
        shared_grams = _find_shared_grams(
            occurrences, _find_frequent_grams(occurrences, gram_scratch), gram_scratch
        )
        members = _drop_subsumed_buckets(
            gram_scratch.store(_apply_prefix_filter(shared_grams, occurrences)),
            gram_scratch,
        )
        node_buckets = (
            _merge_overlapping_buckets(members, gram_scratch)
            .groupBy("node")
            .agg(F.collect_set("bucket").alias("buckets"))
        )
        node_buckets = gram_scratch.store(node_buckets)
        candidates = nodes.join(broadcast_if_small(node_buckets.select("node")), "node")
        return scratch.store(_build_sketches(candidates).join(node_buckets, "node"))


def may_reach_similarity(left: Column, right: Column, min_similarity: float) -> Column:
    """Check whether two sketches can reach the edit similarity threshold, evaluating the cheapest bounds first.

    A substitution leaves two unmatched words, and an insertion or deletion leaves one. Each unmatched word flips one
    parity bit and changes one signed count (``balances``) by one. Parity bits distinguish texts with varied
    vocabulary, while signed counts distinguish texts that repeat a few words.
    """
    max_length = F.greatest(left["length"], right["length"])
    length_diff = F.abs(left["length"] - right["length"])
    parity_distance = sum(
        F.bit_count(left[f"lane_{n}"].bitwiseXOR(right[f"lane_{n}"]))
        for n in range(PARITY_LANES)
    )
    balance_diffs = F.zip_with(
        left["balances"], right["balances"], lambda a, b: F.abs(a - b)
    )
    balance_distance = F.aggregate(
        balance_diffs, F.lit(0).cast("bigint"), lambda acc, diff: acc + diff
    )

    def meets_threshold(n_edits: Column) -> Column:
        return (max_length - n_edits) / max_length >= min_similarity

    return (
        meets_threshold(length_diff)
        & meets_threshold((parity_distance + length_diff) / 2)
        & meets_threshold((balance_distance + length_diff) / 2)
    )


def _build_sketches(nodes: DataFrame) -> DataFrame:
    """Build a sketch per node: its length and the parity of its word count in each hash bin.

    Each lane of 64 bins also has a signed count (``balances``): words in one half of its bins minus those in the other.
    """
    words = nodes.select("node", "copies", "length", F.explode("hashes").alias("word"))
    bits = words.selectExpr(
        "*",
        f"pmod(word >> 6, {PARITY_LANES}) AS lane",
        "shiftleft(1L, word & 63) AS bit",
        "(word & 2) - 1 AS side",
    )
    lanes = [
        F.expr(f"bit_xor(IF(lane = {lane}, bit, 0L))").alias(f"lane_{lane}")
        for lane in range(PARITY_LANES)
    ]
    balances = [
        F.expr(f"int(sum(IF(lane = {lane}, side, 0)))") for lane in range(PARITY_LANES)
    ]
    sketch = F.struct(
        F.max("length").alias("length"), *lanes, F.array(*balances).alias("balances")
    )
    return bits.groupBy("node").agg(
        F.max("copies").alias("copies"), sketch.alias("sketch")
    )


@dataclass(frozen=True)
class _GramScheme:
    """Q-gram size, padding and overlap bounds for an edit similarity threshold."""

    min_similarity: float

    @property
    def n_words(self) -> int:
        return max(
            q for q in range(1, GRAM_WORDS + 1) if q * (1 - self.min_similarity) <= 1
        )

    @property
    def padding(self) -> int:
        """Padding that always leaves a gram unaffected by edits. More would add very frequent single-word grams."""
        return min(self.n_words - 1, math.ceil(self.n_words / 2))

    @property
    def grades_apart(self) -> int:
        """Maximum difference between the length bins of similar sequences."""
        return math.ceil(
            -GRADES_PER_DOUBLING * math.log2(self.min_similarity) + ROUNDING_TOLERANCE
        )

    def count(self, length: Column) -> Column:
        return length + (2 * self.padding - self.n_words + 1)

    def n_needed(self, length: Column) -> Column:
        """Return the minimum gram overlap between a sequence of at least ``length`` words and any similar one."""
        max_changed_grams = length * (self.n_words * (1 - self.min_similarity))
        return F.greatest(
            F.ceil(self.count(length) - max_changed_grams - ROUNDING_TOLERANCE),
            F.lit(1),
        )


@dataclass(frozen=True)
class _GramOccurrences:
    """All gram occurrences (``rows``), their ``total`` count, and the bit layout that packs each into an integer.

    Each row has the ``node``, hashes of the ``gram`` and its first words (``opening``), and ``holder``: the node's
    length bin followed by its id, compacted to remove the gaps in generated ids. A packed occurrence stores the holder
    in its low bits. The high bits come from the gram hash and form the key.
    """

    rows: DataFrame
    grams: _GramScheme
    total: int
    n_partitions: int
    node_bits: int

    @classmethod
    def of(cls, nodes: DataFrame, scheme: _GramScheme) -> _GramOccurrences:
        n_grams = scheme.count(F.col("length"))
        row_idx = F.col("node").bitwiseAND(2**ROW_BITS - 1)
        stats = nodes.agg(F.sum(n_grams), F.max("node"), F.max(row_idx)).first()
        total, max_node, max_row_idx = (value or 1 for value in stats)
        n_partitions = (max_node >> ROW_BITS) + 1
        node_bits = ((max_row_idx + 1) * n_partitions).bit_length()
        length_bin = F.least(
            F.floor(GRADES_PER_DOUBLING * F.log2("length")), F.lit(2**GRADE_BITS - 1)
        )
        holder = (
            F.shiftleft(length_bin, node_bits)
            + row_idx * n_partitions
            + F.shiftright("node", ROW_BITS)
        )

        starts = F.explode(
            F.sequence(F.lit(-scheme.padding), n_grams - scheme.padding - 1)
        ).alias("start")
        words = [
            F.coalesce(F.get("hashes", F.col("start") + offset), F.lit(0))
            for offset in range(scheme.n_words)
        ]
        rows = nodes.select("*", compute_once(holder=holder)).select("*", starts)
        rows = rows.select(
            "node",
            "holder",
            F.xxhash64(*words).alias("gram"),
            F.hash(*words[:2]).alias("opening"),
        )
        return cls(rows, scheme, total, n_partitions, node_bits)

    def key(self, gram: Column) -> Column:
        return gram.bitwiseAND(-(2 ** (self.node_bits + GRADE_BITS)))

    def holder(self, packed: Column) -> Column:
        return packed.bitwiseAND(2 ** (self.node_bits + GRADE_BITS) - 1)

    def node(self, holder: Column) -> Column:
        compact_id = holder.bitwiseAND(2**self.node_bits - 1)
        row_idx = F.call_function("div", compact_id, F.lit(self.n_partitions))
        return F.shiftleft(compact_id % self.n_partitions, ROW_BITS) + row_idx

    def least_length(self, holder: Column) -> Column:
        return F.ceil(
            F.pow(2.0, F.shiftright(holder, self.node_bits) / GRADES_PER_DOUBLING)
            - ROUNDING_TOLERANCE
        )

    def is_like_in_length(self, holder: Column, other: Column) -> Column:
        bin_diff = F.abs(
            F.shiftright(holder, self.node_bits) - F.shiftright(other, self.node_bits)
        )
        return bin_diff <= self.grams.grades_apart

    def is_same_gram(self, packed: Column, other: Column) -> Column:
        return self.key(packed.bitwiseXOR(other)).eqNullSafe(0)

    def bucket(self, count: Column, holders: Column) -> Column:
        """Derive a bucket id from the nodes containing the gram, so all grams of a shared passage map to one bucket."""
        n_bits = self.total.bit_length() + SPARE_BITS
        bucket_hash = F.shiftrightunsigned(F.xxhash64(holders), 64 - n_bits)
        return F.shiftleft(F.floor(4 * F.log2(count)), n_bits) + bucket_hash


def _find_frequent_grams(occurrences: _GramOccurrences, scratch: Scratch) -> DataFrame:
    """Find frequent grams by sampling and return their ``key`` and bucket id (``known``) with a broadcast hint."""
    sample = occurrences.rows.filter(
        F.pmod(F.xxhash64("node"), F.lit(SAMPLE_STEP)) == 0
    )
    node_hash_sum = F.sum(F.shiftright(F.xxhash64("node"), 64 - HOLDER_BITS)).alias(
        "holders"
    )
    gram_counts = sample.groupBy(occurrences.key(F.col("gram")).alias("key")).agg(
        F.count("*").alias("count"), node_hash_sum
    )
    bucket = occurrences.bucket(F.col("count") * SAMPLE_STEP, F.col("holders")).alias(
        "known"
    )
    frequent_grams = gram_counts.filter(F.col("count") >= FREQUENT_IN_SAMPLE).select(
        "key", "count", bucket
    )
    return broadcast_hot_rows(scratch.store(frequent_grams), "count")


def _find_shared_grams(
    occurrences: _GramOccurrences, frequent_grams: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return ``holder``, ``bucket`` (lower for rarer grams) and occurrence ``count`` for repeated grams.

    Frequent grams would skew their cells. Since their buckets are precomputed, their occurrences are partitioned by
    node across extra cells with negative ids. The sample therefore only affects how a gram is routed.
    """
    spark = occurrences.rows.sparkSession
    n_passes = min(MAX_PASSES, math.ceil(occurrences.total / GRAMS_PER_PASS))
    n_tasks = max(
        choose_task_count(spark, occurrences.total // n_passes),
        occurrences.total // n_passes // GRAMS_PER_TASK,
    )
    n_cells = n_tasks * CELLS_PER_TASK
    cell_by_gram, cell_by_node = (
        F.pmod(value, F.lit(n_cells)) for value in (F.col("gram"), F.xxhash64("holder"))
    )
    cell = (
        F.when(F.isnull("known"), cell_by_gram)
        .otherwise(-1 - cell_by_node)
        .alias("cell")
    )

    def run_pass(pass_idx: int) -> DataFrame:
        rows = occurrences.rows.filter(F.pmod("opening", F.lit(n_passes)) == pass_idx)
        rows = rows.withColumn("key", occurrences.key(F.col("gram"))).join(
            frequent_grams, "key", "left"
        )
        cells = rows.select(
            cell, F.col("key").bitwiseOR(F.col("holder")).alias("packed")
        ).groupBy("cell")
        posting_lists = _build_posting_lists(
            cells.agg(F.collect_list("packed").alias("packed")), occurrences
        ).join(frequent_grams, "key", "left")
        # The grams of one passage are spread across cells, so map-side aggregation would not reduce the shuffle.
        posting_list_counts = (
            posting_lists.repartition(n_tasks, "holders")
            .groupBy("holders", "known")
            .count()
        )
        return scratch.store(_explode_posting_lists(posting_list_counts, occurrences))

    # Without partition coalescing, each task's arrays fit in memory. Whole-stage codegen avoids copying them per row.
    settings = {
        SHUFFLE_PARTITIONS: n_tasks,
        AQE_ENABLED: False,
        OBJECT_HASH_FALLBACK_THRESHOLD: 2 * n_cells + 1,
        WHOLE_STAGE_CODEGEN: True,
    }
    with scoped_settings(spark, settings):
        return reduce(DataFrame.unionByName, map(run_pass, range(n_passes)))


def _build_posting_lists(cells: DataFrame, occurrences: _GramOccurrences) -> DataFrame:
    """Return the ``key`` and sorted posting list (``holders``) of each frequent or repeated gram in a cell."""

    def get_at_offset(offset: Column | int) -> Column:
        return F.get("sorted", F.col("place") + offset)

    def is_same_gram_at(offset: Column | int) -> Column:
        return occurrences.is_same_gram(F.col("packed"), get_at_offset(offset))

    cells = cells.select("cell", compute_once(sorted=F.sort_array("packed")))
    exploded = cells.select("*", F.posexplode("sorted").alias("place", "packed"))
    # Most grams that repeat by chance occur only twice, in nodes of very different lengths.
    is_repeated = is_same_gram_at(1) & (
        is_same_gram_at(2)
        | occurrences.is_like_in_length(F.col("packed"), get_at_offset(1))
    )
    run_starts = exploded.filter(
        (is_repeated | (F.col("cell") < 0)) & ~is_same_gram_at(-1)
    )
    # Exponential search: bound the run length by the first power-of-four offset that is past the end of the run.
    upper_bound = F.coalesce(
        *[F.when(~is_same_gram_at(4**power), 4**power) for power in range(1, 10)],
        F.size("sorted"),
    )
    runs = run_starts.withColumn("size", F.explode(F.sequence(F.lit(1), upper_bound)))
    runs = runs.filter(
        is_same_gram_at(F.col("size") - 1) & ~is_same_gram_at(F.col("size"))
    )
    runs = runs.select(
        "packed", compute_once(run=F.slice("sorted", F.col("place") + 1, F.col("size")))
    )
    return runs.select(
        occurrences.key(F.col("packed")).alias("key"),
        F.transform("run", occurrences.holder).alias("holders"),
    )


def _explode_posting_lists(
    posting_list_counts: DataFrame, occurrences: _GramOccurrences
) -> DataFrame:
    """Return ``holder``, ``bucket`` and ``count`` for postings that may share a gram with a similar-length node.

    A holder that repeats a gram emits only its first and last rows, whose counts sum to the total for the run.
    """
    holder, pos = F.col("holder"), F.col("place")
    bucket = F.coalesce(
        "known", occurrences.bucket(F.size("holders"), F.col("holders"))
    )
    with_bucket = posting_list_counts.select("*", compute_once(bucket=bucket))
    postings = with_bucket.select("*", F.posexplode("holders").alias("place", "holder"))
    neighbours = [F.get("holders", pos + offset) for offset in (-1, 1)]
    is_first, is_last = (~holder.eqNullSafe(neighbour) for neighbour in neighbours)
    prev_length_similar, next_length_similar = (
        occurrences.is_like_in_length(holder, neighbour) for neighbour in neighbours
    )
    multiplier = F.when(is_last, pos + 1).otherwise(0) - F.when(
        is_first, pos
    ).otherwise(0)
    postings = postings.filter(
        (is_first | is_last)
        & (F.isnotnull("known") | prev_length_similar | next_length_similar)
    )
    return postings.select(
        "holder", "bucket", (F.col("count") * multiplier).alias("count")
    )


def _apply_prefix_filter(
    shared_grams: DataFrame, occurrences: _GramOccurrences
) -> DataFrame:
    """Keep (``node``, ``bucket``) pairs where that bucket and the more frequent ones reach the minimum overlap."""
    n_remaining = F.sum("count").over(
        Window.partitionBy("holder").orderBy(F.desc("bucket"))
    )
    min_overlap = occurrences.grams.n_needed(occurrences.least_length(F.col("holder")))
    prefix_buckets = (
        shared_grams.withColumn("n_left", n_remaining)
        .filter(F.col("n_left") >= min_overlap)
        .select("holder", "bucket")
    )
    return prefix_buckets.distinct().select(
        occurrences.node(F.col("holder")).alias("node"), "bucket"
    )


def _drop_subsumed_buckets(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Drop buckets that are subsets of another bucket, as happens with the many grams of a shared passage.

    A bucket is dropped if all its nodes have the same other bucket as their largest. Identical buckets are
    deduplicated. The remaining members get their bucket's ``count`` and minimum node id (``first``).
    """
    bucket_sizes = scratch.store(
        members.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    largest_bucket = F.max(F.struct("count", "bucket"))["bucket"].alias("largest")
    by_node = join_salted(members, bucket_sizes, ["bucket"], "count").groupBy("node")
    with_largest = by_node.agg(
        largest_bucket, F.collect_list("bucket").alias("buckets")
    ).withColumn("bucket", F.explode("buckets"))
    bucket_stats = with_largest.groupBy("bucket").agg(
        (
            (F.min("largest") == F.max("largest"))
            & (F.min("largest") != F.col("bucket"))
        ).alias("is_covered"),
        F.count("*").alias("count"),
        F.min("node").alias("first"),
        F.bit_xor(F.xxhash64("node")).alias("low"),
        F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("high"),
    )
    by_signature = bucket_stats.filter(~F.col("is_covered")).groupBy(
        "count", "first", "low", "high"
    )
    distinct_buckets = scratch.store(
        by_signature.agg(F.min("bucket").alias("bucket")).drop("low", "high")
    )
    return scratch.store(join_salted(members, distinct_buckets, ["bucket"], "count"))


def _merge_overlapping_buckets(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Merge buckets with the same minimum node id, unless that would increase the number of candidate pairs."""
    merge_stats = members.groupBy("first").agg(
        F.count_distinct("node").alias("size"),
        F.sum("count").alias("n_pairs"),
        F.count("*").alias("weight"),
    )
    mergeable = scratch.store(
        merge_stats.filter(F.pow("size", 2) <= F.col("n_pairs")).select(
            "first", "weight"
        )
    )
    # Existing bucket ids are non-negative, so negative ids for merged buckets cannot collide with them.
    bucket = F.when(F.col("weight").isNull(), F.col("bucket")).otherwise(
        -1 - F.col("first")
    )
    return join_salted(members, mergeable, ["first"], "weight", "left").select(
        "node", bucket.alias("bucket")
    )

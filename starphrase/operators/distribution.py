"""Partitioning helpers, and row replication for load tests."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starphrase.operators.joins import MAX_HOT_KEYS, join_null_safe
from starphrase.operators.ranking import top_k
from starphrase.workspace import materialize_with_totals

COPIES_PER_RUN = 4096
# A task should have enough rows to justify its scheduling overhead, and few enough to finish quickly.
MIN_TASK_ROWS = 10_000
MAX_TASK_ROWS = 3_000_000
# Co-locating groups is worth a shuffle once they span this many partitions on average.
MIN_SCATTER = 3
# Tasks that co-locate groups also aggregate and sort them, so they get a fraction of a scan task's rows to stay
# within the same memory footprint.
TASKS_PER_SCAN_TASK = 8
TASK = "_task"
IS_SPLIT = "_is_split"


def choose_task_count(
    spark: SparkSession, n_rows: int, min_rows: int = MIN_TASK_ROWS
) -> int:
    """Return the number of tasks to use for a known row count."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / min_rows)
    )
    return max(1, parallelism, math.ceil(n_rows / MAX_TASK_ROWS))


def repartition_small_scan(
    scan: DataFrame, partitions: int | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Repartition a file scan that would leave at least half the cores idle; return larger scans unchanged.

    Predicate pushdown and column pruning still apply. Pass only scans: counting the partitions of a plan
    that contains a shuffle would execute it.

    Args:
        by: a unique key to hash-partition by, which avoids the sort that round-robin partitioning requires.
    """
    target_partitions = partitions or scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(target_partitions, *by)
        if 2 * scan.rdd.getNumPartitions() <= target_partitions
        else scan
    )


def assign_groups_to_tasks(
    scan: DataFrame, keys: Sequence[str], by: str
) -> tuple[DataFrame, int] | None:
    """Add a ``TASK`` column for co-locating each group's rows, and return the DataFrame with the task count.

    Large groups are salted into splits and flagged with ``IS_SPLIT``. Groups and splits are assigned round-robin,
    largest first, so a task gets at most one split more than the average. Groups outside the ``MAX_HOT_KEYS`` largest
    are hash-partitioned. Computing group sizes takes one pass over the keys. Returns ``None`` if the groups are already
    mostly co-located, or if the scan's tasks are too small to subdivide: co-locating would then need more memory than
    those tasks do.

    Args:
        by: a high-cardinality column used to salt large groups.
    """
    size = F.col("size")
    partition_id = F.spark_partition_id()
    groups = scan.select(*keys, partition_id.alias(TASK)).groupBy(*keys)
    group_sizes, totals = materialize_with_totals(
        groups.agg(
            F.count("*").alias("size"),
            F.count_distinct(TASK).alias("scatter"),
            F.max(TASK).alias(TASK),
        ),
        n_rows=F.sum(size),
        n_tasks=(F.max(TASK) + 1) * TASKS_PER_SCAN_TASK,
        scatter=F.avg("scatter"),
    )
    n_rows = totals["n_rows"]
    n_tasks = totals["n_tasks"]
    if (
        not n_rows
        or n_rows < n_tasks * MIN_TASK_ROWS
        or totals["scatter"] < MIN_SCATTER
    ):
        return None
    rows_per_split = 2 * n_rows / n_tasks
    largest_first = [size.desc(), *keys]
    hot_keys = top_k(group_sizes, largest_first, MAX_HOT_KEYS).withColumn(
        "_parts", F.ceil(size / rows_per_split)
    )
    slots = hot_keys.select(
        *keys,
        "_parts",
        F.sum("_parts").over(Window.orderBy(*largest_first)).alias("_last_turn"),
    )
    slot = F.coalesce(
        F.col("_last_turn") - F.pmod(F.xxhash64(by, partition_id), "_parts"),
        F.xxhash64(*keys),
    )
    assigned = join_null_safe(scan, F.broadcast(slots), keys, "left").withColumns(
        {
            TASK: F.pmod(slot, F.lit(n_tasks)).cast("int"),
            IS_SPLIT: F.coalesce("_parts", F.lit(1)) > 1,
        }
    )
    return assigned.drop("_parts", "_last_turn"), n_tasks


def replication_factor(n_rows: int, target_rows: int) -> int:
    """Return the minimum number of copies of ``n_rows`` rows needed to exceed ``target_rows``."""
    if target_rows < 0:
        raise ValueError(f"target_rows must not be negative, but is {target_rows}")
    return target_rows // n_rows + 1 if n_rows else 1


def replicate_to_target(
    rows: DataFrame, target_rows: int, n_rows: int | None = None
) -> DataFrame:
    """Replicate every row the same number of times, so that the total row count exceeds ``target_rows``.

    Only one row per short run of copies is shuffled, and each task explodes its runs locally. The copies
    themselves are never shuffled, and even a single input row can use the whole cluster.

    Args:
        n_rows: the input row count, if already known.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    factor = replication_factor(n_rows, target_rows)
    if factor == 1:
        return rows
    n_tasks = choose_task_count(rows.sparkSession, n_rows * factor)
    run_starts = F.sequence(F.lit(0), F.lit(factor - 1), F.lit(COPIES_PER_RUN))
    runs = rows.withColumn("_run_start", F.explode(run_starts)).repartition(n_tasks)
    run_length = F.least(F.lit(COPIES_PER_RUN), factor - F.col("_run_start")).cast(
        "int"
    )
    return runs.withColumn("_copy", F.explode(F.sequence(F.lit(1), run_length))).drop(
        "_run_start", "_copy"
    )


def add_row_id(rows: DataFrame, out: str = "unique_id") -> DataFrame:
    """Add a unique 64-bit id to each row without a shuffle. Ids are not consecutive and depend on the partitioning."""
    return rows.withColumn(out, F.monotonically_increasing_id())

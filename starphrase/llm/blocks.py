"""Process probes, such as search queries or benchmark items, in blocks small enough to broadcast."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starphrase.sources import filesystem
from starphrase.workspace import materialize_with_totals, new_folder, store


def probe_in_blocks(
    probes: DataFrame,
    row_bytes: Column,
    block_bytes: int,
    prepare: Callable[[pa.Table], Any],
    search: Callable[[Broadcast], DataFrame],
    schema: str,
) -> DataFrame:
    """Prepare and broadcast each block of probes in turn, run ``search`` with it, and return all stored results.

    Block sizes are checked before collecting to the driver: each is a single row or at most twice ``block_bytes``.

    Args:
        row_bytes: the in-memory size of a row of ``probes`` after ``prepare``.
        schema: the schema of the DataFrames returned by ``search``.
    """
    spark = probes.sparkSession
    indexed = probes.select(
        F.struct("*").alias("probe"),
        row_bytes.alias("size"),
        F.monotonically_increasing_id().alias("row"),
    )
    indexed, totals = materialize_with_totals(indexed, size=F.sum("size"))
    n_blocks = math.ceil((totals["size"] or 0) / block_bytes)

    def block_id() -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(n_blocks))

    is_too_large = (F.sum("size") > 2 * block_bytes) & (F.count("*") > 1)
    while (
        n_blocks > 1
        and indexed.groupBy(block_id())
        .agg(is_too_large.alias("too_large"))
        .filter("too_large")
        .count()
    ):
        n_blocks *= 2

    results_dir = new_folder(spark, "found")
    filesystem.make_folder(spark, results_dir)
    for block_index in range(n_blocks):
        block = indexed.filter(block_id() == block_index).select("probe.*").toArrow()
        if len(block):
            broadcast_block = spark.sparkContext.broadcast(prepare(block))
            store(search(broadcast_block), f"{results_dir}/block-{block_index}")
            broadcast_block.destroy()
    return spark.read.schema(schema).parquet(
        filesystem.escape_glob(results_dir), recursiveFileLookup=True
    )

"""Skew-tolerant joins that broadcast based on measured size.

Spark cannot estimate the size of an aggregate. By default, it shuffles the large side of a join before
it finds out that the other side is tiny. These helpers materialize and measure the small side first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from starphrase.settings import SHUFFLE_PARTITIONS, broadcast_limit
from starphrase.workspace import materialize_with_totals

ROW_OVERHEAD_BYTES = 16
FIELD_BYTES = 8
VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
MAX_HOT_KEYS = 50_000
ROWS_PER_SALT = 1000
LEVELS_PER_DOUBLING = 8


@dataclass(frozen=True)
class SizedTable:
    """A materialized DataFrame with its row count and estimated size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the table is within the session's broadcast limit."""
        return self.n_bytes <= broadcast_limit(self.rows.sparkSession)

    def join_side(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is within the broadcast limit."""
        return F.broadcast(self.rows) if self.is_small else self.rows


def materialize_with_size(df: DataFrame) -> SizedTable:
    """Materialize a DataFrame, computing its row count and estimated size in the same pass."""
    materialized, metrics = materialize_with_totals(
        df, **_build_size_aggregates(df.schema)
    )
    return SizedTable(materialized, **metrics)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join, and broadcast it only if it is within the broadcast limit."""
    return materialize_with_size(df).join_side()


def broadcast_hot_rows(lookup: DataFrame, weight_col: str) -> DataFrame:
    """Broadcast as many rows of a materialized lookup table as the limit allows, dropping ``weight_col``.

    Rows with the highest weight per byte are selected. The cutoff comes from a histogram, which avoids a sort.
    """
    row_bytes = _estimate_row_bytes(lookup.drop(weight_col).schema)
    bucket = F.floor(LEVELS_PER_DOUBLING * F.log2(F.col(weight_col) / row_bytes))
    remaining_bytes = broadcast_limit(lookup.sparkSession)
    within_limit = F.lit(False)
    for bucket_id, n_bytes in sorted(
        lookup.groupBy(bucket).agg(F.sum(row_bytes)).dropna().collect(), reverse=True
    ):
        remaining_bytes -= n_bytes
        if remaining_bytes < 0:
            break
        within_limit = bucket >= bucket_id
    return F.broadcast(lookup.filter(within_limit).drop(weight_col))


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame | SizedTable,
    keys: Sequence[str],
    weight_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join a fact table to a lookup with few rows per key, using a broadcast join if it fits, else a salted join.

    Args:
        weight_col: a column of ``lookup`` with the approximate number of fact rows for the key.
    """
    sized_lookup = (
        lookup if isinstance(lookup, SizedTable) else materialize_with_size(lookup)
    )
    if sized_lookup.is_small:
        return facts.join(sized_lookup.join_side(), list(keys), how)
    return join_salted(facts, sized_lookup.rows, keys, weight_col, how)


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    weight_col: str,
    how: str = "inner",
) -> DataFrame:
    """Shuffle-join a fact table to a materialized lookup table, salting skewed keys and scanning the facts once.

    Fact rows for the top ``MAX_HOT_KEYS`` keys by weight are spread over several tasks, with the lookup row
    replicated to each. No other key can exceed ``1 / MAX_HOT_KEYS`` of the total weight. Only key hashes are broadcast.
    """
    key_hash = F.xxhash64(
        *[F.col(key).cast(lookup.schema[key].dataType) for key in keys]
    )
    skewed_groups = lookup.filter(F.col(weight_col) > ROWS_PER_SALT).groupBy(
        key_hash.alias("_hash")
    )
    salt_counts = skewed_groups.agg(
        F.ceil(F.max(weight_col) / ROWS_PER_SALT).alias("_salts")
    )
    hot_keys = materialize_with_size(
        salt_counts.orderBy(F.desc("_salts"), "_hash").limit(MAX_HOT_KEYS)
    )
    if not hot_keys.n_rows:
        return facts.join(lookup, list(keys), how)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(F.broadcast(hot_keys.rows), key_hash == F.col("_hash"), "left")
        return joined.withColumn("_salt", salt).drop("_hash", "_salts")

    n_salts = F.least(
        F.coalesce("_salts", F.lit(1)),
        F.lit(int(facts.sparkSession.conf.get(SHUFFLE_PARTITIONS))),
    )
    replicated = with_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return (
        with_salt(facts, F.spark_partition_id() % n_salts)
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def prefilter_by_changes(
    table: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Prefilter a large table for a join with a batch of changes, and return both DataFrames.

    The changes are materialized. If their keys fit the broadcast limit, the table is filtered to those keys
    during the scan, which avoids shuffling all of it. Otherwise it is returned unchanged.
    """
    sized_changes, _ = materialize_with_key_size(changes, keys)
    return prefilter_by_keys(table, sized_changes, keys), sized_changes.rows


def materialize_with_key_size(
    df: DataFrame, keys: Sequence[str], **totals: Column
) -> tuple[SizedTable, dict[str, Any]]:
    """Materialize a DataFrame, measuring only its key columns, and compute additional ``totals`` in the same pass."""
    materialized, metrics = materialize_with_totals(
        df, **_build_size_aggregates(df.select(*keys).schema), **totals
    )
    return SizedTable(materialized, metrics["n_rows"], metrics["n_bytes"]), metrics


def prefilter_by_keys(
    table: DataFrame, key_table: SizedTable, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``table`` to the keys in ``key_table``, or return it unfiltered if they are too large to broadcast."""
    if not key_table.is_small:
        return table
    return join_null_safe(
        table, F.broadcast(key_table.rows.select(*keys)), keys, "left_semi"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal. Each key column appears once in the result."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def _estimate_row_bytes(schema: StructType) -> Column:
    size = F.lit(ROW_OVERHEAD_BYTES + FIELD_BYTES * len(schema)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, VARIABLE_WIDTH_TYPES):
            size += F.coalesce(
                F.octet_length(F.col(f"`{field.name}`").cast("string")), F.lit(0)
            )
    return size


def _build_size_aggregates(schema: StructType) -> dict[str, Column]:
    return {
        "n_rows": F.count("*"),
        "n_bytes": F.coalesce(F.sum(_estimate_row_bytes(schema)), F.lit(0)),
    }

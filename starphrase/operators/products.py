"""Sparse matrix products, for co-occurrence counts and vector similarities.

Both need, for each pair of items, a sum over the rows that contain both: the product ``A.T @ B``. A self-join
would produce one row for every pair within every input row. Instead, duplicate rows are aggregated, each task
multiplies its own slice of the matrices, and only the non-zero partial sums are emitted for Spark to add up.
A long row, or an item that is in every row, costs CPU time but causes no extra shuffle and no skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starphrase.functions import ColumnOrName
from starphrase.workers import map_batches

SLICE_BYTES = 32 * 2**20
OUTPUT_ROWS = 250_000
TILE_ITEMS = 2048
PARTIAL_SUMS_SCHEMA = "item_a string, item_b string, n_both bigint, dot double"


def count_pairs(
    baskets: DataFrame, items: ColumnOrName, weight: str | None = None
) -> DataFrame:
    """For each pair ``item_a < item_b``, count the rows (``n_both``) whose array contains both.

    Args:
        weight: a column with the number of rows that each row represents.
    """
    total_weight = F.sum(weight) if weight else F.count("*")
    unique_baskets = (
        baskets.select("*", _as_set(items).alias("left"))
        .groupBy("left")
        .agg(total_weight.alias("weight"))
    )
    return _multiply(unique_baskets).drop("dot")


def dot_products(
    entries: DataFrame,
    item_col: str,
    feature_col: str,
    value_col: str,
    n_items: int,
    tile_size: int = TILE_ITEMS,
) -> DataFrame:
    """For each pair ``item_a < item_b``, compute the ``dot`` product and number of shared features (``n_both``).

    Items are hashed into tiles and each feature's values are collected per tile, so no task has to hold
    all the items that have a feature.

    Args:
        entries: one row per item and feature, with a non-zero value.
        n_items: the approximate number of distinct items.
    """
    n_tiles = max(1, math.ceil(n_items / tile_size))
    cells = F.collect_list(
        F.struct(
            F.col(item_col).alias("item"),
            F.col(value_col).cast("double").alias("value"),
        )
    )
    tile = F.pmod(F.xxhash64(item_col), F.lit(n_tiles)).alias("tile")
    feature_tiles = entries.groupBy(feature_col, tile).agg(cells.alias("cells"))

    def select_operand(side: str) -> DataFrame:
        return feature_tiles.select(
            feature_col,
            "tile",
            F.col("cells.item").alias(side),
            F.col("cells.value").alias(f"{side}_values"),
        )

    blocks = select_operand("left")
    if n_tiles > 1:
        replicated = blocks.withColumn(
            "tile", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1)))
        )
        blocks = replicated.join(select_operand("right"), [feature_col, "tile"])
    return _multiply(
        blocks.drop(feature_col, "tile").withColumn("weight", F.lit(1).cast("bigint"))
    )


def _as_set(items: ColumnOrName) -> Column:
    return F.sort_array(F.array_distinct(items))


def _multiply(df: DataFrame) -> DataFrame:
    """Multiply ``left`` by ``right``, or by itself. Values default to 1 unless a side has a ``_values`` array."""

    def multiply_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix_slice in _iter_slices(batches):
            yield from _multiply_slice(matrix_slice)

    return (
        map_batches(df, multiply_slices, PARTIAL_SUMS_SCHEMA)
        .groupBy("item_a", "item_b")
        .agg(F.sum("n_both").alias("n_both"), F.sum("dot").alias("dot"))
    )


class _CsrMatrix(NamedTuple):
    """A compressed sparse row matrix. The non-zero cells of row ``r`` are at ``starts[r]:starts[r + 1]``."""

    starts: np.ndarray
    rows: np.ndarray
    items: np.ndarray
    values: np.ndarray

    def cells_of(self, row_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated cell indices of the given rows, and the number of cells in each row."""
        starts = self.starts[row_indices]
        lengths = self.starts[row_indices + 1] - starts
        return (
            np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
            + np.arange(lengths.sum()),
            lengths,
        )


def _iter_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    n_bytes = 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= SLICE_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _to_matrix(table: pa.Table, side: str, vocabulary: pa.Array) -> _CsrMatrix:
    lengths = pc.list_value_length(table[side]).to_numpy()
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    item_ids = (
        pc.index_in(pc.list_flatten(table[side]), vocabulary)
        .to_numpy()
        .astype(np.int64)
    )
    values = np.ones(len(item_ids))
    if f"{side}_values" in table.column_names:
        values = pc.list_flatten(table[f"{side}_values"]).to_numpy()
    return _CsrMatrix(
        np.concatenate([[0], np.cumsum(lengths)]), row_indices, item_ids, values
    )


def _sum_by(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, values.dtype)
    np.add.at(sums, indices, values)
    return sums


def _multiply_slice(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Multiply one slice, one output matrix row at a time. Item IDs follow the sort order of the item names."""
    sides = [side for side in ("left", "right") if side in table.column_names]
    vocabulary = pc.unique(
        pa.concat_arrays([pc.unique(pc.list_flatten(table[side])) for side in sides])
    ).sort()
    matrices = [_to_matrix(table, side, vocabulary) for side in sides]
    left = matrices[0]
    right = matrices[-1]
    weights = table["weight"].to_numpy()

    cells_by_item = np.argsort(left.items, kind="stable")
    left_ids, item_offsets = np.unique(left.items[cells_by_item], return_index=True)
    buffer, n_buffered = [], 0
    for left_id, item_cells in zip(left_ids, np.split(cells_by_item, item_offsets[1:])):
        right_cells, lengths = right.cells_of(left.rows[item_cells])
        left_cells = np.repeat(item_cells, lengths)
        in_upper_triangle = right.items[right_cells] > left_id
        left_cells = left_cells[in_upper_triangle]
        right_cells = right_cells[in_upper_triangle]
        right_ids, pair_indices = np.unique(
            right.items[right_cells], return_inverse=True
        )
        row_weights = weights[left.rows[left_cells]]
        dot = _sum_by(
            pair_indices,
            row_weights * left.values[left_cells] * right.values[right_cells],
            len(right_ids),
        )
        buffer.append(
            (
                np.full(len(right_ids), left_id),
                right_ids,
                _sum_by(pair_indices, row_weights, len(right_ids)),
                dot,
            )
        )
        n_buffered += len(right_ids)
        if n_buffered >= OUTPUT_ROWS or left_id == left_ids[-1]:
            item_a, item_b, n_both, dot = map(np.concatenate, zip(*buffer))
            yield pa.record_batch(
                {
                    "item_a": vocabulary.take(item_a),
                    "item_b": vocabulary.take(item_b),
                    "n_both": n_both,
                    "dot": dot,
                }
            )
            buffer, n_buffered = [], 0

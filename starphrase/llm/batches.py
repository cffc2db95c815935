"""Helpers for slicing Arrow batches and NumPy arrays into size-bounded chunks and rebuilding list arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starphrase.workers import Batches

# Small enough that the arrays derived from a text slice fit in the CPU cache.
SLICE_BYTES = 2**18
# Arrow rebuilds its hash table on every lookup, so slices must be this large to amortize the cost.
LOOKUP_BYTES = 6 * 2**20


def slice_text_batches(
    batches: Batches, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by total ``text`` size. A slice may exceed ``max_bytes``, but by less than one row."""
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split all items into consecutive slices. A slice may exceed ``limit``, but by less than its last item's size."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray, step: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Expand multiple ranges into two parallel arrays: each value's range index and the value itself."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    base_values = starts - step * (np.cumsum(counts) - counts)
    return range_indices, np.repeat(base_values, counts) + np.arange(
        0, step * len(range_indices), step
    )


def compute_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

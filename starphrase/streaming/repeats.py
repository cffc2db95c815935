"""Streaming deduplication without a watermark, so keys never expire."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starphrase.settings import SHUFFLE_PARTITIONS

# With fewer state partitions, even a hot key with a third of the rows is only a few times the average task load.
WIDE_STREAM_PARTITIONS = 16


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Drop duplicate deliveries. The state store holds one ID per delivery, so filter the feed first."""
    return deduplicate_by_keys(feed, ["delivery_id"])


def with_first_occurrences(
    df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Return all rows, plus a flagged copy of the first row seen for each value of ``keys``.

    Streaming does not support exact distinct counts. Counting the flagged rows gives one, with a state entry
    per value instead of a set per group, while min and max aggregates still see every row.
    """
    return df.withColumn(flag_col, F.lit(False)).unionByName(
        deduplicate_by_keys(df, keys).withColumn(flag_col, F.lit(True))
    )


def deduplicate_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the first row seen for each value of ``keys``.

    Unlike an aggregation, Spark's streaming deduplication has no map-side combine, so all rows of a hot key
    would go to one task. Streams with many shuffle partitions therefore deduplicate each Arrow batch first.
    That step is stateless, so a job can be restarted with or without it.
    """
    keys = list(keys)

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "place", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].combine_chunks())

    if int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)) >= WIDE_STREAM_PARTITIONS:
        df = df.mapInArrow(deduplicate_within_batches, df.schema)
    return df.dropDuplicates(keys)

"""A versioned Parquet table with atomic upserts, so jobs can be safely interrupted at any point.

Plain Parquet has no atomic update, so each update is written to a new version folder and is committed only
once that folder has a success marker. Rows are hash-partitioned into buckets by key::

    <path>/00000000-full/bucket=3/       snapshot: every row of bucket 3, as of version 0
    <path>/00000001-changes/bucket=3/    delta: the rows of bucket 3 that version 1 upserted or deleted

An update reads only the affected buckets and writes only a delta. A bucket is compacted into a new snapshot
when it accumulates too many deltas. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starphrase.operators.joins import (
    SizedTable,
    join_null_safe,
    materialize_with_key_size,
    prefilter_by_keys,
)
from starphrase.operators.ranking import first_per_group
from starphrase.settings import store_buckets
from starphrase.sources import filesystem
from starphrase.workspace import materialize_with_totals

DELETED = "is_deleted"
WRITTEN = "written_in"
BUCKET = "bucket"
PART = "bucket_part"
ROWS_PER_PART = 400_000
MANIFEST_FILE = "_contents.json"


class _Version(NamedTuple):
    """A version's manifest. ``chains`` maps each bucket to its snapshot folder followed by its delta folders."""

    number: int
    n_buckets: int
    schema: str
    chains: dict[str, list[str]]


class KeyedTable:
    """A stored table with one row per key. Key comparisons are null-safe.

    Args:
        compact_after: the number of deltas a bucket can accumulate before it is compacted.
        bucket_by: the key columns to bucket by. Defaults to all keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 8,
        bucket_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._compact_after = compact_after
        self._bucket_by = list(bucket_by or keys)
        self._written: dict[str, filesystem.ManagedFolder] = {}
        self._sizes: dict[int, int] = {}

    def latest_version(self) -> int | None:
        """Return the latest committed version number, or ``None`` if nothing has been committed."""
        manifest = self._newest()
        return manifest and manifest.number

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest committed version, or the latest one at or before ``as_of``.

        Raises:
            FileNotFoundError: if no such version has been committed.
        """
        manifest = self._required(as_of)
        return self._merge(manifest, manifest.chains).drop(WRITTEN)

    def size(self) -> int:
        """Return the row count of the latest version's files, including superseded rows.

        Uses the count cached at write time if this instance has one, and otherwise reads only the Parquet footers.
        """
        manifest = self._required()
        if manifest.number in self._sizes:
            return self._sizes[manifest.number]
        return self._scan(
            manifest,
            [(name, key) for key, chain in manifest.chains.items() for name in chain],
        ).count()

    def read_matching(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows that match any of ``rows`` on the bucketing columns."""
        stored, lookup = self._near(rows, self._bucket_by)
        return (
            stored
            if lookup.is_small
            else join_null_safe(stored, lookup.rows, self._bucket_by, "left_semi")
        )

    def written_at(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by a committed version."""
        manifest = self._required(version)
        partitions = [
            (chain[-1], bucket)
            for bucket, chain in manifest.chains.items()
            if _parse_version_number(chain[-1]) == version
        ]
        return (
            self._scan(manifest, partitions)
            .filter((F.col(WRITTEN) == version) & ~F.col(DELETED))
            .drop(WRITTEN, DELETED)
        )

    def with_stored(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a struct column ``output_col`` with the stored row for each key, or null if there is no match."""
        stored, lookup = self._near(rows, self._keys)
        return join_null_safe(
            lookup.rows,
            stored.select(*self._keys, F.struct("*").alias(output_col)),
            self._keys,
            "left",
        )

    def replace(self, rows: DataFrame, version: int) -> None:
        """Overwrite the table with ``rows`` at ``version``, unless that version or a later one is committed."""
        previous = self._newest()
        if previous is None or previous.number < version:
            self._write(
                rows.withColumns({WRITTEN: F.lit(version), DELETED: F.lit(False)}),
                version,
                previous,
            )

    def replace_folded(
        self,
        rows: DataFrame,
        n_rows: int,
        reduce_fn: Callable[[DataFrame, list[str]], DataFrame],
        version: int,
    ) -> None:
        """Like ``replace``, for about ``n_rows`` rows with a few per key. Grouping and bucketing share one shuffle.

        Args:
            reduce_fn: takes the rows and the grouping columns, and returns one row per group.
        """
        previous = self._newest()
        if previous is None or previous.number < version:
            n_buckets = self._n_buckets(previous)
            # The partition count is a multiple of the bucket count, so each partition maps to a single bucket.
            n_partitions = n_buckets * max(
                1, math.ceil(n_rows / n_buckets / ROWS_PER_PART)
            )
            partitioned = rows.withColumn(
                PART, self._bucket(n_partitions).cast("int")
            ).repartitionById(n_partitions, PART)
            reduced = reduce_fn(partitioned, [PART, *self._keys]).drop(PART)
            versioned = reduced.withColumns(
                {WRITTEN: F.lit(version), DELETED: F.lit(False)}
            )
            observation = Observation()
            self._write(
                versioned.observe(observation, F.count("*").alias("n_rows")),
                version,
                previous,
                is_dealt=True,
            )
            self._sizes[version] = observation.get["n_rows"]

    def upsert(
        self, rows: DataFrame, version: int, delete_where: Column | None = None
    ) -> None:
        """Upsert one row per key at ``version``, unless that version or a later one is committed.

        Rows that match ``delete_where`` delete their key instead.
        """
        previous = self._newest()
        is_deleted = (
            F.lit(False)
            if delete_where is None
            else F.coalesce(delete_where, F.lit(False))
        )
        if previous is None:
            self.replace(rows.filter(~is_deleted), version)
        elif previous.number < version:
            changes = rows.withColumns({WRITTEN: F.lit(version), DELETED: is_deleted})
            to_compact = {
                bucket
                for bucket, chain in previous.chains.items()
                if len(chain) > self._compact_after
            }
            if to_compact:
                bucket = self._bucket(previous.n_buckets)
                changes, stats = materialize_with_totals(
                    changes, buckets=F.collect_set(bucket)
                )
                to_compact &= set(stats["buckets"])
                unchanged = join_null_safe(
                    self._merge(previous, to_compact),
                    changes.select(*self._keys),
                    self._keys,
                    "left_anti",
                )
                changes = changes.filter(~(F.col(DELETED) & bucket.isin(*to_compact)))
                changes = changes.unionByName(
                    unchanged.withColumn(DELETED, F.lit(False))
                )
            retained_chains = {
                bucket: chain
                for bucket, chain in previous.chains.items()
                if bucket not in to_compact
            }
            self._write(changes, version, previous, retained_chains)

    def _near(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, SizedTable]:
        """Return the buckets ``rows`` hash to, prefiltered on ``keys`` for small key sets, and ``rows`` materialized."""
        manifest = self._required()
        lookup, stats = materialize_with_key_size(
            rows, keys, buckets=F.collect_set(self._bucket(manifest.n_buckets))
        )
        return (
            prefilter_by_keys(
                self._merge(manifest, stats["buckets"]).drop(WRITTEN), lookup, keys
            ),
            lookup,
        )

    def _n_buckets(self, manifest: _Version | None) -> int:
        return manifest.n_buckets if manifest else store_buckets(self._spark)

    def _bucket(self, n_buckets: int) -> Column:
        key_cols = [F.col(name).cast("string") for name in self._bucket_by]
        return F.pmod(F.xxhash64(*key_cols), F.lit(n_buckets)).cast("string")

    def _newest(self, as_of: int | None = None) -> _Version | None:
        for name in sorted(
            filesystem.list_child_names(self._spark, self._path), reverse=True
        ):
            folder = f"{self._path}/{name}"
            is_candidate = re.fullmatch(r"[0-9]+-(full|changes)", name) and (
                as_of is None or _parse_version_number(name) <= as_of
            )
            if is_candidate and filesystem.is_write_complete(self._spark, folder):
                return _Version(
                    *json.loads(
                        filesystem.read_text(self._spark, f"{folder}/{MANIFEST_FILE}")
                    )
                )
        return None

    def _required(self, as_of: int | None = None) -> _Version:
        if (manifest := self._newest(as_of)) is None:
            raise FileNotFoundError(
                f"There is no finished version of the table at {self._path}"
            )
        return manifest

    def _scan(
        self, manifest: _Version, partitions: Sequence[tuple[str, str]]
    ) -> DataFrame:
        schema = StructType.fromJson(json.loads(manifest.schema))
        if not partitions:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(
            *[f"{self._path}/{name}/{BUCKET}={bucket}" for name, bucket in partitions]
        )

    def _merge(self, manifest: _Version, buckets: Collection[str]) -> DataFrame:
        chains = {
            bucket: manifest.chains[bucket]
            for bucket in buckets
            if bucket in manifest.chains
        }
        layers = [
            self._scan(
                manifest, [(chain[0], bucket) for bucket, chain in chains.items()]
            )
        ]
        if delta_partitions := [
            (name, bucket) for bucket, chain in chains.items() for name in chain[1:]
        ]:
            changes = self._scan(manifest, delta_partitions)
            unchanged = join_null_safe(
                layers[0], changes.select(*self._keys), self._keys, "left_anti"
            )
            needs_dedup = any(len(chain) > 2 for chain in chains.values())
            layers = [
                unchanged,
                (
                    first_per_group(changes, self._keys, [F.desc(WRITTEN)])
                    if needs_dedup
                    else changes
                ),
            ]
        return (
            reduce(DataFrame.unionByName, layers).filter(~F.col(DELETED)).drop(DELETED)
        )

    def _write(
        self,
        rows: DataFrame,
        version: int,
        previous: _Version | None,
        retained_chains: dict[str, list[str]] | None = None,
        is_dealt: bool = False,
    ) -> None:
        """Write a version as a delta for the buckets in ``retained_chains`` and as a snapshot for all others."""
        name = f"{version:08d}-{'changes' if retained_chains else 'full'}"
        folder = f"{self._path}/{name}"
        n_buckets = self._n_buckets(previous)
        self._written[name] = filesystem.ManagedFolder(self._spark, folder)
        bucketed = rows.withColumn(BUCKET, self._bucket(n_buckets))
        writer = (
            bucketed if is_dealt else bucketed.hint("rebalance", BUCKET)
        ).write.partitionBy(BUCKET)
        # Disable Spark's success marker so the version is not committed before its manifest is written.
        options = {
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        }
        writer.options(**options).mode("overwrite").parquet(folder)

        chains = dict(retained_chains or {})
        for child in filesystem.list_child_names(self._spark, folder):
            if (bucket := child.removeprefix(f"{BUCKET}=")) != child:
                chains[bucket] = [*chains.get(bucket, []), name]
        manifest = _Version(version, n_buckets, rows.schema.json(), chains)
        filesystem.write_text(
            self._spark, f"{folder}/{MANIFEST_FILE}", json.dumps(manifest)
        )
        filesystem.mark_finished(self._spark, folder)

        # Delete folders written by this instance that neither this version nor the previous one references.
        manifests = [manifest, *filter(None, [previous])]
        in_use = {
            _parse_version_number(entry)
            for m in manifests
            for chain in m.chains.values()
            for entry in chain
        }
        for expired in [
            entry
            for entry in self._written
            if _parse_version_number(entry)
            not in in_use | {m.number for m in manifests}
        ]:
            self._written.pop(expired).remove()


def _parse_version_number(folder_name: str) -> int:
    return int(folder_name.partition("-")[0])
